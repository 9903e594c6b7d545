"""The visible text of web pages, laid out as a browser would show it.

The parser keeps the stack of open elements and closes those whose end tags may be left
out. Text goes to the innermost container (page, list item or table cell) unless an
element around it is hidden. Blocks start on lines of their own, items are marked and
indented, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NOT_SHOWN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "address article aside body details div dd dt footer form header html li main nav section summary caption".split())
LINES = BLOCKS | {"option", "optgroup"}  # these begin a line, but may stand in a paragraph
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# A start tag closes these open elements, up to the nearest element of the second set.
LIST, TABLE = frozenset(("ul", "ol", "menu")), frozenset(("table",))
CLOSES = {
    "li": (frozenset(("li",)), LIST), "option": (frozenset(("option",)), frozenset(("select",))),
    "optgroup": (frozenset(("option", "optgroup")), frozenset(("select",))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))), "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "tr": (frozenset(("tr", "caption")), TABLE), "td": (frozenset(("td", "th")), TABLE | {"tr"}),
    "th": (frozenset(("td", "th")), TABLE | {"tr"}),
    **{part: (frozenset(("thead", "tbody", "tfoot", "caption")), TABLE) for part in ("thead", "tbody", "tfoot")},
}
PARAGRAPH = (frozenset(("p",)), frozenset(("td", "th", "li", "button", "object")))
CELL_WIDTH, TABLE_WIDTH = 40, 2000
GONE = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
SPACE = re.compile(r"[\t\n\r\f][ \t\n\r\f]*|  [ \t\n\r\f]*| [\t\n\r\f][ \t\n\r\f]*")


class Container:
    """Finished lines and the line being written."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []

    def text(self, data: str) -> None:
        data = SPACE.sub(" ", data)
        if data[:1] == " " and (not self.line or self.line[-1][-1:] == " "):
            data = data[1:]
        if data:
            self.line.append(data)

    def end_line(self, blank: bool = False) -> None:
        if line := "".join(self.line).rstrip():
            self.lines.append(line)
        self.line = []
        if blank and self.lines and self.lines[-1]:
            self.lines.append("")

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


class Element:
    """An open element; lists count their items, tables collect rows of cells.

    Nothing in a ``gone`` element is shown, while an ``unseen`` one may hold elements that are visible again.
    """

    __slots__ = ("tag", "gone", "unseen", "container", "number", "rows", "spans")

    def __init__(self, tag: str, gone: bool, unseen: bool, container: Container):
        self.tag, self.gone, self.unseen, self.container = tag, gone, unseen, container
        self.number, self.rows, self.spans = 0, [], (1, 1)


class Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def span(value: str | None, most: int) -> int:
    """How many columns or rows a cell takes, by its attribute."""
    return min(max(int(value[:9]), 1), most) if value and value.isascii() and value.isdigit() else 1


class Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False, Container())]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements, by tag

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers, which the base class counts here, aren't needed."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as CDATA are comments in web pages, whatever they are called."""
        return self.parse_bogus_comment(i)

    def place(self, tags: frozenset[str]) -> int:
        """Where the innermost open element of ``tags`` is; -1 if none is open."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def nearest(self, tags: frozenset[str]) -> Element | None:
        place = self.place(tags)
        return self.open[place] if place > 0 else None

    def close_up_to(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the innermost element of ``tags`` and all inside it, unless one of ``within`` is further in."""
        place = self.place(tags)
        if place > self.place(within):
            while len(self.open) > place:
                self.leave()

    def close_head(self) -> None:
        """What can't stand in a page's head ends it, as its end tag may be left out."""
        if self.open[-1].tag == "head":
            self.leave()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self.close_head()
        if tag in CLOSES:
            self.close_up_to(*CLOSES[tag])
        if tag in BLOCKS:
            self.close_up_to(*PARAGRAPH)
        outer = self.open[-1]
        if tag in LINES or tag == "br":
            if not outer.gone:
                if tag == "br" and not outer.container.line:
                    outer.container.lines.append("")
                inner_list = tag in LIST and outer.tag == "li"
                outer.container.end_line(blank=tag in SPACED and not inner_list)
        if tag in VOID:
            return
        values = dict(attrs)
        style = values.get("style") or ""
        gone = (outer.gone or tag in NOT_SHOWN or "hidden" in values or tag == "dialog" and "open" not in values
                or bool(GONE.search(style)))
        visibility = VISIBILITY.findall(style)
        unseen = visibility[-1].lower() != "visible" if visibility else outer.unseen
        own = tag in ("li", "td", "th", "table")
        element = Element(tag, gone, unseen, Container() if own else outer.container)
        element.spans = span(values.get("colspan"), 1000), span(values.get("rowspan"), 65534)
        if tag == "ol" and (values.get("start") or "").isdecimal():
            element.number = int(values["start"][:9]) - 1
        if tag == "tr" and not gone and (table := self.nearest(TABLE)):
            table.rows.append([])
        self.places[tag].append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self.places.get(tag):
            self.close_up_to(frozenset((tag,)), frozenset() if tag in ("table", "body", "html") else TABLE - {tag})

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.close_head()
        element = self.open[-1]
        if element.gone or element.unseen:
            return
        if self.places.get("pre"):
            first, *more = data.split("\n")
            element.container.line.append(first)
            for line in more:
                element.container.lines.append("".join(element.container.line).rstrip())
                element.container.line = [line]
        else:
            element.container.text(data)

    def leave(self) -> None:
        """Close the innermost open element and lay out what it holds."""
        element = self.open.pop()
        self.places[element.tag].pop()
        outer, tag = self.open[-1], element.tag
        if element.gone:
            return
        if tag == "li":
            around = self.nearest(LIST)
            mark = "- "
            if around and around.tag == "ol":
                around.number += 1
                mark = f"{around.number}. "
            lines = element.container.finish()
            if element.unseen and not lines:
                return
            lines = lines or [""]
            outer.container.end_line()
            outer.container.lines += [(mark + lines[0]).rstrip(), *(" " * len(mark) + x if x else x for x in lines[1:])]
        elif tag in ("td", "th"):
            table = self.nearest(TABLE)
            if table is None:
                outer.container.end_line()
                outer.container.lines += element.container.finish()
            else:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(Cell(element.container.finish(), *element.spans))
        elif tag == "table":
            outer.container.end_line(blank=True)
            outer.container.lines += element.container.finish() + aligned(element.rows)
            outer.container.end_line(blank=True)
        elif tag in LINES:
            outer.container.end_line(blank=tag in SPACED and not (tag in LIST and outer.tag == "li"))

    def result(self) -> str:
        while len(self.open) > 1:
            self.leave()
        return "\n".join(self.open[0].container.finish())


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """The cells of each row with their first and end column, after those that reach down from above."""
    taken: dict[int, int] = {}  # column: last row that a cell from above covers
    full, until = 0, -1  # the columns before ``full`` are all taken until that row
    out = []
    for number, row in enumerate(rows):
        if until < number:
            full, until = 0, len(rows)
        column, cells = full, []
        for cell in row:
            while taken.get(column, -1) >= number:
                column += 1
            end = column + cell.columns
            cells.append((column, end, cell.lines))
            if cell.rows > 1:
                last = min(number + cell.rows, len(rows)) - 1
                taken.update(dict.fromkeys(range(column, end), last))
                if column == full:
                    full, until = end, min(until, last)
            column = end
        out.append(cells)
    return out


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table, with the cells of a column one below the other.

    A column is as wide as its cells, up to ``CELL_WIDTH``. After a longer line the row goes on
    below it, at the next column, so that one long cell doesn't widen the whole table. So it does
    with columns that would begin beyond ``TABLE_WIDTH``.
    """
    cells = placed(rows)
    ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for start, end, lines in chain.from_iterable(cells):
        ends[end].append((start, max((len(line) for line in lines if len(line) <= CELL_WIDTH), default=0)))
    stops, at = {}, 0  # where each column begins
    for column in sorted({*ends, *(start for row in cells for start, *_ in row)}):
        at = max([at, *(stops[start] + width + 2 for start, width in ends.get(column, ()))])
        at = stops[column] = min(at, TABLE_WIDTH)
    out = []
    for row in cells:
        for n in range(max((len(lines) for *_, lines in row), default=0)):
            line = ""
            for start, _, lines in row:
                if n < len(lines) and lines[n]:
                    if line and len(line) + 2 > stops[start]:
                        out.append(line)
                        line = ""
                    line = line.ljust(stops[start]) + lines[n]
            out.append(line)
    return out


def visible_text(html: str | None) -> str:
    """The text a reader sees; '' for null."""
    page = Page()
    page.feed(html or "")
    page.goahead(True)  # what is left without an end
    return page.result()


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and ``text``, the visible text of each page, one row per input row.

    A null or empty page has the text ''. Broken markup is read as far as it makes sense and
    never fails. Other columns are ignored.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(html.as_py()) for html in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["id", "text"])

    id_type = pages.select(id_col).schema[0].dataType.simpleString()
    return pages.select(F.col(id_col), F.col(html_col)).mapInArrow(render, f"id {id_type}, text string") \
        .withColumnRenamed("id", id_col)
