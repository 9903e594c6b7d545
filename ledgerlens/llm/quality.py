"""Quality rules applied as a short-circuit cascade.

Each rule measures a text and rejects it beyond a limit. A text that one rule has
rejected isn't measured by the rules after it, so their order decides the cost but never
the verdict. The order comes from a sample: rules that reject most per second go first.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
SAMPLE_CHARS = 20_000_000
Measure = Callable[[DataFrame, Column], DataFrame]


class Rule(NamedTuple):
    """``column`` is what ``measure`` adds, for rows where its condition holds; ``rejects`` is SQL over it."""

    name: str
    column: str
    measure: Measure
    rejects: str


def _count(column: str, expression: Callable[[Column], Column]) -> Measure:
    def measure(df: DataFrame, wanted: Column) -> DataFrame:
        return df.withColumn(column, F.when(wanted, expression(F.col("_text")).cast("long")))
    return measure


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def split_words(df: DataFrame) -> DataFrame:
    """Add the hash of each word, the number of words and the characters in them, which most rules relate to."""
    df = df.withColumn("_words", F.array_remove(F.split("_text", SPACES), ""))
    return df.withColumns({
        "_words": F.transform("_words", lambda word: F.xxhash64(word)),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
    })


def repeated_words(df: DataFrame, wanted: Column) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of five words that occur twice or more in the text.

    Most texts repeat no window, which a distinct count shows. Only for the others are
    the windows sorted to find their places; a place covers the words up to the next one,
    five at most.
    """
    steps = {
        "_wanted": wanted,
        "_grams": F.expr(f"""CASE WHEN _wanted AND n_words >= {WINDOW}
            THEN transform(sequence(0, size(_words) - {WINDOW}),
                i -> xxhash64({', '.join(f'_words[i + {k}]' for k in range(WINDOW))})) ELSE array() END"""),
        "_sorted": F.expr("""CASE WHEN size(array_distinct(_grams)) < size(_grams)
            THEN sort_array(transform(_grams, (g, i) -> struct(g AS g, i AS i))) END"""),
        "_places": F.expr("""sort_array(transform(filter(_sorted, (x, i) ->
            x.g = get(_sorted, i - 1).g OR x.g = get(_sorted, i + 1).g), x -> x.i))"""),
        "n_repeat_words": F.expr(f"""CASE WHEN _wanted THEN coalesce(aggregate(
            zip_with(_places, slice(_places, 2, size(_places)), (a, b) -> least({WINDOW}, coalesce(b - a, {WINDOW}))),
            0L, (total, x) -> total + x), 0L) END"""),
    }
    for name, step in steps.items():
        df = df.withColumn(name, step)
    return df.drop(*[name for name in steps if name[0] == "_"])


def _known(df: DataFrame, wanted: Column) -> DataFrame:
    """For measures that ``split_words`` has added."""
    return df


RULES = (
    Rule("few words", "n_words", _known, "n_words < 10"),
    Rule("word length", "word_chars", _known, "word_chars > 20 * n_words OR word_chars < 2 * n_words"),
    Rule("symbols", "n_symbols", _count("n_symbols", lambda t: F.regexp_count(t, F.lit(SYMBOLS))),
         "5 * n_symbols > n_words"),
    Rule("capitals", "n_capitals", _count("n_capitals", lambda t: F.regexp_count(t, F.lit(r"\p{Lu}"))),
         "10 * n_capitals > 3 * word_chars"),
    Rule("repeated lines", "n_dup_lines", _count("n_dup_lines", _duplicate_lines),
         "n_dup_lines > 2 AND 20 * n_dup_lines > n_words"),
    Rule("repeated words", "n_repeat_words", repeated_words, "100 * n_repeat_words > 20 * n_words"),
)


def _timed(job: DataFrame) -> tuple[int, float]:
    """The number a job returns, and how long it takes once its code is compiled: the shorter of two more runs."""
    number, times = job.first()[0], []
    for _ in range(2):
        started = time.perf_counter()
        job.first()
        times.append(time.perf_counter() - started)
    return number, min(times)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> list[Rule]:
    """The rules by texts rejected per second, highest first, as measured on ``sample_rows`` rows.

    A rule's cost is what it adds to a job that only reads the texts, one millisecond at least. Short
    samples are repeated up to ``SAMPLE_CHARS``, so that this stands out from the time a job takes to start. The
    sample is what the scan gives first, so only its first partitions are read. It affects speed
    only: every order gives the same verdicts.
    """
    first = docs.take(sample_rows)
    copies = 1 + SAMPLE_CHARS // max(SAMPLE_CHARS // 100, sum(len(row["_text"]) for row in first))
    rows = docs.sparkSession.createDataFrame(first, docs.schema).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    sample = stored(split_words(rows.drop("_copy")), "quality-sample")
    _, reading = _timed(sample.agg(F.max(F.length("_text"))))
    worth = {}
    for rule in rules:
        rejected, seconds = _timed(rule.measure(sample, F.lit(True)).agg(F.count_if(F.expr(rule.rejects))))
        worth[rule.name] = rejected / max(seconds - reading, 0.001)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def cascade(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_rejected`` by trying the rules in order; a measure already there isn't taken again."""
    docs = docs.withColumn("_rejected", F.lit(False))
    for rule in rules:
        if rule.column not in docs.columns:
            docs = rule.measure(docs, ~F.col("_rejected"))
        docs = docs.withColumn("_rejected", F.col("_rejected") | F.coalesce(F.expr(rule.rejects), F.lit(False)))
    return docs


def quality_verdicts(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES,
                     measures: Sequence[str] = (), sample_rows: int = 500) -> DataFrame:
    """Add ``kept``: whether the text passes every rule.

    A null text counts as empty, which the default rules reject. ``measures`` names
    measures to return, taken for every row; they replace input columns of those names.
    All other columns stay, also an own ``kept``, which is replaced. Repeated rows get
    equal verdicts.
    """
    plain = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    ordered = order_rules(plain.select("_text"), rules, sample_rows)
    texts = split_words(plain)
    for rule in rules:
        if rule.column in measures:
            texts = rule.measure(texts, F.lit(True))
    own = [c for c in docs.columns if c not in {"kept", *measures}]
    # A filter on the verdict must not be moved below the steps that lead to it, which would then run inside each
    # other; it isn't moved below explode.
    return cascade(texts, ordered).select(*[F.col(f"_row.`{c}`").alias(c) for c in own], *measures,
                                          F.explode(F.array(~F.col("_rejected"))).alias("kept"))
