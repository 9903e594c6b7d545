"""Finding credentials in texts.

Assignments, access keys and long hex runs are found by pattern. Other candidates are only
reported once their structure is confirmed: base64 and hex runs are decoded and must hold a
private key whose nested lengths fit exactly, and a signed token must have a readable header.
Base64 may be wrapped, indented or escaped, as in JSON strings.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SIGNED_TOKEN = re.compile(r"(?<![\w-])(eyJ[\w-]+)\.[\w-]+\.[\w-]*", re.ASCII)
# Lines of base64 with real or escaped breaks, indentation and escaped slashes; the letter of an escape doesn't begin one.
BASE64 = re.compile(r"""(?!(?<=\\)[nrt])[A-Za-z0-9+/]{16}
    (?:[A-Za-z0-9+/]+|\\+/|[ \t]*(?:[\r\n]|\\+[nr])(?:[ \t\r\n]|\\+[nrt])*(?=[A-Za-z0-9+/]))*""", re.VERBOSE)
PIECE = re.compile(r"(?:[ \t\r\n]|\\+[nrt]|\\+(?=/))*([A-Za-z0-9+/]+)")
SHORTEST_KEY = 30  # bytes
SSH_MARK = b"openssh-key-v1\0"
INTEGER, OCTETS, IDENTIFIER, SEQUENCE = 0x02, 0x04, 0x06, 0x30  # tags
MOST_PARTS = 12  # after the version; RSA keys have eight numbers and may list further primes
# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "jwt", "key")


class Encoded:
    """The bytes of a base64 text, decoded where they are looked at."""

    def __init__(self, text: str, start: int, size: int):
        self.text, self.start, self.size = text, start, size

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(self.size)
        first = start // 3
        run = self.text[self.start + 4 * first:self.start + -(-4 * stop // 3)] if stop > start else ""
        run = run[:len(run) - (len(run) % 4 == 1)]
        return base64.b64decode(run + "=" * (-len(run) % 4))[start - 3 * first:stop - 3 * first]


def _element(data: bytes | Encoded, at: int, end: int) -> tuple[int, int, int]:
    """Tag, start and end of the contents of the tag-length-value element at ``at``."""
    head = data[at:at + 6]
    tag, length, at = head[0], head[1], at + 2
    if length > 127:
        size = length & 127
        if not 0 < size <= 4:
            raise ValueError("no definite length")
        length, at = int.from_bytes(head[2:2 + size], "big"), at + size
    if at + length > end:
        raise ValueError("an element reaches beyond its container")
    return tag, at, at + length


def _is_der_key(data: bytes | Encoded) -> bool:
    """A sequence that fills the data and holds a version and the parts of a private key.

    These are the numbers of an RSA or DSA key, the octets of an elliptic one, or the algorithm, which
    begins with an object identifier, and the octets of any key; the last two may have tagged additions.
    """
    tag, at, end = _element(data, 0, len(data))
    if tag != SEQUENCE or end != len(data):
        return False
    tag, start, at = _element(data, at, end)
    if tag != INTEGER or at - start != 1 or data[start:at][0] > 3:
        return False
    tags = []
    while at < end and len(tags) < MOST_PARTS:
        tag, start, at = _element(data, at, end)
        if tag == SEQUENCE and not tags and _element(data, start, at)[0] != IDENTIFIER:
            return False
        tags.append(tag)
    if at != end:
        return False
    if tags[:1] == [INTEGER]:
        return len(tags) >= 5 and set(tags[:8]) == {INTEGER}
    octets = 1 + (tags[:1] == [SEQUENCE])
    return tags[:octets] in ([OCTETS], [SEQUENCE, OCTETS]) and all(tag & 0xC0 == 0x80 for tag in tags[octets:])


def _ssh_size(data: bytes | Encoded) -> int:
    """The size that a key in this format gives itself; 0 if it isn't one.

    After the marker stand names and options, the number of keys, which is always 1, the public
    key and the private part, each with its length in front.
    """
    at = len(SSH_MARK)
    if data[:at] != SSH_MARK:
        return 0
    length = lambda: int.from_bytes(data[at:at + 4], "big")
    for _ in range(3):
        at += 4 + length()
    if length() != 1:
        return 0
    at += 4
    for _ in range(2):
        at += 4 + length()
    return at


def is_private_key(data: bytes | Encoded) -> bool:
    """Whether decoded data has the structure of a private key."""
    try:
        return _is_der_key(data) or 0 < _ssh_size(data) == len(data)
    except (ValueError, IndexError):
        return False


def _keys_in_base64(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the private keys. One can begin at any line of a run; its own length tells where it ends."""
    for run in BASE64.finditer(text):
        pieces = [m.span(1) for m in PIECE.finditer(text, *run.span())]
        joined = "".join([text[start:end] for start, end in pieces])
        at, done = 0, 0
        for i, (start, end) in enumerate(pieces):
            first, at = at, at + end - start
            if first < done:
                continue
            data = Encoded(joined, first, (len(joined) - first) * 3 // 4)
            head = data[:6]
            if len(head) < 6:
                continue
            if head[0] == SEQUENCE:
                size = 2 + head[1] if head[1] < 128 else 2 + (head[1] & 127) + int.from_bytes(head[2:2 + (head[1] & 127)], "big")
            else:
                size = _ssh_size(data)
            data.size = size if SHORTEST_KEY <= size <= len(data) else 0
            if not data.size or not is_private_key(data):
                continue
            stop = first + -(-size * 4 // 3)
            done, before = stop, first
            for left, right in pieces[i:]:
                if before + right - left >= stop:
                    break
                before += right - left
            last = left + stop - before
            yield start, last + len(re.match("={0,2}", text[last:last + 2])[0])


def _has_token_header(part: str) -> bool:
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
        return isinstance(header, dict) and "alg" in header
    except (ValueError, RecursionError):
        return False


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then by ``KINDS``; positions are code points."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    for m in HEX.finditer(text):
        found.append((m.start(), m.end(), "hex"))
        if m[0].startswith("30") and len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            found.append((m.start(), m.end(), "key"))
    found += [(m.start(), m.end(), "jwt") for m in SIGNED_TOKEN.finditer(text) if _has_token_header(m[1])]
    found += [(start, end, "key") for start, end in _keys_in_base64(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of each document: ``id_col`` and ``spans``, an array of (start, end, kind).

    One row per input row, with an empty array for a clean, empty or null text; repeated
    rows are scanned alike. Other columns are ignored. Spans of different kinds may overlap.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), span)) for span in find_secrets(text.as_py() or "")]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["id", "spans"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    found = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        scan, f"id {id_type}, spans array<struct<start:bigint,end:bigint,kind:string>>")
    return found.withColumnRenamed("id", id_col)
