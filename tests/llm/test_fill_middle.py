"""Moved middles against string slicing, and the way back."""

import hashlib
from collections import Counter

import pytest

from ledgerlens.llm import fill_middle, utf8

TEXTS = ["", None, "a", "é", "中\U0001F600", "plain <M> text", "<<P <S", "word " * 30_000, "äöü€\U0001F600" * 15_000, "same", "same"]


def expected(doc_id, text, seed=1):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    text = text or ""
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return "plain", None, None, text
    parts = ("spm", f"<S>{text[b:]}<P>{text[:a]}") if four % 100 < 20 else ("psm", f"<P>{text[:a]}<S>{text[b:]}")
    return parts[0], a, b - a, f"{parts[1]}<M>{text[a:b]}"


@pytest.mark.parametrize("block", [1 << 16, 5])
def test_middles_move_and_return(spark, monkeypatch, block):
    texts = TEXTS if block > 5 else [text and text[:40] for text in TEXTS]
    rows = [(i // 2 or None, text, "own", "own") for i, text in enumerate(texts * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, output string").repartition(2)
    monkeypatch.setattr(utf8, "BLOCK", block)
    monkeypatch.setattr(fill_middle, "BLOCK", block)
    moved = fill_middle.restored(fill_middle.fill_in_middle(docs)).collect()
    assert Counter(map(tuple, moved)) == Counter((i, *expected(i, text), text or "") for i, text, *_ in rows)
    assert {row.form for row in moved} == {"plain", "psm", "spm"}


def test_shares_of_the_forms_and_no_rows(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'some text' AS text")
    forms = {row.form: row["count"] for row in fill_middle.fill_in_middle(docs, seed=7).groupBy("form").count().collect()}
    assert forms["plain"] == pytest.approx(2000, rel=0.1) and forms["spm"] == pytest.approx(3600, rel=0.1)
    assert fill_middle.restored(fill_middle.fill_in_middle(docs.where("false"))).count() == 0
