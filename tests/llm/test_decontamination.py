"""Benchmark passages against a plain search, and the index against a scan."""

import random
import re

import numpy as np

from ledgerlens.llm import decontamination
from ledgerlens.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return [(m.group(), *m.span()) for m in WORD.finditer((text or "").translate(LOWER))]


def expected(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, phrase in items:
        phrase = [word for word, *_ in words(phrase)]
        for i in range(max(len(phrase) - window + 1, bool(phrase))):
            part = phrase[i:i + window]
            for at in range(len(own) - len(part) + 1):
                if [word for word, *_ in own[at:at + len(part)]] == part:
                    hit.update(range(at, at + len(part)))
                    found |= {str(item)} if item is not None else set()
    starts = [i for i in sorted(hit) if i - 1 not in hit]
    spans = [(i, next(j for j in range(i, len(own) + 1) if j not in hit)) for i in starts]
    return len(own), [(a, b, own[a][1], own[b - 1][2]) for a, b in spans], sorted(found)


def check(spark, texts, items):
    docs = spark.createDataFrame([(i % 7 or None, text, "own", "own") for i, text in enumerate(texts)],
                                 "doc_id long, text string, items string, spans string").repartition(2)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_passages(docs, bench)
    got = sorted((row.text or "", row.n_words, [tuple(x) for x in row.spans], row["items"]) for row in found.collect())
    assert got == sorted((text or "", *expected(text, items)) for text in texts)
    return found


def random_texts():
    rnd = random.Random(3)
    some = lambda n: "".join(rnd.choice(["a", "B", "é", "7", "中"]) + rnd.choice([" ", "\n", ", ", "-"]) for _ in range(n))
    items = [(i % 9 or None, some(rnd.choice([0, 1, 9, 10, 14, 30]))) for i in range(12)] + [(3, None), (4, "a b c d e f g h i j k l")] * 2
    items = [(i, text) for i, text in items if text is None or len(words(text)) != 1]
    texts = [some(rnd.randint(0, 60)) + (rnd.choice(items)[1] or "").upper() + some(rnd.randint(0, 9)) for _ in range(120)]
    return [*texts, None, "", "...", texts[0], "\U0001F600 " + (items[-1][1] or "")], items


def test_passages_match_a_plain_search(spark):
    check(spark, *random_texts())


def test_small_slices_shards_and_blocks_change_nothing(spark, monkeypatch):
    for name, value in (("PIECE", 12), ("PIECES", 5), ("SLICE", 7), ("SHARD", 20)):
        monkeypatch.setattr(decontamination, name, value)
    check(spark, *random_texts())


def test_long_texts_short_items_and_empty_tables(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    long = "common filler " * 150_000 + passage + "x" * 1_500_000 + " solo"
    docs = spark.createDataFrame([(1, long), (2, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(5, passage), (6, "Solo!")], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, bench)
    one, none = sorted(found.collect(), key=lambda row: row.doc_id)
    # The passage's last word runs on into the x's, so eleven words are left of it.
    assert one["items"] == ["5", "6"] and [x.last - x.first for x in one.spans] == [11, 1] and one.n_words == 300_013
    assert (none.n_words, none.spans, none["items"]) == (0, [], [])
    assert decontamination.contamination(docs, bench.where("false")).where("contaminated").count() == 0
    assert decontamination.contamination(docs.where("false"), bench).count() == 0


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "é one two, three! four"), (2, "clean"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(5, "two three"), (6, "é")], "item_id long, text string")
    left = decontamination.without_passages(decontamination.benchmark_passages(docs, bench))
    assert {row.doc_id: row.text for row in left.collect()} == {1: " one ! four", 2: "clean", 3: None}


def test_index_finds_all_places():
    rnd = np.random.default_rng(1)
    for _ in range(200):
        n, kinds = rnd.integers(1, 200), rnd.integers(1, 9)
        symbols = np.append(rnd.integers(0, kinds + 1, n), 0)
        phrases, lengths = rnd.integers(1, kinds + 3, (20, 4)), rnd.integers(1, 5, 20)
        index = FMIndex(symbols)
        for phrase, length, low, high in zip(phrases, lengths, *index.search(phrases, lengths)):
            places = [i for i in range(len(symbols)) if symbols[i:i + length].tolist() == phrase[:length].tolist()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == places
