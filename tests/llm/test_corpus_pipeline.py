"""Pipeline stages on rows without an id and rows stored more than once."""

from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_mix_takes_rows_with_missing_and_repeated_ids_as_often_as_others(spark):
    # With one source, the mix takes every row once.
    rows = [(i, f"text {i}", "en", "s", 6) for i in range(5)] + [(None, f"none {i}", "en", "s", 6) for i in range(3)]
    rows += [(7, "stored again", "en", "s", 12)] * 3
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert Counter(map(tuple, mixed.collect())) == Counter(rows)


def test_near_dedup_keeps_one_row_of_a_repeated_id_and_all_without_id(spark):
    text = "one two three four five six seven"
    once = [(1, text, "en", "s", 33), (3, "something else", "en", "s", 14), (None, "a", "en", "s", 1), (None, "a", "en", "s", 1)]
    again = [once[0], once[1], once[1], (2, text, "en", "s", 33), (2, text, "en", "s", 33)]
    left = corpus_pipeline.near_dedup(spark, spark.createDataFrame(once + again, COLUMNS), "")
    assert Counter(map(tuple, left.collect())) == Counter(once)
