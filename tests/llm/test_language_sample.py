"""The bounded sample that languages are learned from."""

from ledgerlens.llm import languages


def test_rare_languages_keep_all_their_rows():
    assert languages.even_limit([3, 1000, 500], 103) == 50
    assert languages.even_limit([3, 4], 7) == float("inf")


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    rows = [(i, f"common words {i}", "en") for i in range(3000)] + [(5000 + i, "seltene worte", "de") for i in range(2)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_rows=60)
    assert model.languages == ["de", "en"]
