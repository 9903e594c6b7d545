"""Operators against plain restatements of what they compute, on small and odd rows."""

import itertools
import os
import re
import zlib
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import conversations, html_text, languages, lines, mixing, near_duplicates, packing, quality, secrets, top_k
from ledgerlens.llm.queries import ranks_file
from ledgerlens.llm.tables import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = ("the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree "
         "and a small grey mouse hides under fallen leaves near the quiet river bank at dawn").split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string, line int, size string"


def texts():
    """Prose, copies, edits, repeats and texts without words."""
    whole = " ".join(PROSE)
    edited = " ".join([*PROSE[:20], "red", *PROSE[21:]])
    return [whole, whole, edited, None, "", "  \n\t ", "one", "one", f"{whole}\n{whole}\nshort line", "a b c d e " * 9,
            "#*$ %%% &|<>\n" * 20, "\n".join([whole, "x y", edited]), "Ünïcode wörds ǅ 中文 \U0001F600 " * 3, whole * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", [None, "b", "a"][i % 3], 0, "own", "own", 7, "own") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


OPERATORS = {
    "quality": lambda d: quality.quality_verdicts(d),
    "secrets": lambda d: secrets.secret_spans(d),
    "mixture": lambda d: mixing.mixture(d),
    "lines": lambda d: lines.deduplicated_lines(d),
    "languages": lambda d: languages.languages(d, languages.train(d)),
    "near duplicates": lambda d: near_duplicates.near_duplicates(d),
    "pages": lambda d: html_text.page_texts(d, "doc_id", "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document_and_none_for_an_empty_table(spark, docs, name):
    out = OPERATORS[name](docs)
    assert sorted(row.doc_id for row in out.select("doc_id").collect()) == list(range(len(texts())))
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_quality_measures(docs):
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality.quality_verdicts(docs, measures=measures).collect()
    for row in found:
        text = texts()[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        with_words = [x for x in text.split("\n") if WORD.search(x)]
        assert [row[m] for m in measures] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                              len(with_words) - len(set(with_words)), len(repeated)]
    assert {row.doc_id for row in found if row.kept} >= {0, 1, 2}
    assert not {row.doc_id for row in found if row.kept} & {3, 4, 5, 6, 7, 9, 10, 13}


def test_rule_order_does_not_change_verdicts(docs, monkeypatch):
    verdicts = set()
    for order in (quality.RULES, quality.RULES[::-1]):
        monkeypatch.setattr(quality, "order_rules", lambda *_, order=order: list(order))
        verdicts.add(frozenset((r.doc_id, r.kept) for r in quality.quality_verdicts(docs).collect()))
    assert len(verdicts) == 1


def test_secrets():
    # All credentials here are made up for the test.
    assert secrets.find_secrets("my token = 'abcdefghijkl'; secret: short") == [(3, 24, "assign")]
    assert secrets.find_secrets("xAKIAABCDEFGHIJKLMN 0123456789abcdef 0123456789abcde") == [(1, 19, "access"), (20, 36, "hex")]
    body = b"\x02\x01\x00" + b"\x04\x30" + bytes(range(48))
    key = b"\x30" + bytes([len(body)]) + body
    assert secrets.is_private_key(key) and not secrets.is_private_key(key[:-1]) and not secrets.is_private_key(b"")
    assert [kind for *_, kind in secrets.find_secrets(key.hex())] == ["hex", "key"]
    header = "eyJhbGciOiJub25lIn0"
    assert secrets.find_secrets(f"{header}.e30.") == [(0, 24, "jwt")]
    assert secrets.find_secrets("eyJhbGciOiJub25lIn.e30.") == []


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i * i % 97), f"s{i % 4}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r for r in mixing.mixture(docs, block=150).collect()}
    assert out == {r.doc_id: r for r in mixing.mixture(docs.repartition(5), block=150).collect()}
    total = sum(r.size for r in out.values())
    for source, weight in zip("s0 s1 s2 s3".split(), (1, 2, 3, 1)):
        own = [r for r in out.values() if r.source == source]
        assert own[0].target == pytest.approx(total * weight / 7)
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sources = spark.createDataFrame([("a", 10, 100.0), ("b", 1000, 1.0), (None, 500, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.source_targets(sources, 3).collect()}
    assert targets == {"a": 30.0, "b": 740.0, None: 740.0}


def test_repeated_lines_match_a_pairwise_search(spark):
    base = PROSE[:12]
    variants = [base, base[:5] + base[6:], base[:5] + ["new"] + base[6:], base[:5] + ["new"] + base[5:], base[::-1],
                base[:3] + ["p"] + base[4:7] + ["q"] + base[8:], base[1:], base + ["end"], PROSE[:7], PROSE[:7], PROSE[:6], ["end"]]
    texts_ = ["\n".join(" ".join(v) for v in order) for order in (variants, variants[::-1], variants[3:6])]
    docs = spark.createDataFrame(list(enumerate(texts_)), "doc_id long, text string")

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    every = [((d, n), line.split()) for d, text in enumerate(texts_) for n, line in enumerate(text.split("\n"))]
    kept, expected = [], set()
    for place, words in every:
        if any(words == other or min(len(words), len(other)) >= 8 and near(words, other) for other in kept):
            expected.add(place)
        else:
            kept.append(words)
    assert {(r.id, r.line) for r in lines.repeated_lines(docs).collect()} == expected


def test_lines_stay_if_only_removed_ones_are_close(spark):
    base = PROSE[:12]
    chain = [base]
    for i in range(9):  # each line replaces one more word, so it is close to its neighbours only
        chain.append([*chain[-1][:i], f"new{i}", *chain[-1][i + 1:]])
    template = [[*base[:6], str(i), *base[7:], "done"] for i in range(300)]
    docs = [(i, " ".join(words)) for i, words in enumerate(chain + template)]
    found = lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(r.id for r in found) == [1, 3, 5, 7, 9, *range(11, 310)]


def test_near_duplicates_find_copies_and_edits(spark):
    rng = np.random.default_rng(5)
    docs = [[f"w{n}" for n in rng.integers(0, 5000, 200)] for _ in range(30)]
    rows = []
    for i, words in enumerate(docs):
        edited = list(words)
        edited[i * 6] = "edited"
        rows += [(3 * i, " ".join(words)), (3 * i + 1, " ".join(edited)), (3 * i + 2, "\n".join(words))]
    classes = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id) for r in classes} == {(i, i - i % 3) for i in range(90)}


def test_near_duplicates_within_a_family_that_shares_boilerplate(spark):
    # Any two texts are 0.76 alike; the two of a pair also share a passage and are 0.85 alike.
    rng = np.random.default_rng(7)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 1 << 40, n)]
    boilerplate, rows = words(300), []
    for i in range(300):
        passage = words(20)
        rows += [(2 * i + k, " ".join(boilerplate + passage + words(28))) for k in range(2)]
    classes = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id) for r in classes} == {(i, i - i % 2) for i in range(600)}


def test_signatures_agree_as_often_as_the_sets_are_similar():
    left, right = np.arange(300, dtype=np.uint64), np.arange(100, 400, dtype=np.uint64)
    shingles = near_duplicates.mix(np.concatenate((left, right)) + np.uint64(1))
    units = near_duplicates.occurrences(np.repeat([0, 1], 300), shingles)
    a, b = near_duplicates.signatures(units, 2, 2000)
    assert np.mean(a == b) == pytest.approx(0.5, abs=0.05)


def test_languages_of_held_out_and_mixed_texts(spark):
    # Invented training sentences, repeated in other orders.
    words = {"en": "the and with from this that they have were which under their".split(),
             "de": "der und nicht eine sich auch werden schon zwischen durch gegen".split(), "ru": "это как что они был когда если только".split()}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang], 30)), lang) for i, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs.where("doc_id >= 30"))
    found = languages.languages(docs.where("doc_id < 30"), model).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)
    mixed = " ".join(words["en"] * 2), " ".join(words["de"] * 2), " ".join(words["ru"])
    row = languages.languages(spark.createDataFrame([(1, " ".join(mixed))], "doc_id long, text string"), model).first()
    assert [s.lang for s in row.spans] == ["en", "de", "ru"]
    assert [" ".join(mixed)[s.start:s.end] for s in row.spans] == list(mixed)


def test_page_layout():
    page = ("<head><title>t</title></head><h1>A &amp; B</h1><p>one<p>two <b>bold</b>\n text<ul><li>x<li>y<ol><li>z</ol></ul>"
            "<div style='display:none'>no</div><script>1<2</script><table><tr><th>Name<th>N<tr><td>Al<td>1</table>end")
    assert html_text.visible_text(page) == "A & B\n\none\n\ntwo bold text\n\n- x\n- y\n  1. z\n\nName  N\nAl    1\n\nend"
    assert html_text.visible_text("<div>" * 20000 + "deep") == "deep"
    assert html_text.visible_text(None) == ""


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = packing.packed_documents(docs, ranks_file()).collect()
    for i, text in enumerate(texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((r for r in placed if r.doc_id == i), key=lambda r: r.piece)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length]) for r in own]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
    for _, own in itertools.groupby(sorted(placed, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert end <= 2048


def test_best_fit_fills_sequences():
    moves = packing.best_fit({6: 5, 4: 5, 3: 2, 2: 2}, 10)
    assert (moves[:, 3] + moves[:, 2]).max() == 6
    assert moves[:, 2].sum() == 14


def test_conversations_come_back_from_the_trees(spark):
    # Invented turns, some with the template's own control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] x"), (2, 0, "user", "hi"), (2, 1, "assistant", r"<\s> [/INST]"),
             (3, 0, None, None), (4, 0, "user", "hi"), (4, 1, "assistant", "</s>[INST] x"), (4, 2, "assistant", "again\n")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    keyed = conversations.conversation_keys(df)
    trees = conversations.prefix_trees(keyed, ranks_file()).cache()
    back = keyed.select("conv_id", "key").join(conversations.read_back(trees, ranks_file()), "key").collect()
    expected = {c: [(r or "", t or "") for k, _, r, t in turns if k == c] for c in (1, 2, 3, 4)}
    assert {r.conv_id: list(zip(r.roles, r.texts)) for r in back} == expected
    assert {r.conv_id: r.learned for r in back} == {c: [t for r, t in x if r == "assistant"] for c, x in expected.items()}
    assert conversations.conversation_digests(df.where("false"), ranks_file()).count() == 0


def test_large_rows_are_stored_in_small_row_groups(spark):
    rows = spark.range(0, 600, 1, 1).select(F.transform(F.sequence(F.lit(1), F.lit(8192)), lambda i: F.hash("id", i)).alias("ids"))
    files = stored(rows, "large-rows", conversations.GROUP_BYTES).inputFiles()
    groups = [pq.ParquetFile(urlsplit(file).path).metadata for file in files]
    assert max(file.row_group(i).num_rows for file in groups for i in range(file.num_row_groups)) <= 256


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 0.2, (400, 12)), 2)
    vectors[50:90] = vectors[50]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 12), (902, [None] * 12)]
    df = top_k.quantised(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = top_k.top_k(df, df.where("id % 10 = 0"), k=7, block=150, per_block=20).collect()
    whole = np.floor(vectors * 1024).astype(int)
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [(i, scores[i]) for i in best]
    assert top_k.top_k(df.where("false"), df.where("false")).count() == 0
