"""Jobs over a corpus folder: each applies one operator to its whole table.

A corpus has ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Tokenizer files are looked for in ``tokenizers``, which
defaults to the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (decontamination, fill_middle, html_text, languages, lines, mixing, near_duplicates, packing, quality,
                            secrets, top_k)
from ledgerlens.llm.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"


def ranks_file(tokenizers: str | None = None) -> str:
    """The rank file of the byte-level vocabulary."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.quality_verdicts(read_table(spark, root, "documents", "doc_id", "text"), measures=measures)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def secret_scans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of those found by pattern."""
    found = secrets.secret_spans(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    mix = mixing.mixture(read_table(spark, root, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that earlier ones have, up to one changed word."""
    return lines.deduplicated_lines(read_table(spark, root, "documents"))


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train(docs.where(~held_out))
    found = languages.languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document, named after its smallest id."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents", "doc_id", "text"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.page_texts(read_table(spark, root, "pages"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, root, "documents", "doc_id", "text"), ranks_file(tokenizers))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product in steps of 1/1024."""
    vectors = top_k.quantised(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return top_k.top_k(vectors, vectors.where("id % 100 = 0"))


def middles_filled_in(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and of the text rebuilt from that."""
    moved = fill_middle.restored(fill_middle.fill_in_middle(read_table(spark, root, "documents", "doc_id", "text")))
    return moved.select("doc_id", F.length("restored").cast("long").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark items, and in how many items."""
    return decontamination.contamination(read_table(spark, root, "documents", "doc_id", "text"), read_table(spark, root, "benchmark"))
