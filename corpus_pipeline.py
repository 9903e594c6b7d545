"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` with the columns of ``documents`` and returns what
it keeps; ``run`` writes each result to the cluster's shared folder before the next stage
reads it. The last stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import lines, mixing, near_duplicates, packing, quality
from ledgerlens.llm.queries import ranks_file
from ledgerlens.llm.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return quality.quality_verdicts(docs).where("kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that earlier documents have; documents of which nothing is left go."""
    left = lines.deduplicated_lines(docs).where(r"n_removed = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", length).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates, and one row of each repeated id."""
    classes = near_duplicates.near_duplicates(docs).where("doc_id IS NOT NULL")
    ids = classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count(F.lit(1)).alias("n"))
    ids = stored(ids.where("doc_id != class_id OR n > 1"), "repeated-documents")
    single = docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.join(ids.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")
    first = repeated.groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("first")).select("first.*")
    return single.unionByName(first)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's share asks for; one taken twice is there twice."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    return mixing.mixed_documents(rows, mixing.mixture(rows, row_col="_row"), "_row").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.packed_documents(docs, ranks_file())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_dedup),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
