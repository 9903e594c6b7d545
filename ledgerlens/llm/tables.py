"""Reading corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import work_dir

# A word is a run of characters other than space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The table's columns; all of them if none are named."""
    table = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def stored(df: DataFrame, name: str, group_bytes: int = 128 << 20) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and continue from the written copy.

    The copy is computed once however often it is read, keeps column pruning and
    statistics, and outlives the executors that wrote it. Readers hold up to 4,096 rows of a row
    group at once: where rows are large, make ``group_bytes`` small.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("parquet.block.size", group_bytes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text) -> F.Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as make it differ from all columns."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
