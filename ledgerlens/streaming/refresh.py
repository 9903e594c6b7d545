"""Incremental daily and weekly totals over an appended ledger.

The stream aggregates per account and day (or week) in update mode, so each
micro-batch emits only the groups it changed, with their new totals. The written totals
table is partitioned by week (the Sunday label of the day, or the week itself), and a
batch is merged one partition at a time: only the weeks it touched are rewritten,
through a staged copy and Spark's dynamic partition overwrite. Most entries are for
recent days, so a batch usually rewrites one or two weeks, and a back-dated entry adds
only its own week. The merge replaces totals rather than adding to them, so a replayed batch leaves the
table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.operators.prepare import with_row_total
from ledgerlens.sources.tables import file_system
from ledgerlens.streaming.ingest_stream import file_stream, run_stream


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return False
        raise


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    marker, files = file_system(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


def _by_period(df: DataFrame, period: str, keys) -> DataFrame:
    """Range-partition by period, then key: each task writes a contiguous run of
    periods, so the files written stay near one per task plus one per period, and a
    busy period is still split over several tasks."""
    return df.repartitionByRange(period, *[k for k in keys if k != period])


def merge_totals(batch: DataFrame, table_path: str, staging_path: str, keys, period: str) -> None:
    """Merge changed groups into a totals table partitioned by the ``period`` column.

    ``keys`` identify a group (account and day, or account and week). In the periods the
    batch touched, rows of groups it did not change are kept and the changed groups
    replace their old rows; other periods are not read or written.
    """
    spark = batch.sparkSession
    replace = lambda: (spark.read.parquet(staging_path).write.mode("overwrite")
                       .option("partitionOverwriteMode", "dynamic").partitionBy(period).parquet(table_path))
    if _complete(spark, staging_path):
        # An earlier attempt stopped while it replaced the periods; only the staged copy is whole.
        replace()
        return
    updates = batch.persist()
    try:
        touched = [r[0] for r in updates.select(period).distinct().collect()]
        if not touched:
            return
        if not table_exists(spark, table_path):
            # First batch: nothing to merge with, so the groups are written as they are.
            (_by_period(updates, period, keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(period).parquet(table_path))
            return
        current = spark.read.parquet(table_path).filter(F.col(period).isin(touched))
        kept = current.join(updates.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
        _by_period(merged, period, keys).write.mode("overwrite").partitionBy(period).parquet(staging_path)
        replace()
        staged, files = file_system(spark, staging_path)
        files.delete(staged, True)  # written just above, and no longer needed
    finally:
        updates.unpersist()


PERIOD = "period_week"


def _refresh(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, key_col: str,
             key_expr, with_entries: bool, pattern: str | None, once: bool,
             max_files_per_trigger: int | None, keys=("account_id",)):
    rows = with_row_total(file_stream(spark, source_dir, pattern, max_files_per_trigger))
    aggs = [LF.money(F.sum("total")).alias("total")]
    if with_entries:
        aggs.append(F.count(F.lit(1)).alias("entries"))
    totals = rows.withColumn(key_col, key_expr).groupBy(*keys, key_col).agg(*aggs)
    totals = totals.withColumn(PERIOD, LF.week_end(F.col(key_col)))

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_totals(batch, table_path, f"{checkpoint}/staging/{epoch:012d}", [*keys, key_col], PERIOD)

    return run_stream(totals, handle, checkpoint, once, output_mode="update")


def refresh_daily_totals(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                         pattern: str | None = None, once: bool = True,
                         max_files_per_trigger: int | None = None):
    """Keep ``table_path`` holding per-account daily totals of the appended ledger."""
    return _refresh(spark, source_dir, table_path, checkpoint, "expense_date", F.col("expense_date"),
                    False, pattern, once, max_files_per_trigger)


def refresh_weekly_totals(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                          pattern: str | None = None, once: bool = True,
                          max_files_per_trigger: int | None = None):
    """Keep ``table_path`` holding per-account totals per week, labelled by its Sunday."""
    return _refresh(spark, source_dir, table_path, checkpoint, "week_end", LF.week_end(F.col("expense_date")),
                    True, pattern, once, max_files_per_trigger)


def read_totals(spark: SparkSession, table_path: str, columns) -> DataFrame:
    """The current totals table."""
    return spark.read.parquet(table_path).select(*columns)
