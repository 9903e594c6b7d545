"""Jobs that keep a ledger clean, compact and in line with its copy. None deletes a file."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.operators.cleaning import checked_entries, entry_changes
from ledgerlens.session import materialize, work_dir
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import EXPENSE_MONTH, read_ledger, stored_files, stored_parts, stored_rows

FIRST_DAY, LAST_DAY = dt.date(2022, 1, 1), dt.date(2024, 12, 31)
LEDGER_TABLES = ("daily_expenses", "daily_budget", "weekly_budget")
PRIVATE_TABLES = (*LEDGER_TABLES, "expense_submissions", "budget_submissions", "account_settings")


def clean_ledger(spark: SparkSession, root: str, first_day=FIRST_DAY, last_day=LAST_DAY, target_root: str | None = None,
                 quarantine: str | None = None) -> DataFrame:
    """Write a ledger that holds every spending once, and set aside the entries with an issue.

    The clean ledger goes to ``<target_root>/daily_expenses``, entries dated outside ``first_day`` to
    ``last_day`` or saved again to ``<quarantine>/daily_expenses``. Both must be new. Returns every
    entry once, as written.
    """
    base = work_dir(spark, "clean_ledger")
    target_root, quarantine = target_root or f"{base}/ledger", quarantine or f"{base}/quarantine"
    checked = checked_entries(read_ledger(spark, root), first_day, last_day).persist()
    try:
        kept = sinks.write_table(checked.where("issue IS NULL").drop("issue", "repeat_of"), target_root, "daily_expenses")
        aside = sinks.write_table(checked.where("issue IS NOT NULL"), quarantine, "daily_expenses")
    finally:
        checked.unpersist()
    kept, aside = (spark.read.schema(checked.schema).parquet(path).select(*checked.columns) for path in (kept, aside))
    return kept.unionByName(aside)


def erase_accounts(spark: SparkSession, root: str, account_ids=(6990000017,), target_root: str | None = None) -> DataFrame:
    """Write all six tables without the rows of some accounts, and report what was left out.

    The tables under ``target_root``, which must be new, take the place of those under ``root``: no file
    there has a row of an erased account. Remove the old root, and its backups, once nothing reads it
    any more. Repeated rows and columns beyond the ledger's own are kept. Returns one row per
    table, counted before and after; all six must exist.
    """
    target_root = target_root or f"{work_dir(spark, 'erase_accounts')}/ledger"
    ids = [int(account) for account in (str(account_ids).split(",") if isinstance(account_ids, (int, str)) else account_ids)]
    erased = F.coalesce(F.col("account_id").cast("bigint").isin(ids), F.lit(False))
    counts = "table_name string, rows_before int, rows_erased int, rows_left int"
    rows_seen = [spark.createDataFrame([(name, 0, 0, 0) for name in PRIVATE_TABLES], counts)]  # for tables without rows
    for name in PRIVATE_TABLES:
        rows = stored_rows(spark, root, name)
        left = spark.read.schema(rows.schema).parquet(sinks.write_table(rows.where(~erased), target_root, name))
        table, none, one = F.lit(name).alias("table_name"), F.lit(0), F.lit(1)
        rows_seen += [rows.select(table, one.alias("rows_before"), erased.cast("int").alias("rows_erased"), none.alias("rows_left")),
                      left.select(table, none, none, one)]
    return reduce(DataFrame.union, rows_seen).groupBy("table_name").agg(
        *[F.sum(c).alias(c) for c in ("rows_before", "rows_erased", "rows_left")])


def sync_tables(spark: SparkSession, root: str, copy_root: str) -> DataFrame:
    """Make the three ledger tables under ``copy_root`` hold exactly the rows of those under ``root``.

    Returns one row per entry that was added, changed or removed. A table without any difference isn't
    written, so a second run reports nothing; one that differs is written whole. A copy that doesn't exist yet is made.
    """
    changes = []
    for name in LEDGER_TABLES:
        rows = stored_rows(spark, root, name)
        former = stored_rows(spark, copy_root, name) if stored_parts(spark, copy_root, name) else None
        copy = spark.createDataFrame([], rows.schema) if former is None else former
        found = materialize(entry_changes(rows, copy).select(F.lit(name).alias("table_name"), "*"))
        if not found.isEmpty() or former is None:
            sinks.overwrite_table(spark, sinks.by_month(rows) if name == "daily_expenses" else rows, copy_root, name, former)
        changes.append(found)
    return reduce(DataFrame.union, changes)


def ledger_months(spark: SparkSession, root: str, target_mb: float) -> DataFrame:
    """Per expense month: its ``rows``, its ``files`` and how many files it ``needs``."""
    month = LF.month_start(F.col("expense_date")).alias(EXPENSE_MONTH)
    files = stored_files(spark, root, "daily_expenses", "expense_date").groupBy(month, "file", "bytes").agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("bytes") * F.col("rows") / F.sum("rows").over(Window.partitionBy("file"))  # of a file with several months
    months = files.withColumn("bytes", share).groupBy(EXPENSE_MONTH).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
    needs = F.least("files", F.ceil(F.col("bytes") / F.lit(target_mb * 1e6)))
    return materialize(months.select(EXPENSE_MONTH, "rows", "files", needs.alias("needs")))


def compact_ledger(spark: SparkSession, root: str, target_mb: float = 128) -> DataFrame:
    """Merge the small files that appends leave in the expense ledger into files of up to ``target_mb`` megabytes.

    If any month has more files than it needs, the ledger is written anew by month, and its readers change over
    once all of it is there. Otherwise nothing is written. Returns the rows of each month,
    read back, and its files before and after.
    """
    before = now = ledger_months(spark, root, target_mb)
    while not now.where("files > needs").isEmpty():  # merged files compress better, so a month may then need even fewer
        rows = stored_rows(spark, root, "daily_expenses")
        dated = rows.withColumn(EXPENSE_MONTH, LF.month_start(F.col("expense_date")))
        part = F.pmod(F.xxhash64("account_id", "entry_id"), F.coalesce("needs", F.lit(1)))
        dealt = dated.join(now.select(EXPENSE_MONTH, "needs"), EXPENSE_MONTH, "left").withColumn("needs", part)
        merged = dealt.repartition(EXPENSE_MONTH, "needs").select(*rows.columns, EXPENSE_MONTH)
        sinks.overwrite_table(spark, merged, root, "daily_expenses", rows)
        now = ledger_months(spark, root, target_mb)
    none = F.lit(0).cast("long")
    return before.select(EXPENSE_MONTH, none.alias("rows"), F.col("files").alias("files_before"), none.alias("files_after")) \
        .union(now.select(EXPENSE_MONTH, "rows", none, "files")) \
        .groupBy(EXPENSE_MONTH).agg(*[F.sum(c).alias(c) for c in ("rows", "files_before", "files_after")])
