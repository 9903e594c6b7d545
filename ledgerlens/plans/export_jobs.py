"""Exports and backups: CSV transactions, the report bundle, period reports, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from ledgerlens.operators import breakdowns as B
from ledgerlens.operators import metrics as M
from ledgerlens.operators import prepare as P
from ledgerlens.operators import reports as R
from ledgerlens.operators import timeseries as TS
from ledgerlens.plans.views import with_previous
from ledgerlens.schema import TABLES
from ledgerlens.session import work_dir
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import load_tables, read_ledger, read_settings, scan_jdbc, stored_rows

S, E, A = DEFAULT_START, DEFAULT_END, DEFAULT_AS_OF

PREPARED_COLUMNS = ["account_id", "entry_id", "expense_date", "transport", "food", "data", "other",
                    "description", "total", "day_name", "day_of_week", "week_number", "month",
                    "month_name", "is_weekend"]


def prepared_schema() -> T.StructType:
    """Schema of the prepared ledger: stored columns, ``total`` and calendar columns."""
    extra = [T.StructField("total", T.DecimalType(18, 2)), T.StructField("day_name", T.StringType()),
             T.StructField("day_of_week", T.IntegerType()), T.StructField("week_number", T.IntegerType()),
             T.StructField("month", T.IntegerType()), T.StructField("month_name", T.StringType()),
             T.StructField("is_weekend", T.BooleanType())]
    return T.StructType(TABLES["daily_expenses"].fields + extra)


def export_transactions_csv(spark: SparkSession, root: str, start=S, end=E, as_of=A,
                            out_dir: str | None = None) -> DataFrame:
    """Write the range's prepared rows as CSV into ``transactions_<yyyyMMdd>``; read them back."""
    rows = P.prepared_ledger(read_ledger(spark, root, start, end), start, end).select(*PREPARED_COLUMNS)
    path = sinks.stamped(f"{out_dir or work_dir(spark, 'export_transactions_csv')}/transactions", as_of)
    sinks.export_csv(rows, path)
    return sinks.read_csv(spark, path, prepared_schema())


def export_report_bundle(spark: SparkSession, root: str, start=S, end=E, as_of=A,
                         out_dir: str | None = None) -> DataFrame:
    """Write Transactions, Daily_Summary, Category_Summary and, if it has rows, Weekly_Analysis.

    Transactions is written first and the summaries are computed from the written copy,
    so the ledger is scanned once.
    """
    base = out_dir or work_dir(spark, "export_report_bundle")
    written = {"Transactions": f"{base}/Transactions"}
    rows = P.prepared_ledger(read_ledger(spark, root, start, end), start, end).select(*PREPARED_COLUMNS)
    sinks.write_dataset(rows, written["Transactions"])
    stored = spark.read.parquet(written["Transactions"])
    written["Daily_Summary"] = sinks.write_dataset(TS.daily_totals(stored), f"{base}/Daily_Summary")
    written["Category_Summary"] = sinks.write_dataset(B.category_totals(stored), f"{base}/Category_Summary")
    weekly = P.current_week_entries(stored.drop("total"), as_of).select(
        "account_id", "entry_id", "expense_date", "transport", "food", "data", "other", "description", "total")
    if not weekly.isEmpty():
        written["Weekly_Analysis"] = sinks.write_dataset(weekly, f"{base}/Weekly_Analysis")
    return sinks.counted(spark, written)


def export_period_reports(spark: SparkSession, root: str, start=S, end=E,
                          out_dir: str | None = None) -> DataFrame:
    """Write 'Weekly Report' and 'Monthly Report' into a date-and-time stamped folder."""
    df = read_ledger(spark, root, start, end)
    base = sinks.stamped(f"{out_dir or work_dir(spark, 'export_period_reports')}/expense_report", with_time=True)
    weekly = TS.weekly_totals(df).select("account_id", F.lit("Weekly Report").alias("report"),
                                         F.col("week_end").alias("period"), "total")
    monthly = TS.monthly_totals(df).select("account_id", F.lit("Monthly Report").alias("report"),
                                           F.col("month_start").alias("period"), "total")
    sinks.write_dataset(weekly, f"{base}/Weekly Report")
    sinks.write_dataset(monthly, f"{base}/Monthly Report")
    return spark.read.parquet(f"{base}/Weekly Report").unionByName(spark.read.parquet(f"{base}/Monthly Report"))


def summary_statistics(spark: SparkSession, root: str, start=S, end=E, as_of=A, weekly_budget=None) -> DataFrame:
    """The dashboard's six formatted summary figures per account."""
    figures = M.dashboard_figures(with_previous(spark, root, start, end), start, end, as_of,
                                  read_settings(spark, root), weekly_budget)
    return R.summary_statistics(figures)


def period_summary(spark: SparkSession, root: str, start=S, end=E, as_of=A, weekly_budget=None,
                   out_dir: str | None = None) -> DataFrame:
    """The period report's four formatted figures per account, written as a report dataset."""
    figures = M.dashboard_figures(with_previous(spark, root, start, end), start, end, as_of,
                                  read_settings(spark, root), weekly_budget)
    path = sinks.stamped(f"{out_dir or work_dir(spark, 'period_summary')}/period_summary", as_of)
    sinks.write_dataset(R.period_summary(figures, start, end), path)
    return spark.read.parquet(path)


# Backup dataset names and the tables they copy.
SNAPSHOTS = [("Daily_budget", "daily_budget"), ("weekly_budget", "weekly_budget"),
             ("daily_expenses", "daily_expenses")]


def snapshot_tables(spark: SparkSession, root: str, backup_dir: str | None = None,
                    jdbc_properties: dict | None = None) -> DataFrame:
    """Copy the three ledger tables unchanged into a backup folder; one count row per copy.

    ``root`` is a ledger root, or a ``jdbc:`` URL whose database holds the three tables
    (read with ``scan_jdbc``, split by ``entry_id``).
    """
    base = backup_dir or work_dir(spark, "snapshot_tables")
    written, sources = {}, {}
    for dataset, table in SNAPSHOTS:
        if root.startswith("jdbc:"):
            rows = scan_jdbc(spark, root, table, TABLES[table], properties=jdbc_properties)
        else:
            rows = stored_rows(spark, root, table)
        written[dataset] = sinks.write_dataset(rows, f"{base}/{dataset}")
        sources[dataset] = table
    return sinks.counted(spark, written, sources)


def load_tables_expenses(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The expense ledger as loaded for the dashboard, cut only when both bounds are given."""
    return load_tables(spark, root, start, end)[0]

