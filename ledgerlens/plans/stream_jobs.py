"""Streaming jobs over a ledger root, run to completion and read back.

Files arrive under the table's name, where the batch jobs read them too. Each job processes every available file,
stops, and is started again once more from its checkpoint, so the returned result
also shows that a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_settings
from ledgerlens.streaming import alerts as AL
from ledgerlens.streaming import ingest_stream as IS
from ledgerlens.streaming import refresh as RF


def stream_source(root: str, table: str) -> str:
    """All places where files of a table arrive: ``<table>.parquet``, a file or a folder, and ``<table>/``."""
    return f"{root.rstrip('/')}/{{{table},{table}.parquet}}"


def _twice(run) -> None:
    run()
    run()


def stream_expense_submissions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ``expense_submissions`` files continuously; returns every stored row."""
    base = out_dir or work_dir(spark, "stream_expense_submissions")
    source = stream_source(root, "expense_submissions")
    _twice(lambda: IS.stream_expense_submissions(spark, source, f"{base}/ledger", f"{base}/quarantine",
                                                 f"{base}/checkpoint"))
    return IS.ingested_expenses(spark, f"{base}/ledger", f"{base}/quarantine")


def stream_budget_submissions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ``budget_submissions`` files continuously; returns every stored row."""
    base = out_dir or work_dir(spark, "stream_budget_submissions")
    source = stream_source(root, "budget_submissions")
    _twice(lambda: IS.stream_budget_submissions(spark, source, f"{base}/ledger", f"{base}/quarantine",
                                                f"{base}/checkpoint"))
    return IS.ingested_budgets(spark, f"{base}/ledger", f"{base}/quarantine")


def refresh_daily_totals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep daily totals of the appended ledger current; returns the totals table."""
    base = out_dir or work_dir(spark, "refresh_daily_totals")
    source = stream_source(root, "daily_expenses")
    _twice(lambda: RF.refresh_daily_totals(spark, source, f"{base}/daily_totals", f"{base}/checkpoint"))
    return RF.read_totals(spark, f"{base}/daily_totals", ["account_id", "expense_date", "total"])


def refresh_weekly_totals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep weekly totals (labelled by Sunday) of the appended ledger current."""
    base = out_dir or work_dir(spark, "refresh_weekly_totals")
    source = stream_source(root, "daily_expenses")
    _twice(lambda: RF.refresh_weekly_totals(spark, source, f"{base}/weekly_totals", f"{base}/checkpoint"))
    return RF.read_totals(spark, f"{base}/weekly_totals", ["account_id", "week_end", "total", "entries"])


def stream_budget_alerts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Raise an alert at the entry that takes a week over the account's budget; returns all alerts."""
    base = out_dir or work_dir(spark, "stream_budget_alerts")
    source = stream_source(root, "daily_expenses")
    _twice(lambda: AL.stream_budget_alerts(spark, source, read_settings(spark, root), f"{base}/budget_alerts",
                                           f"{base}/checkpoint"))
    return AL.read_alerts(spark, f"{base}/budget_alerts")
