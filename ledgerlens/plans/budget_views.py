"""Saved budgets against spending, weekly burn history and the latest saved rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_END, DEFAULT_START
from ledgerlens.operators import budgets as BU
from ledgerlens.operators import quality as QU
from ledgerlens.schema import LEDGER_COLUMNS, TABLES
from ledgerlens.sources.tables import read_ledger, read_settings, scan_or_empty

S, E = DEFAULT_START, DEFAULT_END


def weekly_budget_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Every saved weekly plan against the spend in its seven days, over the whole ledger."""
    return BU.weekly_budget_tracking(scan_or_empty(spark, root, "weekly_budget"), read_ledger(spark, root))


def daily_budget_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Every saved daily budget against the spend on its date, over the whole ledger."""
    return BU.daily_budget_tracking(scan_or_empty(spark, root, "daily_budget"), read_ledger(spark, root))


def latest_entries(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Each account's ``n`` most recently saved ledger rows."""
    return BU.latest_entries(read_ledger(spark, root), n, LEDGER_COLUMNS)


def latest_budget_entries(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """Each account's ``n`` most recently saved daily budgets."""
    columns = [f.name for f in TABLES["daily_budget"].fields]
    return BU.latest_entries(scan_or_empty(spark, root, "daily_budget"), n, columns)


def weekly_burn_history(spark: SparkSession, root: str, start=S, end=E, weekly_budget=None) -> DataFrame:
    """Each week of the range against the account's weekly budget setting."""
    return BU.weekly_burn_history(read_ledger(spark, root, start, end), read_settings(spark, root), weekly_budget)


def weekly_plan_cashflow(spark: SparkSession, root: str) -> DataFrame:
    """Every saved weekly plan's projected balance after the spend in its seven days."""
    return BU.weekly_plan_cashflow(scan_or_empty(spark, root, "weekly_budget"), read_ledger(spark, root))


def budget_adherence(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Per account, how many budgeted days of the range stayed within budget."""
    return BU.budget_adherence(scan_or_empty(spark, root, "daily_budget"), read_ledger(spark, root, start, end),
                               start, end)


def ledger_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per account, how much of the stored ledger is copied, double-saved, blank or zero."""
    return QU.ledger_quality(read_ledger(spark, root))
