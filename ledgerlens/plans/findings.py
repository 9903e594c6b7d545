"""Insight rules over a date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from ledgerlens.operators import insights as IN
from ledgerlens.sources.tables import read_ledger, read_settings

S, E, A = DEFAULT_START, DEFAULT_END, DEFAULT_AS_OF


def dominant_category(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """An account's top category when it holds more than 40% of the range's spend."""
    return IN.dominant_category(read_ledger(spark, root, start, end))


def budget_alert(spark: SparkSession, root: str, start=S, end=E, as_of=A, weekly_budget=None) -> DataFrame:
    """Accounts over their weekly budget in the week of ``as_of``, with days left and overspend."""
    return IN.budget_alert(read_ledger(spark, root, start, end), start, end, as_of,
                           read_settings(spark, root), weekly_budget)


def trend_insight(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """A week-over-week change larger than 10%, with its direction."""
    return IN.trend_insight(read_ledger(spark, root, start, end))


def peak_weekday(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """The weekday with the highest mean entry total, when over twice the lowest."""
    return IN.peak_weekday(read_ledger(spark, root, start, end))


def weekend_ratio(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Weekend spend relative to weekday spend, flagged above 1.5."""
    return IN.weekend_ratio(read_ledger(spark, root, start, end))


def insights(spark: SparkSession, root: str, start=S, end=E, as_of=A, weekly_budget=None) -> DataFrame:
    """Up to three findings per account: top category, budget alert and trend, in that order."""
    return IN.insights(read_ledger(spark, root, start, end), start, end, as_of,
                       read_settings(spark, root), weekly_budget)
