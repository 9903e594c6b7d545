"""Views that learn from the ledger: forecasts, clusters of entries and unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from ledgerlens.operators import forecast as FO
from ledgerlens.operators import patterns as PA
from ledgerlens.sources.tables import read_ledger


def forecast_daily_spend(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Each account's expected spend per day after ``as_of``, by what each weekday brought in recent weeks."""
    return FO.forecast_daily_spend(read_ledger(spark, root, *FO.history(as_of)), as_of, days)


def cluster_transactions(spark: SparkSession, root: str, start=None, end=None, clusters: int = 8) -> DataFrame:
    """The cluster of similar spending that each entry belongs to, by its category amounts."""
    return PA.cluster_transactions(read_ledger(spark, root, start, end), clusters)


def isolation_forest_anomalies(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """How unlike all others each account's days are, by amounts, categories and number of entries."""
    return PA.unusual_days(read_ledger(spark, root, start, end))
