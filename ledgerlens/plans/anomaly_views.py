"""The anomalies tab: z-scores, flags, details and the drill-downs behind each flagged day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_END, DEFAULT_START
from ledgerlens.operators import anomalies as AN
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_ledger, read_settings

S, E = DEFAULT_START, DEFAULT_END


def _flags(spark: SparkSession, root: str, start, end, sensitivity=None):
    df = read_ledger(spark, root, start, end)
    flags = AN.flag_anomalies(df, read_settings(spark, root), sensitivity)
    return df, AN.anomalous_days(flags), flags


def daily_zscores(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """z of each date's spend within the account's gap-filled daily series."""
    return AN.daily_zscores(read_ledger(spark, root, start, end))


def flag_anomalies(spark: SparkSession, root: str, start=S, end=E, sensitivity=None) -> DataFrame:
    """Each series date with its z, the account's threshold and the anomaly flag."""
    flags = _flags(spark, root, start, end, sensitivity)[2]
    return flags.select("account_id", "expense_date", "total", "z", "threshold", "is_anomaly")


def anomaly_details(spark: SparkSession, root: str, start=S, end=E, sensitivity=None) -> DataFrame:
    """Anomalous dates with rounded z, severity and rank by size of deviation."""
    details = AN.anomaly_details(_flags(spark, root, start, end, sensitivity)[1])
    return details.select("account_id", "expense_date", "total", "z_rounded", "severity", "rank")


def anomaly_entries(spark: SparkSession, root: str, start=S, end=E, sensitivity=None) -> DataFrame:
    """The ledger rows behind each anomalous date, with the date's total."""
    df, anomalies, _ = _flags(spark, root, start, end, sensitivity)
    return AN.anomaly_entries(df, anomalies).select(*LEDGER_COLUMNS, "total", "day_total")


def anomaly_top_categories(spark: SparkSession, root: str, start=S, end=E, sensitivity=None) -> DataFrame:
    """The two largest categories of each anomalous date with rows, and a label."""
    return AN.anomaly_top_categories(_flags(spark, root, start, end, sensitivity)[1])


def anomaly_descriptions(spark: SparkSession, root: str, start=S, end=E, sensitivity=None) -> DataFrame:
    """The first three distinct descriptions of each anomalous date, in saving order."""
    df, anomalies, _ = _flags(spark, root, start, end, sensitivity)
    return AN.anomaly_descriptions(df, anomalies)


def anomaly_report(spark: SparkSession, root: str, start=S, end=E, sensitivity=None) -> DataFrame:
    """The anomalies view. The flagged dates (a small set) are checkpointed once, so the
    series is computed a single time although the report reads the dates twice."""
    df, anomalies, _ = _flags(spark, root, start, end, sensitivity)
    return AN.anomaly_report(df, materialize(anomalies))
