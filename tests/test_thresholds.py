"""A figure exactly at its threshold triggers nothing."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import anomalies, insights, metrics
from ledgerlens.schema import TABLES

MONDAY = dt.date(2024, 12, 2)


def ledger(spark, amounts, other="0"):
    """Entries of one account: transport amounts by days after Monday, 2 December 2024."""
    rows = [(1, i, MONDAY + dt.timedelta(days), Decimal(x), Decimal(other), None, None, None) for i, (days, x) in enumerate(amounts)]
    return spark.createDataFrame(rows, TABLES["daily_expenses"])


def test_exact_ties(spark):
    assert insights.trend_insight(ledger(spark, [(0, "1"), (7, "0.70"), (14, "0.77")])).count() == 0
    assert insights.trend_insight(ledger(spark, [(0, "1"), (7, "0.70"), (14, "0.78")])).count() == 1
    assert insights.peak_weekday(ledger(spark, [(0, "0.10"), (1, "0.05")])).count() == 0
    assert not insights.weekend_ratio(ledger(spark, [(0, "0.18"), (5, "0.27")])).first().flagged
    flags = anomalies.flag_anomalies(ledger(spark, [(0, "0"), (1, "0.07"), (2, "0.14")]), sensitivity=5)
    assert flags.where("is_anomaly").count() == 0


def test_a_category_with_forty_percent_does_not_dominate(spark):
    row = (1, 1, MONDAY, Decimal("0.14"), Decimal("0.11"), Decimal("0.10"), None, None)
    assert insights.dominant_category(spark.createDataFrame([row], TABLES["daily_expenses"])).count() == 0


@pytest.mark.parametrize("spend, label", [(43.20, "Near Limit"), (43.21, "Overspending")])
def test_profile_at_120_percent(spark, spend, label):
    burn = F.lit(spend) / F.lit(36.0) * 100
    assert spark.range(1).select(metrics.profile_label(burn, F.lit(0.0), F.lit(30.0))).first()[0] == label
