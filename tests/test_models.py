"""Forecasts, clusters and unusual days find what was planted. All entries are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerlens.operators import forecast, patterns
from ledgerlens.schema import EXPENSES

SUNDAY = dt.date(2024, 12, 29)


def entries(spark, rows):
    """Ledger rows of (account, date, four amounts)."""
    money = lambda x: None if x is None else Decimal(str(round(x, 2)))
    return spark.createDataFrame([(account, i, day, *map(money, amounts), None) for i, (account, day, *amounts) in enumerate(rows)], EXPENSES)


def test_forecast_follows_the_week_and_recent_level(spark):
    days = [SUNDAY - dt.timedelta(days=i) for i in range(140)]
    rows = [(1, day, None, 10 * day.weekday(), 0, 0) for day in days]
    rows += [(2, day, 100 if (SUNDAY - day).days < 70 else 0, 0, 0, 0) for day in days]
    rows += [(3, SUNDAY - dt.timedelta(days=400), 50, 0, 0, 0)]
    found = forecast.forecast_daily_spend(entries(spark, rows), SUNDAY, 10).collect()
    one, two = ([row for row in sorted(found) if row.account_id == account] for account in (1, 2))
    assert [row.forecast_date for row in one] == [SUNDAY + dt.timedelta(days=i) for i in range(1, 11)] and len(found) == 20
    for row in one:
        assert (row.expected, row.low, row.high) == pytest.approx((10 * row.forecast_date.weekday(),) * 3, abs=1e-3)
    assert all(60 < row.expected < 100 and row.low < row.expected < row.high for row in two)


def test_clusters_of_planted_groups(spark):
    rnd = random.Random(1)
    kinds = [(0, 0, 0, 0), (5, None, 0, 0), (0, 50, 0, 0), (0, 0, 400, 400)]
    rows = [(i % 5, SUNDAY, *(amount and amount * rnd.uniform(0.8, 1.2) for amount in kinds[i % 4])) for i in range(400)]
    found = patterns.cluster_transactions(entries(spark, rows), clusters=4).collect()
    assert {(row.entry_id % 4, row.cluster) for row in found} == {(i, i) for i in range(4)} and len(found) == 400
    assert next(row for row in found if row.cluster == 2).typical_food == pytest.approx(50, rel=0.1)
    assert patterns.cluster_transactions(entries(spark, []), clusters=4).count() == 0


def test_k_means_gets_points_in_small_shares(spark, monkeypatch):
    """One file of many entries isn't left to one task, and the groups found are the same."""
    shares = []

    class Watched(patterns.KMeans):
        def fit(self, points):
            shares.extend(points.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect())
            return super().fit(points)

    monkeypatch.setattr(patterns, "KMeans", Watched)
    monkeypatch.setattr(patterns, "TASK_ROWS", 100, raising=False)
    ledger = entries(spark, [(i % 5, SUNDAY, 10 ** (i % 3), 0, 0, 0) for i in range(2000)]).coalesce(1)
    found = patterns.cluster_transactions(ledger, clusters=3).collect()
    assert {(row.entry_id % 3, row.cluster) for row in found} == {(i, i) for i in range(3)} and len(found) == 2000
    assert sum(shares) == 2000 and max(shares) < 200


def test_planted_days_score_highest(spark):
    rnd = random.Random(2)
    rows = [(account, SUNDAY - dt.timedelta(days=i), 10 * rnd.uniform(0.5, 1.5), 40 * rnd.uniform(0.5, 1.5), 0, 0)
            for account in (1, 2, 3) for i in range(200)]
    odd = {(1, dt.date(2023, 1, 1)): (0, 1500, 0, 0), (2, dt.date(2023, 1, 2)): (0, 0, 50, 0)}  # a spike, and a usual sum spent otherwise
    scored = patterns.unusual_days(entries(spark, rows + [(*key, *amounts) for key, amounts in odd.items()])).collect()
    top = sorted(scored, key=lambda row: -row.score)[:2]
    assert {(row.account_id, row.expense_date) for row in top} == set(odd) and all(0 < row.score < 1 for row in scored)
    assert len(scored) == 602
    assert patterns.unusual_days(entries(spark, rows[:1])).count() == 1 and patterns.unusual_days(entries(spark, [])).count() == 0
