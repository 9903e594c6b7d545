"""Thresholds at and just past their values, and the edge cases of each rule."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.operators import anomalies as AN
from ledgerlens.operators import breakdowns as B
from ledgerlens.operators import insights as IN
from ledgerlens.operators import metrics as M
from ledgerlens.operators import prepare as P
from ledgerlens.operators import timeseries as TS
from ledgerlens.schema import EXPENSES

D = dt.date


def ledger(spark, rows):
    """Rows of (account, entry, date, transport, food, data, other, description)."""
    return spark.createDataFrame([(a, e, d, *[None if x is None else Decimal(str(x)) for x in amts], desc)
                                  for a, e, d, *amts, desc in rows], EXPENSES)


def row(account, entry, day, transport=0, food=0, data=0, other=0, description=None):
    return (account, entry, day, transport, food, data, other, description)


def test_iso_week_numbers_near_new_year(spark):
    df = ledger(spark, [row(1, 1, D(2024, 12, 30)), row(1, 2, D(2021, 1, 3)), row(1, 3, D(2022, 1, 2))])
    weeks = {r["expense_date"]: r["week_number"] for r in P.calendar_columns(df, extended=True).collect()}
    assert weeks == {D(2024, 12, 30): 1, D(2021, 1, 3): 53, D(2022, 1, 2): 52}


def test_heatmap_merges_week_one_of_two_years(spark):
    df = ledger(spark, [row(1, 1, D(2024, 1, 1), 5), row(1, 2, D(2024, 12, 30), 7)])
    cells = [(r["day_of_week"], r["week_number"], r["total"]) for r in B.calendar_heatmap(df).collect()
             if r["total"] is not None]
    assert cells == [(0, 1, Decimal(12))]


def test_empty_range_gives_empty_results_with_schemas(spark):
    df = P.filter_date_range(ledger(spark, [row(1, 1, D(2024, 1, 1), 5)]), "2025-01-01", "2025-01-31")
    for out in (M.spend_kpis(df, "2025-01-01", "2025-01-31"), TS.daily_totals(df), AN.daily_zscores(df),
                B.calendar_heatmap_wide(df)):
        assert out.count() == 0 and out.columns


def test_start_equal_end_has_no_previous_period(spark):
    df = ledger(spark, [row(1, 1, D(2024, 1, 5), 5), row(1, 2, D(2024, 1, 4), 9)])
    r = M.period_comparison(df, "2024-01-05", "2024-01-05").collect()[0]
    assert (r["previous_spend"], r["spend_change_pct"]) == (Decimal(0), 0.0)
    assert P.previous_period_entries(df, "2024-01-05", "2024-01-05").count() == 0


def test_burn_rate_zero_budget_and_missed_week(spark):
    df = ledger(spark, [row(1, 1, D(2024, 1, 29), 50)])
    zero = M.burn_rate(df, "2024-01-01", "2024-01-31", "2024-01-31", weekly_budget=0).collect()[0]
    assert zero["burn_rate"] == 0.0
    missed = M.burn_rate(df, "2024-01-01", "2024-01-28", "2024-01-31", weekly_budget=100).collect()
    assert missed == []
    cut = M.burn_rate(df, "2024-01-01", "2024-01-31", "2024-02-04", weekly_budget=100).collect()[0]
    assert cut["weekly_spend"] == Decimal(50)


@pytest.mark.parametrize("spend,label", [(120, "Near Limit"), (121, "Overspending"), (90, "Balanced")])
def test_profile_thresholds_are_strict(spark, spend, label):
    # One row on as_of's Monday; a budget of 100 turns spend into the burn rate.
    df = ledger(spark, [row(1, 1, D(2024, 1, 29), spend)])
    got = M.spending_profile(df, "2024-01-29", "2024-01-31", "2024-01-31", weekly_budget=100).collect()[0]
    assert got["profile"] == label


def test_profile_balanced_with_zero_volatility(spark):
    df = ledger(spark, [row(1, 1, D(2024, 1, 2), 20), row(1, 2, D(2024, 1, 3), 20)])
    got = M.spending_profile(df, "2024-01-01", "2024-01-31", "2024-01-31", weekly_budget=1000).collect()[0]
    assert (got["volatility"], got["profile"]) == (0.0, "Balanced")


def test_rules_do_not_fire_exactly_at_thresholds(spark):
    # food exactly 40% of spend; weekday means exactly 2x; weekend ratio exactly 1.5.
    share = ledger(spark, [row(1, 1, D(2024, 1, 1), 30, 40, 30)])
    assert IN.dominant_category(share).count() == 0
    peak = ledger(spark, [row(1, 1, D(2024, 1, 1), 100), row(1, 2, D(2024, 1, 2), 50)])
    assert IN.peak_weekday(peak).count() == 0
    we = ledger(spark, [row(1, 1, D(2024, 1, 1), 20), row(1, 2, D(2024, 1, 6), 30)])
    assert IN.weekend_ratio(we).collect()[0]["ratio"] == 1.5 and not IN.weekend_ratio(we).collect()[0]["flagged"]


def test_all_zero_amounts_have_no_dominant_category_and_null_shares(spark):
    df = ledger(spark, [row(1, 1, D(2024, 1, 1))])
    assert IN.dominant_category(df).count() == 0
    assert {r["share"] for r in B.category_share(df).collect()} == {None}


def test_peak_with_zero_lowest_mean_has_null_uplift(spark):
    df = ledger(spark, [row(1, 1, D(2024, 1, 1)), row(1, 2, D(2024, 1, 2), 10)])
    r = IN.peak_weekday(df).collect()[0]
    assert (r["day_name"], r["uplift"], r["message"]) == ("Tuesday", None, "Tuesday is the peak day")


def test_weekend_ratio_divisors(spark):
    only_weekend = ledger(spark, [row(1, 1, D(2024, 1, 6), 50)])
    assert IN.weekend_ratio(only_weekend).collect()[0]["ratio"] == 50.0
    zero_weekday = ledger(spark, [row(1, 1, D(2024, 1, 6), 50), row(1, 2, D(2024, 1, 3))])
    assert IN.weekend_ratio(zero_weekday).collect()[0]["ratio"] == 0.0


def test_severity_uses_rounded_z(spark):
    flags = spark.createDataFrame([(1, D(2024, 1, d), Decimal(1), z) for d, z in ((1, 2.004), (2, 3.004), (3, -3.006))],
                                  "account_id long, expense_date date, total decimal(18,2), z double")
    sev = {r["expense_date"].day: r["severity"] for r in AN.anomaly_details(flags).collect()}
    assert sev == {1: "Low", 2: "Medium", 3: "High"}


def test_equal_totals_give_zero_z(spark):
    df = ledger(spark, [row(1, i, D(2024, 1, i), 0.1) for i in range(1, 8)])
    assert {r["z"] for r in AN.daily_zscores(df).collect()} == {0.0}


def test_week_over_week_needs_three_weeks(spark):
    two = ledger(spark, [row(1, 1, D(2024, 1, 1), 5), row(1, 2, D(2024, 1, 8), 9)])
    assert TS.week_over_week(two).count() == 0
    gap = ledger(spark, [row(1, 1, D(2024, 1, 1), 5), row(1, 2, D(2024, 1, 15), 9)])
    r = TS.week_over_week(gap).collect()[0]
    assert (r["previous_total"], r["change_pct"]) == (Decimal(0), 0.0)


def test_round_half_even_matches_python_round(spark):
    rnd = random.Random(7)
    values = [rnd.uniform(-1000, 1000) for _ in range(2000)]
    values += [0.125, 0.375, 2.5, 3.5, -2.5, 1.015, 2.675, 42.5, 18.35, 1.85, 1.65, 1e-9, 0.0, -0.0]
    values += [k / 200 for k in range(-400, 400)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (0, 1, 2):
        got = [r[0] for r in df.select(LF.round_half_even(F.col("x"), digits)).collect()]
        want = [round(v, digits) + 0.0 for v in values]
        assert got == want, digits
    assert math.isnan(spark.range(1).select(LF.round_half_even(F.lit(float("nan")), 1)).first()[0])
