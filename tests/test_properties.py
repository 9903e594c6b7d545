"""Sums that must agree with each other on the dirty tables (nulls, repeats, odd dates)."""

from collections import defaultdict

import pytest

from ledgerlens.jobs import JOBS


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def per_account(rows, value="total"):
    out = defaultdict(int)
    for r in rows:
        if r[value] is not None:
            out[r["account_id"]] += r[value]
    return dict(out)


def test_breakdowns_add_up_to_the_range_spend(spark, odd):
    spend = {r["account_id"]: r["total_spend"] for r in JOBS["spend_kpis"](spark, odd).collect()}
    assert spend
    assert per_account(JOBS["category_totals"](spark, odd).collect(), "amount") == spend
    assert per_account(JOBS["daily_totals"](spark, odd).collect()) == spend
    assert per_account(JOBS["weekly_totals"](spark, odd).collect()) == spend
    assert per_account(JOBS["monthly_totals"](spark, odd).collect()) == spend
    assert per_account(JOBS["calendar_heatmap"](spark, odd).collect()) == spend
    assert per_account(JOBS["fill_daily_gaps"](spark, odd).collect()) == spend
    last = {}
    for r in JOBS["cumulative_spend"](spark, odd).collect():
        if r["account_id"] not in last or r["expense_date"] > last[r["account_id"]][0]:
            last[r["account_id"]] = (r["expense_date"], r["cumulative"])
    assert {a: c for a, (_, c) in last.items()} == spend


def test_counts_agree(spark, odd):
    kpis = {r["account_id"]: r for r in JOBS["spend_kpis"](spark, odd).collect()}
    entries = per_account(JOBS["weekday_profile"](spark, odd).collect(), "entries")
    assert entries == {a: r["transactions_count"] for a, r in kpis.items()}
    days = defaultdict(int)
    for r in JOBS["daily_totals"](spark, odd).collect():
        days[r["account_id"]] += 1
    assert dict(days) == {a: r["total_days"] for a, r in kpis.items()}
    hist = per_account(JOBS["daily_spend_histogram"](spark, odd).collect(), "days")
    assert hist == dict(days)


def test_every_stored_row_is_accounted_for(spark, odd):
    stored = spark.read.parquet(f"{odd}/daily_expenses.parquet").count()
    assert JOBS["row_total"](spark, odd).count() == stored
    assert JOBS["calendar_columns"](spark, odd).count() == stored
    subs = spark.read.parquet(f"{odd}/expense_submissions.parquet").count()
    assert JOBS["validate_entries"](spark, odd).count() == subs
    accepted = JOBS["validate_entries"](spark, odd).filter("accepted").count()
    assert JOBS["union_entries"](spark, odd).count() == stored + accepted
