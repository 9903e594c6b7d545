"""Items, their spend and their runs against plain Python over the stored rows, and hand-checked cases."""

import datetime as dt
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlens.config import CATEGORIES
from ledgerlens.operators import habits, outlook
from ledgerlens.plans import habit_views
from ledgerlens.schema import ACCOUNT_SETTINGS, EXPENSES

DATASETS = ["sf0.01", "odd"]


def item(text):
    return " ".join(unicodedata.normalize("NFKC", text or "").lower().split())


def stored(data_dir, dataset):
    rows = pq.read_table(f"{data_dir}/{dataset}/daily_expenses.parquet").to_pylist()
    for row in rows:
        row |= {c: row[c] or Decimal(0) for c in CATEGORIES} | {"item": item(row["description"])}
        row["total"] = sum(row[c] for c in CATEGORIES)
    return rows


@pytest.mark.parametrize("dataset", DATASETS)
def test_spend_by_description(spark, data_dir, dataset):
    groups = defaultdict(list)
    for row in stored(data_dir, dataset):
        groups[row["account_id"], row["item"]].append(row)
    days = {key: [row["expense_date"] for row in rows] for key, rows in groups.items()}
    want = {(*key, len(rows), sum(row["total"] for row in rows), min(days[key]), max(days[key])) for key, rows in groups.items()}
    assert set(map(tuple, habit_views.spend_by_description(spark, f"{data_dir}/{dataset}").collect())) == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_explain_spend_change(spark, data_dir, dataset):
    periods = [dt.date(2024, 11, 1), dt.date(2024, 11, 30)], [dt.date(2024, 12, 1), dt.date(2024, 12, 31)]
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for row in stored(data_dir, dataset):
        for i, (first, last) in enumerate(periods):
            if first <= row["expense_date"] <= last:
                for place, category in enumerate(CATEGORIES):
                    sums[row["account_id"], place, row["item"]][i] += row[category]
    accounts = defaultdict(list)
    for (account, place, name), (before, now) in sums.items():
        if before > 0 or now > 0:
            accounts[account].append((-abs(now - before), place, name, before, now))
    want = {(account, CATEGORIES[place], name, before, now, now - before, rank)
            for account, rows in accounts.items() for rank, (_, place, name, before, now) in enumerate(sorted(rows), 1)}
    assert set(map(tuple, habit_views.explain_spend_change(spark, f"{data_dir}/{dataset}").collect())) == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_recurring_expenses(spark, data_dir, dataset):
    months = defaultdict(lambda: defaultdict(list))
    for row in stored(data_dir, dataset):
        if row["total"] > 0 and row["item"]:
            months[row["account_id"], row["item"]][row["expense_date"].year * 12 + row["expense_date"].month - 1].append(row["total"])
    want = set()
    for key, paid in months.items():
        for first in (month for month in paid if month - 1 not in paid):
            last = next(month for month in range(first, first + 10**5) if month + 1 not in paid)
            run = [paid[month] for month in range(first, last + 1)]
            if len(run) >= 3:
                sums = list(map(sum, run))
                ends = [dt.date(month // 12, month % 12 + 1, 1) for month in (first, last)]
                want.add((*key, *ends, len(run), sum(map(len, run)), sum(sums), min(sums), max(sums)))
    assert want and set(map(tuple, habit_views.recurring_expenses(spark, f"{data_dir}/{dataset}").collect())) == want


def entries(spark, rows):
    """Ledger rows of (account, date, food, description)."""
    return spark.createDataFrame([(account, i, dt.date.fromisoformat(day), None, food and Decimal(food), None, None, text)
                                  for i, (account, day, food, text) in enumerate(rows)], EXPENSES)


def test_typing_differences_do_not_split_items(spark):
    texts = ["Café  au\tlait", " café au lait\n", "CAFÉ AU LAIT", "cafe au lait", "oﬃce", "Office", None, " \n"]
    found = habits.spend_by_description(entries(spark, [(1, "2024-01-01", "1", text) for text in texts])).collect()
    assert {row["item"]: row.entries for row in found} == {"café au lait": 3, "cafe au lait": 1, "office": 2, "": 2}


def test_recurring_expenses_sum_runs_only_of_items_paid_for_in_enough_months(spark):
    rows = [(1, f"2024-0{month}-01", "1", "Rent") for month in (1, 2, 3, 5)] + [(1, "2024-01-01", "1", "Gift"), (1, "2024-02-01", "1", "gift")]
    found = habits.recurring_expenses(entries(spark, rows))
    assert [(row["item"], row.months) for row in found.collect()] == [("rent", 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    steps = [word for line in plan for word in ("Aggregate", "Filter", "Window", "ArrowEvalPython") if line.lstrip(" :+-").startswith(word)]
    assert steps[:4] == ["Filter", "Aggregate", "Filter", "Window"]  # from the last step to the first
    assert steps.count("ArrowEvalPython") == 1  # each description is brought to one form once


def settings(spark, account, budget):
    return spark.createDataFrame([(account, budget, 5, "Custom", None, None, dt.datetime(2024, 1, 1))], ACCOUNT_SETTINGS)


def test_suggested_budgets_take_the_median_of_all_weeks(spark):
    # 2024-01-28 is a Sunday. Account 1 has the weekly sums 10, 0, 110 and 90: the median is 50, a multiple
    # itself. Account 2 begins later, with 0, 51 and 99; account 3 has entries outside the four weeks only.
    rows = [(1, "2024-01-01", "10", None), (1, "2024-01-15", "100", None), (1, "2024-01-21", "10", None), (1, "2024-01-28", "90", None),
            (2, "2024-01-08", None, None), (2, "2024-01-16", "51", None), (2, "2024-01-22", "99", None),
            (3, "2023-12-31", "70", None), (3, "2024-01-29", "70", None)]
    found = outlook.suggest_budgets(entries(spark, rows), settings(spark, 1, 250), "2024-02-03", weeks=4).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 50, 0, 0, 50, 250), (2, 0, 100, 0, 0, 100, 1000)]


def test_outlook_counts_weeks_whose_rest_would_exceed_the_budget(spark):
    # As of Wednesday 2024-01-24, with 60 spent this week. The three weeks before went on with 50, 0 and 40.
    rows = [(1, "2024-01-03", "500", None), (1, "2024-01-04", "50", None), (1, "2024-01-15", "500", None), (1, "2024-01-21", "40", None),
            (1, "2024-01-22", "60", None), (1, "2024-01-25", "900", None), (2, "2024-01-22", "60", None)]
    found = outlook.week_budget_outlook(entries(spark, rows), settings(spark, 1, 100), "2024-01-24", weeks=3).collect()
    assert list(map(tuple, found)) == [(1, 100, Decimal(60), 90.0, 3, 1, pytest.approx(1 / 3))]
    assert outlook.week_budget_outlook(entries(spark, rows), settings(spark, 1, 50), "2024-01-24", weeks=3).first().weeks_over == 3
    assert outlook.week_budget_outlook(entries(spark, rows), settings(spark, 1, 0), "2024-01-24", weeks=3).first().weeks_over == 0
    assert outlook.week_budget_outlook(entries(spark, rows), None, "2024-01-28", weeks=3).first().expected == 960.0
