"""Saved budgets against spending, on small hand-checked tables."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import budgets as BU
from ledgerlens.schema import EXPENSES, TABLES

D = dt.date


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def expenses(spark, rows):
    return spark.createDataFrame([(a, e, d, money(t), money(f), money(0), money(0), None) for a, e, d, t, f in rows],
                                 EXPENSES)


def test_weekly_plans_use_latest_entry_and_any_weekday(spark):
    plans = spark.createDataFrame([(1, 1, D(2024, 1, 3), money(500), money(100), money(50)),
                                   (1, 2, D(2024, 1, 3), money(400), money(120), money(0)),
                                   (1, 3, D(2024, 1, 20), money(10), None, money(0))], TABLES["weekly_budget"])
    ledger = expenses(spark, [(1, 1, D(2024, 1, 2), 99, 0),      # before the plan week
                              (1, 2, D(2024, 1, 3), 30, 10),     # Wednesday: first day of the plan
                              (1, 3, D(2024, 1, 9), 50, 0),      # last day of the plan
                              (1, 4, D(2024, 1, 10), 7, 0)])     # after it
    track = {r["week_start"]: r for r in BU.weekly_budget_tracking(plans, ledger).collect()}
    jan3 = track[D(2024, 1, 3)]
    assert (jan3["planned"], jan3["spent"], jan3["remaining"], jan3["utilisation"], jan3["over_budget"]) == \
        (money(120), money(90), money(30), 75.0, False)
    jan20 = track[D(2024, 1, 20)]
    assert (jan20["planned"], jan20["spent"], jan20["utilisation"], jan20["over_budget"]) == (None, money(0), None, None)
    cash = {r["week_start"]: r for r in BU.weekly_plan_cashflow(plans, ledger).collect()}
    assert (cash[D(2024, 1, 3)]["projected_balance"], cash[D(2024, 1, 3)]["funded"]) == (money(310), True)
    assert cash[D(2024, 1, 20)]["funded"] is None


def test_daily_budgets_and_adherence(spark):
    budgets = spark.createDataFrame([(1, 1, D(2024, 1, 1), money(20)), (1, 2, D(2024, 1, 1), money(10)),
                                     (1, 3, D(2024, 1, 2), money(50)), (1, 4, D(2024, 1, 3), None),
                                     (1, 5, D(2024, 2, 1), money(1))], TABLES["daily_budget"])
    ledger = expenses(spark, [(1, 1, D(2024, 1, 1), 8, 4), (1, 2, D(2024, 1, 3), 5, 0), (1, 3, D(2024, 1, 5), 9, 0)])
    track = {r["budget_date"]: r for r in BU.daily_budget_tracking(budgets, ledger).collect()}
    assert (track[D(2024, 1, 1)]["budget"], track[D(2024, 1, 1)]["spent"], track[D(2024, 1, 1)]["over_budget"]) == \
        (money(10), money(12), True)
    assert (track[D(2024, 1, 2)]["difference"], track[D(2024, 1, 3)]["over_budget"]) == (money(50), None)
    assert D(2024, 1, 5) not in track
    adh = BU.budget_adherence(budgets, ledger, "2024-01-01", "2024-01-31").collect()[0]
    assert (adh["budget_days"], adh["over_days"], adh["budgeted"], adh["spent"], adh["adherence_pct"]) == \
        (2, 1, money(60), money(12), 50.0)
