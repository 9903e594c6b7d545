"""Budgets to come, judged by each account's recent weeks.

An account's weeks run from its first one with entries in the period, so that a new account is
not judged by weeks before it began; later weeks without entries count as 0. They are few, so
each account's weeks fit into one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import CATEGORIES, as_date
from ledgerlens.operators.prepare import current_week_bounds, filter_date_range, in_range
from ledgerlens.operators.settings import with_settings
from ledgerlens.operators.timeseries import daily_rollup

BUDGET_STEP = 50  # the dashboard sets budgets in these steps


def complete_weeks(as_of, weeks: int) -> tuple[dt.date, dt.date]:
    """First and last day of the last ``weeks`` Monday-to-Sunday weeks that end on or before ``as_of``."""
    day = as_date(as_of)
    sunday = day - dt.timedelta(days=(day.weekday() + 1) % 7)
    return sunday - dt.timedelta(days=7 * weeks - 1), sunday


def weeks_before(as_of, weeks: int) -> tuple[dt.date, dt.date]:
    """First and last day of the ``weeks`` weeks before the one that holds ``as_of``."""
    monday, _ = current_week_bounds(as_of)
    return monday - dt.timedelta(days=7 * weeks), monday - dt.timedelta(days=1)


def week_count(first_week: str, last: dt.date) -> Column:
    """Number of weeks from the one that ends on ``first_week`` to the one that ends on ``last``."""
    return (F.datediff(F.lit(last), first_week) / 7).cast("int") + 1


def suggest_budgets(ledger: DataFrame, settings: DataFrame | None, as_of, weeks: int = 12, keys=("account_id",)) -> DataFrame:
    """A weekly budget per category: the median of the account's recent weeks, raised to a multiple of 50.

    For an even number of weeks the median is the mean of the middle two. ``suggested_budget`` is the
    sum of the four, beside the ``current_budget``.
    """
    first, last = complete_weeks(as_of, weeks)
    daily = daily_rollup(filter_date_range(ledger, first, last), keys)
    weekly = daily.groupBy(*keys, LF.week_end(F.col("expense_date")).alias("week_end")).agg(*[F.sum(c).alias(c) for c in CATEGORIES])
    accounts = weekly.groupBy(*keys).agg(F.min("week_end").alias("first_week"), *[F.collect_list(c).alias(c) for c in CATEGORIES])
    accounts = accounts.withColumn("n", week_count("first_week", last))

    def suggestion(category: str) -> Column:
        empty = F.array_repeat(F.lit(0).cast("decimal(28,2)"), F.col("n") - F.size(category))
        spent = F.sort_array(F.concat(F.col(category).cast("array<decimal(28,2)>"), empty))
        middle = F.element_at(spent, F.floor((F.col("n") + 1) / 2).cast("int")) + F.element_at(spent, F.floor(F.col("n") / 2).cast("int") + 1)
        return (F.ceil(middle / (2 * BUDGET_STEP)) * BUDGET_STEP).cast("bigint").alias(category)

    suggested = accounts.select(*keys, *map(suggestion, CATEGORIES))
    suggested = suggested.withColumn("suggested_budget", sum((F.col(c) for c in CATEGORIES[1:]), F.col(CATEGORIES[0])))
    return with_settings(suggested, settings, keys, weekly_budget=None).withColumnRenamed("weekly_budget", "current_budget")


def week_budget_outlook(ledger: DataFrame, settings: DataFrame | None, as_of, weeks: int = 12, keys=("account_id",)) -> DataFrame:
    """How likely each account is to exceed its weekly budget, had this week the rest of each recent one.

    A past week's rest is its spend on the weekdays after that of ``as_of``. ``expected`` adds the mean
    rest to what is ``spent`` this week so far, and ``chance_over`` is the share of past weeks whose
    rest would take the spend above the budget. A budget of 0 is never exceeded.
    """
    day = as_date(as_of)
    monday, _ = current_week_bounds(day)
    first, last = weeks_before(day, weeks)
    daily = daily_rollup(filter_date_range(ledger, first, day), keys).select(*keys, "expense_date", "total")
    past, later = in_range(first, last), F.weekday("expense_date") > day.weekday()
    weekly = daily.groupBy(*keys, LF.week_end(F.col("expense_date")).alias("week_end")).agg(
        F.coalesce(F.sum(F.when(past & later, F.col("total"))), LF.zero()).alias("rest"),
        F.coalesce(F.sum(F.when(in_range(monday, day), F.col("total"))), LF.zero()).alias("spent"))
    before = F.col("week_end") <= F.lit(last)
    accounts = weekly.groupBy(*keys).agg(
        F.min(F.when(before, F.col("week_end"))).alias("first_week"), LF.money(F.sum("spent")).alias("spent"),
        F.sum("rest").alias("rest"), F.collect_list(F.when(before, F.col("rest"))).alias("rests")).where("first_week IS NOT NULL")
    accounts = with_settings(accounts.withColumn("past_weeks", week_count("first_week", last)), settings, keys, weekly_budget=None)
    over = F.size(F.filter("rests", lambda rest: F.col("spent") + rest > F.col("weekly_budget")))
    empty = F.when(F.col("spent") > F.col("weekly_budget"), F.col("past_weeks") - F.size("rests")).otherwise(0)
    accounts = accounts.withColumn("weeks_over", F.when(F.col("weekly_budget") > 0, over + empty).otherwise(0).cast("int"))
    return accounts.select(
        *keys, "weekly_budget", "spent",
        (LF.to_double(F.col("spent") * F.col("past_weeks") + F.col("rest")) / F.col("past_weeks")).alias("expected"),
        "past_weeks", "weeks_over", (F.col("weeks_over") / F.col("past_weeks")).alias("chance_over"))
