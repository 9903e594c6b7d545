"""Saved budgets against actual spending, and the latest saved rows.

Budget tables are append-only: a date or week may be saved more than once, and the
row with the largest entry id is the one in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.operators.prepare import filter_date_range
from ledgerlens.operators.settings import with_settings
from ledgerlens.operators.timeseries import daily_rollup, weekly_totals


def latest_by_entry(rows: DataFrame, keys, value_cols) -> DataFrame:
    """Per key, the values of the row with the largest ``entry_id``."""
    latest = F.max_by(F.struct(*value_cols), F.col("entry_id"))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def plan_spend(plans: DataFrame, ledger: DataFrame, value_cols, keys=("account_id",)) -> DataFrame:
    """Each plan's values with ``spent``, the ledger spend in its seven days from ``week_start``.

    Plans are expanded to their seven dates and equi-joined with the daily totals on
    ``(account, date)``, so the date-range condition needs no non-equi join and no key
    is hot: a busy account's days spread over all partitions.
    """
    plan_days = plans.select(*keys, "week_start", *value_cols,
                             F.explode(F.sequence("week_start", F.date_add("week_start", 6))).alias("expense_date"))
    daily = daily_rollup(ledger, keys).select(*keys, "expense_date", "total")
    return (plan_days.join(daily, [*keys, "expense_date"], "left")
            .groupBy(*keys, "week_start")
            .agg(*[F.max(c).alias(c) for c in value_cols],
                 LF.money(F.coalesce(F.sum("total"), F.lit(0))).alias("spent")))


def weekly_budget_tracking(weekly_budget: DataFrame, ledger: DataFrame, keys=("account_id",)) -> DataFrame:
    """Spend in each saved plan's seven days (from its ``week_start``) against the plan."""
    plans = latest_by_entry(weekly_budget, [*keys, "week_start"], ["weekly_budget"]) \
        .withColumnRenamed("weekly_budget", "planned")
    spent = plan_spend(plans, ledger, ["planned"], keys)
    planned, used = F.col("planned"), F.col("spent")
    return spent.select(*keys, "week_start", "planned", "spent",
                        LF.money(planned - used).alias("remaining"),
                        F.when(planned > 0, LF.to_double(used) / LF.to_double(planned) * 100).alias("utilisation"),
                        (used > planned).alias("over_budget"))


def daily_budget_tracking(daily_budget: DataFrame, ledger: DataFrame, keys=("account_id",)) -> DataFrame:
    """Each saved daily budget against the account's spend on that date."""
    budgets = latest_by_entry(daily_budget, [*keys, "budget_date"], ["budget_amount"])
    daily = daily_rollup(ledger, keys).select(*keys, F.col("expense_date").alias("budget_date"), "total")
    joined = budgets.join(daily, [*keys, "budget_date"], "left")
    budget, spent = F.col("budget_amount"), LF.money(F.coalesce(F.col("total"), F.lit(0)))
    return joined.select(*keys, "budget_date", budget.alias("budget"), spent.alias("spent"),
                         LF.money(budget - spent).alias("difference"), (spent > budget).alias("over_budget"))


def latest_entries(rows: DataFrame, n: int, columns, keys=("account_id",)) -> DataFrame:
    """Each account's ``n`` rows with the largest entry ids, numbered from 1.

    Spark applies the per-account limit on each partition before the shuffle, so a
    busy account sends at most ``n`` rows per partition.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("entry_id").desc())
    return (rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select(*keys, "position", *[c for c in columns if c not in keys]))


def weekly_burn_history(df: DataFrame, settings: DataFrame | None = None, weekly_budget=None,
                        keys=("account_id",)) -> DataFrame:
    """Each week's spend as a percentage of the account's weekly budget setting."""
    joined = with_settings(weekly_totals(df, keys), settings, keys, weekly_budget=weekly_budget)
    burn = LF.guarded_ratio(F.col("total"), F.col("weekly_budget")) * 100
    return joined.select(*keys, "week_end", "total", "weekly_budget", burn.alias("burn_rate"),
                         (burn > 100).alias("over_budget"))


def weekly_plan_cashflow(weekly_budget: DataFrame, ledger: DataFrame, keys=("account_id",)) -> DataFrame:
    """Each saved weekly plan's cash position: money on hand plus expected income, less
    the spend in the plan's seven days.

    ``funded`` tells whether the money on hand covered the planned budget; both are
    null when a needed amount is null.
    """
    cols = ["money_available", "weekly_budget", "expected_income"]
    plans = latest_by_entry(weekly_budget, [*keys, "week_start"], cols)
    spent = plan_spend(plans, ledger, cols, keys)
    balance = F.col("money_available") + F.col("expected_income") - F.col("spent")
    return spent.select(*keys, "week_start", "money_available", "expected_income",
                        F.col("weekly_budget").alias("planned"), "spent",
                        LF.money(balance).alias("projected_balance"),
                        (F.col("money_available") >= F.col("weekly_budget")).alias("funded"),
                        (balance < 0).alias("short"))


def budget_adherence(daily_budget: DataFrame, ledger: DataFrame, start, end, keys=("account_id",)) -> DataFrame:
    """Per account over ``start..end``: budgeted days, days over budget and the share kept.

    A day counts when its latest saved budget is not null; ``adherence_pct`` is the
    percentage of those days spent within budget.
    """
    budgets = filter_date_range(daily_budget, start, end, "budget_date")
    days = daily_budget_tracking(budgets, filter_date_range(ledger, start, end), keys).filter(F.col("budget").isNotNull())
    per = days.groupBy(*keys).agg(F.count(F.lit(1)).alias("budget_days"),
                                  F.count(F.when(F.col("over_budget"), F.lit(1))).alias("over_days"),
                                  LF.money(F.sum("budget")).alias("budgeted"),
                                  LF.money(F.sum("spent")).alias("spent"))
    kept = LF.to_double(F.col("budget_days") - F.col("over_days")) / F.col("budget_days") * 100
    return per.select(*keys, "budget_days", "over_days", "budgeted", "spent", kept.alias("adherence_pct"))
