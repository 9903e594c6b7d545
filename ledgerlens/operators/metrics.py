"""Headline figures per account: KPIs, daily statistics, burn rate, period change, profile.

All figures come from one pass over the daily rollup with range-conditional sums, so a
dashboard row costs one scan of the ledger and two small shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import as_date
from ledgerlens.operators.prepare import (bound, current_week_bounds, filter_date_range,
                                          in_range, previous_period)
from ledgerlens.operators.settings import with_settings
from ledgerlens.operators.timeseries import daily_rollup


def _sum_if(cond: Column, c: str) -> Column:
    return F.sum(F.when(cond, F.col(c)))


def account_figures(daily: DataFrame, start, end, as_of=None, keys=("account_id",)) -> DataFrame:
    """Per-account figures over ``start..end`` from a daily rollup covering it.

    ``daily`` may hold more dates (the previous period); only dates in the range count
    towards the range figures, and accounts without a date in the range are dropped.
    ``start`` and ``end`` may be columns of ``daily`` when each account has its own range.
    """
    r = in_range(start, end)
    aggs = [
        LF.money(_sum_if(r, "total")).alias("total_spend"),
        _sum_if(r, "entries").alias("transactions_count"),
        F.count(F.when(r, F.lit(1))).alias("total_days"),
        LF.money(F.max(F.when(r, F.col("total")))).alias("max_daily"),
        LF.money(F.min(F.when(r, F.col("total")))).alias("min_daily"),
        _sum_if(r, "total_sq").alias("_total_sq"),
    ]
    if as_of is not None:
        monday, sunday = current_week_bounds(as_of)
        week = r & in_range(monday, sunday)
        aggs.append(LF.money(F.coalesce(_sum_if(week, "total"), LF.zero())).alias("weekly_spend"))
    prev = in_range(*previous_bounds(start, end))
    aggs.append(LF.money(F.coalesce(_sum_if(prev, "total"), LF.zero())).alias("previous_spend"))
    figures = daily.groupBy(*keys).agg(*aggs).filter(F.col("total_days") > 0)
    return figures.withColumns({
        "avg_daily": F.expr("CAST(total_spend AS DOUBLE) / total_days"),
        "volatility": LF.sample_sd("transactions_count", "total_spend", "_total_sq"),
    }).drop("_total_sq")


def previous_bounds(start, end):
    """Previous-period bounds as columns or literals, matching ``start`` and ``end``."""
    if isinstance(start, Column) or isinstance(end, Column):
        s, e = bound(start), bound(end)
        return F.date_sub(s, F.datediff(e, s)), F.date_sub(s, 1)
    return previous_period(start, end)


def figures_scan(ledger: DataFrame, start, end, with_previous: bool = False) -> DataFrame:
    """The ledger rows needed for the range figures (and the previous period)."""
    lo = as_date(start)
    if with_previous:
        lo = min(lo, previous_period(start, end)[0])
    return filter_date_range(ledger, lo, end)


def spend_kpis(df: DataFrame, start, end, keys=("account_id",)) -> DataFrame:
    """Total spend, entries, distinct dates and volatility of entry totals."""
    figures = account_figures(daily_rollup(df, keys), start, end, keys=keys)
    return figures.select(*keys, "total_spend", "transactions_count", "total_days", "volatility")


def daily_spend_stats(df: DataFrame, start, end, keys=("account_id",)) -> DataFrame:
    """Mean, highest and lowest daily spend over dates with rows."""
    figures = account_figures(daily_rollup(df, keys), start, end, keys=keys)
    return figures.select(*keys, "avg_daily", "max_daily", "min_daily")


def with_burn_rate(figures: DataFrame) -> DataFrame:
    """``burn_rate = weekly_spend / weekly_budget * 100``, or 0 for a budget of 0."""
    return figures.withColumn(
        "burn_rate", LF.guarded_ratio(F.col("weekly_spend"), F.col("weekly_budget")) * 100)


def burn_rate(df: DataFrame, start, end, as_of, settings: DataFrame | None = None,
              weekly_budget=None, keys=("account_id",)) -> DataFrame:
    """Spend in the week of ``as_of`` (within the range) against the weekly budget."""
    figures = account_figures(daily_rollup(df, keys), start, end, as_of, keys)
    figures = with_burn_rate(with_settings(figures, settings, keys, weekly_budget=weekly_budget))
    return figures.select(*keys, "weekly_budget", "weekly_spend", "burn_rate")


def profile_label(burn: Column, volatility: Column, avg_daily: Column) -> Column:
    """First rule that holds: Overspending, Near Limit, Volatile, Frugal, else Balanced."""
    return (F.when(LF.exceeds(burn, 120), "Overspending")
            .when(LF.exceeds(burn, 90), "Near Limit")
            .when(LF.exceeds(volatility, avg_daily * 0.7), "Volatile")
            .when(avg_daily < 20, "Frugal")
            .otherwise("Balanced"))


def with_period_change(figures: DataFrame) -> DataFrame:
    change = F.col("total_spend") - F.col("previous_spend")
    return figures.withColumns({
        "spend_change": LF.money(change),
        "spend_change_pct": F.when(F.col("previous_spend") > 0,
                                   LF.to_double(change) / LF.to_double(F.col("previous_spend")) * 100)
                             .otherwise(F.lit(0.0)),
    })


def period_comparison(ledger: DataFrame, start, end, keys=("account_id",)) -> DataFrame:
    """The range's spend against the period just before it, read from the whole ledger."""
    scan = figures_scan(ledger, start, end, with_previous=True)
    figures = with_period_change(account_figures(daily_rollup(scan, keys), start, end, keys=keys))
    p_start, p_end = previous_period(start, end)
    return figures.select(*keys, F.col("total_spend").alias("current_spend"),
                          F.lit(p_start).alias("previous_start"), F.lit(p_end).alias("previous_end"),
                          "previous_spend", "spend_change", "spend_change_pct")


def dashboard_figures(ledger: DataFrame, start, end, as_of, settings: DataFrame | None = None,
                      weekly_budget=None, keys=("account_id",)) -> DataFrame:
    """Every headline figure of the dashboard, one row per account with a range row."""
    scan = figures_scan(ledger, start, end, with_previous=True)
    figures = account_figures(daily_rollup(scan, keys), start, end, as_of, keys)
    figures = with_burn_rate(with_settings(figures, settings, keys, weekly_budget=weekly_budget))
    figures = with_period_change(figures)
    return figures.withColumn("profile", profile_label(F.col("burn_rate"), F.col("volatility"),
                                                       F.col("avg_daily")))


def dashboard_overview(ledger: DataFrame, start, end, as_of, settings: DataFrame | None = None,
                       weekly_budget=None, keys=("account_id",)) -> DataFrame:
    """The dashboard's headline row per account."""
    return dashboard_figures(ledger, start, end, as_of, settings, weekly_budget, keys).select(
        *keys, "total_spend", "transactions_count", "total_days", "avg_daily", "max_daily",
        "volatility", "weekly_spend", "burn_rate", "previous_spend", "spend_change",
        "spend_change_pct", "profile")


def spending_profile(df: DataFrame, start, end, as_of, settings: DataFrame | None = None,
                     weekly_budget=None, keys=("account_id",)) -> DataFrame:
    """The spending-behaviour label with the figures that decide it."""
    figures = account_figures(daily_rollup(df, keys), start, end, as_of, keys)
    figures = with_burn_rate(with_settings(figures, settings, keys, weekly_budget=weekly_budget))
    return figures.select(*keys, "burn_rate", "volatility", "avg_daily",
                          profile_label(F.col("burn_rate"), F.col("volatility"),
                                        F.col("avg_daily")).alias("profile"))
