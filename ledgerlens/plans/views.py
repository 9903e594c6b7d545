"""Dashboard views over a date range: ledger preparation, series, figures, breakdowns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import (CUSTOM, DEFAULT_AS_OF, DEFAULT_END, DEFAULT_PRESET, DEFAULT_SENSITIVITY, DEFAULT_START,
                               DEFAULT_WEEKLY_BUDGET, PRESET_DAYS, as_date)
from ledgerlens.operators import breakdowns as B
from ledgerlens.operators import metrics as M
from ledgerlens.operators import prepare as P
from ledgerlens.operators import timeseries as TS
from ledgerlens import functions as LF
from ledgerlens.operators.anomalies import with_zscores
from ledgerlens.sources.tables import read_ledger, read_settings

S, E, A = DEFAULT_START, DEFAULT_END, DEFAULT_AS_OF


def ranged(spark: SparkSession, root: str, start, end) -> DataFrame:
    """The ledger cut to ``start..end``; the filter reaches the Parquet scan."""
    return read_ledger(spark, root, start, end)


def with_previous(spark: SparkSession, root: str, start, end) -> DataFrame:
    """The ledger cut to the range and the period just before it."""
    return read_ledger(spark, root, min(P.previous_period(start, end)[0], as_date(start)), end)


def prepared_ledger(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Range rows with ``total`` and calendar columns."""
    return P.prepared_ledger(ranged(spark, root, start, end), start, end)


def row_total(spark: SparkSession, root: str) -> DataFrame:
    """Each stored row's total over the whole ledger."""
    return P.row_total(read_ledger(spark, root))


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Calendar columns, with year and day, for every stored row."""
    df = P.calendar_columns(read_ledger(spark, root), extended=True)
    return df.select("account_id", "entry_id", "expense_date", "day_name", "day_of_week", "week_number",
                     "month", "month_name", "is_weekend", "year", "day")


def filter_date_range(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Stored rows with ``start <= expense_date <= end``."""
    return P.filter_date_range(ranged(spark, root, start, end), start, end)


def current_week_entries(spark: SparkSession, root: str, start=S, end=E, as_of=A) -> DataFrame:
    """Range rows in the Monday-to-Sunday week of ``as_of``."""
    return P.current_week_entries(ranged(spark, root, start, end), as_of)


def previous_period_entries(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Whole-ledger rows of the period just before the range."""
    return P.previous_period_entries(with_previous(spark, root, start, end), start, end)


def daily_totals(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Spend per account and date with rows in the range."""
    return TS.daily_totals(ranged(spark, root, start, end))


def daily_category_totals(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Per account and date: each category's spend (nulls as 0) and the total."""
    return TS.daily_category_totals(ranged(spark, root, start, end))


def fill_daily_gaps(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Every date from each account's first to last observed date in the range, 0 where empty."""
    return TS.fill_daily_gaps(TS.daily_totals(ranged(spark, root, start, end)))


def cumulative_spend(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Running total of daily spend per account, on dates with rows."""
    return TS.cumulative_spend(TS.daily_totals(ranged(spark, root, start, end)))


def moving_average(spark: SparkSession, root: str, start=S, end=E, n: int = 7) -> DataFrame:
    """Mean of each date's spend and up to ``n - 1`` earlier dates with rows."""
    return TS.moving_average(TS.daily_totals(ranged(spark, root, start, end)), n)


def daily_timeline(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """The timeline per account and date: category spend, total, running total, 7-point average."""
    return TS.daily_timeline(ranged(spark, root, start, end))


def weekly_totals(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Spend and entries per Monday-to-Sunday week (labelled by its Sunday), empty weeks 0."""
    return TS.weekly_totals(ranged(spark, root, start, end))


def weekly_category_totals(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Per week: each category's spend and the total, empty weeks included."""
    return TS.weekly_category_totals(ranged(spark, root, start, end))


def weekly_category_trend(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Weekly category spend in long form, four rows per account and week."""
    return TS.weekly_category_trend(ranged(spark, root, start, end))


def week_over_week(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Change from the week before the last to the last week, for accounts with 3+ weeks."""
    return TS.week_over_week(ranged(spark, root, start, end))


def monthly_totals(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Spend and entries per account and calendar month with rows."""
    return TS.monthly_totals(ranged(spark, root, start, end))


def spend_kpis(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Total spend, entries, distinct dates and volatility of entry totals per account."""
    return M.spend_kpis(ranged(spark, root, start, end), start, end)


def daily_spend_stats(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Mean, highest and lowest daily spend over the dates with rows."""
    return M.daily_spend_stats(ranged(spark, root, start, end), start, end)


def burn_rate(spark: SparkSession, root: str, start=S, end=E, as_of=A, weekly_budget=None) -> DataFrame:
    """Spend in the week of ``as_of`` against each account's weekly budget setting."""
    return M.burn_rate(ranged(spark, root, start, end), start, end, as_of,
                       read_settings(spark, root), weekly_budget)


def period_comparison(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """The range's spend against the period just before it, from the whole ledger."""
    return M.period_comparison(with_previous(spark, root, start, end), start, end)


def spending_profile(spark: SparkSession, root: str, start=S, end=E, as_of=A, weekly_budget=None) -> DataFrame:
    """Each account's spending-behaviour label with the figures that decide it."""
    return M.spending_profile(ranged(spark, root, start, end), start, end, as_of,
                              read_settings(spark, root), weekly_budget)


def dashboard_overview(spark: SparkSession, root: str, start=S, end=E, as_of=A, weekly_budget=None) -> DataFrame:
    """The dashboard's headline row per account."""
    return M.dashboard_overview(with_previous(spark, root, start, end), start, end, as_of,
                                read_settings(spark, root), weekly_budget)


def weekday_profile(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Entries, total and mean entry total per account and observed weekday."""
    return B.weekday_profile(ranged(spark, root, start, end))


def category_totals(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """The range's spend in each of the four categories per account, zeros included."""
    return B.category_totals(ranged(spark, root, start, end))


def category_share(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Each category's percentage of the account's spend, unrounded and to one decimal."""
    return B.category_share(ranged(spark, root, start, end))


def daily_spend_histogram(spark: SparkSession, root: str, start=S, end=E, bins: int = 20) -> DataFrame:
    """Days per twentieth of each account's daily-spend span."""
    return B.daily_spend_histogram(ranged(spark, root, start, end), bins)


def calendar_heatmap(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """Spend by weekday and ISO week number per account, long form."""
    return B.calendar_heatmap(ranged(spark, root, start, end))


def calendar_heatmap_wide(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """The weekday-by-ISO-week spend matrix: seven rows per account, one column per week."""
    return B.calendar_heatmap_wide(ranged(spark, root, start, end))


def own_range_rows(spark: SparkSession, root: str, settings: DataFrame, as_of) -> DataFrame:
    """Ledger rows that hold each account's own range.

    Presets reach back half a year or to 1 January. Custom ranges can begin anywhere, so only accounts that
    have one are read from there on; the others' older rows go before any shuffle.
    """
    day = as_date(as_of)
    earliest = min(P.default_range(day)[0], day - dt.timedelta(days=max(PRESET_DAYS.values())), dt.date(day.year, 1, 1))
    custom = settings.where(F.col("date_preset") == CUSTOM).where("custom_start IS NOT NULL AND custom_end IS NOT NULL")
    first, last = custom.agg(F.min("custom_start"), F.max("custom_end")).first()
    usual = read_ledger(spark, root, earliest, day)
    if first is None:
        return usual
    own = read_ledger(spark, root, first, last).join(custom.select("account_id"), "account_id", "left_semi")
    return usual.join(custom.select("account_id"), "account_id", "left_anti").unionByName(own)


def own_range_daily(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Daily rollup of each account's rows inside its own preset range.

    Each daily row is joined to its account's settings row (one per account, so the join cannot
    fan out) and kept when its date lies in that account's range. Accounts without settings use
    the defaults.
    """
    settings = read_settings(spark, root)
    daily = TS.daily_rollup(own_range_rows(spark, root, settings, as_of))
    wanted = settings.select("account_id", "date_preset", "custom_start", "custom_end",
                             "budget_per_week", "sensitivity")
    joined = daily.join(wanted, "account_id", "left")
    ranged_ = P.resolve_date_range(joined, as_of, keep=True).withColumns({
        "date_preset": F.coalesce("date_preset", F.lit(DEFAULT_PRESET)),
        "weekly_budget": F.coalesce("budget_per_week", F.lit(DEFAULT_WEEKLY_BUDGET)).cast("int"),
        "sensitivity": F.coalesce("sensitivity", F.lit(DEFAULT_SENSITIVITY)).cast("int"),
    })
    return ranged_.filter(F.col("expense_date").between(F.col("start_date"), F.col("end_date")))


def filter_date_preset(spark: SparkSession, root: str, as_of=A) -> DataFrame:
    """Each account's saved preset resolved to a range ending at ``as_of``, with its rows and spend."""
    daily = own_range_daily(spark, root, as_of)
    return (daily.groupBy("account_id", "date_preset", "start_date", "end_date")
            .agg(F.sum("entries").alias("entries"), F.sum("total").cast("decimal(18,2)").alias("total_spend")))


def account_dashboards(spark: SparkSession, root: str, as_of=A) -> DataFrame:
    """Every account's headline over its own preset range, budget and sensitivity.

    One pass: the per-account daily rows are gap-filled and scored in a window over the
    account, and every figure, including the anomaly count, is then one grouped
    aggregate over the same partitions.
    """
    carry = ["start_date", "end_date", "weekly_budget", "sensitivity"]
    daily = own_range_daily(spark, root, as_of).select("account_id", "expense_date", "entries", "total",
                                                       "total_sq", *carry)
    series = TS.fill_gaps(daily, "expense_date", 1, values=("total",), counts=("entries",), carry=carry)
    scored = with_zscores(series)
    monday, sunday = P.current_week_bounds(as_of)
    observed = F.col("observed")
    figures = scored.groupBy("account_id").agg(
        *[F.max(c).alias(c) for c in carry],
        LF.money(F.sum("total")).alias("total_spend"),
        F.sum("entries").alias("transactions_count"),
        F.count(F.when(observed, F.lit(1))).alias("total_days"),
        F.sum("total_sq").alias("_total_sq"),
        LF.money(F.coalesce(F.sum(F.when(P.in_range(monday, sunday), F.col("total"))), LF.zero())).alias("weekly_spend"),
        F.count(F.when(LF.exceeds(F.abs(F.col("z")), F.col("sensitivity") / 5.0), F.lit(1))).alias("anomaly_days"))
    figures = figures.withColumns({"avg_daily": F.expr("CAST(total_spend AS DOUBLE) / total_days"),
                                   "volatility": LF.sample_sd("transactions_count", "total_spend", "_total_sq")})
    figures = M.with_burn_rate(figures)
    figures = figures.withColumn("profile", M.profile_label(F.col("burn_rate"), F.col("volatility"),
                                                            F.col("avg_daily")))
    return figures.select("account_id", "start_date", "end_date", "total_spend", "transactions_count", "total_days",
                          "avg_daily", "volatility", "weekly_spend", "burn_rate", "profile", "anomaly_days")

