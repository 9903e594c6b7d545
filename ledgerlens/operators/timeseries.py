"""Daily, weekly and monthly series with running and moving windows.

The daily rollup is the shared intermediate of most views: one row per account and
date with the entry count, total, sum of squared row totals and category sums. It is
an ordinary grouped aggregate, so Spark combines rows map-side before the shuffle and
an account's size after it is bounded by its number of days, however many entries a
busy account holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import CATEGORIES
from ledgerlens.operators.prepare import with_row_total


def rollup(df: DataFrame, by=(), keys=("account_id",), categories=CATEGORIES) -> DataFrame:
    """Per key and ``by`` columns: ``entries``, ``total``, ``total_sq`` and category sums.

    ``by`` may name columns of ``df`` or give ``(name, Column)`` pairs computed per row.
    ``df`` may be ledger rows or an earlier rollup (it then has ``entries`` and
    ``total_sq``), whose counts and sums are added up, so every view built on a rollup
    can also start from a rollup that was computed once and stored.
    """
    if {"entries", "total_sq"} <= set(df.columns):
        names = [item[0] if isinstance(item, tuple) else item for item in by]
        df = df.withColumns({item[0]: item[1] for item in by if isinstance(item, tuple)})
        aggs = ["sum(entries) AS entries", "CAST(sum(total) AS DECIMAL(18,2)) AS total", "sum(total_sq) AS total_sq"]
        aggs += [f"CAST(sum({c}) AS DECIMAL(18,2)) AS {c}" for c in categories]
        return df.groupBy(*keys, *names).agg(*[F.expr(a) for a in aggs])
    if "total" not in df.columns:
        df = with_row_total(df, categories)
    names = []
    for item in by:
        if isinstance(item, tuple):
            df = df.withColumn(item[0], item[1])
            names.append(item[0])
        else:
            names.append(item)
    aggs = ["count(1) AS entries", "CAST(sum(total) AS DECIMAL(18,2)) AS total", "sum(total * total) AS total_sq"]
    aggs += [f"CAST(sum(coalesce({c}, CAST(0 AS DECIMAL(18,2)))) AS DECIMAL(18,2)) AS {c}" for c in categories]
    return df.groupBy(*keys, *names).agg(*[F.expr(a) for a in aggs])


def daily_rollup(df: DataFrame, keys=("account_id",), categories=CATEGORIES) -> DataFrame:
    """Per account and date: ``entries``, ``total``, ``total_sq`` and category sums."""
    return rollup(df, ["expense_date"], keys, categories)


def daily_totals(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Total spend per account and date that has rows."""
    return daily_rollup(df, keys).select(*keys, "expense_date", "total")


def daily_category_totals(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Per account and date: each category's sum (nulls as 0) and their total."""
    return daily_rollup(df, keys).select(*keys, "expense_date", *CATEGORIES, "total")


def fill_gaps(series: DataFrame, date_col: str, step_days: int, keys=("account_id",),
              values=("total",), counts=(), carry=()) -> DataFrame:
    """Insert the missing dates between each account's observed dates, with zeros.

    Each observed row is expanded to itself plus the empty dates up to the next observed
    one (found with ``lead``), so the series is filled in one window pass over the
    account's rows: no calendar table, no join, and the input is read once. ``carry``
    columns keep their value on filled rows (per-account constants); other columns are
    null there; ``observed`` tells the two apart.
    """
    part = ", ".join(keys)
    with_next = series.withColumn("_next", F.expr(f"lead({date_col}) OVER (PARTITION BY {part} ORDER BY {date_col})"))
    others = [c for c in series.columns if c not in (*keys, date_col)]
    exploded = with_next.selectExpr(
        *keys, date_col, *others,
        f"explode(sequence({date_col}, coalesce(date_sub(_next, {step_days}), {date_col}), "
        f"interval {step_days} days)) AS _d")
    hit = f"_d = {date_col}"

    def value(c):
        if c in values:
            return f"CASE WHEN {hit} THEN {c} ELSE CAST(0 AS DECIMAL(18,2)) END AS {c}"
        if c in counts:
            return f"CASE WHEN {hit} THEN {c} ELSE CAST(0 AS BIGINT) END AS {c}"
        if c in carry:
            return c
        return f"CASE WHEN {hit} THEN {c} END AS {c}"

    return exploded.selectExpr(*keys, f"_d AS {date_col}", *[value(c) for c in others], f"{hit} AS observed")


def fill_daily_gaps(daily: DataFrame, keys=("account_id",)) -> DataFrame:
    """Every date from an account's first to last observed date, 0 on empty dates.

    The calendar spans observed dates, not the requested bounds, so cut the ledger to
    a range first: a mistyped year would otherwise stretch it over centuries.
    """
    return fill_gaps(daily.select(*keys, "expense_date", "total"), "expense_date", 1, keys)


def _by_date(keys):
    return Window.partitionBy(*keys).orderBy("expense_date")


def cumulative_spend(daily: DataFrame, keys=("account_id",)) -> DataFrame:
    """Running total of daily spend over the account's dates with rows."""
    w = _by_date(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(*keys, "expense_date", "total",
                        LF.money(F.sum("total").over(w)).alias("cumulative"))


def moving_average(daily: DataFrame, n: int = 7, keys=("account_id",),
                   name: str = "moving_avg") -> DataFrame:
    """Mean of each date's total and up to ``n - 1`` earlier dates with rows."""
    w = _by_date(keys).rowsBetween(-(n - 1), Window.currentRow)
    avg = LF.to_double(F.sum("total").over(w)) / F.count(F.lit(1)).over(w)
    return daily.select(*keys, "expense_date", "total", avg.alias(name))


def daily_timeline(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Per account and date: category sums, total, running total and 7-point average."""
    daily = daily_rollup(df, keys)
    run = _by_date(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last7 = _by_date(keys).rowsBetween(-6, Window.currentRow)
    return daily.select(
        *keys, "expense_date", *CATEGORIES, "total",
        LF.money(F.sum("total").over(run)).alias("cumulative"),
        (LF.to_double(F.sum("total").over(last7)) / F.count(F.lit(1)).over(last7)).alias("moving_avg_7"))


def _weekly_rollup(df: DataFrame, keys) -> DataFrame:
    return rollup(df, [("week_end", LF.week_end(F.col("expense_date")))], keys)


def _fill_weeks(weekly: DataFrame, keys, value_cols, count_cols=()) -> DataFrame:
    filled = fill_gaps(weekly, "week_end", 7, keys, values=value_cols, counts=count_cols)
    return filled.select(*keys, "week_end", *value_cols, *count_cols)


def weekly_totals(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Spend and entries per Monday-to-Sunday week labelled by its Sunday, empty weeks 0."""
    weekly = _weekly_rollup(df, keys).select(*keys, "week_end", "total", "entries")
    return _fill_weeks(weekly, keys, ["total"], ["entries"])


def weekly_category_totals(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Per week (labelled by its Sunday): each category's sum and the total, empty weeks 0."""
    weekly = _weekly_rollup(df, keys).select(*keys, "week_end", *CATEGORIES, "total")
    return _fill_weeks(weekly, keys, [*CATEGORIES, "total"])


def unpivot_categories(wide: DataFrame, ids) -> DataFrame:
    """One ``(category, position, amount)`` row per category of each wide row."""
    cells = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(i + 1).alias("position"),
                               F.coalesce(F.col(c), LF.zero()).alias("amount"))
                      for i, c in enumerate(CATEGORIES)])
    return wide.select(*ids, F.inline(cells))


def weekly_category_trend(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Weekly category spend in long form, four rows per account and week."""
    wide = weekly_category_totals(df, keys)
    return unpivot_categories(wide, [*keys, "week_end"]).select(*keys, "week_end", "category", "amount")


def week_over_week(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Change from the week before the last to the last week, for 3 or more weeks."""
    weekly = weekly_totals(df, keys)
    by_week = Window.partitionBy(*keys).orderBy("week_end")
    whole = Window.partitionBy(*keys)
    ranked = weekly.select(*keys, "week_end", "total",
                           F.lag("total").over(by_week).alias("previous_total"),
                           F.count(F.lit(1)).over(whole).alias("_weeks"),
                           F.max("week_end").over(whole).alias("_last"))
    last = ranked.filter((F.col("_weeks") >= 3) & (F.col("week_end") == F.col("_last")))
    change = F.when(F.col("previous_total") > 0,
                    LF.to_double(F.col("total") - F.col("previous_total"))
                    / LF.to_double(F.col("previous_total")) * 100).otherwise(F.lit(0.0))
    return last.select(*keys, F.col("week_end").alias("last_week_end"),
                       F.col("total").alias("last_total"), "previous_total",
                       change.alias("change_pct"))


def monthly_totals(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Spend and entries per account and calendar month with rows."""
    monthly = rollup(df, [("month_start", LF.month_start(F.col("expense_date")))], keys)
    return monthly.select(*keys, "month_start", "total", "entries")
