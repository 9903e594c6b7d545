"""Category and calendar breakdowns: weekday profile, category totals and shares,
daily-spend histogram and the weekday-by-ISO-week heatmap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import CATEGORIES
from ledgerlens.operators.timeseries import daily_rollup, rollup, unpivot_categories


def weekday_name(day_of_week):
    """Full English name of a weekday number (Monday 0)."""
    # 2024-01-01 is a Monday: adding the weekday number gives a date with that name.
    return LF.day_name(F.date_add(F.lit("2024-01-01").cast("date"), day_of_week))


def weekday_profile(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Per account and observed weekday: entries, total and mean over rows, Monday first."""
    days = rollup(df, [("day_of_week", LF.weekday(F.col("expense_date")))], keys)
    return days.select(*keys, "day_of_week", weekday_name(F.col("day_of_week")).alias("day_name"), "entries",
                       "total", (LF.to_double(F.col("total")) / F.col("entries")).alias("mean"))


def category_sums(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """One wide row per account: each category's sum and the total."""
    return rollup(df, (), keys).select(*keys, *CATEGORIES, "total")


def category_totals(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Four rows per account, one per category in order, zeros included."""
    return unpivot_categories(category_sums(df, keys), list(keys)).select(
        *keys, "category", "position", "amount")


def category_share(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Each category's percentage of the account's spend; null when the spend is 0."""
    wide = category_sums(df, keys)
    long = unpivot_categories(wide, [*keys, "total"])
    share = long.withColumn("share", F.expr("CASE WHEN total != 0 THEN CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) "
                                            "* 100 END"))
    return share.select(*keys, "category", "amount", "share", LF.round_half_even("share", 1).alias("share_rounded"))


def _cents(c):
    return (c * 100).cast("bigint")


def daily_spend_histogram(df: DataFrame, bins: int = 20, keys=("account_id",)) -> DataFrame:
    """Days per equal-width band of daily total, from the account's lowest to highest.

    Bands are numbered from 0 and the last one is closed. The band of a day is found
    in whole cents with integer division, so no rounding moves a day across an edge.
    """
    daily = daily_rollup(df, keys).select(*keys, "expense_date", "total")
    w = Window.partitionBy(*keys)
    ranged = daily.select(*keys, "total", F.min("total").over(w).alias("lo"),
                          F.max("total").over(w).alias("hi"))
    ranged = ranged.withColumns({
        "_offset": (_cents(F.col("total")) - _cents(F.col("lo"))) * bins,
        "_span": _cents(F.col("hi")) - _cents(F.col("lo")),
    })
    band = F.when(F.col("_span") == 0, F.lit(0)).otherwise(
        F.least(F.expr("_offset div _span"), F.lit(bins - 1)))
    counted = (ranged.withColumn("bin", band.cast("int"))
               .groupBy(*keys, "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("days")))
    width = (F.col("hi") - F.col("lo")).cast("decimal(20,2)")
    start = F.col("lo") + F.col("bin").cast("decimal(10,0)") * width / bins
    stop = F.col("lo") + (F.col("bin") + 1).cast("decimal(10,0)") * width / bins
    return counted.select(*keys, "bin", LF.to_double(start).alias("bin_start"),
                          LF.to_double(stop).alias("bin_end"), "days")


def _heatmap_accounts(df: DataFrame, keys) -> DataFrame:
    """One row per account: observed weeks, observed weekdays and a cell map.

    Cells are keyed ``day_of_week * 100 + week_number``; there are at most 7 x 53 of
    them per account however many rows it has, so the per-account lists are bounded.
    """
    cells = rollup(df, [("day_of_week", LF.weekday(F.col("expense_date"))),
                        ("week_number", LF.iso_week(F.col("expense_date")))], keys)
    return (cells.groupBy(*keys)
            .agg(F.array_sort(F.collect_list("week_number")).alias("_weeks"),
                 F.collect_set("day_of_week").alias("_days"),
                 F.map_from_entries(F.collect_list(F.struct(F.col("day_of_week") * 100 + F.col("week_number"),
                                                            F.col("total")))).alias("_cells")))


def _cell(day: F.Column, week: F.Column) -> F.Column:
    """Cell total: 0 when empty on an observed weekday, null for a weekday never used."""
    value = F.coalesce(F.element_at(F.col("_cells"), day * 100 + week), LF.zero())
    return F.when(F.array_contains(F.col("_days"), day), value)


def calendar_heatmap(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Spend by weekday and ISO week number (merged across years), long form.

    Every weekday 0 to 6 appears for each observed week. Empty cells of an observed
    weekday are 0; every cell of a weekday the account never used is null.
    """
    accounts = _heatmap_accounts(df, keys)
    grid = (accounts.withColumn("week_number", F.explode(F.array_distinct("_weeks")))
            .withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6)))))
    return grid.select(*keys, F.col("day_of_week").cast("int").alias("day_of_week"),
                       weekday_name(F.col("day_of_week")).alias("day_name"),
                       F.col("week_number").cast("int").alias("week_number"),
                       LF.money(_cell(F.col("day_of_week"), F.col("week_number"))).alias("total"))


def calendar_heatmap_wide(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """The heatmap as seven weekday rows with one column per ISO week, ``week_01`` to ``week_53``."""
    rows = _heatmap_accounts(df, keys).withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6))))
    rows = rows.withColumn("day_name", weekday_name(F.col("day_of_week")))
    # One SQL expression per week column: the same cell rule as ``_cell``, stated once.
    weeks = [f"CASE WHEN array_contains(_weeks, {w}) AND array_contains(_days, day_of_week) "
             f"THEN CAST(coalesce(element_at(_cells, day_of_week * 100 + {w}), 0) AS DECIMAL(18,2)) END AS week_{w:02d}"
             for w in range(1, 54)]
    return rows.selectExpr(*keys, "CAST(day_of_week AS INT) AS day_of_week", "day_name", *weeks)
