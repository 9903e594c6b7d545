"""Rule-based findings: dominant category, budget alert, trend, peak weekday, weekend ratio.

All thresholds are strict. Each rule returns its numbers beside a message, and the
message figures are rounded as the dashboard prints them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import CATEGORIES, as_date
from ledgerlens.operators.breakdowns import category_sums, weekday_profile
from ledgerlens.operators.metrics import account_figures, with_burn_rate
from ledgerlens.operators.prepare import current_week_bounds, in_range, with_row_total
from ledgerlens.operators.settings import with_settings
from ledgerlens.operators.timeseries import daily_rollup, week_over_week

def dominant_category(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """The top category when it holds strictly more than 40% of a positive spend."""
    wide = category_sums(df, keys).filter(F.col("total") > 0)
    cells = F.array(*[F.struct(F.col(c).alias("amount"), F.lit(-i).alias("neg_pos"),
                               F.lit(c).alias("category")) for i, c in enumerate(CATEGORIES)])
    top = F.array_max(cells)
    share = LF.to_double(top["amount"]) / LF.to_double(F.col("total")) * 100
    found = wide.select(*keys, top["category"].alias("category"), top["amount"].alias("amount"),
                        share.alias("share")).filter(LF.exceeds(F.col("share"), 40))
    return found.select(
        *keys, "category", "amount", "share",
        _category_message("category", "share").alias("message"),
        F.concat(F.lit("Set a budget for "), F.col("category")).alias("suggestion"))


def budget_alert(df: DataFrame, start, end, as_of, settings: DataFrame | None = None,
                 weekly_budget=None, keys=("account_id",)) -> DataFrame:
    """Accounts whose spend in the week of ``as_of`` exceeds the weekly budget.

    ``days_left`` counts ``as_of`` itself (7 on a Monday, 1 on a Sunday).
    ``daily_limit`` subtracts the whole range's spend from the budget.
    """
    days_left = days_left_in_week(as_of)
    figures = account_figures(daily_rollup(df, keys), start, end, as_of, keys)
    figures = with_burn_rate(with_settings(figures, settings, keys, weekly_budget=weekly_budget))
    over = figures.filter(LF.exceeds(F.col("burn_rate"), 100))
    budget = F.col("weekly_budget").cast("decimal(18,2)")
    over = over.withColumn("overspend", LF.money(F.col("weekly_spend") - budget))
    return over.select(
        *keys, "burn_rate", F.lit(days_left).alias("days_left"),
        (LF.to_double(budget - F.col("total_spend")) / days_left).alias("daily_limit"),
        "overspend",
        _budget_message("burn_rate").alias("message"),
        _budget_suggestion("overspend", days_left).alias("suggestion"))


def trend_insight(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """A week-over-week change larger than 10% in either direction."""
    wow = week_over_week(df, keys).filter(LF.exceeds(F.abs(F.col("change_pct")), 10))
    return wow.select(
        *keys, "change_pct", _direction("change_pct").alias("direction"),
        _trend_message("change_pct").alias("message"),
        F.lit("Check what changed").alias("suggestion"))


def peak_weekday(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """The weekday with the highest mean entry total, when it is over twice the lowest.

    With a lowest mean of 0 the peak is reported with a null uplift.
    """
    profile = weekday_profile(df, keys)
    peak = F.max_by(F.struct("day_of_week", "day_name", "mean"),
                    F.struct(F.col("mean"), -F.col("day_of_week")))
    per = profile.groupBy(*keys).agg(peak.alias("_peak"), F.min("mean").alias("_lo"),
                                     F.count(F.lit(1)).alias("_days"))
    hi, lo = F.col("_peak.mean"), F.col("_lo")
    ok = (F.col("_days") >= 2) & (hi > 0) & ((lo == 0) | LF.exceeds(hi / lo, 2))
    found = per.filter(ok).withColumn("uplift", F.when(lo != 0, (hi / lo - 1) * 100))
    message = F.when(F.col("uplift").isNull(), F.concat(F.col("_peak.day_name"), F.lit(" is the peak day"))) \
        .otherwise(F.concat(F.col("_peak.day_name"), F.lit(" is the peak day (+"), LF.format_fixed("uplift", 0),
                            F.lit("%)")))
    return found.select(*keys, F.col("_peak.day_of_week").alias("day_of_week"),
                        F.col("_peak.day_name").alias("day_name"),
                        hi.alias("peak_mean"), "uplift", message.alias("message"))


def weekend_ratio(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """Weekend spend over weekday spend, flagged above 1.5.

    Without weekday rows the divisor is 1; weekday rows that sum to 0 give a ratio of 0.
    """
    rows = with_row_total(df)
    weekend = LF.weekday(F.col("expense_date")) >= 5
    sums = rows.groupBy(*keys).agg(
        LF.money(F.coalesce(F.sum(F.when(weekend, F.col("total"))), F.lit(0))).alias("weekend_spend"),
        LF.money(F.sum(F.when(~weekend, F.col("total")))).alias("weekday_spend"))
    we, wd = LF.to_double(F.col("weekend_spend")), LF.to_double(F.col("weekday_spend"))
    ratio = F.when(F.col("weekday_spend").isNull(), we).when(wd == 0, F.lit(0.0)).otherwise(we / wd)
    out = sums.withColumn("ratio", ratio).withColumn("flagged", LF.exceeds(F.col("ratio"), 1.5))
    message = F.when(F.col("flagged"), F.concat(F.lit("Weekend spend is "), LF.format_fixed("ratio", 1),
                                                F.lit("x weekday spend")))
    return out.select(*keys, "weekend_spend", "weekday_spend", "ratio", "flagged", message.alias("message"))


def insights(df: DataFrame, start, end, as_of, settings: DataFrame | None = None,
             weekly_budget=None, keys=("account_id",)) -> DataFrame:
    """Up to three findings per account, numbered in the order category, budget, trend.

    All three rules are read off one row per account, built in a single pass over the
    daily rollup (a window finds the account's last week, then one grouped aggregate
    takes category sums, the week's spend and the last two weeks' totals).
    """
    daily = daily_rollup(df, keys)
    w = Window.partitionBy(*keys)
    daily = daily.withColumns({"_last": LF.week_end(F.max("expense_date").over(w)),
                               "_first": LF.week_end(F.min("expense_date").over(w)),
                               "_week": LF.week_end(F.col("expense_date"))})
    r = in_range(start, end)
    monday, sunday = current_week_bounds(as_of)
    zero = LF.zero()
    per = daily.groupBy(*keys).agg(
        *[LF.money(F.sum(c)).alias(c) for c in CATEGORIES],
        LF.money(F.sum(F.when(r, F.col("total")))).alias("total_spend"),
        LF.money(F.coalesce(F.sum(F.when(r & in_range(monday, sunday), F.col("total"))), zero)).alias("weekly_spend"),
        LF.money(F.coalesce(F.sum(F.when(F.col("_week") == F.col("_last"), F.col("total"))), zero)).alias("_last_total"),
        LF.money(F.coalesce(F.sum(F.when(F.col("_week") == F.date_sub(F.col("_last"), 7), F.col("total"))), zero))
        .alias("_previous_total"),
        F.max(F.datediff(F.col("_last"), F.col("_first"))).alias("_span"))
    per = with_burn_rate(with_settings(per, settings, keys, weekly_budget=weekly_budget))

    cells = F.array(*[F.struct(F.col(c).alias("amount"), F.lit(-i).alias("neg_pos"),
                               F.lit(c).alias("category")) for i, c in enumerate(CATEGORIES)])
    prev = F.col("_previous_total")
    per = per.withColumn("_top", F.array_max(cells)).withColumns({
        "_share": LF.guarded_ratio(F.col("_top.amount"), F.col("total_spend")) * 100,
        "_overspend": LF.money(F.col("weekly_spend") - F.col("weekly_budget").cast("decimal(18,2)")),
        "_change": F.when(prev > 0, LF.to_double(F.col("_last_total") - prev) / LF.to_double(prev) * 100)
                    .otherwise(F.lit(0.0)),
    })
    # category: the top category above 40% of a positive spend
    category = F.struct(((F.col("total_spend") > 0) & LF.exceeds(F.col("_share"), 40)).alias("found"),
                        F.lit("category").alias("type"), _category_message("_top.category", "_share").alias("message"),
                        F.concat(F.lit("Set a budget for "), F.col("_top.category")).alias("suggestion"))
    # budget: the week's spend above the weekly budget
    days_left = days_left_in_week(as_of)
    budget = F.struct(LF.exceeds(F.col("burn_rate"), 100).alias("found"), F.lit("budget").alias("type"),
                      _budget_message("burn_rate").alias("message"),
                      _budget_suggestion("_overspend", days_left).alias("suggestion"))
    # trend: last week against the week before, with three or more weeks
    trend = F.struct(((F.col("_span") >= 14) & LF.exceeds(F.abs(F.col("_change")), 10)).alias("found"),
                     F.lit("trend").alias("type"), _trend_message("_change").alias("message"),
                     F.lit("Check what changed").alias("suggestion"))

    found = F.filter(F.array(category, budget, trend), lambda x: x["found"])
    numbered = F.transform(found, lambda x, i: F.struct((i + 1).alias("position"), x["type"].alias("type"),
                                                        x["message"].alias("message"),
                                                        x["suggestion"].alias("suggestion")))
    return per.select(*keys, F.inline(numbered))


def _category_message(category: str, share: str) -> F.Column:
    return F.concat(LF.initial_cap(F.expr(category)), F.lit(" is "), LF.format_fixed(share, 0), F.lit("% of spending"))


def _budget_message(burn: str) -> F.Column:
    return F.concat(LF.format_fixed(burn, 0), F.lit("% of the weekly budget is spent"))


def _budget_suggestion(overspend: str, days_left: int) -> F.Column:
    return F.expr(f"concat('Over by ₵', CAST({overspend} AS STRING), ' with {days_left} days left')")


def _direction(change: str) -> F.Column:
    return F.expr(f"CASE WHEN {change} > 0 THEN 'increased' ELSE 'decreased' END")


def _trend_message(change: str) -> F.Column:
    return F.concat(F.lit("Spending "), _direction(change), F.lit(" "), LF.format_fixed(f"abs({change})", 0),
                    F.lit("% week over week"))


def days_left_in_week(as_of) -> int:
    """Days from ``as_of`` to the end of its Monday-to-Sunday week, ``as_of`` included."""
    return 7 - as_date(as_of).weekday()
