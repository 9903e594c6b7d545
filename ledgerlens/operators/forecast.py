"""Forecasting daily spend from what each weekday brought in recent weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import as_date
from ledgerlens.operators.prepare import filter_date_range
from ledgerlens.operators.timeseries import daily_rollup

HISTORY_DAYS = 364  # whole weeks
HALF_LIFE_WEEKS = 8
BAND = 1.2816  # standard deviations on either side that hold 80% of a normal distribution


def history(as_of) -> tuple[dt.date, dt.date]:
    """The days that a forecast looks back on."""
    day = as_date(as_of)
    return day - dt.timedelta(days=HISTORY_DAYS - 1), day


def forecast_daily_spend(ledger: DataFrame, as_of, days: int = 30, keys=("account_id",)) -> DataFrame:
    """Each account's expected spend for the ``days`` after ``as_of``, with a range that holds about four in five days.

    A day's forecast is the mean of the same weekdays in the last year, from the account's first entry
    in it on. Days without entries count as 0, and a week counts half as much as one eight weeks later. As all
    days are summed per account and weekday, an account needs one row, however long its history is.
    """
    first, last = history(as_of)
    daily = daily_rollup(filter_date_range(ledger, first, last), keys).select(*keys, "expense_date", F.col("total").cast("double").alias("total"))
    age = F.datediff(F.lit(last), "expense_date")  # week 0 ends on as_of
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    weight = F.pow(F.lit(decay), F.floor(age / 7))
    slot = 6 - age % 7  # 0 is the weekday of the first day to forecast
    sums = lambda value: F.array(*[F.coalesce(F.sum(F.when(slot == i, weight * value)), F.lit(0.0)) for i in range(7)])
    accounts = daily.groupBy(*keys).agg(F.floor(F.max(age) / 7).alias("oldest"), sums(F.col("total")).alias("sums"),
                                        sums(F.col("total") * F.col("total")).alias("squares"))
    weights = (1 - F.pow(F.lit(decay), F.col("oldest") + 1)) / (1 - decay)
    ahead = accounts.withColumn("weights", weights).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    mean = F.get("sums", (F.col("ahead") - 1) % 7) / F.col("weights")
    ahead = ahead.withColumns({"expected": mean, "spread": F.get("squares", (F.col("ahead") - 1) % 7) / F.col("weights") - mean * mean})
    spread = BAND * F.sqrt(F.greatest("spread", F.lit(0.0)))
    return ahead.select(*keys, F.date_add(F.lit(last), F.col("ahead")).alias("forecast_date"), "expected",
                        F.greatest(F.col("expected") - spread, F.lit(0.0)).alias("low"), (F.col("expected") + spread).alias("high"))
