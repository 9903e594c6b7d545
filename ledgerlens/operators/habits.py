"""What accounts spend their money on, by the items that their descriptions name.

Sums over whole periods are first taken by the description as typed, which Spark combines before the
shuffle, and only the different texts are then brought to one form and summed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import CATEGORIES
from ledgerlens.functions.items import item_name
from ledgerlens.operators.prepare import in_range, previous_period, with_row_total


def spend_by_description(ledger: DataFrame, keys=("account_id",)) -> DataFrame:
    """Entries, spend, first and last date of each item; rows without a description are the item ''."""
    typed = with_row_total(ledger).groupBy(*keys, "description").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("total").alias("amount"),
        F.min("expense_date").alias("first_date"), F.max("expense_date").alias("last_date"))
    return typed.withColumn("item", item_name(F.col("description"))).groupBy(*keys, "item").agg(
        F.sum("entries").alias("entries"), LF.money(F.sum("amount")).alias("amount"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def explain_spend_change(ledger: DataFrame, start, end, keys=("account_id",)) -> DataFrame:
    """Each category and item's spend in the range and in the period before it, largest change first.

    An account's changes add up to the change of its whole spend. Items without spend in both
    periods are left out.
    """
    periods = {"previous": in_range(*previous_period(start, end)), "current": in_range(start, end)}
    sums = [F.sum(F.when(inside, F.col(c))).alias(f"{name}_{c}") for name, inside in periods.items() for c in CATEGORIES]
    typed = ledger.where(periods["previous"] | periods["current"]).groupBy(*keys, "description").agg(*sums)
    items = typed.withColumn("item", item_name(F.col("description"))).groupBy(*keys, "item").agg(
        *[LF.money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in typed.columns if c not in (*keys, "description")])
    cells = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("category"), F.col(f"previous_{c}").alias("previous_amount"),
                               F.col(f"current_{c}").alias("current_amount")) for i, c in enumerate(CATEGORIES)])
    rows = items.select(*keys, "item", F.inline(cells)).where("previous_amount > 0 OR current_amount > 0")
    rows = rows.withColumn("change", LF.money(F.col("current_amount") - F.col("previous_amount")))
    order = Window.partitionBy(*keys).orderBy(F.abs("change").desc(), "place", "item")
    return rows.select(*keys, "category", "item", "previous_amount", "current_amount", "change", F.row_number().over(order).alias("rank"))


def recurring_expenses(ledger: DataFrame, min_months: int = 3, keys=("account_id",)) -> DataFrame:
    """Items paid for in at least ``min_months`` calendar months in a row, one row per unbroken run.

    Entries of 0 and those without a description don't count. ``lowest_month`` and ``highest_month``
    are the smallest and the largest sum of one month in the run. Most items are paid for in too few months
    to have a run, so these are left out before runs are summed.
    """
    paid = with_row_total(ledger).where("total > 0 AND description IS NOT NULL").withColumn("item", item_name(F.col("description")))
    months = paid.where("item != ''").groupBy(*keys, "item", LF.month_start(F.col("expense_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("total").alias("amount"))
    # Months in a row differ from their rank by the same number.
    number = F.year("month") * 12 + F.month("month")
    by_month = Window.partitionBy(*keys, "item").orderBy("month")
    paid_months = F.count(F.lit(1)).over(by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    numbered = months.withColumns({"run": number - F.row_number().over(by_month), "paid_months": paid_months})
    runs = numbered.where(F.col("paid_months") >= min_months).groupBy(*keys, "item", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("entries").alias("entries"), LF.money(F.sum("amount")).alias("amount"),
        LF.money(F.min("amount")).alias("lowest_month"), LF.money(F.max("amount")).alias("highest_month"))
    return runs.where(F.col("months") >= min_months).drop("run")
