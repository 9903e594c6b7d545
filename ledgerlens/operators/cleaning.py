"""Finding the entries that keep a ledger from holding every spending once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import CATEGORIES
from ledgerlens.operators.prepare import in_range
from ledgerlens.schema import LEDGER_COLUMNS

BAD_DATE, REPEAT = "bad_date", "repeat"


def checked_entries(ledger: DataFrame, first_day, last_day) -> DataFrame:
    """Each entry once, with its stored ``copies`` and what is wrong with it.

    ``issue`` is ``bad_date`` for a date outside ``first_day`` to ``last_day``, ``repeat`` for a spending
    that the account saved before under a smaller entry id (``repeat_of`` names the smallest), and
    otherwise null. Spendings are equal if date, amounts (null as 0) and description are; a null
    description equals only null. Rows are dealt by that content, so that copies and repeats
    meet after one shuffle, and a busy account spreads over all tasks.
    """
    content = {f"_{c}": F.coalesce(c, F.lit(0)) for c in CATEGORIES}
    same = ["account_id", "expense_date", "description", *content]
    rows = ledger.select(*LEDGER_COLUMNS).withColumns(content).repartition(*same)
    entries = rows.groupBy(*same, "entry_id", *CATEGORIES).agg(F.count(F.lit(1)).alias("copies"))
    entries = entries.withColumn("_first", F.min("entry_id").over(Window.partitionBy(*same)))
    issue = F.when(~in_range(first_day, last_day), BAD_DATE).when(F.col("_first") < F.col("entry_id"), REPEAT)
    entries = entries.withColumn("issue", issue)
    return entries.select(*LEDGER_COLUMNS, "copies", "issue", F.when(F.col("issue") == REPEAT, F.col("_first")).alias("repeat_of"))


def entry_changes(rows: DataFrame, copy: DataFrame) -> DataFrame:
    """The entries in which ``copy`` differs from ``rows``: ``added``, ``removed`` or ``changed``.

    Columns are matched by name and every one counts; null equals only null. An entry that one side stores
    more often is changed too. Both groupings need one shuffle, by entry.
    """
    one, none = F.lit(1), F.lit(0)
    both = rows.withColumns({"_rows": one, "_copy": none}).unionByName(
        copy.withColumns({"_rows": none, "_copy": one}), allowMissingColumns=True)
    counts = [F.sum(c).alias(c) for c in ("_rows", "_copy")]
    stored = both.repartition("account_id", "entry_id").groupBy(*[c for c in both.columns if c not in ("_rows", "_copy")]).agg(*counts)
    entries = stored.groupBy("account_id", "entry_id").agg(*counts, F.bool_or(F.col("_rows") != F.col("_copy")).alias("_differs"))
    change = F.when(F.col("_copy") == 0, "added").when(F.col("_rows") == 0, "removed").otherwise("changed")
    return entries.where("_differs").select("account_id", "entry_id", change.alias("change"))
