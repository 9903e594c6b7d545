"""Ledger quality: how much of the stored data is repeated, blank or empty.

The ledger is append-only and keeps every row; this report counts what a reader
should know about it without removing anything. Rows sharing an entry id are copies
of one saved entry (a retried append); rows with the same date, amounts and
description under different entry ids are likely the same spending saved twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import CATEGORIES

CONTENT = ["expense_date", *CATEGORIES, "description"]


def ledger_quality(ledger: DataFrame, keys=("account_id",)) -> DataFrame:
    """Per account: rows, entries, copied rows, double-saved entries, blank and zero rows.

    Three grouped aggregates, each on the output of the one before: distinct rows with
    their copy count, then each distinct content with its number of entry ids, then the
    account. Each level combines map-side, so no key gathers more than its distinct rows.
    """
    blank = " OR ".join(f"{c} IS NULL" for c in CATEGORIES)
    zero = " AND ".join(f"coalesce({c}, 0) = 0" for c in CATEGORIES)
    rows = ledger.groupBy(*keys, *CONTENT, "entry_id").agg(F.expr("count(1) AS copies"))
    contents = rows.groupBy(*keys, *CONTENT).agg(
        F.expr("count(1) AS ids"), F.expr("sum(copies) AS copies"),
        F.expr(f"max(CASE WHEN {blank} THEN 1 ELSE 0 END) AS blank"),
        F.expr(f"max(CASE WHEN {zero} THEN 1 ELSE 0 END) AS zero"))
    return contents.groupBy(*keys).agg(
        F.expr("sum(copies) AS rows"), F.expr("sum(ids) AS entries"),
        F.expr("sum(copies) - sum(ids) AS repeated_rows"), F.expr("sum(ids - 1) AS double_saved"),
        F.expr("sum(blank * copies) AS blank_amount_rows"), F.expr("sum(zero * copies) AS zero_rows"))
