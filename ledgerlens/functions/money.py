"""Money expressions. Amounts are ``decimal(18,2)`` so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import CATEGORIES
from ledgerlens.functions.dates import strip_space
from ledgerlens.schema import MONEY

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def zero() -> Column:
    """Zero in the money type."""
    return F.lit(0).cast(MONEY)


def money(c: Column) -> Column:
    """Cast to the ledger's money type."""
    return c.cast(MONEY)


def parse_amount(c: Column) -> Column:
    """Text to money.

    After trimming, null or empty text is 0; a plain decimal (optional leading minus,
    digits, optionally a point and digits) is rounded half away from zero to cents;
    anything else (``abc``, ``12,50``, ``₵15``, ``NaN``) is null.
    """
    text = strip_space(c)
    return (F.when(c.isNull() | (text == ""), F.lit(0).cast(MONEY))
            .when(text.rlike(PLAIN_DECIMAL), text.try_cast(MONEY)))


def row_total_sql(categories=CATEGORIES) -> str:
    """SQL text of a row's total: the category amounts summed, a null amount as 0."""
    parts = " + ".join(f"coalesce({c}, CAST(0 AS DECIMAL(18,2)))" for c in categories)
    return f"CAST({parts} AS DECIMAL(18,2))"


def row_total(categories=CATEGORIES) -> Column:
    """Sum of the category amounts of a row, a null amount counting as 0."""
    return F.expr(row_total_sql(categories))
