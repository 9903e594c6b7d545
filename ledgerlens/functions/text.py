"""Text formatting for report values and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import CURRENCY
from ledgerlens.functions.stats import round_half_even


def format_money(c, exact: bool = True) -> Column:
    """``₵`` and the amount with comma thousands separators and two decimals.

    ``exact`` marks a decimal amount; a double is first rounded to cents. ``c`` is a
    column name (or SQL text) or a Column.
    """
    c = F.expr(c) if isinstance(c, str) else c
    value = c if exact else round_half_even(c, 2)
    return F.concat(F.lit(CURRENCY), F.format_number(value, 2))


def format_fixed(c, digits: int) -> Column:
    """A double with exactly ``digits`` decimals and no separators (``125.0``)."""
    return F.format_string(f"%.{digits}f", round_half_even(c, digits))


def initial_cap(c: Column) -> Column:
    """Upper-case the first letter of a text and keep the rest."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))
