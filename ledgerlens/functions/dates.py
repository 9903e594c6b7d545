"""Calendar expressions: strict ISO parsing, weekdays, ISO weeks and week labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends of a text."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_iso_date(c: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd`` after trimming, else null.

    Other layouts (``01/05/2024``, ``2024-5-1``, a time part) and impossible days
    (``2024-02-30``, or year 0000, which the calendar does not have) give null rather
    than an error or a guess.
    """
    text = strip_space(c)
    valid = text.rlike(ISO_DATE_TEXT) & ~text.startswith("0000")
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def weekday(c: Column) -> Column:
    """Day of the week with Monday 0 and Sunday 6."""
    return F.weekday(c)


def day_name(c: Column) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(c, "EEEE")


def month_name(c: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(c, "MMMM")


def iso_week(c: Column) -> Column:
    """ISO-8601 week number, 1 to 53 (2024-12-30 is week 1)."""
    return F.weekofyear(c)


def week_monday(c: Column) -> Column:
    """The Monday of the Monday-to-Sunday week holding the date."""
    return F.date_sub(c, F.weekday(c))


def week_end(c: Column) -> Column:
    """The Sunday on or after the date; it labels a Monday-to-Sunday week."""
    return F.date_add(c, 6 - F.weekday(c))


def month_start(c: Column) -> Column:
    """The first day of the date's month."""
    return F.trunc(c, "month")
