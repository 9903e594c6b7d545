"""Preparing the ledger: row totals, calendar columns, ranges and presets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import (CATEGORIES, CUSTOM, DEFAULT_PRESET, PRESET_DAYS, YEAR_TO_DATE,
                               as_date)
from ledgerlens.schema import LEDGER_COLUMNS


def with_row_total(df: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Add ``total``, the row's category amounts summed with nulls as 0."""
    return df.withColumn("total", LF.row_total(categories))


def row_total(df: DataFrame) -> DataFrame:
    """Each row's key, entry id and total."""
    return with_row_total(df).select("account_id", "entry_id", "total")


def calendar_columns(df: DataFrame, extended: bool = False,
                     date_col: str = "expense_date") -> DataFrame:
    """Add weekday, ISO week, month and weekend columns; ``extended`` adds year and day."""
    d = F.col(date_col)
    cols = {
        "day_name": LF.day_name(d),
        "day_of_week": LF.weekday(d),
        "week_number": LF.iso_week(d),
        "month": F.month(d),
        "month_name": LF.month_name(d),
        "is_weekend": LF.weekday(d) >= 5,
    }
    if extended:
        cols["year"] = F.year(d)
        cols["day"] = F.dayofmonth(d)
    return df.withColumns(cols)


def bound(value) -> Column:
    """A date bound: a column as given, or a literal date."""
    return value if isinstance(value, Column) else F.lit(as_date(value))


def in_range(start, end, date_col: str = "expense_date") -> Column:
    """``start <= date <= end``, both bounds included; bounds may be columns."""
    return F.col(date_col).between(bound(start), bound(end))


def filter_date_range(ledger: DataFrame, start, end,
                      date_col: str = "expense_date") -> DataFrame:
    """Keep the rows dated from ``start`` to ``end`` inclusive.

    Written as a plain comparison on the stored date so that Parquet row groups and
    ``expense_month`` partitions outside the range are skipped.
    """
    return ledger.filter(in_range(start, end, date_col))


def prepared_ledger(ledger: DataFrame, start, end) -> DataFrame:
    """The range's rows with ``total`` and the calendar columns: every view's input."""
    return calendar_columns(with_row_total(filter_date_range(ledger, start, end)))


def current_week_bounds(as_of) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the week holding ``as_of``."""
    day = as_date(as_of)
    monday = day - dt.timedelta(days=day.weekday())
    return monday, monday + dt.timedelta(days=6)


def current_week_entries(df: DataFrame, as_of) -> DataFrame:
    """Rows of ``df`` (already cut to the range) in the Monday-to-Sunday week of ``as_of``."""
    monday, sunday = current_week_bounds(as_of)
    return with_row_total(df.filter(in_range(monday, sunday)))


def previous_period(start, end) -> tuple[dt.date, dt.date]:
    """The period just before ``start``: ``n = end - start`` days, ending the day before."""
    s, e = as_date(start), as_date(end)
    n = (e - s).days
    return s - dt.timedelta(days=n), s - dt.timedelta(days=1)


def previous_period_entries(ledger: DataFrame, start, end) -> DataFrame:
    """Rows of the whole ledger dated in the previous period; none when ``n`` is 0."""
    p_start, p_end = previous_period(start, end)
    return with_row_total(filter_date_range(ledger, p_start, p_end))


def union_entries(existing: DataFrame, new: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column on one side only is null on the other."""
    return existing.unionByName(new, allowMissingColumns=True)


def default_range(as_of) -> tuple[dt.date, dt.date]:
    """The range of the default preset: the last 30 days up to ``as_of`` (31 dates)."""
    day = as_date(as_of)
    return day - dt.timedelta(days=PRESET_DAYS[DEFAULT_PRESET]), day


def resolve_date_range(settings: DataFrame, as_of, keys=("account_id",), keep: bool = False) -> DataFrame:
    """Each settings row's range from its date preset, ending at ``as_of``.

    Presets count back 30, 90 or 180 days from ``as_of``, or start on 1 January; a
    ``Custom`` range uses its stored bounds when both are set and otherwise falls back
    to the last 30 days, as does an unknown or missing preset. ``keep`` keeps the other
    columns of ``settings`` beside the range.
    """
    day = as_date(as_of)
    end = F.lit(day)
    fallback = F.lit(day - dt.timedelta(days=PRESET_DAYS[DEFAULT_PRESET]))
    preset = F.col("date_preset")
    start = F.when(preset == YEAR_TO_DATE, F.lit(dt.date(day.year, 1, 1)))
    for name, days in PRESET_DAYS.items():
        start = start.when(preset == name, F.lit(day - dt.timedelta(days=days)))
    has_custom = (preset == CUSTOM) & F.col("custom_start").isNotNull() & F.col("custom_end").isNotNull()
    start = F.when(has_custom, F.col("custom_start")).otherwise(F.coalesce(start, fallback))
    stop = F.when(has_custom, F.col("custom_end")).otherwise(end)
    if keep:
        return settings.withColumns({"start_date": start, "end_date": stop})
    return settings.select(*keys, "date_preset", start.alias("start_date"), stop.alias("end_date"))


def ledger_columns(df: DataFrame) -> DataFrame:
    """Just the stored ledger columns, in their stored order."""
    return df.select(*LEDGER_COLUMNS)
