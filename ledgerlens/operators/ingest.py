"""Parsing and validating raw form submissions before they reach the ledger.

Submissions arrive as text. Dates must be real ``yyyy-MM-dd`` dates; amounts are
plain decimals rounded half away from zero to cents, and a blank amount means 0.
Every row gets the first reason it fails, or null when it is accepted, so a batch is
split into ledger rows and a quarantine in one pass with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import CATEGORIES, CURRENCY
from ledgerlens.schema import MONEY

DAILY_FORM = "daily_budget"
WEEKLY_FORM = "weekly_budget"
WEEKLY_AMOUNTS = ("money_available", "weekly_budget", "expected_income")
ID_COLUMNS = ("submission_id", "account_id", "entry_id")


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, as a CSV upload or form post carries it."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def typed_ids(rows: DataFrame) -> DataFrame:
    """Ids to ``bigint`` and ``received_at`` to a timestamp, where present."""
    cols = {c: F.col(c).cast("bigint") for c in ID_COLUMNS if c in rows.columns}
    if "received_at" in rows.columns:
        cols["received_at"] = F.col("received_at").cast("timestamp_ntz")
    return rows.withColumns(cols)


def parse_dates(rows: DataFrame, column: str = "expense_date", name: str | None = None) -> DataFrame:
    """Replace a text date column by its date, null unless a real ``yyyy-MM-dd`` date.

    Raises ``ValueError`` when the column is absent: a ledger without dates cannot be
    placed on the calendar.
    """
    if column not in rows.columns:
        raise ValueError(f"input has no {column!r} column")
    return rows.withColumn(name or column, LF.parse_iso_date(F.col(column).cast("string")))


def conform_categories(rows: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Every category as money: absent columns become 0, text is parsed.

    Negative values are kept here (validation rejects them); columns that are not
    categories pass through unchanged.
    """
    cols = {}
    for c in categories:
        cols[c] = LF.parse_amount(F.col(c).cast("string")) if c in rows.columns else F.lit(0).cast(MONEY)
    return rows.withColumns(cols)


def clean_description(c: Column) -> Column:
    """Keep the text as written, but empty or blank text becomes null."""
    return F.when(LF.strip_space(c) != "", c)


def reject_reason(date: Column, amounts) -> Column:
    """The first failing check: ``bad_date``, ``bad_amount``, ``negative_amount``."""
    any_null = reduce(lambda a, b: a | b, [a.isNull() for a in amounts])
    any_negative = reduce(lambda a, b: a | b, [a < 0 for a in amounts])
    return (F.when(date.isNull(), "bad_date")
            .when(any_null, "bad_amount")
            .when(any_negative, "negative_amount"))


def keep_raw(rows: DataFrame, columns) -> DataFrame:
    """Copy text columns to ``raw_<name>`` so a quarantine shows what was submitted."""
    return rows.withColumns({f"raw_{c}": F.col(c) for c in columns if c in rows.columns})


def validate_expenses(rows: DataFrame) -> DataFrame:
    """Parse and check text expense submissions; adds ``reject_reason``.

    All-zero rows, back-dated rows and repeats are accepted like any other row. The
    submitted text of the date and amounts is kept in ``raw_*`` columns.
    """
    rows = keep_raw(rows, ("expense_date", *CATEGORIES))
    parsed = conform_categories(parse_dates(typed_ids(rows)))
    if "description" in parsed.columns:
        parsed = parsed.withColumn("description", clean_description(F.col("description")))
    reason = reject_reason(F.col("expense_date"), [F.col(c) for c in CATEGORIES])
    return parsed.withColumn("reject_reason", reason)


def validate_entries(rows: DataFrame) -> DataFrame:
    """Accepted or rejected, with the first reason a row fails."""
    checked = validate_expenses(rows)
    return checked.select("submission_id", F.col("reject_reason").isNull().alias("accepted"), "reject_reason")


def _budget_form(rows: DataFrame, form: str) -> DataFrame:
    is_weekly = F.col("form") == WEEKLY_FORM
    if form == WEEKLY_FORM:
        return rows.filter(is_weekly)
    return rows.filter(~is_weekly)


def validate_daily_budgets(rows: DataFrame) -> DataFrame:
    """Daily-budget submissions (and unknown forms) with ``budget_date``, amount and reason.

    A submission whose form is neither daily nor weekly is rejected as ``unknown_form``.
    """
    rows = keep_raw(rows, ("entry_date", "budget_amount"))
    parsed = parse_dates(typed_ids(_budget_form(rows, DAILY_FORM)), "entry_date", "budget_date")
    parsed = parsed.withColumn("budget_amount", LF.parse_amount(F.col("budget_amount")))
    reason = F.when(F.col("form") != DAILY_FORM, "unknown_form").otherwise(
        reject_reason(F.col("budget_date"), [F.col("budget_amount")]))
    return parsed.withColumn("reject_reason", reason)


def validate_weekly_budgets(rows: DataFrame) -> DataFrame:
    """Weekly-plan submissions with ``week_start`` (any weekday), amounts and reason."""
    rows = keep_raw(rows, ("entry_date", *WEEKLY_AMOUNTS))
    parsed = parse_dates(typed_ids(_budget_form(rows, WEEKLY_FORM)), "entry_date", "week_start")
    parsed = parsed.withColumns({c: LF.parse_amount(F.col(c)) for c in WEEKLY_AMOUNTS})
    reason = reject_reason(F.col("week_start"), [F.col(c) for c in WEEKLY_AMOUNTS])
    return parsed.withColumn("reject_reason", reason)


def validate_budget_submissions(rows: DataFrame) -> DataFrame:
    """Every budget submission with its parsed ``entry_date`` and reason, per its form."""
    typed = typed_ids(rows)
    date = LF.parse_iso_date(F.col("entry_date"))
    daily = reject_reason(date, [LF.parse_amount(F.col("budget_amount"))])
    weekly = reject_reason(date, [LF.parse_amount(F.col(c)) for c in WEEKLY_AMOUNTS])
    reason = (F.when(F.col("form") == WEEKLY_FORM, weekly)
              .when(F.col("form") == DAILY_FORM, daily)
              .otherwise(F.lit("unknown_form")))
    return typed.withColumns({"entry_date": date, "reject_reason": reason})


# Notations that forms reject but whose meaning is plain: year-month-day and day/month/year, with or without
# leading zeros and a time, and amounts with the currency in front or a comma before the cents.
YEAR_FIRST = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})(T[0-9]{2}:[0-9]{2}:[0-9]{2})?$"
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(T[0-9]{2}:[0-9]{2}:[0-9]{2})?$"
OTHER_AMOUNT = rf"^(-?){CURRENCY}?([0-9]+)([.][0-9]+|,[0-9]{{1,2}})?$"


def read_date_again(c: Column) -> Column:
    """The date of a text in any of the notations above; null if it is not a real date."""
    text = LF.strip_space(c)

    def iso(pattern: str, year: int, month: int, day: int) -> Column:
        parts = [F.lpad(F.regexp_extract(text, pattern, group), width, "0") for group, width in ((year, 4), (month, 2), (day, 2))]
        return F.when(text.rlike(pattern), LF.parse_iso_date(F.concat_ws("-", *parts)))

    return F.coalesce(iso(YEAR_FIRST, 1, 3, 4), iso(DAY_FIRST, 3, 2, 1))


def read_amount_again(c: Column) -> Column:
    """The amount of a text in any of the notations above; null if it has none of them."""
    text = LF.strip_space(c)
    plain = F.translate(text, f",{CURRENCY}", ".")
    return LF.parse_amount(F.when(text.rlike(OTHER_AMOUNT), plain).otherwise(c))


def recover_expenses(rows: DataFrame) -> DataFrame:
    """Read rejected text expense submissions again, with more notations of dates and amounts.

    Returns only rows that ``validate_expenses`` rejects, repeats kept. ``first_reason`` is why it did;
    ``reject_reason`` is why a row still can't be read, or null if it is recovered.
    """
    rejected = validate_expenses(rows).where("reject_reason IS NOT NULL").withColumnRenamed("reject_reason", "first_reason")
    read = rejected.withColumns({"expense_date": read_date_again(F.col("raw_expense_date")),
                                 **{c: read_amount_again(F.col(f"raw_{c}")) for c in CATEGORIES if c in rows.columns}})
    return read.withColumn("reject_reason", reject_reason(F.col("expense_date"), [F.col(c) for c in CATEGORIES]))
