"""Declared schemas of the stored tables.

Money is ``decimal(18,2)`` so that sums are exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

EXPENSES = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("expense_date", T.DateType()),
    T.StructField("transport", MONEY),
    T.StructField("food", MONEY),
    T.StructField("data", MONEY),
    T.StructField("other", MONEY),
    T.StructField("description", T.StringType()),
])

DAILY_BUDGET = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("budget_date", T.DateType()),
    T.StructField("budget_amount", MONEY),
])

WEEKLY_BUDGET = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("money_available", MONEY),
    T.StructField("weekly_budget", MONEY),
    T.StructField("expected_income", MONEY),
])

ACCOUNT_SETTINGS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("budget_per_week", T.IntegerType()),
    T.StructField("sensitivity", T.IntegerType()),
    T.StructField("date_preset", T.StringType()),
    T.StructField("custom_start", T.DateType()),
    T.StructField("custom_end", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# Raw form submissions arrive as text, as a CSV upload or form post carries them.
EXPENSE_SUBMISSIONS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("submission_id", "received_at", "account_id", "entry_id", "expense_date",
                 "transport", "food", "data", "other", "description", "note")
])

BUDGET_SUBMISSIONS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("submission_id", "received_at", "account_id", "entry_id", "form", "entry_date",
                 "budget_amount", "money_available", "weekly_budget", "expected_income")
])

TABLES = {
    "daily_expenses": EXPENSES,
    "daily_budget": DAILY_BUDGET,
    "weekly_budget": WEEKLY_BUDGET,
    "account_settings": ACCOUNT_SETTINGS,
    "expense_submissions": EXPENSE_SUBMISSIONS,
    "budget_submissions": BUDGET_SUBMISSIONS,
}

LEDGER_COLUMNS = [f.name for f in EXPENSES.fields]
