"""Views of what accounts spend on and which budgets their recent weeks suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from ledgerlens.operators import habits as HA
from ledgerlens.operators import outlook as OU
from ledgerlens.operators.prepare import in_range
from ledgerlens.plans.views import with_previous
from ledgerlens.sources.tables import read_ledger, read_settings

S, E, A = DEFAULT_START, DEFAULT_END, DEFAULT_AS_OF


def spend_by_description(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Entries and spend per account and description, however it was typed."""
    ledger = read_ledger(spark, root, start, end)
    if (start is None) != (end is None):
        ledger = ledger.where(in_range(start or "0001-01-01", end or "9999-12-31"))
    return HA.spend_by_description(ledger)


def explain_spend_change(spark: SparkSession, root: str, start=S, end=E) -> DataFrame:
    """What caused the change in an account's spend since the period before, by category and item."""
    return HA.explain_spend_change(with_previous(spark, root, start, end), start, end)


def recurring_expenses(spark: SparkSession, root: str, min_months: int = 3) -> DataFrame:
    """What each account pays for month after month, since when and at what cost."""
    return HA.recurring_expenses(read_ledger(spark, root), min_months)


def suggest_budgets(spark: SparkSession, root: str, as_of=A, weeks: int = 12) -> DataFrame:
    """A weekly budget per category from each account's recent weeks, beside the one it has set."""
    ledger = read_ledger(spark, root, *OU.complete_weeks(as_of, weeks))
    return OU.suggest_budgets(ledger, read_settings(spark, root), as_of, weeks)


def week_budget_outlook(spark: SparkSession, root: str, as_of=A, weeks: int = 12) -> DataFrame:
    """How likely each account is to exceed its budget this week, judged by how recent weeks went on."""
    ledger = read_ledger(spark, root, OU.weeks_before(as_of, weeks)[0], as_of)
    return OU.week_budget_outlook(ledger, read_settings(spark, root), as_of, weeks)
