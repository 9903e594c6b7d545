"""Names and defaults shared by every operator."""

from __future__ import annotations

import datetime as dt

# The four spending categories, in the order used for tie-breaks and reports.
CATEGORIES = ("transport", "food", "data", "other")

# Ledger key: every analytic is computed per account.
KEYS = ("account_id",)

# Default reporting period of the jobs in ``ledgerlens.plans``.
DEFAULT_START = dt.date(2024, 12, 1)
DEFAULT_END = dt.date(2024, 12, 31)
DEFAULT_AS_OF = dt.date(2024, 12, 31)

# Dashboard settings used for accounts without a settings row.
DEFAULT_WEEKLY_BUDGET = 1000
DEFAULT_SENSITIVITY = 5
DEFAULT_PRESET = "Last 30 days"

# Date presets: days before ``as_of`` at which the range starts.
PRESET_DAYS = {
    "Last 30 days": 30,
    "Last 90 days": 90,
    "Last 6 months": 180,
}
YEAR_TO_DATE = "Year to Date"
CUSTOM = "Custom"

# Currency symbol of the ledger (Ghanaian cedi).
CURRENCY = "₵"


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())
