"""Analytic operators over the expense ledger.

Each operator is a function of DataFrames (and plain parameters) that returns a
DataFrame, so views compose with ``DataFrame.transform`` and stay one lazy plan.
``df`` is always a ledger with the stored columns; operators that need row totals or
calendar columns add them themselves. Results are per account (``keys``).
"""
