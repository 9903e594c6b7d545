"""Formatted summaries: the dashboard's summary table and the period report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import as_date


def _rows(figures: DataFrame, keys, items) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(metric).alias("metric"),
                               value.alias("value")) for i, (metric, value) in enumerate(items)])
    return figures.select(*keys, F.inline(cells))


def _rate(name: str) -> F.Column:
    return F.concat(LF.format_fixed(name, 1), F.lit("%"))


def summary_statistics(figures: DataFrame, keys=("account_id",)) -> DataFrame:
    """Six ordered ``(metric, value)`` text rows per account from the dashboard figures."""
    return _rows(figures, keys, [
        ("Total Spending", LF.format_money("total_spend")),
        ("Average Daily Spend", LF.format_money("avg_daily", exact=False)),
        ("Number of Transactions", F.expr("CAST(transactions_count AS STRING)")),
        ("Days with Data", F.expr("CAST(total_days AS STRING)")),
        ("Highest Daily Spend", LF.format_money("max_daily")),
        ("Weekly Budget Utilization", _rate("burn_rate")),
    ])


def period_summary(figures: DataFrame, start, end, keys=("account_id",)) -> DataFrame:
    """Four ordered ``(metric, value)`` text rows per account for the period report."""
    period = f"{as_date(start).isoformat()} to {as_date(end).isoformat()}"
    return _rows(figures, keys, [
        ("Period", F.lit(period)),
        ("Total Spend", LF.format_money("total_spend")),
        ("Avg Daily", LF.format_money("avg_daily", exact=False)),
        ("Budget Utilization", _rate("burn_rate")),
    ])
