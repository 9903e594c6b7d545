"""One job that writes every rollup-based dashboard view of a period.

The ledger is read once: the range and the period before it are rolled up per account
and day, and that table (bounded by accounts times days, however many entries a busy
account holds) is checkpointed to the shared folder. Every view below is then computed
from the stored rollup, so a nightly refresh of the whole dashboard costs one ledger
scan instead of one per view, and a lost executor costs a re-read of the rollup rather
than of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from ledgerlens.operators import anomalies as AN
from ledgerlens.operators import breakdowns as B
from ledgerlens.operators import budgets as BU
from ledgerlens.operators import insights as IN
from ledgerlens.operators import metrics as M
from ledgerlens.operators import reports as R
from ledgerlens.operators import timeseries as TS
from ledgerlens.operators.prepare import filter_date_range
from ledgerlens.plans.views import with_previous
from ledgerlens.session import materialize, work_dir
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import read_settings

S, E, A = DEFAULT_START, DEFAULT_END, DEFAULT_AS_OF

FLAG_COLUMNS = ["account_id", "expense_date", "total", "z", "threshold", "is_anomaly"]
DETAIL_COLUMNS = ["account_id", "expense_date", "total", "z_rounded", "severity", "rank"]


def dashboard_views(daily_all: DataFrame, settings: DataFrame, start, end, as_of) -> dict[str, DataFrame]:
    """Every rollup-based view of ``start..end``, from a daily rollup that also covers
    the period before the range (needed by the period comparison)."""
    daily = filter_date_range(daily_all, start, end)
    flags = AN.flag_anomalies(daily, settings)
    figures = M.dashboard_figures(daily_all, start, end, as_of, settings)
    return {
        "daily_timeline": TS.daily_timeline(daily),
        "weekly_totals": TS.weekly_totals(daily),
        "weekly_category_totals": TS.weekly_category_totals(daily),
        "week_over_week": TS.week_over_week(daily),
        "monthly_totals": TS.monthly_totals(daily),
        "dashboard_overview": M.dashboard_overview(daily_all, start, end, as_of, settings),
        "summary_statistics": R.summary_statistics(figures),
        "weekday_profile": B.weekday_profile(daily),
        "category_share": B.category_share(daily),
        "daily_spend_histogram": B.daily_spend_histogram(daily),
        "calendar_heatmap": B.calendar_heatmap(daily),
        "calendar_heatmap_wide": B.calendar_heatmap_wide(daily),
        "flag_anomalies": flags.select(*FLAG_COLUMNS),
        "anomaly_details": AN.anomaly_details(AN.anomalous_days(flags)).select(*DETAIL_COLUMNS),
        "anomaly_top_categories": AN.anomaly_top_categories(AN.anomalous_days(flags)),
        "insights": IN.insights(daily, start, end, as_of, settings),
        "weekly_burn_history": BU.weekly_burn_history(daily, settings),
    }


def publish_dashboard(spark: SparkSession, root: str, start=S, end=E, as_of=A,
                      out_dir: str | None = None) -> DataFrame:
    """Write every rollup-based dashboard view of the period as its own dataset.

    Returns one ``(dataset, rows)`` row per view written under ``out_dir``.
    """
    base = out_dir or work_dir(spark, "publish_dashboard")
    scan = M.figures_scan(with_previous(spark, root, start, end), start, end, with_previous=True)
    daily_all = materialize(TS.daily_rollup(scan))
    written = {name: sinks.write_dataset(view, f"{base}/{name}")
               for name, view in dashboard_views(daily_all, read_settings(spark, root), start, end, as_of).items()}
    return sinks.counted(spark, written)
