"""Views built on the daily rollup give the same results from rows or from the rollup."""

import pytest

from ledgerlens.operators import anomalies as AN
from ledgerlens.operators import breakdowns as B
from ledgerlens.operators import insights as IN
from ledgerlens.operators import metrics as M
from ledgerlens.operators import prepare as P
from ledgerlens.operators import timeseries as TS

START, END, AS_OF = "2024-12-01", "2024-12-31", "2024-12-31"

VIEWS = {
    "daily_totals": TS.daily_totals,
    "daily_timeline": TS.daily_timeline,
    "weekly_category_totals": TS.weekly_category_totals,
    "week_over_week": TS.week_over_week,
    "monthly_totals": TS.monthly_totals,
    "spend_kpis": lambda df: M.spend_kpis(df, START, END),
    "spending_profile": lambda df: M.spending_profile(df, START, END, AS_OF, weekly_budget=700),
    "weekday_profile": B.weekday_profile,
    "category_share": B.category_share,
    "daily_spend_histogram": B.daily_spend_histogram,
    "calendar_heatmap": B.calendar_heatmap,
    "daily_zscores": AN.daily_zscores,
    "weekend_ratio": IN.weekend_ratio,
    "peak_weekday": IN.peak_weekday,
    "insights": lambda df: IN.insights(df, START, END, AS_OF, weekly_budget=700),
}


@pytest.mark.parametrize("dataset", ["odd"])
def test_rows_and_rollup_agree(spark, data_dir, dataset):
    rows = P.filter_date_range(spark.read.parquet(f"{data_dir}/{dataset}/daily_expenses.parquet"), START, END)
    daily = TS.daily_rollup(rows)
    for name, view in VIEWS.items():
        assert sorted(view(rows).collect()) == sorted(view(daily).collect()), name
