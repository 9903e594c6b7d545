"""Operators group by any key list, not only ``account_id``."""

from pyspark.sql import functions as F

from ledgerlens.operators import anomalies as AN
from ledgerlens.operators import breakdowns as B
from ledgerlens.operators import budgets as BU
from ledgerlens.operators import insights as IN
from ledgerlens.operators import metrics as M
from ledgerlens.operators import prepare as P
from ledgerlens.operators import timeseries as TS
from ledgerlens.schema import LEDGER_COLUMNS
from tests import golden as G

KEYS = ("household", "account_id")


def test_composite_key_gives_the_single_key_results(spark):
    base = P.filter_date_range(G.ledger(spark), G.START, G.END)
    # The same rows under two households: every figure must repeat per household.
    two = base.withColumn("household", F.lit("a")).unionByName(base.withColumn("household", F.lit("b")))
    cases = [
        lambda df, k: TS.daily_timeline(df, k),
        lambda df, k: TS.weekly_category_totals(df, k),
        lambda df, k: TS.week_over_week(df, k),
        lambda df, k: AN.daily_zscores(df, k),
        lambda df, k: AN.anomaly_details(AN.anomalous_days(AN.flag_anomalies(df, sensitivity=5, keys=k)), k),
        lambda df, k: B.calendar_heatmap_wide(df, k),
        lambda df, k: B.daily_spend_histogram(df, 20, k),
        lambda df, k: M.dashboard_overview(df, G.START, G.END, G.AS_OF, weekly_budget=G.BUDGET, keys=k),
        lambda df, k: IN.insights(df, G.START, G.END, G.AS_OF, weekly_budget=G.BUDGET, keys=k),
        lambda df, k: BU.latest_entries(df, 3, LEDGER_COLUMNS, k),
    ]
    for build in cases:
        single = sorted(tuple(r) for r in build(base, ("account_id",)).collect())
        for household in ("a", "b"):
            got = build(two, KEYS).filter(F.col("household") == household).drop("household")
            assert sorted(tuple(r) for r in got.collect()) == single
