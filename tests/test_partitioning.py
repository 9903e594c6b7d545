"""Results do not depend on how the input is split into files or partitions."""

import pytest

from ledgerlens.jobs import JOBS


@pytest.mark.parametrize("name", ["dashboard_overview", "anomaly_report", "calendar_heatmap_wide", "insights",
                                  "weekly_totals", "latest_entries", "daily_spend_histogram"])
def test_same_result_from_a_resplit_ledger(spark, data_dir, scratch, name):
    source = f"{data_dir}/sf0.01"
    root = f"{scratch}/root"
    spark.read.parquet(f"{source}/daily_expenses.parquet").repartition(13).write.parquet(f"{root}/daily_expenses")
    spark.read.parquet(f"{source}/account_settings.parquet").write.parquet(f"{root}/account_settings")
    original = JOBS[name](spark, source).collect()
    resplit = JOBS[name](spark, root).collect()
    if name == "latest_entries":
        # Rows sharing an entry id are identical copies, so compare the rows, not their positions.
        original = [(r[0], *tuple(r)[2:]) for r in original]
        resplit = [(r[0], *tuple(r)[2:]) for r in resplit]
    assert sorted(map(tuple, original)) == sorted(map(tuple, resplit))
