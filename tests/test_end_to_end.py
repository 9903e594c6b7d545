"""End to end: submissions are ingested into a partitioned ledger, which the refresh
stream and the dashboard views then read."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import timeseries as TS
from ledgerlens.plans import ingest_jobs, views
from ledgerlens.plans.stream_jobs import stream_source
from ledgerlens.sources.tables import load_tables, read_ledger
from ledgerlens.streaming import refresh as RF


def test_ingested_ledger_feeds_views_and_refresh(spark, data_dir, scratch):
    ledger_root = f"{scratch}/ledger"
    ingest_jobs.ingest_expense_submissions(spark, f"{data_dir}/sf0.01", ledger_root, f"{scratch}/quarantine")
    ingest_jobs.ingest_expense_submissions(spark, f"{data_dir}/odd", ledger_root, f"{scratch}/quarantine")
    stored = read_ledger(spark, ledger_root)
    accepted = sum(ingest_jobs.ingest_expense_submissions(spark, f"{data_dir}/{d}", f"{scratch}/l-{d}", f"{scratch}/q-{d}")
                   .filter(F.col("reject_reason").isNull()).count() for d in ("sf0.01", "odd"))
    assert stored.count() == accepted
    # A range read prunes whole expense months of the partitioned ledger.
    december = load_tables(spark, ledger_root, "2024-12-01", "2024-12-31")[0]
    assert "PartitionFilters: [isnotnull(expense_month" in december._jdf.queryExecution().executedPlan().toString()
    assert december.count() == stored.filter(F.col("expense_date").between("2024-12-01", "2024-12-31")).count()
    # The refresh stream reads the same folder layout and agrees with the batch totals.
    source = stream_source(ledger_root, "daily_expenses")
    RF.refresh_daily_totals(spark, source, f"{scratch}/totals", f"{scratch}/checkpoint")
    got = sorted(RF.read_totals(spark, f"{scratch}/totals", ["account_id", "expense_date", "total"]).collect())
    assert got == sorted(TS.daily_totals(stored).collect())
    overview = views.dashboard_overview(spark, ledger_root, "2024-12-01", "2024-12-31", dt.date(2024, 12, 31))
    assert overview.count() == december.select("account_id").distinct().count()
