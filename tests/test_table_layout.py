"""Tables keep all their rows, however they are stored and whatever is added to them."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerlens.plans import export_jobs, ingest_jobs, stream_jobs, views
from ledgerlens.schema import TABLES
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import scan_table
from ledgerlens.streaming import ingest_stream, refresh

DAY = dt.date(2024, 12, 2)


def budgets(spark, first, n):
    return spark.createDataFrame([(1, first + i, DAY, Decimal(5)) for i in range(n)], TABLES["daily_budget"])


def entries(spark, ids, day=DAY):
    return spark.createDataFrame([(1, i, day, Decimal(1), None, None, None, None) for i in ids], TABLES["daily_expenses"])


def as_file(df, root, name):
    df.toPandas().to_parquet(f"{root}/{name}.parquet")


LAYOUTS = {
    "file": as_file,
    "folder": lambda df, root, name: df.write.parquet(f"{root}/{name}.parquet"),
    "plain folder": lambda df, root, name: df.write.parquet(f"{root}/{name}"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_appends_and_overwrites_keep_every_row(spark, scratch, data_dir, layout):
    LAYOUTS[layout](budgets(spark, 0, 3), scratch, "daily_budget")
    ids = lambda: sorted(r.entry_id for r in scan_table(spark, scratch, "daily_budget").collect())
    sinks.append_daily_budgets(budgets(spark, 10, 2), scratch)
    assert ids() == [0, 1, 2, 10, 11]
    new = ingest_jobs.accepted_daily_budgets(spark, f"{data_dir}/sf0.001").count()
    ingest_jobs.overwrite_daily_budget(spark, scratch, f"{data_dir}/sf0.001")
    assert len(ids()) == 5 + new
    sinks.append_daily_budgets(budgets(spark, 90, 1), scratch)
    assert len(ids()) == 6 + new


@pytest.mark.parametrize("layout", LAYOUTS)
def test_streams_read_every_layout(spark, scratch, layout):
    LAYOUTS[layout](entries(spark, range(3)), scratch, "daily_expenses")
    entries(spark, range(9)).write.parquet(f"{scratch}/daily_expenses_old.parquet")
    assert [r.total for r in stream_jobs.refresh_daily_totals(spark, scratch).collect()] == [3]


def test_streams_into_one_ledger_keep_each_others_rows(spark, scratch, data_dir):
    source = stream_jobs.stream_source(f"{data_dir}/sf0.001", "expense_submissions")
    for name in ("a", "b"):
        ingest_stream.stream_expense_submissions(spark, source, f"{scratch}/ledger", f"{scratch}/bad", f"{scratch}/{name}")
    stored = ingest_stream.ingested_expenses(spark, f"{scratch}/ledger", f"{scratch}/bad").count()
    assert stored == 2 * spark.read.parquet(f"{data_dir}/sf0.001/expense_submissions.parquet").count()


def test_an_interrupted_merge_is_finished_from_its_staged_copy(spark, scratch):
    row = lambda account, total: (account, DAY, total, DAY)
    schema = "account_id long, expense_date date, total int, period date"
    table, staging, keys = f"{scratch}/totals", f"{scratch}/staging", ["account_id", "expense_date"]
    # The stored period has lost account 1; the staged copy of the same batch has both accounts.
    spark.createDataFrame([row(2, 7)], schema).write.partitionBy("period").parquet(table)
    spark.createDataFrame([row(1, 5), row(2, 8)], schema).write.partitionBy("period").parquet(staging)
    refresh.merge_totals(spark.createDataFrame([row(2, 8)], schema), table, staging, keys, "period")
    assert sorted((r.account_id, r.total) for r in spark.read.parquet(table).collect()) == [(1, 5), (2, 8)]


def test_csv_columns_follow_the_header_of_each_file(spark, scratch):
    path = Path(scratch, "daily_budget")
    path.mkdir()
    (path / "a.csv").write_text("account_id,entry_id,budget_date,budget_amount\n1,2,2024-12-02,3\n")
    (path / "b.csv").write_text("entry_id,budget_amount,account_id,budget_date\n5,6,4,2024-12-02\n")
    rows = scan_table(spark, scratch, "daily_budget", fmt="csv").collect()
    assert sorted((r.account_id, r.entry_id, int(r.budget_amount)) for r in rows) == [(1, 2, 3), (4, 5, 6)]


def test_backups_keep_columns_beyond_the_schema(spark, scratch, data_dir):
    for name in ("daily_budget", "weekly_budget"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    ingest_jobs.ingest_expense_submissions(spark, f"{data_dir}/sf0.001", scratch, f"{scratch}/bad")
    export_jobs.snapshot_tables(spark, scratch, f"{scratch}/backup")
    assert {"note", "submission_id"} <= set(spark.read.parquet(f"{scratch}/backup/daily_expenses").columns)


@pytest.mark.parametrize("view", ["dashboard_overview", "prepared_ledger", "filter_date_range", "previous_period_entries",
                                  "period_comparison", "daily_totals"])
def test_ranges_read_only_their_months(spark, scratch, view):
    for month in (3, 10, 11, 12):
        sinks.append_expenses(entries(spark, [month], dt.date(2024, month, 2)), scratch)
    plan = getattr(views, view)(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "expense_date" in line]
    assert scans and all("PartitionFilters: [" in x and "expense_month" in x.split("PartitionFilters: [")[1] for x in scans)


def test_large_csv_exports_are_split_into_files(spark, scratch):
    rows = spark.range(0, 500_001, 1, 1)
    path = sinks.export_csv(rows, f"{scratch}/export")
    assert len(spark.read.text(path).inputFiles()) == 2
    assert sinks.read_csv(spark, path, rows.schema).distinct().count() == 500_001
