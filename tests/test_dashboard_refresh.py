"""The one-scan dashboard refresh writes the same rows as each view's own job."""

from ledgerlens.jobs import JOBS
from ledgerlens.plans.dashboard_refresh import publish_dashboard


def test_published_views_equal_the_single_jobs(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    counts = {r["dataset"]: r["rows"] for r in publish_dashboard(spark, root, out_dir=f"{scratch}/dash").collect()}
    assert len(counts) == 17
    for name, rows in counts.items():
        stored = spark.read.parquet(f"{scratch}/dash/{name}")
        single = JOBS[name](spark, root)
        assert stored.columns == single.columns, name
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, single.collect())), name
        assert rows == stored.count()


def ledger_with_an_account_that_spent_nothing(spark, scratch):
    rows = [(1, 1, 0), (1, 2, None), (2, 3, 5)]
    ledger = spark.createDataFrame(rows, "account_id bigint, entry_id bigint, food int").selectExpr(
        "account_id", "entry_id", "date'2024-12-02' expense_date", "CAST(0 AS DECIMAL(18,2)) transport",
        "CAST(food AS DECIMAL(18,2)) food", "CAST(0 AS DECIMAL(18,2)) data", "CAST(0 AS DECIMAL(18,2)) other", "'' description")
    ledger.write.parquet(f"{scratch}/root/daily_expenses.parquet")
    return f"{scratch}/root"


def test_accounts_that_spent_nothing_have_no_insights(spark, scratch):
    found = JOBS["insights"](spark, ledger_with_an_account_that_spent_nothing(spark, scratch)).collect()
    assert [(r["account_id"], r["type"]) for r in found] == [(2, "category")]


def test_dashboard_covers_accounts_that_spent_nothing(spark, scratch):
    root = ledger_with_an_account_that_spent_nothing(spark, scratch)
    written = {r["dataset"]: r["rows"] for r in publish_dashboard(spark, root, out_dir=f"{scratch}/dash").collect()}
    assert len(written) == 17 and written["insights"] == 1 and written["dashboard_overview"] == 2
