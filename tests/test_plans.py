"""Plan shape: filters reach the scan, no Python in keyed plans, top-k before the shuffle."""

from ledgerlens.jobs import JOBS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_is_pushed_to_parquet(spark, data_dir):
    text = plan(JOBS["daily_totals"](spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(expense_date), GreaterThanOrEqual(expense_date,2024-12-01)" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    text = plan(JOBS["daily_totals"](spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<account_id:bigint,expense_date:date,transport:decimal(18,2),food:decimal(18,2),data:decimal(18,2),other:decimal(18,2)>" in text


def test_keyed_plans_have_no_python(spark, data_dir):
    for name in ("dashboard_overview", "anomaly_report", "calendar_heatmap_wide", "insights", "account_dashboards"):
        text = plan(JOBS[name](spark, f"{data_dir}/sf0.01"))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_latest_entries_limit_applies_before_the_shuffle(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(JOBS["latest_entries"](spark, f"{data_dir}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_daily_rollup_combines_before_the_shuffle(spark, data_dir):
    text = plan(JOBS["daily_totals"](spark, f"{data_dir}/sf0.01"))
    assert "partial_sum" in text


def test_no_job_gathers_rows_into_one_partition(spark, data_dir):
    skip = ("stream", "refresh", "ingest", "export", "snapshot", "period_summary", "anomaly_report", "publish", "sync", "compact")
    for name, job in JOBS.items():
        if name.startswith(skip):
            continue
        text = plan(job(spark, f"{data_dir}/sf0.01"))
        assert "SinglePartition" not in text, name
