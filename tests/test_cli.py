"""The command-line runner."""

import datetime as dt

from ledgerlens.__main__ import main
from ledgerlens.jobs import JOBS
from ledgerlens.session import cluster_settings


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_runs_a_job_and_writes_it(spark, data_dir, scratch):
    out = f"{scratch}/out"
    assert main(["daily_totals", f"{data_dir}/sf0.001", out, "--param", "start=2024-12-01",
                 "--param", "end=2024-12-07"]) == 0
    dates = {r["expense_date"] for r in spark.read.parquet(out).collect()}
    assert dates and all(dt.date(2024, 12, 1) <= d <= dt.date(2024, 12, 7) for d in dates)


def test_cluster_settings_scale_with_input():
    small, big = cluster_settings(1 << 30), cluster_settings(3 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.shuffle.partitions"] == str((3 << 40) // (256 << 20))


def test_explain_prints_the_plan(spark, data_dir, capsys):
    assert main(["weekly_totals", f"{data_dir}/sf0.001", "--explain"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out or "Scan parquet" in out
