"""Streams resume from their checkpoints without losing or repeating rows."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from ledgerlens.operators import ingest as IG
from ledgerlens.operators import timeseries as TS
from ledgerlens.streaming import ingest_stream as IS
from ledgerlens.streaming import refresh as RF
from tests import golden as G


def land(spark, df, landing, name):
    """Write ``df`` as one Parquet file named ``<name>.parquet`` in the landing folder."""
    staged = f"{landing}/../staging-{name}"
    df.coalesce(1).write.mode("overwrite").parquet(staged)
    src = [p for p in spark.read.parquet(staged).inputFiles()][0].replace("file:", "")
    shutil.copy(src, f"{landing}/{name}.parquet")


def test_refresh_daily_totals_survives_restart_and_back_dated_rows(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    ledger = G.ledger(spark)
    land(spark, ledger.filter(F.col("entry_id") <= 10), landing, "daily_expenses-1")
    table, ck = f"{scratch}/daily_totals", f"{scratch}/checkpoint"
    RF.refresh_daily_totals(spark, landing, table, ck, pattern="daily_expenses*.parquet")
    # Restart, then append rows including one dated a year earlier and a repeated row.
    late = spark.createDataFrame([(1, 99, dt.date(2023, 1, 6), *[G._money("5")] * 4, None)], ledger.schema)
    land(spark, ledger.filter(F.col("entry_id") > 10).unionByName(late).unionByName(ledger.filter(F.col("entry_id") == 3)),
         landing, "daily_expenses-2")
    RF.refresh_daily_totals(spark, landing, table, ck, pattern="daily_expenses*.parquet")
    RF.refresh_daily_totals(spark, landing, table, ck, pattern="daily_expenses*.parquet")
    everything = spark.read.parquet(*[f"{landing}/daily_expenses-{i}.parquet" for i in (1, 2)])
    want = sorted(TS.daily_totals(everything).collect())
    got = sorted(RF.read_totals(spark, table, ["account_id", "expense_date", "total"]).collect())
    assert got == want


def test_expense_stream_matches_batch_validation(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    cols = "submission_id long, account_id long, entry_id long, received_at timestamp_ntz, expense_date string, " \
           "transport string, food string, data string, other string, description string, note string"
    ts = dt.datetime(2024, 1, 1, 9)
    # Made-up submissions, some deliberately malformed.
    first = spark.createDataFrame([(1, 1, 10, ts, "2024-01-05", "1.5", "", None, "0", "bus", None),
                                   (2, 1, 11, ts, "2024-02-30", "1", "1", "1", "1", None, None),
                                   (2, 1, 11, ts, "2024-02-30", "1", "1", "1", "1", None, None)], cols)
    second = spark.createDataFrame([(3, 2, 12, ts, "2019-03-01", "abc", "1", "1", "1", "", "x"),
                                    (4, 2, 13, ts, " 2024-01-07 ", "-2", "1", "1", "1", " ", None)], cols)
    out, q, ck = f"{scratch}/ledger", f"{scratch}/quarantine", f"{scratch}/checkpoint"
    land(spark, first, landing, "expense_submissions-1")
    IS.stream_expense_submissions(spark, landing, out, q, ck, pattern="expense_submissions*.parquet")
    land(spark, second, landing, "expense_submissions-2")
    IS.stream_expense_submissions(spark, landing, out, q, ck, pattern="expense_submissions*.parquet")
    IS.stream_expense_submissions(spark, landing, out, q, ck, pattern="expense_submissions*.parquet")
    got = sorted(tuple(r) for r in IS.ingested_expenses(spark, out, q).collect())
    batch = IG.validate_expenses(IG.as_text(first.unionByName(second)))
    want = sorted(tuple(r) for r in batch.select(*IS.EXPENSE_OUTPUT).collect())
    assert got == want and len(got) == 5
    assert {r["reject_reason"] for r in IS.ingested_expenses(spark, out, q).collect()} == \
        {None, "bad_date", "bad_amount", "negative_amount"}


def test_budget_stream_routes_forms_and_survives_restart(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    cols = "submission_id long, received_at timestamp_ntz, account_id long, entry_id long, form string, " \
           "entry_date string, budget_amount string, money_available string, weekly_budget string, expected_income string"
    ts = dt.datetime(2024, 1, 1, 9)
    # Made-up budget form posts: a daily budget, a weekly plan, an unknown form and a bad amount.
    first = spark.createDataFrame([(1, ts, 1, 10, "daily_budget", "2024-01-05", "50", None, None, None),
                                   (2, ts, 1, 11, "weekly_budget", "2024-01-03", None, "900", "700", "")], cols)
    second = spark.createDataFrame([(3, ts, 2, 12, "Weekly Budget", "2024-01-08", None, "1", "1", "1"),
                                    (4, ts, 2, 13, "daily_budget", "2024-01-09", "abc", None, None, None),
                                    (4, ts, 2, 13, "daily_budget", "2024-01-09", "abc", None, None, None)], cols)
    out, q, ck = f"{scratch}/tables", f"{scratch}/quarantine", f"{scratch}/checkpoint"
    land(spark, first, landing, "budget_submissions-1")
    IS.stream_budget_submissions(spark, landing, out, q, ck, pattern="budget_submissions*.parquet")
    land(spark, second, landing, "budget_submissions-2")
    IS.stream_budget_submissions(spark, landing, out, q, ck, pattern="budget_submissions*.parquet")
    IS.stream_budget_submissions(spark, landing, out, q, ck, pattern="budget_submissions*.parquet")
    got = sorted((r["submission_id"], r["form"], r["entry_date"], r["reject_reason"])
                 for r in IS.ingested_budgets(spark, out, q).collect())
    assert got == [(1, "daily_budget", dt.date(2024, 1, 5), None), (2, "weekly_budget", dt.date(2024, 1, 3), None),
                   (3, "Weekly Budget", dt.date(2024, 1, 8), "unknown_form"),
                   (4, "daily_budget", dt.date(2024, 1, 9), "bad_amount"),
                   (4, "daily_budget", dt.date(2024, 1, 9), "bad_amount")]
    assert spark.read.parquet(f"{out}/weekly_budget").select("week_start").first()[0] == dt.date(2024, 1, 3)


def test_refresh_keeps_unchanged_groups_of_touched_days(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    schema = G.ledger(spark).schema
    m = G._money

    def rows(*items):
        return spark.createDataFrame([(a, e, d, m(t), m("0"), m("0"), m("0"), None) for a, e, d, t in items], schema)

    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    land(spark, rows((1, 1, d1, "5"), (1, 2, d2, "7"), (2, 3, d1, "11")), landing, "daily_expenses-1")
    table, ck = f"{scratch}/totals", f"{scratch}/checkpoint"
    RF.refresh_daily_totals(spark, landing, table, ck, pattern="daily_expenses*.parquet")
    # Account 1 changes on d1 only and account 2 on d2 only; both days are touched.
    land(spark, rows((1, 4, d1, "1"), (2, 5, d2, "2")), landing, "daily_expenses-2")
    RF.refresh_daily_totals(spark, landing, table, ck, pattern="daily_expenses*.parquet")
    got = {(r["account_id"], r["expense_date"]): r["total"]
           for r in RF.read_totals(spark, table, ["account_id", "expense_date", "total"]).collect()}
    assert got == {(1, d1): m("6"), (1, d2): m("7"), (2, d1): m("11"), (2, d2): m("2")}
