"""Parsing and validating raw submissions, appends, overwrite and CSV round trips."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ingest as IG
from ledgerlens.schema import EXPENSES, TABLES
from ledgerlens.sources import sinks
from ledgerlens.sources.sinks import read_csv
from ledgerlens.sources.tables import load_tables, scan_table

COLUMNS = ["submission_id", "expense_date", "transport", "food", "data", "other", "description", "note"]


def submissions(spark, rows, columns=COLUMNS):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def test_dates_parse_strictly(spark):
    texts = ["2024-02-29", " 2024-05-01 ", "2024-02-30", "01/05/2024", "2024/05/01", "2024-5-1",
             "2024-05-01T00:00:00", "", None, "2024-13-01", "0000-01-01"]
    rows = [(str(i), t, "1", "1", "1", "1", None, None) for i, t in enumerate(texts)]
    got = [r["expense_date"] for r in IG.parse_dates(submissions(spark, rows)).orderBy(F.col("submission_id").cast("int")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 5, 1)] + [None] * 9


def test_missing_date_column_is_an_error(spark):
    with pytest.raises(ValueError):
        IG.parse_dates(submissions(spark, [("1", "1")], ["submission_id", "food"]))


def test_amounts_parse_and_round_half_away_from_zero(spark):
    texts = ["12.345", "-0.005", " 7 ", "", None, "abc", "12,50", "₵15", "NaN", "+5", ".5", "5.", "-0.001", "2.675"]
    rows = [(str(i), "2024-01-01", t, "0", "0", "0", None, None) for i, t in enumerate(texts)]
    got = [r["transport"] for r in IG.conform_categories(submissions(spark, rows))
           .orderBy(F.col("submission_id").cast("int")).collect()]
    want = ["12.35", "-0.01", "7.00", "0.00", "0.00", None, None, None, None, None, None, None, "0.00", "2.68"]
    assert got == [None if w is None else Decimal(w) for w in want]


def test_absent_category_is_zero_and_unknown_columns_are_kept(spark):
    df = submissions(spark, [("1", "2024-01-01", "1", "2", "3", "x")],
                     ["submission_id", "expense_date", "transport", "food", "other", "note"])
    r = IG.conform_categories(df).collect()[0]
    assert (r["data"], r["note"]) == (Decimal("0.00"), "x")


def test_reject_reasons_in_order(spark):
    rows = [("1", "2024-02-30", "abc", "-1", "0", "0", None, None),
            ("2", "2024-01-01", "abc", "-1", "0", "0", None, None),
            ("3", "2024-01-01", "1", "-0.01", "0", "0", None, None),
            ("4", "2024-01-01", "0", "0", "0", "0", "  ", None),
            ("5", "2024-01-01", "-0.00", "0", "", None, "", None)]
    got = {r["submission_id"]: (r["accepted"], r["reject_reason"]) for r in IG.validate_entries(submissions(spark, rows)).collect()}
    assert got == {1: (False, "bad_date"), 2: (False, "bad_amount"), 3: (False, "negative_amount"),
                   4: (True, None), 5: (True, None)}
    desc = {r["submission_id"]: r["description"] for r in IG.validate_expenses(submissions(spark, rows)).collect()}
    assert desc[4] is None and desc[5] is None


def test_budget_forms(spark):
    cols = ["submission_id", "form", "entry_date", "budget_amount", "money_available", "weekly_budget", "expected_income"]
    rows = [("1", "daily_budget", "2024-01-01", "50", None, None, None),
            ("2", "Weekly Budget", "2024-01-01", None, "1", "1", "1"),
            ("3", "weekly_budget", "2024-01-03", None, "100", "-1", ""),
            ("4", "weekly_budget", "2024-01-03", None, "100", "70", "")]
    df = submissions(spark, rows, cols)
    daily = {r["submission_id"]: r["reject_reason"] for r in IG.validate_daily_budgets(df).collect()}
    assert daily == {1: None, 2: "unknown_form"}
    weekly = {r["submission_id"]: (r["week_start"], r["reject_reason"]) for r in IG.validate_weekly_budgets(df).collect()}
    assert weekly == {3: (dt.date(2024, 1, 3), "negative_amount"), 4: (dt.date(2024, 1, 3), None)}


def test_appends_keep_repeats_and_partition_by_month(spark, scratch):
    rows = [(1, 1, dt.date(2024, 1, 5), Decimal("1.00"), Decimal("0"), Decimal("0"), Decimal("0"), None)]
    df = spark.createDataFrame(rows, EXPENSES)
    sinks.append_expenses(df, scratch)
    sinks.append_expenses(df, scratch)
    stored = spark.read.parquet(f"{scratch}/daily_expenses")
    assert stored.count() == 2
    assert {r["expense_month"] for r in stored.collect()} == {dt.date(2024, 1, 1)}
    feb = load_tables(spark, scratch, "2024-02-01", "2024-02-29")[0]
    assert feb.count() == 0 and "PartitionFilters: [isnotnull(expense_month" in feb._jdf.queryExecution().executedPlan().toString()


def test_missing_budget_table_loads_empty(spark, scratch):
    spark.createDataFrame([], EXPENSES).write.parquet(f"{scratch}/daily_expenses.parquet")
    _, daily, weekly = load_tables(spark, scratch)
    assert daily.count() == 0 and weekly.columns == [f.name for f in TABLES["weekly_budget"].fields]


def test_overwrite_stages_rows_that_read_the_table(spark, scratch):
    table = f"{scratch}/daily_budget"
    first = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), Decimal("5.00"))], TABLES["daily_budget"])
    first.write.parquet(table)
    current = spark.read.parquet(table)
    added = spark.createDataFrame([(1, 2, dt.date(2024, 1, 1), None)], TABLES["daily_budget"])
    out = sinks.overwrite_table(spark, current.unionByName(added), scratch, "daily_budget")
    assert sorted(r["entry_id"] for r in out.collect()) == [1, 2] and out.columns == ["account_id", "entry_id", "budget_date", "budget_amount"]


def test_csv_round_trip_keeps_any_text(spark, scratch):
    # Made-up descriptions with separators, quotes, line breaks, spaces and non-ASCII text.
    texts = ["", None, ' a,b "q"\n\tline2 ', "é é 🎉 ﬁ", "back\\slash\"", "x\r\ny", " ", "\\N", "#hash"]
    rows = [(1, i, dt.date(2024, 1, 1), Decimal("1.50") if i % 2 else None, Decimal("0"), Decimal("0"), Decimal("0"), t)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, EXPENSES)
    sinks.export_csv(df.select("description", "entry_id", *[c for c in df.columns if c not in ("description", "entry_id")]),
                     f"{scratch}/daily_expenses")
    back = scan_table(spark, scratch, "daily_expenses", fmt="csv")
    assert sorted(back.collect(), key=lambda r: r["entry_id"]) == sorted(df.collect(), key=lambda r: r["entry_id"])
    assert sorted(read_csv(spark, f"{scratch}/daily_expenses", EXPENSES).collect()) == sorted(df.collect())


def test_weekly_plan_keeps_any_weekday(spark, scratch):
    rows = [(1, 5, dt.date(2024, 1, 3), Decimal("100.00"), Decimal("70.00"), Decimal("0.00"))]
    sinks.append_weekly_budgets(spark.createDataFrame(rows, TABLES["weekly_budget"]), scratch)
    stored = scan_table(spark, scratch, "weekly_budget").collect()
    assert [r["week_start"] for r in stored] == [dt.date(2024, 1, 3)]


def test_bundle_without_current_week_rows_has_no_weekly_analysis(spark, scratch):
    from ledgerlens.plans.export_jobs import export_report_bundle
    root = f"{scratch}/root"
    rows = [(1, 1, dt.date(2024, 1, 2), Decimal("5.00"), Decimal("0"), Decimal("0"), Decimal("0"), None)]
    spark.createDataFrame(rows, EXPENSES).write.parquet(f"{root}/daily_expenses.parquet")
    out = {r["dataset"]: r["rows"] for r in export_report_bundle(
        spark, root, "2024-01-01", "2024-01-31", "2024-01-31", out_dir=f"{scratch}/bundle").collect()}
    assert out == {"Transactions": 1, "Daily_Summary": 1, "Category_Summary": 4}
    with_week = export_report_bundle(spark, root, "2024-01-01", "2024-01-31", "2024-01-03", out_dir=f"{scratch}/b2")
    assert {r["dataset"]: r["rows"] for r in with_week.collect()}["Weekly_Analysis"] == 1


def test_snapshot_copies_every_row(spark, data_dir, scratch):
    from ledgerlens.plans.export_jobs import snapshot_tables
    root = f"{data_dir}/odd"
    out = {r["dataset"]: (r["source_table"], r["rows"]) for r in snapshot_tables(spark, root, f"{scratch}/backup").collect()}
    assert out["daily_expenses"] == ("daily_expenses", spark.read.parquet(f"{root}/daily_expenses.parquet").count())
    copy = spark.read.parquet(f"{scratch}/backup/Daily_budget")
    assert sorted(copy.collect()) == sorted(spark.read.parquet(f"{root}/daily_budget.parquet").collect())


def test_ingest_with_every_row_rejected(spark, scratch):
    from ledgerlens.plans.ingest_jobs import ingest_expense_submissions
    root = f"{scratch}/root"
    cols = "submission_id long, received_at timestamp_ntz, account_id long, entry_id long, expense_date string, " \
           "transport string, food string, data string, other string, description string, note string"
    # Made-up submissions whose dates are all impossible.
    rows = [(1, dt.datetime(2024, 1, 1), 1, 1, "2024-02-30", "1", "1", "1", "1", None, None),
            (2, dt.datetime(2024, 1, 1), 1, 2, "31/01/2024", "1", "1", "1", "1", None, None)]
    spark.createDataFrame(rows, cols).write.parquet(f"{root}/expense_submissions.parquet")
    out = ingest_expense_submissions(spark, root, f"{scratch}/ledger", f"{scratch}/quarantine")
    assert sorted(r["reject_reason"] for r in out.collect()) == ["bad_date", "bad_date"]
    assert spark.read.schema(EXPENSES).parquet(f"{scratch}/ledger/daily_expenses").count() == 0
