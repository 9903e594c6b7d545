"""Jobs that clean, erase and recover rows can run again without changing or adding anything."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import parse_amount
from ledgerlens.operators import ingest as IG
from ledgerlens.operators.cleaning import checked_entries, entry_changes
from ledgerlens.plans import ingest_jobs, upkeep_jobs
from ledgerlens.schema import EXPENSES, TABLES
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import read_ledger, scan_table, stored_rows

SUBMISSION = ("submission_id long, account_id long, entry_id long, received_at timestamp_ntz, expense_date string, "
              "transport string, food string, data string, other string, description string, note string")


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_issues_of_a_small_ledger(spark):
    day, one = dt.date(2024, 1, 5), Decimal("1.00")
    rows = [(1, 1, day, one, None, None, None, "Bus"), (1, 1, day, one, None, None, None, "Bus"),
            (1, 2, day, one, Decimal(0), None, None, "Bus"), (1, 3, day, one, None, None, None, "bus"),
            (1, 4, day, one, None, None, None, None), (1, 5, day, one, None, None, None, None), (1, 6, day, one, None, None, None, ""),
            (2, 7, day, one, None, None, None, "Bus"), (1, 8, dt.date(1924, 1, 5), one, None, None, None, "Bus"),
            (1, 9, dt.date(1924, 1, 5), one, None, None, None, "Bus")]
    found = checked_entries(spark.createDataFrame(rows, EXPENSES), "2022-01-01", "2024-12-31").collect()
    assert {row.entry_id: (row.copies, row.issue, row.repeat_of) for row in found} == {
        1: (2, None, None), 2: (1, "repeat", 1), 3: (1, None, None), 4: (1, None, None), 5: (1, "repeat", 4), 6: (1, None, None),
        7: (1, None, None), 8: (1, "bad_date", None), 9: (1, "bad_date", None)}


def test_a_clean_ledger_stays_as_it_is(spark, data_dir, scratch):
    first = upkeep_jobs.clean_ledger(spark, f"{data_dir}/sf0.01", target_root=f"{scratch}/clean", quarantine=f"{scratch}/aside")
    kept = first.where("issue IS NULL").select(*read_ledger(spark, f"{scratch}/clean").columns)
    assert 0 < kept.count() < first.count() and rows_of(kept) == rows_of(read_ledger(spark, f"{scratch}/clean"))
    assert upkeep_jobs.clean_ledger(spark, f"{scratch}/clean").where("issue IS NOT NULL OR copies > 1").count() == 0


def test_erased_accounts_are_gone_and_others_whole(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    busiest = read_ledger(spark, root).groupBy("account_id").count().orderBy(F.desc("count")).first().account_id
    report = upkeep_jobs.erase_accounts(spark, root, [busiest, -5], f"{scratch}/without").collect()
    assert [row.rows_left == row.rows_before - row.rows_erased for row in report] == [True] * 6
    assert next(row for row in report if row.table_name == "daily_expenses").rows_erased > 0
    for name in upkeep_jobs.PRIVATE_TABLES:
        left = stored_rows(spark, f"{scratch}/without", name)
        assert rows_of(left) == rows_of(stored_rows(spark, root, name).where(f"account_id != {busiest}").select(*left.columns))
    again = upkeep_jobs.erase_accounts(spark, f"{scratch}/without", busiest)
    assert again.where("rows_erased > 0 OR rows_before != rows_left").count() == 0


@pytest.mark.parametrize("text, date", [
    ("2024-5-1", "2024-05-01"), ("2024/05/01", "2024-05-01"), (" 1/5/2024\n", "2024-05-01"), ("2024-05-01T10:20:30", "2024-05-01"),
    ("31/12/2024T00:00:00", "2024-12-31"), ("2024-05/01", None), ("30/2/2024", None), ("0000/1/1", None), ("1-5-2024", None),
    ("2024-05-01 10:20:30", None), ("24/5/1", None), ("", None), (None, None)])
def test_dates_read_again(spark, text, date):
    found = spark.createDataFrame([(text,)], "t string").select(IG.read_date_again(F.col("t")).cast("string")).first()[0]
    assert found == date


@pytest.mark.parametrize("text, amount", [
    ("₵15", "15"), (" ₵1.239 ", "1.24"), ("12,5", "12.5"), ("₵12,50", "12.5"), ("-₵3,1", "-3.1"), ("12,505", None), ("1,234.5", None),
    ("15₵", None), ("₵", None), ("₵ 15", None), ("abc", None), ("NaN", None), ("", "0"), (None, "0"), ("7.5", "7.5")])
def test_amounts_read_again(spark, text, amount):
    found = spark.createDataFrame([(text,)], "t string").select(IG.read_amount_again(F.col("t")), parse_amount(F.col("t"))).first()
    assert found[0] == (amount and Decimal(amount)) and found[1] in (None, found[0])


def submissions(spark, root, rows):
    """Made-up submissions of (id, date, food)."""
    spark.createDataFrame([(i, 1, i, dt.datetime(2024, 1, 1), day, None, food, None, None, "x", None) for i, day, food in rows],
                          SUBMISSION).coalesce(1).write.mode("append").parquet(f"{root}/expense_submissions.parquet")


def test_recovering_twice_adds_nothing_and_later_submissions_once(spark, scratch):
    submissions(spark, scratch, [(1, "2024-01-01", "1"), (2, "1/2/2024", "₵2"), (2, "1/2/2024", "₵2"), (3, "soon", "1")])
    ids = lambda: sorted(row.entry_id for row in scan_table(spark, f"{scratch}/ledger", "daily_expenses").collect())
    run = lambda: ingest_jobs.recover_rejected_expenses(spark, scratch, f"{scratch}/ledger", f"{scratch}/quarantine")
    found = sorted((row.submission_id, row.first_reason, row.reject_reason) for row in run().collect())
    assert found == [(2, "bad_date", None), (2, "bad_date", None), (3, "bad_date", "bad_date")]
    run()
    assert ids() == [2, 2]
    submissions(spark, scratch, [(4, "2024-1-3", "4")])
    run()
    assert ids() == [2, 2, 4]


def test_a_named_load_is_stored_once(spark, scratch):
    submissions(spark, scratch, [(1, "2024-01-01", "1"), (3, "soon", "1")])
    for _ in range(2):
        ingest_jobs.ingest_expense_submissions(spark, scratch, f"{scratch}/ledger", f"{scratch}/quarantine", load_id="monday")
    assert scan_table(spark, f"{scratch}/ledger", "daily_expenses").count() == 1


def entries(spark, rows):
    """Made-up ledger rows of (entry, month, description)."""
    return spark.createDataFrame([(1, i, dt.date(2024, month, 3), Decimal(1), None, None, None, text) for i, month, text in rows], EXPENSES)


def files_under(folder):
    return {str(path) for path in Path(folder).rglob("*.parquet")}


def test_differences_between_a_table_and_its_copy(spark):
    rows = entries(spark, [(1, 1, "a"), (2, 1, "a"), (3, 1, None), (3, 1, None), (4, 1, "é"), (5, 1, ""), (7, 1, "x"), (7, 1, "x")])
    copy = entries(spark, [(1, 1, "a"), (3, 1, None), (3, 1, None), (4, 1, "e\u0301"), (5, 1, None), (6, 1, "a"), (7, 1, "x")])
    assert {row.entry_id: row.change for row in entry_changes(rows, copy).collect()} == {
        2: "added", 4: "changed", 5: "changed", 6: "removed", 7: "changed"}


def test_a_copy_in_line_stays_untouched(spark, data_dir, scratch):
    root, copy = f"{data_dir}/odd", f"{scratch}/copy"
    first = upkeep_jobs.sync_tables(spark, root, copy)
    assert {row.change for row in first.select("change").distinct().collect()} == {"added"}
    for name in upkeep_jobs.LEDGER_TABLES:
        assert rows_of(scan_table(spark, copy, name)) == rows_of(scan_table(spark, root, name))
    written = files_under(copy)
    assert upkeep_jobs.sync_tables(spark, root, copy).isEmpty() and files_under(copy) == written


def test_a_copy_of_emptied_tables_is_empty(spark, scratch):
    for side, rows in (("original", []), ("copy", [(1, 1, "a")])):
        for name in upkeep_jobs.LEDGER_TABLES:
            table = entries(spark, rows) if name == "daily_expenses" else spark.createDataFrame([], TABLES[name])
            table.write.parquet(f"{scratch}/{side}/{name}.parquet")
    run = lambda: [row.change for row in upkeep_jobs.sync_tables(spark, f"{scratch}/original", f"{scratch}/copy").collect()]
    assert run() == ["removed"] and run() == []


def test_compacting_merges_files_and_keeps_rows(spark, scratch):
    for load in range(3):
        sinks.append_expenses(entries(spark, [(load, 1, "a"), (load, 1, "a"), (9, 2 + load % 2, None)]), scratch, f"load-{load}")
    before = rows_of(read_ledger(spark, scratch))
    months = lambda: sorted((row.expense_month.month, row.rows, row.files_before, row.files_after)
                            for row in upkeep_jobs.compact_ledger(spark, scratch).collect())
    assert months() == [(1, 6, 3, 1), (2, 2, 2, 1), (3, 1, 1, 1)]
    assert rows_of(read_ledger(spark, scratch)) == before
    written = files_under(scratch)
    assert months() == [(1, 6, 1, 1), (2, 2, 1, 1), (3, 1, 1, 1)] and files_under(scratch) == written
    sinks.append_expenses(entries(spark, [(0, 1, "a")]), scratch, "load-0", replace=True)  # merged already
    assert rows_of(read_ledger(spark, scratch)) == before
    sinks.append_expenses(entries(spark, [(20, 1, "new")]), scratch, "load-3")
    assert read_ledger(spark, scratch, "2024-01-01", "2024-01-31").count() == 7
    assert months()[0] == (1, 7, 2, 1)


def test_a_stopped_rewrite_leaves_the_old_rows(spark, scratch):
    sinks.append_expenses(entries(spark, [(1, 1, "old")]), scratch)
    stopped = f"{scratch}/daily_expenses/_versions/000001/rows"  # as a job leaves it that ends before its list
    entries(spark, [(2, 1, "new")]).write.parquet(stopped)
    assert [row.entry_id for row in read_ledger(spark, scratch).collect()] == [1]
    assert [row.entry_id for row in sinks.overwrite_table(spark, entries(spark, [(3, 1, "newer")]), scratch, "daily_expenses").collect()] == [3]
    assert [row.entry_id for row in read_ledger(spark, scratch).collect()] == [3]


def test_a_task_writes_many_months_without_sorting_them(spark, scratch):
    """One file a month, also if a task has more months than it keeps open; the session's setting is left as it was."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    former = spark.conf.get(setting)
    rows = spark.range(0, 2400, 1, 1).selectExpr("id AS entry_id", "add_months(date'2023-01-01', CAST(id % 24 AS INT)) AS expense_month")
    with sinks.months_side_by_side(spark):
        assert spark.conf.get(setting) == "8"
        rows.write.partitionBy("expense_month").parquet(f"{scratch}/months")
    assert spark.conf.get(setting) == former
    assert len(list(Path(f"{scratch}/months").rglob("part-*.parquet"))) == 24
    assert spark.read.parquet(f"{scratch}/months").groupBy("expense_month").count().where("count = 100").count() == 24
