"""Ingest jobs: validate raw form submissions, append accepted rows, quarantine the rest.

Validation is a per-row projection, so a batch of any size is split without a
shuffle. Appends go to a new ``load_id`` folder of the target table and never read it. A job that may
be repeated takes its own ``load_id``: the same one again replaces that load instead of adding to it.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import CATEGORIES
from ledgerlens.operators import ingest as IG
from ledgerlens.operators.prepare import union_entries as union_by_name
from ledgerlens.schema import LEDGER_COLUMNS, TABLES
from ledgerlens.session import work_dir
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import read_ledger, read_submissions, scan_table

EXPENSE_OUTPUT = ["submission_id", "account_id", "entry_id", "expense_date", *CATEGORIES,
                  "description", "note", "reject_reason"]
DAILY_OUTPUT = ["submission_id", "account_id", "entry_id", "budget_date", "budget_amount", "reject_reason"]
WEEKLY_OUTPUT = ["submission_id", "account_id", "entry_id", "week_start", *IG.WEEKLY_AMOUNTS, "reject_reason"]

_IDS = "submission_id bigint, account_id bigint, entry_id bigint"
EXPENSE_DDL = (f"{_IDS}, expense_date date, " + ", ".join(f"{c} decimal(18,2)" for c in CATEGORIES)
               + ", description string, note string, reject_reason string")
DAILY_DDL = f"{_IDS}, budget_date date, budget_amount decimal(18,2), reject_reason string"
WEEKLY_DDL = (f"{_IDS}, week_start date, " + ", ".join(f"{c} decimal(18,2)" for c in IG.WEEKLY_AMOUNTS)
              + ", reject_reason string")


def _targets(spark: SparkSession, name: str, target_root, quarantine):
    base = None if target_root and quarantine else work_dir(spark, name)
    return target_root or f"{base}/ledger", quarantine or f"{base}/quarantine"


def split_write(checked: DataFrame, append, target_root: str, quarantine_path: str, load_id: str,
                replace: bool = False):
    """Append accepted rows with ``append`` and store rejected ones with their reason.

    The checked rows are cached for the two writes, so the input is parsed once.
    Returns the two folders written: ``(accepted, rejected)``.
    """
    checked = checked.persist()
    try:
        accepted = append(checked.filter(F.col("reject_reason").isNull()), target_root, load_id, replace)
        rejected = sinks.write_quarantine(checked.filter(F.col("reject_reason").isNotNull()), quarantine_path, load_id,
                                          replace)
    finally:
        checked.unpersist()
    return accepted, rejected


def write_expense_batch(checked: DataFrame, target_root: str, quarantine: str, load_id: str, replace: bool = False):
    """Append accepted expense rows to the ledger and quarantine the rejected ones."""
    return split_write(checked, sinks.append_expenses, target_root, f"{quarantine}/expense_submissions", load_id,
                       replace)


def written(spark: SparkSession, folders, ddl: str) -> DataFrame:
    """The rows just stored in an accepted and a rejected folder.

    Both are read with the output schema, so an empty folder reads as no rows and the
    accepted rows, which store no reason, read with a null ``reject_reason``.
    """
    names = [part.strip().split(" ")[0] for part in ddl.split(", ")]
    accepted, rejected = (spark.read.schema(ddl).parquet(f).select(*names) for f in folders)
    return accepted.unionByName(rejected)


def ingest_expense_submissions(spark: SparkSession, root: str, target_root: str | None = None,
                               quarantine: str | None = None, load_id: str | None = None) -> DataFrame:
    """Validate ``expense_submissions`` and append the accepted rows to the expense ledger.

    Accepted rows go to ``<target_root>/daily_expenses`` partitioned by expense month;
    rejected rows go to ``<quarantine>/expense_submissions`` with ``reject_reason``.
    Returns every submission row with its parsed values and reason, as stored.
    """
    target_root, quarantine = _targets(spark, "ingest_expense_submissions", target_root, quarantine)
    checked = IG.validate_expenses(read_submissions(spark, root, "expense_submissions"))
    folders = write_expense_batch(checked, target_root, quarantine, load_id or sinks.new_load_id(), replace=load_id is not None)
    return written(spark, folders, EXPENSE_DDL)


def ingest_daily_budgets(spark: SparkSession, root: str, target_root: str | None = None,
                         quarantine: str | None = None, load_id: str | None = None) -> DataFrame:
    """Validate daily-budget submissions and append the accepted ones to ``daily_budget``."""
    target_root, quarantine = _targets(spark, "ingest_daily_budgets", target_root, quarantine)
    checked = IG.validate_daily_budgets(read_submissions(spark, root, "budget_submissions"))
    folders = split_write(checked, sinks.append_daily_budgets, target_root,
                          f"{quarantine}/daily_budget_submissions", load_id or sinks.new_load_id(), replace=load_id is not None)
    return written(spark, folders, DAILY_DDL)


def ingest_weekly_budgets(spark: SparkSession, root: str, target_root: str | None = None,
                          quarantine: str | None = None, load_id: str | None = None) -> DataFrame:
    """Validate weekly-plan submissions and append the accepted ones to ``weekly_budget``."""
    target_root, quarantine = _targets(spark, "ingest_weekly_budgets", target_root, quarantine)
    checked = IG.validate_weekly_budgets(read_submissions(spark, root, "budget_submissions"))
    folders = split_write(checked, sinks.append_weekly_budgets, target_root,
                          f"{quarantine}/weekly_budget_submissions", load_id or sinks.new_load_id(), replace=load_id is not None)
    return written(spark, folders, WEEKLY_DDL)


def recover_rejected_expenses(spark: SparkSession, root: str, target_root: str | None = None,
                              quarantine: str | None = None, load_id: str | None = None) -> DataFrame:
    """Read rejected expense submissions again, and append those whose meaning is plain to the ledger.

    The others stay in quarantine with their reason. The load is named after the place of the
    submissions unless ``load_id`` names it, so a repeated run replaces what it recovered before.
    """
    target_root, quarantine = _targets(spark, "recover_rejected_expenses", target_root, quarantine)
    load_id = load_id or f"recovered-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    read = IG.recover_expenses(read_submissions(spark, root, "expense_submissions"))
    append = partial(sinks.append_expenses, extra=("note", "submission_id", "first_reason"))
    folders = split_write(read, append, target_root, f"{quarantine}/unreadable_expenses", load_id, replace=True)
    return written(spark, folders, f"{EXPENSE_DDL}, first_reason string").select(*EXPENSE_OUTPUT[:-1], "first_reason", "reject_reason")


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each submission's date text and its parsed date (null unless a real ISO date)."""
    rows = read_submissions(spark, root, "expense_submissions")
    parsed = IG.parse_dates(rows.withColumn("date_text", F.col("expense_date")))
    return parsed.select(F.col("submission_id").cast("bigint").alias("submission_id"), "date_text", "expense_date")


def conform_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each submission's four categories as money, other columns passed through."""
    rows = IG.conform_categories(read_submissions(spark, root, "expense_submissions"))
    return rows.select(F.col("submission_id").cast("bigint").alias("submission_id"), *CATEGORIES, "note")


def validate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Each submission accepted or rejected, with the first reason it fails."""
    return IG.validate_entries(read_submissions(spark, root, "expense_submissions"))


def accepted_expenses(spark: SparkSession, root: str) -> DataFrame:
    """The accepted expense submissions as ledger rows (with their note)."""
    checked = IG.validate_expenses(read_submissions(spark, root, "expense_submissions"))
    return checked.filter(F.col("reject_reason").isNull()).select(*LEDGER_COLUMNS, "note")


def union_entries(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger plus the accepted new submissions, matched by column name."""
    return union_by_name(read_ledger(spark, root).withColumn("note", F.lit(None).cast("string")),
                         accepted_expenses(spark, root)).select(*LEDGER_COLUMNS, "note")


def accepted_daily_budgets(spark: SparkSession, root: str) -> DataFrame:
    """The accepted daily-budget submissions as ``daily_budget`` rows."""
    checked = IG.validate_daily_budgets(read_submissions(spark, root, "budget_submissions"))
    columns = [f.name for f in TABLES["daily_budget"].fields]
    return checked.filter(F.col("reject_reason").isNull()).select(*columns)


def overwrite_daily_budget(spark: SparkSession, table_root: str, submissions_root: str) -> DataFrame:
    """Rewrite ``<table_root>/daily_budget`` as its rows plus the accepted budget submissions.

    Returns the table read back.
    """
    current = scan_table(spark, table_root, "daily_budget")
    rows = current.unionByName(accepted_daily_budgets(spark, submissions_root))
    return sinks.overwrite_table(spark, rows, table_root, "daily_budget", current)
