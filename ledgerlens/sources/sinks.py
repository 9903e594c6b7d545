"""Writing ledger tables, exports and backups.

Appends never read the table they add to. Each append goes to its own ``load_id``
folder, so a retried stream batch replaces its own output instead of adding it twice.
Exports are distributed writes; the returned DataFrames read the written data back,
so callers see exactly what was stored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import as_date
from ledgerlens.schema import TABLES
from ledgerlens.sources.tables import (CSV_READ, CSV_WRITE, EXPENSE_MONTH, VERSIONS, conform, file_system, replaced_parts,
                                       stored_parts, stored_rows)

LOAD_ID = "load_id"


def new_load_id(prefix: str = "batch") -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _append(rows: DataFrame, table_path: str, load_id: str, replace: bool = False, partition_cols=()) -> str:
    """Write ``rows`` as the table's ``load_id`` folder.

    An existing folder is an error, unless the caller knows it for an earlier attempt at
    the same load and asks to ``replace`` it.
    """
    target = f"{table_path.rstrip('/')}/{LOAD_ID}={load_id}"
    writer = rows.write.mode("overwrite" if replace else "errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(target)
    return target


def by_month(rows: DataFrame) -> DataFrame:
    """Add ``expense_month`` and deal rows by it: few files a month, and several tasks for a busy one."""
    return rows.withColumn(EXPENSE_MONTH, LF.month_start(F.col("expense_date"))).repartitionByRange(EXPENSE_MONTH, "entry_id")


def append_expenses(rows: DataFrame, root: str, load_id: str | None = None, replace: bool = False,
                    extra=("note", "submission_id")) -> str:
    """Append validated expense rows to ``<root>/daily_expenses``.

    Rows are partitioned by ``expense_month``; duplicates and back-dated rows are kept.
    ``extra`` columns present in ``rows`` (the form's note, the submission id) are kept
    for lineage; readers of the ledger schema ignore them.
    """
    out = by_month(conform(rows, TABLES["daily_expenses"], keep=extra))
    return _append(out, f"{root.rstrip('/')}/daily_expenses", load_id or new_load_id(), replace, [EXPENSE_MONTH])


def append_daily_budgets(rows: DataFrame, root: str, load_id: str | None = None, replace: bool = False) -> str:
    """Append validated daily budgets; a date may be budgeted again."""
    out = conform(rows, TABLES["daily_budget"], keep=("submission_id",))
    return _append(out, f"{root.rstrip('/')}/daily_budget", load_id or new_load_id(), replace)


def append_weekly_budgets(rows: DataFrame, root: str, load_id: str | None = None, replace: bool = False) -> str:
    """Append validated weekly plans; ``week_start`` is stored as given, any weekday."""
    out = conform(rows, TABLES["weekly_budget"], keep=("submission_id",))
    return _append(out, f"{root.rstrip('/')}/weekly_budget", load_id or new_load_id(), replace)


def write_quarantine(rows: DataFrame, path: str, load_id: str | None = None, replace: bool = False) -> str:
    """Store rejected submissions, with their reason, for review."""
    return _append(rows, path, load_id or new_load_id(), replace)


@contextmanager
def months_side_by_side(spark: SparkSession, most: int = 8):
    """Let a task write up to ``most`` months at once, instead of first sorting all its rows by month in memory."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    former = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, former)


def overwrite_table(spark: SparkSession, rows: DataFrame, root: str, name: str, former: DataFrame | None = None) -> DataFrame:
    """Make ``rows`` the whole contents of a table and return the table read back.

    They become a new version in the table's folder. It counts from the moment it is complete, so a
    stop at any point leaves the old rows or the new ones, each once, and ``rows`` may read the table.
    Nothing is deleted: what a version replaced can be removed once no job reads it any more.
    Loads stored since ``former`` was read (by default: now) stay besides the new rows. A load
    that was replaced stays so if it is repeated. Rewrite a table by one job at a time.
    """
    table = f"{root.rstrip('/')}/{name}"
    place, files = file_system(spark, root)
    complete = lambda version: files.exists(file_system(spark, f"{table}/{VERSIONS}/{version}/replaced/_SUCCESS")[0])
    versions = sorted(s.getPath().getName() for s in files.globStatus(file_system(spark, f"{table}/{VERSIONS}/*")[0]) or ())
    replaced = next((replaced_parts(spark, root, name, v) for v in reversed(versions) if complete(v)), set())
    if former is None and stored_parts(spark, root, name):
        former = stored_rows(spark, root, name)
    base = files.makeQualified(place).toUri().getPath().rstrip("/")
    for file in former.inputFiles() if former is not None else ():
        part = unquote(urlsplit(file).path).removeprefix(f"{base}/").split("/")
        replaced.add(part[0] if part[0] != name else "/".join(part[:2]))
    version = f"{table}/{VERSIONS}/{int(versions[-1]) + 1 if versions else 1:06d}"
    writer = rows.write.mode("errorifexists")
    with months_side_by_side(spark):
        (writer.partitionBy(EXPENSE_MONTH) if EXPENSE_MONTH in rows.columns else writer).parquet(f"{version}/rows")
    if not spark.read.schema(rows.schema).parquet(f"{version}/rows").inputFiles():  # no month, no file: keep the columns
        spark.createDataFrame([], rows.drop(EXPENSE_MONTH).schema).write.mode("append").parquet(f"{version}/rows")
    spark.createDataFrame([(part,) for part in sorted(replaced)], "value string").coalesce(1).write.text(f"{version}/replaced")
    return stored_rows(spark, root, name)


def write_table(rows: DataFrame, root: str, name: str) -> str:
    """Store ``rows``, with all their columns, as a new table; the expense ledger by month."""
    path = f"{root.rstrip('/')}/{name}"
    monthly = name == "daily_expenses"
    writer = (by_month(rows) if monthly else rows).write.mode("errorifexists")
    (writer.partitionBy(EXPENSE_MONTH) if monthly else writer).parquet(path)
    return path


def write_dataset(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet dataset; by default an existing folder is an error."""
    df.write.mode(mode).parquet(path)
    return path


def stamped(path: str, day=None, with_time: bool = False) -> str:
    """``path`` with a ``yyyyMMdd`` (or ``yyyyMMdd_HHmmss``) stamp appended."""
    if with_time:
        stamp = dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    else:
        stamp = as_date(day).strftime("%Y%m%d")
    return f"{path.rstrip('/')}_{stamp}"


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header; any text reads back unchanged with ``read_csv``.

    An existing folder is an error: exports never replace earlier files.
    """
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by ``export_csv`` with the given schema, columns matched by name."""
    raw = spark.read.options(**CSV_READ).csv(path)
    return conform(raw, schema)


def counted(spark: SparkSession, written: dict[str, str], extra: dict[str, str] | None = None) -> DataFrame:
    """One ``(dataset, rows)`` row per written dataset, counted from what was stored."""
    parts = []
    for name, path in written.items():
        cols = [F.lit(name).alias("dataset")]
        if extra and name in extra:
            cols.append(F.lit(extra[name]).alias("source_table"))
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(*cols, "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
