"""Continuous ingestion of form submissions arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ingest as IG
from ledgerlens.plans.ingest_jobs import EXPENSE_DDL, EXPENSE_OUTPUT, split_write, write_expense_batch, written
from ledgerlens.sources import sinks


def file_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (optionally only names matching ``pattern``)."""
    # Folders of a partitioned table are searched without turning their names into columns.
    batch = spark.read.option("recursiveFileLookup", True)
    stream = spark.readStream.option("recursiveFileLookup", True)
    if pattern:
        batch = batch.option("pathGlobFilter", pattern)
        stream = stream.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    schema = batch.parquet(source_dir).schema
    return stream.schema(schema).parquet(source_dir)


def _batch_load_id(batch: DataFrame, name: str, epoch: int) -> str:
    """Names a batch of one stream: a restarted stream keeps its query id, another stream has its own."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{name}-{query}-{epoch:012d}"


def run_stream(query_df: DataFrame, handler, checkpoint: str, once: bool = True,
               output_mode: str = "append"):
    """Start ``foreachBatch(handler)``; with ``once`` process what is there and stop."""
    writer = (query_df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def stream_expense_submissions(spark: SparkSession, source_dir: str, target_root: str,
                               quarantine: str, checkpoint: str, pattern: str | None = None,
                               name: str = "expenses", once: bool = True,
                               max_files_per_trigger: int | None = None):
    """Validate expense submissions as files arrive; append accepted rows, quarantine the rest.

    Each micro-batch writes into its own ``load_id`` folder named by batch number, so
    a batch replayed after a failure overwrites its earlier attempt.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        checked = IG.validate_expenses(IG.as_text(batch))
        write_expense_batch(checked, target_root, quarantine, _batch_load_id(batch, name, epoch), replace=True)

    source = file_stream(spark, source_dir, pattern, max_files_per_trigger)
    return run_stream(source, handle, checkpoint, once)


def stream_budget_submissions(spark: SparkSession, source_dir: str, target_root: str,
                              quarantine: str, checkpoint: str, pattern: str | None = None,
                              name: str = "budgets", once: bool = True,
                              max_files_per_trigger: int | None = None):
    """Route budget submissions as files arrive: daily rows to ``daily_budget``, weekly
    rows to ``weekly_budget``, rejected rows (with their reason) to the quarantine."""
    def handle(batch: DataFrame, epoch: int) -> None:
        text = IG.as_text(batch).persist()
        try:
            load_id = _batch_load_id(batch, name, epoch)
            split_write(IG.validate_daily_budgets(text), sinks.append_daily_budgets, target_root,
                        f"{quarantine}/daily_budget_submissions", load_id, replace=True)
            split_write(IG.validate_weekly_budgets(text), sinks.append_weekly_budgets, target_root,
                        f"{quarantine}/weekly_budget_submissions", load_id, replace=True)
        finally:
            text.unpersist()

    source = file_stream(spark, source_dir, pattern, max_files_per_trigger)
    return run_stream(source, handle, checkpoint, once)


def ingested_expenses(spark: SparkSession, target_root: str, quarantine: str) -> DataFrame:
    """Everything the expense stream has stored: accepted ledger rows and quarantined rows."""
    return written(spark, (f"{target_root}/daily_expenses", f"{quarantine}/expense_submissions"), EXPENSE_DDL)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def ingested_budgets(spark: SparkSession, target_root: str, quarantine: str) -> DataFrame:
    """Everything the budget stream has stored, one row per submission.

    Columns: ``submission_id``, ``account_id``, ``entry_id``, ``form``, ``entry_date``
    (the parsed date) and ``reject_reason``.
    """
    cols = ["submission_id", "account_id", "entry_id", "form", "entry_date", "reject_reason"]
    parts = []
    for table, date_col, form in (("daily_budget", "budget_date", IG.DAILY_FORM),
                                  ("weekly_budget", "week_start", IG.WEEKLY_FORM)):
        accepted = _stored(spark, f"{target_root}/{table}")
        if accepted is not None:
            parts.append(accepted.select("submission_id", "account_id", "entry_id", F.lit(form).alias("form"),
                                         F.col(date_col).alias("entry_date"),
                                         F.lit(None).cast("string").alias("reject_reason")))
        rejected = _stored(spark, f"{quarantine}/{table}_submissions")
        if rejected is not None:
            parts.append(rejected.select("submission_id", "account_id", "entry_id", "form",
                                         F.col(date_col).alias("entry_date"), "reject_reason"))
    if not parts:
        return spark.createDataFrame([], "submission_id bigint, account_id bigint, entry_id bigint, form string, "
                                         "entry_date date, reject_reason string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*cols)
