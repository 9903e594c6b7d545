"""Budget alerts that follow the ledger as its files arrive.

A week's alert names the entry, in saving order, that took its spend over the account's weekly
budget. Entries arrive late and in any order, so an earlier one can still turn up and move the
alert forward. Amounts are never negative, so it never moves back: a week's part of the state
needs only the entries up to the alert, which is at most as many as fit into the budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.operators.prepare import with_row_total
from ledgerlens.operators.settings import with_settings
from ledgerlens.streaming.ingest_stream import file_stream, run_stream
from ledgerlens.streaming.refresh import PERIOD, merge_totals, read_totals, table_exists

ALERT_DDL = ("account_id bigint, week_end date, weekly_budget int, entry_id bigint, expense_date date, "
             "spent decimal(18,2)")
WAITING = 100_000  # rows of a group held before those beyond the budget are dropped


def within_budget(entries: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries of each week up to the one that takes it over the budget, and where those are.

    ``entries`` has rows of week, entry id, day and cents. Returns one row per entry id, in order, with running
    sums in a fifth column; later entries can't change an alert and are left out.
    """
    entries = entries[np.lexsort((entries[:, 1], entries[:, 0])), :4]
    if not len(entries):
        return np.empty((0, 5), np.int64), np.empty(0, bool)
    first = np.flatnonzero(np.r_[True, (entries[1:, :2] != entries[:-1, :2]).any(axis=1)])
    cents, entries = np.add.reduceat(entries[:, 3], first), entries[first]
    start = np.flatnonzero(np.r_[True, entries[1:, 0] != entries[:-1, 0]])
    total = np.cumsum(cents)
    spent = total - np.repeat((total - cents)[start], np.diff(np.r_[start, len(entries)]))
    needed = spent - cents <= budget * 100
    return np.column_stack((entries[:, :3], cents, spent))[needed], (spent > budget * 100)[needed]


def first_crossings(rows: DataFrame) -> DataFrame:
    """The first entry of each account and week at which its running spend exceeds the budget.

    ``rows`` is a stream of ``account_id``, ``week_end``, ``weekly_budget``, ``entry_id``, ``day`` (days since
    1970) and ``cents``. Each batch gives the weeks it touched that are over budget, with ``spent`` in cents. Rows that
    share an entry id are added in one step. A week is judged by the budget that its newest rows bring;
    a raised budget does not withdraw an alert.

    An account's weeks are kept together by quarter: a group costs far more time than its rows.
    """
    def watch(key, frames, state):
        import pandas as pd

        new, waiting, budget = np.empty((0, 5), np.int64), [], 0
        for frame in frames:
            waiting.append(frame[["week", "entry_id", "day", "cents"]].to_numpy(dtype=np.int64))
            budget = int(frame["weekly_budget"].iloc[-1])
            if sum(map(len, waiting)) > WAITING + len(new):
                new, waiting = within_budget(np.concatenate((new[:, :4], *waiting)), budget)[0], []
        new = np.concatenate((new[:, :4], *waiting))
        known = np.frombuffer(state.get[0], dtype=np.int64).reshape(-1, 4) if state.exists else new[:0]
        touched = np.isin(known[:, 0], new[:, 0])
        needed, over = within_budget(np.concatenate((known[touched], new)), budget)
        state.update((np.concatenate((known[~touched], needed[:, :4])).tobytes(),))
        found = needed[over]
        yield pd.DataFrame({"account_id": key[0], "week": found[:, 0], "weekly_budget": budget, "entry_id": found[:, 1],
                            "day": found[:, 2], "cents": found[:, 4]})

    weeks = rows.withColumns({"week": F.unix_date("week_end"), "quarter": F.trunc("week_end", "quarter")}).drop("week_end")
    found = weeks.groupBy("account_id", "quarter").applyInPandasWithState(
        watch, "account_id long, week int, weekly_budget int, entry_id long, day int, cents long",
        "entries binary", "update", "NoTimeout")
    return found.withColumn("week_end", F.date_from_unix_date("week"))


def stream_budget_alerts(spark: SparkSession, source_dir: str, settings: DataFrame, table_path: str, checkpoint: str,
                         pattern: str | None = None, once: bool = True, max_files_per_trigger: int | None = None):
    """Keep ``table_path`` holding one alert per account and week over its weekly budget.

    Accounts without a settings row have the default budget; a budget of 0 gives no alerts. The
    written table is current after every batch, and a repeated batch leaves it as it was.
    """
    rows = with_row_total(file_stream(spark, source_dir, pattern, max_files_per_trigger)).where("total > 0")
    rows = with_settings(rows.select("account_id", "entry_id", "expense_date", "total"), settings, weekly_budget=None)
    spent = rows.where("weekly_budget > 0").select(
        "account_id", LF.week_end(F.col("expense_date")).alias("week_end"), "weekly_budget", "entry_id",
        F.unix_date("expense_date").alias("day"), (F.col("total") * 100).cast("long").alias("cents"))
    alerts = first_crossings(spent).select(
        "account_id", "week_end", "weekly_budget", "entry_id", F.date_from_unix_date("day").alias("expense_date"),
        LF.money(F.col("cents").cast("decimal(20,0)") / 100).alias("spent"), F.col("week_end").alias(PERIOD))

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_totals(batch, table_path, f"{checkpoint}/staging/{epoch:012d}", ["account_id", "week_end"], PERIOD)

    return run_stream(alerts, handle, checkpoint, once, output_mode="update")


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current alerts; none as long as no week was over its budget."""
    if not table_exists(spark, table_path):
        return spark.createDataFrame([], ALERT_DDL)
    return read_totals(spark, table_path, [part.split()[0] for part in ALERT_DDL.split(", ")])
