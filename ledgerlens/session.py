"""Session and work-folder helpers.

Jobs that write (ingest, exports, backups, streams) put their output under the shared
folder the cluster names in ``spark.checkpoint.dir`` unless the caller passes explicit
paths. In local mode an unset folder is replaced by a fresh temporary one; on a cluster
an unset folder is an error, because a machine-local path would not survive the loss
of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def cluster_settings(scanned_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a cluster job that reads about ``scanned_bytes`` of ledger data.

    Shuffles start with one partition per ``target_partition_bytes`` of input (adaptive
    execution then merges small ones and splits skewed ones), scan splits have the same
    size, and streaming state lives in RocksDB so that large per-day state does not
    have to fit in executor memory.
    """
    partitions = max(200, scanned_bytes // target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the operators rely on.

    UTC session time, adaptive execution with partition coalescing and skew-join
    splitting, and ANSI mode (the operators use ``try_*`` functions where input may
    be bad). ``extra`` adds settings, such as those of ``cluster_settings``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_local_folders: dict[str, str] = {}  # by application


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    context = spark.sparkContext
    if not (context.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "so that written tables and checkpoints survive the loss of an executor")
    if context.applicationId not in _local_folders:
        _local_folders[context.applicationId] = tempfile.mkdtemp(prefix="ledgerlens-")
    return _local_folders[context.applicationId]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/ledgerlens/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared folder and continue from the written copy.

    Used where an intermediate is read by several branches of one plan: it is computed once, each
    branch reads only the columns it needs, and the copy survives the loss of the executors that made it.
    """
    path = work_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
