"""Scans of stored tables: Parquet, CSV with a header, and relational databases."""

from __future__ import annotations

from collections import defaultdict
from fnmatch import fnmatchcase
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import as_date
from ledgerlens.schema import TABLES

# CSV options under which any text, including separators, quotes, line breaks,
# surrounding spaces and the empty string, reads back exactly as written. A file with line
# breaks in its texts is read by one task, so files are kept short.
CSV_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": '""',
             "maxRecordsPerFile": 500_000}
CSV_READ = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False, "nullValue": "\u0000", "emptyValue": "",
            "mode": "FAILFAST"}

EXPENSE_MONTH = "expense_month"
VERSIONS = "_versions"  # plain reads and streams of a table's folder pass over this name


def is_missing(error: AnalysisException) -> bool:
    return (error.getCondition() or "") == "PATH_NOT_FOUND"


def file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` (which may be a pattern) and the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def replaced_parts(spark: SparkSession, root: str, name: str, version: str) -> set[str]:
    """The files and folders under ``root`` whose rows a version of a table holds instead."""
    return {row.value for row in spark.read.text(f"{root.rstrip('/')}/{name}/{VERSIONS}/{version}/replaced").collect()}


def stored_parts(spark: SparkSession, root: str, name: str) -> list[tuple[str, ...]]:
    """What holds a table's rows, each layout by itself, found with one listing.

    A table that was rewritten has versions. The newest complete one takes the place of what it
    lists as replaced; loads appended since then count besides.
    """
    layouts = (f"{name}.parquet", f"{name}/*.parquet", f"{name}/load_id=*", f"{name}/{EXPENSE_MONTH}=*")
    complete = f"{name}/{VERSIONS}/*/replaced/_SUCCESS"
    pattern, files = file_system(spark, f"{root.rstrip('/')}/{{{','.join((*layouts, complete))}}}")
    found = [status.getPath().toString().split("/") for status in files.globStatus(pattern) or ()]
    versions = [path[-3] for path in found if path[-1] == "_SUCCESS"]
    parts = {layout: [part for part in ("/".join(path[-1 - layout.count("/"):]) for path in found) if fnmatchcase(part, layout)]
             for layout in layouts}
    if not versions:
        return [(layout,) for layout in layouts if parts[layout]]
    replaced = replaced_parts(spark, root, name, max(versions))
    later = [tuple(part for part in parts[layout] if part not in replaced) for layout in layouts]
    return [(f"{name}/{VERSIONS}/{max(versions)}/rows",), *filter(None, later)]


def _read_parquet(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                  months: tuple | None = None, columns=()) -> DataFrame:
    """Read all rows stored under a table's name.

    They lie in ``<root>/<name>.parquet``, a file or a folder, and in ``<root>/<name>``, as
    plain files, by load or by month. Appends go to the latter, so both can exist. Of
    those stored by month only the ``months`` from the first to the last are read. With a ``schema`` the files are read by column name without inferring a schema
    from their footers; partition columns of the folder layout are still added.
    """
    base = root.rstrip("/")
    found = []
    for part in stored_parts(spark, root, name) or [(f"{name}.parquet",)]:  # reading what is absent raises the right error
        reader = spark.read.schema(schema) if schema is not None else spark.read
        if "=" in part[0]:
            reader = reader.option("basePath", f"{base}/{name}").option("mergeSchema", schema is None)
        rows = reader.parquet(*(f"{base}/{path}" for path in part))
        if months and EXPENSE_MONTH in rows.columns:
            rows = rows.filter(F.col(EXPENSE_MONTH).between(*map(F.lit, months)))
        found.append(rows.selectExpr(*columns) if columns else rows)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def stored_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns stored under a table's name, without those of the folder layout."""
    return _read_parquet(spark, root, name).drop("load_id", EXPENSE_MONTH)


def stored_files(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Some columns of all rows of a table, with the ``file`` each row lies in and its size in ``bytes``."""
    return _read_parquet(spark, root, name, TABLES[name],
                         columns=(*columns, "_metadata.file_path AS file", "_metadata.file_size AS bytes"))


def _first_line(spark: SparkSession, file: str) -> str:
    """The header of a CSV file; no more than a buffer of it is read."""
    path, files = file_system(spark, file)
    java = spark._jvm.java.io
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(files.getConf()).getCodec(path)
    stream = files.open(path)
    try:
        data = codec.createInputStream(stream) if codec else stream
        return java.BufferedReader(java.InputStreamReader(data, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def _read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files by the header of each: those with equal headers together, then united by name."""
    options = {**CSV_READ, "multiLine": multi_line}
    groups = defaultdict(list)
    for file in spark.read.text(path).inputFiles():
        groups[_first_line(spark, unquote(file))].append(unquote(file))
    if len(groups) > 1:
        groups.pop("", None)  # files without any line
    paths = list(groups.values()) if len(groups) > 1 else [path]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [spark.read.options(**options).csv(files) for files in paths])


def conform(df: DataFrame, schema: T.StructType, keep=()) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            dtype = dict(df.dtypes).get(field.name)
            c = F.to_date(c, "yyyy-MM-dd") if dtype == "string" else c.cast("date")
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols, *[c for c in keep if c in df.columns])


def scan_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None, keep=(), multi_line: bool = True) -> DataFrame:
    """Read a stored table by name, matching columns by name and typing them.

    ``fmt="csv"`` reads ``<root>/<name>`` as CSV files with a header row: every value
    is read as text, columns are found by header name whatever their order, and an
    empty field is null. Text is never trimmed or case-folded. Each file is read by one task, as
    a text may hold line breaks; with ``multi_line=False``, for texts without any, large files are split.
    """
    schema = schema or TABLES[name]
    if fmt == "parquet":
        raw = _read_parquet(spark, root, name, schema)
    elif fmt == "csv":
        raw = _read_csv(spark, f"{root.rstrip('/')}/{name}", multi_line)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, schema, keep)


def scan_or_empty(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Like ``scan_table``, but a table not created yet reads as empty; other errors raise."""
    schema = schema or TABLES[name]
    try:
        df = scan_table(spark, root, name, schema=schema)
        df.schema  # resolve now, so a missing path raises here
        return df
    except AnalysisException as error:
        if not is_missing(error):
            raise
    return spark.createDataFrame([], schema)


def load_tables(spark: SparkSession, root: str, start=None, end=None):
    """The expense ledger and both budget tables.

    Expenses are cut to ``start..end`` only when both bounds are given; a ledger
    partitioned by ``expense_month`` then reads only the months that overlap the range.
    The budget tables are read whole; one that does not exist yet is empty.
    """
    expenses = read_ledger(spark, root, start, end)
    daily_budget = scan_or_empty(spark, root, "daily_budget")
    weekly_budget = scan_or_empty(spark, root, "weekly_budget")
    return expenses, daily_budget, weekly_budget


def read_ledger(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The expense ledger, cut to ``start..end`` with month pruning when both are given."""
    schema = TABLES["daily_expenses"]
    if start is None or end is None:
        raw = _read_parquet(spark, root, "daily_expenses", schema)
    else:
        s, e = as_date(start), as_date(end)
        raw = _read_parquet(spark, root, "daily_expenses", schema, (s.replace(day=1), e.replace(day=1)))
        raw = raw.filter(F.col("expense_date").between(F.lit(s), F.lit(e)))
    return raw.select(*[f.name for f in schema.fields])


def read_settings(spark: SparkSession, root: str) -> DataFrame:
    """Account settings; an absent table means every account uses the defaults."""
    return scan_or_empty(spark, root, "account_settings")


def read_submissions(spark: SparkSession, root: str, name: str = "expense_submissions") -> DataFrame:
    """Raw submissions with every column as text."""
    raw = _read_parquet(spark, root, name)
    return raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict):
    """Smallest and largest value of ``column``, read with one pushed-down query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def scan_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType | None = None,
              partition_column: str = "entry_id", num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a whole relational table into the cluster with the ledger schema.

    The read is split into ``num_partitions`` ranges of ``partition_column`` between
    its smallest and largest value; Spark's first and last ranges are open-ended and
    the first also takes nulls, so no row is lost or read twice.
    """
    props = dict(properties or {})
    schema = schema or TABLES.get(table.lower())
    lo, hi = jdbc_bounds(spark, url, table, partition_column, props)
    if lo is None:
        raw = spark.read.jdbc(url, table, properties=props)
    else:
        raw = spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo),
                              upperBound=int(hi) + 1, numPartitions=num_partitions, properties=props)
    raw = raw.toDF(*[c.lower() for c in raw.columns])
    return conform(raw, schema) if schema is not None else raw
