"""The JDBC scan's bounds query and split, with the database replaced by a stand-in
reader (no database is started): it answers the bounds query from a Parquet table and
otherwise returns that table, as a partitioned JDBC read would."""

from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from ledgerlens.schema import EXPENSES
from ledgerlens.sources.tables import scan_jdbc


def test_scan_jdbc_splits_by_entry_id_between_its_bounds(spark, data_dir, monkeypatch):
    table = spark.read.parquet(f"{data_dir}/odd/daily_expenses.parquet")
    # Column names upper-cased, as many databases return them.
    stored = table.select(*[F.col(c).alias(c.upper()) for c in table.columns])
    calls = []

    def fake_jdbc(self, url, tbl, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        calls.append(dict(url=url, table=tbl, column=column, lower=lowerBound, upper=upperBound,
                          parts=numPartitions))
        if tbl.startswith("(SELECT MIN("):
            return stored.agg(F.min("ENTRY_ID").alias("LO"), F.max("ENTRY_ID").alias("HI"))
        return stored

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    out = scan_jdbc(spark, "jdbc:example://ledger", "daily_expenses", EXPENSES, num_partitions=6)
    lo, hi = table.agg(F.min("entry_id"), F.max("entry_id")).first()
    assert calls[0]["table"].startswith("(SELECT MIN(entry_id) AS lo, MAX(entry_id) AS hi FROM daily_expenses)")
    assert calls[1] == dict(url="jdbc:example://ledger", table="daily_expenses", column="entry_id",
                            lower=lo, upper=hi + 1, parts=6)
    assert out.schema == EXPENSES
    assert sorted(out.collect()) == sorted(table.select(*EXPENSES.names).collect())
