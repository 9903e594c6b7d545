"""Compare a Spark result with check SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("daily_expenses", "daily_budget", "weekly_budget", "expense_submissions",
          "budget_submissions", "account_settings")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5):
    """Return ``(ok, message)``: same columns and the same multiset of rows."""
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    spark_cols = spark_df.columns
    if duck_cols != spark_cols:
        return False, f"columns differ: spark {spark_cols} vs sql {duck_cols}"
    want = rows_of(rel.fetchall())
    got = rows_of(tuple(r) for r in spark_df.collect())
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows\n"
                   f"  only in spark: {extra}\n  only in sql: {missing}")
