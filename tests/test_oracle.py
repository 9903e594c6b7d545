"""Every job against its check SQL run by DuckDB over the same tables."""

import pytest

from ledgerlens.jobs import JOBS
from ledgerlens.plans.sql import check_sql
from tests.oracle import compare, duck

SQL = check_sql()
NAMES = sorted(name for name in JOBS if name in SQL)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_jobs_match_check_sql(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    con = duck(root)
    failures = []
    for name in NAMES:
        ok, message = compare(JOBS[name](spark, root), con, SQL[name])
        if not ok:
            failures.append(f"{name}: {message}")
    assert not failures, "\n".join(failures)
