"""Budget alerts come out the same however the ledger's files arrive."""

import datetime as dt
import glob
import os
import random
from decimal import Decimal

import pytest

from ledgerlens.schema import ACCOUNT_SETTINGS, EXPENSES
from ledgerlens.streaming.alerts import read_alerts, stream_budget_alerts
from tests.test_streaming import land

MONDAY = dt.date(2024, 1, 1)


def ledger():
    """Two accounts' entries in two weeks; entry ids are in another order than dates, and some rows repeat."""
    rnd = random.Random(5)
    rows = [(1 + i % 2, i, MONDAY + dt.timedelta(days=rnd.randrange(14)), None, Decimal(rnd.randrange(60)), None, None, None) for i in range(60)]
    return rows + rows[::9]


def expected(rows, budgets):
    out = []
    for account, budget in budgets.items():
        for week in (MONDAY, MONDAY + dt.timedelta(days=7)):
            spent, own = Decimal(0), [row for row in rows if row[0] == account and 0 <= (row[2] - week).days < 7]
            for entry in sorted({row[1] for row in own}):
                same = [row for row in own if row[1] == entry]
                spent += sum(row[4] for row in same)
                if spent > budget > 0:
                    out.append((account, week + dt.timedelta(days=6), budget, entry, same[0][2], spent))
                    break
    return out


@pytest.mark.parametrize("seed", range(3))
def test_any_order_of_files_and_restarts(spark, scratch, seed):
    rows, landing = ledger(), f"{scratch}/landing"
    os.makedirs(landing)
    settings = spark.createDataFrame([(1, 300, 5, "Custom", None, None, dt.datetime(2024, 1, 1))], ACCOUNT_SETTINGS)
    random.Random(seed).shuffle(rows)
    for i in range(3):
        land(spark, spark.createDataFrame(rows[i::3], EXPENSES), landing, f"part-{i}")
        for _ in range(1 + i % 2):  # the second start finds nothing new
            stream_budget_alerts(spark, landing, settings, f"{scratch}/alerts", f"{scratch}/checkpoint", pattern="part-*.parquet")
        arrived = [row for part in range(i + 1) for row in rows[part::3]]
        assert sorted(map(tuple, read_alerts(spark, f"{scratch}/alerts").collect())) == expected(arrived, {1: 300, 2: 1000})
    assert len(expected(rows, {1: 300})) == 2
    assert not glob.glob(f"{scratch}/checkpoint/staging/*")


def test_no_alerts_without_a_budget(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    land(spark, spark.createDataFrame(ledger(), EXPENSES), f"{scratch}/landing", "part-0")
    settings = spark.createDataFrame([(i, 0, 5, "Custom", None, None, dt.datetime(2024, 1, 1)) for i in (1, 2)], ACCOUNT_SETTINGS)
    stream_budget_alerts(spark, f"{scratch}/landing", settings, f"{scratch}/alerts", f"{scratch}/checkpoint", pattern="part-*.parquet")
    assert read_alerts(spark, f"{scratch}/alerts").count() == 0


def test_weeks_of_an_account_share_their_state(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    rows = [(1, i, dt.date(2024, 1, 2) + dt.timedelta(days=7 * (i % 12)), None, Decimal(60), None, None, None) for i in range(60)]
    land(spark, spark.createDataFrame(rows, EXPENSES), f"{scratch}/landing", "part-0")
    settings = spark.createDataFrame([(1, 100, 5, "Custom", None, None, dt.datetime(2024, 1, 1))], ACCOUNT_SETTINGS)
    stream_budget_alerts(spark, f"{scratch}/landing", settings, f"{scratch}/alerts", f"{scratch}/checkpoint", pattern="part-*.parquet")
    assert {r["entry_id"] for r in read_alerts(spark, f"{scratch}/alerts").collect()} == set(range(12, 24))
    assert spark.read.format("statestore").load(f"{scratch}/checkpoint").count() == 1
