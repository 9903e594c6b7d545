"""The ledger quality report on rows built for the purpose."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.quality import ledger_quality
from ledgerlens.schema import EXPENSES


def test_counts_copies_double_saves_blanks_and_zeros(spark):
    def m(x):
        return None if x is None else Decimal(x)

    d = dt.date(2024, 1, 5)
    rows = [(1, 1, d, m("5"), m("0"), m("0"), m("0"), "bus"),
            (1, 1, d, m("5"), m("0"), m("0"), m("0"), "bus"),       # stored twice (retried append)
            (1, 2, d, m("5"), m("0"), m("0"), m("0"), "bus"),       # same spending, second entry id
            (1, 3, d, None, m("1"), m("0"), m("0"), None),          # blank amount
            (1, 4, d, m("0"), m("0"), m("0"), m("0"), None),        # all zeros
            (2, 5, d, m("1"), m("1"), m("1"), m("1"), "Bus")]
    got = {r["account_id"]: tuple(r)[1:] for r in ledger_quality(spark.createDataFrame(rows, EXPENSES)).collect()}
    assert got == {1: (5, 4, 1, 1, 1, 1), 2: (1, 1, 0, 0, 0, 0)}
