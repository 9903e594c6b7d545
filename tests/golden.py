"""A small hand-checked ledger with its expected figures.

Range 2024-01-01 to 2024-01-31, as of 2024-01-31 (a Wednesday), weekly budget 120,
sensitivity 5. Rows 1 to 3 fall before the range (the previous period), row 6 has a
blank amount, rows 7 to 11 form a spike with a category tie and a repeated
description, row 13 is all zeros and row 17 lies past the range.
"""

import datetime as dt
from decimal import Decimal

from ledgerlens.schema import EXPENSES

START, END, AS_OF = dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 1, 31)
BUDGET, SENSITIVITY = 120, 5

_ROWS = """\
1,1,2023-12-01,0,500,0,0,
1,2,2023-12-02,10,40,0,0,
1,3,2023-12-31,20,100,10,20,
1,4,2024-01-01,5,10,0,0,bus
1,5,2024-01-01,0,5,5,0,
1,6,2024-01-02,5,15,,0,
1,7,2024-01-06,20,120,0,60,party
1,8,2024-01-06,10,30,0,0,taxi
1,9,2024-01-06,0,20,0,0,party
1,10,2024-01-06,0,0,10,0,airtime
1,11,2024-01-06,30,0,0,0,late bus
1,12,2024-01-07,0,30,0,10,
1,13,2024-01-16,0,0,0,0,
1,14,2024-01-22,10,20,10,0,
1,15,2024-01-29,10,30,20,0,
1,16,2024-01-31,15,45,0,30,
1,17,2024-02-01,5,5,5,5,
2,18,2024-01-10,4,4,0,0,
"""


def _money(text):
    return Decimal(text).quantize(Decimal("0.01")) if text != "" else None


def rows():
    out = []
    for line in _ROWS.splitlines():
        a, e, d, t, f, da, o, desc = line.split(",")
        out.append((int(a), int(e), dt.date.fromisoformat(d), _money(t), _money(f), _money(da), _money(o),
                    desc or None))
    return out


def ledger(spark):
    return spark.createDataFrame(rows(), EXPENSES)


def write_root(spark, root):
    """Store the golden ledger as a table root with a settings row for account 1."""
    ledger(spark).write.parquet(f"{root}/daily_expenses.parquet")
    spark.createDataFrame(
        [(1, BUDGET, SENSITIVITY, "Custom", START, END, dt.datetime(2024, 1, 31, 12, 0))],
        "account_id long, budget_per_week int, sensitivity int, date_preset string, custom_start date, "
        "custom_end date, updated_at timestamp_ntz").write.parquet(f"{root}/account_settings.parquet")
    return root
