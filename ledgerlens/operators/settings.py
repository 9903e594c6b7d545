"""Per-account dashboard settings: weekly budget, anomaly sensitivity and date preset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_SENSITIVITY, DEFAULT_WEEKLY_BUDGET

# Output column -> (settings column, default for accounts without a settings row).
SETTINGS = {
    "weekly_budget": ("budget_per_week", DEFAULT_WEEKLY_BUDGET),
    "sensitivity": ("sensitivity", DEFAULT_SENSITIVITY),
}


def with_settings(per_account: DataFrame, settings: DataFrame | None, keys=("account_id",),
                  **fixed) -> DataFrame:
    """Add setting columns (``weekly_budget=``, ``sensitivity=``) to per-account rows.

    Pass each wanted setting as a keyword: a number applies to every account, ``None``
    takes the account's settings row, and accounts without one get the defaults
    (budget 1000, sensitivity 5). Settings hold one row per account, so the left join
    on the key never adds rows.
    """
    wanted = {name: value for name, value in fixed.items() if name in SETTINGS}
    lookup = [name for name, value in wanted.items() if value is None]
    base = per_account.alias("_a")
    if settings is not None and lookup:
        cols = [F.col(SETTINGS[name][0]).alias(f"_s_{name}") for name in lookup]
        base = base.join(settings.select(*keys, *cols).alias("_s"), list(keys), "left")

    def value(name) -> Column:
        given, default = wanted[name], SETTINGS[name][1]
        if given is not None:
            return F.lit(int(given))
        if settings is None:
            return F.lit(default)
        return F.coalesce(F.col(f"_s_{name}"), F.lit(default))

    return base.select("_a.*", *[value(name).cast("int").alias(name) for name in wanted])
