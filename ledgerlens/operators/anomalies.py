"""Z-score anomalies over each account's gap-filled daily series, with drill-downs.

Flags use the unrounded z against ``sensitivity / 5``; severity uses the z rounded to
two decimals, so a z of 3.004 is Medium. Days filled with 0 can be anomalies with no
entries behind them.

The series carries each date's entry count and category sums, so the details, entry
counts and top categories of a flagged date need no second pass over the ledger; only
the entries and descriptions behind a date go back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import functions as LF
from ledgerlens.config import CATEGORIES, DEFAULT_SENSITIVITY
from ledgerlens.operators.prepare import with_row_total
from ledgerlens.operators.timeseries import daily_rollup, fill_gaps


def daily_series(daily: DataFrame, keys=("account_id",)) -> DataFrame:
    """A daily rollup gap-filled from first to last observed date, zeros on empty dates."""
    cols = [c for c in ("total", *CATEGORIES) if c in daily.columns]
    counts = [c for c in ("entries",) if c in daily.columns]
    return fill_gaps(daily.select(*keys, "expense_date", *cols, *counts), "expense_date", 1, keys,
                     values=cols, counts=counts)


def with_zscores(series: DataFrame, keys=("account_id",)) -> DataFrame:
    """Add ``mean``, ``sd`` (1 when 0 or undefined) and ``z`` over each account's series."""
    over = f"OVER (PARTITION BY {', '.join(keys)})"
    stats = series.selectExpr("*", f"count(1) {over} AS _n", f"sum(total) {over} AS _s",
                              f"sum(total * total) {over} AS _ss")
    raw_sd = LF.sample_sd_sql("_n", "_s", "_ss")
    scored = stats.selectExpr("*", "CAST(_s AS DOUBLE) / _n AS mean",
                              f"CASE WHEN {raw_sd} > 0 THEN {raw_sd} ELSE 1.0 END AS sd")
    return scored.withColumn("z", LF.zscore("total", "_n", "_s", "sd")).drop("_n", "_s", "_ss")


def zscores_from_daily(daily: DataFrame, keys=("account_id",)) -> DataFrame:
    """``daily_zscores`` from a daily rollup (or any per-date ``total``)."""
    return with_zscores(daily_series(daily, keys), keys)


def daily_zscores(df: DataFrame, keys=("account_id",)) -> DataFrame:
    """z of each date's total within the account's gap-filled series."""
    z = zscores_from_daily(daily_rollup(df, keys), keys)
    return z.select(*keys, "expense_date", "total", "mean", "sd", "z")


def with_flags(z: DataFrame, settings: DataFrame | None = None, sensitivity=None,
               keys=("account_id",)) -> DataFrame:
    """Add ``threshold = sensitivity / 5`` and ``is_anomaly = |z| > threshold``.

    A fixed ``sensitivity`` applies to every account; otherwise the account's settings
    row is used (5 without one).
    """
    if sensitivity is not None or settings is None:
        value = DEFAULT_SENSITIVITY if sensitivity is None else int(sensitivity)
        flagged = z.withColumn("threshold", F.lit(value / 5.0))
    else:
        s = settings.select(*keys, F.col("sensitivity").alias("_sens"))
        flagged = (z.join(s, list(keys), "left")
                   .withColumn("threshold", F.coalesce("_sens", F.lit(DEFAULT_SENSITIVITY)) / 5.0)
                   .drop("_sens"))
    return flagged.withColumn("is_anomaly", LF.exceeds(F.abs(F.col("z")), F.col("threshold")))


def flag_anomalies(df: DataFrame, settings: DataFrame | None = None, sensitivity=None,
                   keys=("account_id",)) -> DataFrame:
    """Every series date with its z, threshold and flag, plus the date's entries and sums."""
    return with_flags(zscores_from_daily(daily_rollup(df, keys), keys), settings, sensitivity, keys)


def anomalous_days(flags: DataFrame) -> DataFrame:
    return flags.filter(F.col("is_anomaly"))


def anomaly_details(anomalies: DataFrame, keys=("account_id",)) -> DataFrame:
    """Anomalous dates with rounded z, severity and rank by size of deviation."""
    zr = LF.round_half_even("z", 2)
    severity = (F.when(F.abs(F.col("z_rounded")) > 3, "High")
                .when(F.abs(F.col("z_rounded")) > 2, "Medium").otherwise("Low"))
    rank_w = Window.partitionBy(*keys).orderBy(F.abs(F.col("z_rounded")).desc(), "expense_date")
    return (anomalies.withColumn("z_rounded", zr)
            .withColumns({"severity": severity, "rank": F.row_number().over(rank_w)}))


def anomaly_entries(df: DataFrame, anomalies: DataFrame, keys=("account_id",)) -> DataFrame:
    """The range rows of each anomalous date, with their own and the date's total.

    The anomalous dates are at most one row per account and day; adaptive execution
    broadcasts them when they are small and splits skewed join partitions otherwise.
    """
    days = anomalies.select(*keys, "expense_date", F.col("total").alias("day_total"))
    return with_row_total(df).join(days, [*keys, "expense_date"], "inner")


def with_top_categories(anomalies: DataFrame) -> DataFrame:
    """Add the two largest category sums of each date and their label.

    Ties go to the earlier of transport, food, data, other; a 0 can be second.
    """
    cells = F.array(*[F.struct(F.col(c).alias("amount"), F.lit(-i).alias("neg_pos"),
                               F.lit(c).alias("category")) for i, c in enumerate(CATEGORIES)])
    top = F.sort_array(cells, asc=False)
    first, second = top.getItem(0), top.getItem(1)
    label = F.concat(first["category"], F.lit(": ₵"), first["amount"].cast("string"), F.lit(", "),
                     second["category"], F.lit(": ₵"), second["amount"].cast("string"))
    return anomalies.withColumns({
        "first_category": first["category"], "first_amount": first["amount"],
        "second_category": second["category"], "second_amount": second["amount"],
        "label": F.when(F.col("entries") > 0, label)})


def anomaly_top_categories(anomalies: DataFrame, keys=("account_id",)) -> DataFrame:
    """The two largest category sums of each anomalous date with rows, and a label."""
    return (with_top_categories(anomalies.filter(F.col("entries") > 0))
            .select(*keys, "expense_date", "first_category", "first_amount", "second_category",
                    "second_amount", "label"))


def anomaly_descriptions(df: DataFrame, anomalies: DataFrame, k: int = 3,
                         keys=("account_id",)) -> DataFrame:
    """The first ``k`` distinct non-null descriptions of each anomalous date, in saving order.

    Descriptions compare exactly (case, spaces and Unicode form matter). Each distinct text is placed
    by the smallest entry id carrying it. Rows are reduced to their distinct texts, and these to ``k`` a
    date, before each shuffle, so that a busy date brings no task more than a few texts from each other.
    """
    texts = df.where("description IS NOT NULL").groupBy(*keys, "expense_date", "description").agg(F.min("entry_id").alias("_first"))
    order = Window.partitionBy(*keys, "expense_date").orderBy("_first", "description")
    kept = texts.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k)
    listed = F.transform(F.array_sort(F.collect_list(F.struct("_first", "description"))), lambda x: x["description"])
    return (kept.join(anomalies.select(*keys, "expense_date"), [*keys, "expense_date"], "left_semi")
            .groupBy(*keys, "expense_date").agg(listed.alias("descriptions")))


def anomaly_report(df: DataFrame, anomalies: DataFrame, keys=("account_id",)) -> DataFrame:
    """Each anomalous date with severity, rank, entry count, top categories and descriptions."""
    details = with_top_categories(anomaly_details(anomalies, keys))
    descs = anomaly_descriptions(df, anomalies, keys=keys)
    out = details.join(descs, [*keys, "expense_date"], "left")
    return out.select(*keys, "expense_date", "total", "z_rounded", "severity", "rank", "entries",
                      F.col("label").alias("top_categories"),
                      F.coalesce("descriptions", F.array().cast("array<string>")).alias("descriptions"))
