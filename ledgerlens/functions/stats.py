"""Numeric expressions: guarded ratios, exact moments and correct rounding.

The helpers accept a column name or SQL expression text (one parse on the JVM side) or a
``Column``. Text is preferred on hot paths: building a long expression from ``Column``
calls costs one gateway round trip per call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double(c: Column) -> Column:
    return c.cast("double")


def guarded_ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double, or 0 unless ``b`` is positive."""
    return F.when(b > 0, to_double(a) / to_double(b)).otherwise(F.lit(0.0))


def exceeds(x: Column, limit) -> Column:
    """Whether a double is above ``limit`` by more than its own rounding error; an exact tie never is."""
    limit = limit if isinstance(limit, Column) else F.lit(float(limit))
    return x - limit > F.abs(limit) * 1e-12


def sample_sd_sql(n: str, s: str, ss: str) -> str:
    """SQL text of the sample standard deviation from count, sum and sum of squares."""
    return (f"CASE WHEN {n} > 1 THEN sqrt(greatest(CAST(CAST({n} AS DECIMAL(20,0)) * {ss} - {s} * {s} AS DOUBLE), 0.0)"
            f" / (CAST({n} AS DOUBLE) * CAST({n} - 1 AS DOUBLE))) END")


def sample_sd(n, s, ss) -> Column:
    """Sample standard deviation from the count, sum and sum of squares.

    ``n * ss - s * s`` is computed exactly in decimal arithmetic, so the result does
    not depend on how the rows were partitioned, and equal values give exactly 0.
    Null for fewer than two values. Arguments are column names (or SQL text) or Columns.
    """
    if all(isinstance(x, str) for x in (n, s, ss)):
        return F.expr(sample_sd_sql(n, s, ss))
    numerator = to_double(n.cast("decimal(20,0)") * ss - s * s)
    denominator = to_double(n) * to_double(n - 1)
    return F.when(n > 1, F.sqrt(F.greatest(numerator, F.lit(0.0)) / denominator))


def zscore(x, n, s, sd) -> Column:
    """``(x - s / n) / sd``, with the deviation ``n * x - s`` taken exactly."""
    if all(isinstance(v, str) for v in (x, n, s, sd)):
        return F.expr(f"CAST(CAST({n} AS DECIMAL(20,0)) * {x} - {s} AS DOUBLE) / (CAST({n} AS DOUBLE) * {sd})")
    return to_double(n.cast("decimal(20,0)") * x - s) / (to_double(n) * sd)


# Veltkamp's splitting constant, 2**27 + 1, for Dekker's exact product.
_SPLIT = 134217729.0


def round_half_even(x, digits: int) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value.

    Exact ties go to the even digit; every other value goes to the nearer neighbour,
    judged on the exact value rather than on a rounded ``x * 10**digits``. This is
    the rounding of Python's ``round`` and of C's ``printf``. ``x`` is a column name,
    SQL text or a Column. (Built from Column calls on purpose: the shared sub-trees
    keep the generated code small, which compiles faster than the same rule as text.)
    """
    column = F.expr(x) if isinstance(x, str) else x
    return _round_column(column.cast("double"), digits)


def _round_column(x: Column, digits: int) -> Column:
    """Dekker's exact product ``x * 10**digits == hi + lo``, then the half-way test."""
    scale = float(10 ** digits)
    hi = x * F.lit(scale)
    ca = x * F.lit(_SPLIT)
    a_hi = ca - (ca - x)
    a_lo = x - a_hi
    b_hi = scale * _SPLIT - (scale * _SPLIT - scale)
    b_lo = scale - b_hi
    lo = ((a_hi * F.lit(b_hi) - hi) + a_hi * F.lit(b_lo) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    base = F.floor(hi).cast("double")
    excess = (hi - base - F.lit(0.5)) + lo
    up = base + F.lit(1.0)
    rounded = (F.when(excess > 0, up).when(excess < 0, base)
               .otherwise(F.when(F.pmod(base, F.lit(2.0)) == 0, base).otherwise(up)))
    big = F.abs(x) >= F.lit(2.0 ** 52 / scale)
    return F.when(x.isNull() | F.isnan(x), x).when(big, x).otherwise(rounded / F.lit(scale) + F.lit(0.0))
