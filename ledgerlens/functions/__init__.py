"""Column expressions used by the operators; all run inside Spark's code generation."""

from ledgerlens.functions.dates import (day_name, iso_week, month_name, month_start,
                                        parse_iso_date, strip_space, week_end, week_monday,
                                        weekday)
from ledgerlens.functions.money import money, parse_amount, row_total, zero
from ledgerlens.functions.stats import (exceeds, guarded_ratio, round_half_even, sample_sd,
                                        sample_sd_sql, to_double, zscore)
from ledgerlens.functions.text import format_fixed, format_money, initial_cap

__all__ = [
    "day_name", "iso_week", "month_name", "month_start", "parse_iso_date", "strip_space",
    "week_end", "week_monday", "weekday", "money", "parse_amount", "row_total", "zero",
    "exceeds", "guarded_ratio", "round_half_even", "sample_sd", "sample_sd_sql", "to_double",
    "zscore", "format_fixed",
    "format_money", "initial_cap",
]
