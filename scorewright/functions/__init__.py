"""Column expressions shared by the operators; all built from Spark built-ins."""

from scorewright.functions.dates import (
    day_key,
    month_age,
    parse_day_month_year,
    parse_local_datetime,
    profile_period,
)
from scorewright.functions.numbers import (
    exact_sum,
    ieee_divide,
    nan_to_null,
    read_number,
    round_half_even,
    safe_divide,
    sum0,
    total,
)

__all__ = [
    "day_key",
    "exact_sum",
    "ieee_divide",
    "month_age",
    "nan_to_null",
    "parse_day_month_year",
    "parse_local_datetime",
    "profile_period",
    "read_number",
    "round_half_even",
    "safe_divide",
    "sum0",
    "total",
]
