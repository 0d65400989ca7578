"""Look-back statistics over month-age windows, all windows in one aggregate.

A window of ``n`` months keeps ages 0 to ``N = n + 1`` (one extra month for
the bureau's reporting lag), both ends included.  For a value column ``v`` and
a window, the statistics are:

* ``mean``, ``min``, ``max``: over the non-null values in the window;
* ``sum``: nulls count as 0;
* ``count``: non-null values;
* ``avg``: ``sum / N``, whatever the number of months observed.

A group with no row in a window gets null for every statistic of that window,
``count`` included.  Every window and statistic is a conditional aggregate of a
single ``groupBy``, so adding windows adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numbers import exact_sum, nan_to_null, sum0

DEFAULT_WINDOWS = (3, 6, 9)
DEFAULT_STATS = ("mean", "min", "max", "sum", "count", "avg")


def window_months(n: int) -> int:
    """Number of the last age kept by a window of ``n`` months."""
    return n + 1


def lookback_columns(value: str, windows=DEFAULT_WINDOWS, stats=DEFAULT_STATS,
                     present: Column | None = None, age: str = "age") -> list[Column]:
    """Aggregate expressions ``{value}_{stat}_l{N}m`` for every window and statistic.

    ``present`` marks the rows that count as months of the series (for example
    card months); by default every row does.
    """
    v = F.col(value)
    present = F.lit(True) if present is None else present
    columns = []
    for n in windows:
        months = window_months(n)
        inside = present & F.col(age).between(0, months)
        has_rows = F.count_if(inside) > 0
        in_window = F.when(inside, v)
        exprs = {
            "mean": nan_to_null(exact_sum(in_window) / F.count(in_window)),
            "min": F.min(in_window),
            "max": F.max(in_window),
            "sum": F.when(has_rows, sum0(in_window)),
            "count": F.when(has_rows, F.count(in_window)),
            "avg": F.when(has_rows, sum0(in_window) / F.lit(float(months))),
        }
        columns += [exprs[s].alias(f"{value}_{s}_l{months}m") for s in stats]
    return columns


def lookback_stats(monthly: DataFrame, value: str | tuple[str, ...], windows=DEFAULT_WINDOWS,
                   stats=DEFAULT_STATS, present: Column | None = None,
                   key: str | tuple[str, ...] = "application_id") -> DataFrame:
    """One row per key with a present row in the widest window; see module doc.

    Several values are summarised at once. With several key columns, rows whose keys are
    null in the same columns form one group.
    """
    values, keys = ((x,) if isinstance(x, str) else x for x in (value, key))
    widest = max(window_months(n) for n in windows)
    present_col = F.lit(True) if present is None else present
    rows = monthly.where(present_col & F.col("age").between(0, widest))
    return rows.groupBy(*keys).agg(*[c for v in values for c in lookback_columns(v, windows, stats, present)])
