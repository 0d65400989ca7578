"""Reading text measures and the division and sum rules of the features.

Bureau measures arrive as text: ``'1200'``, ``'1200.0'``, ``''``, ``'null'``
or a JSON number's digits.  Everything that is not a plain decimal number
becomes SQL NULL; NaN never appears.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# White space ignored around a number.
EDGE_SPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Text without surrounding spaces, tabs and line breaks."""
    return F.trim(_col(c).cast("string"), F.lit(EDGE_SPACE))


def read_number(c: Column | str) -> Column:
    """Text measure to double: decimal text is read, anything else is null.

    A number too large for a double (such as '1e999') is null as well, so
    typed measures are always finite.
    """
    text = trim_space(c)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def nan_to_null(c: Column | str) -> Column:
    """NaN (for example from +inf plus -inf) becomes null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Ratio that is null on a zero divisor, never infinite."""
    return F.when(denominator != 0, numerator / denominator)


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """Ratio with IEEE rules: x/0 is +-Infinity, 0/0 and nulls are null."""
    return (
        F.when(denominator != 0, numerator / denominator)
        .when(numerator > 0, F.lit(float("inf")))
        .when(numerator < 0, F.lit(float("-inf")))
    )


# Exact summation: fractional values below this magnitude are summed as decimals.
EXACT_TYPE = "decimal(38,18)"
EXACT_LIMIT = 1e15
# Whole numbers below this magnitude add up exactly in double for groups of up to
# 2**17 values, so they skip the slower decimal arithmetic.
WHOLE_LIMIT = 2.0 ** 36


def exact_sum(c: Column) -> Column:
    """Sum of doubles that does not depend on the order of the rows.

    Floating-point addition is not associative, so a plain ``sum`` can differ in
    its last bit between partitionings, and a feature that lands on a scorecard
    split could change bins.  Whole numbers (most amounts) are summed in double,
    which is exact for them; other finite values are summed exactly as
    ``decimal(38,18)`` (a double converts to it with an error far below its own
    precision) and rounded to double once.  Infinite and very large values are
    added last, in double; +Infinity plus -Infinity is NaN.  A group without any
    non-null value sums to null.
    """
    return F.when(F.count(c) > 0, total(c))


def total(c: Column) -> Column:
    """Exact sum (as ``exact_sum``) in which nulls count as 0; only nulls sum to 0."""
    whole_number = (F.abs(c) < WHOLE_LIMIT) & (c == F.floor(c))
    small = F.abs(c) < EXACT_LIMIT
    whole = F.when(whole_number, c)
    fraction = F.when(small & ~whole_number, c)
    rest = F.when(~small, c)
    return (F.coalesce(F.sum(whole), F.lit(0.0))
            + F.coalesce(F.sum(fraction.cast(EXACT_TYPE)).cast("double"), F.lit(0.0))
            + F.coalesce(F.sum(rest), F.lit(0.0)))


def sum0(c: Column) -> Column:
    """As ``total``, but a sum that mixes +Infinity and -Infinity is null, not NaN."""
    return nan_to_null(total(c))


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round binary doubles to ``digits`` decimals, halves to even."""
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale
