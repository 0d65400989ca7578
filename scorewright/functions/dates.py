"""Reporting periods, month ages and the date formats bureau data uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bureau month is 30.5 days when counting how old a reporting period is.
DAYS_PER_BUREAU_MONTH = 30.5

YEAR_PATTERN = r"^[0-9]{4}\z"
MONTH_PATTERN = r"^(0?[1-9]|1[0-2])\z"
# Local date-time, 'T' or space between date and time, optional fraction and offset.
LOCAL_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)
EIGHT_DIGITS = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def profile_period(year: Column | str, month: Column | str) -> Column:
    """First day of the reporting month; '3' and '03' are the same month.

    A year that is not four digits, or a month outside 1..12, gives null.
    """
    y, m = _col(year), _col(month)
    return F.when(y.rlike(YEAR_PATTERN) & m.rlike(MONTH_PATTERN),
                  F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def month_age(start: Column | str, as_of: Column | str) -> Column:
    """Age in bureau months: ceil(days from start to the as-of date / 30.5)."""
    days = F.datediff(F.to_date(_col(as_of)), _col(start))
    return F.ceil(days / F.lit(DAYS_PER_BUREAU_MONTH)).cast("int")


def parse_day_month_year(text: Column | str) -> Column:
    """DDMMYYYY text to a date; a lost leading zero (7 characters) is restored.

    Shorter text, longer text that is not a real DDMMYYYY day, and impossible
    calendar days give null.
    """
    t = _col(text)
    repaired = (F.when(F.length(t) < 7, F.lit(None).cast("string"))
                .when(F.length(t) == 7, F.concat(F.lit("0"), t))
                .otherwise(t))
    return F.when(repaired.rlike(EIGHT_DIGITS), F.try_to_date(repaired, "ddMMyyyy"))


def parse_local_datetime(text: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or with 'T', a fraction, an offset) to timestamp_ntz.

    An offset is dropped and the wall-clock time kept.  Other text is null.
    """
    t = _col(text)
    return F.when(t.rlike(LOCAL_DATETIME_PATTERN), t.try_cast("timestamp_ntz"))


def day_key(ts: Column | str) -> Column:
    """yyyyMMdd text of a timestamp."""
    return F.date_format(_col(ts), "yyyyMMdd")
