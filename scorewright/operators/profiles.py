"""Monthly-history operators: reporting periods, month ages and look-back windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.dates import month_age, profile_period


def with_period(profiles: DataFrame) -> DataFrame:
    """Adds ``period``, the first day of the reporting month (null if unreadable)."""
    return profiles.withColumn("period", profile_period("reference_year", "reference_month"))


def profile_periods(profiles: DataFrame) -> DataFrame:
    """Each monthly row with its reporting period."""
    return with_period(profiles).select("application_id", "family", "contract_code",
                                        "reference_year", "reference_month", "period")


def profile_month_age(profiles: DataFrame, applications: DataFrame) -> DataFrame:
    """Each monthly row with its application's as-of time and its age in bureau months."""
    as_of = applications.select("application_id", "as_of")
    return (with_period(profiles).join(as_of, "application_id", "left")
            .select("application_id", "family", "contract_code", "period", "as_of",
                    month_age("period", "as_of").alias("age")))


def lookback_profiles(profiles: DataFrame, applications: DataFrame, months: int = 25) -> DataFrame:
    """Monthly rows aged 0 to ``months`` (both ends included) at their as-of time."""
    aged = profile_month_age(profiles, applications)
    return aged.where(F.col("age").between(0, months))
