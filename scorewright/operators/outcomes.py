"""What became of applications and contracts: later loan groups, and moves between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.numbers import read_number
from scorewright.operators.profiles import with_period

OUTCOME_MONTHS = 12
#: Loan groups from this one on are bad.
BAD_GROUP = 3


def _graded(profiles: DataFrame) -> DataFrame:
    """Monthly rows with a period and a readable loan group."""
    return with_period(profiles).withColumn("loan_group", read_number("status")).where("period IS NOT NULL AND loan_group IS NOT NULL")


def application_outcomes(applications: DataFrame, profiles: DataFrame, months: int = OUTCOME_MONTHS,
                         bad_group: float = BAD_GROUP) -> DataFrame:
    """Each application with the worst loan group of its customer in the ``months`` after it.

    All reports that name the customer count. Months and applications are reduced to one row
    per customer and month before they meet, so a customer with a large share of both brings
    no more rows together than any other.
    """
    worst = _graded(profiles).groupBy("customer_id", "period").agg(F.max("loan_group").alias("worst"))
    dated = applications.withColumn("month", F.trunc(F.to_date("as_of"), "month"))
    asked = dated.where("month IS NOT NULL").select("customer_id", "month").distinct()
    found = (asked.join(worst, "customer_id").where((F.col("period") > F.col("month")) & (F.col("period") <= F.add_months("month", months)))
             .groupBy("customer_id", "month").agg(
                 F.count("*").alias("observed_months"), F.max("worst").alias("worst_group"),
                 F.min(F.when(F.col("worst") >= bad_group, F.col("period"))).alias("first_bad_month")))
    return dated.join(found, ["customer_id", "month"], "left").select(
        "application_id", "customer_id", "as_of", F.coalesce("observed_months", F.lit(0)).alias("observed_months"),
        "worst_group", "first_bad_month", (F.col("worst_group") >= bad_group).alias("bad"))


def loan_group_migration(profiles: DataFrame) -> DataFrame:
    """How many contracts moved from each loan group to each other, by month and family.

    A contract's group in a month is the worst reported. Only moves from the calendar month
    before count, staying included; ``share`` is that of all moves from the same group.
    """
    keys = ("application_id", "family", "contract_code")
    monthly = _graded(profiles).where("contract_code IS NOT NULL").groupBy(*keys, "period").agg(F.max("loan_group").alias("to_group"))
    history = Window.partitionBy(*keys).orderBy("period")
    moves = (monthly.withColumns({"before": F.lag("period").over(history), "from_group": F.lag("to_group").over(history)})
             .where(F.col("before") == F.add_months("period", -1)))
    counted = moves.groupBy(F.col("period").alias("month"), "family", "from_group", "to_group").agg(F.count("*").alias("contracts"))
    same = Window.partitionBy("month", "family", "from_group")
    return counted.withColumn("share", F.col("contracts") / F.sum("contracts").over(same))
