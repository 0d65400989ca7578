"""Which applications rest on repeated, unmatched, misassigned or future bureau records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.operators.applications import by_application
from scorewright.operators.profiles import with_period


def extract_audit(applications: DataFrame, contracts: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row of counts per application that any of the three tables names.

    A month belongs to the contracts of its application, family and code; null codes match
    each other. ``known`` tells whether ``applications`` has the application.

    * ``contracts, months``: all rows, repeats included;
    * ``repeated_codes``: codes of a family on more than one contract;
    * ``contracts_without_months, months_without_contract``: rows without a partner;
    * ``repeated_months``: months of a code that are reported more than once;
    * ``undated_months``: months without a readable period;
    * ``future_months``: months after the as-of date;
    * ``foreign_months``: months under another customer than the application's.

    The tables are stacked, dealt out by application once, and summed up level by level:
    by month, then by contract, then by application. A record that lacks its partner is a
    level with one side at 0, so nothing is joined.
    """
    none = {name: F.lit(None).cast(kind).alias(name) for name, kind in (
        ("family", "string"), ("contract_code", "string"), ("period", "date"), ("customer_id", "string"), ("owner", "string"), ("as_of", "date"))}
    kinds = ("is_application", "is_contract", "is_month")

    def tagged(rows: DataFrame, kind: str, **columns) -> DataFrame:
        return rows.select("application_id", *(columns[n].alias(n) if n in columns else none[n] for n in none),
                           *(F.lit(int(k == kind)).alias(k) for k in kinds))

    contract = {name: F.col(name) for name in ("family", "contract_code")}
    stacked = by_application(
        tagged(applications, "is_application", owner=F.col("customer_id"), as_of=F.to_date("as_of"))
        .union(tagged(contracts, "is_contract", **contract))
        .union(tagged(with_period(profiles), "is_month", period=F.col("period"), customer_id=F.col("customer_id"), **contract)),
        profiles.count())

    months = stacked.groupBy("application_id", "family", "contract_code", "period", "customer_id").agg(
        *(F.sum(k).alias(k) for k in kinds), F.max("owner").alias("owner"), F.max("as_of").alias("as_of"))
    report = Window.partitionBy("application_id")
    months = months.withColumns({"owner": F.max("owner").over(report), "as_of": F.max("as_of").over(report)})
    counted = F.col("is_month")
    periods = months.groupBy("application_id", "family", "contract_code", "period").agg(
        *(F.sum(k).alias(k) for k in kinds), F.sum(F.when(F.col("period") > F.col("as_of"), counted).otherwise(0)).alias("future"),
        F.sum(F.when(F.col("customer_id") != F.col("owner"), counted).otherwise(0)).alias("foreign"))
    named = F.col("contract_code").isNotNull()
    codes = periods.groupBy("application_id", "family", "contract_code").agg(
        *(F.sum(k).alias(k) for k in kinds), F.sum("future").alias("future"), F.sum("foreign").alias("foreign"),
        F.count_if(named & F.col("period").isNotNull() & (counted > 1)).alias("repeated"),
        F.sum(F.when(F.col("period").isNull(), counted).otherwise(0)).alias("undated"))
    return codes.groupBy("application_id").agg(
        (F.sum("is_application") > 0).alias("known"), F.sum("is_contract").alias("contracts"), F.sum("is_month").alias("months"),
        F.count_if(named & (F.col("is_contract") > 1)).alias("repeated_codes"),
        F.sum(F.when(counted == 0, F.col("is_contract")).otherwise(0)).alias("contracts_without_months"),
        F.sum(F.when(F.col("is_contract") == 0, counted).otherwise(0)).alias("months_without_contract"),
        F.sum("repeated").alias("repeated_months"), F.sum("undated").alias("undated_months"),
        F.sum("future").alias("future_months"), F.sum("foreign").alias("foreign_months"))
