"""Typing the text measures of the bureau tables, and counting what they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numbers import read_number

CONTRACT_MEASURES = ("credit_limit", "total_amount", "total_terms", "remaining_terms",
                     "remaining_amount")
PROFILE_MEASURES = ("status", "residual_amount", "utilization", "granted", "guaranteed_amount")
SUMMARY_MEASURES = ("value",)

# Tokens that stand for a missing value when they fill the whole cell.
NULL_TOKENS = ("", "null")


def cast_contract_measures(contracts: DataFrame) -> DataFrame:
    """Contract rows with typed amounts and terms; codes stay text."""
    return contracts.select(
        "application_id", "family", "contract_code", "phase", "financing_type",
        *[read_number(c).alias(c) for c in CONTRACT_MEASURES],
    )


def typed_contracts(contracts: DataFrame) -> DataFrame:
    """All contract columns the features read, measures typed."""
    return contracts.select(
        "application_id", "family", "contract_code", "phase", "financing_type",
        *[read_number(c).alias(c) for c in CONTRACT_MEASURES],
        "last_update",
    )


def cast_profile_measures(profiles: DataFrame) -> DataFrame:
    """Monthly history rows with typed status and amounts."""
    return profiles.select(
        "application_id", "family", "contract_code", "reference_year", "reference_month",
        *[read_number(c).alias(c) for c in PROFILE_MEASURES],
        "default_flag",
    )


def measure_quality_report(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Per table and text measure: rows, nulls, '' cells, 'null' cells, unreadable, readable.

    ``tables`` maps a table name to the frame and the measures to count.  Each
    table is scanned once; its counts are conditional aggregates, then turned
    into one row per measure.
    """
    parts = []
    for name, (df, columns) in tables.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            col = F.col(c)
            readable = read_number(col).isNotNull()
            aggs += [
                F.count_if(col.isNull()).alias(f"{c}__nulls"),
                F.count_if(col == "").alias(f"{c}__empty"),
                F.count_if(col == "null").alias(f"{c}__null_tokens"),
                F.count_if(~col.isin(*NULL_TOKENS) & ~readable).alias(f"{c}__unreadable"),
                F.count_if(~col.isin(*NULL_TOKENS) & readable).alias(f"{c}__readable"),
            ]
        counts = df.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__empty").alias("empty"),
                F.col(f"{c}__null_tokens").alias("null_tokens"),
                F.col(f"{c}__unreadable").alias("unreadable"),
                F.col(f"{c}__readable").alias("readable"),
            ) for c in columns
        ]))
        parts.append(counts.select(rows.alias("m")).select("m.*"))
    return reduce(DataFrame.unionByName, parts)
