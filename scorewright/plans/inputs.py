"""Typed, co-partitioned inputs of the bureau-extract jobs.

Every table is hash-partitioned by ``application_id`` exactly once, right
after its text measures are typed (doubles shuffle smaller than text).  All
later joins and aggregates of the feature plan are keyed by the application,
so they reuse this partitioning instead of shuffling again.  The application
id, not the customer id, is the key: one shared customer holds a large share
of all applications, while one application's report is bounded in size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators.applications import by_application
from scorewright.operators.measures import cast_profile_measures, typed_contracts
from scorewright.operators.summaries import typed_summary_items
from scorewright.sources import tables

KEY = "application_id"


@dataclass(frozen=True)
class BureauInputs:
    applications: DataFrame
    summary_items: DataFrame
    contracts: DataFrame
    profiles: DataFrame


def typed_inputs(applications: DataFrame, summaries: DataFrame, contracts: DataFrame,
                 profiles: DataFrame) -> BureauInputs:
    """The four bureau tables, typed and partitioned by application."""
    months = profiles.count()
    return BureauInputs(
        applications=by_application(applications.select(KEY, "customer_id", "as_of"), months),
        summary_items=typed_summary_items(summaries),
        contracts=by_application(typed_contracts(contracts), months),
        profiles=by_application(cast_profile_measures(profiles), months),
    )


def bureau_inputs(spark: SparkSession, folder: str) -> BureauInputs:
    """As ``typed_inputs``, for the tables in ``folder``."""
    return typed_inputs(*(read(spark, folder) for read in (
        tables.applications, tables.summaries, tables.contracts, tables.profiles)))
