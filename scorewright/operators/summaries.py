"""Features read from the summary counters of a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.numbers import exact_sum, read_number

# Counter names are matched case-sensitively, as the bureau spells them.
TERMINATED_MARK = "Terminated"
RENOUNCED_ITEM = "NumberOfRenounced"


def typed_summary_items(report_summaries: DataFrame) -> DataFrame:
    """Summary rows of the flat extract with the counter value read as a number."""
    return report_summaries.select("application_id", "family", "item",
                                   read_number("value").alias("value"))


def _terminated() -> Column:
    return F.col("item").contains(TERMINATED_MARK)


def _renounced() -> Column:
    return (F.col("family") == "card") & (F.col("item") == RENOUNCED_ITEM)


def _distinct_items(items: DataFrame) -> DataFrame:
    """Rows equal in application, family and item are copies and count once.

    They are collapsed before the shuffle, so a large group of copies stays small.
    """
    return items.groupBy("application_id", "family", "item").agg(F.max("value").alias("value"))


def terminated_contracts(items: DataFrame) -> DataFrame:
    """``contracts_summary_terminates`` of every application with such a counter.

    It sums every counter whose name contains 'Terminated', and is null when none has a value.
    """
    return (_distinct_items(items.where(_terminated())).groupBy("application_id")
            .agg(exact_sum(F.col("value")).alias("contracts_summary_terminates")))


def renounced_cards(items: DataFrame) -> DataFrame:
    """``card_summary_renounces`` of every application with that counter."""
    return items.where(_renounced()).groupBy("application_id").agg(F.max("value").alias("card_summary_renounces"))


def summary_features(items: DataFrame) -> DataFrame:
    """Both features of every application that has a counter for one of them.

    ``items`` has ``application_id, family, item, value`` (double). Other counters are
    dropped before the shuffle.
    """
    return _distinct_items(items.where(_terminated() | _renounced())).groupBy("application_id").agg(
        exact_sum(F.when(_terminated(), F.col("value"))).alias("contracts_summary_terminates"),
        F.max(F.when(_renounced(), F.col("value"))).alias("card_summary_renounces"),
    )
