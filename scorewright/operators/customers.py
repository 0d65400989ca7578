"""Each customer's applications in order, and how the score moved from one to the next.

A window by customer would hand all applications of a customer to one task, and one shared
customer can hold a tenth of them. So applications are dealt to tasks in order of customer
and time: a large customer spans several of them, and each task looks back within its own
rows. Only the first row of a task needs one from elsewhere, the last row before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.numbers import round_half_even
from scorewright.operators.scorecard import Scorecard, log_odds, points_columns, score, woe_columns

STRETCH = "stretch"


def in_stretches(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` cut into stretches of similar size along ``order``, numbered in ``stretch``.

    Write the result before it is used: the cuts can fall elsewhere when it is computed again.
    """
    return rows.repartitionByRange(*order).withColumn(STRETCH, F.spark_partition_id())


def with_previous(stretches: DataFrame, group: str, order: tuple[str, ...], value: Column) -> DataFrame:
    """Adds ``previous``: ``value`` of the row before in the same group, null for its first row.

    ``stretches`` is a written result of ``in_stretches`` along ``group`` and ``order``, which
    together tell rows apart. No task gets more of a group than one stretch of it.
    """
    within = Window.partitionBy(STRETCH).orderBy(group, *order)
    # One row per stretch: its last, handed on to the next stretch that has any row.
    last = stretches.groupBy(STRETCH).agg(F.max_by(F.struct(F.col(group).alias("group"), value.alias("value")), F.struct(group, *order)).alias("last"))
    edges = last.select((F.lead(STRETCH).over(Window.orderBy(STRETCH))).alias("next_stretch"), "last")
    before = F.lag(F.struct(F.col(group).alias("group"), value.alias("value"))).over(within)
    found = (stretches.withColumn("before", before)
             .join(F.broadcast(edges), F.col(STRETCH) == F.col("next_stretch"), "left")
             .withColumn("before", F.coalesce("before", "last")))
    return found.withColumn("previous", F.when(F.col("before.group") == F.col(group), F.col("before.value"))).select(*stretches.columns, "previous")


def scored_applications(features: DataFrame, card: Scorecard) -> DataFrame:
    """``customer_id, as_of, application_id, score, points`` of every application with an as-of time."""
    woe = features.where("as_of IS NOT NULL").select("customer_id", "as_of", "application_id", *[c.alias(n) for n, c in woe_columns(card).items()])
    points = points_columns(card)
    return woe.select("customer_id", "as_of", "application_id", score(log_odds(card), card).alias("score"),
                      F.struct(*[points[f"points_{name}"].alias(name) for name in card.features]).alias("points"))


def score_changes(stretches: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """One row per application that has an earlier one of the same customer.

    ``stretches`` holds ``scored_applications``, cut along ``customer_id, as_of, application_id``
    and written. ``main_feature`` is the one whose points moved most, up or down, the first by
    name among equals, and null if none moved.
    """
    rows = with_previous(stretches, "customer_id", ("as_of", "application_id"), F.struct("application_id", "as_of", "score", "points"))
    moves = F.array(*[F.struct((-F.abs(round_half_even(F.col(f"points.{name}") - F.col(f"previous.points.{name}"), 2))).alias("order"),
                               F.lit(name).alias("feature")) for name in features])
    return (rows.where("previous IS NOT NULL").withColumn("most", F.array_min(moves)).select(
        "customer_id", "application_id", F.col("previous.application_id").alias("previous_application_id"),
        F.datediff(F.to_date("as_of"), F.to_date("previous.as_of")).alias("days_between"),
        "score", F.col("previous.score").alias("previous_score"), (F.col("score") - F.col("previous.score")).alias("score_change"),
        F.when(F.col("most.order") < 0, F.col("most.feature")).alias("main_feature")))
