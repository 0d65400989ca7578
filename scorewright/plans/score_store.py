"""Stored scores that follow the bureau's deliveries.

A delivery is a full set of the four bureau tables. Most applications have the same records
as before, so each application keeps a digest of its records and of the scorecard, and only
those whose digest changed are scored again. Every refresh adds one version to the store: new
responses, and marks for applications that are gone. The latest row of an application counts.
"""

from __future__ import annotations

import os
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.scorecard import Scorecard, score_features
from scorewright.plans.extract_jobs import features_of
from scorewright.plans.inputs import KEY, typed_inputs
from scorewright.sources import tables
from scorewright.sources.sinks import write_and_read, write_table

VERSION, DIGEST, REMOVED = "version", "digest", "removed"


class Delivery(NamedTuple):
    """The bureau tables as they are delivered."""

    applications: DataFrame
    summaries: DataFrame
    contracts: DataFrame
    profiles: DataFrame


def read_delivery(spark: SparkSession, folder: str) -> Delivery:
    return Delivery(*(read(spark, folder) for read in (
        tables.applications, tables.summaries, tables.contracts, tables.profiles)))


def record_digests(delivery: Delivery, card: Scorecard) -> DataFrame:
    """``application_id, digest`` of every application; neither row order nor partitioning changes it.

    Hashes of the records are summed up before the shuffle, and repeated records count.
    """
    hashed = [table.select(KEY, F.xxhash64(F.lit(name), *sorted(table.columns)).cast("decimal(20,0)").alias("record"),
                           F.lit(name == "applications").alias("known"))
              for name, table in zip(Delivery._fields, delivery)]
    return (reduce(DataFrame.union, hashed).groupBy(KEY)
            .agg(F.sum("record").alias("records"), F.count("*").alias("n"), F.max("known").alias("known"))
            .where("known").select(KEY, F.xxhash64("records", "n", F.lit(repr(card))).alias(DIGEST)))


def _versions(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(store, "scores"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return None


def _latest(versions: DataFrame) -> DataFrame:
    """The latest row of each application that is not gone."""
    rest = [c for c in versions.columns if c not in (KEY, VERSION)]
    return (versions.groupBy(KEY).agg(F.max_by(F.struct(*rest), VERSION).alias("row"))
            .select(KEY, "row.*").where(~F.col(REMOVED)))


def stored_scores(spark: SparkSession, store: str) -> DataFrame:
    """The current response of every application in ``store``."""
    return _latest(_versions(spark, store)).drop(DIGEST, REMOVED)


def refresh_scores(spark: SparkSession, store: str, delivery: Delivery, card: Scorecard) -> DataFrame:
    """Brings ``store`` up to ``delivery`` and returns what changed: ``application_id, change, old_score, score``.

    ``change`` is ``added``, ``removed``, or ``changed`` for another score. Applying a
    delivery again scores nothing. A refresh that fails leaves the store as it was.
    """
    versions = _versions(spark, store)
    version = 0 if versions is None else versions.agg(F.max(VERSION)).first()[0] + 1
    wanted = record_digests(delivery, card)
    if versions is not None:
        before = _latest(versions)
        held = before.select(KEY, F.col(DIGEST).alias("held"))
        wanted = wanted.join(held, KEY, "full_outer").where(~F.col(DIGEST).eqNullSafe(F.col("held"))).drop("held")
    wanted = write_and_read(spark, wanted.withColumn(REMOVED, F.col(DIGEST).isNull()), os.path.join(store, "wanted"))

    again = wanted.where(~F.col(REMOVED)).select(KEY)
    inputs = typed_inputs(*(table.join(again, KEY, "left_semi") for table in delivery))
    scored = wanted.join(score_features(features_of(inputs), card), KEY, "left")
    path = os.path.join(store, "scores", f"{VERSION}={version}")
    write_table(scored, path, KEY)

    new = spark.read.schema(scored.schema).parquet(path).select(KEY, "score", REMOVED)
    if versions is None:
        return new.select(KEY, F.lit("added").alias("change"), F.lit(None).cast("bigint").alias("old_score"), "score")
    change = F.when(F.col(REMOVED), "removed").when(F.col("old_score").isNull(), "added").otherwise("changed")
    return (new.join(before.select(KEY, F.col("score").alias("old_score")), KEY, "left")
            .select(KEY, change.alias("change"), "old_score", "score").where(~F.col("old_score").eqNullSafe(F.col("score"))))
