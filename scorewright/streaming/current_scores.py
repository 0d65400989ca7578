"""The current score of every customer, kept while requests stream in.

Each micro-batch is summed up to one row per customer: the newest of its requests, and how
many there are. Such rows can be merged in any order, so a micro-batch writes its own rows
only (``customer_changes``) and never reads the customers before it. Every ``FOLD`` batches
the changes are folded into a new table with one row per customer (``customer_scores``), which
bounds what a reader has to merge. A batch that is done again writes the same rows again.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewright.operators import requests as req
from scorewright.operators import scorecard as sc
from scorewright.plans.extract_jobs import load_scorecard
from scorewright.plans.request_jobs import features_of, reused_tables
from scorewright.streaming import request_stream as stream

#: Micro-batches between two full tables.
FOLD = 20
CHANGES, SCORES = "customer_changes", "customer_scores"
# Newer requests are greater: by time, a missing one being the oldest, then by id.
ROW_SCHEMA = ("customer_id string, current struct<as_of: timestamp_ntz, request_id: bigint, probability: double, score: bigint>, "
              f"requests bigint, {stream.BATCH} int")


def customer_rows(tables: req.RequestTables, card: sc.Scorecard) -> DataFrame:
    """``customer_id, current, requests`` of the customers who sent the requests."""
    scored = sc.score_features(features_of(tables), card, key=stream.KEY).select(stream.KEY, "probability", "score")
    named = tables.applications.where("customer_id IS NOT NULL").select(stream.KEY, "customer_id", "as_of")
    rows = named.join(scored, stream.KEY).select(
        "customer_id", F.struct("as_of", stream.KEY, "probability", "score").alias("current"), F.lit(1).cast("long").alias("requests"))
    return merged(rows)


def merged(rows: DataFrame) -> DataFrame:
    """One row per customer: the newest request, and the number of all."""
    return rows.groupBy("customer_id").agg(F.max("current").alias("current"), F.sum("requests").alias("requests"))


def _written(spark: SparkSession, output: str, table: str) -> DataFrame:
    try:
        return spark.read.schema(ROW_SCHEMA).parquet(os.path.join(output, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ROW_SCHEMA)


def _merged_tables(full: DataFrame, changes: DataFrame) -> DataFrame:
    """The last full table together with all later changes."""
    last = full.agg(F.coalesce(F.max(stream.BATCH), F.lit(-1))).first()[0]
    return merged(full.where(F.col(stream.BATCH) == last).unionByName(changes.where(F.col(stream.BATCH) > last)))


def fold_changes(spark: SparkSession, output: str, batch_id: int) -> None:
    """Writes the full table up to and with micro-batch ``batch_id``.

    It builds on an earlier full table, never on one that a failed attempt left for this batch.
    """
    number = F.col(stream.BATCH)
    full, changes = _written(spark, output, SCORES).where(number < batch_id), _written(spark, output, CHANGES).where(number <= batch_id)
    stream.write_batch(_merged_tables(full, changes), output, SCORES, batch_id)


def current_scores(spark: SparkSession, output: str) -> DataFrame:
    """``customer_id, request_id, as_of, probability, score, requests``, one row per customer."""
    return _merged_tables(_written(spark, output, SCORES), _written(spark, output, CHANGES)).select(
        "customer_id", *[f"current.{c}" for c in (stream.KEY, "as_of", "probability", "score")], "requests")


def start_current_scores(requests: DataFrame, card: sc.Scorecard, output: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Starts keeping current scores under ``output``; invalid requests go to ``<output>/quarantine``."""
    def write_outputs(tables: req.RequestTables, batch_id: int) -> None:
        spark = tables.applications.sparkSession
        stream.write_batch(tables.quarantine, output, "quarantine", batch_id)
        if batch_id and batch_id % FOLD == 0:
            fold_changes(spark, output, batch_id - 1)
        with reused_tables(tables) as kept:
            stream.write_batch(customer_rows(kept, card), output, CHANGES, batch_id)

    return stream.start_batches(requests, output, checkpoint, write_outputs, trigger)


def current_customer_scores_job(spark: SparkSession, folder: str, file_glob: str = "credit_requests*.parquet",
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the folder's requests until all are processed; returns each customer's current score."""
    card = load_scorecard(spark, folder)
    root = stream.stream_folder(spark, "current_scores", folder, file_glob)
    requests = stream.read_request_stream(spark, folder, file_glob, max_files_per_trigger)
    output = os.path.join(root, "output")
    start_current_scores(requests, card, output, os.path.join(root, "checkpoint"), {"availableNow": True}).awaitTermination()
    return current_scores(spark, output)
