"""Scoring and ingesting bureau requests as they arrive.

Requests are read with the file stream source (Parquet files of
``request_id, received_at, channel, payload``, in arrival order) and each
micro-batch is handled by ``foreachBatch`` as an ordinary batch plan.

Exactly-once results without a transactional sink:

* Every output of micro-batch ``b`` goes to ``<output>/<table>/batch_id=<b>``
  and is written with overwrite.  A micro-batch replayed after a failure has
  the same id and the same input, so it rewrites the same files.
* A request is handled by the first micro-batch that holds it: within a batch
  the earliest copy is kept, and the ids handled by earlier batches (the
  ``seen`` log, written last) are removed.  Copies re-sent later add nothing.
* Progress is kept in the checkpoint folder, so a restarted query resumes
  after the last committed micro-batch.

A report is self-contained, so no streaming state or watermark is needed: the
two stacked aggregates of the feature plan run inside each micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorewright.operators import requests as req
from scorewright.operators import scorecard as sc
from scorewright.plans.extract_jobs import load_scorecard
from scorewright.plans.request_jobs import (
    INGEST_TABLES,
    features_of,
    ingest_counts,
    reused_tables,
)
from scorewright.session import job_folder

KEY = "request_id"
BATCH = "batch_id"
SEEN = "seen"

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def read_request_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming frame of what matches ``file_glob`` in ``folder``: files, or folders of part files."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, file_glob))


def _batch_path(output: str, table: str, batch_id: int) -> str:
    return os.path.join(output, table, f"{BATCH}={batch_id}")


def read_batches(spark: SparkSession, output: str, table: str, empty: DataFrame) -> DataFrame:
    """All micro-batch partitions of one output table, without the batch column."""
    try:
        df = spark.read.parquet(os.path.join(output, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    return df.drop(BATCH).select(*empty.columns)


def _seen_before(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    empty = spark.createDataFrame([], T.StructType([T.StructField(KEY, T.LongType())]))
    try:
        seen = spark.read.parquet(os.path.join(output, SEEN))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    return seen.where(F.col(BATCH) < batch_id).select(KEY)


def _new_first_copies(batch: DataFrame, batch_id: int, output: str) -> DataFrame:
    """The earliest copy of each request of the batch not handled by an earlier batch."""
    spark = batch.sparkSession
    first = req.first_copies(batch).persist(StorageLevel.MEMORY_AND_DISK)
    handled = _seen_before(spark, output, batch_id).join(first.select(KEY), KEY, "left_semi")
    fresh = first.join(handled, KEY, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    fresh.count()
    first.unpersist()
    return fresh


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _handle(output: str, batch_id: int, batch: DataFrame,
            write_outputs: Callable[[req.RequestTables, int], None]) -> None:
    fresh = _new_first_copies(batch, batch_id, output)
    try:
        write_outputs(req.unnest(fresh), batch_id)
        # Written last: a batch that failed before this point is redone in full.
        _write(fresh.select(KEY), _batch_path(output, SEEN, batch_id))
    finally:
        fresh.unpersist()


def write_batch(df: DataFrame, output: str, table: str, batch_id: int) -> None:
    """Writes one micro-batch's rows of an output table, replacing those of an earlier attempt."""
    _write(df, _batch_path(output, table, batch_id))


def start_batches(requests: DataFrame, output: str, checkpoint: str,
                  write_outputs: Callable[[req.RequestTables, int], None], trigger: dict | None = None) -> StreamingQuery:
    """Starts a stream that hands each micro-batch's new requests, unnested, to ``write_outputs``."""
    writer = (requests.writeStream
              .foreachBatch(lambda df, i: _handle(output, i, df, write_outputs))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_request_scoring(requests: DataFrame, card: sc.Scorecard, output: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts scoring the streaming ``requests`` into ``<output>/responses``.

    Invalid requests go to ``<output>/quarantine`` with their reason.  The
    scorecard is validated and loaded once, before the query starts.
    """
    def write_outputs(t: req.RequestTables, batch_id: int) -> None:
        _write(t.quarantine, _batch_path(output, "quarantine", batch_id))
        with reused_tables(t) as kept:
            scored = sc.score_features(features_of(kept), card, key=KEY)
            _write(scored, _batch_path(output, "responses", batch_id))

    return start_batches(requests, output, checkpoint, write_outputs, trigger)


def start_request_ingest(requests: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Starts unnesting the streaming ``requests`` into the four bureau tables.

    Each table (and the quarantine) is ``<output>/<table>`` with one partition
    per micro-batch.
    """
    def write_outputs(t: req.RequestTables, batch_id: int) -> None:
        for name in INGEST_TABLES:
            _write(getattr(t, name), _batch_path(output, name, batch_id))

    return start_batches(requests, output, checkpoint, write_outputs, trigger)


def _empty_requests(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REQUEST_SCHEMA)


def scored_responses(spark: SparkSession, output: str, card: sc.Scorecard) -> DataFrame:
    """The response table written by a scoring stream."""
    shape = sc.score_features(features_of(req.unnest(_empty_requests(spark))), card, key=KEY)
    return read_batches(spark, output, "responses", shape)


def ingested_tables(spark: SparkSession, output: str) -> dict:
    """The tables written by an ingest stream, keyed by table name."""
    shapes = req.unnest(_empty_requests(spark))
    return {name: read_batches(spark, output, name, getattr(shapes, name))
            for name in INGEST_TABLES}


def stream_folder(spark: SparkSession, name: str, source: str, file_glob: str) -> str:
    """Where the job goes on for the request files of ``source``.

    A stream never reads a file twice, so it would miss a file that was replaced under its
    name. When a file that an earlier run found has changed or is gone, the job starts
    afresh in a folder of its own; new files alone are added to the earlier results.
    """
    root = job_folder(spark, name, source=source)
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(os.path.join(source, file_glob)).select("path", "modificationTime", "length"))
    run = 0
    try:
        known = spark.read.parquet(os.path.join(root, "files"))
        run = known.agg(F.max("run")).first()[0]
        run += not known.where(F.col("run") == run).drop("run").exceptAll(found).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    _write(found, os.path.join(root, "files", f"run={run}"))
    return os.path.join(root, f"run-{run}")


def score_request_stream_job(spark: SparkSession, folder: str,
                             file_glob: str = "credit_requests*.parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Scores the folder's requests as a stream until all are processed; returns responses.

    The output and checkpoint live under the shared folder, keyed by the
    source folder, so a rerun resumes from the checkpoint, unless files were replaced.
    """
    card = load_scorecard(spark, folder)
    root = stream_folder(spark, "request_stream", folder, file_glob)
    stream = read_request_stream(spark, folder, file_glob, max_files_per_trigger)
    query = start_request_scoring(stream, card, os.path.join(root, "output"),
                                  os.path.join(root, "checkpoint"), {"availableNow": True})
    query.awaitTermination()
    return scored_responses(spark, os.path.join(root, "output"), card)


def ingest_request_stream_job(spark: SparkSession, folder: str,
                              file_glob: str = "credit_requests*.parquet",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingests the folder's requests as a stream until all are processed; returns counts."""
    root = stream_folder(spark, "ingest_stream", folder, file_glob)
    stream = read_request_stream(spark, folder, file_glob, max_files_per_trigger)
    query = start_request_ingest(stream, os.path.join(root, "output"),
                                 os.path.join(root, "checkpoint"), {"availableNow": True})
    query.awaitTermination()
    return ingest_counts(ingested_tables(spark, os.path.join(root, "output")))
