"""Jobs over JSON bureau requests: parsing, unnesting, features and scores.

Re-sent copies of a request are reduced to the first copy received; every
later step is keyed by ``request_id``, which stands for the application.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import requests as req
from scorewright.operators import scorecard
from scorewright.operators.features import feature_frame
from scorewright.plans.extract_jobs import load_scorecard
from scorewright.session import job_folder
from scorewright.sources import tables
from scorewright.sources.sinks import write_and_read

KEY = "request_id"


def request_tables(spark: SparkSession, folder: str) -> req.RequestTables:
    return req.unnest(req.first_copies(tables.requests(spark, folder)))


@contextmanager
def reused(df: DataFrame):
    """Keep ``df`` for the actions of one job (memory, spilling to disk)."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def reused_tables(t: req.RequestTables):
    """Keep the unnested tables while the feature plan reads each of them several times.

    Every JSON level is then parsed once per request.  A cached table keeps
    the request-id partitioning of the plan that produced it.
    """
    kept = {name: getattr(t, name).persist(StorageLevel.MEMORY_AND_DISK)
            for name in ("applications", "summaries", "contracts", "profiles")}
    try:
        yield req.RequestTables(quarantine=t.quarantine, **kept)
    finally:
        for df in kept.values():
            df.unpersist()


def read_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    return req.read_reports(tables.requests(spark, folder))


def dedupe_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return req.dedupe_report(tables.requests(spark, folder))


def extract_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_tables(spark, folder).applications


def normalize_application_times_job(spark: SparkSession, folder: str) -> DataFrame:
    first = req.first_copies(tables.requests(spark, folder))
    return req.application_times(req.parse_requests(first))


def flatten_report_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_tables(spark, folder).summaries


def extract_contracts_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_tables(spark, folder).contracts


def extract_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_tables(spark, folder).profiles


def quarantine_bad_requests_job(spark: SparkSession, folder: str,
                                output: str | None = None) -> DataFrame:
    """Writes the requests that cannot be scored (payload included) and returns them."""
    path = job_folder(spark, "request_quarantine", output, folder)
    written = write_and_read(spark, request_tables(spark, folder).quarantine, path, sort_key=KEY)
    return written.select("request_id", "received_at", "reason")


def features_of(t: req.RequestTables) -> DataFrame:
    """The nine features per valid request (the request standing for the application)."""
    as_app = F.col(KEY).alias("application_id")
    frame = feature_frame(
        t.applications.select(as_app, "as_of"),
        t.summaries.select(as_app, "family", "item", "value"),
        t.contracts.select(as_app, *[c for c in t.contracts.columns if c != KEY]),
        t.profiles.select(as_app, *[c for c in t.profiles.columns if c != KEY]),
    )
    return frame.withColumnRenamed("application_id", KEY)


def request_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return features_of(request_tables(spark, folder))


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Response rows of every valid request, not written."""
    card = load_scorecard(spark, folder)
    return scorecard.score_features(features_of(request_tables(spark, folder)), card, key=KEY)


def score_request_batch_job(spark: SparkSession, folder: str,
                            output: str | None = None) -> DataFrame:
    """Validates the scorecard, quarantines invalid requests, writes one response per request."""
    card = load_scorecard(spark, folder)
    root = job_folder(spark, "request_scoring", output, folder)
    first = req.first_copies(tables.requests(spark, folder))
    with reused(first), reused_tables(req.unnest(first)) as t:
        write_and_read(spark, t.quarantine, os.path.join(root, "quarantine"), sort_key=KEY)
        scored = scorecard.score_features(features_of(t), card, key=KEY)
        return write_and_read(spark, scored, os.path.join(root, "responses"), sort_key=KEY)


INGEST_TABLES = ("applications", "summaries", "contracts", "profiles", "quarantine")


def write_request_tables(spark: SparkSession, t: req.RequestTables, root: str) -> dict:
    """Writes the unnested tables (replacing earlier runs) and returns them as read back."""
    return {name: write_and_read(spark, getattr(t, name), os.path.join(root, name), sort_key=KEY)
            for name in INGEST_TABLES}


def ingest_counts(written: dict) -> DataFrame:
    """Per ingested request: its application fields and the rows it added to each table."""
    def count(name: str, column: str) -> DataFrame:
        return written[name].groupBy(KEY).agg(F.count(F.lit(1)).alias(column))

    result = written["applications"].select(KEY, "customer_id", "as_of")
    for name, column in (("contracts", "contracts"), ("profiles", "profiles"),
                         ("summaries", "summary_items")):
        result = result.join(count(name, column), KEY, "left")
    return result.select(KEY, "customer_id", "as_of",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("contracts", "profiles", "summary_items")])


def ingest_requests_to_tables_job(spark: SparkSession, folder: str,
                                  output: str | None = None) -> DataFrame:
    """Unnests requests into application, summary, contract and profile tables."""
    root = job_folder(spark, "request_tables", output, folder)
    first = req.first_copies(tables.requests(spark, folder))
    with reused(first):
        written = write_request_tables(spark, req.unnest(first), root)
    return ingest_counts(written)
