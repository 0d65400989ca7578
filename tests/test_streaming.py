"""Streams equal their batch jobs, across micro-batches, late copies and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorewright.operators import scorecard as sc
from scorewright.plans import request_jobs
from scorewright.plans.extract_jobs import load_scorecard
from scorewright.streaming import request_stream as rs
from tests.conftest import assert_same_rows, data_dir

SLICES = 4


def _slices(target: str, first: int, last: int) -> None:
    """Writes slices ``first..last-1`` of the request table, in arrival order."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "credit_requests.parquet"))
    table = table.sort_by("received_at")
    size = -(-table.num_rows // SLICES)
    for i in range(first, last):
        part = table.slice(i * size, size)
        pq.write_table(part, os.path.join(target, f"credit_requests_{i:03d}.parquet"))


@pytest.fixture(scope="module")
def source():
    folder = tempfile.mkdtemp(prefix="stream-source-")
    for name in ("scorecard_bins", "scorecard_coefficients"):
        os.symlink(os.path.join(data_dir("sf0.01"), f"{name}.parquet"),
                   os.path.join(folder, f"{name}.parquet"))
    return folder


def _run_scoring(spark, source, root):
    card = load_scorecard(spark, source)
    stream = rs.read_request_stream(spark, source, "credit_requests_*.parquet",
                                    max_files_per_trigger=1)
    query = rs.start_request_scoring(stream, card, os.path.join(root, "out"),
                                     os.path.join(root, "checkpoint"), {"availableNow": True})
    query.awaitTermination()
    return card, query


def test_scoring_stream_equals_batch_after_restart(spark, source):
    root = tempfile.mkdtemp(prefix="stream-run-")
    _slices(source, 0, 2)
    _run_scoring(spark, source, root)          # first run: two micro-batches, then stop
    _slices(source, 2, SLICES)
    card, query = _run_scoring(spark, source, root)  # restart from the checkpoint
    streamed = rs.scored_responses(spark, os.path.join(root, "out"), card)
    assert query.lastProgress is None or query.lastProgress["batchId"] >= 2
    batch = request_jobs.score_request_batch_job(spark, data_dir("sf0.01"))
    rows = [tuple(r) for r in streamed.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    assert_same_rows(rows, [tuple(r) for r in batch.collect()])
    batches = spark.read.parquet(os.path.join(root, "out", "responses"))
    assert batches.select("batch_id").distinct().count() >= 3


def test_replayed_batch_rewrites_the_same_rows(spark, source):
    root = tempfile.mkdtemp(prefix="stream-replay-")
    _slices(source, 0, SLICES)
    card = load_scorecard(spark, source)
    batch = spark.read.parquet(os.path.join(source, "credit_requests_000.parquet"))

    def write(t, batch_id):
        scored = sc.score_features(request_jobs.features_of(t), card, key="request_id")
        rs._write(scored, rs._batch_path(os.path.join(root, "out"), "responses", batch_id))

    rs._handle(os.path.join(root, "out"), 0, batch, write)
    first = sorted(tuple(r) for r in rs.scored_responses(spark, os.path.join(root, "out"),
                                                          card).collect())
    rs._handle(os.path.join(root, "out"), 0, batch, write)
    again = sorted(tuple(r) for r in rs.scored_responses(spark, os.path.join(root, "out"),
                                                          card).collect())
    assert first == again


def test_ingest_stream_equals_batch(spark):
    source = tempfile.mkdtemp(prefix="ingest-source-")
    root = tempfile.mkdtemp(prefix="ingest-run-")
    _slices(source, 0, SLICES)
    stream = rs.read_request_stream(spark, source, "credit_requests_*.parquet",
                                    max_files_per_trigger=2)
    query = rs.start_request_ingest(stream, os.path.join(root, "out"),
                                    os.path.join(root, "checkpoint"), {"availableNow": True})
    query.awaitTermination()
    tables = rs.ingested_tables(spark, os.path.join(root, "out"))
    counts = request_jobs.ingest_counts(tables)
    batch = request_jobs.ingest_requests_to_tables_job(spark, data_dir("sf0.01"))
    assert_same_rows([tuple(r) for r in counts.collect()], [tuple(r) for r in batch.collect()])
    batch_profiles = request_jobs.extract_profiles_job(spark, data_dir("sf0.01"))
    assert tables["profiles"].count() == batch_profiles.count()
    assert tables["profiles"].select("request_id", "family", "seq", "pos").distinct().count() \
        == tables["profiles"].count()
    assert tables["applications"].where(F.col("as_of").isNull()).count() \
        == request_jobs.extract_applications_job(spark, data_dir("sf0.01")) \
        .where(F.col("as_of").isNull()).count()


def test_registered_stream_reads_a_folder_of_part_files(spark, tmp_path):
    for name in ("scorecard_bins", "scorecard_coefficients"):
        os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    requests = spark.read.parquet(os.path.join(data_dir("sf0.001"), "credit_requests.parquet"))
    requests.repartition(3).write.parquet(str(tmp_path / "credit_requests.parquet"))
    batch = request_jobs.score_request_batch_job(spark, str(tmp_path)).drop("received_at")
    stream = rs.score_request_stream_job(spark, str(tmp_path)).drop("received_at")
    assert batch.count() > 0
    assert_same_rows([tuple(r) for r in stream.select(*batch.columns).collect()], [tuple(r) for r in batch.collect()])


@pytest.mark.parametrize("job, batch_job", [(rs.score_request_stream_job, request_jobs.score_request_batch_job),
                                            (rs.ingest_request_stream_job, request_jobs.ingest_requests_to_tables_job)])
def test_a_replaced_table_is_read_afresh_and_new_files_are_added(spark, tmp_path, job, batch_job):
    folder = str(tmp_path)
    for name in ("scorecard_bins", "scorecard_coefficients"):
        os.symlink(os.path.join(data_dir("sf0.01"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "credit_requests.parquet"))
    target = os.path.join(folder, "credit_requests.parquet")
    for part in (table.slice(0, 4), table.slice(2, 7)):
        pq.write_table(part, target)
        assert_same_rows([tuple(r) for r in job(spark, folder).collect()], [tuple(r) for r in batch_job(spark, folder).collect()])
    pq.write_table(table.slice(9), os.path.join(folder, "credit_requests_2.parquet"))
    both = job(spark, folder).collect()
    pq.write_table(table.slice(2), target)
    assert_same_rows([tuple(r) for r in both], [tuple(r) for r in batch_job(spark, folder).collect()])
