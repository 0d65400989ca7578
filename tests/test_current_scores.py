"""Current scores equal their reference SQL, however the requests are split, also after a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from scorewright.plans.extract_jobs import load_scorecard
from scorewright.plans.request_sql import CURRENT_CUSTOMER_SCORES_SQL
from scorewright.streaming import current_scores as cs
from scorewright.streaming.request_stream import read_request_stream
from tests.conftest import assert_same_rows, data_dir, duck


def test_current_scores_in_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cs, "FOLD", 2)
    folder = data_dir("sf0.001")
    table = pq.read_table(os.path.join(folder, "credit_requests.parquet")).sort_by("received_at")
    size = -(-table.num_rows // 4)
    card = load_scorecard(spark, folder)
    (tmp_path / "in").mkdir()

    def run():
        stream = read_request_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        cs.start_current_scores(stream, card, str(tmp_path / "out"), str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()

    for part in range(4):
        pq.write_table(table.slice(part * size, size), tmp_path / "in" / f"{part}.parquet")
        if part != 1:
            run()
    # All requests again: re-sent copies change nothing.
    pq.write_table(table, tmp_path / "in" / "again.parquet")
    run()
    expected = duck(folder).execute(CURRENT_CUSTOMER_SCORES_SQL).fetchall()
    assert expected and os.path.isdir(tmp_path / "out" / cs.SCORES)
    assert_same_rows([tuple(r) for r in cs.current_scores(spark, str(tmp_path / "out")).collect()], expected)
    # A batch that failed after it wrote the full table writes it again.
    for _ in range(2):
        cs.fold_changes(spark, str(tmp_path / "out"), 3)
    assert_same_rows([tuple(r) for r in cs.current_scores(spark, str(tmp_path / "out")).collect()], expected)


def test_newest_request_by_time_then_id(spark):
    rows = [("a", (None, 9, 0.1, 1), 1), ("a", ("2024-01-02", 3, 0.2, 2), 1), ("a", ("2024-01-02", 4, 0.3, 3), 1), ("a", ("2024-01-01", 8, 0.4, 4), 2),
            ("b", (None, 5, 0.5, 5), 1), ("b", (None, 6, 0.6, 6), 1)]
    frame = spark.createDataFrame(rows, "customer_id string, current struct<as_of: string, request_id: bigint, probability: double, score: bigint>, requests bigint")
    assert {r.customer_id: (r.current.request_id, r.requests) for r in cs.merged(frame).collect()} == {"a": (4, 5), "b": (6, 2)}
