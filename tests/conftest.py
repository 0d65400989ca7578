"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from scorewright.session import build_session

TABLES = ("loan_applications", "report_summaries", "granted_contracts", "contract_profiles",
          "scorecard_bins", "scorecard_coefficients", "credit_requests")


def data_dir(name: str) -> str:
    """A folder of test tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="scorewright-tests-")
    session = build_session("local[8]", "scorewright-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else v)
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) and math.isfinite(v) else v for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets of rows, doubles compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: _sort_key(_rounded(r)))
    e = sorted((tuple(_norm(v) for v in r) for r in expected),
               key=lambda r: _sort_key(_rounded(r)))
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        assert all(_close(x, y) for x, y in zip(ra, re)), f"{ra} != {re}"
