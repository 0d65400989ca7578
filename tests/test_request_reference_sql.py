"""Every JSON request job equals its reference SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from scorewright.plans import request_jobs as jobs
from scorewright.plans import request_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "read_reports": (jobs.read_reports_job, sql.READ_REPORTS_SQL),
    "dedupe_requests": (jobs.dedupe_requests_job, sql.DEDUPE_REQUESTS_SQL),
    "quarantine_bad_requests": (jobs.quarantine_bad_requests_job,
                                sql.QUARANTINE_BAD_REQUESTS_SQL),
    "extract_applications": (jobs.extract_applications_job, sql.EXTRACT_APPLICATIONS_SQL),
    "normalize_application_times": (jobs.normalize_application_times_job,
                                    sql.NORMALIZE_APPLICATION_TIMES_SQL),
    "flatten_report_summaries": (jobs.flatten_report_summaries_job,
                                 sql.FLATTEN_REPORT_SUMMARIES_SQL),
    "extract_contracts": (jobs.extract_contracts_job, sql.EXTRACT_CONTRACTS_SQL),
    "extract_profiles": (jobs.extract_profiles_job, sql.EXTRACT_PROFILES_SQL),
    "ingest_requests_to_tables": (jobs.ingest_requests_to_tables_job,
                                  sql.INGEST_REQUESTS_TO_TABLES_SQL),
    "request_features": (jobs.request_features_job, sql.REQUEST_FEATURES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_request_job_matches_reference_sql(spark, dataset, name):
    job, statement = CASES[name]
    folder = data_dir(dataset)
    actual = [tuple(r) for r in job(spark, folder).collect()]
    expected = duck(folder).execute(statement).fetchall()
    assert_same_rows(actual, expected)


def test_score_request_batch_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    actual = [tuple(r) for r in jobs.score_request_batch_job(spark, folder).collect()]
    expected = duck(folder).execute(sql.SCORE_REQUEST_BATCH_SQL).fetchall()
    assert_same_rows(actual, expected)
