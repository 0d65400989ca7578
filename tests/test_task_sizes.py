"""The tasks of a scorecard job stay small, however large the extract is."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from scorewright.features_spec import FEATURES
from scorewright.operators import applications
from scorewright.operators.scorecard import INTERCEPT
from scorewright.plans import development_jobs, extract_jobs, monitoring_jobs
from scorewright.plans.score_store import read_delivery, refresh_scores

APPLICATIONS, MONTHS = 200, 24


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    """A folder with a card and its monthly balances for each of 200 applications, two to a customer."""
    folder = str(tmp_path_factory.mktemp("extract"))
    ids = range(1, APPLICATIONS + 1)
    tables = {
        "loan_applications": ("application_id long, customer_id string, as_of timestamp_ntz, channel string",
                              [(i, f"C{i // 2}", dt.datetime(2023 + i % 2, 1 + i % 12, 5), "web") for i in ids]),
        "report_summaries": ("application_id long, family string, item string, value string", [(i, "card", "NumberOfRenounced", "1") for i in ids]),
        "granted_contracts": ("application_id long, family string, contract_code string, phase string, financing_type string, credit_limit string, "
                              "total_amount string, total_terms string, remaining_terms string, remaining_amount string, last_update string",
                              [(i, "card", "K", "LV", "50", "1000", None, None, None, None, "01012024") for i in ids]),
        "contract_profiles": ("application_id long, customer_id string, family string, contract_code string, reference_year string, reference_month string, "
                              "status string, residual_amount string, utilization string, granted string, guaranteed_amount string, default_flag string",
                              [(i, f"C{i // 2}", "card", "K", str(2023 + m // 12), str(m % 12 + 1), str(1 + i % 5), str(10 * i), "5", "9", None, "N")
                               for i in ids for m in range(MONTHS)]),
        "scorecard_bins": ("feature string, lower double, upper double, woe double, is_missing boolean",
                           [row for f in FEATURES for row in ((f, None, 0.5, 0.2, False), (f, 0.5, None, -0.2, False), (f, None, None, 0.0, True))]),
        "scorecard_coefficients": ("feature string, beta double", [(f, 0.5) for f in (*FEATURES, INTERCEPT)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def most_tasks(spark, run) -> int:
    """Tasks of the stage that had the most while ``run`` was called."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, group)
    try:
        run()
        tracker = context.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
        return max(stage.numTasks for stage in stages if stage)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)


def refreshed(spark, folder):
    store = f"{folder}/{uuid.uuid4().hex}"
    return refresh_scores(spark, store, read_delivery(spark, folder), extract_jobs.load_scorecard(spark, folder))


JOBS = [
    extract_jobs.build_feature_table_job,
    monitoring_jobs.customer_score_changes_job,
    extract_jobs.feature_points_job,
    extract_jobs.predict_probability_job,
    extract_jobs.scale_score_job,
    extract_jobs.score_extract_batch_job,
    extract_jobs.score_reasons_job,
    extract_jobs.score_response_job,
    extract_jobs.woe_transform_job,
    development_jobs.fit_feature_bins_job,
    development_jobs.scorecard_backtest_job,
    refreshed,
    monitoring_jobs.scorecard_stability_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tasks_follow_the_monthly_rows(spark, extract, monkeypatch, job):
    monkeypatch.setattr(applications, "TASK_ROWS", APPLICATIONS * MONTHS // 40)
    assert most_tasks(spark, lambda: job(spark, extract).collect()) >= 40
