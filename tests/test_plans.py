"""Plan shape: one shuffle per input table, no Python evaluation, no cartesian product."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from scorewright.operators import applications
from scorewright.operators.audit import extract_audit
from scorewright.operators.lookback import lookback_stats
from scorewright.operators.monthly import monthly_measures
from scorewright.plans import extract_jobs, request_jobs
from scorewright.plans.inputs import bureau_inputs
from scorewright.sources import tables
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@contextlib.contextmanager
def at_scale(spark):
    """Plans as a large input gets them in a plain session: no broadcast joins, no adaptive re-planning."""
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
             "spark.sql.requireAllClusterKeysForCoPartition": "true"}
    saved = {k: spark.conf.get(k) for k in plain}
    for k, v in plain.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def shuffles(plan: str) -> int:
    """Exchanges that move data; a reused exchange reads the shuffle files already written."""
    pattern = re.compile(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|"
                         r"RoundRobinPartitioning)")
    return sum(1 for line in plan.splitlines()
               if pattern.search(line) and "ReusedExchange" not in line)


def test_feature_table_shuffles_each_input_once(spark):
    with at_scale(spark):
        plan = physical_plan(extract_jobs.feature_table(spark, data_dir("sf0.001")))
    assert not any(name in plan for name in FORBIDDEN)
    # The monthly history, by far the largest table, is read and shuffled once.
    assert plan.count("contract_profiles.parquet") == 1
    # Applications twice (the as-of join prunes differently from the final join),
    # contracts twice (contract keys and living totals), profiles once, and the two
    # map-side combined aggregates of the summaries.
    assert shuffles(plan) <= 7, plan
    assert "PushedFilters" in plan


@pytest.mark.parametrize("job", [extract_jobs.monthly_panel_job, extract_jobs.lookback_stats_job])
def test_monthly_jobs_shuffle_each_table_once(spark, job):
    with at_scale(spark):
        plan = physical_plan(job(spark, data_dir("sf0.001")))
    assert shuffles(plan) <= 3, plan  # applications, contracts, profiles


@pytest.mark.parametrize("job", [extract_jobs.contracts_summary_terminates_job, extract_jobs.card_summary_renounces_job])
def test_summary_items_are_filtered_in_the_scan(spark, job):
    plan = physical_plan(job(spark, data_dir("sf0.001")))
    assert re.search(r"report_summaries\.parquet.*PushedFilters: \[[^]]*item", plan), plan


def test_scoring_adds_no_shuffle(spark):
    with at_scale(spark):
        features = physical_plan(extract_jobs.feature_table(spark, data_dir("sf0.001")))
        scored = physical_plan(extract_jobs.score_applications(spark, data_dir("sf0.001")))
    assert shuffles(scored) == shuffles(features)
    assert not any(name in scored for name in FORBIDDEN)


def test_windows_do_not_add_shuffles(spark):
    inputs = bureau_inputs(spark, data_dir("sf0.001"))
    rows = monthly_measures(inputs.profiles, inputs.contracts, inputs.applications)
    card = F.col("card_rows") > 0
    with at_scale(spark):
        one = physical_plan(lookback_stats(rows, "cc_os_rate", windows=(3,), present=card))
        many = physical_plan(lookback_stats(rows, "cc_os_rate", windows=(3, 6, 9, 12, 24),
                                            present=card))
    assert shuffles(one) == shuffles(many)


@pytest.mark.parametrize("job", [request_jobs.request_features_job, request_jobs.score_requests])
def test_request_path_shuffles_once(spark, job):
    with at_scale(spark):
        plan = physical_plan(job(spark, data_dir("sf0.001")))
    assert not any(name in plan for name in FORBIDDEN)
    # The de-duplicating aggregate partitions by request id (the application branch
    # prunes it differently, so it is planned twice); the summary counters are
    # combined map-side before their own two small shuffles.
    assert shuffles(plan) <= 4, plan
    assert plan.count("credit_requests.parquet") <= 2


def test_scan_reads_only_needed_columns(spark):
    plan = physical_plan(extract_jobs.pct_rm_term_lv_job(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("last_update" not in s and "credit_limit" not in s for s in schemas)


def test_audit_partitions_follow_the_monthly_rows(spark, monkeypatch):
    folder = data_dir("sf0.001")
    profiles = tables.profiles(spark, folder)
    monkeypatch.setattr(applications, "TASK_ROWS", profiles.count() // 40)
    audited = extract_audit(tables.applications(spark, folder), tables.contracts(spark, folder), profiles)
    assert audited.select(F.spark_partition_id()).distinct().count() > 15


def test_feature_partitions_follow_the_monthly_rows(spark, monkeypatch):
    folder = data_dir("sf0.001")
    monkeypatch.setattr(applications, "TASK_ROWS", tables.profiles(spark, folder).count() // 40)
    inputs = bureau_inputs(spark, folder)
    for table in (inputs.contracts, inputs.profiles, extract_jobs.feature_table(spark, folder)):
        assert table.select(F.spark_partition_id()).distinct().count() > 15
