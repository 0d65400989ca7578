"""Monitoring jobs: equal to their reference SQL, and to results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from scorewright.operators import customers
from scorewright.operators.audit import extract_audit
from scorewright.operators.lookback import lookback_stats
from scorewright.operators.outcomes import application_outcomes, loan_group_migration
from scorewright.operators.scorecard import FeatureBins, Scorecard
from scorewright.operators.stability import stability
from scorewright.plans import monitoring_jobs as jobs
from scorewright.plans import monitoring_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck

TABLES_ONLY = {
    "bureau_extract_audit": (jobs.bureau_extract_audit_job, sql.BUREAU_EXTRACT_AUDIT_SQL),
    "contract_lookback_stats": (jobs.contract_lookback_stats_job, sql.CONTRACT_LOOKBACK_STATS_SQL),
    "application_outcomes": (jobs.application_outcomes_job, sql.APPLICATION_OUTCOMES_SQL),
    "loan_group_migration": (jobs.loan_group_migration_job, sql.LOAN_GROUP_MIGRATION_SQL),
    "overdraft_lookback_stats": (jobs.overdraft_lookback_stats_job, sql.OVERDRAFT_LOOKBACK_STATS_SQL),
    "instalment_lookback_stats": (jobs.instalment_lookback_stats_job, sql.INSTALMENT_LOOKBACK_STATS_SQL),
}
SCORING = {
    "customer_score_changes": (jobs.customer_score_changes_job, sql.CUSTOMER_SCORE_CHANGES_SQL),
    "scorecard_stability": (jobs.scorecard_stability_job, sql.SCORECARD_STABILITY_SQL),
}


def _compare(spark, folder, job, statement):
    expected = duck(folder).execute(statement).fetchall()
    assert expected
    assert_same_rows([tuple(r) for r in job(spark, folder).collect()], expected)


@pytest.mark.parametrize("name", sorted(TABLES_ONLY))
@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_table_jobs_match_reference_sql(spark, dataset, name):
    _compare(spark, data_dir(dataset), *TABLES_ONLY[name])


@pytest.mark.parametrize("name", sorted(SCORING))
def test_scoring_jobs_match_reference_sql(spark, name):
    _compare(spark, data_dir("sf0.01"), *SCORING[name])


def _day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 23) + dt.timedelta(days=n)


def test_a_customer_of_many_applications_is_spread_over_tasks(spark, tmp_path):
    rows = [("shared" if i % 3 else f"c{i % 30:02}", _day(i // 2), i, 500 + i * i % 97) for i in range(3000)]
    frame = spark.createDataFrame(rows, "customer_id string, as_of timestamp_ntz, application_id long, score long")
    order = ("as_of", "application_id")
    frame.repartitionByRange(16, "customer_id", *order).withColumn(customers.STRETCH, F.spark_partition_id()).write.parquet(f"{tmp_path}/rows")
    stretches = spark.read.parquet(f"{tmp_path}/rows")
    shared = stretches.where("customer_id = 'shared'").groupBy(customers.STRETCH).count().collect()
    assert len(shared) > 8 and max(r["count"] for r in shared) < 500
    found = {r.application_id: r.previous for r in customers.with_previous(stretches, "customer_id", order, F.col("application_id")).collect()}
    last, expected = {}, {}
    for customer, _, application, _ in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        expected[application] = last.get(customer)
        last[customer] = application
    assert found == expected


def test_score_changes_by_hand(spark):
    points = "struct<a: double, b: double, B: double>"
    rows = [("x", _day(0), 5, 600, (10.0, 5.0, 1.0)), ("x", _day(0), 7, 610, (12.5, 5.0, 3.5)), ("x", _day(40), 1, 610, (12.5, 5.0, 3.5)),
            ("y", _day(3), 2, 400, (0.0, 0.0, 0.0)), ("x", _day(41), 3, 500, (12.5, -5.0, 3.5))]
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        frame = spark.createDataFrame(rows, f"customer_id string, as_of timestamp_ntz, application_id long, score long, points {points}")
        stretches = frame.withColumn(customers.STRETCH, F.lit(0))
        found = sorted(map(tuple, customers.score_changes(stretches, ("a", "b", "B")).collect()))
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    # Equal moves of a and B: the capital comes first in byte order. Nothing moved: no feature.
    assert found == [("x", 1, 7, 40, 610, 610, 0, None), ("x", 3, 1, 1, 500, 610, -110, "b"), ("x", 7, 5, 0, 610, 600, 10, "B")]


CARD = Scorecard({"f": FeatureBins(((None, 1.0, 0.1), (1.0, 2.0, 0.2), (2.0, None, 0.3)), 0.0, 1.0)}, 0.0)


def test_stability_by_hand(spark):
    at = lambda month, year=2023: dt.datetime(year, month, 20)
    rows = [(at(1), 0.5), (at(1), 1.0), (at(2), 1.5), (at(2), 3.0), (at(1, 2024), None), (at(1, 2024), 0.0), (None, 0.5)]
    frame = spark.createDataFrame(rows, "as_of timestamp_ntz, f double")
    found = {r.month: r for r in stability(frame, CARD, 2023).collect()}
    # All of 2023: shares of 1/4, 2/4, 1/4 and nothing missing.
    part = lambda p, q: (p - q) * math.log(p / q)
    expected = {dt.date(2023, 1, 1): (2, 0, part(0.5, 0.25) + part(0.0001, 0.25)),
                dt.date(2023, 2, 1): (2, 0, part(0.0001, 0.25) + part(0.5, 0.25)),
                dt.date(2024, 1, 1): (2, 1, part(0.5, 0.0001) + part(0.5, 0.25) + part(0.0001, 0.5) + part(0.0001, 0.25))}
    assert {m: (r.applications, r.missing) for m, r in found.items()} == {m: e[:2] for m, e in expected.items()}
    assert all(math.isclose(found[m].psi, e[2], abs_tol=1e-12) for m, e in expected.items())
    assert {r.psi for r in stability(frame, CARD, 2020).collect()} == {None}
    assert {r.psi for r in stability(frame.where("year(as_of) = 2024"), CARD, 2024).collect()} == {0.0}


def test_audit_by_hand(spark):
    applications = spark.createDataFrame([(1, "a", dt.datetime(2024, 3, 1)), (2, "b", None), (5, "e", None)], "application_id long, customer_id string, as_of timestamp_ntz")
    contracts = spark.createDataFrame([(1, "card", "K"), (1, "card", "K"), (1, "instalment", "K"), (1, "card", None), (3, "card", "Z")],
                                      "application_id long, family string, contract_code string")
    months = spark.createDataFrame([
        (1, "a", "card", "K", "2024", "3"), (1, "b", "card", "K", "2024", "03"), (1, "a", "card", "K", "2024", "4"), (1, "a", "card", None, "2024", "1"),
        (1, "a", "card", None, "2024", "1"), (1, "a", "instalment", None, "2024", "13"), (2, "b", "card", "Q", "2030", "1"), (4, "d", "card", "Q", None, None),
        (4, "d", "card", "Q", None, None)], "application_id long, customer_id string, family string, contract_code string, reference_year string, reference_month string")
    found = sorted(map(tuple, extract_audit(applications, contracts, months).collect()))
    assert found == [(1, True, 4, 6, 1, 1, 1, 1, 1, 1, 1), (2, True, 0, 1, 0, 0, 1, 0, 0, 0, 0), (3, False, 1, 0, 0, 1, 0, 0, 0, 0, 0),
                     (4, False, 0, 2, 0, 0, 2, 0, 2, 0, 0), (5, True, 0, 0, 0, 0, 0, 0, 0, 0, 0)]


def test_null_codes_form_one_group(spark):
    rows = [(1, None, 0, 4.0), (1, None, 4, None), (1, None, 5, 2.0), (1, "K", 9, 1.0), (1, "L", 11, 1.0)]
    frame = spark.createDataFrame(rows, "application_id long, code string, age int, v double")
    found = {r.code: r for r in lookback_stats(frame, ("v",), windows=(3, 6), key=("application_id", "code")).collect()}
    assert tuple(found[None])[2:] == (4.0, 4.0, 4.0, 4.0, 1, 1.0, 3.0, 2.0, 4.0, 6.0, 2, 6 / 7)
    assert set(found) == {None}




def test_outcomes_and_moves_by_hand(spark):
    applications = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 31)), (2, "a", dt.datetime(2023, 12, 1)), (3, "a", None), (4, "b", dt.datetime(2024, 1, 1))],
                                         "application_id long, customer_id string, as_of timestamp_ntz")
    months = spark.createDataFrame([
        (1, "a", "card", "K", "2024", "1", "5"), (1, "a", "card", "K", "2024", "2", "1"), (9, "a", "card", "K", "2025", "01", "3"), (1, "a", "card", "K", "2024", "2", "2"),
        (1, "a", "card", "K", "2024", "4", "2"), (1, "a", "card", None, "2024", "3", "4"), (1, "a", "card", "L", "2024", "1", "5"), (1, "a", "card", "L", "2024", "2", "5")],
        "application_id long, customer_id string, family string, contract_code string, reference_year string, reference_month string, status string")
    found = {r.application_id: tuple(r)[3:] for r in application_outcomes(applications, months).collect()}
    assert found == {1: (4, 5.0, dt.date(2024, 2, 1), True), 2: (4, 5.0, dt.date(2024, 1, 1), True), 3: (0, None, None, None), 4: (0, None, None, None)}
    moves = sorted(map(tuple, loan_group_migration(months).collect()))
    assert moves == [(dt.date(2024, 2, 1), "card", 5.0, 2.0, 1, 0.5), (dt.date(2024, 2, 1), "card", 5.0, 5.0, 1, 0.5)]
