"""Refreshed scores equal those of a full run, and only changed applications are scored."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorewright.operators.scorecard import score_features
from scorewright.plans.extract_jobs import features_of, load_scorecard
from scorewright.plans.inputs import typed_inputs
from scorewright.plans.score_store import read_delivery, refresh_scores, stored_scores
from tests.conftest import assert_same_rows, data_dir


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_refreshes_equal_full_runs(spark, tmp_path):
    folder, store = data_dir("sf0.001"), str(tmp_path / "store")
    card, full = load_scorecard(spark, folder), read_delivery(spark, folder)
    ids = sorted(r[0] for r in full.applications.select("application_id").collect())
    first, last, touched = ids[:5], ids[-5:], ids[10:14]
    own = F.col("application_id")
    old = full._replace(applications=full.applications.where(~own.isin(last)), contracts=full.contracts.where(~own.isin(touched)))
    new = full._replace(applications=full.applications.where(~own.isin(first)).repartition(3), profiles=full.profiles.repartition(5))

    scores = {}
    for name, delivery in (("old", old), ("new", new)):
        changes = {r.application_id: r for r in refresh_scores(spark, store, delivery, card).collect()}
        expected = _rows(score_features(features_of(typed_inputs(*delivery)), card))
        assert_same_rows(_rows(stored_scores(spark, store)), expected)
        scores[name] = {r[0]: r[2] for r in expected}
    before, after = scores["old"], scores["new"]
    assert {i: (c.old_score, c.score) for i, c in changes.items()} == {
        i: (before.get(i), after.get(i)) for i in ids if before.get(i) != after.get(i)}
    assert {c.change for i, c in changes.items() if i in first} == {"removed"} and {changes[i].change for i in last} == {"added"}

    version = spark.read.parquet(f"{store}/scores").where("version = 1")
    with_contracts = {r[0] for r in full.contracts.where(own.isin(touched)).select(own).distinct().collect()}
    assert {r.application_id for r in version.collect()} == {*first, *last, *with_contracts}

    assert refresh_scores(spark, store, new, card).collect() == []
    assert spark.read.parquet(f"{store}/scores").where("version = 2").isEmpty()
    assert_same_rows(_rows(stored_scores(spark, store)), expected)
