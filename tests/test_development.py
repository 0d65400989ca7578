"""Back-test, new bins and new coefficients against plain versions in Python and SQL."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from scorewright.features_spec import FEATURES
from scorewright.operators.backtest import backtest
from scorewright.operators.binning import fit_bins, value_counts
from scorewright.operators.customers import STRETCH
from scorewright.operators.fitting import fit_coefficients
from scorewright.operators.scorecard import FeatureBins, Scorecard
from scorewright.plans import development_jobs as jobs
from scorewright.plans import monitoring_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck


def test_backtest_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    expected = duck(folder).execute(sql.SCORECARD_BACKTEST_SQL).fetchall()
    assert any(row[-1] is not None for row in expected)
    assert_same_rows([tuple(r) for r in jobs.scorecard_backtest_job(spark, folder).collect()], expected)


def test_backtest_by_hand(spark):
    january, may = dt.date(2024, 1, 1), dt.date(2024, 5, 1)
    rows = [(january, 500, 0.5, True), (january, 520, 0.25, False), (january, 520, 0.25, True), (january, 600, 0.1, False), (may, 1, 0.9, True)]
    found = {r.month: tuple(r)[1:] for r in backtest(spark.createDataFrame(rows, "month date, score long, probability double, bad boolean")).collect()}
    assert found == {january: (4, 2, 1.1, 3.5 / 4, 0.5), may: (1, 1, 0.9, None, None)}


def plain_bins(values: list[tuple[float | None, bool]]) -> list[tuple]:
    """Bins by trying every set of splits."""
    known = sorted(v for v, _ in values if v is not None)
    all_bads = sum(bad for _, bad in values)
    all_goods = len(values) - all_bads

    def counted(inside):
        bads = sum(bad for v, bad in values if inside(v))
        goods = sum(not bad for v, bad in values if inside(v))
        return goods, bads, math.log(goods / all_goods / (bads / all_bads)) if goods and bads else 0.0

    def bins(splits):
        edges = [None, *splits, None]
        return [(low, high, *counted(lambda v: v is not None and (low is None or v >= low) and (high is None or v < high)))
                for low, high in zip(edges, edges[1:])]

    places = sorted({known[i * len(known) // 20] for i in range(1, 20)}) if known else []
    allowed = []
    for size in range(len(places) + 1):
        for splits in itertools.combinations(places, size):
            found = bins(splits)
            rates = [b / (g + b) if g + b else 0 for _, _, g, b, _ in found]
            steps = [y - x for x, y in zip(rates, rates[1:])]
            if all(g and b and g + b >= len(known) / 20 for _, _, g, b, _ in found) and (all(s > 0 for s in steps) or all(s < 0 for s in steps)):
                allowed.append((round(sum((g / all_goods - b / all_bads) * woe for _, _, g, b, woe in found), 9), -size, [-s for s in splits], splits))
    best = max(allowed)[-1] if allowed else ()
    return [(False, *b) for b in bins(best)] + [(True, None, None, *counted(lambda v: v is None))]


def test_bins_match_all_sets_of_splits(spark):
    dice = random.Random(3)
    rows = []
    for i in range(300):
        bad = dice.random() < 0.3
        rows.append((bad, dice.choice([None, *range(9)]), float(dice.randrange(8) + 2 * bad), dice.choice([0.0] * 9 + [1.0, 2.0]), None,
                     5.0, float(min(dice.randrange(10), dice.randrange(10))) if bad else dice.randrange(10) / 1.0, 2.1e-8 * i, float(i % 7 if bad else 9)))
    names = tuple("abcdefgh")
    frame = spark.createDataFrame([tuple(v if isinstance(v, bool) or v is None else float(v) for v in r) for r in rows],
                                  "bad boolean, " + ", ".join(f"{n} double" for n in names))
    # Several stretches to a feature, as if its values were spread over tasks.
    stretches = value_counts(frame, names).withColumn(STRETCH, F.floor(F.coalesce("value", F.lit(0)) / 3).cast("int"))
    found = {}
    for r in fit_bins(stretches, names).collect():
        found.setdefault(r.feature, []).append(tuple(r)[1:])
    for at, name in enumerate(names, 1):
        expected = plain_bins([(None if r[at] is None else round(float(r[at]), 6), r[0]) for r in rows])
        assert_same_rows(found[name], expected)


def test_coefficients_solve_the_stated_problem(spark, tmp_path):
    folder = data_dir("sf0.01")
    found = {r.feature: r for r in jobs.fit_scorecard_job(spark, folder, str(tmp_path)).collect()}
    assert len(found) == 10 and all(r.present_beta is not None for r in found.values())
    bins = spark.read.parquet(f"{tmp_path}/scorewright/new_scorecard_bins").collect()
    rows = jobs.observed_applications(spark, folder).collect()

    def woe(name, value):
        value = None if value is None else round(value, 6)
        return next(b.woe for b in bins if b.feature == name and b.is_missing == (value is None) and (
            value is None or (b.lower is None or value >= b.lower) and (b.upper is None or value < b.upper)))

    x = np.array([[*(woe(name, r[name]) for name in FEATURES), 1.0] for r in rows])
    bad = np.array([r.bad for r in rows], float)
    penalty, beta = np.diag([1.0] * 9 + [0.0]), np.zeros(10)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - bad) + penalty @ beta)
    assert np.allclose([found[name].beta for name in (*FEATURES, "const")], beta, rtol=1e-6, atol=1e-7)


def test_no_coefficients_without_bads(spark):
    card = Scorecard({"f": FeatureBins(((None, None, 0.0),), 0.0, 1.0)}, 0.0)
    assert fit_coefficients(spark.createDataFrame([(False, 1.0)], "bad boolean, f double"), card) == {"f": None, "const": None}
