"""The hand-derived report scores as derived, through the JSON request path."""

from __future__ import annotations

import copy
import datetime as dt
import math

import pytest

from scorewright.operators import requests as req
from scorewright.operators import scorecard as sc
from scorewright.plans.request_jobs import features_of
from tests.golden import (
    BINS_SCHEMA,
    COEFFICIENTS_SCHEMA,
    GOLDEN_FEATURES,
    GOLDEN_POINTS,
    GOLDEN_REPORT,
    REQUEST_SCHEMA,
    payload,
    scorecard_rows,
)

T0 = dt.datetime(2025, 3, 15, 10, 5)


@pytest.fixture(scope="module")
def card(spark):
    bins, coefficients = scorecard_rows()
    return sc.read_scorecard(spark.createDataFrame(bins, BINS_SCHEMA),
                             spark.createDataFrame(coefficients, COEFFICIENTS_SCHEMA))


def score(spark, card, reports):
    rows = [(i + 1, T0, "web", payload(r) if r is not None else None)
            for i, r in enumerate(reports)]
    t = req.unnest(req.first_copies(spark.createDataFrame(rows, REQUEST_SCHEMA)))
    features = features_of(t)
    scored = sc.score_features(features, card, key="request_id")
    z = sc.predict_probability(features.withColumnRenamed("request_id", "application_id"), card)
    return ({r["request_id"]: r.asDict() for r in scored.collect()},
            {r["application_id"]: r["z"] for r in z.collect()},
            {r["request_id"]: r.asDict() for r in features.collect()})


def test_golden_report_features_score_and_points(spark, card):
    scored, z, features = score(spark, card, [GOLDEN_REPORT])
    for name, value in GOLDEN_FEATURES.items():
        assert features[1][name] == pytest.approx(value), name
    assert z[1] == pytest.approx(-2.64)
    assert scored[1]["probability"] == pytest.approx(0.066608, abs=1e-6)
    assert scored[1]["score"] == 563
    for name, value in GOLDEN_POINTS.items():
        assert scored[1][f"points_{name}"] == pytest.approx(value), name
    assert sum(scored[1][f"points_{n}"] for n in GOLDEN_POINTS) == pytest.approx(563, abs=0.545)


def test_empty_history_scores_with_missing_values(spark, card):
    empty = copy.deepcopy(GOLDEN_REPORT)
    empty["pcb_info"]["pcb_output"]["CI_Req_Output"]["CreditHistory"] = {}
    scored, z, _ = score(spark, card, [empty])
    row = scored[1]
    assert z[1] == pytest.approx(-3.0)
    assert row["probability"] == pytest.approx(0.047426, abs=1e-6)
    assert row["score"] == 574
    for name in GOLDEN_FEATURES:
        assert row[name] == -1.0
        assert row[f"points_{name}"] == pytest.approx(63.74)


def test_one_element_list_equals_single_object(spark, card):
    listed = copy.deepcopy(GOLDEN_REPORT)
    contract = listed["pcb_info"]["pcb_output"]["CI_Req_Output"]["CreditHistory"]["Contract"]
    contract["NonInstalments"]["GrantedContract"] = [contract["NonInstalments"]["GrantedContract"]]
    k2 = contract["Cards"]["GrantedContract"][1]
    k2["Profiles"] = [k2["Profiles"]]
    scored, _, _ = score(spark, card, [GOLDEN_REPORT, listed])
    a, b = dict(scored[1]), dict(scored[2])
    a.pop("request_id"), b.pop("request_id")
    assert a == b


def test_result_does_not_depend_on_the_batch(spark, card):
    alone, _, _ = score(spark, card, [GOLDEN_REPORT])
    others = [copy.deepcopy(GOLDEN_REPORT) for _ in range(3)]
    others[0]["contract_info"]["disbursed_time"] = "2024-01-01 00:00:00"
    batch, _, _ = score(spark, card, [GOLDEN_REPORT, *others, None])
    assert {k: v for k, v in alone[1].items()} == {k: v for k, v in batch[1].items()}


def test_bad_child_keeps_its_siblings(spark, card):
    broken = copy.deepcopy(GOLDEN_REPORT)
    cards = broken["pcb_info"]["pcb_output"]["CI_Req_Output"]["CreditHistory"]["Contract"]["Cards"]
    del cards["GrantedContract"][1]["Profiles"]
    _, _, features = score(spark, card, [broken])
    # K1's months survive; without K2's month, 2025-02 is K1's 500 of 1000.
    assert features[1]["cc_os_rate_max_l25m"] == pytest.approx(0.9)
    assert features[1]["cc_os_rate_avg_l25m"] == pytest.approx((500 / 1000 + 0.9) / 25)
    assert features[1]["od_utl_rate_max_l25m"] == 1.0


def test_unparseable_time_nulls_only_lookback_features(spark, card):
    late = copy.deepcopy(GOLDEN_REPORT)
    late["contract_info"]["disbursed_time"] = "15/03/2025"
    _, _, features = score(spark, card, [late])
    row = features[1]
    for name in ("cc_os_rate_avg_l25m", "in_ln_grp_max_l4m", "cashL_mth_pmt_sum_l4m",
                 "cc_os_rate_max_l25m", "od_utl_rate_max_l25m", "consumerL_mth_pmt_sum_l25m"):
        assert row[name] is None, name
    assert row["contracts_summary_terminates"] == 3.0
    assert row["card_summary_renounces"] == 0.0
    assert row["pct_rm_term_lv"] == pytest.approx(0.375)


def test_extra_terminated_counter_is_added(spark, card):
    extra = copy.deepcopy(GOLDEN_REPORT)
    history = extra["pcb_info"]["pcb_output"]["CI_Req_Output"]["CreditHistory"]
    history["Contract"]["Cards"]["Summary"]["NumberOfTerminatedEarly"] = "4"
    _, _, features = score(spark, card, [extra])
    assert features[1]["contracts_summary_terminates"] == 7.0


def test_offset_and_fraction_times_keep_wall_clock(spark):
    rows = [(i, T0, "web", payload({"contract_info": {"customer_id": 7, "disbursed_time": t}}))
            for i, t in enumerate(["2025-03-15T10:00:00+07:00", "2025-03-15 10:00:00.250",
                                   "15/03/2025", "", None, "2025-03-15"])]
    parsed = req.parse_requests(spark.createDataFrame(rows, REQUEST_SCHEMA))
    got = {r["request_id"]: (r["customer_id"], r["as_of"], r["day_key"])
           for r in req.application_times(parsed).join(
               req.applications(parsed).select("request_id", "customer_id"), "request_id")
           .collect()}
    assert got[0] == ("7", dt.datetime(2025, 3, 15, 10, 0), "20250315")
    assert got[1][1] == dt.datetime(2025, 3, 15, 10, 0, 0, 250000)
    assert all(got[i][1] is None for i in (2, 3, 4, 5))


def test_invalid_payloads_are_quarantined_with_reasons(spark):
    # Made-up broken payloads: cut-off JSON, a list of histories, no payload at all.
    listed = {"pcb_info": {"pcb_output": {"CI_Req_Output": {"CreditHistory": [{}, {}]}}}}
    rows = [(1, T0, "web", '{"contract_info": {"customer_id": "C1"'),
            (2, T0, "web", payload(listed)),
            (3, T0, "web", None),
            (4, T0, "web", payload({"contract_info": {"customer_id": "C4"}})),
            (5, T0, "web", "[]")]
    parsed = req.parse_requests(spark.createDataFrame(rows, REQUEST_SCHEMA))
    reasons = {r["request_id"]: r["reason"] for r in req.quarantine(parsed).collect()}
    assert reasons == {1: "bad_json", 2: "history_list", 3: "null_payload", 5: "bad_json"}
    kinds = {r["request_id"]: r["history"] for r in parsed.collect()}
    assert kinds[4] == "absent" and kinds[2] == "list" and kinds[1] is None


def test_infinite_feature_falls_in_the_last_bin(spark, card):
    assert math.isinf(float("inf"))
    frame = spark.createDataFrame([(1, float("inf"), 3.0, None)],
                                  "application_id bigint, pct_rm_term_lv double, "
                                  "contracts_summary_terminates double, in_ln_grp_max_l4m double")
    woe = frame.select("application_id", *[
        sc.woe_column(frame[name], card.features[name]).alias(name)
        for name in ("pct_rm_term_lv", "contracts_summary_terminates", "in_ln_grp_max_l4m")
    ]).collect()[0]
    assert woe["pct_rm_term_lv"] == -0.3
    assert woe["contracts_summary_terminates"] == 0.4  # equal to a split: the upper bin
    assert woe["in_ln_grp_max_l4m"] == 0.0  # missing
