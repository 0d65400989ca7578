"""Edge cases of the bureau semantics on small tables built here (all values made up)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from scorewright.functions import month_age, parse_day_month_year, profile_period, read_number
from scorewright.functions.dates import parse_local_datetime
from scorewright.functions.numbers import round_half_even
from scorewright.operators import requests as req
from scorewright.operators import scorecard as sc
from scorewright.operators.applications import application_key
from scorewright.operators.features import feature_frame
from scorewright.operators.measures import cast_profile_measures, typed_contracts
from scorewright.operators.summaries import typed_summary_items
from scorewright.sources import tables
from tests.conftest import data_dir
from tests.golden import BINS_SCHEMA, COEFFICIENTS_SCHEMA, scorecard_rows

AS_OF = dt.datetime(2025, 3, 15, 10, 0)
CONTRACT_COLUMNS = ("application_id", "family", "contract_code", "phase", "financing_type",
                    "credit_limit", "total_amount", "total_terms", "remaining_terms",
                    "remaining_amount", "last_update")
PROFILE_COLUMNS = ("application_id", "customer_id", "family", "contract_code", "reference_year",
                   "reference_month", "status", "residual_amount", "utilization", "granted",
                   "default_flag", "guaranteed_amount")


def _text_table(spark, columns, rows):
    schema = ", ".join(f"{c} {'bigint' if c == 'application_id' else 'string'}" for c in columns)
    full = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(full, schema)


def features(spark, contracts=(), profiles=(), summaries=(), as_of=AS_OF):
    apps = spark.createDataFrame([(1, "C1", as_of)],
                                 "application_id bigint, customer_id string, as_of timestamp_ntz")
    c = typed_contracts(_text_table(spark, CONTRACT_COLUMNS,
                                    [{"application_id": 1, **r} for r in contracts]))
    p = cast_profile_measures(_text_table(spark, PROFILE_COLUMNS,
                                          [{"application_id": 1, **r} for r in profiles]))
    s = typed_summary_items(spark.createDataFrame(
        [(1, *r) for r in summaries],
        "application_id bigint, family string, item string, value string"))
    return feature_frame(apps, s, c, p).collect()[0].asDict()


def test_month_ages_at_the_window_edges(spark):
    gaps = [-31, -30, 0, 1, 122, 123, 762, 763]
    base = dt.date(2025, 3, 15)
    rows = [(base - dt.timedelta(days=g),) for g in gaps]
    df = spark.createDataFrame(rows, "period date").withColumn("as_of", F.lit(AS_OF))
    ages = [r[0] for r in df.select(month_age("period", "as_of")).collect()]
    assert ages == [-1, 0, 0, 1, 4, 5, 25, 26]


def test_day_month_year_repair(spark):
    df = spark.createDataFrame([("1032024",), ("01032024",), ("32024",), ("31022024",),
                                ("00000000",), ("2024-03-01",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_day_month_year("t")).collect()]
    march = dt.date(2024, 3, 1)
    assert got == [march, march, None, None, None, None, None]


def test_periods_from_month_text(spark):
    df = spark.createDataFrame([("2024", "3"), ("2024", "03"), ("2024", "13"), ("2024", ""),
                                ("24", "03"), (None, "03"), ("2024", "0")], "y string, m string")
    got = [r[0] for r in df.select(profile_period("y", "m")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None, None]


def test_reading_text_measures(spark):
    df = spark.createDataFrame([("12",), (" 12 ",), ("",), ("null",), ("abc",), ("nan",),
                                ("1.0",), ("1e999",), ("Infinity",), ("-2.5",)], "t string")
    got = [r[0] for r in df.select(read_number("t")).collect()]
    assert got == [12.0, 12.0, None, None, None, None, 1.0, None, None, -2.5]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(600.5,), (601.5,), (1.015,)], "x double")
    got = df.select(round_half_even(F.col("x")).alias("r"),
                    round_half_even(F.col("x"), 2).alias("r2")).collect()
    assert [r["r"] for r in got[:2]] == [600.0, 602.0]
    assert got[2]["r2"] == 1.01


def _at_age(age: int) -> tuple[str, str]:
    """A reporting month whose age at ``AS_OF`` is ``age``: ceil(days / 30.5)."""
    d = dt.date(2025, 4, 1)
    while math.ceil((AS_OF.date() - d).days / 30.5) != age:
        d = (d - dt.timedelta(days=1)).replace(day=1)
        assert d.year > 2020, f"no month has age {age}"
    return str(d.year), f"{d.month:02d}"


def test_shared_code_pairs_every_contract(spark):
    y, m = _at_age(2)
    cash = {"family": "instalment", "contract_code": "I1", "financing_type": "22",
            "phase": "TM"}
    row = features(spark,
                   contracts=[{**cash, "total_amount": "1200", "total_terms": "12"},
                              {**cash, "total_amount": "600", "total_terms": "12"}],
                   profiles=[{"family": "instalment", "contract_code": "I1",
                              "reference_year": y, "reference_month": m}] * 2)
    assert row["cashL_mth_pmt_sum_l4m"] == 300.0
    assert row["consumerL_mth_pmt_sum_l25m"] == 0.0


def test_null_code_counts_only_for_status(spark):
    y, m = _at_age(2)
    row = features(spark,
                   contracts=[{"family": "instalment", "financing_type": "22",
                               "total_amount": "1200", "total_terms": "12"}],
                   profiles=[{"family": "instalment", "reference_year": y,
                              "reference_month": m, "status": "3"}])
    assert row["cashL_mth_pmt_sum_l4m"] is None
    assert row["consumerL_mth_pmt_sum_l25m"] is None
    assert row["in_ln_grp_max_l4m"] == 3.0


def test_missing_type_months_sum_to_zero_or_null(spark):
    consumer = {"family": "instalment", "contract_code": "I1", "financing_type": "23",
                "total_amount": "1200", "total_terms": "12"}
    cash = {"family": "instalment", "contract_code": "I2", "financing_type": "22",
            "total_amount": "1200", "total_terms": "12"}
    y2, m2 = _at_age(2)
    y10, m10 = _at_age(10)
    only_consumer = features(spark, [consumer], [{"family": "instalment", "contract_code": "I1",
                                                  "reference_year": y2, "reference_month": m2}])
    assert only_consumer["cashL_mth_pmt_sum_l4m"] == 0.0
    old_cash = features(spark, [cash], [{"family": "instalment", "contract_code": "I2",
                                         "reference_year": y10, "reference_month": m10}])
    assert old_cash["cashL_mth_pmt_sum_l4m"] is None
    assert old_cash["consumerL_mth_pmt_sum_l25m"] == 0.0


def test_card_month_without_limit(spark):
    y, m = _at_age(2)
    row = features(spark, [{"family": "card", "contract_code": "K1", "credit_limit": "null"}],
                   [{"family": "card", "contract_code": "K1", "reference_year": y,
                     "reference_month": m, "residual_amount": "500"}])
    assert row["cc_os_rate_max_l25m"] is None
    assert row["cc_os_rate_avg_l25m"] == 0.0


def test_remaining_terms_over_zero_terms(spark):
    living = {"family": "instalment", "phase": "LV", "contract_code": "I1"}
    inf = features(spark, [{**living, "remaining_terms": "3", "total_terms": "0"}])
    assert inf["pct_rm_term_lv"] == float("inf")
    zero = features(spark, [{**living, "remaining_terms": "0", "total_terms": "0"}])
    assert zero["pct_rm_term_lv"] is None


def test_overdraft_maximum_and_infinity(spark):
    od = {"family": "non_instalment", "contract_code": "N1", "financing_type": "41"}
    y1, m1 = _at_age(1)
    y2, m2 = _at_age(2)

    def months(granted_used):
        return [{"family": "non_instalment", "contract_code": "N1", "reference_year": y,
                 "reference_month": m, "granted": g, "utilization": u}
                for (y, m), (g, u) in zip([(y1, m1), (y2, m2)], granted_used)]

    finite = features(spark, [od], months([("100", "150"), ("100", "20")]))
    assert finite["od_utl_rate_max_l25m"] == 1.5
    infinite = features(spark, [od], months([("100", "150"), ("0", "20")]))
    assert infinite["od_utl_rate_max_l25m"] == 1.0


def test_summary_counters(spark):
    row = features(spark, summaries=[
        ("card", "NumberOfTerminated", "1"), ("card", "NumberOfTerminated", "1"),
        ("card", "NumberOfRenounced", "2.0"), ("instalment", "NumberOfTerminatedEarly", "4"),
        ("instalment", "numberofterminated", "9"), ("non_instalment", "NumberOfRequested", "5"),
        ("non_instalment", "NumberOfTerminated", "")])
    assert row["contracts_summary_terminates"] == 5.0
    assert row["card_summary_renounces"] == 2.0
    assert features(spark)["contracts_summary_terminates"] is None


def test_application_key_collisions(spark):
    t = dt.datetime(2024, 5, 1, 8, 30, 0)
    apps = spark.createDataFrame(
        [(1, "C1", t), (2, "C1", t.replace(microsecond=5)), (3, "C1", t.replace(second=1)),
         (4, "C2", None), (5, "C2", None)],
        "application_id bigint, customer_id string, as_of timestamp_ntz")
    got = {r["application_id"]: (r["derived_key"], r["shared"])
           for r in application_key(apps).collect()}
    assert got[1] == ("C1_20240501083000", True)
    assert got[2] == ("C1_20240501083000", True)
    assert got[3] == ("C1_20240501083001", False)
    assert got[4] == (None, False) and got[5] == (None, False)


def test_scorecard_validation(spark):
    bins, coefficients = scorecard_rows()
    b = spark.createDataFrame(bins, BINS_SCHEMA)
    c = spark.createDataFrame(list(reversed(coefficients)), COEFFICIENTS_SCHEMA)
    card = sc.read_scorecard(b, c)
    assert card.intercept == -3.0
    with pytest.raises(sc.ScorecardError):
        sc.read_scorecard(b, c.where(F.col("feature") != "pct_rm_term_lv"))
    with pytest.raises(sc.ScorecardError):
        sc.read_scorecard(b, c.where(F.col("feature") != "const"))
    with pytest.raises(sc.ScorecardError):  # a gap between two bins
        sc.read_scorecard(b.where(~((F.col("feature") == "pct_rm_term_lv")
                                    & (F.col("lower") == 0.3))), c)
    with pytest.raises(sc.ScorecardError):  # no missing-value row
        sc.read_scorecard(b.where(~((F.col("feature") == "pct_rm_term_lv")
                                    & F.col("is_missing"))), c)
    extra = spark.createDataFrame([("other", None, None, 1.0, True)], BINS_SCHEMA)
    assert sc.read_scorecard(b.unionByName(extra), c) == card


def test_line_breaks_at_the_end_are_not_dates(spark):
    rows = [("2024", "3\n", "2024-03-01 10:00:00\n"), ("2024\n", "3", "2024-03-01 10:00:00 x")]
    df = spark.createDataFrame(rows, "year string, month string, time string")
    found = df.select(profile_period("year", "month"), parse_local_datetime("time")).collect()
    assert {tuple(r) for r in found} == {(None, None)}


def test_text_after_the_json_object_is_invalid(spark):
    good = '{"contract_info": {"customer_id": "1"}}'
    rows = [(i, p) for i, p in enumerate([good, f" {good} \n", f"{good} xyz", f"{good},{good}", "[1]", None])]
    df = spark.createDataFrame(rows, "request_id long, payload string")
    assert [r.valid for r in req.parse_requests(df).orderBy("request_id").collect()] == [True, True] + [False] * 4


def test_unrelated_scorecard_rows_are_ignored(spark):
    folder = data_dir("sf0.001")
    bins, coefficients = tables.scorecard_bins(spark, folder), tables.scorecard_coefficients(spark, folder)
    more = spark.range(10_001).selectExpr("concat('other', id) AS feature", "1.0D AS beta")
    assert sc.read_scorecard(bins, coefficients.union(more)) == sc.read_scorecard(bins, coefficients)


def test_application_keys_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        apps = spark.sql("SELECT 1L application_id, '7' customer_id, TIMESTAMP_NTZ'2024-03-31 02:30:00' as_of")
        assert application_key(apps).first().derived_key == "7_20240331023000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
