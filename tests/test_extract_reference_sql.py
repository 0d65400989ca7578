"""Every bureau-extract job equals its reference SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from scorewright.operators.scorecard import ScorecardError
from scorewright.plans import extract_jobs as jobs
from scorewright.plans import extract_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "cast_contract_measures": (jobs.cast_contract_measures_job, sql.CAST_CONTRACT_MEASURES_SQL),
    "cast_profile_measures": (jobs.cast_profile_measures_job, sql.CAST_PROFILE_MEASURES_SQL),
    "profile_periods": (jobs.profile_periods_job, sql.PROFILE_PERIODS_SQL),
    "month_age": (jobs.month_age_job, sql.MONTH_AGE_SQL),
    "lookback_profiles": (jobs.lookback_profiles_job, sql.LOOKBACK_PROFILES_SQL),
    "join_card_limits": (jobs.join_card_limits_job, sql.JOIN_CARD_LIMITS_SQL),
    "join_overdraft_profiles": (jobs.join_overdraft_profiles_job,
                                sql.JOIN_OVERDRAFT_PROFILES_SQL),
    "join_instalment_payments": (jobs.join_instalment_payments_job,
                                 sql.JOIN_INSTALMENT_PAYMENTS_SQL),
    "card_monthly": (jobs.card_monthly_job, sql.CARD_MONTHLY_SQL),
    "card_utilization": (jobs.card_utilization_job, sql.CARD_UTILIZATION_SQL),
    "overdraft_monthly": (jobs.overdraft_monthly_job, sql.OVERDRAFT_MONTHLY_SQL),
    "overdraft_utilization": (jobs.overdraft_utilization_job, sql.OVERDRAFT_UTILIZATION_SQL),
    "instalment_monthly": (jobs.instalment_monthly_job, sql.INSTALMENT_MONTHLY_SQL),
    "status_monthly": (jobs.status_monthly_job, sql.STATUS_MONTHLY_SQL),
    "living_instalments": (jobs.living_instalments_job, sql.LIVING_INSTALMENTS_SQL),
    "living_instalment_totals": (jobs.living_instalment_totals_job,
                                 sql.LIVING_INSTALMENT_TOTALS_SQL),
    "instalment_payment": (jobs.instalment_payment_job, sql.INSTALMENT_PAYMENT_SQL),
    "monthly_panel": (jobs.monthly_panel_job, sql.MONTHLY_PANEL_SQL),
    "lookback_stats": (jobs.lookback_stats_job, sql.LOOKBACK_STATS_SQL),
    "contracts_summary_terminates": (jobs.contracts_summary_terminates_job,
                                     sql.CONTRACTS_SUMMARY_TERMINATES_SQL),
    "card_summary_renounces": (jobs.card_summary_renounces_job, sql.CARD_SUMMARY_RENOUNCES_SQL),
    "cc_os_rate_max_l25m": (jobs.cc_os_rate_max_l25m_job, sql.CC_OS_RATE_MAX_L25M_SQL),
    "cc_os_rate_avg_l25m": (jobs.cc_os_rate_avg_l25m_job, sql.CC_OS_RATE_AVG_L25M_SQL),
    "pct_rm_term_lv": (jobs.pct_rm_term_lv_job, sql.PCT_RM_TERM_LV_SQL),
    "od_utl_rate_max_l25m": (jobs.od_utl_rate_max_l25m_job, sql.OD_UTL_RATE_MAX_L25M_SQL),
    "consumerl_mth_pmt_sum_l25m": (jobs.consumerl_mth_pmt_sum_l25m_job,
                                   sql.CONSUMERL_MTH_PMT_SUM_L25M_SQL),
    "cashl_mth_pmt_sum_l4m": (jobs.cashl_mth_pmt_sum_l4m_job, sql.CASHL_MTH_PMT_SUM_L4M_SQL),
    "in_ln_grp_max_l4m": (jobs.in_ln_grp_max_l4m_job, sql.IN_LN_GRP_MAX_L4M_SQL),
    "build_feature_table": (jobs.build_feature_table_job, sql.BUILD_FEATURE_TABLE_SQL),
    "normalize_contract_dates": (jobs.normalize_contract_dates_job,
                                 sql.NORMALIZE_CONTRACT_DATES_SQL),
    "mask_stale_contracts": (jobs.mask_stale_contracts_job, sql.MASK_STALE_CONTRACTS_SQL),
    "mask_stale_balances": (jobs.mask_stale_balances_job, sql.MASK_STALE_BALANCES_SQL),
    "application_key": (jobs.application_key_job, sql.APPLICATION_KEY_SQL),
    "contract_key": (jobs.contract_key_job, sql.CONTRACT_KEY_SQL),
    "measure_quality_report": (jobs.measure_quality_report_job, sql.MEASURE_QUALITY_REPORT_SQL),
}

SCORING = {
    "load_scorecard": (jobs.load_scorecard_job, sql.LOAD_SCORECARD_SQL),
    "woe_transform": (jobs.woe_transform_job, sql.WOE_TRANSFORM_SQL),
    "predict_probability": (jobs.predict_probability_job, sql.PREDICT_PROBABILITY_SQL),
    "scale_score": (jobs.scale_score_job, sql.SCALE_SCORE_SQL),
    "feature_points": (jobs.feature_points_job, sql.FEATURE_POINTS_SQL),
    "score_reasons": (jobs.score_reasons_job, sql.SCORE_REASONS_SQL),
    "score_extract_batch": (jobs.score_extract_batch_job, sql.SCORE_EXTRACT_BATCH_SQL),
    "score_response": (jobs.score_response_job, sql.SCORE_RESPONSE_SQL),
}


def _compare(spark, folder, job, statement):
    actual = [tuple(r) for r in job(spark, folder).collect()]
    expected = duck(folder).execute(statement).fetchall()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, dataset, name):
    job, statement = CASES[name]
    _compare(spark, data_dir(dataset), job, statement)


@pytest.mark.parametrize("name", sorted(SCORING))
def test_scoring_matches_reference_sql(spark, name):
    job, statement = SCORING[name]
    _compare(spark, data_dir("sf0.001"), job, statement)


@pytest.mark.parametrize("name", sorted(SCORING))
def test_scoring_rejects_overlapping_bins(spark, name):
    # The odd tables carry a scorecard with two overlapping bins.
    job, _ = SCORING[name]
    with pytest.raises(ScorecardError):
        job(spark, data_dir("odd"))


def test_stale_masked_scoring_equals_scoring_of_masked_contracts(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    # A contract whose last update (DDMMYYYY, lost zero restored) is unreadable or more
    # than six bureau months before the as-of date loses its credit limit, nothing else.
    fixed = ("CASE WHEN length(g.last_update) < 7 THEN NULL WHEN length(g.last_update) = 7 "
             "THEN '0' || g.last_update ELSE g.last_update END")
    updated = (f"CASE WHEN regexp_full_match({fixed}, '[0-9]{{8}}') "
               f"THEN CAST(try_strptime({fixed}, '%d%m%Y') AS DATE) END")
    months = f"ceil((CAST(a.as_of AS DATE) - {updated}) / 30.5)"
    stale = f"coalesce({months} > 6, true)"
    con.execute("ALTER VIEW granted_contracts RENAME TO granted_contracts_raw")
    con.execute(f"""CREATE VIEW granted_contracts AS
        SELECT g.* REPLACE (CASE WHEN {stale} THEN NULL ELSE g.credit_limit END AS credit_limit)
        FROM granted_contracts_raw g LEFT JOIN loan_applications a USING (application_id)""")
    expected = con.execute(sql.SCORE_EXTRACT_BATCH_SQL).fetchall()
    counts = dict(con.execute(f"""SELECT g.application_id, count(*) FILTER (WHERE {stale})
        FROM granted_contracts_raw g LEFT JOIN loan_applications a USING (application_id)
        GROUP BY ALL""").fetchall())
    actual = jobs.score_extract_stale_masked_job(spark, folder).collect()
    assert_same_rows([tuple(r)[:-1] for r in actual], expected)
    assert all(r["stale_contracts"] == counts.get(r["application_id"], 0) for r in actual)
