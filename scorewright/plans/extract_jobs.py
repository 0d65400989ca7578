"""Jobs over the flat bureau extract: tables, monthly panels, features, scores."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import contracts as contract_ops
from scorewright.operators import joins, monthly, profiles, scorecard
from scorewright.operators.applications import application_key
from scorewright.operators.features import (
    feature_frame,
    lookback_features,
    pct_remaining_terms,
)
from scorewright.operators.lookback import lookback_stats as lookback_stats_op
from scorewright.operators.measures import (
    CONTRACT_MEASURES,
    PROFILE_MEASURES,
    SUMMARY_MEASURES,
    cast_contract_measures,
    cast_profile_measures,
    measure_quality_report,
    typed_contracts,
)
from scorewright.operators.summaries import renounced_cards, terminated_contracts
from scorewright.plans.inputs import KEY, BureauInputs, bureau_inputs
from scorewright.session import job_folder
from scorewright.sources import tables
from scorewright.sources.sinks import write_and_read, write_json_lines

# ---------------------------------------------------------------- typed tables


def cast_contract_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return cast_contract_measures(tables.contracts(spark, folder))


def cast_profile_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return cast_profile_measures(tables.profiles(spark, folder))


def contract_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return contract_ops.contract_key(tables.contracts(spark, folder),
                                     tables.applications(spark, folder))


def application_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return application_key(tables.applications(spark, folder))


def living_instalments_job(spark: SparkSession, folder: str) -> DataFrame:
    return contract_ops.living_instalments(typed_contracts(tables.contracts(spark, folder)))


def living_instalment_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    typed = typed_contracts(tables.contracts(spark, folder))
    return contract_ops.living_instalment_totals(typed)


def instalment_payment_job(spark: SparkSession, folder: str) -> DataFrame:
    return contract_ops.instalment_payment(typed_contracts(tables.contracts(spark, folder)))


def normalize_contract_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return contract_ops.normalize_contract_dates(tables.contracts(spark, folder))


def mask_stale_contracts_job(spark: SparkSession, folder: str) -> DataFrame:
    masked = contract_ops.mask_stale_contracts(typed_contracts(tables.contracts(spark, folder)),
                                               tables.applications(spark, folder))
    return masked.select("application_id", "family", "contract_code", "update_date",
                         "months_since_update", "stale", "credit_limit")


def mask_stale_balances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly balances and limits, blank where the bureau stopped updating the contract."""
    masked = contract_ops.mask_stale_contracts(typed_contracts(tables.contracts(spark, folder)),
                                               tables.applications(spark, folder))
    return joins.mask_stale_balances(cast_profile_measures(tables.profiles(spark, folder)), masked)


def measure_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of missing, token, unreadable and readable values; written as a table."""
    report = measure_quality_report({
        tables.SUMMARIES: (tables.summaries(spark, folder), SUMMARY_MEASURES),
        tables.CONTRACTS: (tables.contracts(spark, folder), CONTRACT_MEASURES),
        tables.PROFILES: (tables.profiles(spark, folder), PROFILE_MEASURES),
    })
    return write_and_read(spark, report.coalesce(1), job_folder(
        spark, "measure_quality_report", source=folder))

# ------------------------------------------------------------ monthly history


def profile_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_periods(tables.profiles(spark, folder))


def month_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_month_age(tables.profiles(spark, folder),
                                      tables.applications(spark, folder))


def lookback_profiles_job(spark: SparkSession, folder: str, months: int = 25) -> DataFrame:
    return profiles.lookback_profiles(tables.profiles(spark, folder),
                                      tables.applications(spark, folder), months)


def _typed_pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (cast_profile_measures(tables.profiles(spark, folder)),
            typed_contracts(tables.contracts(spark, folder)))


def join_card_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_card_limits(*_typed_pair(spark, folder))


def join_overdraft_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_overdraft_profiles(*_typed_pair(spark, folder))


def join_instalment_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_instalment_payments(*_typed_pair(spark, folder))


def _inputs_of(spark: SparkSession, folder: str, family: str | None) -> BureauInputs:
    """The bureau tables, their contracts and months cut to one family if it is given."""
    inputs = bureau_inputs(spark, folder)
    if family is None:
        return inputs
    own = F.col("family") == family
    return dataclasses.replace(inputs, contracts=inputs.contracts.where(own),
                               profiles=inputs.profiles.where(own))


def _monthly(spark: SparkSession, folder: str, with_age: bool = False,
             family: str | None = None) -> DataFrame:
    inputs = _inputs_of(spark, folder, family)
    apps = inputs.applications if with_age else None
    return monthly.monthly_measures(inputs.profiles, inputs.contracts, apps)


def card_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.card_monthly(_monthly(spark, folder, family=monthly.CARD))


def card_utilization_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.card_utilization(_monthly(spark, folder, family=monthly.CARD))


def overdraft_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.overdraft_monthly(_monthly(spark, folder, family=monthly.NON_INSTALMENT))


def overdraft_utilization_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.overdraft_utilization(_monthly(spark, folder, family=monthly.NON_INSTALMENT))


def instalment_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.instalment_monthly(_monthly(spark, folder, family=monthly.INSTALMENT))


def status_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.status_monthly(_monthly(spark, folder))


def monthly_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder, with_age=True).select(*monthly.PANEL_COLUMNS)


def lookback_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Card utilisation over the 3, 6 and 9 month windows, six statistics each."""
    rows = _monthly(spark, folder, with_age=True, family=monthly.CARD)
    return lookback_stats_op(rows, "cc_os_rate", present=F.col("card_rows") > 0)

# -------------------------------------------------------------------- features


def _with_applications(inputs: BureauInputs, part: DataFrame, column: str) -> DataFrame:
    return (inputs.applications.select(KEY).join(part, KEY, "left").select(KEY, column))


def _lookback_feature(spark: SparkSession, folder: str, column: str, family: str,
                      max_age: int = 25) -> DataFrame:
    inputs = _inputs_of(spark, folder, family)
    rows = monthly.monthly_measures(inputs.profiles, inputs.contracts, inputs.applications,
                                    max_age=max_age)
    return _with_applications(inputs, lookback_features(rows), column)


def contracts_summary_terminates_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = bureau_inputs(spark, folder)
    return _with_applications(inputs, terminated_contracts(inputs.summary_items), "contracts_summary_terminates")


def card_summary_renounces_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = bureau_inputs(spark, folder)
    return _with_applications(inputs, renounced_cards(inputs.summary_items), "card_summary_renounces")


def pct_rm_term_lv_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = bureau_inputs(spark, folder)
    totals = contract_ops.living_instalment_totals(inputs.contracts)
    return _with_applications(inputs, pct_remaining_terms(totals), "pct_rm_term_lv")


def cc_os_rate_max_l25m_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lookback_feature(spark, folder, "cc_os_rate_max_l25m", monthly.CARD)


def cc_os_rate_avg_l25m_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lookback_feature(spark, folder, "cc_os_rate_avg_l25m", monthly.CARD)


def od_utl_rate_max_l25m_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lookback_feature(spark, folder, "od_utl_rate_max_l25m", monthly.NON_INSTALMENT)


def consumerl_mth_pmt_sum_l25m_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lookback_feature(spark, folder, "consumerL_mth_pmt_sum_l25m", monthly.INSTALMENT)


def cashl_mth_pmt_sum_l4m_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lookback_feature(spark, folder, "cashL_mth_pmt_sum_l4m", monthly.INSTALMENT, 4)


def in_ln_grp_max_l4m_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lookback_feature(spark, folder, "in_ln_grp_max_l4m", monthly.INSTALMENT, 4)


def features_of(inputs: BureauInputs) -> DataFrame:
    """application_id, customer_id, as_of and the nine features of every application."""
    return feature_frame(inputs.applications, inputs.summary_items, inputs.contracts,
                         inputs.profiles, keep=("customer_id", "as_of"))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature frame, not written."""
    return features_of(bureau_inputs(spark, folder))


def build_feature_table_job(spark: SparkSession, folder: str,
                            output: str | None = None) -> DataFrame:
    """Writes the feature table (replacing any earlier run) and returns it."""
    path = job_folder(spark, "feature_table", output, folder)
    return write_and_read(spark, feature_table(spark, folder), path, sort_key=KEY)

# --------------------------------------------------------------------- scoring


def load_scorecard(spark: SparkSession, folder: str) -> scorecard.Scorecard:
    """Reads and validates the scorecard; raises ``ScorecardError`` if it is unusable."""
    return scorecard.read_scorecard(tables.scorecard_bins(spark, folder),
                                    tables.scorecard_coefficients(spark, folder))


def load_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return scorecard.scorecard_bins_table(tables.scorecard_bins(spark, folder),
                                          tables.scorecard_coefficients(spark, folder))


def woe_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    card = load_scorecard(spark, folder)
    return scorecard.woe_transform(feature_table(spark, folder), card)


def predict_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    card = load_scorecard(spark, folder)
    return scorecard.predict_probability(feature_table(spark, folder), card)


def scale_score_job(spark: SparkSession, folder: str) -> DataFrame:
    card = load_scorecard(spark, folder)
    return scorecard.scale_score(feature_table(spark, folder), card)


def feature_points_job(spark: SparkSession, folder: str) -> DataFrame:
    card = load_scorecard(spark, folder)
    return scorecard.feature_points(feature_table(spark, folder), card)


def score_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    """Why each application did not score higher: the features that lost it points."""
    card = load_scorecard(spark, folder)
    return scorecard.score_reasons(feature_table(spark, folder), card)


def score_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Response rows of every application of the extract, not written."""
    card = load_scorecard(spark, folder)
    return scorecard.score_features(feature_table(spark, folder), card)


def score_extract_batch_job(spark: SparkSession, folder: str,
                            output: str | None = None) -> DataFrame:
    """Validates the scorecard, scores every application, replaces the response table."""
    path = job_folder(spark, "extract_responses", output, folder)
    return write_and_read(spark, score_applications(spark, folder), path, sort_key=KEY)


def score_response_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes one JSON object per application to the response folder and returns the rows."""
    responses = score_applications(spark, folder)
    path = job_folder(spark, "responses_json", output, folder)
    write_json_lines(responses, path)
    return spark.read.schema(responses.schema).json(path)


def score_extract_stale_masked_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores applications with stale card limits blanked before the features.

    A contract whose last bureau update is more than six bureau months older
    than the application's as-of time (or unreadable) keeps its rows, but its
    credit limit is treated as unknown.  Output columns are those of
    ``score_extract_batch`` plus ``stale_contracts``, the number of contract
    rows masked per application.
    """
    card = load_scorecard(spark, folder)
    inputs = bureau_inputs(spark, folder)
    masked = contract_ops.mask_stale_contracts(inputs.contracts, inputs.applications)
    stale_counts = masked.groupBy(KEY).agg(F.count_if(F.col("stale")).alias("stale_contracts"))
    masked_inputs = BureauInputs(inputs.applications, inputs.summary_items,
                                 masked.drop("as_of", "update_date", "months_since_update",
                                             "stale"),
                                 inputs.profiles)
    scored = scorecard.score_features(features_of(masked_inputs), card)
    return (scored.join(stale_counts, KEY, "left")
            .withColumn("stale_contracts", F.coalesce(F.col("stale_contracts"), F.lit(0)))
            .select(*scored.columns, "stale_contracts"))

