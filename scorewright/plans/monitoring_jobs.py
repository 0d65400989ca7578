"""Jobs that watch the scorecard and the bureau extract over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.features_spec import FEATURES
from scorewright.functions.dates import month_age
from scorewright.operators import customers, monthly
from scorewright.operators.applications import by_application
from scorewright.operators.audit import extract_audit
from scorewright.operators.lookback import lookback_stats
from scorewright.operators.measures import cast_profile_measures
from scorewright.operators.outcomes import application_outcomes, loan_group_migration
from scorewright.operators.profiles import with_period
from scorewright.operators.stability import stability
from scorewright.plans.extract_jobs import feature_table, load_scorecard
from scorewright.plans.inputs import KEY, bureau_inputs
from scorewright.session import job_folder
from scorewright.sources import tables
from scorewright.sources.sinks import write_and_read


def customer_score_changes_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """How each returning customer's score moved since the application before, and why."""
    card = load_scorecard(spark, folder)
    scored = customers.scored_applications(feature_table(spark, folder), card)
    path = job_folder(spark, "scores_by_customer", output, folder)
    stretches = write_and_read(spark, customers.in_stretches(scored, "customer_id", "as_of", KEY), path)
    return customers.score_changes(stretches, FEATURES)


def scorecard_stability_job(spark: SparkSession, folder: str, base_year: int = 2023) -> DataFrame:
    """Per month and feature, how far applications moved over the scoring bins since the base year."""
    card = load_scorecard(spark, folder)
    return stability(feature_table(spark, folder), card, base_year)


def bureau_extract_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per application, its repeated, unmatched, undated, future and misassigned bureau records."""
    return extract_audit(tables.applications(spark, folder), tables.contracts(spark, folder), tables.profiles(spark, folder))


def contract_lookback_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Balance and loan group of every contract over the 3, 6 and 9 month windows."""
    profiles = tables.profiles(spark, folder)
    rows = profiles.count()
    months = by_application(with_period(cast_profile_measures(profiles))
                            .select(KEY, "family", "contract_code", "period", "residual_amount", "status").where("period IS NOT NULL"), rows)
    as_of = by_application(tables.applications(spark, folder).select(KEY, "as_of"), rows)
    aged = months.join(as_of, KEY).withColumn("age", month_age("period", "as_of"))
    return lookback_stats(aged, ("residual_amount", "status"), key=(KEY, "family", "contract_code"))


def _family_stats(spark: SparkSession, folder: str, family: str, value: str, present: str) -> DataFrame:
    inputs = bureau_inputs(spark, folder)
    own = f"family = '{family}'"
    rows = monthly.monthly_measures(inputs.profiles.where(own), inputs.contracts.where(own), inputs.applications)
    return lookback_stats(rows.where(f"{present} > 0"), value)


def overdraft_lookback_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overdraft use over the 3, 6 and 9 month windows, six statistics each."""
    return _family_stats(spark, folder, monthly.NON_INSTALMENT, "od_utl_rate", "overdraft_rows")


def instalment_lookback_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly instalment payments over the 3, 6 and 9 month windows, six statistics each."""
    return _family_stats(spark, folder, monthly.INSTALMENT, "ins_mthly_pmt", "instalment_rows")


def application_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The worst loan group of each applicant in the twelve months after the application."""
    return application_outcomes(tables.applications(spark, folder), tables.profiles(spark, folder))


def loan_group_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of contracts between loan groups from one month to the next."""
    return loan_group_migration(tables.profiles(spark, folder))
