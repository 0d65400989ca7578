"""Jobs that test the scorecard against outcomes and fit a new one to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.features_spec import FEATURES
from scorewright.operators import binning, scorecard
from scorewright.operators.backtest import backtest
from scorewright.operators.customers import in_stretches
from scorewright.operators.fitting import fit_coefficients
from scorewright.operators.outcomes import application_outcomes
from scorewright.plans.extract_jobs import feature_table, load_scorecard
from scorewright.plans.inputs import KEY
from scorewright.session import job_folder
from scorewright.sources import tables
from scorewright.sources.sinks import write_and_read


def observed_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the applications whose outcome is known, with ``bad``."""
    outcomes = application_outcomes(tables.applications(spark, folder), tables.profiles(spark, folder))
    return feature_table(spark, folder).join(outcomes.where("bad IS NOT NULL").select(KEY, "bad"), KEY)


def scorecard_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of application, how well the scores told good from bad."""
    card = load_scorecard(spark, folder)
    woe = observed_applications(spark, folder).select(
        F.trunc(F.to_date("as_of"), "month").alias("month"), "bad", *[c.alias(n) for n, c in scorecard.woe_columns(card).items()])
    z = scorecard.log_odds(card)
    return backtest(woe.select("month", "bad", scorecard.score(z, card).alias("score"), scorecard.probability(z).alias("probability")))


def _new_bins(spark: SparkSession, folder: str, observed: DataFrame, output: str | None) -> DataFrame:
    counts = in_stretches(binning.value_counts(observed, FEATURES), "feature", "value")
    stretches = write_and_read(spark, counts, job_folder(spark, "feature_values", output, folder))
    return write_and_read(spark, binning.fit_bins(stretches, FEATURES).coalesce(1), job_folder(spark, "new_scorecard_bins", output, folder))


def fit_feature_bins_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """New bins for every feature, written as a table that can stand in for ``scorecard_bins``."""
    return _new_bins(spark, folder, observed_applications(spark, folder), output)


def fit_scorecard_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Coefficients fitted on new bins, beside the present ones.

    The table written has the form of ``scorecard_coefficients``. Together with the new bins it
    is validated like any scorecard.
    """
    observed = write_and_read(spark, observed_applications(spark, folder), job_folder(spark, "observed_applications", output, folder))
    bins = _new_bins(spark, folder, observed, output)
    names = (*FEATURES, scorecard.INTERCEPT)
    unfitted = spark.createDataFrame([(name, 0.0) for name in names], "feature string, beta double")
    rounded = observed.withColumns({name: F.round(name, binning.DIGITS) for name in FEATURES})
    fitted = fit_coefficients(rounded, scorecard.read_scorecard(bins, unfitted))
    betas = spark.createDataFrame([(name, fitted[name]) for name in names], unfitted.schema).coalesce(1)
    new = write_and_read(spark, betas, job_folder(spark, "new_scorecard_coefficients", output, folder))
    if fitted[scorecard.INTERCEPT] is not None:
        scorecard.read_scorecard(bins, new)
    present = tables.scorecard_coefficients(spark, folder).select("feature", F.col("beta").alias("present_beta"))
    return new.join(present, "feature", "left")
