"""The bureau extract and scorecard as Parquet tables in one folder.

Each table is read lazily; Catalyst prunes the columns and pushes filters into
the Parquet scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

APPLICATIONS = "loan_applications"
SUMMARIES = "report_summaries"
CONTRACTS = "granted_contracts"
PROFILES = "contract_profiles"
SCORECARD_BINS = "scorecard_bins"
SCORECARD_COEFFICIENTS = "scorecard_coefficients"
REQUESTS = "credit_requests"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, APPLICATIONS)


def summaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SUMMARIES)


def contracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CONTRACTS)


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PROFILES)


def scorecard_bins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCORECARD_BINS)


def scorecard_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCORECARD_COEFFICIENTS)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REQUESTS)
