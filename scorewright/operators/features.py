"""The nine scorecard features of every application, in one plan.

Inputs are typed tables keyed by ``application_id``:

* ``applications``: ``application_id``, ``as_of`` (plus any columns to keep);
* ``summary_items``: ``application_id, family, item, value`` (double);
* ``contracts``: typed contract rows (see ``measures.typed_contracts``);
* ``profiles``: typed monthly rows (see ``measures.cast_profile_measures``).

Plan shape: months are aged against their application's as-of time and cut to
ages 0..25 first; they are joined to one row per contract key, aggregated per
month, then per application with conditional look-back aggregates.  When the
inputs are hash-partitioned by ``application_id`` (see ``plans``), none of
these joins and aggregates shuffles again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.features_spec import FEATURES
from scorewright.functions.numbers import ieee_divide
from scorewright.operators.lookback import lookback_columns, window_months
from scorewright.operators.monthly import (
    contract_keys,
    living_totals_from_keys,
    monthly_measures,
)
from scorewright.operators.summaries import summary_features

# Look-back windows, as requested months (a window of n keeps ages 0..n+1).
LONG_WINDOW = 24
SHORT_WINDOW = 3


def lookback_features(monthly: DataFrame) -> DataFrame:
    """The six look-back features from aged monthly aggregates (ages 0..25)."""
    card = F.col("card_rows") > 0
    overdraft = F.col("overdraft_rows") > 0
    instalment = F.col("instalment_rows") > 0
    aggs = (
        lookback_columns("cc_os_rate", (LONG_WINDOW,), ("avg", "max"), present=card)
        + lookback_columns("od_utl_rate", (LONG_WINDOW,), ("max",), present=overdraft)
        + lookback_columns("consumerL_mth_pmt", (LONG_WINDOW,), ("sum",), present=instalment)
        + lookback_columns("cashL_mth_pmt", (SHORT_WINDOW,), ("sum",), present=instalment)
        + lookback_columns("in_ln_grp", (SHORT_WINDOW,), ("max",))
    )
    features = monthly.groupBy("application_id").agg(*aggs)
    # An infinite overdraft maximum (used without any limit) is shown as 1.
    od = F.col("od_utl_rate_max_l25m")
    return features.withColumn("od_utl_rate_max_l25m",
                               F.when(od == float("inf"), F.lit(1.0)).otherwise(od))


def pct_remaining_terms(living_totals: DataFrame) -> DataFrame:
    """Remaining over total terms of the living instalments, a ratio of sums."""
    return living_totals.select(
        "application_id",
        ieee_divide(F.col("remaining_terms"), F.col("total_terms")).alias("pct_rm_term_lv"))


def feature_frame(applications: DataFrame, summary_items: DataFrame, contracts: DataFrame,
                  profiles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per application: ``application_id``, ``keep`` columns, nine features.

    Features are null where undefined; no -1 filling happens here.
    """
    keys = contract_keys(contracts)
    oldest = window_months(max(LONG_WINDOW, SHORT_WINDOW))
    monthly = monthly_measures(profiles, contracts, applications, max_age=oldest, keys=keys)
    parts = [
        lookback_features(monthly),
        pct_remaining_terms(living_totals_from_keys(keys)),
        summary_features(summary_items),
    ]
    result = applications.select("application_id", *keep)
    for part in parts:
        result = result.join(part, "application_id", "left")
    return result.select("application_id", *keep, *FEATURES)
