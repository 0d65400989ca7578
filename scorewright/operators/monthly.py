"""Monthly panels: one row per application and reporting month.

All monthly aggregates (cards, overdrafts, instalment payments, statuses) come
out of one ``groupBy(application_id, period)`` with conditional aggregates,
instead of one group-by per measure followed by outer joins.

The contract side is first reduced to one row per (application, family, code)
by ``contract_keys``: the number of contract rows with that code, the sum of
their limits and payments, and so on.  Each month meets one such
key, whose arithmetic reproduces the row-level pairing exactly (a month paired
with k contract rows counts its balance k times), while a code repeated many
times cannot multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.features_spec import CASH_LOAN, CONSUMER_LOAN, LIVING_PHASE, OVERDRAFT
from scorewright.functions.dates import month_age
from scorewright.functions.numbers import ieee_divide, safe_divide, sum0, total
from scorewright.operators.profiles import with_period

CARD, INSTALMENT, NON_INSTALMENT = "card", "instalment", "non_instalment"

PANEL_COLUMNS = (
    "application_id", "period", "as_of", "age",
    "cc_os", "cc_lmt", "cc_utl", "cc_os_rate",
    "od_lmt", "od_utl", "od_utl_rate",
    "ins_mthly_pmt", "cashL_mth_pmt", "consumerL_mth_pmt",
    "cc_ln_grp", "in_ln_grp", "nonin_ln_group",
)

PAIRED_SUMS = ("n_rows", "limit_sum", "n_overdraft", "pay_all", "n_cash", "pay_cash", "n_consumer", "pay_consumer")


def contract_keys(typed_contracts: DataFrame) -> DataFrame:
    """One row per (application, family, code), null codes included.

    ``n_rows`` contract rows share the key; ``limit_sum`` sums their card limits,
    ``n_overdraft`` counts overdrafts (type 41), ``pay_all``/``pay_cash``/
    ``pay_consumer`` sum instalment payments of all, cash (22) and consumer (23)
    loans, with ``n_cash``/``n_consumer`` rows of those types.  The ``lv_*``
    columns total the living instalments (phase 'LV') of the key, so that the
    per-application totals reuse this aggregate instead of scanning again.
    """
    family, ftype = F.col("family"), F.col("financing_type")
    payment = ieee_divide(F.col("total_amount"), F.col("total_terms"))
    instalment = family == INSTALMENT
    cash = instalment & (ftype == CASH_LOAN)
    consumer = instalment & (ftype == CONSUMER_LOAN)
    living = instalment & (F.col("phase") == LIVING_PHASE)
    return typed_contracts.groupBy("application_id", "family", "contract_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        total(F.when(family == CARD, F.col("credit_limit"))).alias("limit_sum"),
        F.count_if((family == NON_INSTALMENT) & (ftype == OVERDRAFT)).alias("n_overdraft"),
        total(F.when(instalment, payment)).alias("pay_all"),
        F.count_if(cash).alias("n_cash"),
        total(F.when(cash, payment)).alias("pay_cash"),
        F.count_if(consumer).alias("n_consumer"),
        total(F.when(consumer, payment)).alias("pay_consumer"),
        F.count_if(living).alias("lv_rows"),
        total(F.when(living, F.col("remaining_amount"))).alias("lv_remaining_amount"),
        total(F.when(living, F.col("total_amount"))).alias("lv_total_amount"),
        total(F.when(living, F.col("remaining_terms"))).alias("lv_remaining_terms"),
        total(F.when(living, F.col("total_terms"))).alias("lv_total_terms"),
    )


def living_totals_from_keys(keys: DataFrame) -> DataFrame:
    """Per application with a living instalment: sums of its amounts and terms."""
    return (keys.where(F.col("lv_rows") > 0).groupBy("application_id")
            .agg(sum0(F.col("lv_remaining_amount")).alias("remaining_amount"),
                 sum0(F.col("lv_total_amount")).alias("total_amount"),
                 sum0(F.col("lv_remaining_terms")).alias("remaining_terms"),
                 sum0(F.col("lv_total_terms")).alias("total_terms")))


def attach_as_of(profiles: DataFrame, applications: DataFrame) -> DataFrame:
    """Monthly rows with a period, their application's as-of time and month age."""
    as_of = applications.select("application_id", "as_of")
    return (with_period(profiles).where(F.col("period").isNotNull())
            .join(as_of, "application_id", "left")
            .withColumn("age", month_age("period", "as_of")))


def pair_with_contracts(profiles: DataFrame, keys: DataFrame) -> DataFrame:
    """Monthly rows with the sums of their contract key (null-safe on the code).

    Both tables are stacked, and a window hands each key's sums to its months. Unlike a
    join on three columns, it works on tables that are partitioned by application alone,
    whatever the session's settings, so the monthly history is not shuffled again.
    """
    on = ["application_id", "family", "contract_code"]
    months = profiles.withColumn("is_month", F.lit(True))
    stacked = months.unionByName(keys.select(*on, *PAIRED_SUMS, F.lit(False).alias("is_month")), allowMissingColumns=True)
    same_key = Window.partitionBy(*on)
    paired = stacked.withColumns({c: F.max(c).over(same_key) for c in PAIRED_SUMS})
    return paired.where("is_month").drop("is_month")


def _monthly_aggregates() -> list[Column]:
    family, code = F.col("family"), F.col("contract_code")
    card = family == CARD
    # A card month without a contract row still appears once, with no limit.
    card_mult = F.greatest(F.coalesce(F.col("n_rows"), F.lit(0)), F.lit(1))
    overdraft_pairs = F.when((family == NON_INSTALMENT) & code.isNotNull(),
                             F.coalesce(F.col("n_overdraft"), F.lit(0)))
    overdraft = overdraft_pairs > 0
    instalment = (family == INSTALMENT) & code.isNotNull()
    cash_pairs = F.when(instalment, F.coalesce(F.col("n_cash"), F.lit(0)))
    consumer_pairs = F.when(instalment, F.coalesce(F.col("n_consumer"), F.lit(0)))
    return [
        F.count_if(card).alias("card_rows"),
        sum0(F.when(card, F.col("residual_amount") * card_mult)).alias("cc_os"),
        sum0(F.when(card, F.col("limit_sum"))).alias("cc_lmt"),
        sum0(F.when(card, F.col("utilization") * card_mult)).alias("cc_utl"),
        F.coalesce(F.sum(overdraft_pairs), F.lit(0)).alias("overdraft_rows"),
        sum0(F.when(overdraft, F.col("granted") * overdraft_pairs)).alias("od_lmt"),
        sum0(F.when(overdraft, F.col("utilization") * overdraft_pairs)).alias("od_utl"),
        F.count_if(instalment).alias("instalment_rows"),
        sum0(F.when(instalment, F.col("pay_all"))).alias("ins_mthly_pmt"),
        F.coalesce(F.sum(cash_pairs), F.lit(0)).alias("cash_rows"),
        sum0(F.when(cash_pairs > 0, F.col("pay_cash"))).alias("cashL_mth_pmt"),
        F.coalesce(F.sum(consumer_pairs), F.lit(0)).alias("consumer_rows"),
        sum0(F.when(consumer_pairs > 0, F.col("pay_consumer"))).alias("consumerL_mth_pmt"),
        F.max(F.when(card, F.col("status"))).alias("cc_ln_grp"),
        F.max(F.when(family == INSTALMENT, F.col("status"))).alias("in_ln_grp"),
        F.max(F.when(family == NON_INSTALMENT, F.col("status"))).alias("nonin_ln_group"),
    ]


def monthly_aggregate(paired: DataFrame) -> DataFrame:
    """Per application and period: every monthly measure, with row counts per kind.

    Measures of a kind with no row that month are null; ``card_rows``,
    ``overdraft_rows``, ``instalment_rows``, ``cash_rows`` and ``consumer_rows``
    say which kinds are present.  The rates are derived per month.
    """
    keys = ["application_id", "period"]
    extra = [c for c in ("as_of", "age") if c in paired.columns]
    monthly = paired.groupBy(*keys, *extra).agg(*_monthly_aggregates())
    present = {
        "cc_os": "card_rows", "cc_lmt": "card_rows", "cc_utl": "card_rows",
        "od_lmt": "overdraft_rows", "od_utl": "overdraft_rows",
        "ins_mthly_pmt": "instalment_rows", "cashL_mth_pmt": "cash_rows",
        "consumerL_mth_pmt": "consumer_rows",
    }
    monthly = monthly.withColumns({c: F.when(F.col(flag) > 0, F.col(c))
                                   for c, flag in present.items()})
    return monthly.withColumns({
        "cc_os_rate": safe_divide(F.col("cc_os"), F.col("cc_lmt")),
        "od_utl_rate": ieee_divide(F.col("od_utl"), F.col("od_lmt")),
    })


def monthly_measures(typed_profiles: DataFrame, typed_contracts: DataFrame,
                     applications: DataFrame | None = None,
                     max_age: int | None = None,
                     keys: DataFrame | None = None) -> DataFrame:
    """The monthly aggregate of all families.

    With ``applications`` the rows carry ``as_of`` and ``age``; with ``max_age``
    only months aged 0 to ``max_age`` are aggregated, which is done before the
    months meet their contracts, so that old history is dropped early.
    """
    if applications is not None:
        rows = attach_as_of(typed_profiles, applications)
        if max_age is not None:
            rows = rows.where(F.col("age").between(0, max_age))
    else:
        rows = with_period(typed_profiles).where(F.col("period").isNotNull())
    if keys is None:
        keys = contract_keys(typed_contracts)
    paired = pair_with_contracts(rows, keys)
    return monthly_aggregate(paired)


def monthly_panel(typed_profiles: DataFrame, typed_contracts: DataFrame,
                  applications: DataFrame) -> DataFrame:
    """All monthly aggregates of every application, aligned by month, with age."""
    return monthly_measures(typed_profiles, typed_contracts, applications).select(*PANEL_COLUMNS)


def card_monthly(monthly: DataFrame) -> DataFrame:
    return (monthly.where(F.col("card_rows") > 0)
            .select("application_id", "period", "cc_os", "cc_lmt", "cc_utl"))


def card_utilization(monthly: DataFrame) -> DataFrame:
    return (monthly.where(F.col("card_rows") > 0)
            .select("application_id", "period", "cc_os", "cc_lmt", "cc_os_rate"))


def overdraft_monthly(monthly: DataFrame) -> DataFrame:
    return (monthly.where(F.col("overdraft_rows") > 0)
            .select("application_id", "period", "od_lmt", "od_utl"))


def overdraft_utilization(monthly: DataFrame) -> DataFrame:
    return (monthly.where(F.col("overdraft_rows") > 0)
            .select("application_id", "period", "od_lmt", "od_utl", "od_utl_rate"))


def instalment_monthly(monthly: DataFrame) -> DataFrame:
    return (monthly.where(F.col("instalment_rows") > 0)
            .select("application_id", "period", "ins_mthly_pmt", "cashL_mth_pmt",
                    "consumerL_mth_pmt"))


def status_monthly(monthly: DataFrame) -> DataFrame:
    return monthly.select("application_id", "period", "cc_ln_grp", "in_ln_grp", "nonin_ln_group")
