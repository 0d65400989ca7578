"""Names shared by the feature, scorecard and response steps."""

# The nine scorecard features, in the order responses list them.
FEATURES = (
    "cc_os_rate_avg_l25m",
    "card_summary_renounces",
    "contracts_summary_terminates",
    "in_ln_grp_max_l4m",
    "cashL_mth_pmt_sum_l4m",
    "cc_os_rate_max_l25m",
    "od_utl_rate_max_l25m",
    "pct_rm_term_lv",
    "consumerL_mth_pmt_sum_l25m",
)

# Features computed over month-age windows; they are null without an as-of time.
LOOKBACK_FEATURES = (
    "cc_os_rate_avg_l25m",
    "in_ln_grp_max_l4m",
    "cashL_mth_pmt_sum_l4m",
    "cc_os_rate_max_l25m",
    "od_utl_rate_max_l25m",
    "consumerL_mth_pmt_sum_l25m",
)

# Contract families as the flat tables name them, with their JSON node names.
FAMILY_NODES = (
    ("instalment", "Instalments"),
    ("non_instalment", "NonInstalments"),
    ("card", "Cards"),
)

# Financing-type codes the features select on.
OVERDRAFT = "41"
CASH_LOAN = "22"
CONSUMER_LOAN = "23"
LIVING_PHASE = "LV"

# Score scaling: 600 points at odds of 50:1 and 20 points to double the odds.
SCORE_OFFSET = 487.122876205
SCORE_FACTOR = 28.853900818
