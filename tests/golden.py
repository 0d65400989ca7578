"""A hand-made bureau report and scorecard whose results are derived by hand.

All values are invented for the tests.
"""

from __future__ import annotations

import json

GOLDEN_REPORT = {
    "contract_info": {"customer_id": "C1", "disbursed_time": "2025-03-15 10:00:00"},
    "pcb_info": {"pcb_output": {"CI_Req_Output": {"CreditHistory": {"Contract": {
        "Cards": {
            "Summary": {"NumberOfTerminated": 1, "NumberOfRenounced": 0},
            "GrantedContract": [
                {"CommonData": {"CBContractCode": "K1", "DateOfLastUpdate": "28022025"},
                 "CreditLimit": 1000,
                 "Profiles": [
                     {"ReferenceYear": "2025", "ReferenceMonth": "02", "ResidualAmount": "500",
                      "Utilization": "", "Status": "4"},
                     {"ReferenceYear": "2025", "ReferenceMonth": "01", "ResidualAmount": "900",
                      "Utilization": "50", "Status": "1"},
                     {"ReferenceYear": "2023", "ReferenceMonth": "02", "ResidualAmount": "1000",
                      "Status": "1"}]},
                {"CommonData": {"CBContractCode": "K2"}, "CreditLimit": 3000,
                 "Profiles": {"ReferenceYear": "2025", "ReferenceMonth": "02",
                              "ResidualAmount": "1500", "Status": "1"}}]},
        "NonInstalments": {
            "GrantedContract": {
                "CommonData": {"CBContractCode": "N1", "TypeOfFinancing": "41"},
                "Profiles": [
                    {"ReferenceYear": "2025", "ReferenceMonth": "02", "Granted": "1000",
                     "Utilization": "1500"},
                    {"ReferenceYear": "2025", "ReferenceMonth": "01", "Granted": "0",
                     "Utilization": "10"},
                    {"ReferenceYear": "2024", "ReferenceMonth": "12", "Granted": "1000",
                     "Utilization": ""}]}},
        "Instalments": {
            "Summary": {"NumberOfTerminated": 2},
            "GrantedContract": [
                {"CommonData": {"CBContractCode": "I1", "TypeOfFinancing": "22",
                                "ContractPhase": "LV"},
                 "TotalAmount": 1200, "TotalNumberOfInstalments": 12,
                 "RemainingInstalmentsAmount": 600, "RemainingInstalmentsNumber": 6,
                 "Profiles": [
                     {"ReferenceYear": "2025", "ReferenceMonth": "04", "Status": "1"},
                     {"ReferenceYear": "2024", "ReferenceMonth": "12", "Status": "2"},
                     {"ReferenceYear": "2024", "ReferenceMonth": "11", "Status": "5"}]},
                {"CommonData": {"CBContractCode": "I2", "TypeOfFinancing": "23",
                                "ContractPhase": "TM"},
                 "TotalAmount": 2400, "TotalNumberOfInstalments": 8,
                 "RemainingInstalmentsAmount": "null", "RemainingInstalmentsNumber": 0,
                 "Profiles": [
                     {"ReferenceYear": "2023", "ReferenceMonth": "03", "Status": "1"},
                     {"ReferenceYear": "2023", "ReferenceMonth": "02", "Status": "1"}]},
                {"CommonData": {"CBContractCode": "I3", "TypeOfFinancing": "23",
                                "ContractPhase": "LV"},
                 "TotalAmount": 600, "TotalNumberOfInstalments": 12,
                 "RemainingInstalmentsAmount": 150, "RemainingInstalmentsNumber": 3,
                 "Profiles": [{"ReferenceYear": "2025", "ReferenceMonth": "02",
                               "Status": ""}]}]},
    }}}}},
}

GOLDEN_FEATURES = {
    "cc_os_rate_avg_l25m": 0.056,
    "card_summary_renounces": 0.0,
    "contracts_summary_terminates": 3.0,
    "in_ln_grp_max_l4m": 2.0,
    "cashL_mth_pmt_sum_l4m": 200.0,
    "cc_os_rate_max_l25m": 0.9,
    "od_utl_rate_max_l25m": 1.0,
    "pct_rm_term_lv": 0.375,
    "consumerL_mth_pmt_sum_l25m": 350.0,
}

GOLDEN_POINTS = {
    "cc_os_rate_avg_l25m": 75.28,
    "card_summary_renounces": 65.19,
    "contracts_summary_terminates": 71.82,
    "in_ln_grp_max_l4m": 43.55,
    "cashL_mth_pmt_sum_l4m": 62.01,
    "cc_os_rate_max_l25m": 57.97,
    "od_utl_rate_max_l25m": 58.55,
    "pct_rm_term_lv": 63.74,
    "consumerL_mth_pmt_sum_l25m": 65.19,
}

# Per feature: the bin splits, the WoE of each bin (one more than splits), the beta.
TEST_SCORECARD = {
    "cc_os_rate_avg_l25m": ((0.1, 0.4), (0.5, 0.0, -0.6), -0.8),
    "card_summary_renounces": ((1.0,), (0.1, -0.4), -0.5),
    "contracts_summary_terminates": ((1.0, 3.0), (-0.3, 0.1, 0.4), -0.7),
    "in_ln_grp_max_l4m": ((2.0, 3.0), (0.3, -0.7, -1.4), -1.0),
    "cashL_mth_pmt_sum_l4m": ((100.0, 5000.0), (0.2, -0.1, -0.5), -0.6),
    "cc_os_rate_max_l25m": ((0.5, 0.9), (0.4, 0.0, -0.5), -0.4),
    "od_utl_rate_max_l25m": ((0.5, 1.0), (0.2, -0.1, -0.6), -0.3),
    "pct_rm_term_lv": ((0.3, 0.7), (0.3, 0.0, -0.3), -0.9),
    "consumerL_mth_pmt_sum_l25m": ((1000.0, 20000.0), (0.1, -0.1, -0.3), -0.5),
}
TEST_INTERCEPT = -3.0


def scorecard_rows():
    """Rows of the bins and coefficients tables for ``TEST_SCORECARD``."""
    bins, coefficients = [], [("const", TEST_INTERCEPT)]
    for feature, (splits, woes, beta) in TEST_SCORECARD.items():
        bounds = (None, *splits, None)
        for i, woe in enumerate(woes):
            bins.append((feature, bounds[i], bounds[i + 1], woe, False))
        bins.append((feature, None, None, 0.0, True))
        coefficients.append((feature, beta))
    return bins, coefficients


BINS_SCHEMA = "feature string, lower double, upper double, woe double, is_missing boolean"
COEFFICIENTS_SCHEMA = "feature string, beta double"
REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, channel string, payload string"


def payload(report) -> str:
    return json.dumps(report)
