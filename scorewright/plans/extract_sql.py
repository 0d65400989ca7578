"""Reference SQL (DuckDB dialect) for the bureau-extract jobs.

Each constant states, row by row and without any of the plan's shortcuts, what
the job of the same name returns: joins pair every row, sums run over joined
rows.  The tests run these statements in DuckDB over the same Parquet tables,
registered as views under their table names, and compare the results with the
Spark jobs.
"""

from __future__ import annotations

from scorewright.features_spec import FEATURES, SCORE_FACTOR, SCORE_OFFSET


def _num(x: str) -> str:
    """Decimal text to double, anything else null (as ``read_number``)."""
    t = f"trim({x}, ' \t\r\n')"
    return (f"(CASE WHEN regexp_full_match({t}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END)")


def _xsum(x: str) -> str:
    """Order-independent sum: whole numbers in double, fractions as decimals, then the rest."""
    whole = f"(abs({x}) < 68719476736 AND {x} = floor({x}))"
    return (f"(CASE WHEN count({x}) > 0 THEN "
            f"coalesce(sum(CASE WHEN {whole} THEN {x} END), 0) + "
            f"coalesce(CAST(sum(CASE WHEN abs({x}) < 1e15 AND NOT {whole} "
            f"THEN CAST({x} AS DECIMAL(38,18)) END) AS DOUBLE), 0) + "
            f"coalesce(sum(CASE WHEN NOT abs({x}) < 1e15 THEN {x} END), 0) END)")


def _period(y: str, m: str) -> str:
    return (f"(CASE WHEN regexp_full_match({y}, '[0-9]{{4}}') "
            f"AND regexp_full_match({m}, '0?[1-9]|1[0-2]') "
            f"THEN make_date(CAST({y} AS INTEGER), CAST({m} AS INTEGER), 1) END)")


def _age(start: str, as_of: str) -> str:
    return f"CAST(ceil((CAST({as_of} AS DATE) - {start}) / 30.5) AS INTEGER)"


def _ieee(n: str, d: str) -> str:
    return (f"(CASE WHEN {d} <> 0 THEN {n} / {d} WHEN {n} > 0 THEN CAST('inf' AS DOUBLE) "
            f"WHEN {n} < 0 THEN CAST('-inf' AS DOUBLE) END)")


def _ddmmyyyy(x: str) -> str:
    fixed = (f"(CASE WHEN length({x}) < 7 THEN NULL WHEN length({x}) = 7 THEN '0' || {x} "
             f"ELSE {x} END)")
    return (f"(CASE WHEN regexp_full_match({fixed}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({fixed}, '%d%m%Y') AS DATE) END)")


TYPED_CONTRACTS = f"""tc AS (
  SELECT application_id, family, contract_code, phase, financing_type,
         {_num('credit_limit')} AS credit_limit, {_num('total_amount')} AS total_amount,
         {_num('total_terms')} AS total_terms, {_num('remaining_terms')} AS remaining_terms,
         {_num('remaining_amount')} AS remaining_amount, last_update
  FROM granted_contracts)"""

TYPED_PROFILES = f"""tp AS (
  SELECT application_id, customer_id, family, contract_code, reference_year, reference_month,
         {_num('status')} AS status, {_num('residual_amount')} AS residual_amount,
         {_num('utilization')} AS utilization, {_num('granted')} AS granted,
         {_num('guaranteed_amount')} AS guaranteed_amount, default_flag,
         {_period('reference_year', 'reference_month')} AS period
  FROM contract_profiles)"""

APPS = "apps AS (SELECT application_id, customer_id, as_of FROM loan_applications)"

JCL = """jcl AS (
  SELECT p.application_id, p.contract_code, p.period, p.residual_amount, p.utilization,
         c.credit_limit
  FROM tp p LEFT JOIN tc c
    ON c.family = 'card' AND p.application_id = c.application_id
   AND p.contract_code IS NOT DISTINCT FROM c.contract_code
  WHERE p.family = 'card')"""

JOP = """jop AS (
  SELECT p.application_id, p.contract_code, p.period, p.granted, p.utilization
  FROM tp p JOIN tc c
    ON c.family = 'non_instalment' AND c.financing_type = '41'
   AND p.application_id = c.application_id AND p.contract_code = c.contract_code
  WHERE p.family = 'non_instalment' AND p.contract_code IS NOT NULL)"""

JIP = f"""jip AS (
  SELECT p.application_id, p.contract_code, p.period, p.status, c.financing_type,
         {_ieee('c.total_amount', 'c.total_terms')} AS payment
  FROM tp p LEFT JOIN tc c
    ON c.family = 'instalment' AND p.application_id = c.application_id
   AND p.contract_code = c.contract_code
  WHERE p.family = 'instalment' AND p.contract_code IS NOT NULL)"""

CM = f"""cm AS (
  SELECT application_id, period, coalesce({_xsum('residual_amount')}, 0) AS cc_os,
         coalesce({_xsum('credit_limit')}, 0) AS cc_lmt, coalesce({_xsum('utilization')}, 0) AS cc_utl
  FROM jcl WHERE period IS NOT NULL GROUP BY application_id, period)"""

CU = """cu AS (
  SELECT application_id, period, cc_os, cc_lmt,
         CASE WHEN cc_lmt <> 0 THEN cc_os / cc_lmt END AS cc_os_rate
  FROM cm)"""

OM = f"""om AS (
  SELECT application_id, period, coalesce({_xsum('granted')}, 0) AS od_lmt,
         coalesce({_xsum('utilization')}, 0) AS od_utl
  FROM jop WHERE period IS NOT NULL GROUP BY application_id, period)"""

OU = f"""ou AS (
  SELECT application_id, period, od_lmt, od_utl, {_ieee('od_utl', 'od_lmt')} AS od_utl_rate
  FROM om)"""

IM = f"""im AS (
  SELECT application_id, period, coalesce({_xsum('payment')}, 0) AS ins_mthly_pmt,
         CASE WHEN count(*) FILTER (WHERE financing_type = '22') > 0
              THEN coalesce({_xsum("CASE WHEN financing_type = '22' THEN payment END")}, 0) END
           AS cashL_mth_pmt,
         CASE WHEN count(*) FILTER (WHERE financing_type = '23') > 0
              THEN coalesce({_xsum("CASE WHEN financing_type = '23' THEN payment END")}, 0) END
           AS consumerL_mth_pmt
  FROM jip WHERE period IS NOT NULL GROUP BY application_id, period)"""

SM = """sm AS (
  SELECT application_id, period,
         max(status) FILTER (WHERE family = 'card') AS cc_ln_grp,
         max(status) FILTER (WHERE family = 'instalment') AS in_ln_grp,
         max(status) FILTER (WHERE family = 'non_instalment') AS nonin_ln_group
  FROM tp WHERE period IS NOT NULL GROUP BY application_id, period)"""

LIVING = """lv AS (
  SELECT application_id, contract_code, financing_type, total_amount, total_terms,
         remaining_terms, remaining_amount
  FROM tc WHERE family = 'instalment' AND phase = 'LV')"""

LIVING_TOTALS = f"""lvt AS (
  SELECT application_id, coalesce({_xsum('remaining_amount')}, 0) AS remaining_amount,
         coalesce({_xsum('total_amount')}, 0) AS total_amount,
         coalesce({_xsum('remaining_terms')}, 0) AS remaining_terms,
         coalesce({_xsum('total_terms')}, 0) AS total_terms
  FROM lv GROUP BY application_id)"""

SUMMARY_FEATURES = f"""sf AS (
  SELECT application_id,
         {_xsum("CASE WHEN contains(item, 'Terminated') THEN " + _num('value') + " END")}
           AS contracts_summary_terminates,
         max({_num('value')}) FILTER (WHERE family = 'card' AND item = 'NumberOfRenounced')
           AS card_summary_renounces
  FROM (SELECT DISTINCT application_id, family, item, value FROM report_summaries)
  GROUP BY application_id)"""

LOOKBACK_FEATURES = f"""
f_card AS (
  SELECT cu.application_id, max(cc_os_rate) AS cc_os_rate_max_l25m,
         coalesce({_xsum('cc_os_rate')}, 0) / 25 AS cc_os_rate_avg_l25m
  FROM cu JOIN apps USING (application_id)
  WHERE {_age('cu.period', 'apps.as_of')} BETWEEN 0 AND 25 GROUP BY cu.application_id),
f_od AS (
  SELECT application_id,
         CASE WHEN m = CAST('inf' AS DOUBLE) THEN 1.0 ELSE m END AS od_utl_rate_max_l25m
  FROM (SELECT ou.application_id, max(od_utl_rate) AS m
        FROM ou JOIN apps USING (application_id)
        WHERE {_age('ou.period', 'apps.as_of')} BETWEEN 0 AND 25 GROUP BY ou.application_id)),
f_consumer AS (
  SELECT im.application_id, coalesce({_xsum('consumerL_mth_pmt')}, 0) AS consumerL_mth_pmt_sum_l25m
  FROM im JOIN apps USING (application_id)
  WHERE {_age('im.period', 'apps.as_of')} BETWEEN 0 AND 25 GROUP BY im.application_id),
f_cash AS (
  SELECT im.application_id, coalesce({_xsum('cashL_mth_pmt')}, 0) AS cashL_mth_pmt_sum_l4m
  FROM im JOIN apps USING (application_id)
  WHERE {_age('im.period', 'apps.as_of')} BETWEEN 0 AND 4 GROUP BY im.application_id),
f_status AS (
  SELECT tp.application_id, max(status) AS in_ln_grp_max_l4m
  FROM tp JOIN apps USING (application_id)
  WHERE tp.family = 'instalment' AND tp.period IS NOT NULL
    AND {_age('tp.period', 'apps.as_of')} BETWEEN 0 AND 4 GROUP BY tp.application_id),
f_pct AS (
  SELECT application_id, {_ieee('remaining_terms', 'total_terms')} AS pct_rm_term_lv
  FROM lvt)"""

ALL_CTES = ",\n".join([APPS, TYPED_CONTRACTS, TYPED_PROFILES, JCL, JOP, JIP, CM, CU, OM, OU,
                       IM, SM, LIVING, LIVING_TOTALS, SUMMARY_FEATURES]) + "," + LOOKBACK_FEATURES

FEATURE_TABLE = f"""ft AS (
  SELECT a.application_id, a.customer_id, a.as_of,
         {', '.join(FEATURES)}
  FROM apps a
  LEFT JOIN f_card USING (application_id)
  LEFT JOIN f_od USING (application_id)
  LEFT JOIN f_consumer USING (application_id)
  LEFT JOIN f_cash USING (application_id)
  LEFT JOIN f_status USING (application_id)
  LEFT JOIN f_pct USING (application_id)
  LEFT JOIN sf USING (application_id))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _all(*more: str) -> str:
    return "WITH " + ALL_CTES + "".join(",\n" + c for c in more) + "\n"


def _feature_query(column: str) -> str:
    return _all(FEATURE_TABLE) + f"SELECT application_id, {column} FROM ft"


CAST_CONTRACT_MEASURES_SQL = _with(TYPED_CONTRACTS) + """SELECT application_id, family,
  contract_code, phase, financing_type, credit_limit, total_amount, total_terms, remaining_terms,
  remaining_amount FROM tc"""

CAST_PROFILE_MEASURES_SQL = _with(TYPED_PROFILES) + """SELECT application_id, family,
  contract_code, reference_year, reference_month, status, residual_amount, utilization, granted,
  guaranteed_amount, default_flag FROM tp"""

PROFILE_PERIODS_SQL = _with(TYPED_PROFILES) + """SELECT application_id, family, contract_code,
  reference_year, reference_month, period FROM tp"""

MONTH_AGE_SQL = _with(APPS, TYPED_PROFILES) + f"""SELECT tp.application_id, family, contract_code,
  period, apps.as_of, {_age('period', 'apps.as_of')} AS age
  FROM tp LEFT JOIN apps USING (application_id)"""

LOOKBACK_PROFILES_SQL = "SELECT * FROM (" + MONTH_AGE_SQL + ") WHERE age BETWEEN 0 AND 25"

JOIN_CARD_LIMITS_SQL = _with(TYPED_CONTRACTS, TYPED_PROFILES, JCL) + "SELECT * FROM jcl"
JOIN_OVERDRAFT_PROFILES_SQL = _with(TYPED_CONTRACTS, TYPED_PROFILES, JOP) + "SELECT * FROM jop"
JOIN_INSTALMENT_PAYMENTS_SQL = _with(TYPED_CONTRACTS, TYPED_PROFILES, JIP) + "SELECT * FROM jip"

CARD_MONTHLY_SQL = _with(TYPED_CONTRACTS, TYPED_PROFILES, JCL, CM) + "SELECT * FROM cm"
CARD_UTILIZATION_SQL = _with(TYPED_CONTRACTS, TYPED_PROFILES, JCL, CM, CU) + "SELECT * FROM cu"
OVERDRAFT_MONTHLY_SQL = _with(TYPED_CONTRACTS, TYPED_PROFILES, JOP, OM) + "SELECT * FROM om"
OVERDRAFT_UTILIZATION_SQL = (_with(TYPED_CONTRACTS, TYPED_PROFILES, JOP, OM, OU)
                             + "SELECT * FROM ou")
INSTALMENT_MONTHLY_SQL = _with(TYPED_CONTRACTS, TYPED_PROFILES, JIP, IM) + "SELECT * FROM im"
STATUS_MONTHLY_SQL = _with(TYPED_PROFILES, SM) + "SELECT * FROM sm"

LIVING_INSTALMENTS_SQL = _with(TYPED_CONTRACTS, LIVING) + "SELECT * FROM lv"
LIVING_INSTALMENT_TOTALS_SQL = _with(TYPED_CONTRACTS, LIVING, LIVING_TOTALS) + "SELECT * FROM lvt"

INSTALMENT_PAYMENT_SQL = _with(TYPED_CONTRACTS) + f"""SELECT application_id, contract_code,
  financing_type, total_amount, total_terms, {_ieee('total_amount', 'total_terms')} AS payment
  FROM tc WHERE family = 'instalment'"""

MONTHLY_PANEL_SQL = _all() + f"""SELECT application_id, period, apps.as_of,
  {_age('period', 'apps.as_of')} AS age,
  cc_os, cc_lmt, cc_utl, cc_os_rate, od_lmt, od_utl, od_utl_rate,
  ins_mthly_pmt, cashL_mth_pmt, consumerL_mth_pmt, cc_ln_grp, in_ln_grp, nonin_ln_group
  FROM sm FULL JOIN cm USING (application_id, period)
  FULL JOIN cu USING (application_id, period, cc_os, cc_lmt)
  FULL JOIN ou USING (application_id, period)
  FULL JOIN im USING (application_id, period)
  LEFT JOIN apps USING (application_id)"""


def _lookback_stats_sql() -> str:
    cols = []
    for n in (4, 7, 10):
        w = f"{_age('cu.period', 'apps.as_of')} BETWEEN 0 AND {n}"
        has = f"count(*) FILTER (WHERE {w}) > 0"
        in_w = f"CASE WHEN {w} THEN cc_os_rate END"
        total = f"coalesce({_xsum(in_w)}, 0)"
        cols += [
            f"{_xsum(in_w)} / count({in_w}) AS cc_os_rate_mean_l{n}m",
            f"min(cc_os_rate) FILTER (WHERE {w}) AS cc_os_rate_min_l{n}m",
            f"max(cc_os_rate) FILTER (WHERE {w}) AS cc_os_rate_max_l{n}m",
            f"CASE WHEN {has} THEN {total} END AS cc_os_rate_sum_l{n}m",
            f"CASE WHEN {has} THEN count(cc_os_rate) FILTER (WHERE {w}) END "
            f"AS cc_os_rate_count_l{n}m",
            f"CASE WHEN {has} THEN {total} / {n} END AS cc_os_rate_avg_l{n}m",
        ]
    return (_with(APPS, TYPED_CONTRACTS, TYPED_PROFILES, JCL, CM, CU)
            + "SELECT cu.application_id, " + ",\n  ".join(cols)
            + f"\nFROM cu JOIN apps USING (application_id)\n"
              f"WHERE {_age('cu.period', 'apps.as_of')} BETWEEN 0 AND 10\n"
              f"GROUP BY cu.application_id")


LOOKBACK_STATS_SQL = _lookback_stats_sql()

CONTRACTS_SUMMARY_TERMINATES_SQL = _feature_query("contracts_summary_terminates")
CARD_SUMMARY_RENOUNCES_SQL = _feature_query("card_summary_renounces")
CC_OS_RATE_MAX_L25M_SQL = _feature_query("cc_os_rate_max_l25m")
CC_OS_RATE_AVG_L25M_SQL = _feature_query("cc_os_rate_avg_l25m")
PCT_RM_TERM_LV_SQL = _feature_query("pct_rm_term_lv")
OD_UTL_RATE_MAX_L25M_SQL = _feature_query("od_utl_rate_max_l25m")
CONSUMERL_MTH_PMT_SUM_L25M_SQL = _feature_query("consumerL_mth_pmt_sum_l25m")
CASHL_MTH_PMT_SUM_L4M_SQL = _feature_query("cashL_mth_pmt_sum_l4m")
IN_LN_GRP_MAX_L4M_SQL = _feature_query("in_ln_grp_max_l4m")
BUILD_FEATURE_TABLE_SQL = _all(FEATURE_TABLE) + "SELECT * FROM ft"

NORMALIZE_CONTRACT_DATES_SQL = f"""SELECT application_id, family, contract_code, last_update,
  {_ddmmyyyy('last_update')} AS update_date FROM granted_contracts"""

MASK_STALE_CONTRACTS_SQL = _with(APPS, TYPED_CONTRACTS) + f"""SELECT application_id, family,
  contract_code, update_date, months_since_update,
  (months_since_update IS NULL OR months_since_update > 6) AS stale,
  CASE WHEN NOT (months_since_update IS NULL OR months_since_update > 6)
       THEN credit_limit END AS credit_limit
  FROM (SELECT tc.*, {_ddmmyyyy('tc.last_update')} AS update_date,
               {_age(_ddmmyyyy('tc.last_update'), 'apps.as_of')} AS months_since_update
        FROM tc LEFT JOIN apps USING (application_id))"""

MASK_STALE_BALANCES_SQL = _with(APPS, TYPED_CONTRACTS, TYPED_PROFILES) + f"""SELECT
  application_id, family, contract_code, period, months_since_update,
  coalesce(months_since_update > 6, true) AS stale,
  CASE WHEN months_since_update <= 6 THEN residual_amount END AS residual_amount,
  CASE WHEN months_since_update <= 6 THEN credit_limit END AS credit_limit
  FROM (SELECT tp.*, tc.credit_limit,
               {_age(_ddmmyyyy('tc.last_update'), 'apps.as_of')} AS months_since_update
        FROM tp LEFT JOIN apps USING (application_id)
        LEFT JOIN tc ON tc.application_id = tp.application_id AND tc.family = tp.family
          AND tc.contract_code IS NOT DISTINCT FROM tp.contract_code)"""

APPLICATION_KEY_SQL = """SELECT application_id, customer_id, derived_key,
  (derived_key IS NOT NULL AND count(*) OVER (PARTITION BY derived_key) > 1) AS shared
  FROM (SELECT application_id, customer_id,
               customer_id || '_' || strftime(as_of, '%Y%m%d%H%M%S') AS derived_key
        FROM loan_applications)"""

CONTRACT_KEY_SQL = """SELECT c.application_id, c.family, c.contract_code,
  a.customer_id || '_' || c.contract_code AS contract_key
  FROM granted_contracts c LEFT JOIN loan_applications a USING (application_id)"""


def _quality_sql() -> str:
    parts = []
    measures = {
        "report_summaries": ("value",),
        "granted_contracts": ("credit_limit", "total_amount", "total_terms", "remaining_terms",
                              "remaining_amount"),
        "contract_profiles": ("status", "residual_amount", "utilization", "granted",
                              "guaranteed_amount"),
    }
    for table, columns in measures.items():
        for c in columns:
            readable = f"{_num(c)} IS NOT NULL"
            token = f"{c} IN ('', 'null')"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                f"count(*) FILTER (WHERE {c} = '') AS empty, "
                f"count(*) FILTER (WHERE {c} = 'null') AS null_tokens, "
                f"count(*) FILTER (WHERE NOT {token} AND NOT {readable}) AS unreadable, "
                f"count(*) FILTER (WHERE NOT {token} AND {readable}) AS readable FROM {table}")
    return "\nUNION ALL\n".join(parts)


MEASURE_QUALITY_REPORT_SQL = _quality_sql()

# ---------------------------------------------------------------------- scoring


def _woe_join(feature: str, i: int) -> str:
    return (f"LEFT JOIN scorecard_bins b{i} ON b{i}.feature = '{feature}' AND "
            f"((ft.{feature} IS NULL AND b{i}.is_missing) OR (ft.{feature} IS NOT NULL AND "
            f"NOT b{i}.is_missing AND (b{i}.lower IS NULL OR ft.{feature} >= b{i}.lower) AND "
            f"(b{i}.upper IS NULL OR ft.{feature} < b{i}.upper)))")


WOE = "woe AS (SELECT ft.*, " + ", ".join(
    f"b{i}.woe AS woe_{f}" for i, f in enumerate(FEATURES)) + " FROM ft " + " ".join(
    _woe_join(f, i) for i, f in enumerate(FEATURES)) + ")"

BETA = "beta AS (SELECT " + ", ".join(
    f"max(beta) FILTER (WHERE feature = '{f}') AS beta_{f}" for f in (*FEATURES, "const")
) + " FROM scorecard_coefficients)"

Z = "zz AS (SELECT woe.*, beta_const + " + " + ".join(
    f"beta_{f} * woe_{f}" for f in FEATURES) + " AS z, beta.* FROM woe CROSS JOIN beta)"



def _points(woe: str, beta: str) -> str:
    return (f"round_even((-({woe} * {beta} + beta_const / 9) * {SCORE_FACTOR} + "
            f"{SCORE_OFFSET} / 9) * 100, 0) / 100")


_POINTS = ", ".join(f"{_points(f'woe_{f}', f'beta_{f}')} AS points_{f}" for f in FEATURES)
_PROB = "1 / (1 + exp(-z)) AS probability"
_SCORE = f"CAST(round_even({SCORE_OFFSET} - {SCORE_FACTOR} * z, 0) AS BIGINT) AS score"

WOE_TRANSFORM_SQL = _all(FEATURE_TABLE, WOE) + "SELECT application_id, " + ", ".join(
    f"woe_{f}" for f in FEATURES) + " FROM woe"
PREDICT_PROBABILITY_SQL = _all(FEATURE_TABLE, WOE, BETA, Z) + (
    f"SELECT application_id, z, {_PROB} FROM zz")
SCALE_SCORE_SQL = _all(FEATURE_TABLE, WOE, BETA, Z) + f"SELECT application_id, {_SCORE} FROM zz"
FEATURE_POINTS_SQL = _all(FEATURE_TABLE, WOE, BETA, Z) + (
    f"SELECT application_id, {_POINTS} FROM zz")
SCORE_REASONS_SQL = _all(FEATURE_TABLE, WOE, BETA, Z) + f"""SELECT application_id,
  CAST(row_number() OVER (PARTITION BY application_id ORDER BY points_lost DESC, feature) AS INT)
    AS reason_rank, feature, points, best_points, points_lost
  FROM (SELECT application_id, feature, points, best_points,
               round_even((best_points - points) * 100, 0) / 100 AS points_lost
        FROM ({' UNION ALL '.join(
            f"SELECT application_id, '{f}' AS feature, {_points(f'woe_{f}', f'beta_{f}')} AS points FROM zz"
            for f in FEATURES)})
        JOIN (SELECT feature, max({_points('woe', 'c.beta')}) AS best_points
              FROM scorecard_bins JOIN scorecard_coefficients c USING (feature) CROSS JOIN beta
              GROUP BY feature) USING (feature))
  WHERE points_lost > 0"""
SCORE_EXTRACT_BATCH_SQL = _all(FEATURE_TABLE, WOE, BETA, Z) + (
    f"SELECT application_id, {_PROB}, {_SCORE}, "
    + ", ".join(f"coalesce({f}, -1) AS {f}" for f in FEATURES) + f", {_POINTS} FROM zz")
SCORE_RESPONSE_SQL = SCORE_EXTRACT_BATCH_SQL

LOAD_SCORECARD_SQL = f"""SELECT b.feature, b.lower, b.upper, b.woe, m.woe AS missing_woe, c.beta
  FROM scorecard_bins b
  LEFT JOIN (SELECT feature, woe FROM scorecard_bins WHERE is_missing) m USING (feature)
  LEFT JOIN scorecard_coefficients c USING (feature)
  WHERE NOT b.is_missing AND b.feature IN ({', '.join(repr(f) for f in FEATURES)})"""
