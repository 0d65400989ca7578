"""Reference SQL (DuckDB dialect) for the monitoring jobs, built on that of the extract jobs."""

from __future__ import annotations

from scorewright.features_spec import FEATURES
from scorewright.plans import extract_sql as extract

_BEFORE = "OVER (PARTITION BY customer_id ORDER BY as_of, application_id)"

CUSTOMER_SCORE_CHANGES_SQL = f"""WITH scores AS ({extract.SCALE_SCORE_SQL}), points AS ({extract.FEATURE_POINTS_SQL}),
dated AS (SELECT a.customer_id, a.as_of, scores.score, points.* FROM loan_applications a
  JOIN scores USING (application_id) JOIN points USING (application_id) WHERE a.as_of IS NOT NULL),
pairs AS (SELECT *, lag(application_id) {_BEFORE} AS previous_application_id, lag(as_of) {_BEFORE} AS previous_as_of,
  lag(score) {_BEFORE} AS previous_score, {', '.join(f'lag(points_{f}) {_BEFORE} AS was_{f}' for f in FEATURES)} FROM dated),
moves AS ({' UNION ALL '.join(
    f"SELECT application_id, '{f}' AS feature, round(abs(points_{f} - was_{f}), 2) AS moved FROM pairs" for f in FEATURES)}),
most AS (SELECT application_id, feature FROM moves WHERE moved > 0
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY moved DESC, feature) = 1)
SELECT customer_id, application_id, previous_application_id, CAST(as_of AS DATE) - CAST(previous_as_of AS DATE) AS days_between,
  score, previous_score, score - previous_score AS score_change, most.feature AS main_feature
FROM pairs LEFT JOIN most USING (application_id) WHERE previous_application_id IS NOT NULL"""


def _placed(feature: str) -> str:
    return f"""SELECT date_trunc('month', as_of)::DATE AS month, '{feature}' AS feature, b.is_missing, b.lower
      FROM features f JOIN scorecard_bins b ON b.feature = '{feature}' AND
      CASE WHEN f.{feature} IS NULL THEN b.is_missing ELSE NOT b.is_missing AND f.{feature} >= coalesce(b.lower, '-inf'::DOUBLE)
        AND (b.upper IS NULL OR f.{feature} < b.upper) END WHERE as_of IS NOT NULL"""


SCORECARD_STABILITY_SQL = f"""WITH features AS ({extract.BUILD_FEATURE_TABLE_SQL}),
placed AS ({' UNION ALL '.join(map(_placed, FEATURES))}),
shares AS (SELECT m.month, b.feature, b.is_missing,
    (SELECT count(*) FROM placed p WHERE p.month = m.month AND p.feature = b.feature AND p.is_missing = b.is_missing
      AND p.lower IS NOT DISTINCT FROM b.lower) AS n,
    (SELECT count(*) FROM placed p WHERE year(p.month) = 2023 AND p.feature = b.feature AND p.is_missing = b.is_missing
      AND p.lower IS NOT DISTINCT FROM b.lower) AS base
  FROM (SELECT DISTINCT month FROM placed) m CROSS JOIN scorecard_bins b WHERE b.feature IN {FEATURES}),
totals AS (SELECT *, sum(n) OVER (PARTITION BY month, feature) AS total, sum(base) OVER (PARTITION BY month, feature) AS base_total FROM shares)
SELECT month, feature, CAST(sum(n) AS BIGINT) AS applications, CAST(sum(n) FILTER (WHERE is_missing) AS BIGINT) AS missing,
  CASE WHEN max(base_total) > 0 THEN sum((greatest(n / total, 0.0001) - greatest(base / base_total, 0.0001))
    * ln(greatest(n / total, 0.0001) / greatest(base / base_total, 0.0001))) END AS psi
FROM totals GROUP BY month, feature"""

_SAME_CODE = "c.application_id = m.application_id AND c.family = m.family AND c.contract_code IS NOT DISTINCT FROM m.contract_code"

BUREAU_EXTRACT_AUDIT_SQL = f"""WITH ids AS (SELECT application_id FROM loan_applications UNION SELECT application_id FROM granted_contracts
  UNION SELECT application_id FROM contract_profiles),
months AS (SELECT p.*, CASE WHEN regexp_full_match(reference_year, '[0-9]{{4}}') AND regexp_full_match(reference_month, '0?[1-9]|1[0-2]')
  THEN make_date(reference_year::INT, reference_month::INT, 1) END AS period FROM contract_profiles p),
c AS (SELECT application_id, count(*) AS n, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM months m WHERE {_SAME_CODE})) AS alone
  FROM granted_contracts c GROUP BY ALL),
m AS (SELECT m.application_id, count(*) AS n, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM granted_contracts c WHERE {_SAME_CODE})) AS alone,
  count(*) FILTER (WHERE period IS NULL) AS undated, count(*) FILTER (WHERE period > a.as_of::DATE) AS future,
  count(*) FILTER (WHERE m.customer_id <> a.customer_id) AS others
  FROM months m LEFT JOIN loan_applications a USING (application_id) GROUP BY ALL),
codes AS (SELECT application_id, count(*) AS n FROM (SELECT application_id FROM granted_contracts WHERE contract_code IS NOT NULL
  GROUP BY application_id, family, contract_code HAVING count(*) > 1) GROUP BY ALL),
periods AS (SELECT application_id, count(*) AS n FROM (SELECT application_id FROM months WHERE contract_code IS NOT NULL AND period IS NOT NULL
  GROUP BY application_id, family, contract_code, period HAVING count(*) > 1) GROUP BY ALL)
SELECT application_id, application_id IN (SELECT application_id FROM loan_applications) AS known, coalesce(c.n, 0), coalesce(m.n, 0),
  coalesce(codes.n, 0), coalesce(c.alone, 0), coalesce(m.alone, 0), coalesce(periods.n, 0), coalesce(undated, 0), coalesce(future, 0), coalesce(others, 0)
FROM ids LEFT JOIN c USING (application_id) LEFT JOIN m USING (application_id) LEFT JOIN codes USING (application_id)
LEFT JOIN periods USING (application_id)"""


def _statistics(value: str, months: int) -> str:
    inside = f"FILTER (WHERE age <= {months})"
    rows = f"CASE WHEN count(*) {inside} > 0 THEN"
    return f"""avg({value}) {inside}, min({value}) {inside}, max({value}) {inside}, {rows} coalesce(sum({value}) {inside}, 0) END,
  {rows} count({value}) {inside} END, {rows} coalesce(sum({value}) {inside}, 0) / {months} END"""


CONTRACT_LOOKBACK_STATS_SQL = f"""WITH aged AS (SELECT tp.*, ceil((a.as_of::DATE - period) / 30.5) AS age
  FROM (WITH {extract.TYPED_PROFILES} SELECT * FROM tp) tp JOIN loan_applications a USING (application_id))
SELECT application_id, family, contract_code, {', '.join(_statistics(v, n) for v in ('residual_amount', 'status') for n in (4, 7, 10))}
FROM aged WHERE age BETWEEN 0 AND 10 GROUP BY application_id, family, contract_code"""


def _panel_statistics(value: str, present: str) -> str:
    return f"""SELECT application_id, {', '.join(_statistics(value, n) for n in (4, 7, 10))}
FROM ({extract.MONTHLY_PANEL_SQL}) WHERE {present} AND age BETWEEN 0 AND 10 GROUP BY application_id"""


OVERDRAFT_LOOKBACK_STATS_SQL = _panel_statistics("od_utl_rate", "od_lmt IS NOT NULL")
INSTALMENT_LOOKBACK_STATS_SQL = _panel_statistics("ins_mthly_pmt", "ins_mthly_pmt IS NOT NULL")

APPLICATION_OUTCOMES_SQL = f"""WITH {extract.TYPED_PROFILES}
SELECT a.application_id, a.customer_id, a.as_of, count(DISTINCT tp.period) AS observed_months, max(status) AS worst_group,
  min(tp.period) FILTER (WHERE status >= 3) AS first_bad_month, max(status) >= 3 AS bad
FROM loan_applications a LEFT JOIN tp ON tp.customer_id = a.customer_id AND status IS NOT NULL
  AND date_diff('month', a.as_of::DATE, tp.period) BETWEEN 1 AND 12
GROUP BY a.application_id, a.customer_id, a.as_of"""

LOAN_GROUP_MIGRATION_SQL = f"""WITH {extract.TYPED_PROFILES},
worst AS (SELECT application_id, family, contract_code, period, max(status) AS loan_group FROM tp
  WHERE contract_code IS NOT NULL AND period IS NOT NULL AND status IS NOT NULL GROUP BY ALL),
moves AS (SELECT b.period AS month, family, a.loan_group AS from_group, b.loan_group AS to_group, count(*) AS contracts
  FROM worst a JOIN worst b USING (application_id, family, contract_code) WHERE b.period = a.period + INTERVAL 1 MONTH GROUP BY ALL)
SELECT month, family, from_group, to_group, contracts, contracts / sum(contracts) OVER (PARTITION BY month, family, from_group) AS share FROM moves"""

SCORECARD_BACKTEST_SQL = f"""WITH outcomes AS ({APPLICATION_OUTCOMES_SQL}), odds AS ({extract.PREDICT_PROBABILITY_SQL}), scores AS ({extract.SCALE_SCORE_SQL}),
rated AS (SELECT date_trunc('month', as_of)::DATE AS month, bad, probability, score
  FROM outcomes JOIN odds USING (application_id) JOIN scores USING (application_id) WHERE bad IS NOT NULL),
pairs AS (SELECT b.month, avg(CASE WHEN b.score < g.score THEN 1.0 WHEN b.score = g.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM rated b JOIN rated g ON b.month = g.month AND b.bad AND NOT g.bad GROUP BY b.month),
shares AS (SELECT s.month, s.score, avg((r.score <= s.score)::INT) FILTER (WHERE r.bad) - avg((r.score <= s.score)::INT) FILTER (WHERE NOT r.bad) AS distance
  FROM (SELECT DISTINCT month, score FROM rated) s JOIN rated r ON r.month = s.month GROUP BY ALL)
SELECT month, count(*) AS applications, count(*) FILTER (WHERE bad) AS bads, sum(probability) AS expected_bads,
  (SELECT auc FROM pairs p WHERE p.month = r.month) AS auc, (SELECT max(abs(distance)) FROM shares s WHERE s.month = r.month) AS ks
FROM rated r GROUP BY month"""
