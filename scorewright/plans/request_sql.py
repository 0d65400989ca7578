"""Reference SQL (DuckDB dialect) for the JSON request jobs.

Written with DuckDB's own JSON functions, independently of the Spark schema
reading, so that the tests check the parsing as well as the arithmetic.
"""

from __future__ import annotations

from scorewright.features_spec import FAMILY_NODES

HISTORY_PATH = "$.pcb_info.pcb_output.CI_Req_Output.CreditHistory"


def _num(x: str) -> str:
    t = f"trim({x}, ' \t\r\n')"
    return (f"(CASE WHEN regexp_full_match({t}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END)")


def _local_datetime(x: str) -> str:
    pattern = ("[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
               "(\\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?")
    wall = f"replace(regexp_replace({x}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', ''), 'T', ' ')"
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN CAST({wall} AS TIMESTAMP) END)"


PARSED = f"""parsed AS (
  SELECT request_id, received_at, channel, payload,
         coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS valid
  FROM credit_requests),
kinds AS (
  SELECT *,
    CASE WHEN valid THEN json_extract_string(payload, '$.contract_info.customer_id') END
      AS customer_id,
    CASE WHEN valid THEN json_extract_string(payload, '$.contract_info.disbursed_time') END
      AS disbursed_time,
    CASE WHEN NOT valid THEN NULL
         WHEN json_type(payload, '{HISTORY_PATH}') IS NULL THEN 'absent'
         WHEN json_type(payload, '{HISTORY_PATH}') = 'NULL' THEN 'null'
         WHEN json_type(payload, '{HISTORY_PATH}') = 'ARRAY' THEN 'list'
         WHEN json_type(payload, '{HISTORY_PATH}') = 'OBJECT'
           THEN CASE WHEN len(json_keys(payload, '{HISTORY_PATH}')) = 0 THEN 'empty'
                     ELSE 'object' END
         ELSE 'null' END AS history
  FROM parsed),
reasons AS (
  SELECT *, CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT valid THEN 'bad_json'
                 WHEN history = 'list' THEN 'history_list' END AS reason
  FROM kinds),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
    FROM reasons) WHERE rn = 1),
good AS (SELECT * FROM firsts WHERE reason IS NULL)"""

FAMILIES = "fams AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT request_id, '{name}' AS family, "
    f"json_extract(payload, '{HISTORY_PATH}.Contract.{node}') AS node "
    f"FROM good WHERE history = 'object'"
    for name, node in FAMILY_NODES) + ")"

CONTRACT_DOCS = """gcs AS (
  SELECT request_id, family, json_extract(node, '$.GrantedContract') AS gc
  FROM fams WHERE node IS NOT NULL AND json_type(node) = 'OBJECT'),
docs AS (
  SELECT request_id, family, CAST(e.key AS INTEGER) AS seq, e.value AS c
  FROM gcs, json_each(gcs.gc) AS e WHERE json_type(gcs.gc) = 'ARRAY' AND e.type = 'OBJECT'
  UNION ALL
  SELECT request_id, family, 0 AS seq, gc AS c FROM gcs WHERE json_type(gc) = 'OBJECT'),
profile_lists AS (
  SELECT request_id, family, seq, json_extract_string(c, '$.CommonData.CBContractCode')
           AS contract_code, json_extract(c, '$.Profiles') AS pl
  FROM docs),
pdocs AS (
  SELECT request_id, family, seq, contract_code, CAST(e.key AS INTEGER) AS pos, e.value AS p
  FROM profile_lists, json_each(profile_lists.pl) AS e
  WHERE json_type(profile_lists.pl) = 'ARRAY' AND e.type = 'OBJECT'
  UNION ALL
  SELECT request_id, family, seq, contract_code, 0 AS pos, pl AS p
  FROM profile_lists WHERE json_type(pl) = 'OBJECT')"""


def _s(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


CONTRACTS = f"""ec AS (
  SELECT d.request_id, d.family, d.seq,
    {_s('c', '$.CommonData.CBContractCode')} AS contract_code,
    {_s('c', '$.CommonData.ContractPhase')} AS phase,
    {_s('c', '$.CommonData.TypeOfFinancing')} AS financing_type,
    {_num(_s('c', '$.CreditLimit'))} AS credit_limit,
    {_num(_s('c', '$.TotalAmount'))} AS total_amount,
    {_num(_s('c', '$.TotalNumberOfInstalments'))} AS total_terms,
    {_num(_s('c', '$.RemainingInstalmentsNumber'))} AS remaining_terms,
    {_num(_s('c', '$.RemainingInstalmentsAmount'))} AS remaining_amount,
    {_s('c', '$.CommonData.DateOfLastUpdate')} AS last_update,
    CAST(coalesce(n.n_profiles, 0) AS INTEGER) AS n_profiles
  FROM docs d LEFT JOIN (SELECT request_id, family, seq, count(*) AS n_profiles FROM pdocs
                         GROUP BY ALL) n USING (request_id, family, seq))"""

PROFILES = f"""ep AS (
  SELECT request_id, family, seq, pos, contract_code,
    {_s('p', '$.ReferenceYear')} AS reference_year,
    {_s('p', '$.ReferenceMonth')} AS reference_month,
    {_num(_s('p', '$.Status'))} AS status,
    {_num(_s('p', '$.ResidualAmount'))} AS residual_amount,
    {_num(_s('p', '$.Utilization'))} AS utilization,
    {_num(_s('p', '$.Granted'))} AS granted,
    {_s('p', '$.Default')} AS default_flag
  FROM pdocs)"""

SUMMARIES = f"""es AS (
  SELECT f.request_id, f.family, e.key AS item,
    {_num("CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') "
          "WHEN e.type = 'NULL' THEN NULL ELSE CAST(e.value AS VARCHAR) END")} AS value
  FROM fams f, json_each(json_extract(f.node, '$.Summary')) AS e
  WHERE f.node IS NOT NULL AND json_type(f.node, '$.Summary') = 'OBJECT')"""

APPLICATIONS = f"""ea AS (
  SELECT request_id, customer_id, received_at, {_local_datetime('disbursed_time')} AS as_of
  FROM good)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


READ_REPORTS_SQL = _with(PARSED) + """SELECT request_id, received_at, valid, customer_id,
  disbursed_time, history FROM kinds"""

DEDUPE_REQUESTS_SQL = """SELECT request_id, count(*) AS copies, min(received_at) AS first_received_at,
  max(received_at) AS last_received_at,
  count(DISTINCT payload) + max(CASE WHEN payload IS NULL THEN 1 ELSE 0 END) AS payloads
  FROM credit_requests GROUP BY request_id"""

QUARANTINE_BAD_REQUESTS_SQL = _with(PARSED) + """SELECT request_id, received_at, reason
  FROM firsts WHERE reason IS NOT NULL"""

EXTRACT_APPLICATIONS_SQL = _with(PARSED, APPLICATIONS) + "SELECT * FROM ea"

NORMALIZE_APPLICATION_TIMES_SQL = _with(PARSED, APPLICATIONS) + """SELECT g.request_id,
  g.disbursed_time, ea.as_of, strftime(ea.as_of, '%Y%m%d') AS day_key,
  ea.as_of IS NOT NULL AS parsed
  FROM good g JOIN ea USING (request_id)"""

FLATTEN_REPORT_SUMMARIES_SQL = _with(PARSED, FAMILIES, SUMMARIES) + "SELECT * FROM es"

EXTRACT_CONTRACTS_SQL = _with(PARSED, FAMILIES, CONTRACT_DOCS, CONTRACTS) + "SELECT * FROM ec"

EXTRACT_PROFILES_SQL = _with(PARSED, FAMILIES, CONTRACT_DOCS, PROFILES) + "SELECT * FROM ep"

INGEST_REQUESTS_TO_TABLES_SQL = _with(
    PARSED, APPLICATIONS, FAMILIES, CONTRACT_DOCS, CONTRACTS, PROFILES, SUMMARIES) + """
SELECT ea.request_id, ea.customer_id, ea.as_of,
  (SELECT count(*) FROM ec WHERE ec.request_id = ea.request_id) AS contracts,
  (SELECT count(*) FROM ep WHERE ep.request_id = ea.request_id) AS profiles,
  (SELECT count(*) FROM es WHERE es.request_id = ea.request_id) AS summary_items
FROM ea"""


def _as_bureau_tables() -> list[str]:
    """The unnested requests shaped as the flat extract (measures back to text)."""
    def txt(c: str) -> str:
        return f"CAST({c} AS VARCHAR) AS {c}"

    return [
        "loan_applications AS (SELECT request_id AS application_id, customer_id, as_of FROM ea)",
        "report_summaries AS (SELECT request_id AS application_id, family, item, "
        f"{txt('value')} FROM es)",
        "granted_contracts AS (SELECT request_id AS application_id, family, contract_code, "
        "phase, financing_type, " + ", ".join(txt(c) for c in (
            "credit_limit", "total_amount", "total_terms", "remaining_terms",
            "remaining_amount")) + ", last_update FROM ec)",
        "contract_profiles AS (SELECT request_id AS application_id, NULL AS customer_id, family, "
        "contract_code, reference_year, reference_month, " + ", ".join(txt(c) for c in (
            "status", "residual_amount", "utilization", "granted")) +
        ", CAST(NULL AS VARCHAR) AS guaranteed_amount, default_flag FROM ep)",
    ]


def _over_requests(extract_statement: str, columns: str) -> str:
    inner = extract_statement.removeprefix("WITH ")
    ctes = [PARSED, APPLICATIONS, FAMILIES, CONTRACT_DOCS, CONTRACTS, PROFILES, SUMMARIES,
            *_as_bureau_tables()]
    return ("SELECT " + columns + " FROM (WITH " + ",\n".join(ctes) + ",\n" + inner + ")")


def _request_statements():
    from scorewright.features_spec import FEATURES
    from scorewright.plans import extract_sql

    features = _over_requests(extract_sql.BUILD_FEATURE_TABLE_SQL,
                              "application_id AS request_id, " + ", ".join(FEATURES))
    scored = _over_requests(extract_sql.SCORE_EXTRACT_BATCH_SQL,
                            "application_id AS request_id, * EXCLUDE (application_id)")
    return features, scored


REQUEST_FEATURES_SQL, SCORE_REQUEST_BATCH_SQL = _request_statements()

CURRENT_CUSTOMER_SCORES_SQL = f"""WITH scored AS ({SCORE_REQUEST_BATCH_SQL}), sent AS ({EXTRACT_APPLICATIONS_SQL})
SELECT customer_id, request_id, as_of, probability, score, count(*) OVER (PARTITION BY customer_id) AS requests
FROM sent JOIN scored USING (request_id) WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY as_of DESC NULLS LAST, request_id DESC) = 1"""
