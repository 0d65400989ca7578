"""Bureau requests as JSON: parsing, de-duplication, and unnesting into tables.

A request row carries ``request_id``, ``received_at``, ``channel`` and the
JSON ``payload``.  The payload is read with an explicit schema.  Nodes that
may hold a list or a single object (``GrantedContract``, ``Profiles``) are
declared as text and split element by element (see ``json_nodes``), so one
bad element never hides its siblings.  Invalid payloads stay visible as rows
with ``valid = false``; nothing fails the job.

All outputs of ``unnest`` are keyed by ``request_id``.  After the
de-duplicating aggregate the rows are hash-partitioned by that id, and the
explodes and per-request aggregates that follow keep that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.features_spec import FAMILY_NODES
from scorewright.functions.dates import day_key, parse_local_datetime
from scorewright.functions.json_nodes import parse_children
from scorewright.functions.numbers import read_number

_S = T.StringType()

# The request envelope.  CI_Req_Output is a map so that an absent CreditHistory
# (no key) can be told apart from a JSON null (key with a null value).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("contract_info", T.StructType([
        T.StructField("customer_id", _S),
        T.StructField("disbursed_time", _S),
    ])),
    T.StructField("pcb_info", T.StructType([
        T.StructField("pcb_output", T.StructType([
            T.StructField("CI_Req_Output", T.MapType(_S, _S)),
        ])),
    ])),
    T.StructField("_corrupt_record", _S),
])

# One contract family: summary counters under any name, contracts as raw text.
_FAMILY = T.StructType([
    T.StructField("Summary", T.MapType(_S, _S)),
    T.StructField("GrantedContract", _S),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("Contract", T.StructType([
        T.StructField(node, _FAMILY) for _, node in FAMILY_NODES
    ])),
])

CONTRACT_SCHEMA = T.StructType([
    T.StructField("CommonData", T.StructType([
        T.StructField("CBContractCode", _S),
        T.StructField("ContractPhase", _S),
        T.StructField("TypeOfFinancing", _S),
        T.StructField("DateOfLastUpdate", _S),
    ])),
    T.StructField("CreditLimit", _S),
    T.StructField("TotalAmount", _S),
    T.StructField("TotalNumberOfInstalments", _S),
    T.StructField("RemainingInstalmentsNumber", _S),
    T.StructField("RemainingInstalmentsAmount", _S),
    T.StructField("Profiles", _S),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField(name, _S) for name in (
        "ReferenceYear", "ReferenceMonth", "Status", "ResidualAmount", "Utilization",
        "Granted", "Default")
])

# Enough of a profile to count the objects of a Profiles node.
PROFILE_COUNT_SCHEMA = T.StructType([T.StructField("ReferenceYear", _S)])

HISTORY_KEY = "CreditHistory"


def _elements(after: str) -> Column:
    """Elements of the list that the payload and ``after`` make, read as plain JSON; null if none."""
    text = F.concat(F.lit("["), "payload", F.lit(after))
    return F.size(F.from_json(text, "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Adds ``doc``, ``valid``, ``customer_id``, ``disbursed_time``, ``history_text``,
    ``history`` (its kind) and ``reason`` (why the request cannot be scored).

    ``valid`` means the payload is a JSON object.  A field of an unexpected
    type inside a valid object only nulls that field.
    """
    # One-row generators: without them, Spark parses the payload again in every filter.
    doc = F.from_json(F.col("payload"), ENVELOPE_SCHEMA)
    out = requests.withColumn("doc", F.explode_outer(F.array(doc)))
    d = F.col("doc")
    valid = (d.isNotNull()
             & (d["_corrupt_record"].isNull() | F.json_object_keys("payload").isNotNull())
             # One element of a list with and without a second, so nothing follows the object.
             & (_elements("]") == 1) & (_elements(",0]") == 2))
    ci = d["pcb_info"]["pcb_output"]["CI_Req_Output"]
    text = ci[HISTORY_KEY]
    trimmed = F.ltrim(text)
    kind = (F.when(~F.col("valid"), F.lit(None).cast("string"))
            .when(~F.coalesce(F.map_contains_key(ci, HISTORY_KEY), F.lit(False)), "absent")
            .when(text.isNull(), "null")
            .when(trimmed.startswith("["), "list")
            .when(F.size(F.json_object_keys(text)) == 0, "empty")
            .when(trimmed.startswith("{"), "object")
            .otherwise("null"))
    reason = (F.when(F.col("payload").isNull(), "null_payload")
              .when(~F.col("valid"), "bad_json")
              .when(F.col("history") == "list", "history_list"))
    out = (out.withColumn("valid", F.coalesce(valid, F.lit(False)))
            .withColumns({
                "customer_id": F.when(F.col("valid"), d["contract_info"]["customer_id"]),
                "disbursed_time": F.when(F.col("valid"), d["contract_info"]["disbursed_time"]),
                "history_text": F.when(F.col("valid"), text),
            })
            .withColumn("history", kind)
            .withColumn("reason", reason))
    parsed = [c for c in out.columns if c not in requests.columns]
    return out.select(*requests.columns, F.inline(F.array(F.struct(*parsed))))


def read_reports(requests: DataFrame) -> DataFrame:
    """Every received row with its validity, customer, raw time and history kind."""
    return parse_requests(requests).select("request_id", "received_at", "valid", "customer_id",
                                           "disbursed_time", "history")


def dedupe_report(requests: DataFrame) -> DataFrame:
    """Per request id: copies, first and last arrival, and distinct payload texts.

    Payload texts are compared by their SHA-256 digest, so copies of a large
    report shuffle 32 bytes each instead of the whole document.
    """
    digest = F.sha2(F.col("payload"), 256)
    per_text = (requests.groupBy("request_id", digest.alias("digest"))
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("received_at").alias("first_received_at"),
                     F.max("received_at").alias("last_received_at")))
    return per_text.groupBy("request_id").agg(
        F.sum("copies").alias("copies"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("payloads"),
    )


def first_copies(requests: DataFrame) -> DataFrame:
    """One row per request id: the copy received first (copies carry one payload).

    A map-side partial aggregate keeps one candidate per id and partition, so
    a request re-sent many times is reduced before it is shuffled.
    """
    first = F.min_by(F.struct("received_at", "channel", "payload"), F.col("received_at"))
    return (requests.groupBy("request_id").agg(first.alias("first"))
            .select("request_id", "first.received_at", "first.channel", "first.payload"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Requests that cannot be scored, with the reason and the payload as received."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("request_id", "received_at", "reason", "channel", "payload"))


def scorable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def applications(parsed: DataFrame) -> DataFrame:
    """request_id, customer_id, received_at and the parsed as-of time."""
    return scorable(parsed).select(
        "request_id", "customer_id", "received_at",
        parse_local_datetime(F.col("disbursed_time")).alias("as_of"))


def application_times(parsed: DataFrame) -> DataFrame:
    """request_id, raw disbursement time, parsed as-of, yyyyMMdd key, parsed flag."""
    as_of = parse_local_datetime(F.col("disbursed_time"))
    return (scorable(parsed).select("request_id", "disbursed_time", as_of.alias("as_of"))
            .withColumn("day_key", day_key("as_of"))
            .withColumn("parsed", F.col("as_of").isNotNull()))


def _families(parsed: DataFrame) -> DataFrame:
    """One row per request and family present: family name, Summary map, contracts text."""
    history = F.from_json(F.col("history_text"), HISTORY_SCHEMA)["Contract"]
    families = F.array(*[
        F.struct(F.lit(name).alias("family"), history[node].alias("node"))
        for name, node in FAMILY_NODES
    ])
    return (scorable(parsed).where(F.col("history") == "object")
            .select("request_id", F.explode(families).alias("f"))
            .where(F.col("f.node").isNotNull())
            .select("request_id", "f.family", "f.node.Summary", "f.node.GrantedContract"))


def summary_items(parsed: DataFrame) -> DataFrame:
    """One row per key of each family's Summary object: family, item, value (double)."""
    return (_families(parsed)
            .select("request_id", "family", F.explode("Summary").alias("item", "raw"))
            .select("request_id", "family", "item", read_number("raw").alias("value")))


def _contract_docs(parsed: DataFrame) -> DataFrame:
    """One row per contract object: family, position and parsed fields."""
    return (_families(parsed)
            .select("request_id", "family",
                    F.posexplode(parse_children(F.col("GrantedContract"), CONTRACT_SCHEMA))
                    .alias("seq", "c"))
            .where(F.col("c").isNotNull()))


def _profile_count(profiles_text: Column) -> Column:
    """Number of profile objects in the node."""
    children = parse_children(profiles_text, PROFILE_COUNT_SCHEMA)
    return F.size(F.filter(children, lambda p: p.isNotNull()))


def contracts(parsed: DataFrame) -> DataFrame:
    """Typed contract rows with their family, position and number of profiles."""
    c = F.col("c")
    return _contract_docs(parsed).select(
        "request_id", "family", "seq",
        c["CommonData"]["CBContractCode"].alias("contract_code"),
        c["CommonData"]["ContractPhase"].alias("phase"),
        c["CommonData"]["TypeOfFinancing"].alias("financing_type"),
        read_number(c["CreditLimit"]).alias("credit_limit"),
        read_number(c["TotalAmount"]).alias("total_amount"),
        read_number(c["TotalNumberOfInstalments"]).alias("total_terms"),
        read_number(c["RemainingInstalmentsNumber"]).alias("remaining_terms"),
        read_number(c["RemainingInstalmentsAmount"]).alias("remaining_amount"),
        c["CommonData"]["DateOfLastUpdate"].alias("last_update"),
        _profile_count(c["Profiles"]).alias("n_profiles"),
    )


def profiles(parsed: DataFrame) -> DataFrame:
    """Typed monthly rows carrying their contract's family, position and code."""
    c = F.col("c")
    rows = (_contract_docs(parsed)
            .select("request_id", "family", "seq",
                    c["CommonData"]["CBContractCode"].alias("contract_code"),
                    F.posexplode(parse_children(c["Profiles"], PROFILE_SCHEMA)).alias("pos", "p"))
            .where(F.col("p").isNotNull()))
    p = F.col("p")
    return rows.select(
        "request_id", "family", "seq", "pos", "contract_code",
        p["ReferenceYear"].alias("reference_year"),
        p["ReferenceMonth"].alias("reference_month"),
        read_number(p["Status"]).alias("status"),
        read_number(p["ResidualAmount"]).alias("residual_amount"),
        read_number(p["Utilization"]).alias("utilization"),
        read_number(p["Granted"]).alias("granted"),
        p["Default"].alias("default_flag"),
    )


@dataclass(frozen=True)
class RequestTables:
    """The bureau tables unnested from de-duplicated requests, keyed by request_id."""

    applications: DataFrame
    summaries: DataFrame
    contracts: DataFrame
    profiles: DataFrame
    quarantine: DataFrame


def unnest(first: DataFrame) -> RequestTables:
    """Tables of the first copies of requests (see ``first_copies``)."""
    parsed = parse_requests(first)
    return RequestTables(
        applications=applications(parsed),
        summaries=summary_items(parsed),
        contracts=contracts(parsed),
        profiles=profiles(parsed),
        quarantine=quarantine(parsed),
    )
