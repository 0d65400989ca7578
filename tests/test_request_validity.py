"""Only whole JSON objects are valid requests."""

from __future__ import annotations

import pytest

from scorewright.operators.requests import parse_requests

OBJECT = '{"contract_info": {"customer_id": 7}}'
INVALID = [OBJECT + "]", OBJECT + "] xyz", "{'a': 1}", '{"a": NaN}', '{"a": -Infinity}', OBJECT + "," + OBJECT, OBJECT + " 1", OBJECT[:-1],
           "[" + OBJECT + "]", "", " ", "null", "1", '"text"', None]
VALID = [OBJECT, f" \n{OBJECT}\t", "{}", '{"contract_info": "text"}', '{"a": [1, {"b": "]"}], "c": "\'NaN"}']


@pytest.mark.parametrize("payloads, valid", [(INVALID, False), (VALID, True)])
def test_validity(spark, payloads, valid):
    frame = spark.createDataFrame(list(enumerate(payloads)), "request_id long, payload string")
    found = parse_requests(frame).collect()
    assert {r.payload: r.valid for r in found} == dict.fromkeys(payloads, valid)
    reasons = {r.reason for r in found}
    assert reasons == ({None} if valid else {"bad_json", "null_payload"})
