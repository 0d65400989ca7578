"""Number and period reading agree with a plain Python reading of the same text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorewright.functions import profile_period, read_number

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

texts = st.one_of(
    st.from_regex(DECIMAL, fullmatch=True),
    st.sampled_from(["", "null", "nan", "inf", "Infinity", "1d", "0x10", "1,5", " 7 ", "\t3\n"]),
    st.text(max_size=6),
)


def expected_number(text):
    trimmed = text.strip(" \t\r\n")
    if not DECIMAL.fullmatch(trimmed):
        return None
    value = float(trimmed)
    return value if math.isfinite(value) else None


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=200, max_size=200))
def test_read_number_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r["i"]: r["x"] for r in df.select("i", read_number("t").alias("x")).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected_number(v), repr(v)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["2024", "1999", "24", "", "20x4", None]),
                          st.sampled_from(["1", "01", "9", "09", "10", "12", "0", "13", "",
                                           "001", None])), min_size=60, max_size=60))
def test_period_matches_python(spark, pairs):
    df = spark.createDataFrame([(i, y, m) for i, (y, m) in enumerate(pairs)],
                               "i int, y string, m string")
    got = {r["i"]: r["p"] for r in df.select("i", profile_period(F.col("y"), F.col("m"))
                                             .alias("p")).collect()}
    for i, (y, m) in enumerate(pairs):
        ok = (y is not None and re.fullmatch(r"[0-9]{4}", y)
              and m is not None and re.fullmatch(r"0?[1-9]|1[0-2]", m))
        assert got[i] == (dt.date(int(y), int(m), 1) if ok else None), (y, m)
