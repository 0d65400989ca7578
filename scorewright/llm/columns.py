"""Column expressions that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """``value``, worked out once per row.

    Spark would work out a plain column again for every row that a later explode makes
    of this one, and again in every filter on it.
    """
    return F.explode_outer(F.array(value))


def text_key() -> Column:
    """With a document's id, tells apart rows of different ``text``."""
    return F.xxhash64("text", F.length("text"))
