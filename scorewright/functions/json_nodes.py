"""JSON nodes that hold either a list or a single object.

Bureau reports send ``GrantedContract`` and ``Profiles`` as a list, a single
object, ``[]``, ``null`` or not at all.  Inside a larger schema, an array field
silently turns the single-object case into null, so such a node is declared as
text and parsed on its own: ``from_json`` with an array-of-struct schema reads
a list and, at the top level, reads a single object as a one-element list.  A
list holding a non-object element (a number, a string, a list) makes that parse
null as a whole; only then is the node split into element texts and every
element parsed on its own, so one bad element never hides its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def element_texts(raw: Column) -> Column:
    """array<string> of the node's element texts; null or no node gives [].

    A single object becomes a one-element array.  Elements keep their list
    positions; null elements stay null so the caller can skip them.
    """
    text = F.trim(raw)
    as_list = F.when(text.startswith("["), text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    parsed = F.from_json(as_list, "array<string>")
    return F.coalesce(parsed, F.array().cast("array<string>"))


def is_object_text(text: Column) -> Column:
    """True for the text of a JSON object."""
    return F.coalesce(F.trim(text).startswith("{"), F.lit(False))


def parse_children(raw: Column, schema: T.StructType) -> Column:
    """array<struct> of the node's children, keeping list positions.

    Null, ``[]`` or no node gives an empty array; an element that is not an
    object is a null entry, which callers skip.
    """
    whole = F.from_json(raw, T.ArrayType(schema))
    one_by_one = F.transform(element_texts(raw),
                             lambda t: F.when(is_object_text(t), F.from_json(t, schema)))
    return F.coalesce(whole, one_by_one)
