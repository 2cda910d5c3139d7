"""Literal catalogue values as single SQL expressions.

A literal array or map assembled from one ``F.lit`` per element costs one
round trip to the JVM per element and per wrapping call; a catalogue of a
few hundred entries then takes seconds to build before Spark plans anything.
The helpers here render the whole literal as one SQL expression, parsed in a
single call and constant-folded by the optimizer like any literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(value: str) -> str:
    """``value`` as a quoted Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_value(value) -> str:
    """A Python scalar, list (array) or dict (struct with those field names)
    rendered as a Spark SQL literal expression."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return repr(value) + "D"
    if isinstance(value, str):
        return sql_string(value)
    if isinstance(value, dict):
        return "named_struct(" + ", ".join(f"{sql_string(k)}, {sql_value(v)}" for k, v in value.items()) + ")"
    if isinstance(value, (list, tuple)):
        return "array(" + ", ".join(sql_value(v) for v in value) + ")"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literal_array(values: list, element_type: str = "string") -> Column:
    """A literal ``array<element_type>`` column holding ``values`` in order."""
    return F.expr(f"CAST({sql_value(list(values))} AS array<{element_type}>)")


def literal_map(entries: dict, value_type: str) -> Column:
    """A literal ``map<string, value_type>`` column; keys keep insertion order."""
    if not entries:
        return F.expr(f"CAST(map() AS map<string, {value_type}>)")
    body = ", ".join(f"{sql_string(k)}, {sql_value(v)}" for k, v in entries.items())
    return F.expr(f"CAST(map({body}) AS map<string, {value_type}>)")
