"""Column-expression helpers built from Spark's built-in functions.

Everything here returns a ``Column``; nothing evaluates in Python, so the
expressions stay inside whole-stage code generation.
"""

from fundlens.functions.parsing import (
    blank_to_null,
    parse_decimal,
    parse_decimal_rounded,
    parse_iso_date,
    parse_ymd_date,
    parse_year,
    parse_whole_number,
    strip_thousands,
)

__all__ = [
    "blank_to_null",
    "parse_decimal",
    "parse_decimal_rounded",
    "parse_iso_date",
    "parse_ymd_date",
    "parse_year",
    "parse_whole_number",
    "strip_thousands",
]
