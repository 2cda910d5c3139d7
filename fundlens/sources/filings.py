"""Quarterly filing dumps: the filing list (``sub.txt``) and tagged numeric
facts (``num.txt``) of each ``YYYYqN`` folder.

Stored tables keep every line as text plus its ``quarter`` and ``line``; the
readers here cast types.  ``quarter_folders`` reads the landed text files into
the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import blank_to_null, parse_decimal_rounded, parse_ymd_date

SUBMISSION_FIELDS = ["adsh", "cik", "name", "form", "period", "fy", "fp", "filed"]
FACT_FIELDS = ["adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value", "footnote"]


def read_submissions(raw: DataFrame) -> DataFrame:
    """Typed filing lines with a company id; duplicates are kept.

    period and filed are parsed from ``yyyyMMdd``; impossible dates are NULL."""
    return raw.filter(F.col("cik").isNotNull()).select(
        "adsh", F.col("cik").cast("bigint").alias("cik"), "name", "form",
        parse_ymd_date("period").alias("period"), F.col("fy").cast("int").alias("fy"), "fp",
        parse_ymd_date("filed").alias("filed"), "quarter", F.col("line").cast("bigint").alias("line"))


def read_numeric_facts(raw: DataFrame) -> DataFrame:
    """Typed fact lines: value as decimal(28,4) rounded half-even (scientific
    notation accepted, junk NULL), ddate from ``yyyyMMdd``, empty coreg and
    footnote NULL."""
    return raw.select(
        "adsh", "tag", "version", blank_to_null("coreg").alias("coreg"),
        parse_ymd_date("ddate").alias("ddate"), F.col("qtrs").cast("int").alias("qtrs"), "uom",
        parse_decimal_rounded("value", 4, 28).alias("value"), blank_to_null("footnote").alias("footnote"),
        "quarter", F.col("line").cast("bigint").alias("line"))


def read_quarters(submissions: DataFrame, facts: DataFrame, quarters: list[str] | None = None) -> DataFrame:
    """Quarter folders holding both files, with their input row counts."""
    subs = submissions.groupBy("quarter").agg(F.count(F.lit(1)).alias("submission_rows"))
    nums = facts.groupBy("quarter").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = subs.join(nums, "quarter", "inner")
    if quarters is not None:
        out = out.filter(F.col("quarter").isin(list(quarters)))
    return out.select("quarter", F.col("submission_rows").cast("bigint"), F.col("fact_rows").cast("bigint"))
