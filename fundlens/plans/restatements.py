"""Figures that companies changed after first reporting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.parsing import parse_ymd_date
from fundlens.operators.dedupe import keep_first
from fundlens.plans.facts import usable_facts

FIGURE = ["tag", "ddate", "qtrs"]


def find_restatements(raw_submissions: DataFrame, raw_facts: DataFrame) -> DataFrame:
    """First and latest value of every figure that two or more filings report differently.

    Only figures of the whole company count, so lines of a co-registrant are left out.
    Within a filing the last-seen line of a figure counts.  Filings are ordered by
    filing date, invalid ones first, then by adsh."""
    filings = keep_first(
        raw_submissions.select("adsh", F.col("cik").cast("bigint").alias("cik"), parse_ymd_date("filed").alias("filed"),
                               "quarter", F.col("line").cast("bigint").alias("line")),
        ["adsh"], ["quarter", "line"]).filter(F.col("cik").isNotNull()).select("adsh", "cik", "filed")
    valid, _ = usable_facts(raw_facts)
    reported = valid.filter(F.col("coreg").isNull()).groupBy("adsh", *FIGURE).agg(
        F.max_by("value", F.struct("quarter", "line")).alias("value"))
    order, report = F.struct("filed", "adsh"), F.struct("value", "adsh")
    figures = reported.join(filings, "adsh").groupBy("cik", *FIGURE).agg(
        F.min_by(report, order).alias("first"), F.max_by(report, order).alias("latest"),
        F.count("*").alias("filing_count"), F.min("value").alias("low"), F.max("value").alias("high"))
    first, latest = F.col("first.value").cast("double"), F.col("latest.value").cast("double")
    return figures.filter("low < high").select(
        "cik", *FIGURE, F.col("first.value").alias("first_value"), F.col("first.adsh").alias("first_adsh"),
        F.col("latest.value").alias("latest_value"), F.col("latest.adsh").alias("latest_adsh"), "filing_count",
        F.when(first != 0, (latest - first) / F.abs(first) * 100).alias("change_percent"))
