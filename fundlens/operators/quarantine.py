"""Split rows into valid rows and rejected rows that carry a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reject_reason(rules: list[tuple[str, Column]]) -> Column:
    """First matching reason of ``rules`` ((reason, is_bad) pairs), else NULL."""
    expr = F.lit(None).cast("string")
    for reason, bad in reversed(rules):
        expr = F.when(F.coalesce(bad, F.lit(True)), F.lit(reason)).otherwise(expr)
    return expr


def split_valid(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, rows failing one with ``reject_reason``)."""
    tagged = df.withColumn("reject_reason", reject_reason(rules))
    valid = tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.filter(F.col("reject_reason").isNotNull())
    return valid, rejected


def missing(*cols: str) -> list[tuple[str, Column]]:
    """Rules rejecting rows where any of ``cols`` is NULL, one reason per column."""
    return [(f"missing {c}", F.col(c).isNull()) for c in cols]


def outcome_counts(df: DataFrame, outcome: str) -> DataFrame:
    """Count rows per outcome value: a run summary of processed, skipped, failed."""
    return df.groupBy(outcome).agg(F.count(F.lit(1)).alias("count"))
