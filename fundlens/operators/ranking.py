"""Ranks over a whole table without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import written


def with_rank(df: DataFrame, measure: str, out: str, ranges: int = 256) -> DataFrame:
    """Add ``out``: 1 + the number of rows with a greater ``measure``, NULL without one.

    The distinct values are split into about equal ``ranges`` by approximate
    quantiles and counted there; a range then only needs the totals of those
    above it.  Equal values are counted once, however many rows hold them.
    ``df`` is computed once and stored."""
    stored = written(df, "ranked")
    values = stored.filter(F.col(measure).isNotNull()).groupBy(F.col(measure).alias("_value")).agg(
        F.count("*").alias("_rows"))
    bounds = values.agg(F.percentile_approx("_value", [i / ranges for i in range(1, ranges)])).first()[0] or []
    placed = values.withColumn("_range", F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: b < F.col("_value"))))
    above = F.coalesce(F.sum("_total").over(Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    totals = placed.groupBy("_range").agg(F.sum("_rows").alias("_total")).select("_range", above.alias("_above"))
    higher = F.coalesce(F.sum("_rows").over(Window.partitionBy("_range").orderBy(F.desc("_value")).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    ranks = placed.join(totals, "_range").select("_value", (1 + higher + F.col("_above")).cast("int").alias(out))
    return stored.join(ranks, F.col(measure) == F.col("_value"), "left").drop("_value")
