"""Operators over a keyed time-series panel (one row per entity and year).

All of them partition by the entity column only, so a screen that chains a
latest-year window, record highs and a per-entity aggregate plans as one
shuffle on the entity.  A panel holds one row per entity-year, so a single
entity's partition is bounded by its number of years, never by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest_window(panel: DataFrame, entity: str = "cik", year: str = "year", n: int = 5,
                       max_col: str = "max_year") -> DataFrame:
    """Keep each entity's rows whose year lies in ``max-n+1 .. max`` of that entity.

    A gap in the calendar shrinks the window rather than reaching back further."""
    w = Window.partitionBy(entity)
    return (panel.withColumn(max_col, F.max(year).over(w))
            .filter(F.col(year) >= F.col(max_col) - (n - 1)))


def with_prior_max(df: DataFrame, metric: str, entity: str = "cik", order: str = "year",
                   out: str | None = None) -> DataFrame:
    """Add the max of ``metric`` over all earlier rows of the entity (NULLs ignored)."""
    w = Window.partitionBy(entity).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out or f"prior_max_{metric}", F.max(metric).over(w))


def is_record(metric: str, prior: str, first_positive_counts: bool = False) -> Column:
    """Record high: strictly above every earlier non-NULL value.  With
    ``first_positive_counts`` the first non-NULL value is a record when positive."""
    m, p = F.col(metric), F.col(prior)
    rec = m.isNotNull() & p.isNotNull() & (m > p)
    if first_positive_counts:
        rec = rec | (m.isNotNull() & p.isNull() & (m > 0))
    return F.coalesce(rec, F.lit(False))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false; typed bigint."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def value_at(year_col: str, year_value: Column, metric: str) -> Column:
    """Largest ``metric`` among rows whose year equals ``year_value`` (aggregate)."""
    return F.max(F.when(F.col(year_col) == year_value, F.col(metric)))


def latest_value(metric: str, year: str = "year") -> Column:
    """``metric`` of the row with the greatest year, NULL included (aggregate)."""
    return F.max_by(F.col(metric), F.col(year))


def history_coverage(panel: DataFrame, n: int = 5, entity: str = "cik", year: str = "year") -> DataFrame:
    """Entities with at least ``n`` distinct years, with their latest year."""
    return (panel.filter(F.col(year).isNotNull())
            .groupBy(entity)
            .agg(F.max(year).cast("int").alias("max_year"), F.countDistinct(year).cast("bigint").alias("year_count"))
            .filter(F.col("year_count") >= n))


def latest_valid_rows(df: DataFrame, entity: str, order: str, required: list[str], n: int) -> DataFrame:
    """Drop rows missing any ``required`` metric, keep each entity's latest ``n``
    and add ``valid_rows`` (how many survived, capped at n) for a completeness test.

    Unlike :func:`with_latest_window` this reaches back across gaps.  Spark
    plans ``row_number() <= n`` as a per-partition group limit."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    w = Window.partitionBy(entity).orderBy(F.col(order).desc())
    ranked = df.filter(cond).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return ranked.withColumn("valid_rows", F.count(F.lit(1)).over(Window.partitionBy(entity))).drop("_rn")
