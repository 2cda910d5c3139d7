"""Pick one row per key by an explicit order.

Winners are chosen with ``max_by``/``min_by`` over a struct of the ordering
columns, never with ``first``/``last``/``dropDuplicates``, whose result depends
on partition order.  As aggregates they combine map-side, so a hot key is
reduced in every map task before the shuffle instead of landing whole on one
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: list) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*cols)


def keep_last(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple."""
    payload = [c for c in df.columns if c not in key]
    row = F.struct(*[F.col(c) for c in payload])
    out = df.groupBy(*key).agg(F.max_by(row, _order_struct(order)).alias("_w"))
    return out.select(*key, *[F.col("_w")[c].alias(c) for c in payload]).select(*df.columns)


def keep_first(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple."""
    payload = [c for c in df.columns if c not in key]
    row = F.struct(*[F.col(c) for c in payload])
    out = df.groupBy(*key).agg(F.min_by(row, _order_struct(order)).alias("_w"))
    return out.select(*key, *[F.col("_w")[c].alias(c) for c in payload]).select(*df.columns)
