"""Mixes sources to target shares by weighted fair queueing.

Each source's documents stand in a shuffled order, up to ``most`` times over.
A document's virtual finish time is the source's words up to the middle of it,
divided by the source's target.  All sources are served in order of finish time
until the mix holds as many words as the input: a source is then near its target,
and a long document that crosses it is taken where that brings the source nearer.

Running totals come in two levels, over fixed hash buckets and inside each, so
no source, however large, is ordered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import WORD_PATTERN, materialised, row_version, text_of

ORDER_BITS = 12  # 4,096 buckets of the shuffled order
STEPS = 1024  # parts of the time in which the budget runs out


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text_of(text), F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """(source, source_size, target) of a table with one row (source, source_size) each.

    Sources in code-point order, null last, have the repeating ``weights`` and
    share the sum of all sizes.  No target exceeds ``most`` times its source's
    size; what is over goes to the others by weight.  With sources ordered by
    the level at which they fill up, the first one that stays below fixes the
    level of all after it."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    filled = F.lit(float(most)) * F.col("source_size")
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("filled").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("source_size").over(Window.partitionBy())
    return (sizes.withColumn("weight", F.get(cycle, position % len(weights)))
            .withColumns({"filled": filled, "full_at": filled / F.col("weight")})
            .withColumn("level", (total - full_before) / F.sum("weight").over(rest))
            .withColumn("level", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True)
                        .over(by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size", F.least("filled", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, key: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with mix_size (words), mix_source_size, mix_target and mix_copies.

    mix_copies, 0 to ``most``, says how often the mix takes the document.  The
    order depends on key and text alone, so reruns agree.  Texts without words
    are never taken; a null source is a source of its own.  All rows stay,
    repeated ones too, and an empty table stays empty.  Columns of ``docs`` that begin
    with mix_ are taken for those of an earlier mix and replaced."""
    docs = docs.drop(*[c for c in docs.columns if c.startswith("mix_")])
    order = F.xxhash64(F.col(key), row_version(text))
    rows = docs.withColumns({"mix_size": word_count(text), "mix_order": order,
                             "mix_bucket": F.shiftrightunsigned(order, 64 - ORDER_BITS)})
    parts = rows.groupBy(F.col(source).alias("source"), "mix_bucket").agg(F.sum("mix_size").alias("part"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")), weights, most)
    earlier = Window.partitionBy("source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("mix_before", F.coalesce(F.sum("part").over(earlier), F.lit(0))).join(
        targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source"))).select(
        F.col("source").alias("mix_source"), F.col("mix_bucket").alias("mix_start_bucket"), "mix_before",
        F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"))
    within = Window.partitionBy("mix_source", "mix_start_bucket").orderBy("mix_order", "mix_size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.join(starts, F.col(source).eqNullSafe(F.col("mix_source")) & (F.col("mix_bucket") == F.col("mix_start_bucket"))
                       ).withColumn("mix_words", F.col("mix_before") + F.sum("mix_size").over(within))
    finish = F.when((F.col("mix_size") > 0) & (F.col("mix_target") > 0), F.transform(
        F.sequence(F.lit(0), F.lit(most - 1)),
        lambda turn: (turn * F.col("mix_source_size") + F.col("mix_words") - F.col("mix_size") / 2) / F.col("mix_target")))
    timed = placed.withColumn("mix_finish", finish)
    last = _last_finish(timed.select("mix_size", F.explode("mix_finish").alias("finish")), most)
    copies = F.coalesce(F.size(F.filter("mix_finish", lambda t: t <= F.lit(last))), F.lit(0))
    return timed.withColumn("mix_copies", F.greatest(copies, F.lit(0))).select(
        *[F.col(f"`{c}`") for c in docs.columns], "mix_size", "mix_source_size", "mix_target", "mix_copies")


def _last_finish(turns: DataFrame, most: int) -> float:
    """Finish time up to which the turns fill the budget, the words of all documents.

    ``turns`` has (mix_size, finish), with ``most`` turns a document.  Each pass
    cuts the time in which the budget runs out into STEPS parts, so the driver
    sees STEPS sums at a time and no task has to order the turns."""
    turns = materialised(turns)
    words, low, high = turns.agg(F.sum("mix_size"), F.min("finish"), F.max("finish")).first()
    if words is None:
        return 0.0
    left, high = words / most, math.nextafter(high, math.inf)
    while True:
        width = (high - low) / STEPS
        if low + width <= low:
            return low
        step = F.least(F.floor((F.col("finish") - low) / width), F.lit(STEPS - 1))
        sums = turns.where((F.col("finish") >= low) & (F.col("finish") < high)).groupBy(
            step.alias("step")).agg(F.sum("mix_size").alias("words"), F.min("finish").alias("low"),
                                    F.max("finish").alias("high")).orderBy("step").collect()
        for row in sums:
            if row.words > left:
                break
            left -= row.words
            last = row.high
        else:
            return last
        if row.low == row.high:
            return math.nextafter(row.low, -math.inf)
        low, high = row.low, math.nextafter(row.high, math.inf)
