"""Numbers the rows of every group in order, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import materialised

_TASK_SHIFT = 33  # monotonically_increasing_id holds the task's number above this bit


def numbered(rows: DataFrame, group: str, order: list[str], at: str = "at", size: str = "size") -> DataFrame:
    """``rows`` with each row's place in its group (``at``, from 0 without gaps) and the group's ``size``.

    Rows are ranged over tasks by group and order, sorted there and stored; only the
    counts of each task are added up, so no task sees more than its range.  Null is
    a group of its own and comes first in an order.  Rows that are equal in group
    and order take neighbouring places and may lie in several tasks.  ``rows`` is read
    twice: pass a stored table if it is costly."""
    ranged = rows.withColumn("tie", F.rand(0)).repartitionByRange(group, *order, "tie").sortWithinPartitions(
        group, *order, "tie").drop("tie")
    stored = materialised(ranged.withColumn("row_id", F.monotonically_increasing_id()))
    task = F.shiftright("row_id", _TASK_SHIFT)
    counts = stored.groupBy(F.col(group).alias("counted"), task.alias("counted_task")).agg(
        F.count("*").alias("n"), F.min("row_id").alias("first_id"))
    everything = Window.partitionBy("counted")
    before = everything.orderBy("counted_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("counted", "counted_task", F.sum("n").over(everything).alias(size),
                           (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_id")).alias("shift"))
    return stored.join(starts, F.col(group).eqNullSafe(F.col("counted")) & (task == F.col("counted_task"))).select(
        *[F.col(f"`{c}`") for c in rows.columns], (F.col("row_id") + F.col("shift")).alias(at), size)
