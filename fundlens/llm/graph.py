"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import discard, materialised


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: (node, component).

    ``links`` has two bigint columns; direction, repeats and self-links do not
    matter, and nodes without a link to another node are left out.  Alternates
    the large-star and small-star steps until the links no longer change.  Both
    steps reduce neighbours to a minimum before the shuffle, so a hub with many
    links costs no more than the links themselves."""
    a, b = (F.col(c) for c in links.columns)
    current = materialised(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                           .where("high > low").distinct())
    state = _state(current)
    while True:
        last, current = current, materialised(_small_star(_large_star(current)))
        discard(last)
        before, state = state, _state(current)
        if before == state:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Every node links its greater neighbours to its least neighbour."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links its lesser neighbours, and itself, to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return links.join(least, "high").where("low > least").select(
        F.col("low").alias("high"), F.col("least").alias("low")).union(least).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def sharing_buckets(members: DataFrame) -> DataFrame:
    """The stored rows of ``members`` (bucket, node ...) whose bucket holds another node too.

    A node is in a bucket once.  Most buckets hold a single node, so this leaves few rows."""
    others = F.count("*").over(Window.partitionBy("bucket"))
    return materialised(members.withColumn("n", others).where("n > 1").drop("n"), parts_by="bucket")


def linked_groups(together: DataFrame, verified: Callable[[DataFrame], DataFrame], near: Callable[[Column, Column], Column],
                  narrowed: Callable[[DataFrame], DataFrame] = lambda apart: apart) -> DataFrame:
    """Connected components over the similar pairs among candidates that share a bucket.

    ``together``, from ``sharing_buckets``, has bucket, node (bigint), mark, a value of the
    node, and copies, how often the node occurs.  ``near`` compares two marks, and ``verified``
    keeps the similar ones of pairs (a, b).

    First every node is compared with the most frequent node of its buckets, as edited
    copies resemble their original more than each other; that takes one comparison a
    member.  Only nodes of one bucket that are still apart are then compared with each
    other, so no link is lost.  ``narrowed`` may split their buckets before, as long as
    similar nodes still share one; it gets and returns bucket, node, mark and component."""
    hubs = together.groupBy("bucket").agg(F.min(F.struct((-F.col("copies")).alias("order"), "node", "mark")).alias("hub"))
    stars = together.join(hubs, "bucket").where(
        (F.col("node") != F.col("hub.node")) & near(F.col("mark"), F.col("hub.mark"))).select(
        F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()
    links = materialised(verified(stars))
    groups = connected_components(links)
    apart = together.drop("copies").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = apart.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("bucket")
    mixed = materialised(apart.join(mixed, "bucket"))
    discard(together)
    apart = narrowed(mixed)
    one, two = apart.alias("one"), apart.alias("two")
    pairs = one.join(two, (F.col("one.bucket") == F.col("two.bucket")) & (F.col("one.component") < F.col("two.component"))
                     & near(F.col("one.mark"), F.col("two.mark"))).select(
        F.least("one.node", "two.node").alias("a"), F.greatest("one.node", "two.node").alias("b")).distinct()
    more = materialised(verified(pairs))
    discard(mixed)
    if more.head(1):
        groups = connected_components(links.union(more))
    discard(links, more)
    return groups
