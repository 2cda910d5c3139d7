"""A Merkle manifest of a table: one digest that any change of any row changes.

Rows are leaves.  In every group (for instance a source) each run of ``arity``
neighbouring nodes has a parent, up to one node, the group's subroot; the subroots
form a tree of their own in the same way, whose top is the root.  A row's proof
is the list of its siblings from the bottom up: with it, anyone can compute the root
from that row alone and so check it without the rest of the table.

Each level is a self-join: a node computes the places of its siblings and looks them
up.  The first node of each run then emits the parent, so a level has 1/``arity`` of the
rows below it and all levels together cost little more than the first.  Every level is
stored, so a lost executor costs a part of one level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import materialised
from fundlens.llm.numbering import numbered


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values of a row, each written as ``-`` if null, else as its length in
    UTF-8 bytes, a colon and its text, so different rows are never written alike."""
    texts = [v.cast("string") for v in values]
    written = [F.when(t.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*written), 256))


def combined(*digests: Column) -> Column:
    """SHA-256 of digests written one after another as lower-case hex."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*digests))), 256))


def sibling_place(place: Column, offset: int, arity: int) -> Column:
    """Place of the node ``offset`` slots further in the same run, going round at its end."""
    if arity == 2:
        return place.bitwiseXOR(F.lit(1).cast("long"))
    slot = place % arity
    return place - slot + (slot + offset) % arity


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: combined(beside["left"], node, beside["right"]))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the digests that stand left and right of each in its run."""
    slot = F.col("at") % arity
    out = nodes
    for offset in range(1, arity):
        other = nodes.select(F.col("tree").alias("other_tree"), F.col("at").alias("other_at"),
                             F.col("digest").alias(f"other_{offset}"))
        out = out.join(other, F.col("tree").eqNullSafe(F.col("other_tree"))
                       & (sibling_place(F.col("at"), offset, arity) == F.col("other_at")), "left"
                       ).drop("other_tree", "other_at")
    nothing = F.lit(bytearray())
    by_slot = [F.coalesce(*[F.when((slot + o) % arity == s, F.col(f"other_{o}")) for o in range(1, arity)], nothing)
               for s in range(arity)]
    return out.withColumns({
        "left": F.concat(nothing, *[F.when(slot > s, by_slot[s]).otherwise(nothing) for s in range(arity)]),
        "right": F.concat(nothing, *[F.when(slot < s, by_slot[s]).otherwise(nothing) for s in range(arity)]),
    }).drop(*[f"other_{o}" for o in range(1, arity)])


def _grow(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, at, size, digest), the leaves' first."""
    levels, nodes = [], leaves
    left = leaves.agg(F.max("size")).first()[0] or 1
    while True:
        levels.append(materialised(_with_siblings(nodes, arity)))
        if left == 1:
            return levels
        left = -(-left // arity)
        nodes = levels[-1].where((F.col("size") > 1) & (F.col("at") % arity == 0)).select(
            "tree", F.expr(f"at div {arity}").alias("at"), F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
            combined(F.col("left"), F.col("digest"), F.col("right")).alias("digest"))


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, height, digest) of the last node of every tree."""
    return reduce(DataFrame.union, [level.where("size = 1").select("tree", F.lit(height).alias("height"), "digest")
                                    for height, level in enumerate(levels)])


def _proofs(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves' level with each leaf's ``top`` digest and ``proof``, carried down from
    ``tops`` (tree, height, digest, proof)."""
    above = None
    for height in reversed(range(len(levels))):
        begun = tops.where(F.col("height") == height).select(
            F.col("tree").alias("above_tree"), F.lit(0).cast("long").alias("above_at"), F.col("digest").alias("top"),
            F.col("proof").alias("above_proof"))
        level = levels[height].join(
            begun if above is None else above.union(begun),
            F.col("tree").eqNullSafe(F.col("above_tree")) & (F.expr(f"at div {arity}") == F.col("above_at")))
        own = F.array(F.struct("left", "right"))
        placed = level.withColumn("proof", F.when(F.col("size") > 1, F.concat(own, "above_proof"))
                                  .otherwise(F.col("above_proof")))
        above = placed.select(F.col("tree").alias("above_tree"), F.col("at").alias("above_at"), "top",
                              F.col("proof").alias("above_proof"))
    return placed


def prove_rows(leaves: DataFrame, group: str, key: str, leaf: str = "leaf", column: str = "merkle",
               arity: int = 3) -> DataFrame:
    """``leaves`` with one more column, a struct: subroot, root and proof of each row.

    ``leaf`` holds each row's digest (see :func:`row_digest`).  A group's rows stand in
    order of ``key``, rows with equal keys in order of their digests, nulls first; groups
    stand in order of their UTF-8 bytes, null first.  Equal rows are leaves of their
    own.  proof lists, from the bottom up, the digests left and right of the row's
    node, both empty where it is alone in its run; :func:`folded_root` turns it into the
    root.  The other columns travel through the shuffles, so leave texts out.  An
    empty table stays empty."""
    packed = materialised(leaves.select(F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row")).select(
        F.col("row")[group].cast("string").alias("tree"), F.col("row")[key].alias("key"),
        F.col("row")[leaf].alias("digest"), "row"))
    levels = _grow(numbered(packed, "tree", ["key", "digest"]).drop("key"), arity)

    subroots = materialised(_tops(levels))
    grouped = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "height", "digest")
    upper = _grow(numbered(grouped, "tree", ["name"]), arity)
    top = _tops(upper).first()
    root = F.lit(bytearray(top.digest) if top else None).cast("binary")
    no_proof = F.array().cast("array<struct<left: binary, right: binary>>")
    tops = materialised(_proofs(upper, _tops(upper).withColumn("proof", no_proof), arity).select(
        F.col("name").alias("tree"), "height", "digest", "proof"))

    found = _proofs(levels, tops, arity).select(
        "row", F.struct(F.col("top").alias("subroot"), root.alias("root"), "proof").alias("found"))
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c != column]
    return found.select(*kept, F.col("found").alias(column))
