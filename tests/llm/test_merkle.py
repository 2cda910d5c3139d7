"""The Merkle manifest against a tree built in plain Python, and its power to find changes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fundlens.llm.merkle import folded_root, prove_rows, row_digest

# The columns beside doc_id, source and text have names that the operator uses itself.
SCHEMA = "doc_id bigint, source string, text string, tree string, at string, row int, merkle string"


def made_rows():
    """Made-up rows: one large source, a null one, ties, equal rows, null ids and null texts."""
    rows = [(i, "big", f"text {i} é", "t", "a", i, "m") for i in range(28)]
    rows += [(i, "Z", None if i % 2 else "", None, None, None, None) for i in range(5)]
    rows += [(3, "ä", "one", "", "", 1, ""), (9, None, "x", "", "", 2, ""), (None, None, None, "", "", 3, "")]
    return rows + [rows[7], rows[7], (7, "big", "another text of that id", "", "", 4, "")]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(nodes, arity):
    """(root, proofs) of a list of digests."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), arity):
            run = nodes[start:start + arity]
            for i in range(len(run)):
                for member in under[start + i]:
                    proofs[member].append(("".join(run[:i]), "".join(run[i + 1:])))
        under = [sum(under[i:i + arity], []) for i in range(0, len(nodes), arity)]
        nodes = [sha(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], proofs


def expected(rows, arity):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {name: [r[2] for r in sorted(groups[name])] for name in names}
    lower = {name: tree(leaves[name], arity) for name in names}
    root, upper = tree([lower[name][0] for name in names], arity)
    return sorted((digest, lower[name][0], root, tuple(proof + above)) for name, above in zip(names, upper)
                  for digest, proof in zip(leaves[name], lower[name][1]))


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_proofs_equal_a_plain_tree(spark, arity):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("leaf", row_digest(*map(F.col, ("doc_id", "source", "text"))))
    proven = prove_rows(docs, "source", "doc_id", arity=arity)
    assert proven.columns == [c for c in docs.columns if c != "merkle"] + ["merkle"]
    got = proven.withColumn("folded", folded_root(F.col("leaf"), F.col("merkle.proof"))).collect()
    assert sorted((r.leaf.hex(), r.merkle.subroot.hex(), r.merkle.root.hex(),
                   tuple((p.left.hex(), p.right.hex()) for p in r.merkle.proof)) for r in got) == expected(rows, arity)
    assert all(r.folded == r.merkle.root for r in got)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(made_rows(), SCHEMA).withColumns({
        "leaf": row_digest(F.col("doc_id"), F.col("text")), "changed": row_digest(F.col("doc_id"), F.concat("text", F.lit(" ")))})
    proven = prove_rows(docs, "source", "doc_id").where("text is not null")
    same = folded_root(F.col("changed"), F.col("merkle.proof")) == F.col("merkle.root")
    assert proven.where(same).count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", row_digest(F.col("text")))
    assert prove_rows(docs, "source", "doc_id").collect() == []
