"""How far the sources of a language use its words differently.

Every source of a language, and the language as a whole, gives each term a smoothed share.
Two shares p and q of a term differ by (p - q)^2 / (p + q); summed over all terms this
compares two sources, and for single terms it shows which ones a source overuses.

The counts form a matrix per language with a row for each source and a column for each term,
mostly zeros.  It is cut into tiles, which spread over the cluster, and each tile into
quadrants of quadrants.  Two sources are compared by going down both their quadrants at once,
but only where one of them has counts.  Where neither has any, all terms differ by the same
amount, so those are not visited: their number times that amount is added at the end.

All arithmetic is on integers, so results are exact and reruns agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import materialised
from fundlens.llm.numbering import numbered

UNIT = 1_000_000_000  # shares are counted in billionths
TILE = 256  # rows and columns of a tile
LEAF = 8  # rows and columns of the smallest quadrants
_AT_ONCE = 1024  # leaves compared in one step

_SPLIT = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_SPLIT).split()


def _count(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, n_docs) of a task's documents, at most about ``most`` rows at a time."""
    times: dict[tuple, Counter] = {}
    docs: dict[tuple, Counter] = {}
    room = most

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[group][term]) for group, found in times.items() for term, n in found.items()]
        kinds = [("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("n_docs", pa.int64())]
        columns = [pa.array(list(column), kind) for column, (_, kind) in zip(zip(*rows), kinds)]
        columns[2] = columns[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, names=[name for name, _ in kinds])

    for batch in batches:
        for lang, source, text in zip(*[batch.column(i).to_pylist() for i in range(3)]):
            words, group = terms(text), (lang, source)
            distinct = set(words)
            times.setdefault(group, Counter()).update(words)
            docs.setdefault(group, Counter()).update(distinct)
            room -= len(distinct)
            if room <= 0:
                held = sum(map(len, times.values()))
                if 2 * held > most:
                    yield counted()
                    times.clear()
                    docs.clear()
                    held = 0
                room = most - held
    if any(times.values()):
        yield counted()


def _share(n: str, total: str, n_terms: str) -> Column:
    """Smoothed share of a term in billionths, at least 1; null where there are no terms."""
    return F.expr(f"1 + cast({n} + 2 as decimal(20, 0)) * cast({UNIT} as decimal(10, 0)) "
                  f"div nullif(cast({total} + 2 * {n_terms} as decimal(20, 0)), 0)")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _quadrants(full: np.ndarray) -> list[np.ndarray]:
    """Which quadrants of a tile hold anything: one array a level, the whole tile first."""
    side = len(full) // LEAF
    levels = [full.reshape(side, LEAF, side, LEAF).any((1, 3))]
    while side > 1:
        side //= 2
        levels.append(levels[-1].reshape(side, 2, side, 2).any((1, 3)))
    return levels[::-1]


def _leaves(left: list[np.ndarray], right: list[np.ndarray], same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (left row, right row, column) of the smallest quadrants where either side holds anything.

    Both trees are descended together.  With ``same`` sides each pair of rows comes once."""
    places = np.zeros((3, 1), int)
    children = np.indices((2, 2, 2)).reshape(3, 1, 8)
    for level, (a, b) in enumerate(zip(left, right)):
        if level:
            places = (2 * places[:, :, None] + children).reshape(3, -1)
        i, j, c = places
        places = places[:, (a[i, c] | b[j, c]) & ((i <= j) | (not same))]
    return tuple(places)


def compare_rows(left: np.ndarray, right: np.ndarray, left_full: np.ndarray, right_full: np.ndarray, width: int,
                 same: bool) -> tuple[np.ndarray, np.ndarray]:
    """For all pairs of rows of two tiles of shares: the sum of differences over the visited
    columns, and how many those are.

    ``full`` tells where a tile has counts; the first ``width`` columns exist."""
    side = len(left) // LEAF
    i, j, c = _leaves(_quadrants(left_full), _quadrants(right_full), same)
    left, right = (t.reshape(side, LEAF, side, LEAF).swapaxes(1, 2) for t in (left, right))
    total = np.zeros((side, side, LEAF, LEAF), np.int64)
    for start in range(0, len(i), _AT_ONCE):
        at = slice(start, start + _AT_ONCE)
        p, q = left[i[at], c[at]][:, :, None], right[j[at], c[at]][:, None]
        np.add.at(total, (i[at], j[at]), ((p - q) ** 2 // (p + q)).sum(-1))
    visited = np.zeros((side, side), np.int64)
    np.add.at(visited, (i, j), np.clip(width - c * LEAF, 0, LEAF))
    return total.swapaxes(1, 2).reshape(side * LEAF, -1), visited.repeat(LEAF, 0).repeat(LEAF, 1)


def _compare_tiles(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """(lang, a, b, value, visited) of all pairs of sources a < b in two tiles of one column range.

    ``cells`` has (row, column, share, n_terms); column -1 gives the row's share of absent terms."""
    lang, first, second, across = key
    width = min(TILE, int(cells.n_terms.iloc[0]) - across * TILE)
    row, column, share = (cells[c].to_numpy() for c in ("row", "column", "share"))
    sides = []
    for tile in (first, second):
        shares, full = np.ones((TILE, TILE), np.int64), np.zeros((TILE, TILE), bool)
        here = row // TILE == tile
        absent, present = here & (column < 0), here & (column >= 0)
        shares[row[absent] % TILE, :width] = share[absent][:, None]
        at = row[present] % TILE, column[present] % TILE
        shares[at], full[at] = share[present], True
        sides.append((shares, full, np.unique(row[absent])))
    (left, left_full, left_rows), (right, right_full, right_rows) = sides
    value, visited = compare_rows(left, right, left_full, right_full, width, first == second)
    a, b = (x.ravel() for x in np.meshgrid(left_rows, right_rows, indexing="ij"))
    a, b = a[a < b], b[a < b]
    at = a % TILE, b % TILE
    return pd.DataFrame({"lang": lang, "a": a, "b": b, "value": value[at], "visited": visited[at]})


def compare_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``docs``.

    Part ``pair`` compares the source with each other source of the language (item).  Part
    ``term`` lists the ``top`` terms that it uses more than the language as a whole.  Terms need
    ``min_docs`` documents of the language; higher values are greater differences.  Null lang,
    source and text are read as empty, repeated rows count as often as they occur, and sources
    without any term are compared too.  An empty table gives no rows."""
    plain = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = materialised(plain.mapInArrow(_count, "lang string, source string, term string, n long, n_docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), (-F.sum("n_docs")).alias("rarity")).where(
        F.col("rarity") <= -min_docs)
    # Frequent terms and large sources come first, so what is empty lies together.
    columns = materialised(numbered(kept, "lang", ["rarity", "term"], "column", "n_terms"))
    languages = columns.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.max("n_terms").alias("n_terms"))
    cells = materialised(counts.drop("n_docs").join(columns.select("lang", "term", "lang_n", "column"), ["lang", "term"]))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = plain.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        languages, "lang", "left").fillna(0, ["total", "lang_total", "n_terms"]).withColumns(
        {"smallness": -F.col("total"), "absent": F.coalesce(_share("0", "total", "n_terms"), F.lit(1).cast("long"))})
    rows = materialised(numbered(groups, "lang", ["smallness", "source"], "row", "n_rows"))
    priced = cells.join(rows, ["lang", "source"]).withColumns(
        {"share": _share("n", "total", "n_terms"), "lang_share": _share("lang_n", "lang_total", "n_terms")})
    pairs = _source_pairs(priced, rows)
    overused = priced.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("share", "lang_share").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(overused.withColumn("rank", rank).where(F.col("rank") <= top))


def _source_pairs(priced: DataFrame, rows: DataFrame) -> DataFrame:
    """(lang, source, part, item, value) of each two sources of a language, both ways."""
    place = ["lang", "row", "n_rows", "n_terms"]
    absent = rows.where("n_terms > 0").select(
        *place, F.lit(-1).cast("long").alias("column"), F.col("absent").alias("share"),
        F.explode(F.expr(f"sequence(0, (n_terms - 1) div {TILE})")).alias("across"))
    tiles = priced.select(*place, "column", "share", F.expr(f"`column` div {TILE}").alias("across")).unionByName(absent)
    own, other = F.expr(f"`row` div {TILE}"), F.col("other")
    met = tiles.withColumn("other", F.explode(F.expr(f"sequence(0, (n_rows - 1) div {TILE})"))).withColumns(
        {"first": F.least(own, other), "second": F.greatest(own, other)})
    compared = met.groupBy("lang", "first", "second", "across").applyInPandas(
        _compare_tiles, "lang string, a long, b long, value long, visited long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"), F.sum("visited").alias("visited"))
    a = rows.select("lang", "n_terms", F.col("row").alias("a"), F.col("source").alias("a_source"), F.col("absent").alias("p"))
    b = rows.select("lang", F.col("row").alias("b"), F.col("source").alias("b_source"), F.col("absent").alias("q"))
    both = a.join(b, "lang").where("a < b").join(compared, ["lang", "a", "b"], "left").fillna(0, ["value", "visited"])
    value = F.col("value") + (F.col("n_terms") - F.col("visited")) * _difference("p", "q")
    ways = F.explode(F.array(F.struct(F.col("a_source").alias("source"), F.col("b_source").alias("item")),
                             F.struct(F.col("b_source").alias("source"), F.col("a_source").alias("item"))))
    return both.select("lang", value.alias("value"), ways.alias("way")).select(
        "lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")
