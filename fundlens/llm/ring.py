"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring.  A document belongs to the next point
clockwise from its own position; where that shard is full, it goes on to the
next point of a shard with room.  Loads are therefore equal up to the slack, and
a change of shards moves little besides what the new shard takes.

Positions are grouped into a fixed number of cells.  Only the cells' sizes reach
the driver, which walks the ring once; each document then looks up its cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import materialised, text_of

CELLS = 1 << 16


def ring_points(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all virtual nodes in ring order, and their shards."""
    nodes = sorted((xxhash.xxh64_intdigest(f"{shard}/{point}") % CELLS, shard)
                   for shard in range(shards) for point in range(points))
    return np.array([n[0] for n in nodes]), np.array([n[1] for n in nodes])


def place_cells(sizes: dict[int, int], shards: int, points: int = 512, slack: float = 0.001) -> dict[int, int]:
    """The shard of each cell, given the cells' sizes.

    No shard takes a cell that would lift it over (1 + ``slack``) times the mean.
    Large cells go first, so the last ones are small enough to fill the shards
    evenly; a cell that fits nowhere goes to the least loaded shard."""
    at, owner = ring_points(shards, points)
    most = (1 + slack) * sum(sizes.values()) / shards
    loads, placed = [0] * shards, {}
    for cell in sorted(sizes, key=lambda c: (-sizes[c], c)):
        start = int(np.searchsorted(at, cell))
        passed: set[int] = set()
        for i in range(start, start + len(at)):
            shard = int(owner[i % len(at)])
            if loads[shard] + sizes[cell] <= most:
                break
            passed.add(shard)
            if len(passed) == shards:
                shard = loads.index(min(loads))
                break
        placed[cell] = shard
        loads[shard] += sizes[cell]
    return placed


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot) of every row of ``docs``.

    size is the text's UTF-8 bytes plus 1, and shards are near equal in it; slots
    number a shard's rows from 0 without gaps.  Null texts count as empty.  The
    position on the ring comes from key and text, so documents that share a key
    are spread; equal rows take slots next to each other.  An empty table stays
    empty."""
    crc = F.crc32(F.encode(text_of(text), "UTF-8"))
    rows = materialised(docs.select(F.col(key).alias("key"), (F.octet_length(text_of(text)).cast("long") + 1).alias("size"),
                                    crc.alias("text_crc32")).withColumn(
        "cell", F.pmod(F.xxhash64("key", "text_crc32"), F.lit(CELLS)).cast("int")))
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    placed = place_cells(dict(zip(cells.cell.tolist(), cells["size"].tolist())), shards)
    cells["shard"] = cells.cell.map(placed).astype("int32")
    cells = cells.sort_values(["shard", "cell"])
    cells["first_slot"] = cells.groupby("shard").n.cumsum() - cells.n
    # One row a cell, CELLS at most: small enough to broadcast whatever the input's size.
    table = docs.sparkSession.createDataFrame(
        pd.DataFrame(cells[["cell", "shard", "first_slot"]]), "cell int, shard int, first_slot long")
    within = F.row_number().over(Window.partitionBy("cell").orderBy("key", "text_crc32", "size")) - 1
    return rows.withColumn("within", within).join(F.broadcast(table), "cell").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("first_slot") + F.col("within")).alias("slot"))
