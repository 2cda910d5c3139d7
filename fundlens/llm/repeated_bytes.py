"""Removes every byte that a long string seen earlier covers.

A string of ``length`` bytes is repeated when it also starts earlier: in a
document with a smaller key, or earlier in the same one.  The test follows
bucket-pointer refinement, a way to build suffix arrays.  Positions start in
buckets of equal q-grams.  A bucket is refined by the buckets of later offsets, and
refined buckets serve at once to refine longer ones: 1, 2, 4 ... 32 bytes, then the
full length.  Buckets of one position are finished and drop out.

To compare positions of all documents without shuffling every one, each string
is represented by its least 32-byte bucket.  Neighbouring strings mostly share it, so
they travel as one run.  Equal strings have equal representatives, wherever they
stand.  Runs alone in their bucket are finished; runs that are equal as a whole
need one member; the others are refined by the 32 bytes before and after the
representative, and only what still shares a bucket is refined string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import discard, materialised, row_version, text_of

Q = 32
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PART = 1 << 20  # bytes of one text held as numbers at a time
MOST_BROADCAST = 3_000_000  # buckets of eight bytes
_ROWS = 200_000  # about as many rows are handed to Spark at a time
_RUN = {"bucket": "long", "run": "long", "left": "int", "right": "int", "start": "int", "n": "int", "ahead": "int"}


def _refined(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The bucket of each pair of buckets."""
    mixed = earlier * _A
    mixed ^= mixed >> np.uint64(32)
    mixed += later
    mixed *= _B
    mixed ^= mixed >> np.uint64(29)
    return mixed


def q_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the 32 bytes from each position on."""
    buckets, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < Q:
        buckets = _refined(buckets[:-width], buckets[width:])
        width *= 2
    return buckets


def string_buckets(buckets: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the ``length`` bytes from each of ``starts``, from those of 32 bytes."""
    whole = buckets[starts]
    for offset in [*range(Q, length - Q, Q), length - Q]:
        whole = _refined(whole, buckets[starts + offset])
    return whole


def runs_of(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with one representative, in the columns of ``_RUN``.

    bucket is the representative's, run the whole run's; left and right belong to the
    64 bytes that end with the representative or begin with it, which is ``ahead`` bytes
    from the run's start."""
    for offset in range(0, max(0, len(data) - length + 1), _PART):
        buckets = q_buckets(np.frombuffer(data, np.uint8, min(len(data) - offset, _PART + length - 1), offset))
        places = np.arange(len(buckets), dtype=np.uint64)
        # The least bucket, and of equal ones the first: high bits of the bucket before the position.
        least, width, window = (buckets >> np.uint64(32) << np.uint64(32)) | places, 1, length - Q + 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.diff(chosen, prepend=-1))
        ends = np.append(starts[1:], len(chosen))
        run = _refined(string_buckets(buckets, starts, length), string_buckets(buckets, ends - 1, length))
        run = _refined(run, (ends - starts).astype(np.uint64))
        at = chosen[starts]
        left = _refined(buckets[np.maximum(at - Q, 0)], buckets[at])
        right = _refined(buckets[at], buckets[np.minimum(at + Q, len(buckets) - 1)])
        # Where the text has no such 64 bytes, the run's own bucket stands in, which no other run shares.
        left, right = np.where(at >= Q, left, run), np.where(at + Q < len(buckets), right, run)
        yield (buckets[at].view(np.int64), run.view(np.int64), left.astype(np.uint32).view(np.int32),
               right.astype(np.uint32).view(np.int32), (starts + offset).astype(np.int32),
               (ends - starts).astype(np.int32), (at - starts).astype(np.int32))


def covered_runs(starts: np.ndarray, numbers: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal byte runs (start, end) that the strings cover; each row has ``n`` strings from ``start`` on."""
    order = np.argsort(starts, kind="stable")
    first, last = starts[order], np.maximum.accumulate((starts + numbers + length - 1)[order])
    new = np.flatnonzero(np.append(True, first[1:] > last[:-1])) if len(first) else np.array([], int)
    return list(zip(first[new].tolist(), last[np.append(new[1:], len(first)) - 1].tolist() if len(first) else []))


def _frame(ids: list[tuple[int, int, int]], parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    """One table of all parts; ids has key, version and number of rows of each."""
    keys, versions, sizes = (np.array(x, dtype=np.int64) for x in zip(*ids))
    columns = dict(zip(names, map(np.concatenate, zip(*parts))))
    return pd.DataFrame({"key": np.repeat(keys, sizes), "version": np.repeat(versions, sizes), **columns})


def later_strings(strings: DataFrame) -> DataFrame:
    """(key, version, start) of ``strings`` (key, version, start, string) that have an equal one before them.

    The strings are many, so they are shuffled once.  Rows that name the same place twice have
    the same rank, so a string is not taken for its own repeat."""
    equal = Window.partitionBy("string").orderBy("key", "version", "start")
    return strings.withColumn("at", F.rank().over(equal)).where("at > 1").select("key", "version", "start")


def repeated_strings(docs: DataFrame, length: int = 100, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """(key, version, strings): those of each of ``docs`` (key, version, text) that occur earlier.

    strings has (start, n) for the ``n`` strings that start at byte ``start`` and after it.  Up to
    ``most_broadcast`` shared buckets are sent to all executors, with equal results."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, parts, n = [], [], 0
            for key, version, text in zip(batch.key, batch.version, batch.text):
                for part in runs_of(text.encode(), length):
                    ids.append((key, version, len(part[0])))
                    parts.append(part)
                    n += len(part[0])
                if n > _ROWS:
                    yield _frame(ids, parts, [*_RUN])
                    ids, parts, n = [], [], 0
            if parts:
                yield _frame(ids, parts, [*_RUN])

    place = F.struct("key", "version", "start")
    found = docs.mapInPandas(runs, "key long, version long, " + ", ".join(f"{name} {kind}" for name, kind in _RUN.items()))
    shared = materialised(found.groupBy("bucket").agg(F.count("*").alias("times")).where("times > 1").select("bucket"))
    small = shared.count() <= most_broadcast  # else the runs are shuffled
    found = materialised(found.join(F.broadcast(shared) if small else shared, "bucket"))
    first = materialised(found.groupBy("bucket", "run").agg(F.min(
        F.struct("key", "version", "start", "n", "ahead", "left", "right")).alias("first")).select("bucket", "run", "first.*"))
    again = materialised(found.join(first.select("bucket", "run", place.alias("first")), ["bucket", "run"]).where(
        place != F.col("first")).select("key", "version", "start", "n"))
    discard(found, shared)

    # Of a string's bytes around its representative, 34 or more are on one side.  Where the 64 bytes on a side
    # are in no other run of the bucket, neither are the strings that hold them.
    sides = first.select("bucket", "run", F.posexplode(F.array("left", "right")).alias("side", "longer"))
    longer = sides.groupBy("bucket", "side", "longer").agg(F.count("*").alias("runs")).where("runs > 1").drop("runs")
    held = sides.join(longer, ["bucket", "side", "longer"]).groupBy("bucket", "run").agg(
        F.min("side").alias("least"), F.max("side").alias("most"))
    at, end = F.col("start") + F.col("ahead"), F.col("start") + F.col("n")
    from_start = F.when(F.col("least") == 0, F.col("start")).otherwise(F.greatest("start", at - (Q - 1)))
    to_end = F.when(F.col("most") == 1, end).otherwise(F.least(end, at + (2 * Q - length)))
    open_runs = first.join(held, ["bucket", "run"]).select(
        "key", "version", from_start.alias("start"), (to_end - from_start).alias("n")).where("n > 0")
    by_text = materialised(open_runs.groupBy("key", "version").agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    discard(first)

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, parts = [], []
            for key, version, text, found in zip(batch.key, batch.version, batch.text, batch.runs):
                data = text.encode()
                for part in range(0, len(data), _PART):
                    starts = np.array([s for r in found if part <= r["start"] < part + _PART
                                       for s in range(r["start"] - part, r["start"] - part + r["n"])], dtype=np.int64)
                    if len(starts):
                        size = min(len(data) - part, 2 * _PART + length)
                        buckets = q_buckets(np.frombuffer(data, np.uint8, size, part))
                        ids.append((key, version, len(starts)))
                        parts.append(((starts + part).astype(np.int32),
                                      string_buckets(buckets, starts, length).view(np.int64)))
            if parts:
                yield _frame(ids, parts, ["start", "string"])

    refined = materialised(docs.join(by_text, ["key", "version"]).mapInPandas(
        strings, "key long, version long, start int, string long"))
    discard(by_text)
    later = later_strings(refined).withColumn("n", F.lit(1))
    repeated = materialised(again.union(later).groupBy("key", "version").agg(
        F.collect_set(F.struct("start", "n")).alias("strings")))
    discard(again, refined)
    return repeated


def remove_repeated(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256, spans) of every row of ``docs``.

    Texts are UTF-8 bytes, null ones empty.  spans lists the maximal removed byte runs
    (start, end).  Texts under ``length`` bytes keep everything.  Equal rows count as
    one document and have equal results; among different texts of one key, version
    decides which is earlier.  A null key comes before all others."""
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(key), F.lit(lowest)).alias("key"), F.col(key).isNull().alias("no_key"),
                       row_version(text).alias("version"), text_of(text).alias("text"))
    found = repeated_strings(rows.select("key", "version", "text"), length)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, strings: pd.Series) -> pd.DataFrame:
        rows = []
        for t, some in zip(texts, strings):
            data, runs = t.encode(), []
            if some is not None and len(some):
                starts, numbers = np.array([(s["start"], s["n"]) for s in some], dtype=np.int64).T
                runs = covered_runs(starts, numbers, length)
            kept, at = hashlib.sha256(), 0
            for start, end in runs:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in runs), len(runs), kept.hexdigest(),
                         [{"start": a, "end": b} for a, b in runs]))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    return rows.join(found, ["key", "version"], "left").withColumn("cut", cut("text", "strings")).select(
        F.when(~F.col("no_key"), F.col("key")).alias(key), "cut.*")
