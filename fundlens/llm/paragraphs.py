"""Removes paragraphs that repeat, exactly or nearly, across documents.

A paragraph is a sentence or line of enough words, or several short ones in a row,
so a passage is found wherever it stands.  MinHash bands are tuned for recall: at a Jaccard similarity of 0.8 of
five-word shingles, two paragraphs share a band in 98 of 100 cases.  Those that do
are compared exactly, and of each connected group the first occurrence stays.
Short sentences are also compared word for word together with the words around them,
as a row of them may begin elsewhere in each copy.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import discard, materialised, row_version, text_of
from fundlens.llm.graph import linked_groups, sharing_buckets

BANDS, ROWS = 6, 3
WORDS = 5
_PARAGRAPH = re.compile(r"[^\n.!?]+(?:[.!?]+(?!\s)[^\n.!?]+)*[.!?]*")
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_COLUMNS = "start int, end int, node long, bands array<long>, mark array<int>"
_random = np.random.default_rng(11)
_TIMES = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_PLUS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def sentences_of(text: str) -> list[tuple[int, int, list[bytes]]]:
    """(start, end, words) of each sentence or line with words, in code points."""
    found = ((*m.span(), m[0].lower().encode().translate(None, _PUNCTUATION).split()) for m in _PARAGRAPH.finditer(text))
    return [f for f in found if f[2]]


def paragraphs_of(sentences: list[tuple[int, int, list[bytes]]], min_words: int) -> list[tuple[int, int, list[bytes]]]:
    """(start, end, words) of each sentence of ``min_words`` or more, and of shorter ones in a row that have as many."""
    found, first, row = [], 0, []
    for start, end, words in sentences:
        if len(words) >= min_words:
            found.append((start, end, words))
            row = []
            continue
        first = first if row else start
        row = row + words
        if len(row) >= min_words:
            found.append((first, end, row))
            row = []
    return found


def windows_of(sentences: list[tuple[int, int, list[bytes]]], min_words: int) -> list[tuple[int, int, int, int]]:
    """(start, end, word, hash) of runs of ``min_words`` words that begin or end with a short sentence.

    start and end enclose the whole sentences of a run, word is the number of its first
    word.  Of a row of sentences with ``min_words`` words, each short one is whole in some run."""
    words, at = [], [0]
    for _, _, some in sentences:
        words += some
        at.append(len(words))
    short = [i for i, (_, _, some) in enumerate(sentences) if len(some) < min_words]
    firsts = {at[i] for i in short} | {at[i + 1] - min_words for i in short}
    found = []
    for first in sorted(f for f in firsts if 0 <= f <= len(words) - min_words):
        start, end = sentences[bisect_left(at, first)][0], sentences[bisect_right(at, first + min_words) - 2][1]
        node = xxhash.xxh64_intdigest(b" ".join(words[first:first + min_words]))
        found.append((start, end, first, node - (1 << 64) * (node >> 63)))
    return found


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of the different runs of five words; a shorter text is one run."""
    runs = zip(*(words[i:] for i in range(min(WORDS, len(words)))))
    return np.array(list({xxhash.xxh32_intdigest(b" ".join(r)) for r in runs}), dtype=np.uint32)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each set of shingles."""
    values = np.concatenate(sets).astype(np.uint64)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
    for i, (times, plus) in enumerate(zip(_TIMES, _PLUS)):
        mixed = (values + plus) * times
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        least = np.minimum.reduceat(mixed, starts)
        band = keys[:, i // ROWS]
        keys[:, i // ROWS] = (band ^ least ^ np.uint64(i // ROWS)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return keys.view(np.int64)


def _found_paragraphs(docs: DataFrame, min_words: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some, rows, sets = batch.iloc[at:at + 500], [], []
                for key, version, text in zip(some.key, some.version, some.text):
                    for start, end, words in paragraphs_of(sentences_of(text), min_words):
                        node = xxhash.xxh64_intdigest(b" ".join(words))
                        rows.append((key, version, start, end, node - (1 << 64) * (node >> 63)))
                        sets.append(shingles(words))
                if rows:
                    found = pd.DataFrame(rows, columns=["key", "version", "start", "end", "node"])
                    found["bands"], found["mark"] = list(band_keys(sets)), [s.view(np.int32) for s in sets]
                    yield found
    return docs.mapInPandas(find, f"key long, version long, {_COLUMNS}")


def _repeated_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """(key, version, start, end, first_key) of short sentences that repeat earlier ones with the words around them."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                rows = [(key, version, *window) for key, version, text in zip(some.key, some.version, some.text)
                        for window in windows_of(sentences_of(text), min_words)]
                if rows:
                    yield pd.DataFrame(rows, columns=["key", "version", "start", "end", "word", "node"])
    placed = materialised(docs.mapInPandas(find, "key long, version long, start int, end int, word int, node long"))
    first = placed.groupBy("node").agg(F.min(F.struct("key", "version", "word")).alias("first"), F.count("*").alias("n")).where(
        "n > 1")
    # A run that overlaps the first occurrence is part of it.
    repeated = materialised(placed.join(first, "node").where(
        (F.col("key") != F.col("first.key")) | (F.col("version") != F.col("first.version"))
        | (F.col("word") >= F.col("first.word") + min_words)).select(
        "key", "version", "start", "end", F.col("first.key").alias("first_key")))
    discard(placed)
    return repeated


def _joined(text: str, spans: list) -> list[tuple[int, int]]:
    """The ordered spans, as one where they overlap or have only blanks between them."""
    found = []
    for start, end in spans:
        if found and not text[found[-1][1]:start].strip():
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def _by_rare_shingles(apart: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Members of a bucket once for each of their rarest shingles there, with its place among them.

    Similar sets share at least ``similarity`` of either one's shingles, so they also
    share one when all but that many, and one more, are taken in a common order.  With
    the rarest first, differently edited copies of a text rarely meet."""
    place = ["bucket", "node", "component"]
    held = apart.join(sets, "node").select(*place, F.explode("shingles").alias("shingle"))
    times = held.groupBy("bucket", "shingle").agg(F.count("*").alias("times"))
    ordered = held.join(times, ["bucket", "shingle"]).groupBy(*place).agg(
        F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("order")).withColumn("size", F.size("order"))
    needed = F.ceil(similarity * F.col("size") - 1e-6).cast("int")
    rarest = ordered.select(*place, "size", F.posexplode(F.slice("order", F.lit(1), F.col("size") - needed + 1)).alias("at", "rare"))
    return materialised(rarest.where("rare.times > 1").select(
        F.xxhash64("bucket", "rare.shingle").alias("bucket"), "node", F.struct("size", "at").alias("mark"), "component"))


def repeated_paragraphs(docs: DataFrame, min_words: int = 15, similarity: float = 0.8, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256, spans, first_ids) of every row of ``docs``.

    spans are the removed passages (start, end) in code points, first_ids the
    documents that keep their first occurrence, and n_removed counts UTF-8 bytes.
    Passages under ``min_words`` words always stay.  First is by key and position;
    a null key comes before all others.  Equal rows count as one document.  Null and
    empty texts have nothing to remove."""
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(key), F.lit(lowest)).alias("key"), F.col(key).isNull().alias("no_key"),
                       row_version(text).alias("version"), text_of(text).alias("text"))
    placed = materialised(_found_paragraphs(rows.select("key", "version", "text"), min_words))
    # Bands as columns of their own are grouped without a sort.
    bands = [f"band{i}" for i in range(BANDS)]
    distinct = materialised(placed.select("node", F.size("mark").alias("size"), *[F.col("bands")[i].alias(b) for i, b in enumerate(bands)])
                            .groupBy("node").agg(F.count("*").alias("copies"), *[F.min(c).alias(c) for c in ("size", *bands)]))
    together = sharing_buckets(distinct.select(F.explode(F.array_distinct(F.array(*bands))).alias("bucket"), "node",
                                               F.struct("size", F.lit(0).alias("at")).alias("mark"), "copies"))
    discard(distinct)
    # Only paragraphs that share a band are compared, so only their shingles are needed.
    sets = materialised(placed.select("node", F.col("mark").alias("shingles")).join(
        together.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), parts_by="node")

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.withColumnsRenamed({"node": "a", "shingles": "one"}), "a").join(
            sets.withColumnsRenamed({"node": "b", "shingles": "two"}), "b")
        common = F.size(F.array_intersect("one", "two"))
        return both.where(common >= similarity * (F.size("one") + F.size("two") - common)).select("a", "b")

    def may_be_similar(a: Column, b: Column) -> Column:
        """Whether enough shingles are left from the first common one on."""
        needed = similarity / (1 + similarity) * (a["size"] + b["size"]) - 1e-6
        return F.least(a["size"] - a["at"], b["size"] - b["at"]) >= needed

    groups = linked_groups(together, similar, may_be_similar, lambda apart: _by_rare_shingles(apart, sets, similarity))
    discard(sets)
    classed = placed.join(groups, "node", "left").select(
        F.coalesce("component", "node").alias("group"), "end", F.struct("key", "version", "start").alias("place"))
    first = classed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    similar_ones = materialised(classed.join(first, "group").where("place != first").select(
        "place.key", "place.version", "place.start", "end", F.col("first.key").alias("first_key")))
    discard(placed)
    removed = similar_ones.union(_repeated_windows(rows.select("key", "version", "text").distinct(), min_words)).groupBy(
        "key", "version").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
                              F.array_sort(F.collect_set("first_key")).alias("first_ids"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, some in zip(texts, spans):
            kept, at, some = [], 0, _joined(t, [(s["start"], s["end"]) for s in some])
            for start, end in some:
                kept.append(t[at:start])
                at = end
            size, left = len(t.encode()), "".join([*kept, t[at:]]).encode()
            rows.append((size, size - len(left), len(some), hashlib.sha256(left).hexdigest(),
                         [{"start": start, "end": end} for start, end in some]))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    joined = rows.join(removed, ["key", "version"], "left").withColumn(
        "spans", F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")))
    return joined.withColumn("cut", cut("text", "spans")).select(
        F.when(~F.col("no_key"), F.col("key")).alias(key), "cut.*",
        F.coalesce("first_ids", F.expr("cast(array() as array<bigint>)")).alias("first_ids"))
