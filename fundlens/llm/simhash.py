"""Near-duplicate documents by SimHash fingerprints and meeting balls.

Two fingerprints that differ in at most d bits have a value between them that
is within d//2 bits of one and within d - d//2 bits of the other.  Every
fingerprint therefore emits all its variants within half the distance; a
shuffle brings equal variants together, and whoever meets there is linked.  A
meeting point links all its visitors to one of them instead of to each other,
so links stay in proportion to the fingerprints, however large a group is.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import materialised, row_version, text_of
from fundlens.llm.graph import connected_components

SEED = 42
BITS = 64


def fingerprint(text: str, words_per_shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z are lower-cased and words end at ASCII blanks.  A text shorter
    than a shingle is one shingle; a text without words has fingerprint 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles]), dtype=np.uint8).reshape(-1, 8)
    bits = np.unpackbits(hashes, axis=1)
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(bits)).view(">i8")[0])


def fingerprints(text: Column, words_per_shingle: int = 3) -> Column:
    """Fingerprint column of a text column without nulls."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")
    return of(text)


def _variants(value: Column, radius: int, bits: range = range(BITS), within: int = BITS) -> Column:
    """``value`` with every choice of at most ``radius`` of ``bits`` flipped that lies in one run of ``within`` bits."""
    masks = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)
             if r < 2 or chosen[0] // within == chosen[-1] // within]
    signed = ",".join(f"{m - (1 << BITS)}L" if m >> (BITS - 1) else f"{m}L" for m in masks)
    signed = signed.replace(f"{-(1 << 63)}L", "shiftleft(1L, 63)")
    return F.transform(F.expr(f"array({signed})"), lambda m: value.bitwiseXOR(m))


def _spread(values: DataFrame) -> DataFrame:
    """``values`` over all tasks: the table is small, but every row becomes hundreds."""
    return values.repartition(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")


def _with_company(values: DataFrame, keys: list[Column]) -> DataFrame:
    """The fingerprints that have one of ``keys``, arrays of longs, in common with another one."""
    visits = _spread(values).select("fingerprint", F.explode(F.concat(*keys)).alias("key"))
    shared = visits.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return materialised(visits.join(shared, "key").select("fingerprint").distinct())


def fingerprint_links(values: DataFrame, distance: int = 3) -> DataFrame:
    """Links that connect all ``values`` at most ``distance`` bits apart: (hub, member).

    ``values`` has one distinct bigint column, fingerprint.  Linked ones always
    are that close; two close ones may be linked through others.

    Of two close values, one half of the bits differs in at most distance//2
    places, so values that share no such half-variant with any other are set
    aside first.  Among many values halves also agree by chance.  So the others
    have to share one together with a block of the other half, of which at least one
    of distance + 1 is the same in both.  A meeting point has at most as many
    visitors as there are variants, which bounds the set collected there.

    Of three differing bits two lie in the same half, so at distance 3 one value
    flips two bits of a half, the other one bit, and pairs across halves are not
    needed."""
    inner, outer = distance // 2, distance - distance // 2
    half, value = BITS // 2, F.col("fingerprint")
    halves = [value.bitwiseAND(F.lit((1 << half) - 1)), F.shiftrightunsigned(value, half)]
    variants = [_variants(part, inner, range(half)) for part in halves]
    ends = [half * i // (distance + 1) for i in range(distance + 2)]
    blocks = [(start, (1 << end) - (1 << start)) for start, end in zip(ends, ends[1:])]
    close = _with_company(values, [F.transform(v, lambda x: x + F.lit(side << half)) for side, v in enumerate(variants)])
    close = _with_company(close, [
        F.transform(v, lambda x: F.xxhash64(x, F.lit(2 * start + side), halves[1 - side].bitwiseAND(F.lit(mask))))
        for side, v in enumerate(variants) for start, mask in blocks])

    near = _spread(close).select("fingerprint", F.posexplode(
        _variants(value, outer, within=half if distance == 3 else BITS)).alias("place", "variant"))
    inner_size = sum(1 for r in range(inner + 1) for _ in combinations(range(BITS), r))
    points = near.groupBy("variant").agg(
        F.min(F.when(F.col("place") < inner_size, value)).alias("hub"), F.collect_set(value).alias("members"))
    return points.where("hub is not null and size(members) > 1").select(
        "hub", F.explode("members").alias("member")).where("hub != member").distinct().where(
        F.bit_count(F.col("hub").bitwiseXOR(F.col("member"))) <= distance)


def fingerprint_classes(values: DataFrame, distance: int = 3) -> DataFrame:
    """(fingerprint, component) of every distinct fingerprint in ``values``."""
    groups = connected_components(fingerprint_links(values, distance)).withColumnRenamed("node", "fingerprint")
    return values.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """(key, version, fingerprint, component, component_id) of every row of ``docs``.

    component_id is the smallest key reachable over fingerprints at most
    ``distance`` bits apart, the row's own included.  Null texts are read as
    empty; texts without words share fingerprint 0.  Rows with a null key get the
    smallest key they reach, or null.  Repeated rows stay; version tells apart
    texts that share a key, and component tells apart classes whose smallest key is
    the same."""
    rows = materialised(docs.select(F.col(key), row_version(text).alias("version"),
                                    fingerprints(text_of(text), words_per_shingle).alias("fingerprint")))
    values = rows.groupBy("fingerprint").agg(F.min(key).alias("first"))
    classes = materialised(fingerprint_classes(values.select("fingerprint"), distance).join(values, "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    members = classes.join(smallest, "component").select("fingerprint", "component", "component_id")
    return rows.join(members, "fingerprint").select(key, "version", "fingerprint", "component", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3,
                            distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the first by key and text version."""
    found = near_duplicates(docs, key, text, words_per_shingle, distance)
    first = found.groupBy("component").agg(F.min(F.struct(
        F.col(key).isNull().alias("missing"), F.col(key).alias("kept_key"), F.col("version").alias("kept_version"))).alias("first"))
    kept = first.select("first.kept_key", "first.kept_version")
    # Rows travel as one column, so theirs may have any names.
    unique = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("row_key"), row_version(text).alias(
        "row_version")).dropDuplicates(["row_key", "row_version"])
    return unique.join(kept, F.col("row_key").eqNullSafe(F.col("kept_key")) & (F.col("row_version") == F.col("kept_version")),
                       "left_semi").select("row.*")
