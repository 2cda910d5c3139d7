"""Finds benchmark questions in documents, re-parameterised ones included.

Numbers, names and units become typed placeholders, so a question keeps its
template when its values change.  Windows of five template words are joined by
hash.  Where a document holds most windows of an item, the values in the slots
are compared: each value of the item has to stand for one value throughout.

A capitalised word that begins a sentence may be a name or not, so texts are read
both ways and an item counts as found in either reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import materialised, row_version, text_of

WORDS = 5
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
UNITS = ("kg", "mg", "km", "cm", "mm", "ml", "lb", "lbs", "oz", "mph", "kmh", "percent", "dollars", "euros", "meters",
         "metres", "miles", "litres", "liters", "hours", "minutes", "seconds")
# Marks a capitalised word inside a sentence: a name.
_NAME = "\x01"
_NAME_START = r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})"
# Marks any other capitalised word: it begins a sentence and may be a name.
_FIRST = "\x02"
_FIRST_START = r"(?<!\S)(?=[\"'(\[\u201c\u2018]*\p{Lu}\p{Ll})"


def template_words(text: Column) -> Column:
    """Lower-case words without punctuation; capitalised ones start with a mark."""
    marked = F.regexp_replace(F.regexp_replace(text, _NAME_START, _NAME), _FIRST_START, _FIRST)
    plain = F.lower(F.translate(marked, PUNCTUATION, ""))
    return F.filter(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _value(word: Column) -> Column:
    """The word without its mark."""
    return F.ltrim(word, F.lit(_NAME + _FIRST))


def placeholder(word: Column, first_is_name: Column) -> Column:
    """The placeholder of a number, name or unit; null for other words."""
    return (F.when(F.startswith(word, F.lit(_NAME)) | (first_is_name & F.startswith(word, F.lit(_FIRST))), "<name>")
            .when((word >= "0") & (word < ":"), "<number>")
            .when(_value(word).isin(*UNITS), "<unit>"))


def _windows(codes: str) -> Column:
    """Hashes of all runs of five codes, in order."""
    later = [lambda i, k=k: F.get(F.col(codes), i + k) for k in range(1, WORDS)]
    return F.transform(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - (WORDS - 1), F.lit(0))),
                       lambda code, i: F.xxhash64(code, *[at(i) for at in later]))


def _with_windows(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` in both readings, with words, and windows: one hash for each run of five template words.

    Explode windows with an outer function only: for the others Spark adds a filter
    on their number, which computes the codes anew for every word."""
    return (rows.withColumn("words", template_words(text))
            .withColumn("first_is_name", F.explode_outer(F.array(F.lit(False), F.lit(True))))
            .withColumn("codes", F.transform("words", lambda w: F.xxhash64(
                F.coalesce(placeholder(w, F.col("first_is_name")), _value(w)))))
            .withColumn("windows", _windows("codes")))


def find_benchmark_items(docs: DataFrame, items: DataFrame, share: float = 0.8, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Documents that hold an item of ``items`` (item_id, text), one row for each pair.

    Columns: key, version (tells apart texts that share a key), item_id, found and windows (how many of the item's windows the
    document has), first_word (where it starts) and verbatim (same values too).  A
    pair needs ``share`` of the windows and consistent slots.

    Windows of placeholders alone prove nothing and are left out; items without
    another window, such as those under five words, can't be found.  Null texts are
    empty, rows with a null key are searched like others, and equal rows of
    ``docs`` yield one result.  Neither table needs a size limit: Spark broadcasts
    the items' windows only while they are small."""
    reading = ["item_id", "first_is_name"]
    telling = _with_windows(items.select("item_id", text_of().alias("text")).distinct(), F.col("text")).withColumn(
        "literal", F.transform("words", lambda w: placeholder(w, F.col("first_is_name")).isNull()))
    places = telling.select(*reading, "words", F.posexplode_outer("windows").alias("item_at", "window"), "literal").where(
        F.exists(F.slice("literal", F.col("item_at") + 1, F.lit(WORDS)), lambda x: x))
    counts = places.groupBy(*reading).agg(F.count("*").alias("windows"))
    wanted = places.select(*reading, "item_at", "window").join(counts, reading)

    rows = docs.select(F.col(key).alias("key"), row_version(text).alias("version"), text_of(text).alias("text"))
    hits = materialised(_with_windows(rows, F.col("text")).select(
        "key", "version", "first_is_name", F.posexplode_outer("windows").alias("doc_at", "window")).join(
        wanted, ["window", "first_is_name"]).drop("window").distinct())
    pair = ["key", "version", *reading, "windows"]
    # A text with words put in or left out holds an item in parts, which only count together.
    parts = hits.groupBy(*pair, "item_at").agg(F.min("doc_at").alias("doc_at")).groupBy(*pair).agg(
        F.count("*").alias("found"), F.mode(F.col("doc_at") - F.col("item_at"), True).alias("first_word"))
    # A text may hold several variants of an item, each at its own place.
    whole = hits.groupBy(*pair, (F.col("doc_at") - F.col("item_at")).alias("first_word")).agg(F.count("*").alias("found"))
    found = parts.unionByName(whole).where(F.col("found") >= share * F.col("windows")).distinct()

    held = found.join(rows.distinct().withColumnsRenamed({"key": "k", "version": "v"}),
                      F.col("key").eqNullSafe(F.col("k")) & (F.col("version") == F.col("v")))
    held = held.withColumn("doc_words", template_words(F.col("text"))).join(
        telling.select(*reading, F.col("words").alias("item_words")), reading)
    first = F.greatest(F.col("first_word"), F.lit(0))
    aligned = F.arrays_zip(
        F.slice("item_words", first - F.col("first_word") + 1, F.size("item_words")).alias("item"),
        F.slice("doc_words", first + 1, F.size("item_words") - first + F.col("first_word")).alias("doc"))
    held = held.withColumn("aligned", aligned)
    slots = F.filter("aligned", lambda p: placeholder(p["item"], F.col("first_is_name"))
                     == placeholder(p["doc"], F.col("first_is_name")))
    held = held.withColumn("slots", F.array_distinct(F.transform(slots, lambda p: F.struct(
        _value(p["item"]).alias("item"), _value(p["doc"]).alias("doc")))))
    consistent = F.size(F.array_distinct(F.transform("slots", lambda p: p["item"]))) == F.size("slots")
    verbatim = F.forall("aligned", lambda p: _value(p["item"]).eqNullSafe(_value(p["doc"])))
    best = F.max(F.struct(verbatim.alias("verbatim"), "found", (-F.col("first_word")).alias("before"), "windows"))
    return held.where(consistent).groupBy("key", "version", "item_id").agg(best.alias("best")).select(
        F.col("key").alias(key), "version", "item_id", "best.found", "best.windows",
        (-F.col("best.before")).alias("first_word"), "best.verbatim")
