"""Landed market-scanner response pages.

A page is a JSON object whose ``data`` list holds one item per listing:
``s`` is the exchange-qualified symbol and ``d`` the requested column values
in request order.  Listing pages may carry the symbol only as the first
value; fundamentals pages hold the EBITDA series first and the FCF series
second, each newest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("s", T.StringType()),
        # values are read as raw JSON text, whatever their type
        T.StructField("d", T.ArrayType(T.StringType())),
    ]))),
])


def read_scanner_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per page item: page_file, page, item_pos (0-based), symbol (``s``,
    else the first value), and ``values`` as raw JSON text.  ``page`` is the number
    after "page" in the name of the file or of its folder.  Pages that are
    not JSON objects with a ``data`` list give no rows."""
    # Parsed from memory: for raw text the JSON reader goes back to the file with every single value.
    raw = (spark.read.schema("value string").option("wholetext", True).text(path)
           .select(F.col("_metadata.file_path").alias("page_file"), F.from_json(F.ltrim("value", F.lit("\ufeff")), PAGE_SCHEMA).alias("page"))
           .select("page_file", "page.data"))
    items = raw.select("page_file", F.posexplode("data").alias("item_pos", "item")).filter(F.col("item").isNotNull())
    first = F.try_element_at(F.col("item.d"), F.lit(1))
    page = F.regexp_extract("page_file", r"page[=_-]?(\d+)[^/]*(/[^/]*)?$", 1).try_cast("int")
    return items.select("page_file", page.alias("page"), F.col("item_pos").cast("int").alias("item_pos"),
                        F.coalesce(F.col("item.s"), first).alias("symbol"), F.col("item.d").alias("values"))


def scanner_fundamentals(items: DataFrame) -> DataFrame:
    """page, symbol, ebitda_series (first value) and fcf_series (second value) of
    fundamentals page items, as arrays of doubles, newest first; a value that
    is not a numeric list is NULL.  A symbol that a page lists again keeps its first item there."""
    series = T.ArrayType(T.DoubleType())
    first = items.groupBy("page_file", "page", "symbol").agg(F.min_by("values", "item_pos").alias("values"))
    return first.select(
        "page", "symbol",
        F.from_json(F.try_element_at(F.col("values"), F.lit(1)), series).alias("ebitda_series"),
        F.from_json(F.try_element_at(F.col("values"), F.lit(2)), series).alias("fcf_series"))
