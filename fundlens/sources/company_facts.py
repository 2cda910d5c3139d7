"""Company-facts documents and the exchange ticker file.

A company-facts document nests taxonomy -> tag -> unit -> list of points.
Stored documents keep that nesting as arrays of structs; a document whose
download was not JSON has NULL ``facts`` and its raw text in ``error_body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions import parse_decimal, parse_iso_date

POINT_TYPE = T.StructType([
    T.StructField("end", T.StringType()),
    T.StructField("val", T.StringType()),
    T.StructField("accn", T.StringType()),
    T.StructField("fy", T.IntegerType()),
    T.StructField("fp", T.StringType()),
    T.StructField("form", T.StringType()),
    T.StructField("filed", T.StringType()),
    T.StructField("frame", T.StringType()),
])
UNIT_TYPE = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("points", T.ArrayType(POINT_TYPE)),
])
FACT_TYPE = T.StructType([
    T.StructField("taxonomy", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("units", T.ArrayType(UNIT_TYPE)),
])
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("cik", T.LongType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("error_body", T.StringType()),
    T.StructField("facts", T.ArrayType(FACT_TYPE)),
])


def document_status(docs: DataFrame) -> Column:
    """Load outcome of a document: 'ok', 'undecodable' (not JSON) or 'no_facts'."""
    return (F.when(F.col("facts").isNotNull(), F.lit("ok"))
            .when(F.col("error_body").isNotNull(), F.lit("undecodable"))
            .otherwise(F.lit("no_facts")))


def split_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable documents, rejected documents with a ``reject_reason``)."""
    tagged = docs.withColumn("_status", document_status(docs))
    ok = tagged.filter(F.col("_status") == "ok").drop("_status")
    rejected = (tagged.filter(F.col("_status") != "ok")
                .select("cik", "source_file", F.col("_status").alias("reject_reason")))
    return ok, rejected


def read_company_facts(docs: DataFrame) -> DataFrame:
    """One row per loadable document: cik, entity_name, tag_count, point_count.

    Counting uses higher-order array functions inside each row, so no document
    is exploded or shuffled."""
    ok, _ = split_documents(docs)
    points_per_fact = F.transform(
        "facts",
        lambda f: F.aggregate(F.coalesce(f["units"], F.array().cast(T.ArrayType(UNIT_TYPE))),
                              F.lit(0).cast("bigint"),
                              lambda acc, u: acc + F.coalesce(F.size(u["points"]), F.lit(0)).cast("bigint")))
    return ok.select(
        "cik",
        "entity_name",
        F.size("facts").cast("int").alias("tag_count"),
        F.aggregate(points_per_fact, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("point_count"),
    )


def read_company_facts_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed company-facts JSON files (one object per file) into the stored
    document layout.  Files that are not JSON objects with ``facts`` keep their
    raw text in ``error_body``.

    The feed's ``facts`` object is keyed taxonomy -> tag; it is read as maps so
    that unknown tags never widen the schema, then turned into ordered arrays."""
    point = POINT_TYPE
    tag_map = T.MapType(T.StringType(), T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("units", T.MapType(T.StringType(), T.ArrayType(point))),
    ]))
    schema = T.StructType([
        T.StructField("cik", T.StringType()),
        T.StructField("entityName", T.StringType()),
        T.StructField("facts", T.MapType(T.StringType(), tag_map)),
        T.StructField("_corrupt_record", T.StringType()),
    ])
    raw = (spark.read.schema(schema)
           .option("multiLine", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record")
           .option("primitivesAsString", True)
           .json(path)
           .withColumn("source_file", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)))
    facts = F.flatten(F.transform(
        F.map_entries("facts"),
        lambda tx: F.transform(
            F.map_entries(tx["value"]),
            lambda tg: F.struct(
                tx["key"].alias("taxonomy"), tg["key"].alias("tag"),
                tg["value"]["label"].alias("label"), tg["value"]["description"].alias("description"),
                F.transform(F.map_entries(tg["value"]["units"]),
                            lambda u: F.struct(u["key"].alias("unit"), u["value"].alias("points"))).alias("units")))))
    cik_from_name = F.regexp_extract("source_file", r"(\d+)", 1).try_cast("bigint")
    return raw.select(
        F.coalesce(F.trim("cik").try_cast("bigint"), cik_from_name).alias("cik"),
        F.col("entityName").alias("entity_name"),
        "source_file",
        F.current_timestamp().alias("fetched_at"),
        F.col("_corrupt_record").alias("error_body"),
        F.when(F.col("facts").isNotNull(), facts).alias("facts"),
    )


def flatten_company_facts(docs: DataFrame) -> DataFrame:
    """One row per taxonomy, tag, unit and point of every loadable document.

    cik is zero-padded to ten digits, a missing entity name becomes 'N/A' and
    a missing label or description ''.  ``point_pos`` is the point's 0-based
    position in its unit's list, which keeps the document order."""
    ok, _ = split_documents(docs)
    facts = ok.select("cik", "entity_name", F.explode("facts").alias("f"))
    units = facts.select("cik", "entity_name", F.col("f.taxonomy").alias("taxonomy"), F.col("f.tag").alias("tag"),
                         F.col("f.label").alias("label"), F.col("f.description").alias("description"),
                         F.explode("f.units").alias("u"))
    points = units.select("cik", "entity_name", "taxonomy", "tag", "label", "description",
                          F.col("u.unit").alias("unit"), F.posexplode("u.points").alias("point_pos", "p"))
    return points.select(
        F.lpad(F.col("cik").cast("string"), 10, "0").alias("cik"),
        F.coalesce("entity_name", F.lit("N/A")).alias("entity_name"),
        "taxonomy", "tag",
        F.coalesce("label", F.lit("")).alias("label"),
        F.coalesce("description", F.lit("")).alias("description"),
        "unit",
        F.col("point_pos").cast("int").alias("point_pos"),
        parse_iso_date("p.end").alias("end_date"),
        parse_decimal("p.val", 38, 10).alias("value"),
        F.col("p.accn").alias("accession_number"),
        F.col("p.fy").cast("int").alias("fiscal_year"),
        F.col("p.fp").alias("fiscal_period"),
        F.col("p.form").alias("form"),
        parse_iso_date("p.filed").alias("filed_date"),
        F.col("p.frame").alias("frame"),
    )


def read_ticker_map(entries: DataFrame) -> DataFrame:
    """Ticker-file entries with all of cik_str, ticker and title present, raw."""
    return (entries
            .filter(F.col("cik_str").isNotNull() & F.col("ticker").isNotNull() & F.col("title").isNotNull())
            .select(F.col("pos").cast("bigint").alias("pos"), "cik_str", "ticker", "title"))


def read_ticker_map_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed ticker file, either an object of entries keyed by position
    or a list of entries.  Entries are parsed in two steps so that one
    non-object entry cannot null out the whole file."""
    text = spark.read.option("wholetext", True).text(path).select(
        F.col("value"), F.col("_metadata.file_path").alias("source_url"),
        F.col("_metadata.file_modification_time").alias("downloaded_at"))
    as_map = F.from_json("value", T.MapType(T.StringType(), T.StringType()))
    as_list = F.from_json("value", T.ArrayType(T.StringType()))
    entries = text.select(
        "source_url", "downloaded_at",
        F.when(F.trim("value").startswith("["),
               F.transform(as_list, lambda e, i: F.struct(i.cast("bigint").alias("pos"), e.alias("entry"))))
        .otherwise(F.transform(F.map_entries(as_map),
                               lambda kv, i: F.struct(F.coalesce(kv["key"].try_cast("bigint"), i.cast("bigint")).alias("pos"),
                                                      kv["value"].alias("entry")))).alias("entries"))
    entry_type = T.MapType(T.StringType(), T.StringType())
    rows = entries.select("source_url", "downloaded_at", F.explode("entries").alias("e"))
    parsed = rows.select("source_url", "downloaded_at", F.col("e.pos").alias("pos"),
                         F.from_json(F.col("e.entry"), entry_type).alias("m"))
    return parsed.select(
        "pos",
        F.col("m")["cik_str"].alias("cik_str"),
        F.col("m")["ticker"].alias("ticker"),
        F.col("m")["title"].alias("title"),
        "source_url",
        "downloaded_at",
    )
