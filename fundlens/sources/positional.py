"""Positional statement documents and plain ticker lists.

A positional document carries a ``columns`` list and ``data`` rows of values
in that order, plus a ``found`` flag.  Decoding zips each row with the
column list inside the row (``map_from_arrays``), so documents are never
exploded into cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR_COLUMN = "Fiscal Year"
PERIOD_COLUMN = "Fiscal Period"
METADATA_COLUMNS = ["SimFinId", "Ticker", "Report Date", "Publish Date", "Currency"]


def read_positional_statements(docs: DataFrame) -> DataFrame:
    """Keyed statements from positional documents (ticker, statement, found,
    columns, data, and simfin_id where the documents do not list it as a field).

    Documents need ``found``.  Rows of the wrong length, or without a fiscal
    year or period, are skipped.  One row results per (ticker, statement,
    fiscal_year, fiscal_period): metadata from the key's first row, measure
    values from its last row (as a map of column name to number)."""
    company = F.col("simfin_id") if "simfin_id" in docs.columns else F.lit(None).cast("bigint")
    rows = (docs.withColumn("company", company).filter(F.coalesce(F.col("found"), F.lit(False)))
            .select("ticker", "company", "statement", "columns", F.posexplode("data").alias("row_pos", "row"))
            .filter(F.size("row") == F.size("columns"))
            .select("ticker", "company", "statement", "row_pos", F.map_from_arrays("columns", "row").alias("m")))
    keyed = rows.select(
        "ticker", "company", "statement", "row_pos",
        F.trim(F.col("m")[YEAR_COLUMN]).try_cast("double").try_cast("int").alias("fiscal_year"),
        F.nullif(F.trim(F.col("m")[PERIOD_COLUMN]), F.lit("")).alias("fiscal_period"), "m",
    ).filter(F.col("fiscal_year").isNotNull() & F.col("fiscal_period").isNotNull())
    measures = F.map_filter("m", lambda k, v: ~k.isin(METADATA_COLUMNS + [YEAR_COLUMN, PERIOD_COLUMN]))
    typed = F.transform_values(measures, lambda k, v: F.trim(v).try_cast("double"))
    meta = F.struct("company", *[F.col("m")[c].alias(c.lower().replace(" ", "_")) for c in METADATA_COLUMNS])
    out = keyed.groupBy("ticker", "statement", "fiscal_year", "fiscal_period").agg(
        F.min_by(meta, "row_pos").alias("meta"), F.max_by(typed, "row_pos").alias("values"))
    return out.select("ticker", "statement", "fiscal_year", "fiscal_period",
                      F.coalesce("meta.company", F.col("meta.simfinid").try_cast("bigint")).alias("simfin_id"),
                      F.col("meta.report_date").alias("report_date"), F.col("meta.publish_date").alias("publish_date"),
                      F.col("meta.currency").alias("currency"), "values")


POSITIONAL_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("statement", T.StringType()),
    T.StructField("found", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
])


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """One trimmed symbol per non-blank line of the text files at ``path``."""
    return (spark.read.text(path).select(F.trim("value").alias("symbol"))
            .filter(F.col("symbol") != ""))


def ticker_list_from_table(table: DataFrame, column: str = "Symbol") -> DataFrame:
    """Symbols of a constituents table's ``Symbol`` column, '.' written as '-'."""
    return (table.select(F.translate(F.trim(F.col(column)), ".", "-").alias("symbol"))
            .filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")))
