"""Company dimension: one ticker and name per CIK, cleaned from the ticker file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.dedupe import keep_last
from fundlens.operators.quarantine import split_valid

MAX_TICKER_LEN = 20
MAX_NAME_LEN = 255
MAX_URL_LEN = 512


def parse_cik(c) -> F.Column:
    """CIK text, padded with zeros or not, surrounding spaces allowed -> bigint, else NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(r"^[+]?[0-9]+$"), t.try_cast("bigint"))


def clean_ticker_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned entries and rejected entries (with ``reject_reason``).

    cik parsed as an integer; ticker trimmed, upper-cased, cut to 20
    characters; name trimmed and cut to 255; URL cut to 512.  Entries without
    a parseable cik, or with a blank or NULL ticker or title, are rejected."""
    cleaned = entries.select(
        "pos",
        parse_cik("cik_str").alias("cik"),
        F.substring(F.upper(F.trim("ticker")), 1, MAX_TICKER_LEN).alias("ticker"),
        F.substring(F.trim("title"), 1, MAX_NAME_LEN).alias("company_name"),
        F.substring("source_url", 1, MAX_URL_LEN).alias("source_url"),
        "downloaded_at",
    )
    return split_valid(cleaned, [
        ("unparseable cik", F.col("cik").isNull()),
        ("blank ticker", F.coalesce(F.col("ticker") == "", F.lit(True))),
        ("blank title", F.coalesce(F.col("company_name") == "", F.lit(True))),
    ])


def load_ticker_map(entries: DataFrame) -> DataFrame:
    """One row per CIK; among several entries the highest position wins, whole row."""
    valid, _ = clean_ticker_entries(entries)
    return keep_last(valid, ["cik"], ["pos"]).select(
        "cik", "ticker", "company_name", "source_url", "downloaded_at")


def ticker_map_rejections(entries: DataFrame) -> DataFrame:
    """Rejected entry counts per reason."""
    _, rejected = clean_ticker_entries(entries)
    return rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("count"))
