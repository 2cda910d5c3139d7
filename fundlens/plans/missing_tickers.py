"""Suggests tickers for filers that the ticker map lacks, by company name."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.plans.companies import load_ticker_map, parse_cik
from fundlens.plans.listings import clean_symbol
from fundlens.sources.filings import read_submissions


@lru_cache
def _accented_letters() -> tuple[str, str]:
    """Letters that Unicode decomposes into one letter and accents, and these letters."""
    pairs = []
    for code in range(0x80, 0x30000):
        base = [c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.category(c).startswith("M")]
        if len(base) == 1 and base[0] != chr(code):
            pairs.append((chr(code), base[0]))
    return "".join(p[0] for p in pairs), "".join(p[1] for p in pairs)


def name_key(name: Column) -> Column:
    """The letters and digits of a name without case and accents; NULL if there are none."""
    plain = F.translate(F.upper(name), *_accented_letters())
    return F.nullif(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def find_missing_tickers(submissions: DataFrame, entries: DataFrame, listings: DataFrame) -> DataFrame:
    """(cik, company_name, ticker, is_unique) where a filer without a ticker and a listing share a name.

    ``entries`` are those of the ticker file.  A filer's name is the one on its latest
    filing.  Tickers that the file gives to another company are left out.  is_unique
    marks pairs whose company and ticker have no other suggestion."""
    filed = F.struct("filed", "adsh", "quarter", "line")
    companies = read_submissions(submissions).groupBy("cik").agg(F.trim(F.max_by("name", filed)).alias("company_name")).join(
        load_ticker_map(entries).select("cik"), "cik", "left_anti")
    tickers = listings.select(clean_symbol(F.col("symbol")).alias("ticker"), name_key(F.col("name")).alias("name_key")).filter(
        "ticker is not null and name_key is not null").distinct()
    owners = entries.select(F.translate(F.upper(F.trim("ticker")), ".", "-").alias("ticker"), parse_cik("cik_str").alias("owner")
                            ).groupBy("ticker").agg(F.min("owner").alias("low"), F.max("owner").alias("high"))
    matched = companies.withColumn("name_key", name_key(F.col("company_name"))).join(tickers, "name_key").join(
        owners, "ticker", "left").filter("low is null or (low = cik and high = cik)")
    alone = (F.count("*").over(Window.partitionBy("cik")) == 1) & (F.count("*").over(Window.partitionBy("ticker")) == 1)
    return matched.select("cik", "company_name", "ticker", alone.alias("is_unique"))
