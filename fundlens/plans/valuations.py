"""Ranks listed companies by how cheap they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.operators.ranking import with_rank
from fundlens.plans.listings import clean_symbol, filter_universe


def _finite(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def rank_valuations(listings: DataFrame, annual: DataFrame) -> DataFrame:
    """Yields and enterprise multiple per ticker, ranked by free-cash-flow yield.

    ``listings`` are the scanner's rows and ``annual`` the vendor's annual table.
    Market caps are those of the listings in the universe, the largest per ticker;
    figures are the ticker's latest year, if it is in US dollars.  A result that
    lacks an input is NULL, and so is a multiple of an EBITDA that isn't positive."""
    caps = filter_universe(listings).select(clean_symbol(F.col("symbol")).alias("ticker"),
                                            _finite(F.col("market_cap_basic")).alias("cap")).filter(
        "ticker is not null and cap is not null").groupBy("ticker").agg(F.max("cap").alias("market_cap"))
    figures = ["currency", "free_cash_flow", "operating_cash_flow", "capital_expenditure", "net_income", "total_debt",
               "cash_and_equivalents", "ebitda"]
    latest = annual.groupBy("ticker").agg(F.max("year").alias("year"), F.max_by(F.struct(*figures), "year").alias("latest"))
    known = latest.select("ticker", "year", "latest.*").filter("currency = 'USD'").withColumns(
        {c: F.col(c).cast("double") for c in figures[1:]})
    free_cash_flow = F.coalesce("free_cash_flow", F.col("operating_cash_flow") + F.coalesce("capital_expenditure", F.lit(0.0)))
    value = F.col("market_cap") + F.col("total_debt") - F.col("cash_and_equivalents")
    valued = caps.join(known, "ticker").select(
        "ticker", "year", "market_cap", value.alias("enterprise_value"),
        (free_cash_flow / F.col("market_cap") * 100).alias("fcf_yield_percent"),
        (F.col("net_income") / F.col("market_cap") * 100).alias("earnings_yield_percent"),
        F.when(F.col("ebitda") > 0, value / F.col("ebitda")).alias("ebitda_multiple"))
    return with_rank(valued, "fcf_yield_percent", "yield_rank")
