"""EBITDA screens over the period table (4-quarter rows)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import cagr_percent, is_turnaround, total_growth_percent
from fundlens.operators.panel import count_if, value_at


def _attach_names(df: DataFrame, companies: DataFrame, default: str | None) -> DataFrame:
    dim = companies.select("cik", F.col("ticker").alias("_t"), F.col("company_name").alias("_n"))
    out = df.join(dim, "cik", "left")
    if default is None:
        return out.withColumnRenamed("_t", "ticker").withColumnRenamed("_n", "company_name")
    return (out.withColumn("ticker", F.coalesce("_t", F.lit(default)))
            .withColumn("company_name", F.coalesce("_n", F.lit(default))).drop("_t", "_n"))


def screen_ebitda_cagr(periods: DataFrame, companies: DataFrame, years: int = 5, min_positive: int = 3,
                       min_cagr: float = 15.0) -> DataFrame:
    """Five fiscal years ending at the global latest fiscal year G.

    Rows of duration 4 with fiscal_year in G-4..G are ordered per company by
    fiscal year, then period end; at each row of year G the frame is it and
    the four rows before.  A full frame with at least three positive EBITDA and
    three positive FCF rows passes on a turnaround (first <= 0 < last, CAGR
    +infinity) or a CAGR of at least 15 %, greatest growth first.  G is a scalar subquery."""
    annual = periods.filter((F.col("period_duration_qtrs") == 4) & F.col("fiscal_year").isNotNull())
    g = annual.agg(F.max("fiscal_year")).scalar()
    recent = annual.filter(F.col("fiscal_year").between(g - (years - 1), g)).select(
        "cik", "fiscal_year", "period_end_date", "ebitda", "calculated_fcf")
    frame = Window.partitionBy("cik").orderBy("fiscal_year", "period_end_date").rowsBetween(-(years - 1), 0)
    order = Window.partitionBy("cik").orderBy("fiscal_year", "period_end_date")
    w = recent.select(
        "cik", "fiscal_year", "ebitda",
        F.count(F.lit(1)).over(frame).alias("_points"),
        F.sum(F.when(F.col("ebitda") > 0, 1).otherwise(0)).over(frame).cast("bigint").alias("positive_ebitda_count"),
        F.sum(F.when(F.col("calculated_fcf") > 0, 1).otherwise(0)).over(frame).cast("bigint").alias("positive_fcf_count"),
        F.lag("ebitda", years - 1).over(order).alias("_first"))
    turn = is_turnaround("_first", "ebitda")
    cagr = F.when(turn, F.lit(float("inf"))).otherwise(cagr_percent("_first", "ebitda", years - 1))
    passed = (w.filter((F.col("fiscal_year") == g) & (F.col("_points") == years)
                       & (F.col("positive_ebitda_count") >= min_positive)
                       & (F.col("positive_fcf_count") >= min_positive))
              .withColumn("ebitda_cagr", cagr).withColumn("is_turnaround", turn)
              .filter(F.col("is_turnaround") | (F.col("ebitda_cagr") >= min_cagr)))
    named = _attach_names(passed, companies, "N/A")
    return named.select("cik", "ticker", "company_name", F.col("fiscal_year").cast("int").alias("screening_end_year"),
                        "positive_ebitda_count", "positive_fcf_count", "ebitda_cagr", "is_turnaround").orderBy(
        F.desc("ebitda_cagr"), "cik")


def screen_ebitda_total_growth(periods: DataFrame, companies: DataFrame, years: int = 5, min_positive: int = 3,
                               factor: Decimal = Decimal("1.15")) -> DataFrame:
    """Each company's own latest five fiscal years (M-4..M) of 4-quarter rows:
    at least three distinct years with positive EBITDA and three with positive
    FCF, a positive base at M-4 and latest >= 1.15 x base.  No completeness
    test; unmapped companies keep NULL ticker and name and come last in the order by ticker."""
    annual = periods.filter(F.col("period_duration_qtrs") == 4).select(
        "cik", "fiscal_year", "ebitda", "calculated_fcf")
    w = annual.withColumn("_max", F.max("fiscal_year").over(Window.partitionBy("cik")))
    w = w.filter(F.col("fiscal_year").between(F.col("_max") - (years - 1), F.col("_max")))
    agg = w.groupBy("cik").agg(
        F.max("_max").cast("int").alias("latest_fiscal_year"),
        F.countDistinct(F.when(F.col("ebitda") > 0, F.col("fiscal_year"))).cast("bigint").alias("positive_ebitda_years_count"),
        F.countDistinct(F.when(F.col("calculated_fcf") > 0, F.col("fiscal_year"))).cast("bigint").alias("positive_fcf_years_count"),
        value_at("fiscal_year", F.col("_max"), "ebitda").alias("current_ebitda"),
        value_at("fiscal_year", F.col("_max") - (years - 1), "ebitda").alias("ebitda_5yr_ago"))
    passed = agg.filter((F.col("positive_ebitda_years_count") >= min_positive)
                        & (F.col("positive_fcf_years_count") >= min_positive)
                        & (F.col("ebitda_5yr_ago") > 0)
                        & (F.col("current_ebitda") >= F.col("ebitda_5yr_ago") * F.lit(factor)))
    named = _attach_names(passed, companies, None)
    return named.select("cik", "ticker", "company_name", "latest_fiscal_year", "positive_ebitda_years_count",
                        "positive_fcf_years_count", F.col("current_ebitda").cast("decimal(22,2)").alias("current_ebitda"),
                        F.col("ebitda_5yr_ago").cast("decimal(22,2)").alias("ebitda_5yr_ago"),
                        total_growth_percent("ebitda_5yr_ago", "current_ebitda").alias("ebitda_5yr_growth_pc")).orderBy(
        F.asc_nulls_last("ticker"), "cik")
