"""Tests the quality-growth screen on past years."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.panel import count_if
from fundlens.plans.annual_screens import GROWTH_FACTOR, is_quality_growth


def backtest_quality_growth(panel: DataFrame, n: int = 5, min_fcf_years: int = 3,
                            factor: Decimal = GROWTH_FACTOR) -> DataFrame:
    """Per year, how many companies that passed the screen then, and how many others, grew in the next year.

    A company counts in a year if the panel has it in that year, the ``n`` - 1
    before and the one after, with a net income in the last two.  Only rows up to
    the year decide whether it passed.  All years of a company are judged in one
    pass, by frames that move along its years."""
    years = Window.partitionBy("cik").orderBy("year")
    past, base, following = (years.rangeBetween(*frame) for frame in ((1 - n, 0), (1 - n, 1 - n), (1, 1)))
    judged = panel.select(
        F.col("year").cast("int").alias("year"), F.col("net_income_loss").alias("income"),
        F.max("net_income_loss").over(following).alias("next_income"), F.count("*").over(past).alias("years"),
        F.min("net_income_loss").over(past).alias("least"), F.max("net_income_loss").over(base).alias("base"),
        F.count_if(F.col("calculated_free_cash_flow") > 0).over(past).alias("fcf_years")).filter(
        (F.col("years") == n) & F.col("income").isNotNull() & F.col("next_income").isNotNull())
    passed = is_quality_growth(*map(F.col, ("least", "base", "income", "fcf_years")), min_fcf_years, factor)
    judged = judged.select("year", F.coalesce(passed, F.lit(False)).alias("passed"),
                           (F.col("next_income") > F.col("income")).alias("grown"))

    def group(name: str, member: Column) -> list[Column]:
        size, grown = count_if(member), count_if(member & F.col("grown"))
        return [size.alias(f"{name}_count"), grown.alias(f"{name}_grown_count"),
                F.try_divide(100.0 * grown, size).alias(f"{name}_grown_percent")]
    return judged.groupBy("year").agg(*group("passed", F.col("passed")), *group("other", ~F.col("passed")))
