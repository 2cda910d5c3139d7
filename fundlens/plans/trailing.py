"""Trailing twelve months of revenue and net income from company-facts documents.

Companies report quarters and full years, but hardly ever twelve months that end with a
quarter.  These are the last full year, plus this year's quarters so far, minus the same
quarters of the last year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.catalog import annual_column_type
from fundlens.plans.annual import PRIMARY_ANNUAL_FORMS, annual_points

PERIODS = ("FY", "Q1", "Q2", "Q3")
MEASURES = {"trailing_revenue": "revenues", "trailing_net_income": "net_income_loss"}


def fiscal_values(docs: DataFrame, concepts: list[str]) -> DataFrame:
    """One row per company and fiscal year with a map per concept: fiscal period -> value.

    Tag, unit and full-year values are those of the annual panel.  A quarter takes its latest
    filed point, then the one listed first; its value covers that quarter alone."""
    points = annual_points(docs, periods=PERIODS).where(F.col("concept").isin(concepts))
    annual_form = (F.col("fp") == "FY") & F.col("form").isin(PRIMARY_ANNUAL_FORMS)
    best = points.groupBy("cik", "fy", "concept", "fp").agg(
        F.max_by("value", F.struct(annual_form, "filed", -F.col("point_pos"))).alias("value"))

    def by_period(concept: str) -> Column:
        entry = F.struct("fp", F.col("value").cast(annual_column_type(concept)))
        return F.map_from_entries(F.collect_list(F.when(F.col("concept") == concept, entry))).alias(concept)

    return best.groupBy("cik", "fy").agg(*map(by_period, concepts))


def build_trailing_year(docs: DataFrame) -> DataFrame:
    """Trailing revenue and net income at the end of every fiscal quarter and year.

    A measure is NULL where a value it needs is missing, and a period without either
    measure has no row."""
    years = fiscal_values(docs, list(MEASURES.values()))
    # A window over years, not rows: the year before counts only if it is there.
    last_year = Window.partitionBy("cik").orderBy("fy").rangeBetween(-1, -1)
    years = years.withColumns({f"last_{c}": F.first(c).over(last_year) for c in MEASURES.values()})

    def trailing(concept: str, period: str) -> Column:
        now, before = F.col(concept), F.col(f"last_{concept}")
        value = now[period] if period == "FY" else before["FY"]
        for quarter in PERIODS[1:PERIODS.index(period) + 1]:
            value = value + now[quarter] - before[quarter]
        return value.cast("decimal(28,4)")

    periods = F.array(*[F.struct(F.lit(p).alias("fiscal_period"), *[trailing(c, p).alias(name) for name, c in MEASURES.items()])
                        for p in PERIODS])
    return years.select(F.col("cik").cast("bigint").alias("cik"), F.col("fy").alias("fiscal_year"),
                        F.explode(periods).alias("p")).select("cik", "fiscal_year", "p.*").where(
        " or ".join(f"{name} is not null" for name in MEASURES))
