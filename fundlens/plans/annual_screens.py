"""Screens over the annual panel (one row per cik and year).

Each screen takes the latest calendar years of every company -- years
``max-n+1 .. max`` of that company -- and aggregates them once.  A window is
*complete* when every year in it has a row; values may still be NULL.  All
windows and the aggregate partition by ``cik`` alone, so each screen plans as
a single shuffle of the panel.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import cagr_percent, is_turnaround, total_growth_percent
from fundlens.operators.panel import (count_if, history_coverage, is_record, latest_value, value_at,
                                      with_latest_window, with_prior_max)

GROWTH_FACTOR = Decimal("1.15")


def _window(panel: DataFrame, n: int, cols: list[str]) -> DataFrame:
    return with_latest_window(panel.select("cik", "year", *cols), n=n)


def _years_present(require_values: bool) -> Column:
    """Window completeness: every year has a row, and with ``require_values``
    also a non-NULL net income (otherwise a NULL year still counts)."""
    years = F.countDistinct(F.when(F.col("net_income_loss").isNotNull(), F.col("year"))) if require_values \
        else F.countDistinct("year")
    return years.alias("_years")


def screen_steady_profit(panel: DataFrame, n: int = 5, require_values: bool = False) -> DataFrame:
    """Complete latest-n window whose minimum non-NULL net income is positive."""
    w = _window(panel, n, ["company_name", "net_income_loss"])
    agg = w.groupBy("cik").agg(
        _years_present(require_values),
        F.min("net_income_loss").alias("min_income_in_window"),
        latest_value("company_name").alias("latest_company_name"))
    return (agg.filter((F.col("_years") == n) & (F.col("min_income_in_window") > 0))
            .select("cik", "latest_company_name", "min_income_in_window"))


def screen_income_growth(panel: DataFrame, years_back: int = 4, factor: Decimal = GROWTH_FACTOR) -> DataFrame:
    """Net income at the latest year at least ``factor`` times a positive base
    ``years_back`` years earlier; both rows must exist, middle years may not."""
    w = _window(panel, years_back + 1, ["company_name", "net_income_loss"])
    agg = w.groupBy("cik").agg(
        F.max("max_year").alias("latest_year"),
        latest_value("company_name").alias("latest_company_name"),
        F.max(F.when(F.col("year") == F.col("max_year"), F.col("net_income_loss"))).alias("net_income_latest"),
        F.max(F.when(F.col("year") == F.col("max_year") - years_back, F.col("net_income_loss"))).alias("net_income_5_ago"),
        count_if(F.col("year") == F.col("max_year") - years_back).alias("_base_rows"))
    passed = agg.filter((F.col("_base_rows") > 0) & (F.col("net_income_5_ago") > 0)
                        & (F.col("net_income_latest") >= F.col("net_income_5_ago") * F.lit(factor)))
    growth = F.try_divide(F.col("net_income_latest").cast("double") - F.col("net_income_5_ago").cast("double"),
                          F.col("net_income_5_ago").cast("double")) * 100.0
    return passed.select("cik", "latest_company_name", F.col("latest_year").cast("int").alias("latest_year"),
                         "net_income_latest", (F.col("latest_year") - years_back).cast("int").alias("year_5_ago"),
                         "net_income_5_ago", growth.alias("growth_percentage"))


def screen_positive_fcf(panel: DataFrame, n: int = 5, min_years: int = 3) -> DataFrame:
    """At least ``min_years`` rows with positive free cash flow among the latest n years."""
    w = _window(panel, n, ["company_name", "calculated_free_cash_flow"])
    agg = w.groupBy("cik").agg(
        latest_value("company_name").alias("latest_company_name"),
        F.max("max_year").cast("int").alias("latest_year_for_cik"),
        count_if(F.col("calculated_free_cash_flow") > 0).alias("positive_fcf_years_count"))
    return agg.filter(F.col("positive_fcf_years_count") >= min_years).select(
        "cik", "latest_company_name", "latest_year_for_cik", "positive_fcf_years_count")


def is_quality_growth(least: Column, base: Column, latest: Column, fcf_years: Column, min_fcf_years: int = 3,
                      factor: Decimal = GROWTH_FACTOR) -> Column:
    """Whether a complete window passes: steady profit, income growth and mostly positive free cash flow."""
    return (least > 0) & (base > 0) & (latest >= base * F.lit(factor)) & (fcf_years >= min_fcf_years)


def screen_quality_growth(panel: DataFrame, n: int = 5, min_fcf_years: int = 3,
                          factor: Decimal = GROWTH_FACTOR, require_values: bool = False) -> DataFrame:
    """Steady profit, income growth and mostly positive FCF together: complete
    window, minimum net income > 0, base (max-4) income > 0 and latest >= 1.15
    x base, and at least three positive-FCF rows."""
    w = _window(panel, n, ["ticker", "company_name", "net_income_loss", "calculated_free_cash_flow"])
    base_year = F.col("max_year") - (n - 1)
    agg = w.groupBy("cik").agg(
        _years_present(require_values),
        latest_value("ticker").alias("latest_ticker"),
        latest_value("company_name").alias("latest_company_name"),
        F.max("max_year").cast("int").alias("latest_year_for_cik"),
        F.min("net_income_loss").alias("min_income_in_window"),
        value_at("year", F.col("max_year"), "net_income_loss").alias("net_income_latest"),
        value_at("year", base_year, "net_income_loss").alias("net_income_5_ago"),
        count_if(F.col("calculated_free_cash_flow") > 0).alias("positive_fcf_years_count"))
    passed = agg.filter((F.col("_years") == n) & is_quality_growth(
        F.col("min_income_in_window"), F.col("net_income_5_ago"), F.col("net_income_latest"),
        F.col("positive_fcf_years_count"), min_fcf_years, factor))
    return passed.select("cik", "latest_ticker", "latest_company_name", "latest_year_for_cik",
                         "min_income_in_window", "net_income_latest", "net_income_5_ago",
                         "positive_fcf_years_count")


def screen_dividend_growth(panel: DataFrame, n: int = 10, min_positive: int = 7, min_records: int = 7) -> DataFrame:
    """Complete latest-n window with dividends paid in at least ``min_positive``
    years and a dividend record in at least ``min_records`` years.  A record
    beats every earlier non-NULL value of the window; the first non-NULL value
    is a record if positive."""
    w = with_prior_max(_window(panel, n, ["ticker", "company_name", "dividends_paid"]), "dividends_paid",
                       out="_prior")
    agg = w.groupBy("cik").agg(
        F.countDistinct("year").alias("_years"),
        latest_value("ticker").alias("latest_ticker"),
        latest_value("company_name").alias("latest_company_name"),
        F.max("max_year").cast("int").alias("latest_year_for_cik"),
        count_if(F.col("dividends_paid") > 0).alias("positive_dividend_years_count"),
        count_if(is_record("dividends_paid", "_prior", first_positive_counts=True)).alias("increasing_dividend_years_count"))
    return agg.filter((F.col("_years") == n) & (F.col("positive_dividend_years_count") >= min_positive)
                      & (F.col("increasing_dividend_years_count") >= min_records)).select(
        "cik", "latest_ticker", "latest_company_name", "latest_year_for_cik",
        "positive_dividend_years_count", "increasing_dividend_years_count")


def _turnaround(panel: DataFrame, n: int) -> DataFrame:
    w = with_prior_max(_window(panel, n, ["ticker", "company_name", "net_income_loss"]), "net_income_loss",
                       out="_prior")
    return w.groupBy("cik").agg(
        F.count(F.lit(1)).alias("_rows"),
        latest_value("ticker").alias("latest_ticker"),
        latest_value("company_name").alias("latest_company_name"),
        F.max("max_year").cast("int").alias("latest_year_for_cik"),
        count_if(F.col("net_income_loss") < 0).alias("negative_years_count"),
        count_if(is_record("net_income_loss", "_prior")).alias("improvement_years_count"))


TURNAROUND_COLUMNS = ["cik", "latest_ticker", "latest_company_name", "latest_year_for_cik",
                      "negative_years_count", "improvement_years_count"]


def screen_turnaround_3y(panel: DataFrame) -> DataFrame:
    """Complete three-year window, years two and three both net-income records
    (strictly above every earlier value), and at least two losses."""
    agg = _turnaround(panel, 3)
    return agg.filter((F.col("_rows") == 3) & (F.col("improvement_years_count") == 2)
                      & (F.col("negative_years_count") >= 2)).select(*TURNAROUND_COLUMNS)


def screen_turnaround_5y(panel: DataFrame, min_records: int = 3, min_losses: int = 4) -> DataFrame:
    """Complete five-year window with at least three net-income records (the
    first year never counts, a tie is not a record) and at least four losses."""
    agg = _turnaround(panel, 5)
    return agg.filter((F.col("_rows") == 5) & (F.col("improvement_years_count") >= min_records)
                      & (F.col("negative_years_count") >= min_losses)).select(*TURNAROUND_COLUMNS)


def annual_growth_metrics(panel: DataFrame, metric: str = "net_income_loss", years_back: int = 4) -> DataFrame:
    """Growth of ``metric`` between year max-4 and the latest year, for
    companies with rows at both years: CAGR, total growth and turnaround."""
    w = _window(panel, years_back + 1, [metric])
    agg = w.groupBy("cik").agg(
        value_at("year", F.col("max_year") - years_back, metric).alias("base"),
        value_at("year", F.col("max_year"), metric).alias("latest"),
        count_if(F.col("year") == F.col("max_year") - years_back).alias("_base_rows"))
    return agg.filter(F.col("_base_rows") > 0).select(
        "cik", F.col("base").cast("decimal(28,4)").alias("base"), F.col("latest").cast("decimal(28,4)").alias("latest"),
        cagr_percent("base", "latest", years_back).alias("cagr_percent"),
        total_growth_percent("base", "latest").alias("total_percent"),
        is_turnaround("base", "latest").alias("is_turnaround"))


def annual_history_coverage(panel: DataFrame, n: int = 5) -> DataFrame:
    """Companies with at least ``n`` distinct years of history and their latest year."""
    return history_coverage(panel, n=n)
