"""Published jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the raw input tables as ``<name>.parquet``.  Every job reads
the whole of its input tables; parameters keep the defaults of the screens
they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.plans import annual_screens as screens
from fundlens.plans import backtest as _backtest
from fundlens.plans import bulk as _bulk
from fundlens.plans import comparisons as _comparisons
from fundlens.plans import facts as _facts
from fundlens.plans import filing_reports as _reports
from fundlens.plans import listings as _listings
from fundlens.plans import matrix as _matrix
from fundlens.plans import missing_tickers as _missing_tickers
from fundlens.plans import period_screens as _period_screens
from fundlens.plans import positional as _positional
from fundlens.plans import restatements as _restatements
from fundlens.plans import valuations as _valuations
from fundlens.plans import vendor as _vendor
from fundlens.plans.annual import best_annual_facts as _best_annual_facts
from fundlens.plans.annual import build_annual as _build_annual
from fundlens.plans.companies import load_ticker_map as _load_ticker_map
from fundlens.plans.trailing import build_trailing_year as _build_trailing_year
from fundlens.session import written
from fundlens.sources import bulk as _bulk_source
from fundlens.sources import company_facts as cf
from fundlens.sources import filings as _filings
from fundlens.sources import positional as _positional_source
from fundlens.sources.tables import read_table

ANNUAL_OUTPUT = ["cik", "year", "ticker", "company_name", "form", "filed_date", "period_end_date",
                 "revenues", "net_income_loss", "operating_cash_flow", "capital_expenditures",
                 "dividends_paid", "assets", "eps_basic", "shares_basic_weighted_avg",
                 "calculated_free_cash_flow"]


# -- company dimension and company-facts documents --------------------------

def read_ticker_map(spark: SparkSession, folder: str) -> DataFrame:
    return cf.read_ticker_map(read_table(spark, folder, "ticker_map"))


def load_ticker_map(spark: SparkSession, folder: str) -> DataFrame:
    return _load_ticker_map(read_table(spark, folder, "ticker_map"))


def read_company_facts(spark: SparkSession, folder: str) -> DataFrame:
    return cf.read_company_facts(read_table(spark, folder, "company_facts"))


def flatten_company_facts(spark: SparkSession, folder: str) -> DataFrame:
    return cf.flatten_company_facts(read_table(spark, folder, "company_facts"))


def best_annual_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _best_annual_facts(read_table(spark, folder, "company_facts"))


def build_trailing_year(spark: SparkSession, folder: str) -> DataFrame:
    return _build_trailing_year(read_table(spark, folder, "company_facts"))


def annual_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The full annual panel (all catalogue concepts) built from the folder's tables."""
    docs = read_table(spark, folder, "company_facts")
    return _build_annual(docs, load_ticker_map(spark, folder))


def build_annual(spark: SparkSession, folder: str) -> DataFrame:
    return annual_panel(spark, folder).select(*ANNUAL_OUTPUT)


# -- annual screens -------------------------------------------------------------

def screen_steady_profit(spark: SparkSession, folder: str) -> DataFrame:
    return screens.screen_steady_profit(annual_panel(spark, folder))


def screen_income_growth(spark: SparkSession, folder: str) -> DataFrame:
    return screens.screen_income_growth(annual_panel(spark, folder))


def screen_positive_fcf(spark: SparkSession, folder: str) -> DataFrame:
    return screens.screen_positive_fcf(annual_panel(spark, folder))


def screen_quality_growth(spark: SparkSession, folder: str) -> DataFrame:
    return screens.screen_quality_growth(annual_panel(spark, folder))


def screen_dividend_growth(spark: SparkSession, folder: str) -> DataFrame:
    return screens.screen_dividend_growth(annual_panel(spark, folder))


def screen_turnaround_3y(spark: SparkSession, folder: str) -> DataFrame:
    return screens.screen_turnaround_3y(annual_panel(spark, folder))


def screen_turnaround_5y(spark: SparkSession, folder: str) -> DataFrame:
    return screens.screen_turnaround_5y(annual_panel(spark, folder))


def backtest_quality_growth(spark: SparkSession, folder: str) -> DataFrame:
    return _backtest.backtest_quality_growth(annual_panel(spark, folder))


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return screens.annual_history_coverage(annual_panel(spark, folder))


def annual_growth_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return screens.annual_growth_metrics(annual_panel(spark, folder))


# -- quarterly dump facts ----------------------------------------------------------



def read_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return _filings.read_submissions(read_table(spark, folder, "submissions"))


def read_numeric_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _filings.read_numeric_facts(read_table(spark, folder, "numeric_facts"))


def read_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return _filings.read_quarters(read_table(spark, folder, "submissions", ["quarter"]),
                                  read_table(spark, folder, "numeric_facts", ["quarter"]))


def load_numeric_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _facts.load_numeric_facts(read_table(spark, folder, "submissions"),
                                     read_table(spark, folder, "numeric_facts"))


def load_numeric_facts_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with free cash flow from each filing's first-seen cash-flow figures."""
    return _facts.load_numeric_facts(read_table(spark, folder, "submissions"),
                                     read_table(spark, folder, "numeric_facts"), pairing="first_seen")


def find_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return _restatements.find_restatements(read_table(spark, folder, "submissions"),
                                           read_table(spark, folder, "numeric_facts"))


def period_table(spark: SparkSession, folder: str) -> DataFrame:
    """The full period table (all catalogue concepts plus ebitda)."""
    return _facts.build_periods(load_numeric_facts(spark, folder))


def build_periods(spark: SparkSession, folder: str) -> DataFrame:
    return period_table(spark, folder).select(*_facts.PERIOD_OUTPUT)


def screen_ebitda_cagr(spark: SparkSession, folder: str) -> DataFrame:
    # The screen reads the table twice: for its latest year and for the rows of the last years.
    periods = written(period_table(spark, folder), "periods")
    return _period_screens.screen_ebitda_cagr(periods, load_ticker_map(spark, folder))


def screen_ebitda_total_growth(spark: SparkSession, folder: str) -> DataFrame:
    return _period_screens.screen_ebitda_total_growth(period_table(spark, folder), load_ticker_map(spark, folder))


def extract_company_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _facts.extract_company_facts(read_table(spark, folder, "submissions"),
                                        read_table(spark, folder, "numeric_facts"))


def reconcile_facts(spark: SparkSession, folder: str) -> DataFrame:
    subs = read_table(spark, folder, "submissions")
    nums = read_table(spark, folder, "numeric_facts")
    left = _facts.extract_company_facts(subs, nums, keep_order=True)
    return _facts.reconcile_facts(left, _facts.load_numeric_facts(subs, nums))


# -- vendor statements ----------------------------------------------------------------

def latest_fetch_time(statements: DataFrame):
    """Default ``as_of`` of the vendor jobs: the time of the newest fetch in the
    table, as a scalar subquery, so results do not depend on the wall clock."""
    return statements.agg(F.max("fetched_at")).scalar()


def read_statement_json(spark: SparkSession, folder: str) -> DataFrame:
    return _vendor.statement_status(read_table(spark, folder, "vendor_statements"), cap=5)


def stale_tickers(spark: SparkSession, folder: str) -> DataFrame:
    vs = read_table(spark, folder, "vendor_statements")
    return _vendor.stale_tickers(vs, latest_fetch_time(vs))


def vendor_annual(spark: SparkSession, folder: str) -> DataFrame:
    """All stored vendor annual columns, built into an empty store."""
    return _vendor.build_vendor_annual(read_table(spark, folder, "vendor_statements"))


def build_vendor_annual(spark: SparkSession, folder: str) -> DataFrame:
    return vendor_annual(spark, folder).select(*_vendor.VENDOR_ANNUAL_OUTPUT)


def statement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _vendor.summarize_statements(read_table(spark, folder, "vendor_statements"))


def summarize_statements(spark: SparkSession, folder: str) -> DataFrame:
    return statement_summary(spark, folder).select(*_vendor.SUMMARY_OUTPUT)


def screen_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _vendor.screen_summary(statement_summary(spark, folder))


def screen_report(spark: SparkSession, folder: str) -> DataFrame:
    return _vendor.screen_report(screen_summary(spark, folder))


def screen_annual_financials(spark: SparkSession, folder: str) -> DataFrame:
    vs = read_table(spark, folder, "vendor_statements")
    return _vendor.screen_annual_financials(_vendor.build_vendor_annual(vs), latest_fetch_time(vs))


# -- statement matrices ---------------------------------------------------------------

def read_statement_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix.read_statement_matrix(read_table(spark, folder, "statement_matrix"))


def summarize_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix.summarize_matrix(read_table(spark, folder, "statement_matrix")).select(*_matrix.MATRIX_SUMMARY_OUTPUT)


def screen_ebitda_only(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix.screen_ebitda_only(read_table(spark, folder, "statement_matrix"))


# -- scanner listings -------------------------------------------------------------------

def filter_universe(spark: SparkSession, folder: str) -> DataFrame:
    return _listings.filter_universe(read_table(spark, folder, "listings"))


def top_listings(spark: SparkSession, folder: str) -> DataFrame:
    return _listings.top_listings(read_table(spark, folder, "listings"))


def clean_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return _listings.clean_symbols(read_table(spark, folder, "listings"))


def screen_series_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return _listings.screen_series_arrays(read_table(spark, folder, "listings"))


# -- bulk statements and per-filing reports --------------------------------------

def read_bulk_statements(spark: SparkSession, folder: str) -> DataFrame:
    return _bulk_source.read_bulk_statements(read_table(spark, folder, "bulk_statements")).select(
        "simfin_id", "statement", "fiscal_year", "ticker", "report_date", "publish_date")


def build_bulk_financials(spark: SparkSession, folder: str) -> DataFrame:
    return _bulk.build_bulk_financials(read_table(spark, folder, "bulk_statements")).select(*_bulk.BULK_OUTPUT)


def read_positional_statements(spark: SparkSession, folder: str) -> DataFrame:
    return _positional_source.read_positional_statements(read_table(spark, folder, "positional_statements"))


def overlay_statements(spark: SparkSession, folder: str) -> DataFrame:
    return _positional.overlay_statements(read_table(spark, folder, "positional_statements")).select(
        *_positional.OVERLAY_OUTPUT)


def build_filing_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.build_filing_reports(read_table(spark, folder, "report_index"),
                                         read_table(spark, folder, "report_facts")).select(*_reports.REPORT_OUTPUT)


# -- several jobs side by side ------------------------------------------------------

def compare_annual_sources(spark: SparkSession, folder: str) -> DataFrame:
    return _comparisons.compare_annual_sources(build_annual(spark, folder), build_vendor_annual(spark, folder),
                                               build_bulk_financials(spark, folder))


def fill_annual_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _comparisons.fill_annual_gaps(build_annual(spark, folder), build_vendor_annual(spark, folder),
                                         build_bulk_financials(spark, folder))


def find_missing_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return _missing_tickers.find_missing_tickers(read_table(spark, folder, "submissions"), read_table(spark, folder, "ticker_map"),
                                                 read_table(spark, folder, "listings"))


def rank_valuations(spark: SparkSession, folder: str) -> DataFrame:
    return _valuations.rank_valuations(read_table(spark, folder, "listings"), vendor_annual(spark, folder))


def build_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that pass any screen keyed by company, with the screens they pass."""
    panel = written(annual_panel(spark, folder), "annual")
    periods, companies = written(period_table(spark, folder), "periods"), load_ticker_map(spark, folder)
    return _comparisons.build_shortlist({
        "screen_steady_profit": screens.screen_steady_profit(panel),
        "screen_income_growth": screens.screen_income_growth(panel),
        "screen_positive_fcf": screens.screen_positive_fcf(panel),
        "screen_quality_growth": screens.screen_quality_growth(panel),
        "screen_dividend_growth": screens.screen_dividend_growth(panel),
        "screen_turnaround_3y": screens.screen_turnaround_3y(panel),
        "screen_turnaround_5y": screens.screen_turnaround_5y(panel),
        "screen_ebitda_cagr": _period_screens.screen_ebitda_cagr(periods, companies),
        "screen_ebitda_total_growth": _period_screens.screen_ebitda_total_growth(periods, companies),
    }, companies)
