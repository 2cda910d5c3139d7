"""Registry of reference SQL (DuckDB dialect) by job name.

Each statement reads the raw tables as views named after them and states
what the job returns independently of its Spark plan; the test suite
compares the jobs with these statements.  Jobs whose result SQL cannot state
without re-implementing a procedural rule have no entry.
"""

from __future__ import annotations

from fundlens.plans import annual_sql as a
from fundlens.plans import bulk_sql as b
from fundlens.plans import comparisons_sql as c
from fundlens.plans import filing_reports_sql as fr
from fundlens.plans import facts_sql as f
from fundlens.plans import listings_sql as l
from fundlens.plans import matrix_sql as m
from fundlens.plans import periods_sql as p
from fundlens.plans import positional_sql as po
from fundlens.plans import trailing_sql as t
from fundlens.plans import vendor_sql as v
from fundlens.sources import readers_sql as r

ORACLE_SQL: dict[str, str] = {
    "read_submissions": r.SUBMISSIONS_SQL,
    "read_numeric_facts": r.NUMERIC_FACTS_SQL,
    "read_quarters": r.QUARTERS_SQL,
    "read_ticker_map": r.TICKER_ENTRIES_SQL,
    "load_ticker_map": r.COMPANY_DIMENSION_SQL,
    "read_statement_matrix": r.STATEMENT_MATRIX_SQL,
    "read_bulk_statements": r.BULK_STATEMENTS_SQL,
    "read_company_facts": r.COMPANY_FACTS_SUMMARY_SQL,
    "filter_universe": l.UNIVERSE_SQL,
    "top_listings": l.TOP_BY_VOLUME_SQL,
    "clean_symbols": l.CLEAN_SYMBOLS_SQL,
    "load_numeric_facts": f.FACT_TABLE_SQL,
    "extract_company_facts": f.COMPANY_EXTRACT_SQL,
    "build_annual": a.ANNUAL_PANEL_SQL,
    "build_trailing_year": t.TRAILING_YEAR_SQL,
    "screen_steady_profit": a.STEADY_PROFIT_SQL,
    "screen_income_growth": a.INCOME_GROWTH_SQL,
    "screen_positive_fcf": a.POSITIVE_FCF_SQL,
    "screen_quality_growth": a.QUALITY_GROWTH_SQL,
    "screen_dividend_growth": a.DIVIDEND_GROWTH_SQL,
    "screen_turnaround_3y": a.TURNAROUND_3Y_SQL,
    "screen_turnaround_5y": a.TURNAROUND_5Y_SQL,
    "history_coverage": a.HISTORY_COVERAGE_SQL,
    "build_periods": p.PERIODS_SQL,
    "screen_ebitda_cagr": p.EBITDA_CAGR_SQL,
    "screen_ebitda_total_growth": p.EBITDA_TOTAL_GROWTH_SQL,
    "best_annual_facts": a.BEST_ANNUAL_FACTS_SQL,
    "annual_growth_metrics": a.ANNUAL_GROWTH_SQL,
    "read_statement_json": v.STATEMENT_STATUS_SQL,
    "stale_tickers": v.STALE_TICKERS_SQL,
    "screen_series_arrays": l.SERIES_ARRAYS_SQL,
    "screen_ebitda_only": m.EBITDA_ONLY_SQL,
    "summarize_matrix": m.MATRIX_SUMMARY_SQL,
    "flatten_company_facts": r.FLATTEN_COMPANY_FACTS_SQL,
    "build_bulk_financials": b.BULK_FINANCIALS_SQL,
    "overlay_statements": po.OVERLAY_STATEMENTS_SQL,
    "build_filing_reports": fr.FILING_REPORTS_SQL,
    "reconcile_facts": f.RECONCILE_SQL,
    "build_vendor_annual": v.VENDOR_ANNUAL_SQL,
    "screen_annual_financials": v.ANNUAL_FINANCIALS_SCREEN_SQL,
    "summarize_statements": v.STATEMENT_SUMMARY_SQL,
    "screen_summary": v.SUMMARY_SCREEN_SQL,
    "screen_report": v.SCREEN_REPORT_SQL,
    "backtest_quality_growth": a.BACKTEST_SQL,
    "fill_annual_gaps": c.FILLED_PANEL_SQL,
    "find_missing_tickers": c.MISSING_TICKERS_SQL,
    "rank_valuations": c.VALUATIONS_SQL,
}
