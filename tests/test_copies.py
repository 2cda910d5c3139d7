"""Repeated input rows that the feeds deliver as exact copies change no keyed result.

The test doubles every row of the tables whose repeated rows are copies and
runs each job that returns one row per key on both folders.
"""

import os
import tempfile

import pytest

from fundlens import jobs

COPIED = ["submissions", "numeric_facts", "vendor_statements", "listings", "statement_matrix",
          "bulk_statements", "report_facts"]
ONCE = ["company_facts", "ticker_map", "report_index"]

KEYED_JOBS = ["load_numeric_facts", "build_periods", "screen_ebitda_cagr", "screen_ebitda_total_growth",
              "reconcile_facts", "build_vendor_annual", "summarize_statements", "screen_summary",
              "screen_annual_financials", "read_statement_json", "stale_tickers", "summarize_matrix",
              "screen_ebitda_only", "read_statement_matrix", "filter_universe", "top_listings", "clean_symbols",
              "screen_series_arrays", "build_bulk_financials", "build_filing_reports"]


@pytest.fixture(scope="module")
def doubled(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in COPIED + ONCE:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        if t in COPIED:
            df = df.unionByName(df)
        df.write.parquet(os.path.join(dst, f"{t}.parquet"))
    return src, dst


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_copies_change_nothing(spark, doubled, name):
    src, dst = doubled
    fn = getattr(jobs, name)
    once = sorted(repr(tuple(r)) for r in fn(spark, src).collect())
    twice = sorted(repr(tuple(r)) for r in fn(spark, dst).collect())
    assert once == twice
