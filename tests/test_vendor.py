"""Vendor statements: summaries, annual combine, staleness (made-up rows)."""

from datetime import datetime

from pyspark.sql import functions as F

from fundlens.plans import vendor as v

COLS = ["ticker", "statement", "pos", "fetched_at", "calendar_year", "date", "filling_date", "reported_currency",
        "revenue", "gross_profit", "operating_income", "net_income", "interest_expense", "income_before_tax",
        "ebitda", "eps", "depreciation_and_amortization", "total_assets", "total_liabilities", "total_debt",
        "total_equity", "cash_and_cash_equivalents", "operating_cash_flow", "capital_expenditure", "free_cash_flow",
        "dividends_paid", "error_message"]
T1 = datetime(2025, 1, 5, 2)


def row(ticker, statement, pos, year, fetched=T1, err=None, **m):
    base = {c: None for c in COLS}
    base.update(ticker=ticker, statement=statement, pos=pos, fetched_at=fetched, calendar_year=year,
                date=f"{str(year)[:4]}-12-31" if year else None, error_message=err)
    base.update(m)
    return tuple(base[c] for c in COLS)


def frame(spark, rows):
    schema = ", ".join(f"{c} {'int' if c == 'pos' else 'timestamp' if c == 'fetched_at' else 'string' if c in ('ticker', 'statement', 'calendar_year', 'date', 'filling_date', 'reported_currency', 'error_message') else 'double'}" for c in COLS)
    return spark.createDataFrame(rows, schema)


def good(t, ebitda_base=100.0, with_rep=True):
    rows = []
    for i, y in enumerate(range(2024, 2017, -1)):
        e = ebitda_base * (1.2 ** (2024 - 2018 - (2024 - y)))
        rows.append(row(t, "income", i, f"{y}.0" if i == 0 else str(y), ebitda=e if with_rep else None,
                        operating_income=e - 10, depreciation_and_amortization=None if with_rep else 10.0))
        rows.append(row(t, "cash_flow", i, str(y), operating_cash_flow=50.0, capital_expenditure=None if i == 2 else -10.0,
                        depreciation_and_amortization=10.0))
        rows.append(row(t, "balance", i, str(y), total_assets=1000.0))
    return rows


def test_summary_and_fallbacks(spark):
    rows = good("AAA") + good("BBB", with_rep=False)
    rows += [row("ERR", s, 0, None, err="Invalid key") for s in ("income", "balance", "cash_flow")]  # made-up API error
    rows += [r for r in good("SHORT") if r[2] < 3]
    out = {r.ticker: r for r in v.summarize_statements(frame(spark, rows)).collect()}
    a = out["AAA"]
    assert not a.data_fetch_error and a.latest_data_year == 2024 and a.earliest_data_year == 2020
    assert a.positive_fcf_years_count == 5 and abs(a.ebitda_cagr_percent - 20.0) < 1e-9
    assert out["BBB"].ebitda_latest == out["AAA"].ebitda_latest        # OI + income D&A
    assert out["ERR"].data_fetch_error and out["ERR"].latest_data_year is None
    assert out["SHORT"].data_fetch_error and out["SHORT"].is_ebitda_turnaround is None


def test_vendor_annual_and_stale(spark):
    later = datetime(2025, 1, 8, 2)
    rows = good("AAA") + [tuple(later if c == "fetched_at" else x for c, x in zip(COLS, r)) for r in good("AAA")[:3]]
    rows += [r for r in good("NOCF") if r[1] != "cash_flow"]
    df = frame(spark, rows)
    ann = v.build_vendor_annual(df).collect()
    assert {r.ticker for r in ann} == {"AAA"} and {r.year for r in ann} == {2024}   # latest fetch only
    stale = {r.ticker for r in v.stale_tickers(df, F.lit(datetime(2025, 1, 8, 3))).collect()}
    assert stale == {"NOCF"}
