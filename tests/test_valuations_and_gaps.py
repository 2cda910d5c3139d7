"""Valuations, suggested tickers, the filled panel and the backtest on small made-up rows."""

from decimal import Decimal

import pytest

from fundlens.operators.ranking import with_rank
from fundlens.plans.backtest import backtest_quality_growth
from fundlens.plans.missing_tickers import find_missing_tickers
from fundlens.plans.valuations import rank_valuations


def test_rank_over_several_ranges(spark):
    values = [None, 5.0, 5.0, -1.0, *[float(i % 40) for i in range(300)]]
    df = spark.createDataFrame(list(enumerate(values)), "id int, x double")
    for ranges in (2, 7, 256):
        got = {r.id: r.rank for r in with_rank(df, "x", "rank", ranges).collect()}
        assert got == {i: None if v is None else 1 + sum(w is not None and w > v for w in values)
                       for i, v in enumerate(values)}
    assert with_rank(df.filter("x is null"), "x", "rank").collect()[0]["rank"] is None
    assert with_rank(df.limit(0), "x", "rank").collect() == []


def test_backtest_uses_no_later_rows(spark):
    schema = "cik bigint, year int, net_income_loss decimal(28,4), calculated_free_cash_flow decimal(28,4)"

    def company(cik, incomes, fcf=1, first=2015):
        return [(cik, first + i, None if v is None else Decimal(v), Decimal(fcf)) for i, v in enumerate(incomes)]
    rows = (company(1, [10, 10, 10, 10, 12, 13, 1]) + company(2, [10, 10, 10, 10, 11, 5]) + company(3, [10, 9, 8, 7, 20, None])
            + company(4, [10, 10, 10, 10, 20, 30], fcf=-1) + company(5, [1, 2, 3, 4, 5]))
    got = {r.year: tuple(r)[1:] for r in backtest_quality_growth(spark.createDataFrame(rows, schema)).collect()}
    assert got == {2019: (1, 1, 100.0, 2, 1, 50.0), 2020: (1, 0, 0.0, 0, 0, None)}
    earlier = [r for r in rows if r[1] <= 2020]
    assert {r.year: tuple(r)[1:] for r in backtest_quality_growth(spark.createDataFrame(earlier, schema)).collect()} == {2019: got[2019]}


def test_names_match_without_case_accents_and_punctuation(spark):
    names = {1: "Société Générale S.A.", 2: "Ørsted", 3: "...", 4: "Known Inc", 5: " Twin Corp ", 6: "TWIN CORP.", 7: "Taken"}
    filings = [(f"a{cik}", cik, name, "20200101", "2020q1", cik) for cik, name in names.items()]
    filings += [("z", 1, "Old name", "20190101", "2020q1", 90), ("z", 1, "No date", "20209999", "2020q1", 91)]
    submissions = spark.createDataFrame(filings, "adsh string, cik bigint, name string, filed string, quarter string, line bigint").selectExpr(
        "*", "'10-K' as form", "'20191231' as period", "2019 as fy", "'FY' as fp")
    entries = spark.createDataFrame([(1, "4", "KNO", "Known"), (2, "99", " tk.a", "Other"), (3, "1", "SOG", " ")],
                                    "pos bigint, cik_str string, ticker string, title string").selectExpr(
        "*", "'u' as source_url", "timestamp'2024-01-01' as downloaded_at")
    listings = spark.createDataFrame([
        ("NYSE:SOG", "SOCIÉTÉ GENERALE SA"), ("OTC:SOG", "societe generale sa"), ("NYSE:ORS", "Orsted"), ("NYSE:DOT", "!"),
        ("NYSE:KNO", "Known Inc"), ("NYSE:TWN", "Twin Corp"), ("NYSE:TK.A", "Taken"), ("NYSE:$X", "Taken"), ("NYSE:NUL", None)],
        "symbol string, name string")
    got = {tuple(r) for r in find_missing_tickers(submissions, entries, listings).collect()}
    assert got == {(1, "Société Générale S.A.", "SOG", True), (5, "Twin Corp", "TWN", False), (6, "TWIN CORP.", "TWN", False)}


def test_valuations(spark):
    listings = spark.createDataFrame([
        (f"NYSE:{t}", p, "NYSE", True, "stock", "common", cap) for t, p, cap in (
            ("A", 1, 1e8), ("A/PL", 1, 2e8), ("B", 1, 1e8), ("C", 1, float("inf")), ("D", 1, 1e8), ("E", 1, 1e8), ("F", 1, 1e6))],
        "symbol string, page int, exchange string, is_primary boolean, type string, subtype string, market_cap_basic double")
    annual = spark.createDataFrame([
        ("A", 2022, "USD", 9e9, 1e9, 0.0, 1.0, 1.0, 1.0, 1.0), ("A", 2023, "USD", None, 2e7, None, 1e7, 5e7, 1e7, 1e7),
        ("B", 2023, "USD", 2e7, None, None, None, None, 1e7, -5.0), ("C", 2023, "USD", 1e7, None, None, None, None, None, None),
        ("D", 2023, "EUR", 1e7, None, None, None, None, None, None), ("E", 2023, "USD", None, None, 1.0, 1e7, 0.0, 0.0, 0.0),
        ("F", 2023, "USD", 1e7, None, None, None, None, None, None)],
        "ticker string, year int, currency string, free_cash_flow double, operating_cash_flow double, capital_expenditure double, "
        "net_income double, total_debt double, cash_and_equivalents double, ebitda double")
    got = {r.ticker: tuple(r)[1:] for r in rank_valuations(listings, annual).collect()}
    assert got == {"A": (2023, 2e8, 2.4e8, pytest.approx(10), pytest.approx(5), pytest.approx(24), 2),
                   "B": (2023, 1e8, None, pytest.approx(20), None, None, 1),
                   "E": (2023, 1e8, 1e8, None, pytest.approx(10), None, None)}
