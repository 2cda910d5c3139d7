"""Order of the period screens' results, on hand-made periods."""

from decimal import Decimal

from fundlens.plans.period_screens import screen_ebitda_cagr, screen_ebitda_total_growth

SCHEMA = ("cik bigint, fiscal_year int, period_end_date date, period_duration_qtrs int, ebitda decimal(22,2), "
          "calculated_fcf decimal(28,4)")


def periods(spark, growth):
    from datetime import date
    rows = [(cik, 2019 + i, date(2019 + i, 12, 31), 4, Decimal(100 + i * step), Decimal(1))
            for cik, step in growth.items() for i in range(5)]
    return spark.createDataFrame(rows, SCHEMA)


def test_companies_without_ticker_come_last(spark):
    companies = spark.createDataFrame([(2, "ZZ", "Z"), (3, "AA", "A")], "cik bigint, ticker string, company_name string")
    table = periods(spark, {1: 50, 2: 40, 3: 30})
    assert [r.ticker for r in screen_ebitda_total_growth(table, companies).collect()] == ["AA", "ZZ", None]


def test_greatest_growth_comes_first(spark):
    companies = spark.createDataFrame([], "cik bigint, ticker string, company_name string")
    table = periods(spark, {1: 30, 2: 90, 3: 60})
    assert [r.cik for r in screen_ebitda_cagr(table, companies).collect()] == [2, 3, 1]
