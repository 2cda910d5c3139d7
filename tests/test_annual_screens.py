"""Screens over a hand-made annual panel, and set identities on real tables."""

from decimal import Decimal

from fundlens.plans import annual_screens as s

PANEL = "cik bigint, year int, ticker string, company_name string, net_income_loss decimal(28,4), " \
        "calculated_free_cash_flow decimal(28,4), dividends_paid decimal(28,4)"


def panel(spark, rows):
    return spark.createDataFrame(
        [(c, y, f"T{c}-{y}", f"N{c}-{y}", None if ni is None else Decimal(ni), None if f is None else Decimal(f),
          None if dv is None else Decimal(dv)) for c, y, ni, f, dv in rows], PANEL)


def test_quality_growth_and_parts(spark):
    rows = [(1, y, ni, f, None) for y, ni, f in
            [(2016, "100", "1"), (2017, "120", "-1"), (2018, None, "2"), (2019, "110", "3"), (2020, "115", "-5")]]
    rows += [(2, y, "10", "1", None) for y in (2016, 2017, 2019, 2020)]        # gap year: incomplete window
    rows += [(3, 2016, "100", "1", None), (3, 2020, "114.9999", "1", None)]    # growth just short of 15 %
    p = panel(spark, rows)
    q = {r.cik: r for r in s.screen_quality_growth(p).collect()}
    assert set(q) == {1}
    assert q[1].min_income_in_window == Decimal("100") and q[1].latest_ticker == "T1-2020"
    assert q[1].positive_fcf_years_count == 3
    assert {r.cik for r in s.screen_steady_profit(p).collect()} == {1}
    assert {r.cik for r in s.screen_income_growth(p).collect()} == {1}
    assert {r.cik for r in s.screen_positive_fcf(p).collect()} == {1, 2}


def test_turnaround_records(spark):
    # records are strict: -4 after -4 is a tie; the first year never counts
    five = [(1, 2016 + i, v, "0", None) for i, v in enumerate(["-5", "-4", "-3", "-3", "-1"])]
    five += [(4, 2016 + i, v, "0", None) for i, v in enumerate(["-5", "-4", "-4", "-4", "-1"])]
    three = [(2, 2018, "-3", "0", None), (2, 2019, "-2", "0", None), (2, 2020, "-1", "0", None)]
    tie = [(3, 2018, "-3", "0", None), (3, 2019, "-3", "0", None), (3, 2020, "-1", "0", None)]
    p = panel(spark, five + three + tie)
    t5 = {r.cik: r for r in s.screen_turnaround_5y(p).collect()}
    assert set(t5) == {1}
    assert t5[1].improvement_years_count == 3 and t5[1].negative_years_count == 5
    assert {r.cik for r in s.screen_turnaround_3y(p).collect()} == {2}


def test_dividend_first_positive_is_record(spark):
    vals = ["1", "2", "2", "3", "4", "5", "6", "7", "8", "9"]
    p = panel(spark, [(1, 2011 + i, "1", "1", v) for i, v in enumerate(vals)]
              + [(2, 2011 + i, "1", "1", v) for i, v in enumerate(["0"] + vals[1:])])
    out = {r.cik: r for r in s.screen_dividend_growth(p).collect()}
    assert out[1].increasing_dividend_years_count == 9 and out[1].positive_dividend_years_count == 10
    assert out[2].increasing_dividend_years_count == 8


def test_flagship_is_intersection(spark, data_dir):
    from fundlens import jobs
    folder = f"{data_dir}/sf0.001"
    p = jobs.annual_panel(spark, folder).cache()
    q4 = {r.cik for r in s.screen_quality_growth(p).collect()}
    parts = [{r.cik for r in f(p).collect()} for f in (s.screen_steady_profit, s.screen_income_growth,
                                                     s.screen_positive_fcf)]
    assert q4 == parts[0] & parts[1] & parts[2]
