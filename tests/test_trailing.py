"""Trailing twelve months on hand-made company-facts documents."""

from decimal import Decimal

from fundlens.plans.trailing import build_trailing_year
from tests.test_annual import docs, fact, pt


def points(values):
    return [pt(str(v), fy, form="10-K" if fp == "FY" else "10-Q", filed=f"{fy + 1}-02-01", fp=fp) for (fy, fp), v in values.items()]


def trailing(spark, revenues, incomes=None):
    facts = [fact("us-gaap", "Revenues", [("USD", revenues)])]
    if incomes:
        facts.append(fact("us-gaap", "NetIncomeLoss", [("USD", incomes)]))
    got = build_trailing_year(docs(spark, [(1, "Acme", None, facts)])).collect()
    return {(r.fiscal_year, r.fiscal_period): (r.trailing_revenue, r.trailing_net_income) for r in got}


def test_quarters_replace_those_of_the_year_before(spark):
    got = trailing(spark, points({(2020, "FY"): 100, (2020, "Q1"): 10, (2020, "Q2"): 20, (2020, "Q3"): 30,
                                  (2021, "Q1"): 11, (2021, "Q2"): 22, (2021, "Q3"): 33, (2021, "FY"): 140}))
    assert got == {(2020, "FY"): (100, None), (2021, "Q1"): (101, None), (2021, "Q2"): (103, None),
                   (2021, "Q3"): (106, None), (2021, "FY"): (140, None)}


def test_a_missing_quarter_or_year_leaves_no_value(spark):
    got = trailing(spark, points({(2020, "FY"): 100, (2020, "Q1"): 10, (2020, "Q3"): 30, (2021, "Q1"): 11, (2021, "Q2"): 22,
                                  (2021, "Q3"): 33, (2023, "Q1"): 5, (2022, "Q1"): 4}),
                   points({(2020, "FY"): 7.5, (2020, "Q1"): 1, (2020, "Q2"): 1, (2021, "Q1"): 2, (2021, "Q2"): 2}))
    assert got == {(2020, "FY"): (100, Decimal("7.5")), (2021, "Q1"): (101, Decimal("8.5")), (2021, "Q2"): (None, Decimal("9.5"))}


def test_latest_filed_usable_quarter_counts(spark):
    quarter = [pt("9", 2020, "10-Q", "2021-05-01", fp="Q1"), pt("8", 2020, "8-K", "2021-06-01", fp="Q1"),
               pt("7", 2020, "10-Q", "2021-06-01", fp="Q1"), pt("0", 2020, "10-Q", "2021-07-01", fp="Q1"),
               pt("x", 2020, "10-Q", "2021-07-01", fp="Q1"), pt("6", 2020, "", "2021-08-01", fp="Q1"),
               pt("5", 2020, "10-Q", "soon", fp="Q1")]
    got = trailing(spark, [*quarter, *points({(2020, "FY"): 100, (2021, "Q1"): 20})])
    assert got[2021, "Q1"] == (112, None)
