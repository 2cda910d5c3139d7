"""Annual panel built from company-facts documents (hand-made documents)."""

from decimal import Decimal

from fundlens.plans.annual import best_annual_facts, build_annual
from fundlens.sources.company_facts import DOCUMENT_SCHEMA


def pt(val, fy, form="10-K", filed="2021-02-01", end="2020-12-31", fp="FY", accn="a"):
    return (end, val, accn, fy, fp, form, filed, None)


def fact(taxonomy, tag, units):
    return (taxonomy, tag, None, None, [(u, pts) for u, pts in units])


def docs(spark, rows):
    from datetime import datetime
    full = [(cik, name, f"CIK{cik}.json", datetime(2025, 1, 1), err, facts) for cik, name, err, facts in rows]
    return spark.createDataFrame(full, DOCUMENT_SCHEMA)


def dim(spark, rows):
    return spark.createDataFrame(rows, "cik bigint, ticker string, company_name string")


def test_point_precedence_and_zero(spark):
    d = docs(spark, [(1, "Acme", None, [
        fact("us-gaap", "NetIncomeLoss", [("USD", [
            pt("100", 2020, form="10-K/A", filed="2021-06-01"),   # amendment loses to exact 10-K
            pt("90", 2020, form="10-K", filed="2021-02-01"),
            pt("95", 2020, form="10-K", filed="2021-02-01"),      # same filing date: earlier point wins
            pt("0", 2021, form="10-K", filed="2022-03-01"),       # zero never wins
            pt("70", 2021, form="8-K", filed="2022-01-01"),
            pt("n/a", 2022, form="10-K", filed="2023-01-01"),     # unparseable never wins
            pt("5", 2023, fp="Q1"),                               # quarterly point ignored
        ])]),
        fact("us-gaap", "WeightedAverageNumberOfSharesOutstandingBasic", [("shares", [
            pt("0", 2020), pt("1.5E3", 2021, filed="2022-03-01")])]),
    ])])
    best = {(r.tag, r.fy): r for r in best_annual_facts(d).collect()}
    assert best[("NetIncomeLoss", 2020)].value == Decimal("90")
    assert best[("NetIncomeLoss", 2021)].value == Decimal("70")
    assert ("NetIncomeLoss", 2022) not in best and ("NetIncomeLoss", 2023) not in best
    assert best[("WeightedAverageNumberOfSharesOutstandingBasic", 2020)].value == 0
    assert best[("WeightedAverageNumberOfSharesOutstandingBasic", 2021)].value == 1500


def test_first_present_tag_even_without_usable_points(spark):
    d = docs(spark, [(2, "Beta", None, [
        fact("us-gaap", "Revenues", [("USD", [pt("10", 2019, fp="Q2")])]),   # present but unusable
        fact("ifrs-full", "Revenue", [("USD", [pt("99", 2019)])]),
        fact("ifrs-full", "ProfitLoss", [("EUR", [pt("7", 2019)]), ("CNY", [pt("8", 2019)])]),
    ])])
    rows = build_annual(d, dim(spark, [(2, "BETA", "Beta Title")])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.revenues is None                     # the US-GAAP tag was chosen and had no FY point
    assert r.net_income_loss == Decimal("7")      # first listed unit when USD is absent
    assert r.company_name == "Beta"


def test_identity_metadata_and_fcf(spark):
    d = docs(spark, [
        (3, "  ", None, [
            fact("us-gaap", "Assets", [("USD", [pt("500", 2020, form="10-K", filed="2021-01-05", end="2020-12-31")])]),
            fact("us-gaap", "NetCashProvidedByUsedInOperatingActivities",
                 [("USD", [pt("50", 2020, form="10-K", filed="2021-03-01", end="2020-12-30")])]),
            fact("us-gaap", "PaymentsToAcquirePropertyPlantAndEquipment", [("USD", [pt("20", 2020)])]),
        ]),
        (4, "N/A", None, [fact("us-gaap", "Assets", [("USD", [pt("1", 2020)])])]),
        (5, "Gone", "<html>rate limited</html>", None),                  # made-up undecodable download
        (6, "Not mapped", None, [fact("us-gaap", "Assets", [("USD", [pt("1", 2020)])])]),
    ])
    out = {r.cik: r for r in build_annual(d, dim(spark, [(3, "CCC", "Gamma Inc"), (4, "DDD", "Delta"),
                                                         (5, "EEE", "Eps")])).collect()}
    assert set(out) == {3, 4}
    g = out[3]
    assert g.company_name == "Gamma Inc" and g.ticker == "CCC"
    assert g.calculated_free_cash_flow == Decimal("30.0000")
    assert str(g.filed_date) == "2021-03-01" and str(g.period_end_date) == "2020-12-30"
    assert out[4].company_name == "Delta"
