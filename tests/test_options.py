"""Opt-in choices of the loads and screens, on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.plans import annual_screens as screens
from fundlens.plans.annual import best_annual_facts
from fundlens.plans.facts import ANNUAL_FILING_FORMS, build_periods, load_numeric_facts
from fundlens.sources.company_facts import DOCUMENT_SCHEMA

T0 = dt.datetime(2025, 1, 1)
SUB = ("adsh string, cik bigint, name string, form string, period string, fy int, fp string, filed string, "
       "quarter string, line bigint")
NUM = ("adsh string, tag string, version string, coreg string, ddate string, qtrs int, uom string, value string, "
       "footnote string, quarter string, line bigint")


def _doc(spark, points):
    """One made-up company-facts document with net income points
    (end, val, fy, form, filed) in document order."""
    pts = [(end, val, f"a{i}", fy, "FY", form, filed, None) for i, (end, val, fy, form, filed) in enumerate(points)]
    facts = [("us-gaap", "NetIncomeLoss", "Net income", "", [("USD", pts)])]
    return spark.createDataFrame([(1, "Co", "CIK0000000001.json", T0, None, facts)], DOCUMENT_SCHEMA)


def test_annual_tie_break_and_zero(spark):
    docs = _doc(spark, [("2022-12-31", "5", 2023, "10-K", "2024-02-01"),
                        ("2023-12-31", "7", 2023, "10-K", "2024-02-01"),
                        ("2021-12-31", "3", 2022, "10-K", "2023-02-01"),
                        ("2021-12-31", "0", 2022, "10-K", "2023-06-01")])

    def values(**kw):
        return {r.fy: r.value for r in best_annual_facts(docs, **kw).collect()}
    assert values() == {2023: Decimal("5"), 2022: Decimal("3")}
    assert values(tie_break="latest_end")[2023] == Decimal("7")
    assert values(zero_as_null=False)[2022] == Decimal("0")


def test_require_values_in_screens(spark):
    schema = "cik bigint, year int, ticker string, company_name string, net_income_loss decimal(28,4), " \
             "calculated_free_cash_flow decimal(28,4)"
    vals = ["100", None, "110", "120", "130"]
    p = spark.createDataFrame([(1, 2016 + i, "T", "N", None if v is None else Decimal(v), Decimal("1"))
                               for i, v in enumerate(vals)], schema)
    assert [r.cik for r in screens.screen_steady_profit(p).collect()] == [1]
    assert screens.screen_steady_profit(p, require_values=True).count() == 0
    assert [r.cik for r in screens.screen_quality_growth(p).collect()] == [1]
    assert screens.screen_quality_growth(p, require_values=True).count() == 0


def _dump(spark):
    # made-up filings: two annual reports and a quarterly one for the same company
    subs = spark.createDataFrame([
        ("k1", 7, "Co", "10-K", "20230630", 2023, "FY", "20230901", "2023q3", 1),
        ("q1", 7, "Co", "10-Q", "20230930", 2024, "Q1", "20231101", "2023q4", 1),
        ("k0", 7, "Co", "10-K", "20230630", 2023, "FY", "20230801", "2023q3", 2)], SUB)
    cfo, capex = "NetCashProvidedByUsedInOperatingActivities", "PaymentsToAcquirePropertyPlantAndEquipment"
    nums = spark.createDataFrame([
        ("k1", cfo, "v1", "", "20230630", 4, "USD", "100", "", "2023q3", 10),
        ("k1", cfo, "v2", "", "20230630", 4, "USD", "90", "", "2023q3", 11),
        ("k1", capex, "v1", "", "20230630", 4, "USD", "-30", "", "2023q3", 12),
        ("k1", "Revenues", "v1", "", "20230630", 4, "USD", "500", "", "2023q3", 13),
        ("k0", "Revenues", "v1", "", "20230630", 4, "USD", "480", "", "2023q3", 14),
        ("q1", "Revenues", "v1", "", "20230930", 1, "USD", "130", "", "2023q4", 5)], NUM)
    return subs, nums


def test_fact_load_variants(spark):
    subs, nums = _dump(spark)

    def fcf(**kw):
        rows = load_numeric_facts(subs, nums, **kw).filter(F.col("tag") == "CalculatedFreeCashFlow").collect()
        return [(r.ddate, r.value) for r in rows]
    assert fcf() == [(dt.date(2023, 12, 31), Decimal("60.0000"))]
    assert fcf(pairing="first_seen") == [(dt.date(2023, 6, 30), Decimal("70.0000"))]
    annual_only = load_numeric_facts(subs, nums, forms=ANNUAL_FILING_FORMS)
    assert {r.adsh for r in annual_only.collect()} == {"k0", "k1"}


def test_period_grain_and_empty_rows(spark):
    subs, nums = _dump(spark)
    facts = load_numeric_facts(subs, nums)
    by_period = build_periods(facts).filter(F.col("period_duration_qtrs") == 4).collect()
    # the derived FCF fact of a June year end is dated December and keeps that period
    june, december = dt.date(2023, 6, 30), dt.date(2023, 12, 31)
    assert {(r.adsh, r.period_end_date, r.revenue) for r in by_period} == {("k1", june, Decimal("500.00")), ("k1", december, None)}
    by_filing = build_periods(facts, grain="filing").filter(F.col("period_duration_qtrs") == 4).collect()
    assert {(r.adsh, r.revenue) for r in by_filing} == {("k0", Decimal("480.00")), ("k1", Decimal("500.00")), ("k1", None)}
    only_derived = facts.filter(F.col("tag") == "CalculatedFreeCashFlow")
    assert build_periods(only_derived).count() == 1
