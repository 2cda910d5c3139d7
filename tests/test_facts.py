"""Quarterly dump facts: load, periods, extract and reconcile on hand-made lines."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from fundlens.functions import parse_ymd_date
from fundlens.plans import facts as fx

SUBS = "adsh string, cik bigint, name string, form string, period string, fy int, fp string, filed string, " \
       "quarter string, line bigint"
NUMS = "adsh string, tag string, version string, coreg string, ddate string, qtrs int, uom string, value string, " \
       "footnote string, quarter string, line bigint"


def subs(spark):
    return spark.createDataFrame([
        ("A1", 10, "Ten", "10-K", "20201231", 2020, "FY", "20210301", "2021q1", 2),
        ("A1", 10, "TEN ", "10-K", "20201231", 2020, "FY", "20210301", "2021q2", 2),   # listed again later
        ("B1", None, "NoCik", "10-K", "20201231", 2020, "FY", "20210301", "2021q1", 3),
        ("C1", 20, "Twenty", "10-Q", "20230230", 2021, "Q1", "20210501", "2021q2", 3),  # impossible period
    ], SUBS)


def nums(spark):
    return spark.createDataFrame([
        ("A1", "NetCashProvidedByUsedInOperatingActivities", "us-gaap/2020", "", "20201231", 4, "USD", "100.00005", None, "2021q1", 2),
        ("A1", "PaymentsToAcquirePropertyPlantAndEquipment", "us-gaap/2020", None, "20201231", 4, "USD", "-3.0E1", "", "2021q1", 3),
        ("A1", "Revenues", "us-gaap/2020", "SeriesA", "20201231", 4, "USD", "500.0000", None, "2021q1", 4),
        ("A1", "Revenues", "us-gaap/2020", "SeriesB", "20201231", 4, "USD", "501.0000", "restated", "2021q2", 9),
        ("A1", "Revenues", "us-gaap/2020", None, "20201231", 2, "USD", "7", None, "2021q1", 5),      # qtrs 2
        ("A1", "EarningsPerShareBasic", "us-gaap/2020", None, "20201231", 4, "USD/shares", "1.2", None, "2021q1", 6),
        ("A1", "Assets", "us-gaap/2020", None, "20201231", 0, "USD", "n/a", None, "2021q1", 7),      # junk value
        ("B1", "Revenues", "us-gaap/2020", None, "20201231", 4, "USD", "1", None, "2021q1", 8),     # no-cik filing
        ("Z9", "Revenues", "us-gaap/2020", None, "20201231", 4, "USD", "1", None, "2021q1", 9),     # orphan
        ("C1", "Revenues", "us-gaap/2021", None, "20210331", 1, "USD", "40", None, "2021q2", 4),
    ], NUMS)


def test_load_numeric_facts(spark):
    out = {(r.adsh, r.tag, r.qtrs): r for r in fx.load_numeric_facts(subs(spark), nums(spark)).collect()}
    assert set(out) == {("A1", "NetCashProvidedByUsedInOperatingActivities", 4),
                        ("A1", "PaymentsToAcquirePropertyPlantAndEquipment", 4), ("A1", "Revenues", 4),
                        ("A1", "CalculatedFreeCashFlow", 4), ("C1", "Revenues", 1)}
    rev = out[("A1", "Revenues", 4)]
    assert rev.value == Decimal("501.0000") and rev.coreg == "SeriesA" and rev.footnote == "restated"
    assert out[("A1", "NetCashProvidedByUsedInOperatingActivities", 4)].value == Decimal("100.0000")  # half-even
    assert out[("A1", "NetCashProvidedByUsedInOperatingActivities", 4)].coreg is None
    fcf = out[("A1", "CalculatedFreeCashFlow", 4)]
    assert fcf.value == Decimal("70.0000") and str(fcf.ddate) == "2020-12-31" and fcf.version == "custom/internal"
    assert out[("C1", "Revenues", 1)].period is None and out[("C1", "Revenues", 1)].cik == 20
    rejected = fx.quarantined_facts(nums(spark)).collect()
    assert [r.tag for r in rejected] == ["Assets"]


def test_load_is_independent_of_partitioning(spark):
    a = fx.load_numeric_facts(subs(spark), nums(spark))
    b = fx.load_numeric_facts(subs(spark).repartition(3), nums(spark).repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_periods(spark):
    facts = fx.load_numeric_facts(subs(spark), nums(spark))
    rows = {(r.cik, r.period_duration_qtrs): r for r in fx.build_periods(facts).collect()}
    a = rows[(10, 4)]
    assert a.revenue == Decimal("501.00") and a.calculated_fcf == Decimal("70.0000") and a.currency == "USD"
    assert (20, 1) not in rows   # NULL period drops the fact from the pivot


def test_extract_and_reconcile(spark):
    ext = fx.extract_company_facts(subs(spark), nums(spark), ciks=[10], keep_order=True)
    assert ext.count() == 6            # A1 lines of its first folder only, any unit, junk value kept
    stored = fx.load_numeric_facts(subs(spark), nums(spark)).filter("cik = 10")
    rec = {(r.tag, r.qtrs, r.uom): r.side for r in fx.reconcile_facts(ext, stored).collect()}
    assert rec[("CalculatedFreeCashFlow", 4, "USD")] == "right_only"
    assert rec[("EarningsPerShareBasic", 4, "USD/shares")] == "left_only"
    assert rec[("Revenues", 4, "USD")] == "mismatch"


FACTS = "adsh string, tag string, version string, ddate date, qtrs int, uom string, value decimal(28,4), " \
        "coreg string, footnote string, cik bigint, form string, period date, fy int, fp string"


def test_build_periods_versions_candidates_and_filings(spark):
    import datetime as dt
    end = dt.date(2020, 12, 31)

    def fact(adsh, cik, tag, version, value):
        return (adsh, tag, version, end, 4, "USD", Decimal(value), None, None, cik, "10-K", end, 2020, "FY")

    rows = [
        fact("0001", 1, "Revenues", "us-gaap/2019", "10"),
        fact("0001", 1, "Revenues", "us-gaap/2020", "11"),                       # greater version wins
        fact("0002", 2, "SalesRevenueNet", "us-gaap/2020", "21"),
        fact("0002", 2, "RevenueFromContractWithCustomerExcludingAssessedTax", "us-gaap/2020", "20"),
        fact("0003", 3, "Revenues", "us-gaap/2020", "30"),
        fact("0004", 3, "Revenues", "us-gaap/2020", "31"),                       # same period, greater adsh
        fact("0004", 3, "NetIncomeLoss", "us-gaap/2020", "5"),
        fact("0004", 3, "NetIncomeLoss", "us-gaap/2020", "5"),                   # repeated row
        fact("0005", 4, "UnknownTag", "us-gaap/2020", "99"),                     # no catalogue tag: a row of NULLs
    ]
    facts = spark.createDataFrame(rows, FACTS)
    out = {r.cik: r for r in fx.build_periods(facts).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[4].adsh == "0005" and out[4].revenue is None
    assert out[1].revenue == Decimal("11.00")
    assert out[2].revenue == Decimal("20.00")          # first candidate tag in catalogue order
    assert out[3].adsh == "0004" and out[3].revenue == Decimal("31.00") and out[3].net_income_loss == Decimal("5.00")
    later = spark.createDataFrame([fact("0009", 1, "UnknownTag", "us-gaap/2020", "1")], FACTS)
    newest = fx.build_periods(facts.union(later)).filter("cik = 1").first()
    assert newest.adsh == "0009" and newest.revenue is None   # the greatest adsh supplies the whole row
    again = fx.build_periods(facts.repartition(3))
    assert again.exceptAll(fx.build_periods(facts)).count() == 0


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_are_shuffled_by_filing_only(spark):
    plan = re.sub(r"#\d+L?", "", physical_plan(fx.load_numeric_facts(subs(spark), nums(spark))))
    assert "hashpartitioning(adsh, " in plan and "hashpartitioning(adsh, tag" not in plan


def test_reconcile_groups_both_sides_at_once(spark):
    """Keys that are NULL match each other, and a stored key that comes twice is compared twice."""
    key = "adsh string, tag string, version string, ddate date, qtrs int, uom string, value decimal(28,4)"
    day = dt.date(2020, 12, 31)
    extract = spark.createDataFrame([
        ("A", "T", None, day, None, "USD", Decimal(1), "2021q1", 1), ("A", "T", None, day, None, "USD", Decimal(2), "2021q1", 2),
        ("B", "T", "v", day, 4, "USD", None, "2021q1", 3), ("C", "T", "v", day, 4, "USD", None, "2021q1", 4),
        ("E", "T", "v", day, 4, "USD", Decimal(5), "2021q1", 5)], f"{key}, quarter string, line bigint")
    stored = spark.createDataFrame([
        ("A", "T", None, day, None, "USD", Decimal(2)), ("A", "T", None, day, None, "USD", Decimal(3)),
        ("A", "T", None, day, None, "USD", Decimal(3)), ("B", "T", "v", day, 4, "USD", None),
        ("D", "T", "v", day, 4, "USD", None), ("E", "T", "v", day, 4, "USD", None)], key)
    found = fx.reconcile_facts(extract, stored)
    assert sorted((r.adsh, r.side, str(r.left_value), str(r.right_value)) for r in found.collect()) == [
        ("A", "mismatch", "2.0000", "3.0000"), ("A", "mismatch", "2.0000", "3.0000"), ("C", "left_only", "None", "None"),
        ("D", "right_only", "None", "None"), ("E", "mismatch", "5.0000", "None")]
    assert "FullOuter" not in physical_plan(found)


def test_periods_are_widened_without_lists(spark):
    plan = physical_plan(fx.build_periods(fx.load_numeric_facts(subs(spark), nums(spark))))
    assert "pivotfirst" in plan and "collect_list" not in plan


def test_compact_dates_are_parsed_as_by_their_pattern(spark):
    texts = ["20231231", " 20240229 ", "20230229", "20231301", "00000101", "00010101", "2023-1-1", "2023 1 1", "+2023101",
             "-2023101", "2023123", "202312311", "+120231231", "abcdefgh", "2023123x", "2023T101", "", " ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_ymd_date("t").cast("string").alias("got"), F.try_to_date(F.trim("t"), "yyyyMMdd").cast("string").alias("want"))
    assert [(r.t, r.got) for r in rows.collect()] == [(r.t, r.want) for r in rows.collect()]
    assert [r.got for r in rows.limit(3).collect()] == ["2023-12-31", "2024-02-29", None]
