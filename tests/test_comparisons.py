"""Restatements, sources side by side and the shortlist on small made-up rows."""

from datetime import date
from fundlens.plans.facts import load_numeric_facts
from fundlens.plans.restatements import find_restatements

SUBMISSIONS = "adsh string, cik bigint, name string, form string, period string, fy int, fp string, filed string, quarter string, line bigint"
FACTS = ("adsh string, tag string, version string, coreg string, ddate string, qtrs int, uom string, value string, "
         "footnote string, quarter string, line bigint")


def filing(adsh, filed, line, period="20200630"):
    return adsh, 1, "A", "10-K", period, 2020, "FY", filed, "2020q1", line


def fact(adsh, tag, value, line, coreg=None, ddate="20200630"):
    return adsh, tag, "v", coreg, ddate, 4, "USD", value, None, "2020q1", line


def test_restatements(spark):
    subs = spark.createDataFrame([filing("a", "20200301", 1), filing("b", "20200201", 2), filing("c", "junk", 3)], SUBMISSIONS)
    facts = spark.createDataFrame([
        fact("b", "Assets", "7", 1), fact("b", "Assets", "10", 2), fact("a", "Assets", "15", 3), fact("a", "Assets", "99", 4, "Sub"),
        fact("a", "Same", "1", 5), fact("b", "Same", "1.0", 6), fact("a", "Once", "1", 7),
        fact("c", "Zero", "0", 8), fact("a", "Zero", "5", 9), fact("b", "Zero", "-5", 10), fact("a", "Bad", None, 11)], FACTS)
    got = {r.tag: r for r in find_restatements(subs, facts).collect()}
    assert set(got) == {"Assets", "Zero"}
    assets, zero = got["Assets"], got["Zero"]
    assert (assets.first_adsh, assets.first_value, assets.latest_adsh, assets.latest_value) == ("b", 10, "a", 15)
    assert (assets.filing_count, assets.change_percent, assets.ddate) == (2, 50.0, date(2020, 6, 30))
    assert (zero.first_adsh, zero.latest_value, zero.filing_count, zero.change_percent) == ("c", 5, 3, None)


def test_first_seen_cash_flow_is_dated_at_the_filing_period(spark):
    cfo, capex = "NetCashProvidedByUsedInOperatingActivities", "PaymentsToAcquirePropertyPlantAndEquipment"
    subs = spark.createDataFrame([filing("a", "20200301", 1), filing("b", "20200301", 2, None)], SUBMISSIONS)
    facts = spark.createDataFrame([row for adsh in "ab" for row in (
        fact(adsh, cfo, "10", 1), fact(adsh, cfo, "20", 2), fact(adsh, capex, "-3", 3), fact(adsh, capex, "-4", 4, "Sub"))], FACTS)
    got = load_numeric_facts(subs, facts, pairing="first_seen").filter("tag = 'CalculatedFreeCashFlow'").collect()
    assert {(r.adsh, r.ddate, r.value) for r in got} == {("a", date(2020, 6, 30), 7), ("b", date(2020, 12, 31), 7)}
