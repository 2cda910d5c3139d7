"""Quarterly dump facts -> keyed fact table -> per-company period table.

The fact table holds one row per fact key (adsh, tag, version, ddate, qtrs,
uom) enriched with its filing's context, plus a derived free-cash-flow fact
per filing and year.  The period table widens it to one row per company,
period end and duration with one column per catalogue concept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.catalog import FCF_CAPEX_TAGS, FCF_CFO_TAGS, PERIOD_CONCEPTS, period_tags
from fundlens.operators.dedupe import keep_first
from fundlens.operators.quarantine import split_valid
from fundlens.sources.filings import read_numeric_facts, read_submissions

FACT_KEY = ["adsh", "tag", "version", "ddate", "qtrs", "uom"]
FACT_COLUMNS = ["adsh", "tag", "version", "ddate", "qtrs", "uom", "value", "coreg", "footnote",
                "cik", "form", "period", "fy", "fp"]

DERIVED_FCF_TAG = "CalculatedFreeCashFlow"
DERIVED_VERSION = "custom/internal"
DERIVED_FOOTNOTE = "Calculated as CFO + CapEx"


def filing_listings(raw_submissions: DataFrame) -> DataFrame:
    """Filing lines reduced to their mergeable form (adsh, context, quarter, line)."""
    return raw_submissions.select(
        "adsh", F.col("cik").cast("bigint").alias("cik"), "form", F.col("period").cast("string").alias("period"),
        F.col("fy").cast("int").alias("fy"), "fp", "quarter", F.col("line").cast("bigint").alias("line"))


def first_listing(listings: DataFrame) -> DataFrame:
    """Per adsh, the line from the earliest quarter, then the lowest line.
    Order-independent, so merging listings batch by batch gives the same result."""
    return keep_first(listings, ["adsh"], ["quarter", "line"])


def filing_dimension_from(listings: DataFrame) -> DataFrame:
    """Filing context per adsh from reduced listings; filings without a company id are dropped."""
    return listings.filter(F.col("cik").isNotNull()).select(
        "adsh", "cik", "form", F.try_to_date(F.trim("period"), "yyyyMMdd").alias("period"), "fy", "fp")


def filing_dimension(raw_submissions: DataFrame) -> DataFrame:
    """One submission per adsh: the line from the earliest quarter, then the
    lowest line; filings without a company id are dropped."""
    return filing_dimension_from(first_listing(filing_listings(raw_submissions)))


def usable_facts(raw_facts: DataFrame, durations=(0, 1, 4), unit: str = "USD") -> tuple[DataFrame, DataFrame]:
    """(valid facts, quarantined facts with ``reject_reason``) among durations
    ``durations`` in ``unit``; a valid fact has a value and a valid ddate."""
    facts = read_numeric_facts(raw_facts).filter(F.col("qtrs").isin(list(durations)) & (F.col("uom") == unit))
    return split_valid(facts, [("missing or invalid value", F.col("value").isNull()),
                               ("missing or invalid ddate", F.col("ddate").isNull())])


VERSION_COLUMNS = [*FACT_KEY, "value", "footnote", "quarter", "line", "coreg", "coreg_quarter", "coreg_line"]


def fact_versions(valid: DataFrame) -> DataFrame:
    """Valid fact lines in mergeable form: each line is its own latest version
    and its own first-seen co-registrant."""
    return valid.select(*FACT_KEY, "value", "footnote", "quarter", "line", "coreg",
                        F.col("quarter").alias("coreg_quarter"), F.col("line").alias("coreg_line"))


def reduce_fact_versions(versions: DataFrame) -> DataFrame:
    """One row per fact key: value and footnote of the latest (quarter, line),
    co-registrant of the earliest.  Associative and order-independent, so a
    stored table plus new lines reduce to the same rows as one batch.  Lines are
    shuffled by filing, so that a join with the filings needs no second shuffle."""
    seq = F.struct("quarter", "line")
    cseq = F.struct("coreg_quarter", "coreg_line")
    return versions.repartition("adsh").groupBy(*FACT_KEY).agg(
        F.max_by(F.struct("value", "footnote", "quarter", "line"), seq).alias("_w"),
        F.min_by(F.struct("coreg", "coreg_quarter", "coreg_line"), cseq).alias("_c"),
    ).select(*FACT_KEY, "_w.value", "_w.footnote", "_w.quarter", "_w.line", "_c.coreg", "_c.coreg_quarter",
             "_c.coreg_line")


def latest_fact_per_key(facts: DataFrame) -> DataFrame:
    """One row per fact key: the fact from the latest quarter, then highest
    line; ``coreg`` keeps the first seen value."""
    return reduce_fact_versions(fact_versions(facts))


def derived_fcf_facts(facts: DataFrame, capex_sign: int = 1, pairing: str = "last_seen",
                      filings: DataFrame | None = None) -> DataFrame:
    """Per filing and year(ddate) among 4-quarter facts: the last-seen CFO and
    the last-seen capex give a ``CalculatedFreeCashFlow`` fact of CFO + capex
    (``capex_sign=-1`` subtracts instead), dated 31 December of that year.

    ``pairing="first_seen"`` takes the first-seen CFO and capex instead and
    dates the fact at the filing's period when that lies in the same year
    (``filings`` supplies adsh and period), else 31 December."""
    if pairing not in ("last_seen", "first_seen"):
        raise ValueError(f"unknown pairing {pairing!r}")
    annual = facts.filter(F.col("qtrs") == 4).select(
        "adsh", F.year("ddate").alias("year"), "tag", "value", "quarter", "line")
    seq = F.struct("quarter", "line")
    pick = F.max_by if pairing == "last_seen" else F.min_by
    pairs = annual.filter(F.col("tag").isin(FCF_CFO_TAGS + FCF_CAPEX_TAGS)).groupBy("adsh", "year").agg(
        pick(F.when(F.col("tag").isin(FCF_CFO_TAGS), F.col("value")),
             F.when(F.col("tag").isin(FCF_CFO_TAGS), seq)).alias("cfo"),
        pick(F.when(F.col("tag").isin(FCF_CAPEX_TAGS), F.col("value")),
             F.when(F.col("tag").isin(FCF_CAPEX_TAGS), seq)).alias("capex"))
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    ddate = year_end
    if pairing == "first_seen" and filings is not None:
        pairs = pairs.join(filings.select("adsh", F.col("period").alias("_period")), "adsh", "left")
        ddate = F.when(F.year("_period") == F.col("year"), F.col("_period")).otherwise(year_end)
    return pairs.filter(F.col("cfo").isNotNull() & F.col("capex").isNotNull()).select(
        "adsh", F.lit(DERIVED_FCF_TAG).alias("tag"), F.lit(DERIVED_VERSION).alias("version"),
        ddate.alias("ddate"), F.lit(4).alias("qtrs"),
        F.lit("USD").alias("uom"),
        F.bround(F.col("cfo") + F.col("capex") * F.lit(capex_sign), 4).cast("decimal(28,4)").alias("value"),
        F.lit(None).cast("string").alias("coreg"), F.lit(DERIVED_FOOTNOTE).alias("footnote"))


ANNUAL_FILING_FORMS = ["10-K", "10-K/A", "20-F", "20-F/A", "40-F", "40-F/A"]


def fact_table(reduced: DataFrame, listings: DataFrame, capex_sign: int = 1, pairing: str = "last_seen",
               forms: list[str] | None = None, lines: DataFrame | None = None) -> DataFrame:
    """The published fact table from reduced fact versions and reduced
    filing listings: reported facts plus derived FCF facts, with filing
    context.  ``forms`` keeps only filings of those forms (for an annual-only
    load, ``ANNUAL_FILING_FORMS``).

    The derived facts are paired from ``lines`` (valid fact lines) when
    given, else from the reduced versions; the latest line of a tag group is
    the same either way, and pairing from lines avoids planning the reduction
    of every fact twice (only the few CFO and capex lines are shuffled)."""
    filings = filing_dimension_from(listings)
    if forms is not None:
        filings = filings.filter(F.col("form").isin(list(forms)))
    derived = derived_fcf_facts(reduced if lines is None else lines, capex_sign, pairing, filings)
    reported = reduced.select("adsh", "tag", "version", "ddate", "qtrs", "uom", "value", "coreg", "footnote")
    # Joined before the union, which would lose the partitions by filing.
    return reduce(DataFrame.unionByName, [rows.join(filings, "adsh").select(*FACT_COLUMNS) for rows in (reported, derived)])


def load_numeric_facts(raw_submissions: DataFrame, raw_facts: DataFrame, capex_sign: int = 1,
                       pairing: str = "last_seen", forms: list[str] | None = None) -> DataFrame:
    """The keyed fact table from raw dump lines (see module docs).

    Facts keep durations 0, 1 and 4 in exactly 'USD'; facts of unknown
    filings are dropped.  CFO + capex follows the feed's convention of a
    negative capex; filers that report capex as a positive payment get an
    overstated figure, and ``capex_sign=-1`` gives CFO - capex instead.
    ``pairing`` and ``forms`` are those of :func:`fact_table`."""
    valid, _ = usable_facts(raw_facts)
    reduced = reduce_fact_versions(fact_versions(valid))
    listings = first_listing(filing_listings(raw_submissions))
    return fact_table(reduced, listings, capex_sign, pairing, forms, lines=valid)


def quarantined_facts(raw_facts: DataFrame) -> DataFrame:
    """Fact lines rejected by the load, with the reason."""
    _, rejected = usable_facts(raw_facts)
    return rejected


# -- period table -------------------------------------------------------------

PERIOD_KEYS = ["cik", "adsh", "form", "period", "fy", "fp", "ddate", "qtrs", "uom"]
PERIOD_MONEY = "decimal(22,2)"


def _concept_type(col: str) -> str:
    return "decimal(10,4)" if col.startswith("eps_") else PERIOD_MONEY


def build_periods(facts: DataFrame, durations=(1, 4), grain: str = "period") -> DataFrame:
    """One row per (cik, period end, duration) from the fact table.

    Facts with NULL in any grouping key are dropped.  Per filing, each tag
    takes its greatest taxonomy version; each concept takes its first present
    candidate tag.  When several filings report one period, the greatest adsh
    supplies the whole row; ``grain="filing"`` keeps one row per filing
    instead (keyed on cik, period end, duration and adsh).  ``ebitda`` is
    operating income plus D&A; ``calculated_fcf`` is CFO + capex when both
    exist.  A period whose facts all lie outside the catalogue keeps its row,
    with every measure NULL: the screens count it as a year of the company."""
    if grain not in ("period", "filing"):
        raise ValueError(f"unknown grain {grain!r}")
    tags = period_tags()
    keyed = facts.filter(F.col("qtrs").isin(list(durations)))
    for k in PERIOD_KEYS:
        keyed = keyed.filter(F.col(k).isNotNull())
    # One shuffle on the filing-period key serves both steps: the greatest
    # version per tag, then one column per catalogue tag.  Tags outside the
    # catalogue share one NULL tag, which keeps the period but has no column.
    keyed = keyed.withColumn("tag", F.when(F.col("tag").isin(tags), F.col("tag")))
    per_filing = keyed.repartition(*PERIOD_KEYS).groupBy(*PERIOD_KEYS).pivot("tag", sorted(tags)).agg(
        F.max_by("value", "version"))
    concepts = {col: F.coalesce(*[F.col(t) for t in cands]) for col, cands in PERIOD_CONCEPTS}
    rows = per_filing.select(*PERIOD_KEYS, *[c.alias(name) for name, c in concepts.items()])
    if grain == "filing":
        w = rows
    else:
        payload = [c for c in rows.columns if c not in ("cik", "ddate", "qtrs")]
        best = rows.groupBy("cik", "ddate", "qtrs").agg(
            F.max_by(F.struct(*payload), F.col("adsh")).alias("w"))
        w = best.select("cik", "ddate", "qtrs", "w.*")
    money = {name: F.col(name).cast(_concept_type(name)) for name, _ in PERIOD_CONCEPTS}
    cfo = F.col("net_cash_provided_by_used_in_operating_activities")
    capex = F.col("capital_expenditure")
    return w.select(
        F.col("cik").cast("bigint").alias("cik"), F.col("ddate").alias("period_end_date"),
        F.col("qtrs").cast("int").alias("period_duration_qtrs"), F.col("fy").cast("int").alias("fiscal_year"),
        F.col("fp").alias("fiscal_period"), "adsh", F.col("form").alias("form_type"),
        F.lit("USD").alias("currency"),
        *[c.alias(n) for n, c in money.items()],
        (money["operating_income_loss"] + money["depreciation_and_amortization"]).cast(PERIOD_MONEY).alias("ebitda"),
        (cfo + capex).cast("decimal(28,4)").alias("calculated_fcf"))


PERIOD_OUTPUT = ["cik", "period_end_date", "period_duration_qtrs", "fiscal_year", "fiscal_period", "adsh",
                 "form_type", "currency", "revenue", "net_income_loss",
                 "net_cash_provided_by_used_in_operating_activities", "capital_expenditure", "calculated_fcf"]


# -- extract and reconcile ----------------------------------------------------

EXTRACT_COLUMNS = FACT_COLUMNS


def extract_company_facts(raw_submissions: DataFrame, raw_facts: DataFrame, ciks: list[int] | None = None,
                          keep_order: bool = False) -> DataFrame:
    """Every fact line of the chosen companies (all when ``ciks`` is None) in
    any unit and duration, NULL values included.  A filing is taken only from
    the earliest quarter folder listing it, and its facts only from that same
    folder; repeated lines stay repeated.  Lines lacking adsh, tag, ddate or
    qtrs are dropped.  ``keep_order`` keeps the source quarter and line."""
    subs = read_submissions(raw_submissions)
    if ciks is not None:
        subs = subs.filter(F.col("cik").isin([int(c) for c in ciks]))
    first = keep_first(subs.select("adsh", "quarter", "line", "cik", "form", "period", "fy", "fp"),
                       ["adsh"], ["quarter", "line"]).drop("line")
    facts = read_numeric_facts(raw_facts)
    joined = facts.join(first, ["adsh", "quarter"], "inner")
    valid, _ = split_valid(joined, [("missing adsh", F.col("adsh").isNull()), ("missing tag", F.col("tag").isNull()),
                                    ("missing ddate", F.col("ddate").isNull()), ("missing qtrs", F.col("qtrs").isNull())])
    cols = EXTRACT_COLUMNS + (["quarter", "line"] if keep_order else [])
    return valid.select(*cols)


def reconcile_facts(extract: DataFrame, stored: DataFrame) -> DataFrame:
    """Differences between an extract (left, with quarter and line) and the
    stored fact table (right): keys on one side only, and value mismatches
    (NULL equals only NULL).  The last line of a repeated left key represents it."""
    left = extract.select(*FACT_KEY, F.col("value").alias("left_value"), F.struct("quarter", "line").alias("place"),
                          F.lit(None).cast(f"struct<value:{stored.schema['value'].dataType.simpleString()}>").alias("right"))
    right = stored.select(*FACT_KEY, F.lit(None).cast(left.schema["left_value"].dataType).alias("left_value"),
                          F.lit(None).cast(left.schema["place"].dataType).alias("place"), F.struct("value").alias("right"))
    # Both sides meet in one grouping; a join on keys that may be NULL would shuffle and sort each again.
    both = left.union(right).repartition("adsh").groupBy(*FACT_KEY).agg(
        F.max_by("left_value", "place").alias("left_value"), F.max("place").isNotNull().alias("in_left"),
        F.collect_list("right").alias("rights")).select(*FACT_KEY, "left_value", "in_left", F.explode_outer("rights").alias("right"))
    side = (F.when(F.col("right").isNull(), F.lit("left_only"))
            .when(~F.col("in_left"), F.lit("right_only"))
            .when(~F.col("left_value").eqNullSafe(F.col("right.value")), F.lit("mismatch")))
    return (both.select(*FACT_KEY, side.alias("side"), F.col("left_value").cast("decimal(28,4)").alias("left_value"),
                        F.col("right.value").cast("decimal(28,4)").alias("right_value"))
            .filter(F.col("side").isNotNull()))
