"""Company-facts documents -> per-company, per-fiscal-year annual panel.

For every document and catalogue concept the first candidate tag present in
the document is used (US-GAAP candidates before IFRS), even if that tag then
yields no usable point.  The unit is USD, ``shares`` for share counts or
``USD/shares`` for EPS, else the first unit listed.  Among a fiscal year's
points an exact 10-K or 20-F beats other forms, then the latest filing date,
then the earlier position in the document; zero (except for share counts) and
unparseable values never win.

Tag and unit choice run inside each document row with higher-order array
functions, so documents are never shuffled whole.  Only two aggregations
shuffle: the best point per (cik, concept, fy), which combines map-side and
spreads even one huge filer over its concepts and years, and the widening per
(cik, fy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.catalog import ANNUAL_COLUMNS, ANNUAL_CONCEPTS, EXPECTED_UNIT, annual_column_type
from fundlens.functions import parse_decimal, parse_iso_date, parse_whole_number
from fundlens.functions.literals import literal_array, literal_map
from fundlens.sources.company_facts import split_documents

PRIMARY_ANNUAL_FORMS = ["10-K", "20-F"]

IDENTITY_COLUMNS = ["cik", "year", "ticker", "company_name", "form", "filed_date", "period_end_date"]


def _fact_key(f: Column) -> Column:
    return F.concat_ws(":", f["taxonomy"], f["tag"])


def _candidate_tags() -> list[str]:
    out: list[str] = []
    for _, _, tags in ANNUAL_CONCEPTS:
        out += [t for t in tags if t not in out]
    return out


def _tag_feeds() -> Column:
    """Literal map: candidate "taxonomy:tag" -> the concepts it may feed, each
    with the higher-priority candidates that pre-empt it when present."""
    feeds: dict[str, list[dict]] = {}
    for pos, (_, _, tags) in enumerate(ANNUAL_CONCEPTS):
        for prio, t in enumerate(tags):
            feeds.setdefault(t, []).append({"concept_pos": pos, "higher": list(tags[:prio])})
    return literal_map(feeds, "array<struct<concept_pos:int, higher:array<string>>>")


def chosen_concept_units(docs: DataFrame) -> DataFrame:
    """One row per (document, concept) whose first present candidate tag has
    units: cik, concept, concept_pos, kind, taxonomy, tag, unit, points.

    Facts are trimmed to catalogue tags inside each document and exploded;
    a fact feeds a concept unless a higher-priority candidate of that concept
    is present in the same document.  Expressions stay small whatever the
    catalogue size, and no join or shuffle is involved."""
    ok, _ = split_documents(docs)
    candidates = literal_array(_candidate_tags())
    trimmed = ok.select(
        "cik",
        F.array_intersect(F.transform("facts", _fact_key), candidates).alias("present"),
        F.filter("facts", lambda f: F.array_contains(candidates, _fact_key(f))).alias("facts"))
    facts = trimmed.select("cik", "present", F.explode("facts").alias("f"))
    feeds = facts.select("cik", "present", F.col("f.taxonomy").alias("taxonomy"), F.col("f.tag").alias("tag"),
                         F.col("f.units").alias("units"),
                         F.explode(F.try_element_at(_tag_feeds(), _fact_key(F.col("f")))).alias("c"))
    names = literal_array([column for column, _, _ in ANNUAL_CONCEPTS])
    kinds = literal_array([kind for _, kind, _ in ANNUAL_CONCEPTS])
    pos = F.col("c.concept_pos")
    rows = (feeds.filter(F.size(F.array_intersect(F.col("c.higher"), F.col("present"))) == 0)
            .select("cik", F.element_at(names, pos + 1).alias("concept"), pos.cast("int").alias("concept_pos"),
                    F.element_at(kinds, pos + 1).alias("kind"), "taxonomy", "tag", "units"))
    expected = (F.when(F.col("kind") == "shares", F.lit(EXPECTED_UNIT["shares"]))
                .when(F.col("kind") == "eps", F.lit(EXPECTED_UNIT["eps"]))
                .otherwise(F.lit(EXPECTED_UNIT["money"])))
    idx = F.array_position(F.transform("units", lambda u: u["unit"]), expected)
    unit = F.when(idx > 0, F.try_element_at("units", idx.cast("int"))).otherwise(F.try_element_at("units", F.lit(1)))
    return (rows.filter(F.size("units") > 0)
            .select("cik", "concept", "concept_pos", "kind", "taxonomy", "tag", unit.alias("u"))
            .select("cik", "concept", "concept_pos", "kind", "taxonomy", "tag",
                    F.col("u.unit").alias("unit"), F.col("u.points").alias("points")))


def annual_points(docs: DataFrame, zero_as_null: bool = True, periods: tuple[str, ...] = ("FY",)) -> DataFrame:
    """Usable fiscal-year points of each chosen concept, with their array position.

    A point needs a non-empty form, an fp among ``periods`` (full years by
    default), a fiscal year and a valid filing date.  Share counts are truncated to whole numbers and keep zero; other
    values must parse and, unless ``zero_as_null`` is False, be non-zero (a
    reported zero is then treated as missing and a lower-ranked point wins)."""
    units = chosen_concept_units(docs)
    pts = units.select("cik", "concept", "concept_pos", "kind", "taxonomy", "tag", "unit",
                       F.posexplode("points").alias("point_pos", "p"))
    filed = parse_iso_date("p.filed")
    raw_val = F.col("p.val")
    share_val = parse_whole_number(raw_val).cast("decimal(38,10)")
    money_val = parse_decimal(raw_val, 38, 10)
    money = F.when(money_val != 0, money_val) if zero_as_null else money_val
    value = F.when(F.col("kind") == "shares", share_val).otherwise(money)
    return (pts
            .filter(F.col("p.form").isNotNull() & (F.col("p.form") != "") & F.col("p.fp").isin(list(periods))
                    & F.col("p.fy").isNotNull())
            .select("cik", "concept", "concept_pos", "kind", "taxonomy", "tag", "unit", "point_pos",
                    F.col("p.fy").cast("int").alias("fy"), F.col("p.fp").alias("fp"), F.col("p.form").alias("form"),
                    filed.alias("filed"), parse_iso_date("p.end").alias("end_date"),
                    F.col("p.accn").alias("accn"), value.alias("value"))
            .filter(F.col("filed").isNotNull() & F.col("value").isNotNull()))


def best_concept_facts(docs: DataFrame, zero_as_null: bool = True, tie_break: str = "first_listed",
                       annual_forms: list[str] | None = None) -> DataFrame:
    """The winning point per (cik, concept, fy): a form in ``annual_forms``
    (exactly 10-K or 20-F by default), then the latest filing date, then --
    with ``tie_break="first_listed"`` -- the earlier position in the document.
    Comparatives of one filing share fy and filing date, so the first listed
    (often the oldest period) wins; ``tie_break="latest_end"`` prefers the
    latest period end before the position."""
    if tie_break not in ("first_listed", "latest_end"):
        raise ValueError(f"unknown tie_break {tie_break!r}")
    pts = annual_points(docs, zero_as_null)
    forms = list(annual_forms or PRIMARY_ANNUAL_FORMS)
    order = [F.col("form").isin(forms).alias("is_annual"), F.col("filed")]
    if tie_break == "latest_end":
        order.append(F.col("end_date").alias("end_date"))
    rank = F.struct(*order, (-F.col("point_pos")).alias("neg_pos"))
    best = F.max_by(F.struct("taxonomy", "tag", "unit", "value", "form", "filed", "end_date", "accn"), rank)
    return (pts.groupBy("cik", "concept", "concept_pos", "kind", "fy").agg(best.alias("b"))
            .select("cik", "concept", "concept_pos", "kind", "fy", "b.*"))


def best_annual_facts(docs: DataFrame, **choice) -> DataFrame:
    """Long form of the chosen annual facts: one row per (cik, tag, fy).

    Two concepts that share a candidate tag choose the same point, so the
    concept with the lower catalogue position represents it.  ``choice`` takes
    the arguments of :func:`best_concept_facts`."""
    best = best_concept_facts(docs, **choice)
    one = F.min_by(F.struct("unit", "value", "form", "filed", "end_date", "accn"), F.col("concept_pos"))
    return (best.groupBy("cik", "tag", "fy").agg(one.alias("b"))
            .select(F.col("cik").cast("bigint").alias("cik"), "tag", F.col("fy").cast("int").alias("fy"),
                    F.col("b.unit").alias("unit"), F.col("b.value").cast("decimal(38,10)").alias("value"),
                    F.col("b.form").alias("form"), F.col("b.filed").alias("filed"),
                    F.col("b.end_date").alias("end_date"), F.col("b.accn").alias("accn")))


def widen_annual(best: DataFrame) -> DataFrame:
    """One row per (cik, fy) with one typed column per concept.

    A group holds at most one row per catalogue concept, so its values are
    gathered into a small map and spread into columns by projection.  form,
    filed date and period end come from the concept winner with an annual
    form, then the latest filing, then the earliest catalogue position."""
    meta_rank = F.struct(F.col("form").isin(PRIMARY_ANNUAL_FORMS), F.col("filed"), -F.col("concept_pos"))
    wide = best.groupBy("cik", "fy").agg(
        F.max_by(F.struct("form", "filed", "end_date"), meta_rank).alias("m"),
        F.map_from_entries(F.collect_list(F.struct("concept_pos", "value"))).alias("v"))
    return wide.select(
        F.col("cik").cast("bigint").alias("cik"), F.col("fy").cast("int").alias("year"),
        F.col("m.form").alias("form"), F.col("m.filed").alias("filed_date"),
        F.col("m.end_date").alias("period_end_date"),
        *[F.try_element_at("v", F.lit(pos)).cast(annual_column_type(c)).alias(c) for pos, c in enumerate(ANNUAL_COLUMNS)])


def free_cash_flow_minus(cfo: str, capex: str) -> Column:
    """CFO minus capital expenditures, NULL unless both exist."""
    return (F.col(cfo) - F.col(capex)).cast("decimal(28,4)")


def build_annual(docs: DataFrame, companies: DataFrame, **choice) -> DataFrame:
    """The annual panel: identity, metadata, all catalogue concepts and
    ``calculated_free_cash_flow`` for companies present in ``companies``
    (the cleaned ticker dimension: cik, ticker, company_name).

    company_name is the document's trimmed entity name unless blank or 'N/A',
    else the dimension's name, else 'N/A'.  ``choice`` takes the arguments of
    :func:`best_concept_facts`."""
    wide = widen_annual(best_concept_facts(docs, **choice))
    names = docs.select("cik", F.col("entity_name"))
    dim = companies.select("cik", F.col("ticker").alias("_ticker"), F.col("company_name").alias("_title"))
    entity = F.trim("entity_name")
    name = (F.when(F.col("entity_name").isNotNull() & (entity != "") & (F.col("entity_name") != "N/A"), entity)
            .otherwise(F.coalesce(F.nullif(F.trim("_title"), F.lit("")), F.lit("N/A"))))
    joined = wide.join(dim, "cik", "inner").join(names, "cik", "left")
    return joined.select(
        "cik", "year", F.col("_ticker").alias("ticker"), name.alias("company_name"),
        "form", "filed_date", "period_end_date",
        *ANNUAL_COLUMNS,
        free_cash_flow_minus("operating_cash_flow", "capital_expenditures").alias("calculated_free_cash_flow"))


ANNUAL_PATCH_COLUMNS = list(ANNUAL_COLUMNS)


def annual_load_summary(docs: DataFrame, panel: DataFrame) -> DataFrame:
    """Per-load counts: documents 'processed' (at least one year loaded),
    'skipped' (no facts, or no annual data) and 'failed' (not decodable)."""
    years = panel.groupBy("cik").agg(F.count(F.lit(1)).alias("_years"))
    tagged = docs.select("cik", "facts", "error_body").join(years, "cik", "left")
    outcome = (F.when(F.col("facts").isNull() & F.col("error_body").isNotNull(), F.lit("failed"))
               .when(F.coalesce(F.col("_years"), F.lit(0)) > 0, F.lit("processed"))
               .otherwise(F.lit("skipped")))
    return tagged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("count"))
