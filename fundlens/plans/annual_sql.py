"""Reference SQL (DuckDB) for the annual panel and its screens.

The panel statement joins exploded facts to the catalogue as a table and
picks winners with window ranks; the screens use self-joins on the latest
year.  Both are independent of the Spark plans they check.
"""

from fundlens.catalog import ANNUAL_CONCEPTS
from fundlens.sources.readers_sql import COMPANY_DIMENSION_SQL


def _catalog_values() -> str:
    rows = []
    for pos, (col, kind, tags) in enumerate(ANNUAL_CONCEPTS):
        for prio, t in enumerate(tags):
            rows.append(f"('{col}', {pos}, '{kind}', '{t}', {prio})")
    return ",\n    ".join(rows)


ANNUAL_PANEL_CTE = f"""
WITH cat(concept, concept_pos, kind, full_tag, prio) AS (VALUES
    {_catalog_values()}),
dim AS ({COMPANY_DIMENSION_SQL}),
f AS (SELECT cik, unnest(facts) AS f FROM company_facts WHERE facts IS NOT NULL),
cand AS (
  SELECT f.cik, c.concept, c.concept_pos, c.kind, c.prio, f.f.tag AS tag, f.f.units AS units
  FROM f JOIN cat c ON c.full_tag = f.f.taxonomy || ':' || f.f.tag),
chosen AS (SELECT * FROM cand QUALIFY prio = min(prio) OVER (PARTITION BY cik, concept_pos)),
unit_pick AS (
  SELECT cik, concept, concept_pos, kind, tag,
         coalesce(list_filter(units, lambda x: x.unit = CASE kind WHEN 'shares' THEN 'shares'
                                                          WHEN 'eps' THEN 'USD/shares' ELSE 'USD' END)[1],
                  units[1]) AS u
  FROM chosen WHERE len(units) > 0),
pts AS (
  SELECT cik, concept, concept_pos, kind, tag, u.unit AS unit, unnest(u.points) AS p, generate_subscripts(u.points, 1) AS pos
  FROM unit_pick),
usable AS (
  SELECT cik, concept, concept_pos, tag, unit, p.accn AS accn, p.fy AS fy, p.form AS form, CAST(try_strptime(p.filed, '%Y-%m-%d') AS DATE) AS filed,
         CAST(try_strptime(p."end", '%Y-%m-%d') AS DATE) AS end_date, pos,
         CASE WHEN kind = 'shares' THEN CAST(trunc(try_cast(trim(p.val) AS DECIMAL(38,10))) AS DECIMAL(38,10))
              ELSE nullif(try_cast(trim(p.val) AS DECIMAL(38,10)), 0) END AS value
  FROM pts
  WHERE p.form IS NOT NULL AND p.form <> '' AND p.fp = 'FY' AND p.fy IS NOT NULL),
best AS (
  SELECT * FROM usable WHERE filed IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik, concept_pos, fy
                             ORDER BY (form IN ('10-K', '20-F')) DESC, filed DESC, pos) = 1),
meta AS (
  SELECT cik, fy, form, filed, end_date FROM best
  QUALIFY row_number() OVER (PARTITION BY cik, fy ORDER BY (form IN ('10-K', '20-F')) DESC, filed DESC, concept_pos) = 1),
vals AS (
  SELECT cik, fy,
         CAST(max(CASE WHEN concept = 'revenues' THEN value END) AS DECIMAL(28,4)) AS revenues,
         CAST(max(CASE WHEN concept = 'net_income_loss' THEN value END) AS DECIMAL(28,4)) AS net_income_loss,
         CAST(max(CASE WHEN concept = 'operating_cash_flow' THEN value END) AS DECIMAL(28,4)) AS operating_cash_flow,
         CAST(max(CASE WHEN concept = 'capital_expenditures' THEN value END) AS DECIMAL(28,4)) AS capital_expenditures,
         CAST(max(CASE WHEN concept = 'dividends_paid' THEN value END) AS DECIMAL(28,4)) AS dividends_paid,
         CAST(max(CASE WHEN concept = 'assets' THEN value END) AS DECIMAL(28,4)) AS assets,
         CAST(max(CASE WHEN concept = 'eps_basic' THEN value END) AS DECIMAL(18,6)) AS eps_basic,
         CAST(max(CASE WHEN concept = 'shares_basic_weighted_avg' THEN value END) AS BIGINT) AS shares_basic_weighted_avg
  FROM best GROUP BY cik, fy),
panel AS (
  SELECT v.cik, CAST(v.fy AS INTEGER) AS year, d.ticker,
         CASE WHEN c.entity_name IS NOT NULL AND trim(c.entity_name) <> '' AND c.entity_name <> 'N/A'
              THEN trim(c.entity_name) ELSE coalesce(d.company_name, 'N/A') END AS company_name,
         m.form, m.filed AS filed_date, m.end_date AS period_end_date,
         v.revenues, v.net_income_loss, v.operating_cash_flow, v.capital_expenditures, v.dividends_paid, v.assets,
         v.eps_basic, v.shares_basic_weighted_avg,
         CAST(v.operating_cash_flow - v.capital_expenditures AS DECIMAL(28,4)) AS calculated_free_cash_flow
  FROM vals v JOIN meta m USING (cik, fy) JOIN dim d ON d.cik = v.cik JOIN company_facts c ON c.cik = v.cik),
mx AS (SELECT cik, max(year) AS max_year FROM panel GROUP BY cik)
"""

ANNUAL_PANEL_SQL = ANNUAL_PANEL_CTE + "SELECT * FROM panel"

STEADY_PROFIT_SQL = ANNUAL_PANEL_CTE + """
SELECT w.cik, l.company_name AS latest_company_name, min(w.net_income_loss) AS min_income_in_window
FROM panel w JOIN mx ON w.cik = mx.cik AND w.year >= mx.max_year - 4
JOIN panel l ON l.cik = mx.cik AND l.year = mx.max_year
GROUP BY w.cik, l.company_name
HAVING count(DISTINCT w.year) = 5 AND min(w.net_income_loss) > 0
"""

INCOME_GROWTH_SQL = ANNUAL_PANEL_CTE + """
SELECT l.cik, l.company_name AS latest_company_name, l.year AS latest_year, l.net_income_loss AS net_income_latest,
       b.year AS year_5_ago, b.net_income_loss AS net_income_5_ago,
       (CAST(l.net_income_loss AS DOUBLE) - CAST(b.net_income_loss AS DOUBLE)) / CAST(b.net_income_loss AS DOUBLE) * 100
         AS growth_percentage
FROM mx JOIN panel l ON l.cik = mx.cik AND l.year = mx.max_year
JOIN panel b ON b.cik = mx.cik AND b.year = mx.max_year - 4
WHERE b.net_income_loss > 0 AND l.net_income_loss >= b.net_income_loss * 1.15
"""

POSITIVE_FCF_SQL = ANNUAL_PANEL_CTE + """
SELECT mx.cik, l.company_name AS latest_company_name, mx.max_year AS latest_year_for_cik,
       count(*) FILTER (WHERE w.calculated_free_cash_flow > 0) AS positive_fcf_years_count
FROM mx JOIN panel w ON w.cik = mx.cik AND w.year >= mx.max_year - 4
JOIN panel l ON l.cik = mx.cik AND l.year = mx.max_year
GROUP BY mx.cik, l.company_name, mx.max_year
HAVING count(*) FILTER (WHERE w.calculated_free_cash_flow > 0) >= 3
"""

QUALITY_GROWTH_SQL = ANNUAL_PANEL_CTE + """
SELECT mx.cik, l.ticker AS latest_ticker, l.company_name AS latest_company_name, mx.max_year AS latest_year_for_cik,
       min(w.net_income_loss) AS min_income_in_window, l.net_income_loss AS net_income_latest,
       b.net_income_loss AS net_income_5_ago,
       count(*) FILTER (WHERE w.calculated_free_cash_flow > 0) AS positive_fcf_years_count
FROM mx JOIN panel w ON w.cik = mx.cik AND w.year >= mx.max_year - 4
JOIN panel l ON l.cik = mx.cik AND l.year = mx.max_year
JOIN panel b ON b.cik = mx.cik AND b.year = mx.max_year - 4
GROUP BY mx.cik, l.ticker, l.company_name, mx.max_year, l.net_income_loss, b.net_income_loss
HAVING count(DISTINCT w.year) = 5 AND min(w.net_income_loss) > 0 AND b.net_income_loss > 0
   AND l.net_income_loss >= b.net_income_loss * 1.15
   AND count(*) FILTER (WHERE w.calculated_free_cash_flow > 0) >= 3
"""


def _records(metric: str, n: int, first_positive: bool) -> str:
    first = f"OR (w.{metric} > 0 AND prior.m IS NULL)" if first_positive else ""
    return f"""
, win AS (SELECT w.* FROM panel w JOIN mx ON w.cik = mx.cik AND w.year >= mx.max_year - {n - 1}),
flags AS (
  SELECT w.cik, w.year, w.{metric},
         (w.{metric} IS NOT NULL AND ((prior.m IS NOT NULL AND w.{metric} > prior.m) {first})) AS rec
  FROM win w LEFT JOIN LATERAL (SELECT max(e.{metric}) AS m FROM win e WHERE e.cik = w.cik AND e.year < w.year) prior ON TRUE)
"""


DIVIDEND_GROWTH_SQL = ANNUAL_PANEL_CTE + _records("dividends_paid", 10, True) + """
SELECT mx.cik, l.ticker AS latest_ticker, l.company_name AS latest_company_name, mx.max_year AS latest_year_for_cik,
       count(*) FILTER (WHERE f.dividends_paid > 0) AS positive_dividend_years_count,
       count(*) FILTER (WHERE f.rec) AS increasing_dividend_years_count
FROM mx JOIN flags f ON f.cik = mx.cik JOIN panel l ON l.cik = mx.cik AND l.year = mx.max_year
GROUP BY mx.cik, l.ticker, l.company_name, mx.max_year
HAVING count(DISTINCT f.year) = 10 AND count(*) FILTER (WHERE f.dividends_paid > 0) >= 7
   AND count(*) FILTER (WHERE f.rec) >= 7
"""


def _turnaround_sql(n: int, condition: str) -> str:
    return ANNUAL_PANEL_CTE + _records("net_income_loss", n, False) + f"""
SELECT mx.cik, l.ticker AS latest_ticker, l.company_name AS latest_company_name, mx.max_year AS latest_year_for_cik,
       count(*) FILTER (WHERE f.net_income_loss < 0) AS negative_years_count,
       count(*) FILTER (WHERE f.rec) AS improvement_years_count
FROM mx JOIN flags f ON f.cik = mx.cik JOIN panel l ON l.cik = mx.cik AND l.year = mx.max_year
GROUP BY mx.cik, l.ticker, l.company_name, mx.max_year
HAVING count(*) = {n} AND {condition}
"""


TURNAROUND_3Y_SQL = _turnaround_sql(3, "count(*) FILTER (WHERE f.rec) = 2 AND count(*) FILTER (WHERE f.net_income_loss < 0) >= 2")
TURNAROUND_5Y_SQL = _turnaround_sql(5, "count(*) FILTER (WHERE f.rec) >= 3 AND count(*) FILTER (WHERE f.net_income_loss < 0) >= 4")

HISTORY_COVERAGE_SQL = ANNUAL_PANEL_CTE + """
SELECT cik, max(year) AS max_year, count(DISTINCT year) AS year_count FROM panel GROUP BY cik
HAVING count(DISTINCT year) >= 5
"""

BEST_ANNUAL_FACTS_SQL = ANNUAL_PANEL_CTE + """
SELECT cik, tag, CAST(fy AS INTEGER) AS fy, unit, CAST(value AS DECIMAL(38,10)) AS value, form, filed, end_date, accn
FROM best QUALIFY row_number() OVER (PARTITION BY cik, tag, fy ORDER BY concept_pos) = 1
"""

ANNUAL_GROWTH_SQL = ANNUAL_PANEL_CTE + """
SELECT mx.cik, b.net_income_loss AS base, l.net_income_loss AS latest,
       CASE WHEN b.net_income_loss > 0 AND l.net_income_loss > 0
            THEN (pow(CAST(l.net_income_loss AS DOUBLE) / CAST(b.net_income_loss AS DOUBLE), 1.0 / 4) - 1) * 100
       END AS cagr_percent,
       CASE WHEN b.net_income_loss <> 0
            THEN (CAST(l.net_income_loss AS DOUBLE) - CAST(b.net_income_loss AS DOUBLE)) / abs(CAST(b.net_income_loss AS DOUBLE)) * 100
       END AS total_percent,
       coalesce(b.net_income_loss <= 0 AND l.net_income_loss > 0, false) AS is_turnaround
FROM mx JOIN panel l ON l.cik = mx.cik AND l.year = mx.max_year
JOIN panel b ON b.cik = mx.cik AND b.year = mx.max_year - 4
"""

BACKTEST_SQL = ANNUAL_PANEL_CTE + """
, judged AS (
  SELECT y.year, n.net_income_loss > y.net_income_loss AS grown,
         coalesce(min(w.net_income_loss) > 0 AND b.net_income_loss > 0 AND y.net_income_loss >= b.net_income_loss * 1.15
                  AND count(*) FILTER (WHERE w.calculated_free_cash_flow > 0) >= 3, false) AS passed
  FROM panel y JOIN panel n ON n.cik = y.cik AND n.year = y.year + 1 JOIN panel b ON b.cik = y.cik AND b.year = y.year - 4
  JOIN panel w ON w.cik = y.cik AND w.year BETWEEN y.year - 4 AND y.year
  WHERE y.net_income_loss IS NOT NULL AND n.net_income_loss IS NOT NULL
  GROUP BY y.cik, y.year, y.net_income_loss, n.net_income_loss, b.net_income_loss HAVING count(DISTINCT w.year) = 5)
SELECT year, count(*) FILTER (WHERE passed) AS passed_count, count(*) FILTER (WHERE passed AND grown) AS passed_grown_count,
       100.0 * passed_grown_count / nullif(passed_count, 0) AS passed_grown_percent,
       count(*) FILTER (WHERE NOT passed) AS other_count, count(*) FILTER (WHERE NOT passed AND grown) AS other_grown_count,
       100.0 * other_grown_count / nullif(other_count, 0) AS other_grown_percent
FROM judged GROUP BY year
"""
