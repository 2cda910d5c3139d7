"""Reference SQL (DuckDB) for trailing twelve-month figures."""

from fundlens.plans.annual_sql import ANNUAL_PANEL_CTE

#: Joins each quarter to the full year before it and sums this and last year's quarters.
TRAILING_YEAR_SQL = ANNUAL_PANEL_CTE + """
, quarter_points AS (
  SELECT cik, concept, p.fy AS fy, p.fp AS fp, pos, try_strptime(p.filed, '%Y-%m-%d') AS filed,
         nullif(try_cast(trim(p.val) AS DECIMAL(38,10)), 0) AS value
  FROM pts WHERE p.form <> '' AND p.fp IN ('Q1', 'Q2', 'Q3') AND p.fy IS NOT NULL),
quarters AS (
  SELECT cik, concept, fy, fp, CAST(value AS DECIMAL(28,4)) AS value
  FROM quarter_points WHERE filed IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik, concept, fy, fp ORDER BY filed DESC, pos) = 1),
full_years AS (SELECT cik, concept, fy, CAST(value AS DECIMAL(28,4)) AS value FROM best),
sums AS (
  SELECT y.cik, y.concept, y.fy + 1 AS fy, e.fp, y.value + sum(n.value - b.value) AS value
  FROM full_years y
  JOIN (VALUES ('Q1'), ('Q2'), ('Q3')) e(fp) ON true
  JOIN quarters n ON n.cik = y.cik AND n.concept = y.concept AND n.fy = y.fy + 1 AND n.fp <= e.fp
  JOIN quarters b ON b.cik = y.cik AND b.concept = y.concept AND b.fy = y.fy AND b.fp = n.fp
  GROUP BY y.cik, y.concept, y.fy, e.fp, y.value
  HAVING count(*) = CAST(substr(e.fp, 2) AS INTEGER)),
all_ends AS (SELECT * FROM sums UNION ALL SELECT cik, concept, fy, 'FY', value FROM full_years)
SELECT cik, CAST(fy AS INTEGER) AS fiscal_year, fp AS fiscal_period,
       max(value) FILTER (WHERE concept = 'revenues') AS trailing_revenue,
       max(value) FILTER (WHERE concept = 'net_income_loss') AS trailing_net_income
FROM all_ends WHERE concept IN ('revenues', 'net_income_loss') GROUP BY cik, fy, fp
"""
