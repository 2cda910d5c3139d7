"""Reference SQL (DuckDB) for the period table and its EBITDA screens.

The period table is stated from the fact-table statement: per filing and
tag the greatest version, per concept the first candidate tag present, and
per (cik, period end, duration) the filing with the greatest adsh.  The
screens use window frames and self-joins over that table.
"""

from fundlens.catalog import PERIOD_CONCEPTS
from fundlens.plans.facts_sql import FACT_TABLE_SQL
from fundlens.sources.readers_sql import COMPANY_DIMENSION_SQL

_FILING = "cik, adsh, form, period, fy, fp, ddate, qtrs, uom"


def _concept_columns() -> str:
    cols = []
    for name, tags in PERIOD_CONCEPTS:
        picks = ", ".join(f"max(CASE WHEN tag = '{t}' THEN value END)" for t in tags)
        cols.append(f"coalesce({picks}) AS {name}")
    return ",\n         ".join(cols)


_NOT_NULL = " AND ".join(f"{k} IS NOT NULL" for k in _FILING.split(", "))

PERIOD_TABLE_CTE = f"""
WITH fact_rows AS ({FACT_TABLE_SQL}),
keyed AS (SELECT * FROM fact_rows WHERE qtrs IN (1, 4) AND {_NOT_NULL}),
per_tag AS (SELECT {_FILING}, tag, arg_max(value, version) AS value FROM keyed GROUP BY {_FILING}, tag),
filing_rows AS (
  SELECT {_FILING},
         {_concept_columns()}
  FROM per_tag GROUP BY {_FILING}),
best AS (SELECT * FROM filing_rows QUALIFY row_number() OVER (PARTITION BY cik, ddate, qtrs ORDER BY adsh DESC) = 1),
periods AS (
  SELECT cik, ddate AS period_end_date, CAST(qtrs AS INTEGER) AS period_duration_qtrs, CAST(fy AS INTEGER) AS fiscal_year,
         fp AS fiscal_period, adsh, form AS form_type, 'USD' AS currency,
         CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(net_income_loss AS DECIMAL(22,2)) AS net_income_loss,
         CAST(net_cash_provided_by_used_in_operating_activities AS DECIMAL(22,2))
           AS net_cash_provided_by_used_in_operating_activities,
         CAST(capital_expenditure AS DECIMAL(22,2)) AS capital_expenditure,
         CAST(CAST(operating_income_loss AS DECIMAL(22,2)) + CAST(depreciation_and_amortization AS DECIMAL(22,2))
              AS DECIMAL(22,2)) AS ebitda,
         CAST(net_cash_provided_by_used_in_operating_activities + capital_expenditure AS DECIMAL(28,4)) AS calculated_fcf
  FROM best),
dim AS ({COMPANY_DIMENSION_SQL})
"""

PERIODS_SQL = PERIOD_TABLE_CTE + """
SELECT cik, period_end_date, period_duration_qtrs, fiscal_year, fiscal_period, adsh, form_type, currency, revenue,
       net_income_loss, net_cash_provided_by_used_in_operating_activities, capital_expenditure, calculated_fcf
FROM periods
"""

EBITDA_CAGR_SQL = PERIOD_TABLE_CTE + """
, annual AS (SELECT * FROM periods WHERE period_duration_qtrs = 4 AND fiscal_year IS NOT NULL),
g AS (SELECT max(fiscal_year) AS g FROM annual),
recent AS (SELECT a.* FROM annual a, g WHERE a.fiscal_year BETWEEN g.g - 4 AND g.g),
framed AS (
  SELECT cik, fiscal_year, ebitda,
         count(*) OVER fr AS points,
         sum(CASE WHEN ebitda > 0 THEN 1 ELSE 0 END) OVER fr AS positive_ebitda_count,
         sum(CASE WHEN calculated_fcf > 0 THEN 1 ELSE 0 END) OVER fr AS positive_fcf_count,
         lag(ebitda, 4) OVER (PARTITION BY cik ORDER BY fiscal_year, period_end_date) AS first_ebitda
  FROM recent
  WINDOW fr AS (PARTITION BY cik ORDER BY fiscal_year, period_end_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
scored AS (
  SELECT f.*, coalesce(first_ebitda <= 0 AND ebitda > 0, false) AS is_turnaround,
         CASE WHEN coalesce(first_ebitda <= 0 AND ebitda > 0, false) THEN CAST('inf' AS DOUBLE)
              WHEN first_ebitda > 0 AND ebitda > 0
              THEN (pow(CAST(ebitda AS DOUBLE) / CAST(first_ebitda AS DOUBLE), 1.0 / 4) - 1) * 100 END AS ebitda_cagr
  FROM framed f, g
  WHERE f.fiscal_year = g.g AND points = 5 AND positive_ebitda_count >= 3 AND positive_fcf_count >= 3)
SELECT s.cik, coalesce(d.ticker, 'N/A') AS ticker, coalesce(d.company_name, 'N/A') AS company_name,
       s.fiscal_year AS screening_end_year, CAST(s.positive_ebitda_count AS BIGINT) AS positive_ebitda_count,
       CAST(s.positive_fcf_count AS BIGINT) AS positive_fcf_count, s.ebitda_cagr, s.is_turnaround
FROM scored s LEFT JOIN dim d ON d.cik = s.cik
WHERE s.is_turnaround OR s.ebitda_cagr >= 15
"""

EBITDA_TOTAL_GROWTH_SQL = PERIOD_TABLE_CTE + """
, annual AS (SELECT * FROM periods WHERE period_duration_qtrs = 4),
mx AS (SELECT cik, max(fiscal_year) AS m FROM annual GROUP BY cik),
win AS (SELECT a.*, mx.m FROM annual a JOIN mx USING (cik) WHERE a.fiscal_year BETWEEN mx.m - 4 AND mx.m),
agg AS (
  SELECT cik, m AS latest_fiscal_year,
         count(DISTINCT CASE WHEN ebitda > 0 THEN fiscal_year END) AS positive_ebitda_years_count,
         count(DISTINCT CASE WHEN calculated_fcf > 0 THEN fiscal_year END) AS positive_fcf_years_count,
         max(CASE WHEN fiscal_year = m THEN ebitda END) AS current_ebitda,
         max(CASE WHEN fiscal_year = m - 4 THEN ebitda END) AS ebitda_5yr_ago
  FROM win GROUP BY cik, m)
SELECT a.cik, d.ticker, d.company_name, CAST(a.latest_fiscal_year AS INTEGER) AS latest_fiscal_year,
       a.positive_ebitda_years_count, a.positive_fcf_years_count, a.current_ebitda, a.ebitda_5yr_ago,
       (CAST(a.current_ebitda AS DOUBLE) - CAST(a.ebitda_5yr_ago AS DOUBLE)) / abs(CAST(a.ebitda_5yr_ago AS DOUBLE)) * 100
         AS ebitda_5yr_growth_pc
FROM agg a LEFT JOIN dim d ON d.cik = a.cik
WHERE a.positive_ebitda_years_count >= 3 AND a.positive_fcf_years_count >= 3 AND a.ebitda_5yr_ago > 0
  AND a.current_ebitda >= a.ebitda_5yr_ago * 1.15
"""
