"""Reference SQL (DuckDB) for the readers, over the raw tables as views."""

SUBMISSIONS_SQL = """
SELECT adsh, cik, name, form, CAST(try_strptime(period, '%Y%m%d') AS DATE) AS period, fy, fp,
       CAST(try_strptime(filed, '%Y%m%d') AS DATE) AS filed, quarter, line
FROM submissions WHERE cik IS NOT NULL
"""

NUMERIC_FACTS_SQL = """
SELECT adsh, tag, version, CASE WHEN trim(coreg) = '' THEN NULL ELSE coreg END AS coreg,
       CAST(try_strptime(ddate, '%Y%m%d') AS DATE) AS ddate, qtrs, uom,
       CAST(round_even(try_cast(trim(value) AS DECIMAL(38,10)), 4) AS DECIMAL(28,4)) AS value,
       CASE WHEN trim(footnote) = '' THEN NULL ELSE footnote END AS footnote, quarter, line
FROM numeric_facts
"""

QUARTERS_SQL = """
SELECT s.quarter, s.n AS submission_rows, f.n AS fact_rows
FROM (SELECT quarter, count(*) AS n FROM submissions GROUP BY quarter) s
JOIN (SELECT quarter, count(*) AS n FROM numeric_facts GROUP BY quarter) f USING (quarter)
"""

TICKER_ENTRIES_SQL = """
SELECT pos, cik_str, ticker, title FROM ticker_map
WHERE cik_str IS NOT NULL AND ticker IS NOT NULL AND title IS NOT NULL
"""

COMPANY_DIMENSION_SQL = """
WITH cleaned AS (
  SELECT pos,
         CASE WHEN regexp_full_match(trim(cik_str), '[+]?[0-9]+') THEN try_cast(trim(cik_str) AS BIGINT) END AS cik,
         substr(upper(trim(ticker)), 1, 20) AS ticker, substr(trim(title), 1, 255) AS company_name,
         substr(source_url, 1, 512) AS source_url, downloaded_at
  FROM ticker_map),
valid AS (
  SELECT * FROM cleaned
  WHERE cik IS NOT NULL AND coalesce(ticker, '') <> '' AND coalesce(company_name, '') <> '')
SELECT v.cik, v.ticker, v.company_name, v.source_url, v.downloaded_at
FROM valid v JOIN (SELECT cik, max(pos) AS pos FROM valid GROUP BY cik) m ON v.cik = m.cik AND v.pos = m.pos
"""

STATEMENT_MATRIX_SQL = """
SELECT ticker, statement, label, label_pos, CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS period_end, value
FROM statement_matrix WHERE value IS NOT NULL AND NOT isnan(value)
"""

BULK_STATEMENTS_SQL = """
SELECT simfin_id, statement, fiscal_year, ticker, CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date,
       CAST(try_strptime(publish_date, '%Y-%m-%d') AS DATE) AS publish_date
FROM bulk_statements
"""

COMPANY_FACTS_SUMMARY_SQL = """
SELECT cik, entity_name, CAST(len(facts) AS INTEGER) AS tag_count,
       CAST(coalesce((SELECT sum(len(u.points)) FROM (SELECT unnest(f.units) AS u FROM (SELECT unnest(facts) AS f))), 0) AS BIGINT) AS point_count
FROM company_facts WHERE facts IS NOT NULL
"""

FLATTEN_COMPANY_FACTS_SQL = """
WITH f AS (SELECT cik, entity_name, unnest(facts) AS f FROM company_facts WHERE facts IS NOT NULL),
u AS (SELECT cik, entity_name, f.taxonomy AS taxonomy, f.tag AS tag, f.label AS label, f.description AS description,
             unnest(f.units) AS u FROM f),
p AS (SELECT cik, entity_name, taxonomy, tag, label, description, u.unit AS unit, unnest(u.points) AS p,
             generate_subscripts(u.points, 1) - 1 AS point_pos FROM u)
SELECT lpad(CAST(cik AS VARCHAR), 10, '0') AS cik, coalesce(entity_name, 'N/A') AS entity_name, taxonomy, tag,
       coalesce(label, '') AS label, coalesce(description, '') AS description, unit,
       CAST(point_pos AS INTEGER) AS point_pos, CAST(try_strptime(trim(p."end"), '%Y-%m-%d') AS DATE) AS end_date,
       try_cast(trim(p.val) AS DECIMAL(38,10)) AS value, p.accn AS accession_number, p.fy AS fiscal_year,
       p.fp AS fiscal_period, p.form AS form, CAST(try_strptime(trim(p.filed), '%Y-%m-%d') AS DATE) AS filed_date,
       p.frame AS frame
FROM p
"""
