"""Reference SQL (DuckDB) for the per-filing reports."""

from fundlens.catalog import ANNUAL_FORMS, FILING_CONCEPTS

_CAT = ",\n    ".join(f"('{col}', '{tag}', {prio})" for col, tags in FILING_CONCEPTS for prio, tag in enumerate(tags))
_FORMS = ", ".join(f"'{f}'" for f in ANNUAL_FORMS)
_PIVOT = ",\n         ".join(f"max(CASE WHEN concept = '{col}' THEN v END) AS {col}" for col, _ in FILING_CONCEPTS)
_ANY = " OR ".join(
    f"{'gross_profit_i' if c == 'gross_profit' else 'operating_income_i' if c == 'operating_income_loss' else c} IS NOT NULL"
    for c, _ in FILING_CONCEPTS)

FILING_REPORTS_SQL = f"""
WITH cat(concept, tag, prio) AS (VALUES
    {_CAT}),
filings AS (
  SELECT accession_no AS accession_number, cik, company AS company_name, form AS form_type,
         CAST(try_strptime(trim(filing_date), '%Y-%m-%d') AS DATE) AS filing_date,
         CAST(try_strptime(trim(filing_period), '%Y-%m-%d') AS DATE) AS period_of_report
  FROM report_index),
ok AS (SELECT * FROM filings WHERE form_type IN ({_FORMS}) AND cik IS NOT NULL AND company_name IS NOT NULL
                               AND filing_date IS NOT NULL),
has AS (SELECT DISTINCT accession_no AS accession_number FROM report_facts),
f AS (
  SELECT r.accession_no AS accession_number, c.concept, c.prio, r.pos,
         coalesce(CAST(try_strptime(trim(r.end_date), '%Y-%m-%d') AS DATE),
                  CAST(try_strptime(trim(r.instant), '%Y-%m-%d') AS DATE)) AS on_date,
         try_cast(trim(replace(r.value, ',', '')) AS DECIMAL(38,10)) AS v
  FROM report_facts r JOIN cat c ON c.tag = r.tag),
matched AS (
  SELECT f.* FROM f JOIN ok o USING (accession_number)
  WHERE o.period_of_report IS NOT NULL AND f.on_date = o.period_of_report AND f.v IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.accession_number, f.concept ORDER BY f.prio, f.pos) = 1),
pv AS (
  SELECT accession_number,
         {_PIVOT}
  FROM matched GROUP BY accession_number),
j AS (
  SELECT o.*, h.accession_number IS NOT NULL AS has_facts, pv.* EXCLUDE (accession_number)
  FROM ok o LEFT JOIN has h USING (accession_number) LEFT JOIN pv USING (accession_number)),
imp AS (SELECT *, coalesce(gross_profit, revenue - cost_of_revenue) AS gross_profit_i FROM j),
imp2 AS (
  SELECT *, coalesce(operating_income_loss,
                     CASE WHEN coalesce(research_development_expense, 0) + coalesce(sga_expense, 0) <> 0
                          THEN gross_profit_i - (coalesce(research_development_expense, 0) + coalesce(sga_expense, 0))
                     END) AS operating_income_i
  FROM imp)
SELECT accession_number, cik, company_name, form_type, filing_date, period_of_report,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(gross_profit_i AS DECIMAL(22,2)) AS gross_profit,
       CAST(operating_income_i AS DECIMAL(22,2)) AS operating_income_loss,
       CAST(net_income_loss AS DECIMAL(22,2)) AS net_income_loss, CAST(trunc(total_assets) AS BIGINT) AS total_assets,
       CASE WHEN period_of_report IS NULL THEN 'Missing Period'
            WHEN NOT has_facts THEN 'No XBRL Data'
            WHEN NOT ({_ANY}) THEN 'Parse Issue'
            ELSE 'Success' END AS extraction_status
FROM imp2
"""
