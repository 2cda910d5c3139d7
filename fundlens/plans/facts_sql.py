"""Reference SQL (DuckDB) for the fact load and the company extract."""

FACT_TABLE_SQL = """
WITH sub_first AS (
  SELECT adsh, cik, form, CAST(try_strptime(period, '%Y%m%d') AS DATE) AS period, fy, fp FROM (
    SELECT *, row_number() OVER (PARTITION BY adsh ORDER BY quarter, line) AS rn FROM submissions) WHERE rn = 1),
dim AS (SELECT * FROM sub_first WHERE cik IS NOT NULL),
valid AS (
  SELECT adsh, tag, version, CAST(try_strptime(ddate, '%Y%m%d') AS DATE) AS ddate, qtrs, uom,
         CAST(round_even(try_cast(trim(value) AS DECIMAL(38,10)), 4) AS DECIMAL(28,4)) AS value,
         CASE WHEN trim(coreg) = '' THEN NULL ELSE coreg END AS coreg,
         CASE WHEN trim(footnote) = '' THEN NULL ELSE footnote END AS footnote, quarter, line
  FROM numeric_facts WHERE qtrs IN (0, 1, 4) AND uom = 'USD'),
ok AS (SELECT * FROM valid WHERE value IS NOT NULL AND ddate IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY adsh, tag, version, ddate, qtrs, uom ORDER BY quarter DESC, line DESC) AS last_rn,
            first_value(coreg) OVER (PARTITION BY adsh, tag, version, ddate, qtrs, uom ORDER BY quarter, line
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_coreg
  FROM ok),
latest AS (SELECT adsh, tag, version, ddate, qtrs, uom, value, first_coreg AS coreg, footnote, quarter, line
           FROM ranked WHERE last_rn = 1),
cfo AS (SELECT adsh, year(ddate) AS y, value, row_number() OVER (PARTITION BY adsh, year(ddate) ORDER BY quarter DESC, line DESC) AS rn
        FROM latest WHERE qtrs = 4 AND tag IN ('NetCashProvidedByUsedInOperatingActivities',
                                               'NetCashProvidedByUsedInOperatingActivitiesContinuingOperations')),
capex AS (SELECT adsh, year(ddate) AS y, value, row_number() OVER (PARTITION BY adsh, year(ddate) ORDER BY quarter DESC, line DESC) AS rn
          FROM latest WHERE qtrs = 4 AND tag IN ('PaymentsToAcquirePropertyPlantAndEquipment',
                                                 'PurchaseOfPropertyPlantAndEquipment', 'PaymentsToAcquireProductiveAssets')),
derived AS (
  SELECT c.adsh, 'CalculatedFreeCashFlow' AS tag, 'custom/internal' AS version, make_date(c.y, 12, 31) AS ddate,
         4 AS qtrs, 'USD' AS uom, CAST(c.value + x.value AS DECIMAL(28,4)) AS value, NULL AS coreg,
         'Calculated as CFO + CapEx' AS footnote
  FROM cfo c JOIN capex x ON c.adsh = x.adsh AND c.y = x.y AND c.rn = 1 AND x.rn = 1),
facts AS (SELECT adsh, tag, version, ddate, qtrs, uom, value, coreg, footnote FROM latest UNION ALL SELECT * FROM derived)
SELECT f.adsh, f.tag, f.version, f.ddate, f.qtrs, f.uom, f.value, f.coreg, f.footnote, d.cik, d.form, d.period, d.fy, d.fp
FROM facts f JOIN dim d USING (adsh)
"""

COMPANY_EXTRACT_SQL = """
WITH first_listing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY adsh ORDER BY quarter, line) AS rn
                 FROM submissions WHERE cik IS NOT NULL) WHERE rn = 1)
SELECT n.adsh, n.tag, n.version, CAST(try_strptime(n.ddate, '%Y%m%d') AS DATE) AS ddate, n.qtrs, n.uom,
       CAST(round_even(try_cast(trim(n.value) AS DECIMAL(38,10)), 4) AS DECIMAL(28,4)) AS value,
       CASE WHEN trim(n.coreg) = '' THEN NULL ELSE n.coreg END AS coreg,
       CASE WHEN trim(n.footnote) = '' THEN NULL ELSE n.footnote END AS footnote,
       s.cik, s.form, CAST(try_strptime(s.period, '%Y%m%d') AS DATE) AS period, s.fy, s.fp
FROM numeric_facts n JOIN first_listing s ON n.adsh = s.adsh AND n.quarter = s.quarter
WHERE n.tag IS NOT NULL AND try_strptime(n.ddate, '%Y%m%d') IS NOT NULL AND n.qtrs IS NOT NULL
"""

_KEY = ["adsh", "tag", "version", "ddate", "qtrs", "uom"]

RECONCILE_SQL = f"""
WITH first_listing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY adsh ORDER BY quarter, line) AS rn
                 FROM submissions WHERE cik IS NOT NULL) WHERE rn = 1),
extract AS (
  SELECT n.adsh, n.tag, n.version, CAST(try_strptime(n.ddate, '%Y%m%d') AS DATE) AS ddate, n.qtrs, n.uom,
         CAST(round_even(try_cast(trim(n.value) AS DECIMAL(38,10)), 4) AS DECIMAL(28,4)) AS value, n.quarter, n.line
  FROM numeric_facts n JOIN first_listing s ON n.adsh = s.adsh AND n.quarter = s.quarter
  WHERE n.tag IS NOT NULL AND try_strptime(n.ddate, '%Y%m%d') IS NOT NULL AND n.qtrs IS NOT NULL),
l AS (SELECT *, true AS present FROM extract
      QUALIFY row_number() OVER (PARTITION BY {", ".join(_KEY)} ORDER BY quarter DESC, line DESC) = 1),
r AS (SELECT *, true AS present FROM ({FACT_TABLE_SQL})),
j AS (
  SELECT {", ".join(f"l.{k} AS l_{k}, r.{k} AS r_{k}" for k in _KEY)},
         l.present AS l_present, r.present AS r_present, l.value AS left_value, r.value AS right_value
  FROM l FULL OUTER JOIN r ON {" AND ".join(f"l.{k} IS NOT DISTINCT FROM r.{k}" for k in _KEY)}),
sided AS (
  SELECT {", ".join(f"CASE WHEN l_present THEN l_{k} ELSE r_{k} END AS {k}" for k in _KEY)},
         CASE WHEN r_present IS NULL THEN 'left_only' WHEN l_present IS NULL THEN 'right_only'
              WHEN left_value IS DISTINCT FROM right_value THEN 'mismatch' END AS side,
         left_value, right_value
  FROM j)
SELECT * FROM sided WHERE side IS NOT NULL
"""
