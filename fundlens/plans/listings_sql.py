"""Reference SQL (DuckDB) for the listing jobs."""

DISTINCT_LISTINGS = """
WITH first_page AS (SELECT symbol, min(page) AS page FROM listings GROUP BY symbol),
d AS (SELECT l.* FROM listings l JOIN first_page f USING (symbol, page))
"""

UNIVERSE_SQL = DISTINCT_LISTINGS + """
SELECT symbol, exchange, market_cap_basic FROM d
WHERE exchange IN ('NYSE', 'NASDAQ', 'AMEX') AND is_primary AND type IN ('stock', 'dr')
  AND subtype IN ('common', 'foreign-issuer', 'american-depository-receipt', 'preferred', 'reit', 'trust', 'closedend')
  AND market_cap_basic > 1e7
"""

TOP_BY_VOLUME_SQL = DISTINCT_LISTINGS + """
SELECT symbol, CAST(rn AS INTEGER) AS rank, measure FROM (
  SELECT symbol, CAST(volume AS DOUBLE) AS measure,
         row_number() OVER (ORDER BY volume DESC NULLS LAST, symbol) AS rn FROM d)
WHERE rn BETWEEN 1 AND 1000
"""

CLEAN_SYMBOLS_SQL = """
WITH s AS (
  SELECT CASE WHEN position(':' IN symbol) = 0 THEN symbol
              WHEN split_part(symbol, ':', 1) IN ('NYSE', 'NASDAQ', 'AMEX', 'NYSEARCA', 'OTC', 'BATS', 'NYSEMKT', 'TSX')
              THEN substr(symbol, position(':' IN symbol) + 1) END AS body
  FROM listings),
c AS (SELECT split_part(replace(body, '.', '-'), '/', 1) AS ticker FROM s WHERE body IS NOT NULL)
SELECT DISTINCT ticker FROM c WHERE regexp_full_match(ticker, '[A-Za-z0-9-]+')
"""

SERIES_ARRAYS_SQL = """
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY page) = 1),
s AS (
  SELECT symbol,
         list_transform(ebitda_series, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS e,
         list_transform(fcf_series, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS f
  FROM d),
m AS (
  SELECT symbol, len(e) AS ne, len(f) AS nf, len(list_filter(e, lambda x: x > 0)) AS ebitda_years,
         len(list_filter(f, lambda x: x > 0)) AS fcf_years, e[1] AS latest, e[5] AS base
  FROM s)
SELECT symbol,
       CASE WHEN base <= 0 AND latest > 0 THEN CAST('inf' AS DOUBLE) ELSE (latest - base) / abs(base) * 100 END AS growth,
       CAST(ebitda_years AS INTEGER) AS ebitda_years, CAST(fcf_years AS INTEGER) AS fcf_years
FROM m
WHERE ne >= 5 AND nf >= 5 AND ebitda_years >= 3 AND fcf_years >= 3 AND latest IS NOT NULL AND base IS NOT NULL
  AND ((base <= 0 AND latest > 0) OR (base > 0 AND (latest - base) / abs(base) * 100 >= 15))
"""
