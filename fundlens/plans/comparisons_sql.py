"""Reference SQL (DuckDB) for jobs that combine the annual sources or match companies with listings."""

from fundlens.plans.annual_sql import ANNUAL_PANEL_SQL
from fundlens.plans.bulk_sql import BULK_FINANCIALS_SQL
from fundlens.plans.listings_sql import UNIVERSE_SQL
from fundlens.plans.vendor_sql import VENDOR_ANNUAL_SQL
from fundlens.sources.readers_sql import COMPANY_DIMENSION_SQL

FILLED_PANEL_SQL = f"""
WITH annual AS ({ANNUAL_PANEL_SQL}), vendor AS ({VENDOR_ANNUAL_SQL}), bulk AS ({BULK_FINANCIALS_SQL}),
p AS (
  SELECT upper(trim(ticker)) AS ticker, year, 'panel' AS source, revenues AS revenue, net_income_loss AS net_income,
         assets AS total_assets, operating_cash_flow, capital_expenditures, dividends_paid
  FROM annual WHERE trim(ticker) <> '' QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), year ORDER BY cik) = 1),
v AS (
  SELECT upper(trim(ticker)) AS ticker, year, 'vendor' AS source, revenue, net_income, total_assets, operating_cash_flow,
         -capital_expenditure AS capital_expenditures, -dividends_paid AS dividends_paid
  FROM vendor AS a WHERE trim(ticker) <> '' AND currency = 'USD'
  QUALIFY row_number() OVER (PARTITION BY upper(trim(a.ticker)), year ORDER BY a.ticker) = 1),
b AS (
  SELECT upper(trim(ticker)) AS ticker, fiscal_year AS year, 'bulk' AS source, revenue, net_income_loss AS net_income,
         total_assets, cash_from_operations AS operating_cash_flow, -capital_expenditures AS capital_expenditures,
         -dividend_payments AS dividends_paid
  FROM bulk WHERE trim(ticker) <> '' AND currency = 'USD' AND fiscal_period = 'FY'
  QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), fiscal_year ORDER BY simfin_id) = 1),
known_p AS (SELECT * FROM p WHERE revenue IS NOT NULL OR net_income IS NOT NULL),
known_v AS (SELECT * FROM v WHERE (revenue IS NOT NULL OR net_income IS NOT NULL)
            AND (ticker, year) NOT IN (SELECT (ticker, year) FROM known_p)),
known_b AS (SELECT * FROM b WHERE (revenue IS NOT NULL OR net_income IS NOT NULL)
            AND (ticker, year) NOT IN (SELECT (ticker, year) FROM known_p UNION ALL SELECT (ticker, year) FROM known_v))
SELECT *, operating_cash_flow - capital_expenditures AS free_cash_flow
FROM (FROM known_p UNION ALL FROM known_v UNION ALL FROM known_b)
"""

LISTED_TICKERS_CTE = """
stripped AS (
  SELECT *, CASE WHEN position(':' IN symbol) = 0 THEN symbol
                 WHEN split_part(symbol, ':', 1) IN ('NYSE', 'NASDAQ', 'AMEX', 'NYSEARCA', 'OTC', 'BATS', 'NYSEMKT', 'TSX')
                 THEN substr(symbol, position(':' IN symbol) + 1) END AS body
  FROM scanned),
listed AS (
  SELECT split_part(replace(body, '.', '-'), '/', 1) AS ticker, * EXCLUDE (body) FROM stripped
  WHERE regexp_full_match(split_part(replace(body, '.', '-'), '/', 1), '[A-Za-z0-9-]+'))
"""


def _name_key(name: str) -> str:
    return f"regexp_replace(upper(strip_accents({name})), '[^\\p{{L}}\\p{{Nd}}]', '', 'g')"


MISSING_TICKERS_SQL = f"""
WITH dim AS ({COMPANY_DIMENSION_SQL}), scanned AS (SELECT symbol, name FROM listings), {LISTED_TICKERS_CTE},
names AS (
  SELECT cik, trim(name) AS company_name, {_name_key("name")} AS key FROM submissions
  WHERE cik IS NOT NULL AND cik NOT IN (SELECT cik FROM dim)
  QUALIFY row_number() OVER (PARTITION BY cik ORDER BY try_strptime(filed, '%Y%m%d') DESC NULLS LAST, adsh DESC,
                                                       quarter DESC, line DESC) = 1),
owned AS (SELECT replace(upper(trim(ticker)), '.', '-') AS ticker, try_cast(trim(cik_str) AS BIGINT) AS cik FROM ticker_map),
matched AS (
  SELECT DISTINCT n.cik, n.company_name, l.ticker FROM names n JOIN listed l ON n.key = {_name_key("l.name")} AND n.key <> ''
  WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.ticker = l.ticker AND o.cik <> n.cik))
SELECT *, count(*) OVER (PARTITION BY cik) = 1 AND count(*) OVER (PARTITION BY ticker) = 1 AS is_unique FROM matched
"""

VALUATIONS_SQL = f"""
WITH scanned AS ({UNIVERSE_SQL}), {LISTED_TICKERS_CTE},
caps AS (SELECT ticker, max(market_cap_basic) AS market_cap FROM listed WHERE isfinite(market_cap_basic) GROUP BY ticker),
annual AS ({VENDOR_ANNUAL_SQL}),
newest AS (SELECT * FROM annual QUALIFY year = max(year) OVER (PARTITION BY ticker)),
balances AS (
  SELECT ticker, coalesce(try_cast(trunc(try_cast(trim(calendar_year) AS DOUBLE)) AS INTEGER),
                          try_cast(split_part(trim(date), '-', 1) AS INTEGER)) AS year, pos, total_debt, cash_and_cash_equivalents
  FROM vendor_statements v WHERE statement = 'balance' AND error_message IS NULL AND pos < 5
    AND fetched_at = (SELECT max(fetched_at) FROM vendor_statements w WHERE w.ticker = v.ticker)),
held AS (SELECT * FROM balances QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY pos DESC) = 1),
valued AS (
  SELECT c.ticker, n.year, c.market_cap, c.market_cap + h.total_debt - h.cash_and_cash_equivalents AS enterprise_value,
         CAST(coalesce(n.free_cash_flow, n.operating_cash_flow + coalesce(n.capital_expenditure, 0)) AS DOUBLE)
           / c.market_cap * 100 AS fcf_yield_percent,
         CAST(n.net_income AS DOUBLE) / c.market_cap * 100 AS earnings_yield_percent, CAST(n.ebitda AS DOUBLE) AS ebitda
  FROM caps c JOIN newest n USING (ticker) LEFT JOIN held h ON h.ticker = n.ticker AND h.year = n.year
  WHERE n.currency = 'USD')
SELECT ticker, year, market_cap, enterprise_value, fcf_yield_percent, earnings_yield_percent,
       CASE WHEN ebitda > 0 THEN enterprise_value / ebitda END AS ebitda_multiple,
       CASE WHEN fcf_yield_percent IS NOT NULL
            THEN CAST(rank() OVER (ORDER BY fcf_yield_percent DESC NULLS LAST) AS INTEGER) END AS yield_rank
FROM valued
"""
