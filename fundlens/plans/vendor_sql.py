"""Reference SQL (DuckDB) for the vendor statement status and freshness jobs.

``as_of`` is the newest fetch time in the table, as in the jobs.
"""

LATEST_FETCH_CTE = """
WITH last AS (SELECT ticker, max(fetched_at) AS f FROM vendor_statements GROUP BY ticker),
latest AS (SELECT v.* FROM vendor_statements v JOIN last l ON v.ticker = l.ticker AND v.fetched_at = l.f)
"""

STATEMENT_STATUS_SQL = LATEST_FETCH_CTE + """
, kinds AS (SELECT DISTINCT l.ticker, s.statement
            FROM latest l, (VALUES ('income'), ('balance'), ('cash_flow')) s(statement)),
agg AS (
  SELECT ticker, statement, bool_or(error_message IS NOT NULL) AS err,
         count(DISTINCT CASE WHEN error_message IS NULL AND pos < 5 THEN pos END) AS n,
         count(*) FILTER (WHERE error_message IS NULL) AS recs
  FROM latest GROUP BY ticker, statement)
SELECT k.ticker, k.statement,
       CASE WHEN coalesce(a.err, false) THEN 'error' WHEN coalesce(a.recs, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CAST(coalesce(a.n, 0) AS INTEGER) AS record_count
FROM kinds k LEFT JOIN agg a USING (ticker, statement)
"""

STALE_TICKERS_SQL = LATEST_FETCH_CTE + """
, as_of AS (SELECT max(fetched_at) AS t FROM vendor_statements)
SELECT l.ticker, max(l.fetched_at) AS last_fetched_at
FROM latest l, as_of
GROUP BY l.ticker, as_of.t
HAVING max(l.fetched_at) <= as_of.t - INTERVAL 24 HOUR OR bool_or(l.error_message IS NOT NULL)
"""


def _money(c: str, alias: str | None = None) -> str:
    return f"CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS DECIMAL(28,4)) AS {alias or c}"


def _year(text: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS INTEGER)"


VENDOR_ANNUAL_SQL = LATEST_FETCH_CTE + f"""
, errors AS (SELECT DISTINCT ticker FROM latest WHERE error_message IS NOT NULL),
dated AS (
  SELECT *, coalesce({_year("trim(calendar_year)")}, {_year("split_part(trim(date), '-', 1)")}) AS y
  FROM latest WHERE error_message IS NULL AND pos < 5),
yearly AS (
  SELECT * EXCLUDE (y), y AS year FROM dated WHERE y > 0
  QUALIFY row_number() OVER (PARTITION BY ticker, statement, y ORDER BY pos DESC) = 1),
complete AS (
  SELECT ticker FROM yearly WHERE statement IN ('income', 'balance', 'cash_flow')
  GROUP BY ticker HAVING count(DISTINCT statement) = 3
  EXCEPT SELECT ticker FROM errors),
recs AS (SELECT * FROM yearly WHERE ticker IN (SELECT ticker FROM complete)),
inc AS (
  SELECT ticker, year, {_money("revenue")}, {_money("gross_profit")}, {_money("operating_income")},
         {_money("net_income")}, {_money("ebitda")}, {_money("depreciation_and_amortization", "da_is")},
         coalesce(filling_date, date) AS report, reported_currency AS currency
  FROM recs WHERE statement = 'income'),
cfs AS (
  SELECT ticker, year, {_money("operating_cash_flow")}, {_money("capital_expenditure")}, {_money("free_cash_flow")},
         {_money("dividends_paid")}, {_money("depreciation_and_amortization", "da_cf")}
  FROM recs WHERE statement = 'cash_flow'),
bal AS (SELECT ticker, year, {_money("total_assets")} FROM recs WHERE statement = 'balance'),
ic AS (
  SELECT coalesce(i.ticker, c.ticker) AS ticker, coalesce(i.year, c.year) AS year,
         i.revenue, i.gross_profit, i.operating_income, i.net_income, i.ebitda, i.da_is, i.report, i.currency,
         c.operating_cash_flow, c.capital_expenditure, c.free_cash_flow, c.dividends_paid, c.da_cf
  FROM inc i FULL OUTER JOIN cfs c ON i.ticker = c.ticker AND i.year = c.year)
SELECT coalesce(ic.ticker, b.ticker) AS ticker, CAST(coalesce(ic.year, b.year) AS INTEGER) AS year, ic.revenue,
       CAST(NULL AS DECIMAL(28,4)) AS cost_of_revenue, ic.gross_profit, ic.operating_income, ic.net_income, ic.ebitda,
       b.total_assets, ic.operating_cash_flow, ic.capital_expenditure, ic.free_cash_flow, ic.dividends_paid,
       coalesce(ic.da_cf, ic.da_is) AS depreciation_amortization,
       CAST(try_strptime(trim(ic.report), '%Y-%m-%d') AS DATE) AS report_date, ic.currency,
       'FMP_Direct_Annual' AS source_api
FROM ic FULL OUTER JOIN bal b ON ic.ticker = b.ticker AND ic.year = b.year
"""

_CAGR = "(pow(CAST(latest AS DOUBLE) / CAST(earliest AS DOUBLE), 1.0 / 4) - 1) * 100"

ANNUAL_FINANCIALS_SCREEN_SQL = f"""
WITH annual AS ({VENDOR_ANNUAL_SQL}),
as_of AS (SELECT year(max(fetched_at)) AS y FROM vendor_statements),
recent AS (SELECT a.* FROM annual a, as_of WHERE a.year >= as_of.y - 6),
shares AS (SELECT ticker, avg(CASE WHEN free_cash_flow IS NULL THEN 1 ELSE 0 END) AS null_share
           FROM recent GROUP BY ticker),
series AS (
  SELECT r.ticker, r.year, r.ebitda,
         CASE WHEN s.null_share > 0.5 THEN r.operating_cash_flow + coalesce(r.capital_expenditure, 0)
              ELSE r.free_cash_flow END AS fcf
  FROM recent r JOIN shares s USING (ticker)),
last5 AS (SELECT * FROM series WHERE ebitda IS NOT NULL AND fcf IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY year DESC) <= 5),
agg AS (
  SELECT ticker, count(*) AS n, count(*) FILTER (WHERE ebitda > 0) AS positive_ebitda_years,
         count(*) FILTER (WHERE fcf > 0) AS positive_fcf_years, arg_max(ebitda, year) AS latest,
         arg_min(ebitda, year) AS earliest, max(year) AS last_data_year
  FROM last5 GROUP BY ticker),
scored AS (
  SELECT *, CASE WHEN earliest > 0 AND latest > 0 THEN {_CAGR} END AS ebitda_cagr_percent,
         coalesce(earliest <= 0 AND latest > 0, false) AS is_ebitda_turnaround
  FROM agg)
SELECT ticker, positive_ebitda_years, positive_fcf_years, ebitda_cagr_percent, is_ebitda_turnaround,
       CAST(n AS INTEGER) AS years_analyzed, CAST(last_data_year AS INTEGER) AS last_data_year
FROM scored
WHERE n = 5 AND positive_ebitda_years >= 4 AND positive_fcf_years >= 3
  AND (is_ebitda_turnaround OR ebitda_cagr_percent >= 15)
"""


def _num(c: str, alias: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {alias}"


def _ok(expr: str, alias: str) -> str:
    return f"CASE WHEN msg IS NULL THEN {expr} END AS {alias}"


STATEMENT_SUMMARY_SQL = LATEST_FETCH_CTE + f"""
, dated AS (
  SELECT *, coalesce({_year("trim(calendar_year)")}, {_year("split_part(trim(date), '-', 1)")}) AS y
  FROM latest WHERE error_message IS NULL AND pos < 7),
recs AS (
  SELECT * EXCLUDE (y), y AS year FROM dated WHERE y > 0
  QUALIFY row_number() OVER (PARTITION BY ticker, statement, y ORDER BY pos DESC) = 1),
api_errors AS (
  SELECT ticker, 'the fetch failed: ' || min(error_message) AS e
  FROM latest WHERE error_message IS NOT NULL AND statement IN ('income', 'cash_flow') GROUP BY ticker),
have AS (SELECT ticker, count(DISTINCT statement) AS n FROM recs WHERE statement IN ('income', 'cash_flow')
         GROUP BY ticker),
inc AS (SELECT ticker, year, {_num("ebitda", "rep")}, {_num("operating_income", "oi")},
               {_num("depreciation_and_amortization", "da_is")} FROM recs WHERE statement = 'income'),
cfs AS (SELECT ticker, year, {_num("operating_cash_flow", "cfo")}, {_num("capital_expenditure", "capex")},
               {_num("depreciation_and_amortization", "da_cf")} FROM recs WHERE statement = 'cash_flow'),
inc_modes AS (SELECT ticker, count(rep) > 0 AS rep_mode, count(da_is) > 0 AS da_is_mode FROM inc GROUP BY ticker),
cf_modes AS (SELECT ticker, count(cfo) > 0 AND count(capex) > 0 AS fcf_ok FROM cfs GROUP BY ticker),
joined AS (
  SELECT coalesce(i.ticker, c.ticker) AS ticker, coalesce(i.year, c.year) AS year, i.rep, i.oi, i.da_is,
         c.cfo, c.capex, c.da_cf
  FROM inc i FULL OUTER JOIN cfs c ON i.ticker = c.ticker AND i.year = c.year),
series AS (
  SELECT j.ticker, j.year,
         CASE WHEN im.rep_mode THEN j.rep WHEN im.da_is_mode THEN j.oi + j.da_is ELSE j.oi + j.da_cf END AS ebitda,
         CASE WHEN cm.fcf_ok THEN j.cfo + coalesce(j.capex, 0) END AS fcf
  FROM joined j LEFT JOIN inc_modes im USING (ticker) LEFT JOIN cf_modes cm USING (ticker)),
last5 AS (SELECT * FROM series WHERE ebitda IS NOT NULL AND fcf IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY year DESC) <= 5),
agg AS (
  SELECT ticker, count(*) AS n, max(year) AS latest_year, min(year) AS earliest_year,
         count(*) FILTER (WHERE ebitda > 0) AS pos_ebitda, count(*) FILTER (WHERE fcf > 0) AS pos_fcf,
         arg_max(ebitda, year) AS latest, arg_min(ebitda, year) AS earliest, arg_max(fcf, year) AS fcf_latest
  FROM last5 GROUP BY ticker),
tickers AS (
  SELECT t.ticker, coalesce(a.e, CASE WHEN coalesce(h.n, 0) < 2 THEN 'income or cash-flow statements are missing' END)
           AS error
  FROM (SELECT DISTINCT ticker FROM vendor_statements) t
  LEFT JOIN api_errors a USING (ticker) LEFT JOIN have h USING (ticker)),
fin AS (
  SELECT t.ticker, coalesce(t.error, CASE WHEN coalesce(g.n, 0) < 5 THEN 'too few years have figures' END) AS msg,
         g.latest_year, g.earliest_year, g.pos_ebitda, g.pos_fcf, g.latest, g.earliest, g.fcf_latest
  FROM tickers t LEFT JOIN agg g USING (ticker))
SELECT ticker, 5 AS data_period_years,
       {_ok("CAST(latest_year AS INTEGER)", "latest_data_year")},
       {_ok("CAST(earliest_year AS INTEGER)", "earliest_data_year")},
       {_ok("CAST(pos_ebitda AS INTEGER)", "positive_ebitda_years_count")},
       {_ok("CAST(pos_fcf AS INTEGER)", "positive_fcf_years_count")},
       {_ok("CAST(latest AS DECIMAL(28,4))", "ebitda_latest")},
       {_ok("CAST(earliest AS DECIMAL(28,4))", "ebitda_earliest")},
       {_ok("CAST(fcf_latest AS DECIMAL(28,4))", "fcf_latest")},
       {_ok("CASE WHEN earliest > 0 AND latest > 0 THEN " + _CAGR + " END", "ebitda_cagr_percent")},
       {_ok("coalesce(earliest <= 0 AND latest > 0, false)", "is_ebitda_turnaround")},
       msg IS NOT NULL AS data_fetch_error, 'FMP_Direct' AS source_api
FROM fin
"""

SUMMARY_SCREEN_SQL = f"""
SELECT ticker, latest_data_year, positive_ebitda_years_count, positive_fcf_years_count, ebitda_cagr_percent,
       is_ebitda_turnaround
FROM ({STATEMENT_SUMMARY_SQL}) s
WHERE NOT data_fetch_error AND data_period_years = 5 AND positive_ebitda_years_count >= 3
  AND positive_fcf_years_count >= 3 AND (coalesce(is_ebitda_turnaround, false) OR ebitda_cagr_percent >= 15)
"""

SCREEN_REPORT_SQL = f"""
SELECT ticker,
       CASE WHEN coalesce(is_ebitda_turnaround, false) THEN 'Turnaround'
            WHEN ebitda_cagr_percent IS NULL THEN 'N/A'
            ELSE printf('%.2f%%', ebitda_cagr_percent) END AS ebitda_growth,
       CAST(positive_ebitda_years_count AS VARCHAR) || '/5' AS pos_ebitda_yrs,
       CAST(positive_fcf_years_count AS VARCHAR) || '/5' AS pos_fcf_yrs,
       CAST(latest_data_year AS INTEGER) AS latest_year
FROM ({SUMMARY_SCREEN_SQL}) p
"""
