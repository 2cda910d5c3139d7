"""Reference SQL (DuckDB) for the EBITDA screen over statement matrices."""

EBITDA_ONLY_SQL = """
WITH c AS (
  SELECT DISTINCT ticker, label, CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS period_end,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM statement_matrix WHERE statement = 'income' AND label IN ('Ebitda', 'EBITDA', 'Normalized EBITDA')),
chosen AS (
  SELECT *, CASE label WHEN 'Ebitda' THEN 0 WHEN 'EBITDA' THEN 1 ELSE 2 END AS rk FROM c
  QUALIFY rk = min(rk) OVER (PARTITION BY ticker)),
last5 AS (
  SELECT * FROM chosen WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY period_end DESC) <= 5),
agg AS (
  SELECT ticker, count(*) AS n, count(*) FILTER (WHERE value > 0) AS positive_years,
         arg_min(value, period_end) AS oldest, arg_max(value, period_end) AS newest
  FROM last5 GROUP BY ticker)
SELECT ticker,
       CASE WHEN oldest <= 0 AND newest > 0 THEN CAST('inf' AS DOUBLE)
            WHEN oldest <> 0 THEN (newest - oldest) / abs(oldest) * 100 END AS growth,
       CAST(positive_years AS INTEGER) AS positive_years
FROM agg
WHERE n = 5 AND positive_years >= 3
  AND ((oldest <= 0 AND newest > 0) OR (oldest > 0 AND (newest - oldest) / abs(oldest) * 100 >= 15))
"""

_CELLS = """
c AS (
  SELECT DISTINCT ticker, statement, label, label_pos, CAST(try_strptime(trim(period_end), '%Y-%m-%d') AS DATE) AS period_end,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM statement_matrix)"""



def _da_rank(p: str = "") -> str:
    """Income labels before cash-flow labels, then label position."""
    return f"(CASE WHEN {p}statement = 'income' THEN 0 ELSE 1 END) * 1000000 + {p}label_pos"


def _is_da(p: str = "") -> str:
    return f"contains(lower({p}label), 'depreciation') AND {p}statement IN ('income', 'cash_flow')"


MATRIX_SUMMARY_SQL = f"""
WITH {_CELLS},
per_ticker AS (
  SELECT ticker,
         min(CASE WHEN statement = 'income' AND contains(lower(label), 'ebitda') THEN label_pos END) AS eb_pos,
         min(CASE WHEN {_is_da()} THEN {_da_rank()} END) AS da_key,
         bool_or(statement = 'cash_flow' AND label = 'Free Cash Flow') AS fcf_mode
  FROM c GROUP BY ticker),
flagged AS (
  SELECT c.ticker, c.period_end, c.value, t.eb_pos, t.fcf_mode,
         (c.statement = 'income' AND c.label_pos = t.eb_pos) AS is_eb,
         ({_is_da("c.")} AND {_da_rank("c.")} = t.da_key) AS is_da,
         (c.statement = 'income' AND c.label = 'Operating Income') AS is_oi,
         (c.statement = 'cash_flow' AND c.label = 'Free Cash Flow') AS is_fcf,
         (c.statement = 'cash_flow' AND c.label = 'Operating Cash Flow') AS is_ocf,
         (c.statement = 'cash_flow' AND c.label = 'Capital Expenditure') AS is_capex
  FROM c JOIN per_ticker t USING (ticker)),
per AS (
  SELECT ticker, period_end, bool_or(eb_pos IS NOT NULL) AS eb_mode, bool_or(fcf_mode) AS fcf_mode,
         max(CASE WHEN is_eb THEN value END) AS eb,
         max(CASE WHEN is_oi THEN value END) AS oi, bool_or(coalesce(is_oi, false)) AS has_oi,
         max(CASE WHEN is_da THEN value END) AS da, bool_or(coalesce(is_da, false)) AS has_da,
         max(CASE WHEN is_fcf THEN value END) AS fcf_rep,
         max(CASE WHEN is_ocf THEN value END) AS ocf, bool_or(coalesce(is_ocf, false)) AS has_ocf,
         max(CASE WHEN is_capex THEN value END) AS capex, bool_or(coalesce(is_capex, false)) AS has_capex
  FROM flagged GROUP BY ticker, period_end),
series AS (
  SELECT ticker, year(period_end) AS year, period_end AS ord,
         CASE WHEN eb_mode THEN eb WHEN has_oi AND has_da THEN coalesce(oi, 0) + coalesce(da, 0) END AS ebitda,
         CASE WHEN fcf_mode THEN fcf_rep WHEN has_ocf AND has_capex THEN coalesce(ocf, 0) + coalesce(capex, 0) END AS fcf
  FROM per),
last5 AS (SELECT * FROM series WHERE ebitda IS NOT NULL AND fcf IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ord DESC) <= 5),
agg AS (
  SELECT ticker, count(*) AS n, arg_max(year, ord) AS latest_year, arg_min(year, ord) AS earliest_year,
         count(*) FILTER (WHERE ebitda > 0) AS pos_ebitda, count(*) FILTER (WHERE fcf > 0) AS pos_fcf,
         arg_max(ebitda, ord) AS latest, arg_min(ebitda, ord) AS earliest, arg_max(fcf, ord) AS fcf_latest
  FROM last5 GROUP BY ticker),
fin AS (
  SELECT t.ticker, coalesce(g.n, 0) < 5 AS failed, g.* EXCLUDE (ticker)
  FROM (SELECT DISTINCT ticker FROM statement_matrix) t LEFT JOIN agg g USING (ticker))
SELECT ticker,
       CASE WHEN NOT failed THEN CAST(latest_year AS INTEGER) END AS latest_data_year,
       CASE WHEN NOT failed THEN CAST(earliest_year AS INTEGER) END AS earliest_data_year,
       CASE WHEN NOT failed THEN CAST(pos_ebitda AS INTEGER) END AS positive_ebitda_years_count,
       CASE WHEN NOT failed THEN CAST(pos_fcf AS INTEGER) END AS positive_fcf_years_count,
       CASE WHEN NOT failed THEN latest END AS ebitda_latest,
       CASE WHEN NOT failed THEN earliest END AS ebitda_earliest,
       CASE WHEN NOT failed THEN fcf_latest END AS fcf_latest,
       CASE WHEN NOT failed AND earliest > 0 AND latest > 0
            THEN (pow(latest / earliest, 1.0 / 4) - 1) * 100 END AS ebitda_cagr_percent,
       CASE WHEN NOT failed THEN coalesce(earliest <= 0 AND latest > 0, false) END AS is_ebitda_turnaround,
       failed AS data_fetch_error
FROM fin
"""
