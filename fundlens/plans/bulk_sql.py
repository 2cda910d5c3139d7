"""Reference SQL (DuckDB) for the bulk statement combine."""

from fundlens.plans.bulk import BULK_MEASURES, BULK_OUTPUT


def _measures() -> str:
    out = []
    for name, src, stmts in [m for m in BULK_MEASURES if m[0] in BULK_OUTPUT]:
        picks = ", ".join(f"max(CASE WHEN statement = '{s}' AND isfinite({src}) THEN {src} END)" for s in stmts)
        out.append(f"coalesce({picks}) AS {name}")
    return ",\n         ".join(out)


BULK_FINANCIALS_SQL = f"""
WITH keyed AS (SELECT * FROM bulk_statements
               WHERE simfin_id IS NOT NULL AND fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL),
periods AS (
  SELECT simfin_id, fiscal_year, fiscal_period, bool_or(statement = 'cash_flow') AS has_cash_flow,
         max(CASE WHEN statement = 'cash_flow' THEN ticker END) AS ticker,
         max(CASE WHEN statement = 'cash_flow' THEN CAST(try_strptime(trim(report_date), '%Y-%m-%d') AS DATE) END)
           AS report_date,
         max(CASE WHEN statement = 'cash_flow' THEN CAST(try_strptime(trim(publish_date), '%Y-%m-%d') AS DATE) END)
           AS publish_date,
         max(CASE WHEN statement = 'cash_flow' THEN currency END) AS currency,
         {_measures()}
  FROM keyed GROUP BY simfin_id, fiscal_year, fiscal_period)
SELECT simfin_id, CAST(fiscal_year AS INTEGER) AS fiscal_year, fiscal_period, ticker, report_date, publish_date, currency,
       CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(net_income_loss AS DECIMAL(20,2)) AS net_income_loss,
       CAST(total_assets AS DECIMAL(20,2)) AS total_assets,
       CAST(cash_from_operations AS DECIMAL(20,2)) AS cash_from_operations,
       CAST(capital_expenditures AS DECIMAL(20,2)) AS capital_expenditures,
       CAST(dividend_payments AS DECIMAL(20,2)) AS dividend_payments,
       CAST(depreciation_amortization AS DECIMAL(20,2)) AS depreciation_amortization,
       CASE WHEN cash_from_operations IS NOT NULL
            THEN CAST(cash_from_operations + coalesce(capital_expenditures, 0) AS DECIMAL(20,2)) END AS free_cash_flow
FROM periods WHERE has_cash_flow
"""
