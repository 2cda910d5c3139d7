"""Reference SQL (DuckDB) for the overlay of positional statements."""

from fundlens.catalog import MARKET_STATEMENTS
from fundlens.plans.positional import OVERLAY_OUTPUT

_MEASURES = {c: h for columns in MARKET_STATEMENTS.values() for c, h in columns.items() if c in OVERLAY_OUTPUT}


def _number(text: str) -> str:
    return f"CAST(try_cast(trim({text}) AS DECIMAL(38,10)) AS DECIMAL(20,2))"


def _date(header: str) -> str:
    return f"""CAST(try_strptime(first.row[list_position(first.columns, '{header}')], '%Y-%m-%d') AS DATE)"""


#: Explodes the documents into one line per cell and ranks the lines of every measure.
OVERLAY_STATEMENTS_SQL = f"""
WITH usable AS (
  SELECT *, list_position(['cf', 'bs', 'pl'], statement) AS rank FROM positional_statements
  WHERE found AND columns IS NOT NULL AND data IS NOT NULL AND list_contains(columns, 'Fiscal Year')
    AND list_contains(columns, 'Fiscal Period')),
lines AS (SELECT simfin_id, ticker, rank, columns, unnest(data) AS row, generate_subscripts(data, 1) AS place FROM usable),
keyed AS (
  SELECT *, try_cast(row[list_position(columns, 'Fiscal Year')] AS INTEGER) AS fiscal_year,
         row[list_position(columns, 'Fiscal Period')] AS fiscal_period
  FROM lines WHERE len(row) = len(columns)),
good AS (SELECT * FROM keyed WHERE fiscal_year <> 0 AND trim(fiscal_period) <> ''),
first AS (SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY simfin_id, fiscal_year, fiscal_period
                                                        ORDER BY rank, place) = 1),
cells AS (SELECT simfin_id, fiscal_year, fiscal_period, rank, place, unnest(columns) AS header, unnest(row) AS value FROM good),
best AS (SELECT * FROM cells QUALIFY row_number() OVER (PARTITION BY simfin_id, fiscal_year, fiscal_period, header
                                                        ORDER BY rank, place DESC) = 1),
measures AS (
  SELECT simfin_id, fiscal_year, fiscal_period,
         {", ".join(f"{_number(f'max(value) FILTER (WHERE header = {chr(39)}{h}{chr(39)})')} AS {c}" for c, h in _MEASURES.items())}
  FROM best GROUP BY simfin_id, fiscal_year, fiscal_period)
SELECT m.*, first.ticker, {_date("Report Date")} AS report_date, {_date("Publish Date")} AS publish_date,
       first.row[list_position(first.columns, 'Currency')] AS currency,
       m.cash_from_operations + coalesce(m.capital_expenditures, 0) AS free_cash_flow
FROM measures m JOIN first USING (simfin_id, fiscal_year, fiscal_period)
"""
