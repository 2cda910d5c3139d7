"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from fundlens import jobs
from fundlens.oracles import ORACLE_SQL

TABLES = ["submissions", "numeric_facts", "company_facts", "ticker_map", "vendor_statements", "listings",
          "statement_matrix", "bulk_statements", "report_index", "report_facts", "positional_statements"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (Decimal, float, int)) and not isinstance(v, bool):
        x = float(v)
        return "inf" if math.isinf(x) else round(x, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, duck, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    rel = duck.sql(ORACLE_SQL[name])
    exp_rows = rel.fetchall()
    exp_cols = rel.columns
    idx = [exp_cols.index(c) for c in cols]
    exp = Counter(tuple(_norm(row[i]) for i in idx) for row in exp_rows)
    assert got == exp, f"{name}: only in job {list((got - exp).items())[:3]}; only in SQL {list((exp - got).items())[:3]}"
