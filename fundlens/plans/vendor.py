"""Vendor statement feeds: per-ticker income, balance and cash-flow arrays.

Stored rows hold one array element each (``pos`` = position in the returned
array, newest first) tagged with the fetch time; a failed fetch leaves only
``error_message`` rows.  Everything here partitions by ticker, whose rows are
bounded by statements x records x fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import cagr_percent, parse_iso_date, parse_year
from fundlens.functions.literals import literal_array
from fundlens.operators.freshness import not_updated_since, stale_before
from fundlens.operators.panel import latest_valid_rows

STATEMENTS = ["income", "balance", "cash_flow"]
ANNUAL_SOURCE = "FMP_Direct_Annual"
SUMMARY_SOURCE = "FMP_Direct"
MAX_MESSAGE_LEN = 65530

INCOME_MEASURES = ["revenue", "gross_profit", "operating_income", "net_income", "interest_expense",
                   "income_before_tax", "ebitda", "eps"]
BALANCE_MEASURES = ["total_assets", "total_liabilities", "total_debt", "total_equity", "cash_and_cash_equivalents"]
CASH_FLOW_MEASURES = ["operating_cash_flow", "capital_expenditure", "free_cash_flow", "dividends_paid"]


def latest_fetch(statements: DataFrame) -> DataFrame:
    """Rows of each ticker's latest fetch.

    The newest fetch time per ticker is an aggregate (combined map-side, one
    row per ticker) joined back on (ticker, fetched_at), so a ticker with a
    large share of all rows is never gathered into one task; the per-ticker
    side is small and is broadcast when adaptive execution measures it so."""
    last = statements.groupBy("ticker").agg(F.max("fetched_at").alias("fetched_at"))
    return statements.join(last, ["ticker", "fetched_at"], "left_semi")


def statement_status(statements: DataFrame, cap: int = 5) -> DataFrame:
    """Per ticker and statement of the latest fetch: 'error' when an error row
    exists, 'empty' when no record came back, else 'ok'; ``record_count``
    counts records with position below ``cap`` (repeated rows of one position
    are copies and count once)."""
    latest = latest_fetch(statements)
    tickers = latest.select("ticker").distinct().select("ticker", F.explode(literal_array(STATEMENTS)).alias("statement"))
    agg = latest.groupBy("ticker", "statement").agg(
        F.max(F.col("error_message").isNotNull()).alias("_err"),
        F.count_distinct(F.when(F.col("error_message").isNull() & (F.col("pos") < cap), F.col("pos"))).alias("_n"),
        F.count(F.when(F.col("error_message").isNull(), F.lit(1))).alias("_records"))
    j = tickers.join(agg, ["ticker", "statement"], "left")
    status = (F.when(F.coalesce(F.col("_err"), F.lit(False)), F.lit("error"))
              .when(F.coalesce(F.col("_records"), F.lit(0)) == 0, F.lit("empty")).otherwise(F.lit("ok")))
    return j.select("ticker", "statement", status.alias("status"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("record_count"))


def stale_tickers(statements: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """Tickers due for refresh: latest fetch at or before ``as_of - hours``, or
    a latest fetch that holds an error message."""
    latest = latest_fetch(statements).groupBy("ticker").agg(
        F.max("fetched_at").alias("last_fetched_at"), F.max(F.col("error_message").isNotNull()).alias("_err"))
    return latest.filter(stale_before(F.col("last_fetched_at"), as_of, hours) | F.col("_err")).select(
        "ticker", "last_fetched_at")


_DEPRECIATION = "depreciation_and_amortization"
RECORD_FIELDS = {"income": [*INCOME_MEASURES, _DEPRECIATION, "date", "filling_date", "reported_currency"],
                 "balance": BALANCE_MEASURES, "cash_flow": [*CASH_FLOW_MEASURES, _DEPRECIATION]}


def records_by_year(latest: DataFrame, cap: int) -> DataFrame:
    """One row per ticker and year with a struct per statement: its last record of that year.

    ``latest`` holds the rows of each ticker's latest fetch.  Only records at
    positions below ``cap`` with a positive year count.  Other rows leave a row
    with a NULL year, so no ticker gets lost; ``errors`` holds the statements'
    messages."""
    usable = F.col("error_message").isNull() & (F.col("pos") < cap)
    dated = latest.withColumn("year", F.when(usable, parse_year("calendar_year", "date")))

    def last_record(statement: str) -> Column:
        at = F.when(F.col("year").isNotNull() & (F.col("statement") == statement), F.col("pos"))
        return F.max_by(F.struct(*RECORD_FIELDS[statement]), at).alias(statement)

    messages = [F.min(F.when(F.col("statement") == s, F.col("error_message"))).alias(s) for s in STATEMENTS]
    return dated.groupBy("ticker", "year").agg(*map(last_record, STATEMENTS), F.struct(*messages).alias("errors"))


def _of_ticker(value: Column) -> Column:
    """An aggregate over a ticker's years, which are few."""
    return value.over(Window.partitionBy("ticker"))


def failed_tickers(statements: DataFrame, cap: int = 5) -> DataFrame:
    """(ticker, reject_reason) of tickers whose latest fetch gives no annual rows."""
    found = records_by_year(latest_fetch(statements), cap).groupBy("ticker").agg(
        *[F.struct(F.min(f"errors.{s}").alias("error"), F.count(s).alias("years")).alias(s) for s in STATEMENTS])
    reasons = [F.coalesce(F.concat(F.lit(f"{s}: "), F.col(s)["error"]),
                          F.when(F.col(s)["years"] == 0, F.lit(f"{s}: no records"))) for s in STATEMENTS]
    return found.select("ticker", F.nullif(F.concat_ws("; ", *reasons), F.lit("")).alias("reject_reason")).where(
        "reject_reason is not null")


VENDOR_ANNUAL_COLUMNS = ["ticker", "year", "revenue", "cost_of_revenue", "gross_profit", "operating_income",
                         "interest_expense", "income_before_tax", "net_income", "ebitda", "eps", "total_assets",
                         "total_liabilities", "total_debt", "total_equity", "cash_and_equivalents",
                         "operating_cash_flow", "capital_expenditure", "free_cash_flow", "dividends_paid",
                         "depreciation_amortization", "report_date", "currency", "source_api"]


def build_vendor_annual(statements: DataFrame, as_of: Column | None = None, store: DataFrame | None = None,
                        cap: int = 5) -> DataFrame:
    """One row per ticker and year from the latest fetch of stale tickers.

    A ticker with an error row, or without usable records in any of the three
    statements, writes nothing.  Statements are combined by an outer join on
    year; D&A comes from cash flow, else income; report date is the filing
    date, else the period date; cost of revenue is not supplied by the feed."""
    latest = latest_fetch(statements)
    if store is not None and as_of is not None:
        latest = not_updated_since(store, latest, "ticker", "updated_at", as_of)
    complete = F.lit(True)
    for s in STATEMENTS:
        complete = complete & (_of_ticker(F.count(s)) > 0) & (_of_ticker(F.count(f"errors.{s}")) == 0)
    both = records_by_year(latest, cap).withColumn("complete", complete).where("complete and year is not null")
    money = "decimal(28,4)"

    def m(c):
        return F.when(~F.isnan(F.col(c)), F.col(c)).cast(money)

    renamed = {"cash_and_equivalents": "cash_and_cash_equivalents"}
    measures = [c for c in VENDOR_ANNUAL_COLUMNS if renamed.get(c, c) in
                [*INCOME_MEASURES, *BALANCE_MEASURES, *CASH_FLOW_MEASURES]]
    source = {f: s for s in STATEMENTS for f in RECORD_FIELDS[s]}
    return both.select(
        "ticker", F.col("year").cast("int").alias("year"),
        *[m(f"{source[renamed.get(c, c)]}.{renamed.get(c, c)}").alias(c) for c in measures],
        F.lit(None).cast(money).alias("cost_of_revenue"),
        F.coalesce(m(f"cash_flow.{_DEPRECIATION}"), m(f"income.{_DEPRECIATION}")).alias("depreciation_amortization"),
        parse_iso_date(F.coalesce("income.filling_date", "income.date")).alias("report_date"),
        F.col("income.reported_currency").alias("currency"),
        F.lit(ANNUAL_SOURCE).alias("source_api")).select(*VENDOR_ANNUAL_COLUMNS)


VENDOR_ANNUAL_OUTPUT = ["ticker", "year", "revenue", "cost_of_revenue", "gross_profit", "operating_income",
                        "net_income", "ebitda", "total_assets", "operating_cash_flow", "capital_expenditure",
                        "free_cash_flow", "dividends_paid", "depreciation_amortization", "report_date", "currency",
                        "source_api"]


# -- five-year summaries -------------------------------------------------------

SUMMARY_COLUMNS = ["ticker", "data_period_years", "latest_data_year", "earliest_data_year",
                   "positive_ebitda_years_count", "positive_fcf_years_count", "ebitda_latest", "ebitda_earliest",
                   "fcf_latest", "ebitda_cagr_percent", "is_ebitda_turnaround", "data_fetch_error", "source_api",
                   "last_error_message"]


def _nan_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def summarize_series(series: DataFrame, years: int = 5, money: str | None = "decimal(28,4)",
                     source: str | None = SUMMARY_SOURCE) -> DataFrame:
    """Five-point summary per ticker from ``series`` (ticker, year, order, ebitda,
    fcf, error), which has a row for every ticker to report.

    The latest ``years`` points where both measures exist are kept; fewer is
    a failure, and so is an ``error``.  A failed ticker has NULL metrics and a
    non-empty message."""
    valid = F.col("ebitda").isNotNull() & F.col("fcf").isNotNull()
    newest = Window.partitionBy("ticker").orderBy(valid.desc(), F.col("order").desc())
    ranked = series.withColumn("_kept", valid & (F.row_number().over(newest) <= years))

    def kept(c: str) -> Column:
        return F.when(F.col("_kept"), F.col(c))

    def positive(c: str) -> Column:
        return F.sum(F.when(kept(c) > 0, 1).otherwise(0)).cast("int")
    j = ranked.groupBy("ticker").agg(
        F.max("error").alias("error"), F.count(kept("order")).cast("int").alias("_n"),
        F.max_by("year", kept("order")).cast("int").alias("latest_data_year"),
        F.min_by("year", kept("order")).cast("int").alias("earliest_data_year"),
        positive("ebitda").alias("positive_ebitda_years_count"), positive("fcf").alias("positive_fcf_years_count"),
        F.max_by("ebitda", kept("order")).alias("ebitda_latest"), F.min_by("ebitda", kept("order")).alias("ebitda_earliest"),
        F.max_by("fcf", kept("order")).alias("fcf_latest"))
    failed_msg = F.coalesce(F.col("error"), F.when(
        F.col("_n") < years, F.format_string("only %d of %d years have figures", F.col("_n"), F.lit(years))))
    failed = failed_msg.isNotNull()

    def ok(c: Column) -> Column:
        return F.when(~failed, c)
    turn = (F.col("ebitda_earliest") <= 0) & (F.col("ebitda_latest") > 0)
    cast = (lambda c: c.cast(money)) if money else (lambda c: c.cast("double"))
    out = j.select(
        "ticker", F.lit(years).cast("int").alias("data_period_years"),
        ok(F.col("latest_data_year")).alias("latest_data_year"),
        ok(F.col("earliest_data_year")).alias("earliest_data_year"),
        ok(F.col("positive_ebitda_years_count")).alias("positive_ebitda_years_count"),
        ok(F.col("positive_fcf_years_count")).alias("positive_fcf_years_count"),
        ok(cast(F.col("ebitda_latest"))).alias("ebitda_latest"),
        ok(cast(F.col("ebitda_earliest"))).alias("ebitda_earliest"),
        ok(cast(F.col("fcf_latest"))).alias("fcf_latest"),
        ok(cagr_percent("ebitda_earliest", "ebitda_latest", years - 1)).alias("ebitda_cagr_percent"),
        ok(F.coalesce(turn, F.lit(False))).alias("is_ebitda_turnaround"),
        failed.alias("data_fetch_error"),
        F.lit(source).alias("source_api"),
        F.substring(failed_msg, 1, MAX_MESSAGE_LEN).alias("last_error_message"))
    return out


def statement_series(statements: DataFrame, cap: int = 7) -> DataFrame:
    """EBITDA and FCF per ticker and year, with the ticker's failure message, from
    the latest fetch's income and cash-flow statements.

    EBITDA is the reported figure when any year has it; otherwise operating
    income + D&A, with income D&A when any year has it, else cash-flow D&A,
    never mixed by year.  FCF is CFO + capex with NULL capex as 0, and needs a
    CFO and a capex in some year."""
    rows = records_by_year(latest_fetch(statements), cap).select(
        "ticker", "year", "income", "cash_flow", F.least("errors.income", "errors.cash_flow").alias("message"),
        _nan_null("income.ebitda").alias("rep"), _nan_null("income.operating_income").alias("oi"),
        _nan_null(f"income.{_DEPRECIATION}").alias("da_is"), _nan_null(f"cash_flow.{_DEPRECIATION}").alias("da_cf"),
        _nan_null("cash_flow.operating_cash_flow").alias("cfo"), _nan_null("cash_flow.capital_expenditure").alias("capex"))

    def known(c: str) -> Column:
        return _of_ticker(F.count(c)) > 0
    ebitda = (F.when(known("rep"), F.col("rep")).when(known("da_is"), F.col("oi") + F.col("da_is"))
              .otherwise(F.col("oi") + F.col("da_cf")))
    fcf = F.when(known("cfo") & known("capex"), F.col("cfo") + F.coalesce(F.col("capex"), F.lit(0.0)))
    error = F.coalesce(F.concat(F.lit("the fetch failed: "), _of_ticker(F.min("message"))),
                       F.when(~(known("income") & known("cash_flow")), F.lit("income or cash-flow statements are missing")))
    return rows.select("ticker", "year", F.col("year").alias("order"), ebitda.alias("ebitda"), fcf.alias("fcf"),
                       error.alias("error"))


def summarize_statements(statements: DataFrame, years: int = 5, cap: int = 7) -> DataFrame:
    """Five-year EBITDA and FCF summary per ticker from vendor statements."""
    return summarize_series(statement_series(statements, cap), years)


SUMMARY_OUTPUT = [c for c in SUMMARY_COLUMNS if c != "last_error_message"]


def screen_summary(summary: DataFrame, years: int = 5, min_positive: int = 3, min_cagr: float = 15.0) -> DataFrame:
    """Stored summaries with a full history, mostly positive EBITDA and FCF,
    and a turnaround or CAGR of at least ``min_cagr``; turnarounds first, then
    CAGR descending (NULL last), then ticker."""
    passed = summary.filter(
        ~F.col("data_fetch_error") & (F.col("data_period_years") == years)
        & (F.col("positive_ebitda_years_count") >= min_positive) & (F.col("positive_fcf_years_count") >= min_positive)
        & (F.coalesce(F.col("is_ebitda_turnaround"), F.lit(False)) | (F.col("ebitda_cagr_percent") >= min_cagr)))
    return passed.select("ticker", "latest_data_year", "positive_ebitda_years_count", "positive_fcf_years_count",
                         "ebitda_cagr_percent", "is_ebitda_turnaround").orderBy(
        F.col("is_ebitda_turnaround").desc_nulls_last(), F.col("ebitda_cagr_percent").desc_nulls_last(), "ticker")


def screen_report(passed: DataFrame, years: int = 5) -> DataFrame:
    """Display rows: growth as '12.34%', 'Turnaround' or 'N/A'; counts as 'k/5'."""
    growth = (F.when(F.coalesce(F.col("is_ebitda_turnaround"), F.lit(False)), F.lit("Turnaround"))
              .when(F.col("ebitda_cagr_percent").isNull(), F.lit("N/A"))
              .otherwise(F.format_string("%.2f%%", F.col("ebitda_cagr_percent"))))
    return passed.select(
        "ticker", growth.alias("ebitda_growth"),
        F.concat(F.col("positive_ebitda_years_count").cast("string"), F.lit(f"/{years}")).alias("pos_ebitda_yrs"),
        F.concat(F.col("positive_fcf_years_count").cast("string"), F.lit(f"/{years}")).alias("pos_fcf_yrs"),
        F.col("latest_data_year").cast("int").alias("latest_year"))


REPORT_HEADERS = {"ticker": "Ticker", "ebitda_growth": "EBITDA Growth", "pos_ebitda_yrs": "Pos EBITDA Yrs",
                  "pos_fcf_yrs": "Pos FCF Yrs", "latest_year": "Latest Year"}


def screen_annual_financials(annual: DataFrame, as_of: Column, years: int = 5, min_ebitda: int = 4,
                             min_fcf: int = 3, min_cagr: float = 15.0, horizon: int = 6) -> DataFrame:
    """Screen stored vendor annual rows from ``year(as_of) - 6`` on.

    A ticker whose reported FCF is NULL in more than half its rows uses CFO +
    capex (NULL capex 0) for every year.  The latest five rows with both
    EBITDA and FCF must exist; at least four positive EBITDA and three
    positive FCF, and a turnaround or CAGR of at least 15 %, pass."""
    recent = annual.filter(F.col("year") >= F.year(as_of) - horizon)
    t = Window.partitionBy("ticker")
    null_share = F.avg(F.col("free_cash_flow").isNull().cast("int")).over(t)
    fcf = F.when(null_share > 0.5, F.col("operating_cash_flow") + F.coalesce(F.col("capital_expenditure"), F.lit(0))) \
        .otherwise(F.col("free_cash_flow"))
    rows = recent.select("ticker", "year", "ebitda", fcf.alias("fcf"))
    last = latest_valid_rows(rows, "ticker", "year", ["ebitda", "fcf"], years)
    agg = last.groupBy("ticker").agg(
        F.max("valid_rows").alias("_n"),
        F.sum(F.when(F.col("ebitda") > 0, 1).otherwise(0)).cast("bigint").alias("positive_ebitda_years"),
        F.sum(F.when(F.col("fcf") > 0, 1).otherwise(0)).cast("bigint").alias("positive_fcf_years"),
        F.max_by("ebitda", "year").alias("_latest"), F.min_by("ebitda", "year").alias("_earliest"),
        F.max("year").cast("int").alias("last_data_year"))
    turn = F.coalesce((F.col("_earliest") <= 0) & (F.col("_latest") > 0), F.lit(False))
    out = agg.filter(F.col("_n") == years).select(
        "ticker", "positive_ebitda_years", "positive_fcf_years",
        cagr_percent("_earliest", "_latest", years - 1).alias("ebitda_cagr_percent"),
        turn.alias("is_ebitda_turnaround"), F.col("_n").cast("int").alias("years_analyzed"), "last_data_year")
    return out.filter((F.col("positive_ebitda_years") >= min_ebitda) & (F.col("positive_fcf_years") >= min_fcf)
                      & (F.col("is_ebitda_turnaround") | (F.col("ebitda_cagr_percent") >= min_cagr))).orderBy(
        F.col("is_ebitda_turnaround").desc(), F.col("ebitda_cagr_percent").desc_nulls_last(), "ticker")
