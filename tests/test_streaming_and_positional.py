"""Streaming quarter ingest, positional statement decoding and ticker lists."""

import os

import pytest
from pyspark.sql import functions as F
from fundlens.plans.facts import FACT_COLUMNS, load_numeric_facts
from fundlens.sources.positional import (POSITIONAL_SCHEMA, read_positional_statements, read_ticker_list,
                                         ticker_list_from_table)
from fundlens.sources.tables import read_table
from fundlens.streaming.quarters import FactStore, ingest_new_quarters, land_quarters


def _rows(df):
    return sorted((tuple(r) for r in df.select(*FACT_COLUMNS).collect()), key=repr)


def test_stream_equals_batch_and_restart_changes_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    subs, nums = read_table(spark, folder, "submissions"), read_table(spark, folder, "numeric_facts")
    quarters = sorted(r.quarter for r in subs.select("quarter").union(nums.select("quarter")).distinct().collect())
    assert len(quarters) >= 2
    landing, store, ckpt = (os.path.join(scratch, p) for p in ("landing", "store", "ckpt"))
    first, rest = quarters[: len(quarters) // 2], quarters[len(quarters) // 2:]

    land_quarters(subs, nums, landing, first)
    ingest_new_quarters(spark, landing, store, ckpt, files_per_batch=1000).awaitTermination()
    part = FactStore(spark, store).table()
    assert _rows(part) == _rows(load_numeric_facts(subs.filter(F.col("quarter").isin(first)),
                                                   nums.filter(F.col("quarter").isin(first))))

    # later quarters land; a restarted query picks up only the new files
    land_quarters(subs, nums, landing, rest)
    ingest_new_quarters(spark, landing, store, ckpt, files_per_batch=1000).awaitTermination()
    full = FactStore(spark, store).table()
    expected = _rows(load_numeric_facts(subs, nums))
    assert _rows(full) == expected

    # a restart with nothing new runs no batch and leaves the published table as it was
    q = ingest_new_quarters(spark, landing, store, ckpt, files_per_batch=1000)
    q.awaitTermination()
    assert all(p["numInputRows"] == 0 for p in q.recentProgress)
    assert _rows(FactStore(spark, store).table()) == expected

    # replaying a quarter already merged (its files land again) changes no fact row
    land_quarters(subs, nums, landing, first[:1])
    ingest_new_quarters(spark, landing, store, ckpt, files_per_batch=1000).awaitTermination()
    assert _rows(FactStore(spark, store).table()) == expected


def test_positional_documents(spark):
    cols = ["SimFinId", "Ticker", "Fiscal Period", "Fiscal Year", "Report Date", "Publish Date", "Currency",
            "Revenue", "Net Income"]
    # made-up positional documents with odd rows
    docs = spark.createDataFrame([
        ("AAA", "income", True, None, cols, [
            ["1", "AAA", "FY", "2022", "2022-12-31", "2023-02-01", "USD", "100", "10"],
            ["1", "AAA", "FY", "2023", "2023-12-31", "2024-02-01", "USD", "110", "n/a"],
            ["9", "AAA", "FY", "2023.0", "2023-12-31", "2024-03-01", "EUR", "120", "12"],  # repeated key
            ["1", "AAA", "FY", "2024", "2024-12-31"],                                       # wrong length
            ["1", "AAA", "", "2024", "2024-12-31", "2024-02-01", "USD", "1", "1"],           # no period
            ["1", "AAA", "FY", "", "2024-12-31", "2024-02-01", "USD", "1", "1"]]),          # no year
        ("BBB", "income", False, "not found", cols, [
            ["2", "BBB", "FY", "2022", "2022-12-31", "2023-02-01", "USD", "5", "1"]]),
    ], POSITIONAL_SCHEMA)
    out = {(r.ticker, r.fiscal_year, r.fiscal_period): r for r in read_positional_statements(docs).collect()}
    assert set(out) == {("AAA", 2022, "FY"), ("AAA", 2023, "FY")}
    r = out[("AAA", 2023, "FY")]
    assert (r.simfin_id, r.currency, r.publish_date) == (1, "USD", "2024-02-01")   # first row's metadata
    assert r["values"] == {"Revenue": 120.0, "Net Income": 12.0}                     # last row's values
    assert out[("AAA", 2022, "FY")]["values"]["Net Income"] == 10.0


def test_ticker_lists(spark, scratch):
    path = os.path.join(scratch, "tickers.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("  AAPL \n\nMSFT\n   \nBRK-B\n")
    assert [r.symbol for r in read_ticker_list(spark, path).collect()] == ["AAPL", "MSFT", "BRK-B"]
    table = spark.createDataFrame([(" BRK.B",), ("MMM",), ("",), (None,)], "Symbol string")
    assert [r.symbol for r in ticker_list_from_table(table).collect()] == ["BRK-B", "MMM"]


def test_scanner_pages(spark, scratch):
    from fundlens.sources.scanner import read_scanner_pages, scanner_fundamentals
    # made-up scanner response pages
    with open(os.path.join(scratch, "page0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"totalCount": 3, "data": [{"s": "NYSE:AAA", "d": ["AAA", 10.5, 1000]},'
                 ' {"d": ["NASDAQ:BBB", 3.0, 20]}, {"s": "AMEX:CCC", "d": []}]}')
    with open(os.path.join(scratch, "fund0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"data": [{"s": "NYSE:AAA", "d": [[5.0, 4.0, null], [1.5, -2.0]]},'
                 ' {"s": "NYSE:DDD", "d": ["n/a"]}]}')
    with open(os.path.join(scratch, "bad.json"), "w", encoding="utf-8") as fh:
        fh.write("<html>busy</html>")
    items = read_scanner_pages(spark, os.path.join(scratch, "page0.json"))
    got = [(r.item_pos, r.symbol, r["values"]) for r in items.orderBy("item_pos").collect()]
    assert got == [(0, "NYSE:AAA", ["AAA", "10.5", "1000"]), (1, "NASDAQ:BBB", ["NASDAQ:BBB", "3.0", "20"]),
                   (2, "AMEX:CCC", [])]
    fund = {r.symbol: r for r in scanner_fundamentals(read_scanner_pages(spark, os.path.join(scratch, "fund0.json"))).collect()}
    assert fund["NYSE:AAA"].ebitda_series == [5.0, 4.0, None] and fund["NYSE:AAA"].fcf_series == [1.5, -2.0]
    assert fund["NYSE:DDD"].ebitda_series is None and fund["NYSE:DDD"].fcf_series is None
    assert read_scanner_pages(spark, os.path.join(scratch, "bad.json")).count() == 0


def test_scanner_pages_are_read_once(spark, scratch):
    from fundlens.sources.scanner import read_scanner_pages
    path = os.path.join(scratch, "page7.json")
    with open(path, "w", encoding="utf-8") as fh:  # made-up listings
        fh.write('{"data": [' + ", ".join(f'{{"s": "X:{i}", "d": [[{i}.0], [1.5]]}}' for i in range(2000)) + "]}")

    def bytes_read():
        return spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get("file").getLong("bytesRead")

    before = bytes_read()
    assert read_scanner_pages(spark, path).where("values[1] = '[1.5]'").count() == 2000
    assert bytes_read() - before < 10 * os.path.getsize(path)
