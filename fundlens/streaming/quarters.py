"""Streaming load of landed quarter folders into the keyed fact table.

Each quarter folder lands as ``<landing>/submissions/quarter=YYYYqN/`` and
``<landing>/numeric_facts/quarter=YYYYqN/`` (Parquet lines of ``sub.txt`` and
``num.txt``), submissions before facts.  A file stream over the fact files
drives ``foreachBatch``: every micro-batch merges its fact lines and its
quarters' filing lines into two stores partitioned by dump quarter.

A batch re-reduces only the partitions of its own quarters (stored versions
plus the new lines) and overwrites just those partitions, so its cost
follows the batch, not the size of the store.  Publishing reduces all
partitions once.  The reductions are order-independent (latest (quarter,
line) wins for a fact, earliest for a filing and a co-registrant), so

* replaying a quarter already merged rewrites its partitions with the same rows,
* a batch becomes visible in one step: one that stops between writing and
  publishing its partitions leaves the stores as they were,
* a restart after a stop or a lost executor re-runs at most the unfinished
  batch, which then merges to the same rows, and
* the published table equals a batch load over the same quarters, including
  quarters that carry filing lines but no facts (their lines are merged with
  the next batch).

The stream's checkpoint records which files were processed; the stores live
under a shared folder, never on local disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.operators.partitioned import PartitionedTable
from fundlens.operators.upsert import VersionedTable
from fundlens.plans.facts import (VERSION_COLUMNS, fact_table, fact_versions, filing_listings, first_listing,
                                  reduce_fact_versions, usable_facts)

LISTING_COLUMNS = ["adsh", "cik", "form", "period", "fy", "fp", "quarter", "line"]

RAW_FACT_SCHEMA = T.StructType([
    T.StructField("adsh", T.StringType()), T.StructField("tag", T.StringType()),
    T.StructField("version", T.StringType()), T.StructField("coreg", T.StringType()),
    T.StructField("ddate", T.StringType()), T.StructField("qtrs", T.IntegerType()),
    T.StructField("uom", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("footnote", T.StringType()), T.StructField("line", T.LongType()),
    T.StructField("quarter", T.StringType()),
])


class FactStore:
    """The fact table's two merge stores under ``root``: reduced fact versions
    and reduced filing listings, both partitioned by dump quarter.
    ``table()`` publishes the fact table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.facts = PartitionedTable(spark, os.path.join(root, "fact_versions"), "quarter")
        self.filings = PartitionedTable(spark, os.path.join(root, "filing_listings"), "quarter")
        self.quarters = VersionedTable(spark, os.path.join(root, "merged_submission_quarters"))

    def merged_quarters(self) -> set[str]:
        """Quarters whose filing lines are merged (one row per quarter, so small)."""
        stored = self.quarters.read()
        return set() if stored is None else {r["quarter"] for r in stored.collect()}

    def mark_merged(self, quarters: set[str]) -> None:
        done = sorted(self.merged_quarters() | set(quarters))
        self.quarters.write(self.spark.createDataFrame([(q,) for q in done], "quarter string").coalesce(1))

    def merge(self, raw_submissions: DataFrame, raw_facts: DataFrame, quarters: list[str]) -> None:
        """Merge raw filing and fact lines of ``quarters`` into the stores (idempotent)."""
        parts = [f"quarter={q}" for q in quarters]
        listings = filing_listings(raw_submissions).select(*LISTING_COLUMNS)
        stored_l = self.filings.read(parts)
        if stored_l is not None:
            listings = stored_l.select(*LISTING_COLUMNS).unionByName(listings)
        self.filings.replace(first_listing(listings))

        valid, _ = usable_facts(raw_facts)
        versions = fact_versions(valid).select(*VERSION_COLUMNS)
        stored_f = self.facts.read(parts)
        if stored_f is not None:
            versions = stored_f.select(*VERSION_COLUMNS).unionByName(versions)
        self.facts.replace(reduce_fact_versions(versions))

    def table(self) -> DataFrame | None:
        """The fact table: one reduction over all quarter partitions."""
        facts, filings = self.facts.read(), self.filings.read()
        if facts is None or filings is None:
            return None
        return fact_table(reduce_fact_versions(facts.select(*VERSION_COLUMNS)),
                          first_listing(filings.select(*LISTING_COLUMNS)))


def ingest_new_quarters(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start (or resume) the stream over ``landing``; returns the query.

    With ``available_now`` the query processes every landed file not yet in
    its checkpoint, ``files_per_batch`` at a time, and stops."""
    store = FactStore(spark, store_root)
    subs_path = os.path.join(landing, "submissions")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Filing lines of every landed quarter not merged yet, plus those of the
        # batch's own quarters (a replay); quarter lists are small.
        batch_quarters = {r["quarter"] for r in batch.select("quarter").distinct().collect()}
        landed = {r["quarter"] for r in spark.read.parquet(subs_path).select("quarter").distinct().collect()}
        pending = (landed - store.merged_quarters()) | (batch_quarters & landed)
        if not batch_quarters and not pending:
            return
        quarters = sorted(pending | batch_quarters)
        subs = spark.read.parquet(subs_path).filter(F.col("quarter").isin(sorted(pending)))
        store.merge(subs, batch, quarters)
        store.mark_merged(pending)

    stream = (spark.readStream.schema(RAW_FACT_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(os.path.join(landing, "numeric_facts")))
    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def land_quarters(raw_submissions: DataFrame, raw_facts: DataFrame, landing: str,
                  quarters: list[str] | None = None) -> None:
    """Write raw dump lines as quarter folders under ``landing`` (submissions
    first), e.g. to replay stored dumps through the stream."""
    subs, facts = raw_submissions, raw_facts
    if quarters is not None:
        subs = subs.filter(F.col("quarter").isin(quarters))
        facts = facts.filter(F.col("quarter").isin(quarters))
    subs.write.mode("append").partitionBy("quarter").parquet(os.path.join(landing, "submissions"))
    facts.select(*[f.name for f in RAW_FACT_SCHEMA.fields]).write.mode("append").partitionBy("quarter") \
        .parquet(os.path.join(landing, "numeric_facts"))
