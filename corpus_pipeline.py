"""Prepares a document table for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the documents that the one before kept and returns the same
columns; the last one returns each document's shard.  ``run`` stores every stage's
result in the session's checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import decontamination, mixing, quality, ring, simhash
from fundlens.llm.common import checkpoint_folder, row_version


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels."""
    rules = quality.fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    verdict = quality.judge_documents(docs, rules, "quality_verdict")
    return verdict.where("quality_verdict.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(
        F.col("doc_id").alias("leaking_id"), F.col("version").alias("leaking_version"))
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leaking_id")) & (row_version() == F.col("leaking_version")),
                     "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs).where("mix_copies > 0")
    return mixed.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's shard and slot."""
    return ring.assign_shards(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder = os.path.join(checkpoint_folder(spark), f"corpus-{uuid.uuid4().hex[:12]}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
