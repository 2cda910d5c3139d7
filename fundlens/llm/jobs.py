"""Applies each text operator to the ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import (decontamination, divergence, fuzzy_lines, language, merkle, mixing, paragraphs,
                          personal_data, quality, repeated_bytes, ring, simhash, token_counts)
from fundlens.llm.common import row_version, text_of


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hex) and near-duplicate class of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents"), model).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of near equal bytes."""
    return ring.assign_shards(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document, beside its source's size and target."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs from the labels."""
    docs = _table(spark, folder, "documents")
    rules = quality.fit_rules(docs, _table(spark, folder, "labels"))
    return quality.judge_documents(docs.select("doc_id", "text", "lang"), rules).select("doc_id", "quality.*")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by pattern, their digest and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "personal_data.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return decontamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")
                                                ).drop("version")


def repeated_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, and which of them repeat lines of the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    removed = fuzzy_lines.repeated_lines(docs).withColumnsRenamed({"doc_id": "removed_id", "version": "removed_version"})
    rows = docs.select("doc_id", row_version().alias("version"), F.size(F.split(text_of(), "\n")).alias("n_lines"))
    return rows.join(removed, F.col("doc_id").eqNullSafe(F.col("removed_id"))
                     & (F.col("version") == F.col("removed_version")), "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))


def repeated_byte_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 100-byte strings that occur earlier."""
    cut = repeated_bytes.remove_repeated(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without paragraphs that repeat earlier ones."""
    return paragraphs.repeated_paragraphs(_table(spark, folder, "documents"))


def row_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, subroot, root and proof digest of every document, and a check that finds altered texts.

    Every other document, chosen by its id, is checked with the line breaks taken out of its
    text: the root computed from it then differs where it had any."""
    docs = _table(spark, folder, "documents")
    meta, text = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.col("text")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    leaves = docs.select("doc_id", "source", merkle.row_digest(*meta, text).alias("leaf"),
                         merkle.row_digest(*meta, altered).alias("altered_leaf"))
    proven = merkle.prove_rows(leaves, "source", "doc_id")
    proof, root = F.col("merkle.proof"), F.col("merkle.root")
    siblings = F.aggregate(proof, F.lit(bytearray()), lambda all_, s: F.concat(all_, s["left"], s["right"]))
    folded = merkle.folded_root(F.col("altered_leaf"), proof)
    digests = {"leaf": F.col("leaf"), "subroot": F.col("merkle.subroot"), "root": root,
               "proof_sha256": merkle.combined(siblings), "folded_root": folded}
    return proven.select("doc_id", *[F.lower(F.hex(d)).alias(name) for name, d in digests.items()],
                         (folded == root).alias("verified"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which ones."""
    return divergence.compare_sources(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never sees a fourth of them.

    That fourth, chosen by the id, is marked as held out and shows how well the model does."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = language.fit_languages(docs, ~held_out)
    return language.name_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "language.*")
