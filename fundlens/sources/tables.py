"""Access to stored Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a stored table; naming ``columns`` lets the Parquet reader prune the rest."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
