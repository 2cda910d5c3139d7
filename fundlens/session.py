"""Spark session settings suited to these jobs, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join side is broadcast only when its planned or measured size is at
    # most 10 MB (company and filing dimensions); larger sides sort-merge.
    "spark.sql.autoBroadcastJoinThreshold": "10485760",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10485760",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "fundlens", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC time; ``conf`` overrides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables write them under this folder,
    which a cluster points at shared storage.  Where it is unset, a local
    session gets a scratch folder and any other one fails."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and stored in a fresh folder below the checkpoint root, for jobs that
    read it several times."""
    path = os.path.join(checkpoint_root(df.sparkSession), f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
