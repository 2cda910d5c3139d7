"""Helpers the text operators share: word rules and materialised tables."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII blanks.
BLANKS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the stored tables


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, the one ``spark.checkpoint.dir`` names.

    A local session without one gets a scratch folder, any other has to name it."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
            folder = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialised(df: DataFrame, parts_by: str | None = None, parts: int = 3) -> DataFrame:
    """``df`` computed once and stored as Parquet in the checkpoint folder.

    With ``parts_by``, a bigint column, one part of its values after the other is computed,
    so that the shuffle files of one part are on disk at a time.

    The stored copy survives lost executors and cuts the lineage of loops.  Its columns
    are compressed, which a plain checkpoint's rows are not.  Spark deletes the shuffle
    files behind it when the driver collects its garbage, which is asked for here.  With
    ``discard`` a long job needs the disk of one step and not of all."""
    session, schema = df.sparkSession, df.schema
    path = f"{checkpoint_folder(session)}/table-{uuid.uuid4().hex}"
    for i in range(parts if parts_by else 1):
        part = df.where(F.pmod(F.col(parts_by), F.lit(parts)) == i) if parts_by else df
        part.write.mode("append").option("compression", "zstd").parquet(path)
        del part
        session.sparkContext._jvm.System.gc()
    del df
    stored = session.read.schema(schema).parquet(path)
    _folders[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Deletes the stored copies of tables from ``materialised`` that nothing will read again.

    Spark may still hold the last job's shuffle files when ``materialised`` returns, so garbage is
    collected once more."""
    for table in tables:
        jvm, path = table.sparkSession.sparkContext._jvm, _folders.pop(table)
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    if tables:
        jvm.System.gc()


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def row_version(column: str = "text") -> Column:
    """Tells apart different texts that share a document id."""
    return F.xxhash64(text_of(column))
