"""Where jobs keep the tables they write.

Jobs that write (landing, marts, run markers, streaming state) take a root
folder. When a caller has none, :func:`new_folder` makes a fresh one under the
shared folder the session names in ``spark.checkpoint.dir``, never a
machine-local temporary folder, so every executor and a restarted driver see
the same files. Only a session that runs on this machine alone may leave the
setting out; it gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Codec of stored tables: keys made of hashes take half the room they take with Spark's default.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="arenalake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder path under the shared root (created on first write)."""
    return f"{shared_root(spark)}/{prefix}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


@contextmanager
def stored_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to a folder of its own, which is removed at the end of the ``with`` block.

    For rows that replace the table they were read from, and must not outlive
    the job elsewhere.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "staging")
    try:
        df.write.option("compression", COMPRESSION).parquet(folder)
        yield spark.read.parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared root when the context has no directory yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def read_parquet_or_none(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None when nothing has been committed there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
