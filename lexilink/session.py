"""Session helpers: table loading, the shared scratch folder and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text that one task gets, about.
TASK_BYTES = 8 << 20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_text(df: DataFrame, text: str, *keys: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Deal rows by their keys to as many tasks as the size of the column ``text`` asks for.

    A task that counts the terms of a text needs many times its size. Adaptive
    execution would give each task more text of a larger table, up to a limit that
    is set for plain rows.
    """
    size = df.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, 1 + size // task_bytes), *keys)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh folder of its own, since on one machine a local
    folder is shared by every task.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="lexilink-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


#: Scratch folders named by this process and not dropped yet.
_SCRATCH: set[str] = set()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    _SCRATCH.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that no plan reads any more; only those that this process has named."""
    if path not in _SCRATCH:
        raise ValueError(f"not a scratch folder of this process: {path}")
    _SCRATCH.discard(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and return a DataFrame reading it.

    The written table survives the loss of an executor, unlike a local
    checkpoint, and is computed once (a reliable RDD checkpoint of an
    uncached plan computes it twice). ``path`` names the table; by default it
    is a fresh folder. An existing table at ``path`` is replaced.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, "table")
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def local_path(path: str) -> str:
    """Path without a ``file:`` scheme, for checks on the local file system."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
