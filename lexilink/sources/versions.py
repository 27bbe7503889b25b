"""Versions of a stored table: one folder each, valid once its write is complete.

Spark's file committer moves the files of a write into place one by one and
leaves ``_SUCCESS`` last, so a folder without that marker may be incomplete
and is never read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = "_SUCCESS"


def version_path(root: str, name: str) -> str:
    """Folder of the version ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}"


def newest_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Each partition folder of the complete versions under ``root``, with its path in the newest one that has it."""
    found = {}
    for name in committed(spark, root):
        folder = spark._jvm.org.apache.hadoop.fs.Path(version_path(root, name))
        parts = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
        found |= {part.getPath().getName(): part.getPath().toString() for part in parts if part.isDirectory()}
    return found


def committed(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete versions under ``root``, in order; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [status.getPath() for status in files.listStatus(folder) if status.isDirectory()]
    marker = spark._jvm.org.apache.hadoop.fs.Path
    return sorted(path.getName() for path in found if files.exists(marker(path, MARKER)))
