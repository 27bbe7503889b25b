"""Tables stored in buckets of a key, which joins and aggregates by that key read without an exchange."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lexilink.sources.versions import committed, version_path


def write_bucketed(df: DataFrame, root: str, key: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` below ``root`` in buckets of ``key`` and return a DataFrame that reads it.

    There are as many buckets as the session has shuffle partitions, unless
    ``buckets`` says otherwise. Each write has a folder of its own, so one that was
    interrupted never stands in the way.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = _table_name()
    parts = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    parts.option("path", version_path(root, f"{name}-{buckets}")).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # only the catalog's entry: the files belong to the folder
    return read_bucketed(spark, root, key)


def read_bucketed(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The table that ``write_bucketed`` stored below ``root`` by the same ``key``, in any session."""
    stored = max(committed(spark, root))
    path, buckets = version_path(root, stored), int(stored.rsplit("-", 1)[1])
    columns = ", ".join(f"`{name}` {kind}" for name, kind in spark.read.parquet(path).dtypes)
    name, place = _table_name(), path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _table_name() -> str:
    return f"lexilink_{uuid.uuid4().hex}"
