"""A versioned Parquet table for streaming upserts without a table format.

Each micro-batch writes the whole merged table to a new folder
``<path>/v=<batch id>.<attempt>``. A replayed batch (after a restart) writes another
attempt of the same version from the same predecessor, so all committed attempts of a
version hold the same rows; readers take the newest version and any committed attempt
of it. Nothing is ever overwritten or deleted. With a
table format such as Delta or Iceberg on the classpath the same job would use MERGE.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed(spark: SparkSession, path: str) -> dict[int, str]:
    """Version -> one committed attempt folder (holding a _SUCCESS marker)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            version = int(name[2:].split(".", 1)[0])
            found[version] = max(found.get(version, name), name)
    return found


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions, ascending."""
    return sorted(_committed(spark, path))


def latest_before(spark: SparkSession, path: str, version: int) -> int | None:
    older = [v for v in versions(spark, path) if v < version]
    return older[-1] if older else None


def read_version(spark: SparkSession, path: str, version: int, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{_committed(spark, path)[version]}")


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = versions(spark, path)
    if not found:
        return spark.createDataFrame([], schema)
    return read_version(spark, path, found[-1], schema)


def previous_or_empty(spark: SparkSession, path: str, version: int, schema: str) -> DataFrame:
    prev = latest_before(spark, path, version)
    if prev is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, path, prev, schema)


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.parquet(f"{path}/v={version}.{uuid.uuid4().hex}")


def upsert(spark: SparkSession, path: str, version: int, updates: DataFrame, keys: list[str],
           schema: str) -> DataFrame:
    """Replace the rows of ``keys`` found in ``updates`` and add the new ones; store as ``version``."""
    prev = previous_or_empty(spark, path, version, schema)
    merged = prev.join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates.select(*prev.columns))
    write_version(merged, path, version)
    return read_version(spark, path, version, schema)
