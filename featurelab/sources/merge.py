"""Tables kept between runs: each write adds a version folder, readers take the newest.

A merge reads the current version, combines it with the incoming rows through an order-free,
idempotent reduction (a max per key), and writes the result as the next version. The current
version is never overwritten in place, so a failed merge leaves the table as it was, and
merging the same rows again yields the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from featurelab.sources.tables import hadoop_fs

_PREFIX = "version="


def versions(spark: SparkSession, path: str) -> list[str]:
    """Folder names of the committed versions of the table at ``path``, oldest first."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(name)
    return sorted(found)


def next_version(spark: SparkSession, path: str, source: str = "") -> str:
    """Folder for the version after the newest one; ``source`` marks what it was made from."""
    found = versions(spark, path)
    number = int(found[-1][len(_PREFIX):].split("-")[0]) + 1 if found else 1
    return f"{path.rstrip('/')}/{_PREFIX}{number:08d}" + (f"-{source}" if source else "")


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest committed version, or an empty table of ``schema``."""
    found = versions(spark, path)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{found[-1]}")


def merge_into(spark: SparkSession, path: str, updates: DataFrame,
               reduce: Callable[[DataFrame], DataFrame], source: str = "") -> DataFrame:
    """Merge ``updates`` into the table at ``path`` with ``reduce`` and return the new version.

    If the newest version was made from the same ``source`` stamp, it is returned as it is.
    """
    found = versions(spark, path)
    if source and found and found[-1].endswith(f"-{source}"):
        return spark.read.parquet(f"{path.rstrip('/')}/{found[-1]}")
    merged = reduce(read_current(spark, path, updates.schema).unionByName(updates))
    target = next_version(spark, path, source)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
