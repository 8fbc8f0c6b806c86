"""Table access: Parquet tables in a folder, written tables in the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.session import fresh_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object, for listings and tests."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


class TableStamp(NamedTuple):
    """Digests of a table's files: ``origin`` stays while files are added, ``content`` changes with any file."""
    origin: str
    content: str


def table_stamp(spark: SparkSession, tables_dir: str, name: str) -> TableStamp:
    """Stamp of table ``name`` from its oldest file and from the times and sizes of all its files.

    A table that is written anew gets a new origin, so what was kept for the old one isn't mixed in.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(tables_dir, name))
             .select("modificationTime", "path", "length"))
    row = files.agg(F.min(F.struct("*")).alias("oldest"), F.count("*").alias("files"),
                    F.sum(F.xxhash64("*").cast("decimal(38,0)")).alias("all")).first()
    return TableStamp(*[sha256(repr(x).encode()).hexdigest()[:16] for x in (row["oldest"], row)])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` of a table folder; filters and projections push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_snapshot(df: DataFrame, name: str) -> str:
    """Write ``df`` once to a fresh folder under the shared work folder and return the folder.

    The written copy cuts the lineage, survives executor loss and lets several jobs share one
    materialized result.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return path


def replace_folder(df: DataFrame, path: str, write: Callable[[DataFrame, str], object] = lambda df, path: df.write.parquet(path)) -> str:
    """Let the folder ``path`` hold exactly ``df``; returns ``path``.

    The new copy is written aside and moves in when it is complete. An earlier copy moves to
    ``<path>_replaced``, where it stays until its owner deletes it; readers of ``path`` never see it.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    stamp = uuid.uuid4().hex[:12]
    write(df, f"{path}_new/{stamp}")
    fs, target = hadoop_fs(spark, path)
    if fs.exists(target):
        _move(spark, path, f"{path}_replaced/{stamp}")
    _move(spark, f"{path}_new/{stamp}", path)
    return path


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, to = hadoop_fs(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(hadoop_fs(spark, source)[1], to):
        raise OSError(f"could not move {source} to {target}")


def create_feature_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Create an empty table with a fixed schema at ``path`` (an existing table is an error)."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def recreate_table(spark: SparkSession, name: str, schema) -> str:
    """A new, empty catalog table ``name`` with ``schema`` in the current database; returns its full name.

    Its files lie in the shared work folder, so replacing a table made here takes its catalog entry and
    leaves its files to their owner. A table of that name whose files belong to the catalog is
    renamed to ``<name>_replaced_...`` for the same reason.
    """
    full = f"{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType == "MANAGED":
            spark.sql(f"ALTER TABLE {full} RENAME TO {full}_replaced_{uuid.uuid4().hex[:8]}")
        else:
            spark.sql(f"DROP TABLE {full}")
    path = fresh_path(spark, name)
    create_feature_table(spark, path, schema)
    spark.catalog.createTable(full, path=path, source="parquet", schema=schema)
    return full


def append_table(df: DataFrame, path: str, schema) -> None:
    """Append rows by column name: schema columns in order, absent ones NULL, extras dropped."""
    from featurelab.operators.ingest import align_schema

    align_schema(df, schema).write.mode("append").parquet(path)
