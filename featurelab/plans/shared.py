"""Inputs shared by many jobs: the raw tables and the cleaned feature table.

The cleaned table is built once per Spark application and source folder: its rows without duplicates
are written to the shared work folder, and every job that needs them fills their gaps while reading.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators.cleaning import clean_feature_table, finish_cleaning
from featurelab.schema import PREPROCESSING_LOG_SCHEMA
from featurelab.session import lasting_path, wide_rows
from featurelab.sources.runlog import append_log
from featurelab.sources.tables import read_table, table_path, table_stamp, write_snapshot

_LOCK = threading.Lock()
_CLEAN: dict[tuple, tuple[str, list[str], dict[str, float | None], list[dict]]] = {}


def urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "urls")


def _source_key(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """Application, table path and the table's content stamp: a changed table is rebuilt."""
    return (spark.sparkContext.applicationId, table_path(tables_dir, name), table_stamp(spark, tables_dir, name).content)


def _cleaned(spark: SparkSession, tables_dir: str) -> tuple[str, list[str], dict[str, float | None], list[dict]]:
    """Path of the stored rows without duplicates, kept features, medians that fill gaps, and the log."""
    key = _source_key(spark, tables_dir, "urls")
    with _LOCK:
        hit = _CLEAN.get(key)
        if hit is None:
            paths = []

            def store(rows: DataFrame) -> DataFrame:
                paths.append(write_snapshot(rows, "clean_urls"))
                return spark.read.parquet(paths[0])

            with wide_rows(spark):
                _, kept, medians, log = clean_feature_table(urls(spark, tables_dir), store)
            append_log(spark.createDataFrame(log, PREPROCESSING_LOG_SCHEMA),
                       lasting_path(spark, "preprocessing_log", table_stamp(spark, tables_dir, "urls").origin),
                       PREPROCESSING_LOG_SCHEMA)
            hit = (paths[0], kept, medians, log)
            _CLEAN[key] = hit
    return hit


def gap_medians(spark: SparkSession, tables_dir: str) -> dict[str, float | None]:
    """The medians that fill the cleaned table's missing values, by feature."""
    return dict(_cleaned(spark, tables_dir)[2])


def clean_urls_with_log(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[dict]]:
    """The cleaned feature table of ``urls`` and the log of its cleaning steps."""
    path, kept, medians, log = _cleaned(spark, tables_dir)
    return finish_cleaning(spark.read.parquet(path), kept, medians), [dict(x) for x in log]


def clean_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned feature table: one row per distinct (label, features) of ``urls``, first id kept,
    sparse features emptied, missing values filled with exact medians."""
    return clean_urls_with_log(spark, tables_dir)[0]
