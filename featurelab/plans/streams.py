"""Streaming jobs over a table folder: running class balance and running model confusion.

Progress and counts stay in a lasting place for each source table, so the next run, in this or another
application, reads only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.session import lasting_path
from featurelab.sources.tables import table_stamp
from featurelab.streaming import monitors


def stream_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts and shares kept current while feature rows stream in."""
    base = lasting_path(spark, "stream_class_balance", table_stamp(spark, tables_dir, "urls").origin)
    counts = monitors.class_counts(monitors.table_stream(spark, tables_dir, "urls"))
    return monitors.class_balance_view(monitors.run_to_end(counts, f"{base}/checkpoint", f"{base}/counts"))


def stream_model_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's confusion counts kept current while predictions and labelled URLs stream in."""
    owner = "-".join(table_stamp(spark, tables_dir, t).origin for t in ("url_scores", "urls"))
    base = lasting_path(spark, "stream_model_confusion", owner)
    rows = monitors.labelled_predictions(monitors.table_stream(spark, tables_dir, "url_scores"),
                                         monitors.table_stream(spark, tables_dir, "urls"))
    counts = monitors.add_to_end(rows, ["model", "actual", "predicted"], f"{base}/checkpoint", f"{base}/counts")
    return monitors.full_confusion(counts)
