"""Jobs over the classifier run log and the cleaning audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators import runs as ops
from featurelab.schema import MODEL_RUNS_SCHEMA
from featurelab.session import lasting_path
from featurelab.sources.merge import merge_into
from featurelab.sources.tables import read_table, table_stamp


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs")


def runs_by_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Python runs with an F1, best first."""
    return ops.runs_by_f1(_runs(spark, tables_dir), "python")


RUNS_BY_F1_SQL = """
SELECT model, split, accuracy, precision, recall, f1 FROM model_runs
WHERE language = 'python' AND f1 IS NOT NULL ORDER BY f1 DESC, seq
"""


def runs_for_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The random forest's runs by rising training share."""
    return ops.runs_for_model(_runs(spark, tables_dir), "RandomForest")


RUNS_FOR_MODEL_SQL = "SELECT * FROM model_runs WHERE model = 'RandomForest' ORDER BY train_size, seq"


def best_run_by_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most accurate run."""
    return ops.best_run_by(_runs(spark, tables_dir), "accuracy")


BEST_RUN_BY_ACCURACY_SQL = "SELECT * FROM model_runs WHERE accuracy IS NOT NULL ORDER BY accuracy DESC, seq LIMIT 1"


def best_run_by_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run with the highest F1, the earliest winning a tie."""
    return ops.best_run_by(_runs(spark, tables_dir), "f1")


BEST_RUN_BY_F1_SQL = "SELECT * FROM model_runs WHERE f1 IS NOT NULL ORDER BY f1 DESC, seq LIMIT 1"


def mean_f1_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean logged F1 per model, best first."""
    return ops.mean_f1_by_model(_runs(spark, tables_dir))


MEAN_F1_BY_MODEL_SQL = """
SELECT model, avg(f1) AS avg_f1, count(*) AS runs FROM model_runs WHERE f1 IS NOT NULL
GROUP BY model ORDER BY avg_f1 DESC, model
"""


def f1_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's F1 at the three splits side by side."""
    return ops.f1_by_split(_runs(spark, tables_dir))


F1_BY_SPLIT_SQL = """
SELECT model, arg_min(f1, seq) FILTER (WHERE split = '70/30') AS f1_70_30,
       arg_min(f1, seq) FILTER (WHERE split = '80/20') AS f1_80_20,
       arg_min(f1, seq) FILTER (WHERE split = '90/10') AS f1_90_10
FROM model_runs WHERE language = 'python' AND f1 IS NOT NULL GROUP BY model ORDER BY model
"""


def compare_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest and SVM results of both implementation presets at 80/20."""
    return ops.compare_variants(_runs(spark, tables_dir))


COMPARE_VARIANTS_SQL = """
SELECT model, language, accuracy, precision, recall, f1, run_id, seq FROM model_runs
WHERE split = '80/20' AND model IN ('RandomForest', 'SVM') ORDER BY model, language, seq
"""


def cleaning_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged cleaning steps in time order, without placeholder entries."""
    return ops.cleaning_history(read_table(spark, tables_dir, "preprocessing_log"))


CLEANING_HISTORY_SQL = """
SELECT seq, run_id, operation, rows_before, rows_after, rows_affected, detail, timestamp
FROM preprocessing_log WHERE operation IS DISTINCT FROM 'example_template' ORDER BY timestamp, seq
"""


def upsert_model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the run log into the lasting current-runs table, one row per run, model, language and split."""
    log = _runs(spark, tables_dir).select(*[f.name for f in MODEL_RUNS_SCHEMA.fields])
    stamp = table_stamp(spark, tables_dir, "model_runs")
    return merge_into(spark, lasting_path(spark, "current_runs", stamp.origin), log, ops.current_runs, stamp.content)


UPSERT_MODEL_RUNS_SQL = """
SELECT run_id, trim(model) AS model, language, split, seq, train_size, accuracy, precision, recall, f1,
       confusion_matrix, notes, timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, lower(trim(model)), language, split ORDER BY seq DESC) AS rn
      FROM model_runs) WHERE rn = 1
"""
