"""Tables, logs and streams that go on where an earlier application stopped."""

import json
import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from featurelab.schema import PREPROCESSING_LOG_SCHEMA
from featurelab.sources.runlog import append_log
from featurelab.sources.tables import table_stamp

# Runs the jobs in an application of its own and prints their results.
RUN = """
import json, sys
from pyspark.sql import SparkSession
from featurelab.plans import landing, logs, scores, streams
spark = SparkSession.builder.master("local[2]").config("spark.checkpoint.dir", sys.argv[1]).config(
    "spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
jobs = [streams.stream_class_balance, streams.stream_model_confusion, scores.latest_scores_upsert, landing.ingest_landed_files]
print("RESULT" + json.dumps([sorted(map(str, job(spark, sys.argv[2]).collect())) for job in jobs]))
"""


def _run(state, tables):
    env = {**os.environ, "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    out = subprocess.run([sys.executable, "-c", RUN, str(state), str(tables)], env=env, capture_output=True, text=True, check=True)
    return json.loads(out.stdout.split("RESULT")[1])


def test_second_application_reads_only_what_is_new(spark, tmp_path):
    tables, state = str(tmp_path / "tables"), tmp_path / "state"
    # Made-up rows: URL 3 is scored before its own row arrives, and a prediction arrives twice.
    urls = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "url_id long, label smallint")
    scores = spark.createDataFrame([(1, "m", "r1", 0, 0.1), (2, "m", "r1", 1, 0.9), (3, "m", "r1", 1, 0.8), (3, "m", "r1", 1, 0.8)],
                                   "url_id long, model string, run_id string, prediction smallint, score double") \
        .withColumn("scored_at", F.lit("2026-03-01").cast("timestamp"))
    lines = spark.createDataFrame([("a.csv", 1, "1.5", "benign"), ("a.csv", 2, "x", "spam"), ("a.csv", 2, "x", "spam")],
                                  "source_file string, line_no long, urllen string, url_type_obf_type string") \
        .withColumn("landed_at", F.lit("2026-03-01").cast("timestamp"))
    urls.where("url_id < 3").write.parquet(f"{tables}/urls.parquet")
    scores.write.parquet(f"{tables}/url_scores.parquet")
    lines.write.parquet(f"{tables}/url_raw.parquet")
    balance, confusion, latest, files = _run(state, tables)
    assert [r for r in confusion if "count=0" not in r] == ["Row(model='m', actual=0, predicted=0, count=1)",
                                                            "Row(model='m', actual=1, predicted=1, count=1)"]
    assert files == ["Row(source_file='a.csv', landed=3, copies=1, superseded=0, rejected=1, loaded=1, missing_cells=0, infinite_cells=0)"]
    kept = sorted(str(p) for p in state.glob("featurelab/*/*/version=*"))
    assert _run(state, tables) == [balance, confusion, latest, files]
    assert sorted(str(p) for p in state.glob("featurelab/*/*/version=*")) == kept

    urls.where("url_id = 3").write.mode("append").parquet(f"{tables}/urls.parquet")
    lines.limit(1).withColumn("line_no", F.lit(2).cast("long")).withColumn("landed_at", F.lit("2026-03-02").cast("timestamp")) \
        .write.mode("append").parquet(f"{tables}/url_raw.parquet")
    balance, confusion, _, files = _run(state, tables)
    assert any("label=1" in r and "count=2" in r for r in balance)
    assert "Row(model='m', actual=1, predicted=1, count=2)" in confusion
    assert files == ["Row(source_file='a.csv', landed=4, copies=1, superseded=1, rejected=0, loaded=2, missing_cells=0, infinite_cells=0)"]


def test_log_goes_on_from_the_greatest_number(spark, tmp_path):
    steps = spark.createDataFrame([("a", 5), ("b", 4)], "operation string, rows_before long")
    append_log(steps, str(tmp_path / "log"), PREPROCESSING_LOG_SCHEMA)
    append_log(steps, str(tmp_path / "log"), PREPROCESSING_LOG_SCHEMA)
    rows = spark.read.parquet(str(tmp_path / "log")).orderBy("seq").collect()
    assert [(r["seq"], r["operation"]) for r in rows] == [(1, "a"), (2, "b"), (3, "a"), (4, "b")]
    assert len({r["run_id"] for r in rows}) == 2 and all(r["timestamp"] for r in rows)


def test_stamp_keeps_its_origin_while_files_are_added(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).coalesce(1).write.parquet(path)
    first = table_stamp(spark, str(tmp_path), "t")
    spark.range(5).coalesce(1).write.mode("append").parquet(path)
    second = table_stamp(spark, str(tmp_path), "t")
    assert first.origin == second.origin and first.content != second.content
