"""Constant columns whose value has no exact binary form, and exact ties between class quotas."""

import pytest
from pyspark.sql import functions as F

from featurelab.operators import reduction, stats


def test_constant_column_scales_to_zero(spark):
    rows = spark.range(0, 99_980, 1, 20).select(F.col("id").alias("url_id"), F.lit(1).alias("label"), F.lit(0.1).alias("c"))
    scaled = reduction.apply_scaling(rows, reduction.fit_scaling(rows, ["c"]))
    assert scaled.agg(F.min("c"), F.max("c")).first() == (0.0, 0.0)


def test_constant_column_has_no_correlation(spark):
    rows = spark.range(0, 100_003, 1, 13).select(F.lit(0.1).alias("c"), F.col("id").cast("double").alias("x"))
    got = {(r.a, r.b): r.r for r in stats.correlation_matrix(rows, ["c", "x"]).collect()}
    assert got == {("c", "c"): None, ("x", "c"): None, ("x", "x"): 1.0}


def test_correlation_of_rows_far_from_the_column_mean(spark):
    rows = [(1e7 + i % 2, float(i % 2), 0.1) for i in range(400)] + [(-1e7, None, 0.1)] * 400 + [(float("inf"), 3.0, None)]
    frame = spark.createDataFrame(rows, "x double, y double, z double").repartition(5)
    got = {(r["a"], r["b"]): r["r"] for r in stats.correlation_matrix(frame, ["x", "y", "z"]).collect()}
    assert got["y", "x"] == pytest.approx(1.0, abs=1e-12)
    assert got["x", "x"] == 1.0 and got["z", "z"] is None and got["z", "x"] is None
