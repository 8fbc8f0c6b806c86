"""Jobs whose results no SQL can state: classifiers beat the larger class, published copies hold every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from featurelab.operators.reduction import _hull, _outer
from featurelab.operators.stats import distribution_distance
from featurelab.plans import landing, modelling, publish
from featurelab.plans.shared import clean_urls
from featurelab.session import lasting_path
from featurelab.sources.csv import read_feature_csv
from featurelab.sources.tables import table_stamp


def _beats_majority(predictions):
    known = predictions.where("label IS NOT NULL")
    right, ones = known.agg(F.avg((F.col("label") == F.col("prediction")).cast("int")), F.avg("label")).first()
    assert right >= max(ones, 1 - ones) + 0.10


def test_screening_scores_every_landed_line(spark, sf001):
    scored = landing.score_landed_lines(spark, sf001).cache()
    raw = spark.read.parquet(f"{sf001}/url_raw.parquet")
    assert scored.count() == raw.select("source_file", "line_no").distinct().count()
    assert scored.where("score IS NULL OR score < 0 OR score > 1").isEmpty()
    _beats_majority(scored)


def test_forest_predicts_exactly_the_test_part(spark, sf001):
    predicted = modelling.train_random_forest(spark, sf001).cache()
    test = modelling.stratified_split(spark, sf001).where("part = 'test'")
    assert {r[0] for r in predicted.select("url_id").collect()} == {r[0] for r in test.select("url_id").collect()}
    _beats_majority(predicted)


def test_published_copies_hold_the_clean_rows(spark, sf001):
    raw, table, export = [r.asDict() for r in publish.publish_clean_table(spark, sf001).collect()]
    assert (raw.pop("dataset"), table.pop("dataset"), export.pop("dataset")) == ("raw", "table", "csv")
    assert table == export and table["row_count"] == clean_urls(spark, sf001).count()
    assert table["infinite_cells"] > 0


def test_publishing_again_replaces_the_copies(spark, sf001):
    first, second = (publish.publish_clean_table(spark, sf001).collect() for _ in range(2))
    assert first == second
    origin = table_stamp(spark, sf001, "urls").origin
    table = spark.read.parquet(lasting_path(spark, "clean_urls", origin))
    assert table.exceptAll(clean_urls(spark, sf001)).isEmpty() and table.count() == clean_urls(spark, sf001).count()
    assert read_feature_csv(spark, lasting_path(spark, "clean_urls_csv", origin)).count() == table.count()


def test_feature_tables_are_created_anew(spark, sf001):
    spark.sql("CREATE OR REPLACE TEMP VIEW clean_urls AS SELECT 1 AS other")
    first, second = (publish.rebuild_feature_tables(spark, sf001).collect() for _ in range(2))
    counts = {r["table_name"]: (r["column_count"], r["row_count"]) for r in first}
    raw = spark.read.parquet(f"{sf001}/urls.parquet")
    assert first == second and counts == {"urls": (82, raw.where("label IN (0, 1)").count()), "clean_urls": (82, clean_urls(spark, sf001).count())}
    stored = spark.table("default.clean_urls")
    assert stored.columns[:2] == ["url_id", "label"] and stored.columns[-1] == "inserted_at"
    assert stored.drop("inserted_at").exceptAll(clean_urls(spark, sf001)).isEmpty() and stored.where("inserted_at IS NULL").isEmpty()
    assert spark.table("default.urls").drop("source_file").exceptAll(raw.drop("source_file")).isEmpty()
    spark.catalog.dropTempView("clean_urls")


def test_rows_without_a_key_of_their_own_are_refused(spark):
    rows = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (None, 0), (3, None), (4, 2)], "url_id long, label int")
    assert sorted(r["url_id"] for r in publish._acceptable(rows).collect()) == [1, 2]


def test_distance_of_equal_and_empty_features(spark):
    left = spark.createDataFrame([(1.0, None, 1.0), (2.0, None, float("inf"))], "a double, b double, c double")
    right = spark.createDataFrame([(1.0, 1.0, 0.0), (2.0, 1.0, 0.0)] * 3, "a double, b double, c double")
    got = {r["column"]: (r["left_values"], r["right_values"], r["distance"]) for r in
           distribution_distance(left, right, ["a", "b", "c"]).collect()}
    assert got == {"a": (2, 6, 0.0), "b": (0, 6, None), "c": (2, 6, 1.0)}


def test_dropping_inner_points_keeps_the_hull():
    rng = np.random.default_rng(5)
    for points in (rng.normal(size=(5000, 2)), rng.integers(0, 9, (500, 2)).astype(float), np.ones((4, 2)), np.c_[np.arange(9.0), np.arange(9.0)]):
        assert np.array_equal(_hull(_outer(points)), _hull(points))
    assert len(_outer(rng.normal(size=(5000, 2)))) < 500
