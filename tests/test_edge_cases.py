"""Hand-computed cases for the semantic decisions of the operators, on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from featurelab.functions.numeric import round_half_away
from featurelab.operators import audit, cleaning, ingest, reduction, stats
from featurelab.sources.csv import parse_number

INF = float("inf")


def test_lenient_number_parsing(spark):
    texts = ["inf", "-Infinity", "NaN", "NA", "", "1.5", " 12 ", "1,5", "?", None, "INF", "nan", "12.0"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_number("x")).collect()]
    assert got == [INF, -INF, None, None, None, 1.5, 12.0, None, None, None, INF, None, 12.0]


def test_column_name_rules():
    assert ingest.sanitize_name("this.fileExtLen") == "fileextlen"
    assert ingest.sanitize_name("sub-Directory_LongestWordLength") == "subdirectory_longestwordlength"
    assert ingest.sanitize_name("URL_Type_obf_Type") == "url_type_obf_type"
    assert ingest.sanitize_name("__a--b__") == "a_b"
    with pytest.raises(ValueError):
        ingest.sanitize_columns(["Domain Length", "domain_length"])


def test_label_encoding_is_exact(spark):
    # Made-up class texts, including off-case and padded spellings.
    df = spark.createDataFrame([("phishing",), ("benign",), ("Phishing",), (None,), (" benign",), ("malicious",)],
                               "url_type_obf_type string")
    got = [r["label"] for r in ingest.encode_label(df).collect()]
    assert got == [1, 0, None, None, None, None]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(x,) for x in [1.25, -1.25, 2.675, -0.004, INF, None, 0.5, 1e20]], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 1)).collect()]
    assert got[:2] == [1.3, -1.3]
    assert got[2] == 2.7
    assert got[3] == 0.0 and math.copysign(1, got[3]) == 1.0
    assert got[4] == INF and got[5] is None and got[6] == 0.5 and got[7] == 1e20


def test_sparse_column_threshold(spark):
    rows = [(None if i < 4 else 1.0, None if i < 5 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r["column"]: (r["null_pct"], r["dropped"]) for r in cleaning.sparse_column_report(df, ["a", "b"]).collect()}
    assert got == {"a": (40.0, False), "b": (50.0, True)}
    big = spark.range(100000).select(F.when(F.col("id") < 40004, F.lit(None)).otherwise(F.lit(1.0)).alias("c"))
    row = cleaning.sparse_column_report(big, ["c"]).first()
    assert row["null_pct"] == 40.0 and row["dropped"] is False


def _copies(spark):
    rows = [(1, 0, 1.0, None), (2, 0, 1.0, None), (3, 0, 1.0, None), (4, 1, 2.0, INF), (5, 1, 2.0, INF), (6, 0, 3.0, 0.0)]
    return spark.createDataFrame(rows, "url_id long, label smallint, a double, b double")


def test_dedup_keeps_first_id_and_nulls_match(spark):
    df = _copies(spark)
    kept = {r["url_id"]: r["copies"] for r in cleaning.dedup_keep_first(df, ["label", "a", "b"]).collect()}
    assert kept == {1: 3, 4: 2, 6: 1}
    assert audit.duplicate_row_count(df, ["label", "a", "b"]).first()["duplicate_rows"] == 3
    assert audit.duplicate_group_count(df, ["label", "a", "b"]).first()["duplicate_rows"] == 2


def test_cleaning_reads_only_features_with_gaps_again(spark):
    rows = [(1, 0, None, 5.0), (2, 0, None, 5.0), (3, 1, 1.0, 6.0), (4, 1, 3.0, 7.0), (5, None, 3.0, 7.0)]
    raw = spark.createDataFrame(rows, "url_id long, label smallint, a double, b double")
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        read.add(1)
        return x

    deduped, kept, medians, log = cleaning.clean_feature_table(raw, lambda df: df.withColumn("b", counted("b")), ["a", "b"])
    assert read.value == 0 and kept == ["a", "b"] and medians == {"a": 3.0}
    assert [(x["rows_before"], x["rows_after"]) for x in log] == [(5, 5), (5, 4), (4, 4), (4, 4), (4, 3)]
    assert {r["url_id"]: r["a"] for r in cleaning.finish_cleaning(deduped, kept, medians).collect()} == {1: 3.0, 3: 1.0, 4: 3.0}


def test_median_then_infinity_repair(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (INF,), (None,)], "x double")
    medians = cleaning.collect_medians(df, ["x"])
    assert medians == {"x": 2.5}
    filled = cleaning.fill_with(df, medians)
    repaired = cleaning.repair_infinite(filled, ["x"])
    assert sorted(r[0] for r in repaired.collect()) == [1.0, 2.0, 2.25, 2.5, 3.0]
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert cleaning.collect_medians(even, ["x"]) == {"x": 2.5}
    split = spark.createDataFrame([(-INF,), (INF,)], "x double")
    assert cleaning.collect_medians(split, ["x"]) == {"x": None}


def test_zero_variance_columns(spark):
    df = spark.createDataFrame([(1.0, INF, None, 1.0), (1.0, INF, None, 2.0), (None, INF, None, 3.0)],
                               "a double, b double, c double, d double")
    got = {r["column"]: r["value"] for r in cleaning.zero_variance_columns(df, ["a", "b", "c", "d"]).collect()}
    assert got == {"a": 1.0, "b": INF, "c": None}


def test_histogram_bins_and_constant_class(spark):
    rows = [(0, float(x)) for x in range(5)] + [(1, 7.0), (1, 7.0)]
    df = spark.createDataFrame(rows, "label smallint, urllen double")
    got = {(r["label_name"], r["bin"]): r["count"] for r in stats.class_histogram(df, "urllen", 2).collect()}
    assert got[("Benign", 1)] == 2 and got[("Benign", 2)] == 3
    constant = [r for r in stats.class_histogram(df, "urllen", 2).collect() if r["label_name"] == "Phishing"]
    assert constant[0]["lower"] == 6.5 and constant[-1]["upper"] == 7.5
    assert sum(r["count"] for r in constant) == 2


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 2.0), (3.0, 5.0, None), (INF, 5.0, 4.0)],
                               "a double, b double, c double")
    got = {(r["a"], r["b"]): r["r"] for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("b", "a")] is None and got[("b", "b")] is None
    assert got[("a", "a")] == 1.0
    assert got[("c", "a")] == pytest.approx(1.0)


def test_boxplot_quartiles_whiskers_and_outlier(spark):
    rows = [(i, 0, float(v), 0.0, 0.0) for i, v in enumerate(list(range(1, 10)) + [100])]
    df = spark.createDataFrame(rows, "url_id long, label smallint, entropy_url double, e2 double, e3 double")
    box = stats.boxplot_stats(df, ["entropy_url"]).first()
    assert (box["q1"], box["median"], box["q3"]) == (3.25, 5.5, 7.75)
    assert (box["whisker_low"], box["whisker_high"]) == (1.0, 9.0)
    out = stats.boxplot_outliers(df, ["entropy_url"]).collect()
    assert [r["value"] for r in out] == [100.0]


def test_population_and_sample_scaling(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (2, 0, 2.0), (3, 1, 3.0)], "url_id long, label smallint, x double")
    pop = reduction.apply_scaling(df, reduction.fit_scaling(df, ["x"], ddof=0))
    assert [round(r["x"], 4) for r in pop.orderBy("url_id").collect()] == [-1.2247, 0.0, 1.2247]
    samp = reduction.apply_scaling(df, reduction.fit_scaling(df, ["x"], ddof=1))
    assert [round(r["x"], 4) for r in samp.orderBy("url_id").collect()] == [-1.0, 0.0, 1.0]


def test_components_for_variance(spark):
    spec = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 0.1875), (4, 0.0625)], "pc int, ratio double")
    got = {r["level"]: r["components"] for r in reduction.components_for_variance(spec).collect()}
    assert got == {0.9: 3, 0.95: 4}
