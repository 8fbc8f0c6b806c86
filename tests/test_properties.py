"""Properties of the operators that have no SQL statement: checked against brute force or exact
round trips on rows built here."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.functions.quantiles import exact_quantiles
from featurelab.operators import  reduction
from featurelab.session import wide_rows
from featurelab.streaming import monitors

INF = float("inf")


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        vals = rng.normal(size=3000).round(3 if g else 8)
        if g == 1:
            vals[:1200] = -1.0  # a hot value
        if g == 2:
            vals[:30] = INF
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()}
    for g in range(3):
        vals = np.array([v for gg, v in rows if gg == g])
        for name, p in zip("abc", (0.25, 0.5, 0.75)):
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12)


def test_column_quantiles_match_numpy(spark):
    from featurelab.functions.quantiles import column_quantiles

    rng = np.random.default_rng(9)
    n = 3001
    columns = {"a": rng.normal(size=n), "b": rng.integers(0, 4, n).astype(float), "c": np.where(rng.random(n) < 0.4, 7.0, rng.random(n) * 20),
               "d": np.where(np.arange(n) < n // 2, -np.inf, np.inf), "e": np.full(n, np.nan)}
    rows = [tuple(None if i % 7 == 3 and name == "a" else float(v[i]) for name, v in columns.items()) for i in range(n)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(5)
    columns["a"] = np.delete(columns["a"], np.arange(3, n, 7))
    for accuracy in (10000, 20):
        got = {r["column"]: r for r in column_quantiles(frame, list(columns), [0.25, 0.5, 0.75], ["x", "y", "z"], accuracy=accuracy).collect()}
        assert set(got) == set("abcd") and got["a"]["n"] == len(columns["a"])
        for name in "abc":
            assert [got[name][q] for q in "xyz"] == pytest.approx(np.quantile(columns[name], [0.25, 0.5, 0.75]).tolist())
        assert (got["d"]["x"], got["d"]["z"]) == (-np.inf, np.inf)
    assert column_quantiles(frame, ["d", "e"], [0.5], ["m"], finite_only=True).isEmpty()
    even = spark.createDataFrame([(float("-inf"),), (float("inf"),)], "v double")
    assert column_quantiles(even, ["v"], [0.5], ["m"]).first()["m"] is None


def test_components_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5))
    x[:, 4] = 2.0  # a constant column
    cols = [f"f{i}" for i in range(5)]
    df = spark.createDataFrame([(i, 0, *map(float, row)) for i, row in enumerate(x)],
                               "url_id long, label smallint, " + ", ".join(f"{c} double" for c in cols))
    scaled = reduction.apply_scaling(df, reduction.fit_scaling(df, cols))
    comps = reduction.fit_components(scaled, cols)
    z = np.array([[r[c] for c in cols] for r in scaled.orderBy("url_id").collect()])
    want = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    assert np.allclose(comps.variances, np.clip(want, 0, None), atol=1e-10)
    assert comps.variances[-1] == 0.0
    for k in range(4):
        v = comps.vectors[:, k]
        assert v[np.argmax(np.abs(v))] > 0 and abs(np.linalg.norm(v) - 1) < 1e-12
    scores = np.array([r["scores"] for r in reduction.project(scaled, comps, 2).orderBy("url_id").collect()])
    assert np.allclose(scores, z @ comps.vectors[:, :2])


def _brute_hull(pts):
    """Vertices by brute force: a point is a vertex when some line through it keeps all others on one side."""
    uniq = np.unique(pts, axis=0)
    verts = []
    for p in uniq:
        others = uniq[(uniq != p).any(axis=1)]
        angles = np.linspace(0, 2 * np.pi, 3600, endpoint=False)
        d = np.stack([np.cos(angles), np.sin(angles)], axis=1)
        proj = (others - p) @ d.T
        if (proj < -1e-12).all(axis=0).any():
            verts.append(tuple(p))
    return set(verts)


def test_class_hulls_against_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = np.round(rng.normal(size=(300, 2)), 2)
    square = np.array([[0, 0], [2, 0], [2, 2], [0, 2], [1, 0], [1, 1], [0, 0]], dtype=float)
    rows = [(0, float(a), float(b)) for a, b in pts] + [(1, float(a), float(b)) for a, b in square] + [(2, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "label smallint, pc1 double, pc2 double").repartition(5)
    hulls = reduction.class_hulls(df).orderBy("label", "vertex").collect()
    got0 = [(r["pc1"], r["pc2"]) for r in hulls if r["label"] == 0]
    assert set(got0) == _brute_hull(pts)
    assert got0[0] == min(got0)
    area = sum(got0[i][0] * got0[(i + 1) % len(got0)][1] - got0[(i + 1) % len(got0)][0] * got0[i][1] for i in range(len(got0)))
    assert area > 0  # counter-clockwise
    assert [(r["pc1"], r["pc2"]) for r in hulls if r["label"] == 1] == [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    assert [(r["pc1"], r["pc2"]) for r in hulls if r["label"] == 2] == [(5.0, 5.0)]


def test_stream_restart_counts_each_row_once(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(base, "tables")
    first = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "url_id long, label smallint")
    second = spark.createDataFrame([(4, 0), (5, 1)], "url_id long, label smallint")
    first.coalesce(1).write.parquet(os.path.join(src, "urls.parquet"))
    check, sink = os.path.join(base, "checkpoint"), os.path.join(base, "sink")
    rows = monitors.table_stream(spark, src, "urls", files_per_batch=1)
    monitors.run_to_end(monitors.class_counts(rows), check, sink)
    second.coalesce(1).write.mode("append").parquet(os.path.join(src, "urls.parquet"))
    rows = monitors.table_stream(spark, src, "urls", files_per_batch=1)
    counts = monitors.run_to_end(monitors.class_counts(rows), check, sink)
    rows = monitors.table_stream(spark, src, "urls", files_per_batch=1)
    counts = monitors.run_to_end(monitors.class_counts(rows), check, sink)
    got = {r["label"]: (r["count"], r["pct"]) for r in monitors.class_balance_view(counts).collect()}
    assert got == {0: (2, 40.0), 1: (3, 60.0)}


def test_row_ids_are_dense_in_order(spark):
    rng = np.random.default_rng(9)
    keys = [(f"f{int(a)}", int(b)) for a, b in zip(rng.integers(0, 5, 3000), rng.permutation(3000))]
    df = spark.createDataFrame(keys, "source_file string, line_no long").repartition(6)
    from featurelab.operators.ingest import assign_row_ids
    got = {(r["source_file"], r["line_no"]): r["url_id"] for r in assign_row_ids(df, ["source_file", "line_no"]).collect()}
    assert [got[k] for k in sorted(keys)] == list(range(1, 3001))


def test_landed_lines_load_typed_rows(spark):
    from featurelab.operators.ingest import settle_lines, typed_lines
    # Made-up landed lines: a copy, a later re-landing, an off-case class and messy numbers.
    rows = [("a.csv", 1, "2026-03-01 00:00:00", " 12 ", "inf", "phishing"),
            ("a.csv", 1, "2026-03-01 00:00:00", " 12 ", "inf", "phishing"),
            ("a.csv", 2, "2026-03-01 00:00:00", "NA", "0.5", "benign"),
            ("a.csv", 2, "2026-03-09 00:00:00", "7", "0.5", "benign"),
            ("b.csv", 1, "2026-03-02 00:00:00", "1,5", "-Infinity", "Phishing")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, landed_at string, QueryLength string, "
                                     "argPathRatio string, URL_Type_obf_Type string") \
        .withColumn("landed_at", F.to_timestamp("landed_at"))
    got = [(r["url_id"], r["label"], r["querylength"], r["argpathratio"], r["source_file"]) for r in
           settle_lines(typed_lines(df)).where("reject_reason IS NULL").orderBy("url_id").collect()]
    assert got == [(1, 1, 12.0, INF, "a.csv"), (2, 0, 7.0, 0.5, "a.csv")]


def test_exact_quantiles_narrow_crowded_brackets(spark):
    rng = np.random.default_rng(13)
    vals = rng.normal(size=20000)
    vals[:5000] = 0.25  # a hot value
    df = spark.createDataFrame([(0, float(x)) for x in vals], "g int, v double").repartition(5)
    got = exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], ["a", "b", "c"], accuracy=100, max_candidates=50).first()
    for name, p in zip("abc", (0.1, 0.5, 0.9)):
        assert got[name] == pytest.approx(np.quantile(vals, p), rel=1e-12)


def test_created_table_round_trips_appends(spark):
    from featurelab.schema import urls_schema
    from featurelab.sources.tables import append_table, create_feature_table
    path = os.path.join(tempfile.mkdtemp(prefix="table-test-"), "urls")
    empty = create_feature_table(spark, path, urls_schema())
    assert empty.count() == 0 and empty.dtypes == [(f.name, f.dataType.simpleString()) for f in urls_schema().fields]
    # Made-up rows with one extra column and most features absent.
    rows = spark.createDataFrame([(1, 1, 12.0, INF, "x"), (2, 0, None, 0.5, "y")],
                                 "url_id long, label smallint, urllen double, argpathratio double, extra string")
    append_table(rows, path, urls_schema())
    back = spark.read.schema(urls_schema()).parquet(path).orderBy("url_id").collect()
    assert [(r["url_id"], r["label"], r["urllen"], r["argpathratio"], r["querylength"]) for r in back] == \
        [(1, 1, 12.0, INF, None), (2, 0, None, 0.5, None)]


def test_scaling_of_many_partitions_equals_one_over_all_values(spark):
    """Moments merge exactly across partitions, far from zero and with gaps, and leave the setting for other plans alone."""
    rng = np.random.default_rng(3)
    x = 1e6 + rng.normal(size=900)
    rows = spark.createDataFrame([(float(v) if i % 7 else None, 2.5) for i, v in enumerate(x)], "a double, b double").repartition(9)
    before = spark.conf.get("spark.sql.codegen.wholeStage")
    with wide_rows(spark):
        assert spark.conf.get("spark.sql.codegen.wholeStage") == "false"
        scaling = reduction.fit_scaling(rows, ["a", "b"], ddof=1)
    assert spark.conf.get("spark.sql.codegen.wholeStage") == before
    there = x[np.arange(900) % 7 > 0]
    assert np.allclose(scaling.means, [there.mean(), 2.5], rtol=1e-13) and np.allclose(scaling.scales, [there.std(ddof=1), 0.0], rtol=1e-9)


def test_repeated_ids_are_known_before_whole_rows_meet_them(spark):
    """One row is taken per id, and the plan for whole rows no longer counts ids itself."""
    from featurelab.plans.publish import _acceptable

    rows = spark.createDataFrame([(1, 0, 0.5), (2, 1, 0.5), (2, 0, 0.7), (3, 5, 0.1), (None, 1, 0.2)], "url_id long, label short, a double")
    taken = _acceptable(rows)
    assert sorted(r["url_id"] for r in taken.collect()) == [1, 2]
    assert "count(1)" not in taken._jdf.queryExecution().optimizedPlan().toString()
