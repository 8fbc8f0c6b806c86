"""Reports on cleaning and on fitted models against the same figures worked out in numpy and pandas."""

import numpy as np
import pandas as pd
import pytest

from featurelab.plans import audit, comparison, ingest, modelling
from featurelab.plans.shared import clean_urls
from featurelab.schema import FEATURES


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return clean_urls(spark, sf001).toPandas().set_index("url_id").sort_index()


@pytest.fixture(scope="module")
def scaled(clean):
    values = clean[FEATURES].dropna(axis=1, how="all").astype(float)
    values = values.where(np.isfinite(values), values.where(np.isfinite(values)).median(), axis=1)
    spread = values.std(ddof=0).where(values.min() < values.max(), 0.0)
    return ((values - values.mean()) / spread.replace(0.0, np.inf)).fillna(0.0)


@pytest.fixture(scope="module")
def components(scaled):
    variance, vectors = np.linalg.eigh(np.cov(scaled.T, ddof=0))
    return variance[::-1] / variance.sum(), vectors[:, ::-1]


def test_scaled_features_have_unit_deviation(spark, sf001, scaled):
    got = {r["feature"]: (r["mean"], r["std"]) for r in modelling.scaling_check(spark, sf001).collect()}
    assert set(got) == set(scaled.columns)
    for name, column in scaled.items():
        assert got[name] == pytest.approx((0.0, column.std(ddof=0)), abs=1e-6)


def test_scatter_and_loadings_follow_the_components(spark, sf001, scaled, components):
    shares, vectors = components
    got = modelling.pca_scatter(spark, sf001).toPandas().set_index("url_id").sort_index()
    assert got[["pc1_share", "pc2_share"]].iloc[0].tolist() == pytest.approx(shares[:2].tolist())
    for k, name in enumerate(("pc1", "pc2")):
        assert np.abs(got[name]).to_numpy() == pytest.approx(np.abs(scaled.to_numpy() @ vectors[:, k]), abs=1e-6)
    top = [r["feature"] for r in modelling.pca_top_loadings(spark, sf001).collect()]
    assert set(top) == set(scaled.columns[np.argsort(-np.abs(vectors[:, 0]))[:5]])


def test_scatter_reads_the_stored_scores(spark, sf001):
    files = modelling.pca_scatter(spark, sf001).inputFiles()
    assert files and all("/pca_scores_python-" in f for f in files)


def test_feature_importance_writes_no_component_scores(spark, sf001, monkeypatch):
    written, write = [], modelling.write_snapshot
    monkeypatch.setattr(modelling, "_INPUTS", {})
    monkeypatch.setattr(modelling, "write_snapshot", lambda df, name: written.append(name) or write(df, name))
    assert modelling.feature_importance(spark, sf001).count() == 15 and not written
    for _ in range(2):
        modelling.pca_project(spark, sf001)
    assert written == ["pca_scores_python"]


def test_column_profile_counts_present_values(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/urls.parquet")
    got = {r[1]: r[-1] for r in audit.column_profile(spark, sf001).collect()}
    assert got == raw.notna().sum().to_dict()


def test_cleaning_comparison_and_log(spark, sf001, clean):
    raw = pd.read_parquet(f"{sf001}/urls.parquet")
    sides = {r["metric"]: (r["raw"], r["clean"]) for r in comparison.cleaning_comparison(spark, sf001).collect()}
    data = raw[["label", *FEATURES]]
    assert sides["rows"] == (len(raw), len(clean))
    assert sides["duplicate_rows"][0] == data.duplicated().sum()
    assert sides["phishing"] == (raw["label"].sum(), clean["label"].sum())
    assert sides["null_cells"][1] == clean[FEATURES].dropna(axis=1, how="all").isna().sum().sum() == 0
    steps = [(r["operation"], r["rows_before"], r["rows_after"], r["rows_affected"]) for r in comparison.cleaning_log(spark, sf001).collect()]
    assert ("remove_duplicates", len(raw), len(clean), len(raw) - len(clean)) in steps and len(steps) == 5


def test_landed_columns_line_up(spark, sf001):
    got = {r["column"]: (r["in_source"], r["in_schema"]) for r in ingest.align_to_feature_schema(spark, sf001).collect()}
    assert got["dld_getarg"] == (False, True) and got["notes"] == (True, False)
    assert {got[f] for f in FEATURES if f != "dld_getarg"} == {(True, True)}


def test_importances_are_ranked_shares(spark, sf001):
    for report, rows in ((modelling.feature_importance, 15), (modelling.component_importance, 5)):
        got = report(spark, sf001).collect()
        values = [r["importance"] for r in got]
        assert [r["rank"] for r in got] == list(range(1, rows + 1))
        assert values == sorted(values, reverse=True) and 0 < sum(values) <= 1


def test_grid_logs_nine_runs_that_beat_the_larger_class(spark, sf001, clean):
    got = modelling.model_experiment_grid(spark, sf001).collect()
    assert len({(r["model"], r["split"]) for r in got}) == 9
    for r in got:
        assert r["test_rows"] == len(clean) - int(np.floor(r["train_size"] * len(clean) + 1e-9)) == r["tn"] + r["fp"] + r["fn"] + r["tp"]
        assert r["accuracy"] >= max(r["tn"] + r["fp"], r["fn"] + r["tp"]) / r["test_rows"] + 0.10
