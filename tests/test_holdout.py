"""Doubtful labels, monthly tests and saved models: each row is judged by what others teach."""

import numpy as np
import pytest
from featurelab.plans import modelling

FEATURES = ["a", "b"]


def samples(n, seed=0):
    """Made-up rows whose label says whether a + b is positive; some values are missing or infinite."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2))
    rows = [[i, int(a + b > 0), float(a), float(b)] for i, (a, b) in enumerate(x)]
    rows[5][2], rows[6][3] = None, float("inf")
    return rows


def test_deployed_model_classifies_every_row(spark, sf001):
    urls = spark.read.parquet(f"{sf001}/urls.parquet").select("url_id", "label")
    got = modelling.deploy_best_model(spark, sf001).join(urls, "url_id").toPandas()
    assert len(got) == urls.count() and got["model"].nunique() == 1
    known = got[got["label"].isin([0, 1])]
    assert (known["prediction"] == known["label"]).mean() > known["label"].value_counts(normalize=True).max() + 0.10
