"""Model preparation in few passes gives what the plain steps give, one after the other."""

import numpy as np
import pytest

from featurelab.operators import reduction


def _rows(spark, x, names):
    cells = [(i, i % 2, *[None if np.isnan(v) else float(v) for v in row]) for i, row in enumerate(x)]
    return spark.createDataFrame(cells, "url_id long, label smallint, " + ", ".join(f"{n} double" for n in names)).repartition(7)


@pytest.mark.parametrize("gaps", [False, True])
@pytest.mark.parametrize("ddof, keep_constant", [(0, True), (1, False)])
def test_one_pass_scales_and_finds_the_components(spark, monkeypatch, gaps, ddof, keep_constant):
    rng = np.random.default_rng(5)
    x = np.column_stack([1e6 + rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)), np.full(500, 0.1), np.full(500, np.nan)])
    if gaps:
        x[::9, 1] = np.nan
    names = [f"f{i}" for i in range(5)]
    rows = _rows(spark, x, names)
    kept = names[:4] if keep_constant else names[:3]
    plain = reduction.fit_scaling(rows, kept, ddof)
    want = reduction.fit_components(reduction.apply_scaling(rows, plain), kept)
    passes, run = [], reduction.merged
    monkeypatch.setattr(reduction, "merged", lambda *a: passes.append(1) or run(*a))
    scaling, got = reduction.fit_scaling_and_components(rows, names, ddof, keep_constant)
    assert len(passes) == 1 + gaps and scaling.features == got.features == kept
    assert np.allclose(scaling.means, plain.means, rtol=1e-13) and np.allclose(scaling.scales, plain.scales, rtol=1e-9)
    assert np.allclose(got.variances, want.variances, atol=1e-8) and np.allclose(got.vectors[:, :3], want.vectors[:, :3], atol=1e-6)
