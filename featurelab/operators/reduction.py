"""Standardization and principal components of the clean feature matrix.

Every pass over rows runs on Spark: moments merged from every partition, the covariance as one Gram matrix
per partition, projections as column expressions. Only objects
sized by the feature count (means, the d x d covariance, its eigenvectors) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions.merged import merged
from featurelab.schema import ID, LABEL


@dataclass(frozen=True)
class Scaling:
    """Per-feature centre and scale; a zero scale maps the feature to 0."""
    features: list[str]
    means: list[float]
    scales: list[float]


def fit_scaling(df: DataFrame, features: list[str], ddof: int = 0) -> Scaling:
    """Means and population (``ddof=0``) or sample (``ddof=1``) deviations of the values present, in one pass.

    A feature is constant if its least and greatest values are equal; rounding alone can give it a
    tiny deviation. Its scale is 0.
    """
    d = len(features)

    def partial(batches) -> np.ndarray:
        return reduce(_joint_moments, (_moments(array_rows(b, d)) for b in batches if b.num_rows), _moments(np.empty((0, d)))).ravel()

    def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _joint_moments(a.reshape(5, d), b.reshape(5, d)).ravel()

    return _scaling(merged(as_arrays(df, features), partial, combine).reshape(5, d), features, ddof)


def _scaling(moments: np.ndarray, features: list[str], ddof: int) -> Scaling:
    n, means, squares, least, greatest = moments
    scales = np.where(least < greatest, np.sqrt(squares / np.maximum(n - ddof, 1)), 0.0)
    return Scaling(list(features), means.tolist(), scales.tolist())


def fit_scaling_and_components(df: DataFrame, features: list[str], ddof: int = 0, keep_constant: bool = True) -> tuple[Scaling, Components]:
    """``fit_scaling`` and the ``fit_components`` of the scaled rows, in one pass over ``df``.

    Features without values are left out, constant ones too unless ``keep_constant``. Products of deviations
    merge around the means of each part, so columns far from zero lose no digits. Only if cells are still
    missing does a second pass scale the rows, since a missing cell then counts as its feature's mean.
    """
    d = len(features)

    def joint(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        (rows_a, a, products_a), (rows_b, b, products_b) = [(x[0], x[1:5 * d + 1].reshape(5, d), x[5 * d + 1:]) for x in (a, b)]
        rows = rows_a + rows_b
        apart = b[1] - a[1]
        products = products_a + products_b + np.outer(apart, apart).ravel() * (rows_a * rows_b / max(rows, 1))
        return np.concatenate([[rows], _joint_moments(a, b).ravel(), products])

    def of_batch(x: np.ndarray) -> np.ndarray:
        moments = _moments(x)
        apart = np.where(np.isnan(x), 0.0, x - moments[1])
        return np.concatenate([[len(x)], moments.ravel(), (apart.T @ apart).ravel()])

    def partial(batches) -> np.ndarray:
        return reduce(joint, (of_batch(array_rows(b, d)) for b in batches if b.num_rows), of_batch(np.empty((0, d))))

    sums = merged(as_arrays(df, features), partial, joint)
    rows, moments, products = sums[0], sums[1:5 * d + 1].reshape(5, d), sums[5 * d + 1:].reshape(d, d)
    scaling = _scaling(moments, features, ddof)
    kept = [i for i in range(d) if moments[0, i] and (keep_constant or scaling.scales[i] > 0)]
    scaling = Scaling([features[i] for i in kept], [scaling.means[i] for i in kept], [scaling.scales[i] for i in kept])
    if (moments[0, kept] < rows).any():
        return scaling, fit_components(apply_scaling(df, scaling), scaling.features)
    scales = np.array(scaling.scales)
    inverse = np.where(scales > 0, 1.0 / np.where(scales > 0, scales, 1.0), 0.0)
    return scaling, _components(products[np.ix_(kept, kept)] * np.outer(inverse, inverse) / max(rows, 1), scaling.features)


def as_arrays(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """``keep`` and the features as one array column, which reaches Python in a third of the time that single columns take."""
    return df.select(*(keep or []), F.array(*[F.col(f).cast("double") for f in features]).alias("cells"))


def array_rows(batch: pa.RecordBatch, d: int) -> np.ndarray:
    """The arrays in the last column of ``batch``, of ``d`` doubles each, as rows x d; missing cells are NaN."""
    return batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).astype("float64", copy=False).reshape(batch.num_rows, d)


def cell_variance(df: DataFrame, array_col: str) -> float:
    """Population variance of all cells of an array column (every row, every position)."""
    def partial(batches) -> np.ndarray:
        cells = (b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, 1) for b in batches if b.num_rows)
        return reduce(_joint_moments, map(_moments, cells), _moments(np.empty((0, 1)))).ravel()

    n, _, squares, _, _ = merged(df.select(array_col), partial, lambda a, b: _joint_moments(a.reshape(5, 1), b.reshape(5, 1)).ravel())
    return float(squares / n) if n else 0.0


def _moments(x: np.ndarray) -> np.ndarray:
    """Per column of ``x``: values present, their mean, squared deviations from it, least and greatest value."""
    there = ~np.isnan(x)
    n = there.sum(axis=0)
    mean = np.where(there, x, 0.0).sum(axis=0) / np.maximum(n, 1)
    return np.stack([n, mean, (np.where(there, x - mean, 0.0) ** 2).sum(axis=0),
                     np.where(there, x, np.inf).min(axis=0, initial=np.inf), np.where(there, x, -np.inf).max(axis=0, initial=-np.inf)])


def _joint_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows taken together."""
    n, apart = a[0] + b[0], b[1] - a[1]
    share = b[0] / np.maximum(n, 1)
    return np.stack([n, a[1] + apart * share, a[2] + b[2] + apart ** 2 * a[0] * share, np.minimum(a[3], b[3]), np.maximum(a[4], b[4])])


def apply_scaling(df: DataFrame, scaling: Scaling, keep: list[str] | None = None) -> DataFrame:
    """(x - mean) / scale per feature, 0 for a constant feature or a missing value."""
    keep = keep if keep is not None else [ID, LABEL]
    cols = []
    for f, m, s in zip(scaling.features, scaling.means, scaling.scales):
        z = (F.col(f) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
        cols.append(F.coalesce(z, F.lit(0.0)).alias(f))
    return df.select(*keep, *cols)


def scaling_check(scaled: DataFrame, features: list[str]) -> DataFrame:
    """Mean and population deviation of each scaled feature (expected near 0 and 1, or 0 and 0)."""
    wide = scaled.agg(*[x for i, f in enumerate(features) for x in (F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}"))])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"))
                     for i, f in enumerate(features)])
    return wide.select(F.inline(rows))


def covariance(df: DataFrame, features: list[str]) -> tuple[np.ndarray, int]:
    """Population covariance matrix of ``features`` (no missing values) and the row count."""
    d = len(features)

    def partial(batches) -> np.ndarray:
        n, total, products = 0, np.zeros(d), np.zeros((d, d))
        for batch in batches:
            x = array_rows(batch, d)
            n += len(x)
            total += x.sum(axis=0)
            products += x.T @ x
        return np.concatenate([[n], total, products.ravel()])

    sums = merged(as_arrays(df, features), partial)
    n, mean = int(sums[0]), sums[1:d + 1] / max(sums[0], 1)
    return sums[d + 1:].reshape(d, d) / max(n, 1) - np.outer(mean, mean), n


@dataclass(frozen=True)
class Components:
    """Principal components: eigenvalues (descending) and unit eigenvectors as columns."""
    features: list[str]
    variances: np.ndarray
    vectors: np.ndarray

    @property
    def ratios(self) -> np.ndarray:
        total = self.variances.sum()
        return self.variances / total if total > 0 else np.zeros_like(self.variances)

    def count_for(self, level: float) -> int:
        """Fewest components whose cumulative ratio reaches ``level``."""
        cum = np.cumsum(self.ratios)
        hit = np.nonzero(cum >= level - 1e-12)[0]
        return int(hit[0]) + 1 if len(hit) else len(cum)


def fit_components(scaled: DataFrame, features: list[str]) -> Components:
    """Eigen-decomposition of the population covariance; each vector signed so that its entry
    of largest magnitude is positive."""
    return _components(covariance(scaled, features)[0], features)


def _components(cov: np.ndarray, features: list[str]) -> Components:
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    values[values < 1e-12] = 0.0
    vectors = vectors[:, order]
    for k in range(vectors.shape[1]):
        if vectors[np.argmax(np.abs(vectors[:, k])), k] < 0:
            vectors[:, k] = -vectors[:, k]
    return Components(list(features), values, vectors)


def spectrum(spark, comps: Components) -> DataFrame:
    """(pc, variance, ratio, cumulative) for every component."""
    ratios = comps.ratios
    cum = np.minimum(np.cumsum(ratios), 1.0)
    rows = [(k + 1, float(comps.variances[k]), float(ratios[k]), float(cum[k])) for k in range(len(ratios))]
    return spark.createDataFrame(rows, "pc int, variance double, ratio double, cumulative double")


def project(scaled: DataFrame, comps: Components, k: int, keep: list[str] | None = None) -> DataFrame:
    """Scores on the first ``k`` components in an array column ``scores``.

    Each Arrow batch is multiplied by the d x k loading matrix; a wide projection as column
    expressions would exceed the code-generation limits once d * k reaches a few hundred terms.
    """
    keep = keep if keep is not None else [ID, LABEL]
    weights = comps.vectors[:, :k].copy()
    features = list(comps.features)

    def apply(batches):
        for batch in batches:
            scores = array_rows(batch, len(features)) @ weights
            ends = pa.array(np.arange(len(scores) + 1) * k, type=pa.int32())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))],
                                             names=[*keep, "scores"])

    schema = T.StructType([*scaled.select(*keep).schema.fields, T.StructField("scores", T.ArrayType(T.DoubleType()))])
    return as_arrays(scaled, features, keep).mapInArrow(apply, schema)


def top_loadings(spark, comps: Components, pc: int = 1, k: int = 5) -> DataFrame:
    """Features weighing most on one component: rank, feature, loading, |loading|."""
    vec = comps.vectors[:, pc - 1]
    pairs = sorted(zip(comps.features, vec), key=lambda t: (-abs(t[1]), t[0]))[:k]
    rows = [(r + 1, f, float(v), float(abs(v))) for r, (f, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rank int, feature string, loading double, abs_loading double")


def components_for_variance(spectrum_df: DataFrame, levels=(0.90, 0.95)) -> DataFrame:
    """Fewest components whose cumulative ratio reaches each level, from a spectrum table."""
    cum = F.sum("ratio").over(Window.orderBy("pc").rowsBetween(Window.unboundedPreceding, 0))  # d rows
    running = spectrum_df.select("pc", cum.alias("cum"))
    aggs = [F.min(F.when(F.col("cum") >= F.lit(lv - 1e-12), F.col("pc"))).alias(f"l{i}") for i, lv in enumerate(levels)]
    rows = F.array(*[F.struct(F.lit(float(lv)).alias("level"), F.col(f"l{i}").cast("int").alias("components"))
                     for i, lv in enumerate(levels)])
    return running.agg(*aggs).select(F.inline(rows))


def _hull(points: np.ndarray) -> np.ndarray:
    """Convex hull by the monotone chain, counter-clockwise from the lowest-x (then lowest-y)
    point, collinear points dropped; fewer than three distinct points are returned as they are."""
    pts = np.unique(points, axis=0)
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(tuple(p))
    for p in pts[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(tuple(p))
    return np.array(lower[:-1] + upper[:-1])


def _outer(points: np.ndarray, directions: int = 32) -> np.ndarray:
    """``points`` without those clearly inside the polygon of the farthest points in some fixed directions."""
    angles = np.linspace(0, 2 * np.pi, directions, endpoint=False)
    corners = _hull(points[np.argmax(points @ np.stack([np.cos(angles), np.sin(angles)]), axis=0)])
    if len(corners) < 3:
        return points
    margin = 1e-9 * np.ptp(corners, axis=0).max() ** 2
    inside = np.ones(len(points), bool)
    for (x, y), (dx, dy) in zip(corners, np.roll(corners, -1, axis=0) - corners):
        inside &= dx * (points[:, 1] - y) - dy * (points[:, 0] - x) > margin
    return points[~inside]


def class_hulls(points: DataFrame, x: str = "pc1", y: str = "pc2", group: str = LABEL) -> DataFrame:
    """Convex hull of each class's points: (label, vertex, pc1, pc2), counter-clockwise.

    Each partition discards inner points and reduces the rest to local hull vertices per class; only
    those vertices are shuffled, and one merge per class builds the final hull the same way.
    """
    schema = f"{group} smallint, {x} double, {y} double"

    def local(batches):
        running: dict = {}
        for pdf in batches:
            for key, part in pdf.groupby(group):
                pts = part[[x, y]].to_numpy(dtype="float64")
                if key in running:
                    pts = np.vstack([running[key], pts])
                running[key] = _hull(_outer(pts))
        for key, h in running.items():
            yield pd.DataFrame({group: np.full(len(h), key, dtype="int16"), x: h[:, 0], y: h[:, 1]})

    def merge(pdf):
        h = _hull(_outer(pdf[[x, y]].to_numpy(dtype="float64")))
        return pd.DataFrame({group: np.full(len(h), pdf[group].iloc[0], dtype="int16"),
                             "vertex": np.arange(1, len(h) + 1, dtype="int32"), x: h[:, 0], y: h[:, 1]})

    vertices = points.select(F.col(group).cast("smallint"), F.col(x).cast("double"), F.col(y).cast("double")).mapInPandas(local, schema)
    return vertices.groupBy(group).applyInPandas(merge, f"{group} smallint, vertex int, {x} double, {y} double")
