"""Distribution statistics behind the class charts: histograms, correlations, box plots, quantiles."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.merged import matrix, merged
from featurelab.functions.numeric import is_finite, label_name, round_half_away, safe_divide
from featurelab.functions.quantiles import exact_quantiles, unpivot_features
from featurelab.functions.running import running_totals
from featurelab.schema import ID, LABEL


def class_histogram(df: DataFrame, column: str = "urllen", bins: int = 60) -> DataFrame:
    """Equal-width bins over each class's own range, empty bins included.

    Bin k covers [lo + (k-1)w, lo + kw); the last bin also holds the maximum; a constant class
    spans lo - 0.5 to hi + 0.5. The per-class range table has one row per class name, so it is
    broadcast; only per-bin counts are shuffled.
    """
    x = F.col(column)
    rows = df.where(is_finite(column)).select(label_name(LABEL).alias("label_name"), x.cast("double").alias("x"))
    ranges = rows.groupBy("label_name").agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    ranges = ranges.select(
        "label_name",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    lo, w = F.col("lo"), F.col("w")
    k0 = F.floor((F.col("x") - lo) / w).cast("int") + 1
    # Settle floating-point rounding against the bin's stated edges, then keep the maximum in the last bin.
    k1 = (F.when(F.col("x") < lo + (k0 - 1) * w, k0 - 1)
          .when(F.col("x") >= lo + k0 * w, k0 + 1).otherwise(k0))
    binned = rows.join(F.broadcast(ranges), "label_name").select(
        "label_name", F.greatest(F.lit(1), F.least(k1, F.lit(bins))).alias("bin"))
    counts = binned.groupBy("label_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("label_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["label_name", "bin"], "left")
            .select("label_name", F.col("bin").cast("int"),
                    (lo + (F.col("bin") - 1) * w).alias("lower"), (lo + F.col("bin") * w).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy(F.col("label_name").desc(), "bin"))


def pair_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Co-moments of every pair (i >= j) of ``columns`` over the rows where both are finite.

    Returns (i, j, n, sxx, syy, sxy) with centered sums of squares and cross products. Each batch is
    centered on the pair's own means and merged with the others by their distance, so a pair whose
    rows lie far from the column's other rows loses no digits. A side whose least and greatest
    values are equal has a sum of squares of exactly 0.
    """
    d = len(columns)
    i, j = np.tril_indices(d)

    def moments(x: np.ndarray) -> np.ndarray:
        """n, both means, sxx, syy, sxy, and least and greatest value of both sides, for each pair."""
        out = np.zeros((10, len(i)))
        out[6:8], out[8:] = np.inf, -np.inf
        for side in range(d):
            rows = x[np.isfinite(x[:, side]), :side + 1]
            both, own, at = np.isfinite(rows), rows[:, side:], i == side
            n = both.sum(0)
            count = np.maximum(n, 1)
            mean = np.where(both, own, 0.0).sum(0) / count, np.where(both, rows, 0.0).sum(0) / count
            a, b = np.where(both, own - mean[0], 0.0), np.where(both, rows - mean[1], 0.0)
            out[:6, at] = n, *mean, (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            if len(rows):
                out[6:, at] = (np.where(both, own, np.inf).min(0), np.where(both, rows, np.inf).min(0),
                               np.where(both, own, -np.inf).max(0), np.where(both, rows, -np.inf).max(0))
        return out

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        p, q = left.reshape(10, -1), right.reshape(10, -1)
        n = p[0] + q[0]
        part, apart = q[0] / np.maximum(n, 1), q[1:3] - p[1:3]
        spread = np.stack([apart[0] ** 2, apart[1] ** 2, apart[0] * apart[1]]) * p[0] * part
        return np.concatenate([[n], p[1:3] + apart * part, p[3:6] + q[3:6] + spread,
                               np.minimum(p[6:8], q[6:8]), np.maximum(p[8:], q[8:])]).ravel()

    def partial(batches) -> np.ndarray:
        return reduce(combine, (moments(matrix(b)).ravel() for b in batches), moments(np.zeros((0, d))).ravel())

    values = df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(columns)])
    n, _, _, sxx, syy, sxy, *ends = merged(values, partial, combine).reshape(10, -1)
    sxx, syy = np.where(ends[0] < ends[2], sxx, 0.0), np.where(ends[1] < ends[3], syy, 0.0)
    return df.sparkSession.createDataFrame(
        list(zip(i.tolist(), j.tolist(), n.astype(int).tolist(), sxx.tolist(), syy.tolist(), sxy.tolist())),
        "i int, j int, n bigint, sxx double, syy double, sxy double")


def _pearson():
    xx, yy, xy = F.col("sxx"), F.col("syy"), F.col("sxy")
    r = F.try_divide(xy, F.sqrt(xx * yy))
    diagonal = F.col("i") == F.col("j")
    return (F.when(diagonal & (xx > 0), F.lit(1.0))
            .when(~diagonal & (xx > 0) & (yy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every pair on the rows where both values are present and finite.

    Lower triangle with the diagonal, as (a, b, r); r is NULL when a side has no spread or fewer
    than two rows remain. Handles missing values pairwise, unlike a whole-matrix routine.
    """
    names = F.array(*[F.lit(c) for c in columns])
    return (pair_moments(df, columns)
            .select(F.element_at(names, F.col("i") + 1).alias("a"), F.element_at(names, F.col("j") + 1).alias("b"),
                    _pearson().alias("r"), "i", "j")
            .orderBy("i", "j").drop("i", "j"))


def label_correlations(df: DataFrame, features: list[str], label_col: str = LABEL) -> DataFrame:
    """(feature, r) of each feature against the label, pairwise-complete, NULL r for no spread."""
    names = F.array(*[F.lit(c) for c in features])
    last = len(features)
    return (pair_moments(df, features + [label_col]).where(F.col("i") == last)
            .where(F.col("j") < last)
            .select(F.element_at(names, F.col("j") + 1).alias("feature"), _pearson().alias("r")))


def top_label_correlations(df: DataFrame, features: list[str], k: int = 10) -> DataFrame:
    """Features ranked by |r| with the label (ties by name), top ``k``, rounded after ranking."""
    corr = label_correlations(df, features).where(F.col("r").isNotNull())
    ranked = corr.withColumn("rank", F.row_number().over(  # over at most len(features) rows
        Window.orderBy(F.abs(F.col("r")).desc(), F.col("feature"))).cast("int"))
    return (ranked.where(F.col("rank") <= k)
            .select("rank", "feature", round_half_away("r", 4).alias("r"),
                    round_half_away(F.abs(F.col("r")), 4).alias("abs_r"))
            .orderBy("rank"))


def boxplot_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """Per class and feature: n, exact quartiles, whiskers within 1.5 IQR and the median notch."""
    long = unpivot_features(df.select(label_name(LABEL).alias("label_name"), *features), features,
                            keep=["label_name"])
    quart = exact_quantiles(long, ["label_name", "feature"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = quart.select("*", (F.col("q3") - F.col("q1")).alias("iqr"))
    fences = fences.select("*", (F.col("q1") - 1.5 * F.col("iqr")).alias("lo_fence"),
                           (F.col("q3") + 1.5 * F.col("iqr")).alias("hi_fence"))
    # One fence row per class and feature: broadcast it back to the values.
    joined = long.where(F.col("value").isNotNull()).join(F.broadcast(fences.select("label_name", "feature", "lo_fence", "hi_fence")),
                                                         ["label_name", "feature"])
    whiskers = joined.groupBy("label_name", "feature").agg(
        F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("whisker_high"))
    notch = 1.57 * F.col("iqr") / F.sqrt(F.col("n").cast("double"))
    return (fences.join(whiskers, ["label_name", "feature"])
            .select("label_name", "feature", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                    (F.col("median") - notch).alias("notch_low"), (F.col("median") + notch).alias("notch_high"))
            .orderBy(F.col("label_name").desc(), "feature"))


def boxplot_outliers(df: DataFrame, features: list[str], stats: DataFrame | None = None) -> DataFrame:
    """Rows whose value lies strictly beyond its class's whiskers: (url_id, label_name, feature, value)."""
    stats = stats if stats is not None else boxplot_stats(df, features)
    long = unpivot_features(df.select(ID, label_name(LABEL).alias("label_name"), *features), features,
                            keep=[ID, "label_name"]).where(F.col("value").isNotNull())
    bounds = F.broadcast(stats.select("label_name", "feature", "whisker_low", "whisker_high"))
    return (long.join(bounds, ["label_name", "feature"])
            .where((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high")))
            .select(ID, "label_name", "feature", "value"))


def approx_class_quantiles(df: DataFrame, features: list[str], accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of every feature per label in one pass of mergeable sketches.

    The rank error is at most n / ``accuracy`` (0.1 % by default).
    """
    probs = [0.25, 0.5, 0.75]
    wide = df.groupBy(LABEL).agg(*[x for i, f in enumerate(features) for x in (
        F.count(F.col(f)).alias(f"n{i}"), F.percentile_approx(F.col(f), probs, accuracy).alias(f"q{i}"))])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").alias("n"), F.col(f"q{i}").alias("q"))
                     for i, f in enumerate(features)])
    return (wide.select(LABEL, F.inline(rows))
            .select(LABEL, "feature", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))
            .orderBy(LABEL, "feature"))


def approx_impute_median(df: DataFrame, features: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median of each feature (rank error at most n / ``accuracy``) and the NULLs it fills."""
    wide = df.agg(*[x for i, f in enumerate(features) for x in (
        F.count_if(F.col(f).isNull()).alias(f"z{i}"), F.percentile_approx(F.col(f), 0.5, accuracy).alias(f"m{i}"))])
    rows = F.array(*[F.struct(F.lit(f).alias("column"), F.col(f"m{i}").alias("median"), F.col(f"z{i}").alias("nulls"))
                     for i, f in enumerate(features)])
    return wide.select(F.inline(rows)).select(
        "column", "median",
        F.when(F.col("median").isNotNull(), F.col("nulls")).otherwise(F.lit(0)).cast("bigint").alias("filled"))


def distribution_distance(left: DataFrame, right: DataFrame, features: list[str],
                          names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Per feature the two-sample Kolmogorov-Smirnov distance: (column, values on each side, distance).

    The distance is the largest difference between both sides' shares of values at or below any x,
    NULL if a side has no values. Equal values are counted before they are shuffled.
    """
    a, b = names

    def cells(df: DataFrame, side: str) -> DataFrame:
        return unpivot_features(df, features, name="column").where(F.col("value").isNotNull() & ~F.isnan("value")).select(
            "column", "value", *[F.lit(int(n == side)).alias(n) for n in names])

    counts = cells(left, a).union(cells(right, b)).groupBy("column", "value").agg(*[F.sum(n).alias(n) for n in names])
    running = running_totals(counts, ["column"], "value", [a, b])
    totals = running.groupBy("column").agg(*[F.max(f"{n}_so_far").alias(f"{n}_values") for n in names])
    share_a, share_b = (safe_divide(f"{n}_so_far", f"{n}_values") for n in names)
    gaps = running.join(F.broadcast(totals), "column").groupBy("column", f"{a}_values", f"{b}_values").agg(  # one row per feature
        F.max(F.abs(share_a - share_b)).alias("distance"))
    every = left.sparkSession.createDataFrame([(f,) for f in features], "column string")
    return every.join(gaps, "column", "left").fillna(0, [f"{a}_values", f"{b}_values"])
