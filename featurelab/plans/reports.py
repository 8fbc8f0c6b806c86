"""Combined reports: the tables behind the class charts and behind the PCA analysis, stacked
into one long table (section, label_name, key, metric, value) so one job publishes them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import reduction, reports, stats
from featurelab.plans import modelling
from featurelab.plans.shared import urls
from featurelab.schema import BOXPLOT_FEATURES, CORRELATION_FEATURES

LONG_SCHEMA = ["section", "label_name", "key", "metric", "value"]


def _long(df: DataFrame, section: str, label: str | None, key, metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into the long report layout."""
    lab = F.col(label).cast("string") if label else F.lit(None).cast("string")
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), lab.alias("label_name"), key.cast("string").alias("key"),
                     F.inline(rows))


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def class_visual_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance, per-class length histograms, feature correlations, entropy box plots,
    symbol-count means and class mean gaps, in one long table."""
    df = urls(spark, tables_dir)
    balance = reports.class_balance(df)
    hist = stats.class_histogram(df, "urllen", 60)
    corr = stats.correlation_matrix(df, CORRELATION_FEATURES + ["label"])
    box = stats.boxplot_stats(df, BOXPLOT_FEATURES)
    symbols = reports.symbol_count_means(df)
    gaps = reports.class_mean_gap(df)
    return _stack([
        _long(balance, "class_balance", "label_name", F.col("label"), ["count", "pct"]),
        _long(hist, "length_histogram", "label_name", F.col("bin"), ["lower", "upper", "count"]),
        _long(corr, "correlation", None, F.concat_ws("|", "a", "b"), ["r"]),
        _long(box, "entropy_boxplot", "label_name", F.col("feature"),
              ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "notch_low", "notch_high"]),
        _long(symbols, "symbol_means", "label_name", F.lit("symbolcount"),
              ["avg_url_symbols", "avg_domain_symbols", "avg_filename_symbols", "avg_afterpath_symbols"]),
        _long(gaps, "mean_gap", None, F.col("feature"), ["benign_mean", "phishing_mean", "difference", "pct_longer"]),
    ])


def pca_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spectrum, component cut-offs, per-row scatter, class outlines and top loadings of the
    standardized clean features, in one long table."""
    spectrum = modelling.pca_spectrum(spark, tables_dir)
    cutoffs = reduction.components_for_variance(spectrum, (0.90, 0.95))
    scatter = modelling.pca_scatter(spark, tables_dir)
    hulls = modelling.class_hulls(spark, tables_dir)
    loadings = modelling.pca_top_loadings(spark, tables_dir)
    return _stack([
        _long(spectrum, "spectrum", None, F.col("pc"), ["variance", "ratio", "cumulative"]),
        _long(cutoffs, "components_for_variance", None, F.col("level"), ["components"]),
        _long(scatter, "scatter", "label", F.col("url_id"), ["pc1", "pc2"]),
        _long(hulls, "class_hull", "label", F.col("vertex"), ["pc1", "pc2"]),
        _long(loadings, "top_loadings", None, F.col("feature"), ["rank", "loading", "abs_loading"]),
    ])
