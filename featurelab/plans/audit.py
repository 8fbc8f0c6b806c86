"""Audit and profiling jobs over the stored feature table and the landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators import audit, cleaning, stats
from featurelab.plans.shared import urls
from featurelab.plans.sqltext import rnd
from featurelab.schema import DESCRIBE_COLUMNS, FEATURES, LABEL
from featurelab.sources.tables import read_table

ALL_URL_COLUMNS = ["url_id", "label", *FEATURES, "inserted_at", "source_file"]


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the stored feature table."""
    return audit.table_shape(urls(spark, tables_dir))


TABLE_SHAPE_SQL = """
SELECT count(*) AS total_records,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'urls')::INTEGER AS total_columns
FROM urls
"""


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each raw class text occurs in the landed lines."""
    return audit.value_counts(read_table(spark, tables_dir, "url_raw"), "url_type_obf_type")


VALUE_COUNTS_SQL = """
SELECT url_type_obf_type AS value, count(*) AS count FROM url_raw
WHERE url_type_obf_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

NULL_COUNT_COLUMNS = {
    "null_urllen": "urllen", "null_domain_tokens": "domain_token_count", "null_entropy_url": "entropy_url",
    "null_symbolcount": "symbolcount_url", "null_numberrate": "numberrate_url", "null_label": "label",
}


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values in the key columns, in one pass."""
    return audit.null_counts(urls(spark, tables_dir), NULL_COUNT_COLUMNS)


NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {n}" for n, c in NULL_COUNT_COLUMNS.items()) + " FROM urls"


def null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with missing values, count and percent, worst first."""
    return audit.null_report(urls(spark, tables_dir))


NULL_REPORT_SQL = ("WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS rows FROM urls"
    for c in ALL_URL_COLUMNS) + f") SELECT \"column\", null_count, {rnd('100e0 * null_count / rows', 2)} AS null_pct "
    "FROM c WHERE null_count > 0 ORDER BY null_count DESC, \"column\"")


def duplicate_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups sharing length, domain tokens, entropy, symbol count and label."""
    return audit.duplicate_group_count(urls(spark, tables_dir))


DUPLICATE_GROUP_COUNT_SQL = """
SELECT count(*) AS duplicate_rows FROM (
  SELECT 1 FROM urls GROUP BY urllen, domain_token_count, entropy_url, symbolcount_url, label
  HAVING count(*) > 1)
"""


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows repeating another row on label and all features."""
    return audit.duplicate_row_count(urls(spark, tables_dir))


DUPLICATE_ROW_COUNT_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM urls GROUP BY label, {", ".join(FEATURES)})
SELECT (sum(n) - count(*))::BIGINT AS duplicate_rows,
       {rnd('100e0 * (sum(n) - count(*)) / sum(n)', 2)} AS duplicate_pct FROM g
"""


def value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of length, entropy, domain tokens and symbols."""
    return audit.value_ranges(urls(spark, tables_dir))


VALUE_RANGES_SQL = """
SELECT min(urllen) AS min_urllen, max(urllen) AS max_urllen, min(entropy_url) AS min_entropy,
       max(entropy_url) AS max_entropy, min(domain_token_count) AS min_domain_tokens,
       max(domain_token_count) AS max_domain_tokens, min(symbolcount_url) AS min_symbols,
       max(symbolcount_url) AS max_symbols
FROM urls
"""


def describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of seven key columns."""
    return audit.describe_features(urls(spark, tables_dir), DESCRIBE_COLUMNS)


DESCRIBE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, {rnd(f'avg({c})', 4)} AS mean, "
    f"{rnd(f'stddev_samp({c})', 4)} AS std, {rnd(f'min({c})', 4)} AS min, "
    f"{rnd(f'quantile_cont({c}, 0.25)', 4)} AS q25, {rnd(f'quantile_cont({c}, 0.5)', 4)} AS q50, "
    f"{rnd(f'quantile_cont({c}, 0.75)', 4)} AS q75, {rnd(f'max({c})', 4)} AS max FROM urls"
    for c in DESCRIBE_COLUMNS)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column with its type and number of present values."""
    return audit.column_profile(urls(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaches of the table's id and label rules."""
    return audit.constraint_violations(urls(spark, tables_dir))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'url_id_null' AS rule, count(*) FILTER (WHERE url_id IS NULL) AS violations FROM urls
UNION ALL SELECT 'url_id_duplicate', (count(url_id) - count(DISTINCT url_id)) FROM urls
UNION ALL SELECT 'label_null', count(*) FILTER (WHERE label IS NULL) FROM urls
UNION ALL SELECT 'label_not_0_or_1', count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (0, 1)) FROM urls
"""


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's missing share, marking those above 40 percent for dropping."""
    return cleaning.sparse_column_report(urls(spark, tables_dir), FEATURES, 40.0)


DROP_SPARSE_COLUMNS_SQL = ("WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS \"column\", count(*) FILTER (WHERE {f} IS NULL) AS null_count, count(*) AS rows FROM urls"
    for f in FEATURES) + f") SELECT \"column\", null_count, {rnd('100e0 * null_count / rows', 2)} AS null_pct, "
    f"{rnd('100e0 * null_count / rows', 2)} > 40 AS dropped FROM c")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows repeating label and all features: the earliest id and the group size."""
    out = cleaning.dedup_keep_first(urls(spark, tables_dir), [LABEL] + FEATURES)
    return out.select("url_id", "copies")


DEDUP_KEEP_FIRST_SQL = f"""
SELECT min(url_id) AS url_id, count(*) AS copies FROM urls GROUP BY label, {", ".join(FEATURES)}
"""


def contradictory_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples that agree in every feature but carry both labels: the earliest id and the rows of each label."""
    return audit.contradictory_labels(urls(spark, tables_dir), FEATURES)


CONTRADICTORY_LABELS_SQL = f"""
SELECT min(url_id) AS url_id, count(*) FILTER (WHERE label = 0) AS benign, count(*) FILTER (WHERE label = 1) AS phishing
FROM urls WHERE label IN (0, 1) GROUP BY {", ".join(FEATURES)} HAVING count(DISTINCT label) = 2
"""


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each feature and how many missing values it fills."""
    return cleaning.impute_median_report(urls(spark, tables_dir), FEATURES)


def _median_sql(f: str, where: str = "") -> str:
    return f"(SELECT CASE WHEN isnan(m) THEN NULL ELSE m END FROM (SELECT quantile_cont({f}, 0.5) AS m FROM urls {where}))"


IMPUTE_MEDIAN_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS \"column\", {_median_sql(f)} AS median, "
    f"CASE WHEN {_median_sql(f)} IS NULL THEN 0 ELSE (SELECT count(*) FILTER (WHERE {f} IS NULL) FROM urls) END "
    "AS filled" for f in FEATURES)


def repair_infinite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infinite cells per feature and the finite median that replaces them."""
    return cleaning.repair_infinite_report(urls(spark, tables_dir), FEATURES)


REPAIR_INFINITE_SQL = ("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{f}' AS \"column\", (SELECT count(*) FILTER (WHERE isinf({f})) FROM urls) AS infinite, "
    f"{_median_sql(f, f'WHERE NOT isinf({f})')} AS finite_median" for f in FEATURES) + ") WHERE infinite > 0")


def zero_variance_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features holding a single value across all rows."""
    return cleaning.zero_variance_columns(urls(spark, tables_dir), FEATURES)


ZERO_VARIANCE_COLUMNS_SQL = ("SELECT \"column\", lo AS value FROM (" + " UNION ALL ".join(
    f"SELECT '{f}' AS \"column\", min({f}) AS lo, max({f}) AS hi FROM urls" for f in FEATURES)
    + ") WHERE lo IS NULL OR lo = hi")


def approx_class_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of every feature within each class, in one pass."""
    return stats.approx_class_quantiles(urls(spark, tables_dir), FEATURES)


def approx_impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians of every feature and the missing values each would fill."""
    return stats.approx_impute_median(urls(spark, tables_dir), FEATURES)

