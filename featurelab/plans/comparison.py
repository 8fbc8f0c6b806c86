"""Jobs comparing the stored feature table with its cleaned form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators import audit, compare
from featurelab.plans.shared import clean_urls, clean_urls_with_log, urls
from featurelab.plans.sqltext import rnd
from featurelab.schema import FEATURES

_COLS = ", ".join(FEATURES)
# The cleaned table in reference SQL: sparse features emptied, copies collapsed to their first id,
# gaps filled with exact medians of the deduplicated rows, valid labels kept.
CLEAN_URLS_SQL_CTE = (
    "sp AS (SELECT " + ", ".join(f"100e0 * count(*) FILTER (WHERE {f} IS NULL) / count(*) AS {f}" for f in FEATURES)
    + " FROM urls), "
    "nz AS (SELECT urls.url_id, urls.label, " + ", ".join(
        f"CASE WHEN {rnd(f'sp.{f}', 2)} > 40 THEN NULL ELSE urls.{f} END AS {f}" for f in FEATURES)
    + " FROM urls, sp), "
    f"dd AS (SELECT min(url_id) AS url_id, label, {_COLS} FROM nz GROUP BY label, {_COLS}), "
    "md AS (SELECT " + ", ".join(
        f"CASE WHEN isnan(quantile_cont({f}, 0.5)) THEN NULL ELSE quantile_cont({f}, 0.5) END AS {f}" for f in FEATURES)
    + " FROM dd), "
    "clean_urls AS (SELECT dd.url_id, dd.label, " + ", ".join(f"coalesce(dd.{f}, md.{f}) AS {f}" for f in FEATURES)
    + " FROM dd, md WHERE dd.label IN (0, 1))"
)


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return urls(spark, tables_dir), clean_urls(spark, tables_dir)


def compare_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and clean means of length, entropy and symbols, with row counts."""
    return compare.compare_summary(*_sides(spark, tables_dir))


def _stack_sql(select: str) -> str:
    return (f"WITH {CLEAN_URLS_SQL_CTE} SELECT 'raw' AS dataset, {select} FROM urls "
            f"UNION ALL SELECT 'clean', {select} FROM clean_urls")


COMPARE_SUMMARY_SQL = _stack_sql(
    f"{rnd('avg(urllen)', 2)} AS avg_urllen, {rnd('avg(entropy_url)', 4)} AS avg_entropy, "
    f"{rnd('avg(symbolcount_url)', 2)} AS avg_symbols, count(*) AS total_rows")


def compare_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw and clean tables."""
    return compare.compare_row_counts(*_sides(spark, tables_dir))


COMPARE_ROW_COUNTS_SQL = _stack_sql("count(*) AS total_rows")


def compare_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts and phishing rate before and after cleaning."""
    return compare.compare_class_balance(*_sides(spark, tables_dir))


COMPARE_CLASS_BALANCE_SQL = _stack_sql(
    "count(*) FILTER (WHERE label = 1) AS phishing_count, count(*) FILTER (WHERE label = 0) AS benign_count, "
    f"{rnd('avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END)', 4)} AS phishing_rate")


def compare_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature means before and after cleaning."""
    return compare.compare_feature_means(*_sides(spark, tables_dir))


COMPARE_FEATURE_MEANS_SQL = _stack_sql(
    f"{rnd('avg(urllen)', 2)} AS avg_urllen, {rnd('avg(entropy_url)', 4)} AS avg_entropy, "
    f"{rnd('avg(symbolcount_url)', 2)} AS avg_symbols, {rnd('avg(domain_token_count)', 2)} AS avg_domain_tokens")


def surviving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and clean length and entropy of the first ten rows that survived cleaning."""
    return compare.surviving_rows(*_sides(spark, tables_dir), n=10)


SURVIVING_ROWS_SQL = f"""WITH {CLEAN_URLS_SQL_CTE}
SELECT r.url_id, r.label, r.urllen AS raw_urllen, c.urllen AS clean_urllen,
       r.entropy_url AS raw_entropy, c.entropy_url AS clean_entropy
FROM urls r JOIN clean_urls c ON r.url_id = c.url_id ORDER BY r.url_id LIMIT 10"""


def row_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows traced into the clean table, removed rows first; the first fifteen."""
    return compare.row_lineage(*_sides(spark, tables_dir), n=15)


ROW_LINEAGE_SQL = f"""WITH {CLEAN_URLS_SQL_CTE}
SELECT r.url_id, r.label, r.urllen, c.url_id AS clean_id, c.urllen AS clean_urllen
FROM urls r LEFT JOIN clean_urls c ON r.url_id = c.url_id
ORDER BY c.url_id ASC NULLS FIRST, r.url_id LIMIT 15"""


def removed_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cleaning removed."""
    return compare.removed_row_count(*_sides(spark, tables_dir))


REMOVED_ROW_COUNT_SQL = f"""WITH {CLEAN_URLS_SQL_CTE}
SELECT count(*) AS rows_removed_by_cleaning FROM urls r WHERE NOT EXISTS (
  SELECT 1 FROM clean_urls c WHERE c.url_id = r.url_id)"""


def cleaning_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, duplicates, columns, missing cells and class counts before and after cleaning."""
    return audit.cleaning_comparison(*_sides(spark, tables_dir), features=FEATURES)


def cleaning_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five steps of cleaning the stored feature table, with rows before, after and affected.

    Each time the table is cleaned, the steps are also added to the lasting cleaning log.
    """
    _, log = clean_urls_with_log(spark, tables_dir)
    rows = [(i, e["operation"], e["rows_before"], e["rows_after"], e["rows_affected"], e["detail"]) for i, e in enumerate(log, 1)]
    return spark.createDataFrame(rows, "step int, operation string, rows_before bigint, rows_after bigint, "
                                       "rows_affected bigint, detail string")
