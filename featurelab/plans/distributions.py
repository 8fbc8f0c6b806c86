"""Jobs producing the tables behind the class distribution charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators import stats
from featurelab.plans.shared import urls
from featurelab.plans.sqltext import LABEL_NAME, rnd
from featurelab.schema import BOXPLOT_FEATURES, CORRELATION_FEATURES


def class_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL length in 60 equal-width bins over each class's own range."""
    return stats.class_histogram(urls(spark, tables_dir), "urllen", 60)


CLASS_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {LABEL_NAME} AS label_name, urllen AS x FROM urls WHERE urllen IS NOT NULL AND NOT isinf(urllen)),
r0 AS (SELECT label_name, min(x) AS mn, max(x) AS mx FROM v GROUP BY 1),
r AS (SELECT label_name, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 60e0 AS w FROM r),
b0 AS (SELECT v.label_name, x, lo, w, CAST(floor((x - lo) / w) AS INTEGER) + 1 AS k0 FROM v JOIN rw USING (label_name)),
b AS (SELECT label_name, greatest(1, least(60, CASE WHEN x < lo + (k0 - 1) * w THEN k0 - 1
                                                 WHEN x >= lo + k0 * w THEN k0 + 1 ELSE k0 END)) AS bin FROM b0),
c AS (SELECT label_name, bin, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT label_name, lo, w, unnest(range(1, 61)) AS bin FROM rw)
SELECT g.label_name, g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c ON g.label_name = c.label_name AND g.bin = c.bin ORDER BY 1 DESC, 2
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among 18 key features and the label, lower triangle with diagonal."""
    return stats.correlation_matrix(urls(spark, tables_dir), CORRELATION_FEATURES + ["label"])


def _corr_sql(a: str, b: str) -> str:
    cond = f"{a} IS NOT NULL AND {b} IS NOT NULL AND NOT isinf({a}::DOUBLE) AND NOT isinf({b}::DOUBLE)"
    xx = f"regr_sxx({b}::DOUBLE, {a}::DOUBLE) FILTER (WHERE {cond})"
    yy = f"regr_syy({b}::DOUBLE, {a}::DOUBLE) FILTER (WHERE {cond})"
    xy = f"regr_sxy({b}::DOUBLE, {a}::DOUBLE) FILTER (WHERE {cond})"
    if a == b:
        return f"CASE WHEN {xx} > 0 THEN 1.0::DOUBLE END"
    return f"CASE WHEN {xx} > 0 AND {yy} > 0 THEN greatest(-1.0, least(1.0, {xy} / sqrt({xx} * {yy}))) END"


_CORR_COLUMNS = CORRELATION_FEATURES + ["label"]
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{_CORR_COLUMNS[i]}' AS a, '{_CORR_COLUMNS[j]}' AS b, {_corr_sql(_CORR_COLUMNS[i], _CORR_COLUMNS[j])} AS r FROM urls"
    for i in range(len(_CORR_COLUMNS)) for j in range(i + 1))


def top_label_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten features most strongly correlated with the label."""
    return stats.top_label_correlations(urls(spark, tables_dir), CORRELATION_FEATURES, 10)


TOP_LABEL_CORRELATIONS_SQL = ("WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {_corr_sql(f, 'label')} AS r FROM urls" for f in CORRELATION_FEATURES)
    + "), k AS (SELECT feature, r, row_number() OVER (ORDER BY abs(r) DESC, feature) AS rank FROM c WHERE r IS NOT NULL) "
    f"SELECT rank::INTEGER AS rank, feature, {rnd('r', 4)} AS r, {rnd('abs(r)', 4)} AS abs_r FROM k WHERE rank <= 10 ORDER BY rank")


def boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class box-plot figures of URL, domain and file-name entropy."""
    return stats.boxplot_stats(urls(spark, tables_dir), BOXPLOT_FEATURES)


_BOX_LONG = " UNION ALL ".join(
    f"SELECT url_id, {LABEL_NAME} AS label_name, '{f}' AS feature, {f} AS value FROM urls WHERE {f} IS NOT NULL"
    for f in BOXPLOT_FEATURES)
_BOX_STATS = f"""
WITH v AS ({_BOX_LONG}),
q AS (SELECT label_name, feature, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY 1, 2),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q),
w AS (SELECT v.label_name, v.feature, min(value) FILTER (WHERE value >= lo_f) AS whisker_low,
             max(value) FILTER (WHERE value <= hi_f) AS whisker_high
      FROM v JOIN f USING (label_name, feature) GROUP BY 1, 2),
s AS (SELECT f.label_name, f.feature, n, q1, median, q3, whisker_low, whisker_high,
             median - 1.57 * iqr / sqrt(n) AS notch_low, median + 1.57 * iqr / sqrt(n) AS notch_high
      FROM f JOIN w USING (label_name, feature))
"""
BOXPLOT_STATS_SQL = _BOX_STATS + "SELECT * FROM s ORDER BY label_name DESC, feature"


def boxplot_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose entropy lies beyond their class's box-plot whiskers."""
    return stats.boxplot_outliers(urls(spark, tables_dir), BOXPLOT_FEATURES)


BOXPLOT_OUTLIERS_SQL = _BOX_STATS.replace("WITH v AS", "WITH v AS", 1) + """
SELECT v.url_id, v.label_name, v.feature, v.value FROM v JOIN s USING (label_name, feature)
WHERE v.value < s.whisker_low OR v.value > s.whisker_high
"""
