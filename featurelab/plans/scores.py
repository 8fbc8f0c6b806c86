"""Jobs scoring deployed classifiers' predictions against the labelled feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators import evaluation
from featurelab.plans.shared import urls
from featurelab.schema import URL_SCORES_SCHEMA
from featurelab.session import lasting_path
from featurelab.sources.merge import merge_into
from featurelab.sources.tables import read_table, table_stamp


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = evaluation.scored_rows(read_table(spark, tables_dir, "url_scores"), urls(spark, tables_dir))
    return evaluation.confusion_counts(scored)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored predictions per model by actual and predicted class, all four cells."""
    return _counts(spark, tables_dir)


_SCORED_SQL = """
WITH s AS (SELECT DISTINCT * FROM url_scores WHERE prediction IS NOT NULL),
j AS (SELECT s.model, u.label::SMALLINT AS actual, s.prediction::SMALLINT AS predicted FROM s JOIN urls u USING (url_id)),
m AS (SELECT DISTINCT model FROM j),
g AS (SELECT model, a::SMALLINT AS actual, p::SMALLINT AS predicted FROM m, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, p)),
c AS (SELECT g.model, g.actual, g.predicted, count(j.model)::BIGINT AS count FROM g LEFT JOIN j
      ON g.model = j.model AND g.actual = j.actual AND g.predicted = j.predicted GROUP BY 1, 2, 3),
k AS (SELECT model, sum(count) FILTER (WHERE actual = 0 AND predicted = 0)::BIGINT AS tn,
             sum(count) FILTER (WHERE actual = 0 AND predicted = 1)::BIGINT AS fp,
             sum(count) FILTER (WHERE actual = 1 AND predicted = 0)::BIGINT AS fn,
             sum(count) FILTER (WHERE actual = 1 AND predicted = 1)::BIGINT AS tp FROM c GROUP BY 1)
"""

CONFUSION_MATRIX_SQL = _SCORED_SQL + "SELECT * FROM c ORDER BY 1, 2, 3"


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and phishing-class precision, recall and F1 per model."""
    return evaluation.binary_metrics(_counts(spark, tables_dir))


def _ratio(n: str, d: str) -> str:
    return f"coalesce(({n})::DOUBLE / NULLIF({d}, 0), 0.0)"


_METRICS = (f"{_ratio('tp + tn', 'tn + fp + fn + tp')} AS accuracy, {_ratio('tp', 'tp + fp')} AS precision, "
            f"{_ratio('tp', 'tp + fn')} AS recall")
BINARY_METRICS_SQL = _SCORED_SQL + f"""
, r AS (SELECT model, tn, fp, fn, tp, {_METRICS} FROM k)
SELECT *, {_ratio('2 * precision * recall', 'precision + recall')} AS f1 FROM r ORDER BY model
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model, with accuracy and averages."""
    return evaluation.classification_report(_counts(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = _SCORED_SQL + f"""
, b AS (SELECT model, tn, fp, fn, tp, tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n,
           {_ratio('tn', 'tn + fn')} AS p0, {_ratio('tn', 'tn + fp')} AS r0,
           {_ratio('tp', 'tp + fp')} AS p1, {_ratio('tp', 'tp + fn')} AS r1,
           {_ratio('tp + tn', 'tn + fp + fn + tp')} AS acc FROM k),
f AS (SELECT *, {_ratio('2 * p0 * r0', 'p0 + r0')} AS f0, {_ratio('2 * p1 * r1', 'p1 + r1')} AS f1,
             {_ratio('s0', 'n')} AS w0, {_ratio('s1', 'n')} AS w1 FROM b)
SELECT model, '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT model, 'accuracy', acc, acc, acc, n::BIGINT FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT model, 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n::BIGINT FROM f
"""


def normalized_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's confusion counts as shares of the actual class."""
    return evaluation.normalized_confusion(_counts(spark, tables_dir))


NORMALIZED_CONFUSION_SQL = _SCORED_SQL + """
SELECT model, actual, predicted, count::DOUBLE / NULLIF(sum(count) OVER (PARTITION BY model, actual), 0) AS share
FROM c ORDER BY 1, 2, 3
"""


def latest_scores_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the scored rows into the lasting current-predictions table, one row per URL and model."""
    scores = read_table(spark, tables_dir, "url_scores").select(*[f.name for f in URL_SCORES_SCHEMA.fields])
    stamp = table_stamp(spark, tables_dir, "url_scores")
    path = lasting_path(spark, "current_predictions", stamp.origin)
    return merge_into(spark, path, scores, evaluation.latest_predictions, stamp.content)


LATEST_SCORES_UPSERT_SQL = """
SELECT url_id, model, run_id, prediction::SMALLINT AS prediction, score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url_id, model
                               ORDER BY scored_at DESC, run_id DESC, score DESC NULLS LAST, prediction DESC) AS rn
  FROM url_scores WHERE prediction IS NOT NULL) WHERE rn = 1
"""


def alert_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score from which each model should raise an alert (best F1), and how well its scores rank."""
    current = evaluation.latest_predictions(read_table(spark, tables_dir, "url_scores"))
    return evaluation.alert_thresholds(current, urls(spark, tables_dir))


ALERT_THRESHOLDS_SQL = f"""
WITH l AS ({LATEST_SCORES_UPSERT_SQL}),
c AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM l JOIN urls USING (url_id) WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model) AS p,
             sum(neg) OVER (PARTITION BY model) AS n
      FROM c WINDOW w AS (PARTITION BY model ORDER BY score DESC)),
f AS (SELECT *, 2.0::DOUBLE * tp / (p + tp + fp) AS f1 FROM r),
b AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, score DESC) AS k FROM f),
a AS (SELECT model, sum(pos + neg)::BIGINT AS scored_rows,
             sum(neg * (tp - pos / 2.0::DOUBLE)) / NULLIF(any_value(p) * any_value(n), 0) AS auc FROM r GROUP BY 1)
SELECT model, scored_rows, auc, score AS threshold, tp::DOUBLE / (tp + fp) AS precision,
       {_ratio('tp', 'p')} AS recall, f1 FROM a JOIN b USING (model) WHERE k = 1
"""


def evaluate_latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per model over its latest prediction per URL."""
    current = evaluation.latest_predictions(read_table(spark, tables_dir, "url_scores"))
    return evaluation.evaluate_predictions(current, urls(spark, tables_dir))


EVALUATE_LATEST_SCORES_SQL = f"""
WITH l AS ({LATEST_SCORES_UPSERT_SQL}),
j AS (SELECT l.model, u.label AS actual, l.prediction AS predicted FROM l JOIN urls u USING (url_id)),
k AS (SELECT model, count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn,
             count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
             count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp FROM j GROUP BY 1),
r AS (SELECT model, tn, fp, fn, tp, {_METRICS} FROM k)
SELECT *, {_ratio('2 * precision * recall', 'precision + recall')} AS f1 FROM r ORDER BY model
"""
