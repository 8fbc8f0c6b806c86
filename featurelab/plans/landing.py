"""Landed feature lines: loading them, accounting for them, screening them and comparing them with the stored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.numeric import is_infinite
from featurelab.operators import audit, ingest, models, stats
from featurelab.plans.shared import clean_urls, urls
from featurelab.schema import FEATURES, LABEL, SOURCE_FILE, urls_schema
from featurelab.session import lasting_path, wide_rows
from featurelab.sources.merge import merge_into
from featurelab.sources.tables import read_table, table_stamp, write_snapshot


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasting table of landed lines, after merging what has landed: one row per file and line.

    Rows without a ``reject_reason`` are the loaded ones, the others are in quarantine. Both lie in one
    version, so a line whose class is mended or spoilt by a later landing moves over in one step.
    """
    stamp = table_stamp(spark, tables_dir, "url_raw")
    with wide_rows(spark):
        return merge_into(spark, lasting_path(spark, "landed_lines", stamp.origin),
                          ingest.typed_lines(read_table(spark, tables_dir, "url_raw")), ingest.settle_lines, stamp.content)


def load_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded lines as rows of the stored feature table, checked against its id and label rules."""
    rows = ingest.align_schema(landed_lines(spark, tables_dir).where("reject_reason IS NULL"), urls_schema())
    errors = ingest.constraint_errors(audit.constraint_violations(rows))
    if errors:
        raise ValueError(f"load rejected: {errors}")
    return rows


def ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed files and account for every landed line, file by file."""
    raw = read_table(spark, tables_dir, "url_raw")
    landings = raw.groupBy(SOURCE_FILE, "line_no", "landed_at").agg(F.count("*").alias("rows"))
    files = landings.groupBy(SOURCE_FILE).agg(
        F.sum("rows").alias("landed"), (F.sum("rows") - F.count("*")).alias("copies"), F.count("*").alias("landings"))
    loaded = F.col("reject_reason").isNull()
    features = ingest.landed_features(raw)

    def cells(test) -> Column:
        return F.coalesce(F.sum(F.when(loaded, sum(test(F.col(f)).cast("int") for f in features))), F.lit(0))

    lines = landed_lines(spark, tables_dir).groupBy(SOURCE_FILE).agg(
        F.count("*").alias("lines"), F.count_if(~loaded).alias("rejected"), F.count_if(loaded).alias("loaded"),
        cells(lambda c: c.isNull()).alias("missing_cells"), cells(is_infinite).alias("infinite_cells"))
    return files.join(lines, SOURCE_FILE).select(
        SOURCE_FILE, "landed", "copies", (F.col("landings") - F.col("lines")).alias("superseded"), "rejected", "loaded",
        "missing_cells", "infinite_cells")


# Landed feature columns whose names differ from the stored ones.
_LANDED_NAMES = {"fileextlen": "this_fileextlen", "subdirectory_longestwordlength": "sub_directory_longestwordlength"}
_LANDED = [f for f in FEATURES if f != "dld_getarg"]


def _number_sql(f: str) -> str:
    text = f"lower(trim({_LANDED_NAMES.get(f, f)}, E' \\t\\n\\r\\x0b\\x0c'))"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') "
            f"THEN CAST({text} AS DOUBLE) END AS {f}")


_LINES_SQL = ("WITH latest AS (SELECT * FROM url_raw QUALIFY row_number() OVER (PARTITION BY source_file, line_no "
              "ORDER BY landed_at DESC) = 1), lines AS (SELECT source_file, line_no, CASE url_type_obf_type "
              "WHEN 'phishing' THEN 1 WHEN 'benign' THEN 0 END AS label, " + ", ".join(map(_number_sql, _LANDED)) + " FROM latest)")

INGEST_LANDED_FILES_SQL = _LINES_SQL + f""",
f AS (SELECT source_file, count(*) AS landed, count(*) - count(DISTINCT (line_no, landed_at)) AS copies,
             count(DISTINCT (line_no, landed_at)) - count(DISTINCT line_no) AS superseded FROM url_raw GROUP BY 1),
l AS (SELECT source_file, count(*) FILTER (WHERE label IS NULL) AS rejected, count(label) AS loaded,
             coalesce(sum({" + ".join(f"({f} IS NULL)::INT" for f in _LANDED)}) FILTER (WHERE label IS NOT NULL), 0) AS missing_cells,
             coalesce(sum({" + ".join(f"coalesce(isinf({f}), false)::INT" for f in _LANDED)})
                      FILTER (WHERE label IS NOT NULL), 0) AS infinite_cells
      FROM lines GROUP BY 1)
SELECT source_file, landed, copies, superseded, rejected, loaded, missing_cells::BIGINT AS missing_cells,
       infinite_cells::BIGINT AS infinite_cells FROM f JOIN l USING (source_file)
"""


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature's distribution in the landed feed has moved from the stored rows."""
    features = ingest.landed_features(read_table(spark, tables_dir, "url_raw"))
    return stats.distribution_distance(landed_lines(spark, tables_dir), urls(spark, tables_dir), features, ("landed", "stored"))


_CELLS_SQL = "UNPIVOT (SELECT {} FROM {}) ON COLUMNS(*) INTO NAME \"column\" VALUE v"
FEATURE_DRIFT_SQL = _LINES_SQL + f""",
a AS ({_CELLS_SQL.format(", ".join(_LANDED), "lines")}), b AS ({_CELLS_SQL.format(", ".join(_LANDED), "urls")}),
c AS (SELECT "column", v, sum(x) AS x, sum(y) AS y FROM (SELECT *, 1 AS x, 0 AS y FROM a UNION ALL SELECT *, 0, 1 FROM b) GROUP BY 1, 2),
r AS (SELECT "column", sum(x) OVER w AS x, sum(y) OVER w AS y, sum(x) OVER p AS n, sum(y) OVER p AS m
      FROM c WINDOW w AS (PARTITION BY "column" ORDER BY v), p AS (PARTITION BY "column"))
SELECT f AS "column", coalesce(max(n), 0)::BIGINT AS landed_values, coalesce(max(m), 0)::BIGINT AS stored_values,
       max(abs(x::DOUBLE / NULLIF(n, 0) - y::DOUBLE / NULLIF(m, 0))) AS distance
FROM (SELECT unnest({_LANDED}) AS f) LEFT JOIN r ON f = "column" GROUP BY f
"""


def score_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phishing probability of every landed line, by a forest trained on the cleaned stored rows."""
    features = ingest.landed_features(read_table(spark, tables_dir, "url_raw"))
    clean, landed = clean_urls(spark, tables_dir), landed_lines(spark, tables_dir)
    with wide_rows(spark):
        scored = models.screen_rows(models.fit_screen(clean, features), landed)
        return spark.read.parquet(write_snapshot(scored.select(
            SOURCE_FILE, "line_no", LABEL, (F.col("score") > 0.5).cast("smallint").alias("prediction"), "score"), "landed_scores"))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: distinct landed lines against rows of the stored table, and the gap."""
    lines = (read_table(spark, tables_dir, "url_raw").groupBy(SOURCE_FILE)
             .agg(F.count_distinct("line_no").alias("landed_lines")))
    stored = urls(spark, tables_dir).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("stored_rows"))
    both = lines.join(stored, SOURCE_FILE, "full")
    return both.select(
        SOURCE_FILE, F.coalesce("landed_lines", F.lit(0)).alias("landed_lines"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        (F.coalesce("stored_rows", F.lit(0)) - F.coalesce("landed_lines", F.lit(0))).alias("gap")
    ).orderBy(F.abs(F.col("gap")).desc(), SOURCE_FILE)


RECONCILE_COUNTS_SQL = """
WITH l AS (SELECT source_file, count(DISTINCT line_no) AS landed_lines FROM url_raw GROUP BY 1),
s AS (SELECT source_file, count(*) AS stored_rows FROM urls GROUP BY 1)
SELECT coalesce(l.source_file, s.source_file) AS source_file, coalesce(landed_lines, 0) AS landed_lines,
       coalesce(stored_rows, 0) AS stored_rows, coalesce(stored_rows, 0) - coalesce(landed_lines, 0) AS gap
FROM l FULL JOIN s ON l.source_file = s.source_file
"""

