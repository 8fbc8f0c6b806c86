"""Jobs over landed feature lines: header cleaning, label encoding, schema alignment, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import ingest, reports
from featurelab.plans.shared import urls
from featurelab.session import fresh_path
from featurelab.sources.csv import write_single_csv
from featurelab.sources.tables import read_table


def sanitize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed header mapped to its clean column name."""
    return ingest.sanitize_column_names(read_table(spark, tables_dir, "url_raw"))


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text class of each landed line as 1 (phishing), 0 (benign) or NULL."""
    raw = read_table(spark, tables_dir, "url_raw")
    coded = ingest.encode_label(raw.select("source_file", "line_no", F.col("url_type_obf_type")))
    return coded.select("source_file", "line_no", F.col("url_type_obf_type").alias("raw_label"), "label")


ENCODE_LABEL_SQL = """
SELECT source_file, line_no, url_type_obf_type AS raw_label,
       (CASE WHEN url_type_obf_type = 'phishing' THEN 1 WHEN url_type_obf_type = 'benign' THEN 0 END)::SMALLINT AS label
FROM url_raw
"""


def align_to_feature_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed columns against the stored feature schema: kept, missing and extra."""
    raw = read_table(spark, tables_dir, "url_raw")
    return ingest.align_report(spark, raw.columns, urls(spark, tables_dir).columns)


def export_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the two-row class balance sheet as one CSV file and return its rows."""
    sheet = reports.class_balance_export(urls(spark, tables_dir))
    path = write_single_csv(sheet, fresh_path(spark, "class_balance_csv"))
    return spark.read.option("header", True).schema("Class string, Count bigint, Percentage string").csv(path)


EXPORT_CLASS_BALANCE_SQL = """
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 0) AS b, count(*) FILTER (WHERE label = 1) AS p FROM urls)
SELECT 'Benign' AS Class, b AS Count, printf('%.2f%%', sign(100e0 * b / n) * floor(abs(100e0 * b / n) * 100 + 0.5) / 100) AS Percentage FROM t
UNION ALL
SELECT 'Phishing', p, printf('%.2f%%', sign(100e0 * p / n) * floor(abs(100e0 * p / n) * 100 + 0.5) / 100) FROM t
"""
