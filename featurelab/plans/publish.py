"""Publishing the cleaned feature table for readers outside this library."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.functions.numeric import is_infinite
from featurelab.operators.cleaning import filter_valid_labels, sparse_columns
from featurelab.operators.ingest import align_schema
from featurelab.plans.shared import clean_urls, urls
from featurelab.schema import FEATURES, ID, LABEL, LOAD_TIME, SOURCE_FILE, urls_schema
from featurelab.session import lasting_path, wide_rows
from featurelab.sources.csv import read_feature_csv, write_clean_csv
from featurelab.sources.tables import recreate_table, replace_folder, table_stamp, write_snapshot


def _counts(df: DataFrame, dataset: str, features: list[str]) -> DataFrame:
    """Rows, rows per class, and missing and infinite cells of the label and ``features``."""
    columns = [LABEL, *features]

    def cells(test) -> Column:
        return F.coalesce(F.sum(sum(test(F.col(c)).cast("int") for c in columns)), F.lit(0)).cast("bigint")

    return df.agg(F.count("*").alias("row_count"), F.count_if(F.col(LABEL) == 0).alias("benign"),
                  F.count_if(F.col(LABEL) == 1).alias("phishing"), cells(lambda c: c.isNull()).alias("null_cells"),
                  cells(is_infinite).alias("infinite_cells")).select(F.lit(dataset).alias("dataset"), "*")


def publish_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned rows as a table and as a CSV export, read both back and count what they hold.

    The export has a header, the label and the features that aren't too sparse, but no ids. Both lie in
    a lasting place that holds the newest copy alone: a run replaces what the run before published.
    Fails if a copy differs from the cleaned rows in any count.
    """
    raw, clean = urls(spark, tables_dir), clean_urls(spark, tables_dir)
    origin = table_stamp(spark, tables_dir, "urls").origin
    with wide_rows(spark):
        sparse = set(sparse_columns(raw, FEATURES))
        kept = [f for f in FEATURES if f not in sparse]
        table = replace_folder(clean, lasting_path(spark, "clean_urls", origin))
        export = replace_folder(clean.select(LABEL, *kept), lasting_path(spark, "clean_urls_csv", origin), write_clean_csv)
        found = [_counts(raw, "raw", kept), _counts(spark.read.parquet(table), "table", kept),
                 _counts(read_feature_csv(spark, export), "csv", kept)]
        rows = [d.first() for d in found]
        wanted = _counts(clean, "clean", kept).first()
    for row in rows[1:]:
        if row[1:] != wanted[1:]:
            raise ValueError(f"published copy {row} differs from the cleaned rows {wanted}")
    return spark.createDataFrame(rows, found[0].schema)


def _acceptable(rows: DataFrame) -> DataFrame:
    """Rows with an id and a label of 0 or 1; of several rows with the same id only one is taken.

    The repeated ids are written first: only then is it known how few they are, so that whole rows
    needn't be shuffled to meet them.
    """
    valid = filter_valid_labels(rows).where(F.col(ID).isNotNull())
    repeated = rows.sparkSession.read.parquet(write_snapshot(valid.groupBy(ID).count().where("count > 1").select(ID), "repeated_ids"))
    return valid.join(repeated, ID, "left_anti").unionByName(valid.join(repeated, ID, "left_semi").dropDuplicates([ID]))


def rebuild_feature_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the tables ``urls`` and ``clean_urls`` anew under these names, fill both and list them.

    Both have the stored feature schema: id, label, features and load time. The raw one takes the
    rows with an id and a valid label, the clean one the cleaned rows with the time of this run.
    """
    schema = StructType([f for f in urls_schema() if f.name != SOURCE_FILE])
    filled = {"urls": urls(spark, tables_dir), "clean_urls": clean_urls(spark, tables_dir).withColumn(LOAD_TIME, F.current_timestamp())}
    rows = []
    for name, source in filled.items():
        table = recreate_table(spark, name, schema)
        with wide_rows(spark):
            align_schema(_acceptable(source), schema).write.insertInto(table)
        stored = spark.table(table)
        rows.append((name, len(stored.columns), stored.count()))
    return spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")
