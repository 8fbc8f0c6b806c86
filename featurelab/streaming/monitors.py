"""Running class balance of the feature table and running confusion counts of deployed models.

Both read a table folder as a file stream, keep their counts in checkpointed streaming state
(so a restart resumes exactly where it stopped, neither dropping nor recounting a file). After
every micro-batch they publish either the complete result or the counts that the batch adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.numeric import label_name, round_half_away
from featurelab.operators.evaluation import CELLS
from featurelab.schema import ID, LABEL
from featurelab.sources.merge import next_version, read_current
from featurelab.sources.tables import hadoop_fs, is_folder, table_path


BATCH_BYTES = 200 << 30  # files that one micro-batch takes, so that a first run over a large table is cut up


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of table ``name`` read as a stream, with the table's schema.

    A table stored as a folder streams every file added to it; a table stored as one file
    streams that file from the table folder.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option(
        "maxBytesPerTrigger", BATCH_BYTES)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_to_end(counts: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Process everything available, resuming from ``checkpoint``, stop, and read the newest complete result."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(next_version(batch.sparkSession, sink))

    counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()
    return read_current(counts.sparkSession, sink, counts.schema)


def add_to_end(rows: DataFrame, keys: list[str], checkpoint: str, sink: str) -> DataFrame:
    """Count everything new per ``keys``, resuming from ``checkpoint``, stop, and add up the counts of all batches.

    Each micro-batch writes its few counts to a folder of its own, which a repeat of the batch replaces.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*keys).agg(F.count("*").alias("count")).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    spark = rows.sparkSession
    rows.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()
    schema = rows.select(*keys, F.lit(0).cast("long").alias("count")).schema
    fs, folder = hadoop_fs(spark, sink)
    counts = spark.read.schema(schema).parquet(sink) if fs.exists(folder) else spark.createDataFrame([], schema)
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def class_counts(rows: DataFrame) -> DataFrame:
    """Streaming rows per label (state: one counter per label)."""
    return rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))


def class_balance_view(counts: DataFrame) -> DataFrame:
    """Label, name, count and percent of all rows from the published counts."""
    total = F.sum("count").over(Window.partitionBy())  # over one row per label
    return (counts.select(F.col(LABEL).cast("smallint"), label_name(LABEL).alias("label_name"),
                          F.col("count").cast("bigint"),
                          round_half_away(F.lit(100.0) * F.col("count") / total, 2).alias("pct"))
            .orderBy(F.col(LABEL).desc()))


def labelled_predictions(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Streaming (model, actual, predicted) of every distinct prediction, once its URL's label is known.

    Both inputs are streams. Repeats are dropped by remembering every distinct row seen, and the join
    remembers both sides, so a label may arrive before or after the predictions.
    """
    seen_once = scores.where(F.col("prediction").isNotNull()).dropDuplicates()
    return seen_once.join(labels.select(ID, F.col(LABEL).alias("actual")), ID).select(
        "model", F.col("actual").cast("smallint").alias("actual"), F.col("prediction").cast("smallint").alias("predicted"))


def full_confusion(counts: DataFrame) -> DataFrame:
    """All four cells per model from published counts, zeros included."""
    cells = F.array(*[F.struct(F.lit(a).cast("smallint").alias("actual"), F.lit(p).cast("smallint").alias("predicted"))
                      for a, p in CELLS])
    grid = counts.select("model").distinct().select("model", F.inline(cells))
    return (grid.join(counts, ["model", "actual", "predicted"], "left")
            .select("model", "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("model", "actual", "predicted"))
