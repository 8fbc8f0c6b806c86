"""Landing raw feature files: column-name cleaning, label encoding and schema alignment."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.schema import FEATURES, ID, LABEL, LABEL_TEXT, LOAD_TIME, SOURCE_FILE
from featurelab.session import work_dir
from featurelab.sources.csv import parse_number
from featurelab.sources.tables import hadoop_fs, write_snapshot

# Renames applied after the general cleaning rule.
RENAMES = {"sub_directory_longestwordlength": "subdirectory_longestwordlength"}
# Prefix removed from cleaned names.
DROP_PREFIX = "this_"
RAW_LABEL_COLUMN = "url_type_obf_type"


def sanitize_name(name: str) -> str:
    """Lower-case; characters outside a-z, 0-9 and _ become _; runs of _ collapse; _ trimmed at
    both ends; a leading ``this_`` removed; fixed renames applied."""
    out = re.sub(r"[^a-z0-9_]", "_", name.lower())
    out = re.sub(r"_+", "_", out).strip("_")
    if out.startswith(DROP_PREFIX):
        out = out[len(DROP_PREFIX):]
    return RENAMES.get(out, out)


def sanitize_columns(names: list[str]) -> list[tuple[int, str, str]]:
    """(position, raw name, clean name) per column; two names cleaning to one is an error."""
    mapped = [(i + 1, n, sanitize_name(n)) for i, n in enumerate(names)]
    seen: dict[str, str] = {}
    for _, raw, clean in mapped:
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {raw!r} both clean to {clean!r}")
        seen[clean] = raw
    return mapped


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """The renaming table of a landed table's header."""
    rows = sanitize_columns(df.columns)
    return df.sparkSession.createDataFrame(rows, "position int, raw_name string, clean_name string")


def rename_columns(df: DataFrame) -> DataFrame:
    """Apply the cleaning rule to every column name."""
    return df.toDF(*[clean for _, _, clean in sanitize_columns(df.columns)])


def encode_label(df: DataFrame, column: str = RAW_LABEL_COLUMN, mapping: dict[str, int] | None = None) -> DataFrame:
    """Exact-match text classes to codes; any other text, padded or off-case included, is NULL."""
    mapping = mapping or LABEL_TEXT
    expr = None
    for text, code in mapping.items():
        expr = (F.when if expr is None else expr.when)(F.col(column) == F.lit(text), F.lit(code))
    return df.withColumn(LABEL, expr.cast("smallint"))


def align_report(spark: SparkSession, source_columns: list[str], schema_columns: list[str],
                 label_source: str = RAW_LABEL_COLUMN) -> DataFrame:
    """How landed columns (cleaned names, the text class standing for ``label``) line up with the
    stored schema: one row per name in either, with its schema position and where it occurs."""
    source = [LABEL if c == label_source else c for c in (sanitize_name(n) for n in source_columns)]
    position = {c: i + 1 for i, c in enumerate(schema_columns)}
    names = list(dict.fromkeys(schema_columns + source))
    rows = [(c, position.get(c), c in source, c in position) for c in names]
    return spark.createDataFrame(rows, "column string, position int, in_source boolean, in_schema boolean")


def align_schema(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order; absent ones load as typed NULLs, extras are dropped."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
                       for f in schema.fields])


def assign_row_ids(df: DataFrame, order: list[str], id_col: str = "url_id", start: int = 1) -> DataFrame:
    """Dense ids from ``start`` in the total order of ``order`` (which must not tie).

    Rows are range-partitioned and sorted within partitions; each row's partition and position
    come from ``monotonically_increasing_id``; a small per-partition count table gives each
    partition's offset. The tagged rows are checkpointed to the shared folder so the positions
    stay fixed between counting and numbering, even if an executor is lost. One range shuffle
    and one counting pass, no single-task window.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_pos", F.col("_mid").bitwiseAND((1 << 33) - 1))
    work_dir(spark)
    tagged = tagged.checkpoint()
    counts = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    table = spark.createDataFrame(offsets or [(0, start)], "_pid long, _off long")
    return (tagged.join(F.broadcast(table), "_pid")  # one row per partition
            .withColumn(id_col, F.col("_off") + F.col("_pos"))
            .drop("_mid", "_pid", "_pos", "_off"))


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lines of outside CSV files with a header, as text, with file name, line number and landing time.

    Column names are cleaned. Lines count from 1 after the header, blank ones left out; a file that
    Spark reads in several pieces is numbered through. A file landed when it was last changed, so reading it
    again gives equal rows. Files whose headers differ are an error.
    """
    raw = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    at = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    rows = raw.select(F.col("_metadata.file_name").alias(SOURCE_FILE), F.col("_metadata.file_modification_time").alias("landed_at"),
                      at.alias("_piece"), F.monotonically_increasing_id().alias("_at"),
                      *[F.col(f"`{name}`").alias(clean) for _, name, clean in sanitize_columns(raw.columns)])
    rows = spark.read.schema(rows.schema).parquet(write_snapshot(rows, "landed_csv"))
    before = Window.partitionBy("_piece.file").orderBy("_piece.start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("_piece").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")) \
        .select("_piece", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(pieces, "_piece").withColumn("line_no", F.col("_at") + F.col("_shift")) \
        .select(SOURCE_FILE, "line_no", "landed_at", *rows.columns[4:])


def land_csv(spark: SparkSession, path: str, landing: str) -> DataFrame:
    """Add outside CSV files to the Parquet folder ``landing`` of landed lines; returns all of its lines.

    An existing folder keeps its columns: absent ones are NULL, others are dropped.
    """
    rows = read_landed_csv(spark, path)
    fs, folder = hadoop_fs(spark, landing)
    if fs.exists(folder):
        rows = align_schema(rows, spark.read.parquet(landing).schema)
    rows.write.mode("append").parquet(landing)
    return spark.read.parquet(landing)


def landed_features(raw: DataFrame) -> list[str]:
    """Features of the stored table that a landed table has, by cleaned name."""
    names = {sanitize_name(c) for c in raw.columns}
    return [f for f in FEATURES if f in names]


def typed_lines(raw: DataFrame) -> DataFrame:
    """Landed text lines with the stored table's columns, their line number and class text, not yet numbered.

    Numbers are parsed leniently and features that the feed lacks are NULL. ``reject_reason`` says why
    a line can't be stored: its class is missing or unknown.
    """
    named = encode_label(rename_columns(raw))
    present = landed_features(raw)
    reason = F.when(F.col(RAW_LABEL_COLUMN).isNull(), "class missing").when(F.col(LABEL).isNull(), "class unknown")
    return named.select(
        F.lit(None).cast("long").alias(ID), LABEL,
        *[(parse_number(f) if f in present else F.lit(None).cast("double")).alias(f) for f in FEATURES],
        F.col("landed_at").alias(LOAD_TIME), SOURCE_FILE, "line_no", F.col(RAW_LABEL_COLUMN).alias("raw_label"),
        reason.alias("reject_reason"))


def settle_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no) of ``typed_lines`` and rows settled earlier: its latest landing.

    A line keeps its id when it lands again; accepted lines without one get the next free ids, in
    order of file and line. Copies collapse. A max over a struct led by the landing time is one
    partial aggregation, so the order and number of deliveries don't matter.
    """
    key = [SOURCE_FILE, "line_no"]
    rest = [c for c in lines.columns if c not in (*key, ID, LOAD_TIME)]
    latest = (lines.groupBy(*key).agg(F.max(F.struct(LOAD_TIME, *rest)).alias("_latest"), F.max(ID).alias(ID))
              .select(*key, ID, "_latest.*"))
    latest = lines.sparkSession.read.schema(latest.schema).parquet(write_snapshot(latest, "landed"))
    new = latest.where(F.col(ID).isNull() & F.col("reject_reason").isNull()).select(*key)
    start = (latest.agg(F.max(ID)).first()[0] or 0) + 1
    return (latest.join(assign_row_ids(new, key, "_new", start), key, "left")
            .withColumn(ID, F.coalesce(ID, "_new")).select(*lines.columns))


def constraint_errors(violations: DataFrame) -> list[str]:
    """Rules broken in a constraint report; a load is rejected when any is listed."""
    return [f"{r['rule']}: {r['violations']}" for r in violations.where("violations > 0").collect()]


def select_features(df: DataFrame, include: list[str] | None = None, exclude=("url_id", "inserted_at", "source_file",
                                                                              "label")) -> list[str]:
    """Feature columns present in ``df``: a wish list narrowed to what exists, minus ids and labels."""
    cols = [c for c in (include or df.columns) if c in df.columns]
    return [c for c in cols if c not in exclude]
