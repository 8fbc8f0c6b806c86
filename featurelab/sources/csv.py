"""CSV input and output of feature files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\r\x0b\x0c"
# A plain decimal, with sign and exponent allowed, or an infinity in any case.
NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"


def parse_number(c: str):
    """Lenient text-to-double: padding trimmed, inf/Infinity spellings kept, all other text NULL."""
    text = F.btrim(F.col(c), F.lit(WHITE_SPACE))
    return F.when(text.rlike(NUMBER), text.try_cast(T.DoubleType()))


def read_feature_csv(spark: SparkSession, path: str, label_column: str | None = None) -> DataFrame:
    """Read feature CSV files with a header: every field as text, then numbers cast leniently.

    Reading as text avoids the CSV reader's own number parsing, which turns ``inf`` into NULL and
    keeps ``NaN`` as a value; here infinities stay values and every missing spelling is NULL.
    The label column, if named, stays text.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(*[F.col(c) if c == label_column else parse_number(c).alias(c) for c in raw.columns])


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write a small result as one CSV file with a header and no index column."""
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_clean_csv(df: DataFrame, path: str) -> str:
    """Write clean rows with a header: a folder of part files, one per partition."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path
