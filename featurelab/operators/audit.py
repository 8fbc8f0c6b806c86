"""Profiling and audit of a feature table: shape, missing values, duplicates, ranges, quartiles.

Each audit is a single wide aggregation or one grouped aggregation, never an action per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.numeric import round_half_away
from featurelab.functions.quantiles import column_quantiles, unpivot_features
from featurelab.schema import FEATURES, ID, LABEL


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("total_records")).select(
        "total_records", F.lit(len(df.columns)).cast("int").alias("total_columns"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """How often each non-NULL value of ``column`` occurs, compared exactly."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("value")))


def null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row of NULL counts; ``columns`` maps output name to column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(name) for name, c in columns.items()])


def _column_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with its non-NULL count, from a single wide aggregation."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                               F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(columns)])
    return wide.select(F.col("_rows").alias("rows"), F.inline(pairs))


def null_report(df: DataFrame) -> DataFrame:
    """Columns with at least one NULL: count and percent of rows (2 decimals), worst first."""
    counts = _column_counts(df, df.columns)
    nulls = F.col("rows") - F.col("non_null")
    return (counts.select(F.col("column"), nulls.alias("null_count"),
                          round_half_away(F.lit(100.0) * nulls / F.col("rows"), 2).alias("null_pct"))
            .where(F.col("null_count") > 0)
            .orderBy(F.col("null_count").desc(), F.col("column")))


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and present-value count of every column."""
    types = dict(df.dtypes)
    counts = _column_counts(df, df.columns)
    type_of = F.element_at(F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))]),
                           F.col("column"))
    return counts.select(F.col("position").cast("int"), "column", type_of.alias("type"), "non_null").orderBy("position")


def duplicate_group_count(df: DataFrame, keys=("urllen", "domain_token_count", "entropy_url",
                                               "symbolcount_url", LABEL)) -> DataFrame:
    """Number of groups on ``keys`` (NULLs grouping together) holding more than one row."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.count_if(F.col("n") > 1).alias("duplicate_rows"))


def duplicate_row_count(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Surplus rows repeating another row on ``columns`` (default label and features), with percent."""
    columns = columns or [LABEL] + FEATURES
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    totals = groups.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    dup = F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")
    return totals.select(dup.alias("duplicate_rows"),
                         round_half_away(F.lit(100.0) * dup / F.col("rows"), 2).alias("duplicate_pct"))


def value_ranges(df: DataFrame) -> DataFrame:
    """Minimum and maximum of length, entropy, domain tokens and symbols."""
    spec = [("urllen", "urllen"), ("entropy_url", "entropy"), ("domain_token_count", "domain_tokens"),
            ("symbolcount_url", "symbols")]
    aggs = []
    for c, name in spec:
        aggs += [F.min(c).alias(f"min_{name}"), F.max(c).alias(f"max_{name}")]
    return df.agg(*aggs)


def describe_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max (4 decimals)."""
    long = unpivot_features(df, columns, name="column", value="value")
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = column_quantiles(df, columns, [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])

    def r(c):
        return round_half_away(F.col(c), 4).alias(c)

    return (moments.join(quart, "column", "left")
            .select("column", "count", r("mean"), r("std"), r("min"), r("q25"), r("q50"), r("q75"), r("max"))
            .orderBy(F.element_at(order, F.col("column"))))


def constraint_violations(df: DataFrame, id_col: str = ID, label_col: str = LABEL,
                          valid_labels=(0, 1)) -> DataFrame:
    """Breaches of the stored table's rules: id present and unique, label present and valid."""
    # One grouped pass by id: NULL ids form one group, so every rule sums over the groups.
    lab = F.col(label_col)
    per_id = df.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lab.isNull()).alias("labnull"),
        F.count_if(lab.isNotNull() & ~lab.isin(*valid_labels)).alias("labbad"))
    both = per_id.agg(
        F.sum(F.when(F.col(id_col).isNull(), F.col("n")).otherwise(0)).alias("idnull"),
        F.sum(F.when(F.col(id_col).isNotNull(), F.col("n") - 1).otherwise(0)).alias("dup"),
        F.sum("labnull").alias("labnull"), F.sum("labbad").alias("labbad"))
    rows = F.array(
        F.struct(F.lit("url_id_null").alias("rule"), F.coalesce(F.col("idnull"), F.lit(0)).cast("bigint").alias("violations")),
        F.struct(F.lit("url_id_duplicate").alias("rule"), F.coalesce(F.col("dup"), F.lit(0)).cast("bigint").alias("violations")),
        F.struct(F.lit("label_null").alias("rule"), F.coalesce(F.col("labnull"), F.lit(0)).cast("bigint").alias("violations")),
        F.struct(F.lit("label_not_0_or_1").alias("rule"), F.coalesce(F.col("labbad"), F.lit(0)).cast("bigint").alias("violations")),
    )
    return both.select(F.inline(rows))


def _side_profile(df: DataFrame, features: list[str]) -> dict:
    """Counts describing one side of a before/after comparison (features not entirely NULL)."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col(LABEL) == 0).alias("benign"),
                   F.count_if(F.col(LABEL) == 1).alias("phishing"),
                   *[F.count(F.col(f)).alias(f) for f in features]).first()
    rows = stats["rows"]
    kept = [f for f in features if stats[f] > 0]
    null_cells = sum(rows - stats[f] for f in kept)
    distinct = df.groupBy(LABEL, *kept).agg(F.count(F.lit(1)).alias("n")).count()
    return {
        "rows": rows, "duplicate_rows": rows - distinct, "columns": len(kept) + 1,
        "null_cells": null_cells, "benign": stats["benign"], "phishing": stats["phishing"],
    }


def cleaning_comparison(raw: DataFrame, clean: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Before/after metrics of cleaning; counts after cleaning are computed, never assumed."""
    features = features or FEATURES
    sides = {name: _side_profile(df, features) for name, df in (("raw", raw), ("clean", clean))}
    metrics = ["rows", "duplicate_rows", "columns", "null_cells", "benign", "phishing"]
    spark = raw.sparkSession
    rows = [(m, float(sides["raw"][m]), float(sides["clean"][m])) for m in metrics]
    table = spark.createDataFrame(rows + [("phishing_pct", 0.0, 0.0)], "metric string, raw double, clean double")
    pct = {k: (100.0 * v["phishing"] / v["rows"]) if v["rows"] else None for k, v in sides.items()}
    return table.select(
        "metric",
        F.when(F.col("metric") == "phishing_pct", round_half_away(F.lit(pct["raw"]).cast("double"), 2)).otherwise(F.col("raw")).alias("raw"),
        F.when(F.col("metric") == "phishing_pct", round_half_away(F.lit(pct["clean"]).cast("double"), 2)).otherwise(F.col("clean")).alias("clean"),
    )


def contradictory_labels(df: DataFrame, features: list[str]) -> DataFrame:
    """Groups of rows equal in all ``features`` (NULL matching NULL) that hold both labels.

    Returns each group's smallest id and its rows per label; rows with other labels don't count.
    """
    groups = df.where(F.col(LABEL).isin(0, 1)).groupBy(*features).agg(
        F.min(ID).alias(ID), F.count_if(F.col(LABEL) == 0).alias("benign"), F.count_if(F.col(LABEL) == 1).alias("phishing"))
    return groups.where("benign > 0 AND phishing > 0").select(ID, "benign", "phishing")
