"""Cleaning steps of the feature table and the reports that explain them.

The cleaning sequence is: drop sparse columns, remove duplicate rows keeping the first id,
fill missing values with exact column medians, verify numeric types, keep valid labels.
Infinities are values during cleaning; modelling replaces them later (``repair_infinite``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions.numeric import is_infinite, round_half_away
from featurelab.functions.quantiles import column_quantiles
from featurelab.schema import FEATURES, ID, LABEL

SPARSE_THRESHOLD_PCT = 40.0


def sparse_column_report(df: DataFrame, features: list[str] | None = None,
                         threshold_pct: float = SPARSE_THRESHOLD_PCT, with_rows: bool = False) -> DataFrame:
    """Per feature: NULL count, NULL percent (2 decimals) and whether it is strictly above the
    threshold, which marks the column for dropping. One wide aggregation."""
    features = features or FEATURES
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f).isNull()).alias(f) for f in features])
    pairs = F.array(*[F.struct(F.lit(f).alias("column"), F.col(f).alias("null_count")) for f in features])
    pct = round_half_away(F.lit(100.0) * F.col("null_count") / F.col("_rows"), 2)
    out = wide.select("_rows", F.inline(pairs)).select(
        "column", "null_count", pct.alias("null_pct"), F.coalesce(pct > F.lit(threshold_pct), F.lit(False)).alias("dropped"),
        "_rows")
    return out if with_rows else out.drop("_rows")


def sparse_columns(df: DataFrame, features: list[str] | None = None,
                   threshold_pct: float = SPARSE_THRESHOLD_PCT) -> list[str]:
    """Names of the features to drop; the output schema depends on the data, so this acts."""
    report = sparse_column_report(df, features, threshold_pct)
    return [r["column"] for r in report.where("dropped").select("column").collect()]


def null_out(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the columns but empty them, as the stored clean table does for dropped features."""
    return df.withColumns({c: F.lit(None).cast(T.DoubleType()) for c in columns}) if columns else df


def dedup_keep_first(df: DataFrame, columns: list[str], id_col: str = ID) -> DataFrame:
    """One row per group of rows equal on ``columns`` (NULL matching NULL), keeping the smallest id.

    Returns the kept id, ``columns`` and ``copies``. Copies are combined on each partition before the
    shuffle, so a group may hold a third of the table; a plain ``min`` keeps this a hash aggregation.
    """
    return df.groupBy(*columns).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies")) \
        .select(id_col, *columns, "copies")


def feature_medians(df: DataFrame, features: list[str], finite_only: bool = False) -> DataFrame:
    """Exact median of each feature's non-NULL values: (column, n, median).

    With ``finite_only`` infinities are left out; otherwise they count as values, and a median
    falling between -inf and +inf is NULL. Features without values are absent.
    """
    return column_quantiles(df, features, [0.5], ["median"], finite_only)


def collect_medians(df: DataFrame, features: list[str], finite_only: bool = False) -> dict[str, float | None]:
    """The medians as a dict sized by the feature count (NULL for a feature without one)."""
    got = {r["column"]: r["median"] for r in feature_medians(df, features, finite_only).collect()}
    return {f: got.get(f) for f in features}


def features_where(df: DataFrame, features: list[str], predicate) -> list[str]:
    """Features holding at least one cell for which ``predicate(column)`` is true (one aggregation)."""
    if not features:
        return []
    row = df.agg(*[F.count_if(predicate(F.col(f))).alias(f) for f in features]).first()
    return [f for f in features if row[f] > 0]


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace NULLs of each column with its value; a NULL value leaves the column alone."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(T.DoubleType()))
                           for c, v in values.items() if v is not None})


def impute_median_report(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per feature: exact median (infinities counted) and the number of NULLs it fills."""
    features = features or FEATURES
    nulls = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in features])
    pairs = F.array(*[F.struct(F.lit(f).alias("column"), F.col(f).alias("nulls")) for f in features])
    counts = nulls.select(F.inline(pairs))
    medians = feature_medians(df, features).select("column", "median")
    return (counts.join(F.broadcast(medians), "column", "left")
            .select("column", "median",
                    F.when(F.col("median").isNotNull(), F.col("nulls")).otherwise(F.lit(0)).cast("bigint").alias("filled"))
            .orderBy("column"))


def repair_infinite_report(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Features holding any +inf or -inf: the count of such cells and the finite median replacing them."""
    features = features or FEATURES
    infs = df.agg(*[F.count_if(is_infinite(f)).alias(f) for f in features]).first()
    hit = [(f, infs[f]) for f in features if infs[f] > 0]
    counts = df.sparkSession.createDataFrame(hit, "column string, infinite bigint")
    if not hit:
        return counts.withColumn("finite_median", F.lit(None).cast("double"))
    medians = feature_medians(df, [f for f, _ in hit], finite_only=True).select(
        "column", F.col("median").alias("finite_median"))
    return counts.join(F.broadcast(medians), "column", "left").orderBy("column")


def repair_infinite(df: DataFrame, features: list[str], medians: dict[str, float | None] | None = None) -> DataFrame:
    """Replace each +inf and -inf with the median of that feature's finite values."""
    if medians is None:
        medians = collect_medians(df, features_where(df, features, is_infinite), finite_only=True)
    return df.withColumns({
        f: F.when(is_infinite(f), F.lit(medians.get(f)).cast(T.DoubleType())).otherwise(F.col(f))
        for f in features
    })


def zero_variance_columns(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Features whose non-NULL values are all equal, with that value (NULL for an empty feature).

    ``min == max`` in one wide aggregation is exact, unlike a floating-point variance test.
    """
    features = features or FEATURES
    wide = df.agg(*[x for f in features for x in (F.min(f).alias(f"{f}__lo"), F.max(f).alias(f"{f}__hi"))])
    pairs = F.array(*[F.struct(F.lit(f).alias("column"), F.col(f"{f}__lo").alias("lo"), F.col(f"{f}__hi").alias("hi"))
                      for f in features])
    return (wide.select(F.inline(pairs))
            .where(F.col("lo").isNull() | (F.col("lo") == F.col("hi")))
            .select("column", F.col("lo").alias("value")).orderBy("column"))


def coerce_numeric(df: DataFrame, features: list[str]) -> DataFrame:
    """Cast features to double; unparsable text becomes NULL."""
    return df.withColumns({f: F.col(f).try_cast(T.DoubleType()) for f in features})


def filter_valid_labels(df: DataFrame, valid=(0, 1), label_col: str = LABEL) -> DataFrame:
    """Keep rows whose label is one of ``valid`` (a NULL label is dropped)."""
    return df.where(F.col(label_col).isin(*valid))


def finish_cleaning(deduped: DataFrame, kept: list[str], medians: dict[str, float | None]) -> DataFrame:
    """The steps after de-duplication that look at one row at a time: fill gaps, check types and labels."""
    return filter_valid_labels(coerce_numeric(fill_with(deduped, medians), kept))


def clean_feature_table(raw: DataFrame, store, features: list[str] | None = None,
                        threshold_pct: float = SPARSE_THRESHOLD_PCT) -> tuple[DataFrame, list[str], dict[str, float | None], list[dict]]:
    """Run the cleaning steps on ``raw`` and write its rows once.

    Returns the stored rows without duplicates, the kept features, the medians that fill their gaps and
    one log entry per step; ``finish_cleaning`` of the first three is the clean table. It has the id,
    the label and the features, keeps the raw id of each surviving row (the first of its copies), so
    that raw and clean rows can be compared, and holds dropped features as empty columns. ``store``
    writes a DataFrame and returns the copy to read.
    """
    features = features or FEATURES
    # One pass gives the row count, the sparse columns and those with gaps; a gap survives in one of its row's copies.
    collected = sparse_column_report(raw, features, threshold_pct, with_rows=True).collect()
    rows_in = collected[0]["_rows"] if collected else 0
    dropped = [r["column"] for r in collected if r["dropped"]]
    kept = [f for f in features if f not in dropped]
    log = [{"operation": "drop_sparse_columns", "rows_before": rows_in, "rows_after": rows_in,
            "detail": f"Dropped columns with >{threshold_pct:g}% nulls: {dropped}"}]

    deduped = store(dedup_keep_first(null_out(raw, dropped), [LABEL] + features).drop("copies"))
    counts = deduped.agg(F.count("*").alias("rows"), F.count_if(F.col(LABEL).isin(0, 1)).alias("valid")).first()
    rows = counts["rows"]
    log.append({"operation": "remove_duplicates", "rows_before": rows_in, "rows_after": rows,
                "detail": f"Removed {rows_in - rows} exact duplicate rows (label and features)"})

    gaps = {r["column"] for r in collected if r["null_count"]}
    medians = collect_medians(deduped, [f for f in kept if f in gaps])
    shown = {k: (round(v, 4) if v is not None else None) for k, v in medians.items()}
    log += [{"operation": "median_imputation", "rows_before": rows, "rows_after": rows, "detail": f"Filled nulls with column medians: {shown}"},
            {"operation": "dtype_verification", "rows_before": rows, "rows_after": rows,
             "detail": "Features cast to double; unparsable values become NULL"},
            {"operation": "label_integrity_check", "rows_before": rows, "rows_after": counts["valid"], "detail": "Kept labels in {0, 1}"}]
    for step in log:
        step["rows_affected"] = step["rows_before"] - step["rows_after"]
    return deduped, kept, medians, log
