"""Raw-versus-clean comparisons: stacked summaries and record-level joins on the kept id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.numeric import round_half_away
from featurelab.schema import ID, LABEL


def _stack(raw: DataFrame, clean: DataFrame, *aggs) -> DataFrame:
    """One aggregate row per side under a ``dataset`` column, raw first."""
    left = raw.agg(*aggs).select(F.lit("raw").alias("dataset"), "*")
    right = clean.agg(*aggs).select(F.lit("clean").alias("dataset"), "*")
    order = F.when(F.col("dataset") == "raw", 0).otherwise(1)
    return left.unionByName(right).orderBy(order)


def compare_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Mean length, entropy and symbols with the row count of each side."""
    return _stack(raw, clean,
                  round_half_away(F.avg("urllen"), 2).alias("avg_urllen"),
                  round_half_away(F.avg("entropy_url"), 4).alias("avg_entropy"),
                  round_half_away(F.avg("symbolcount_url"), 2).alias("avg_symbols"),
                  F.count(F.lit(1)).alias("total_rows"))


def compare_row_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Row count of each side."""
    return _stack(raw, clean, F.count(F.lit(1)).alias("total_rows"))


def compare_class_balance(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Class counts and the phishing rate (4 decimals) of each side."""
    return _stack(raw, clean,
                  F.count_if(F.col(LABEL) == 1).alias("phishing_count"),
                  F.count_if(F.col(LABEL) == 0).alias("benign_count"),
                  round_half_away(F.avg(F.when(F.col(LABEL) == 1, 1.0).otherwise(0.0)), 4).alias("phishing_rate"))


def compare_feature_means(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Mean length, entropy, symbols and domain tokens of each side."""
    return _stack(raw, clean,
                  round_half_away(F.avg("urllen"), 2).alias("avg_urllen"),
                  round_half_away(F.avg("entropy_url"), 4).alias("avg_entropy"),
                  round_half_away(F.avg("symbolcount_url"), 2).alias("avg_symbols"),
                  round_half_away(F.avg("domain_token_count"), 2).alias("avg_domain_tokens"))


def surviving_rows(raw: DataFrame, clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest clean ids, raw and clean length and entropy side by side.

    Every clean id is a raw one, so the few clean rows are picked before the join.
    """
    r = raw.select(ID, LABEL, F.col("urllen").alias("raw_urllen"), F.col("entropy_url").alias("raw_entropy"))
    c = clean.select(ID, F.col("urllen").alias("clean_urllen"), F.col("entropy_url").alias("clean_entropy"))
    return (r.join(F.broadcast(c.orderBy(ID).limit(n)), ID).orderBy(ID)
            .select(ID, LABEL, "raw_urllen", "clean_urllen", "raw_entropy", "clean_entropy"))


def row_lineage(raw: DataFrame, clean: DataFrame, n: int = 15) -> DataFrame:
    """Raw rows with their clean counterpart if any, removed rows first, then by id; first ``n``.

    The first ``n`` removed rows come from a join on ids alone; the first ``n`` kept ones fill up.
    """
    r = raw.select(ID, LABEL, "urllen")
    c = clean.select(F.col(ID).alias("clean_id"), F.col("urllen").alias("clean_urllen"))
    removed = r.join(clean.select(ID), ID, "left_anti").orderBy(ID).limit(n).select(
        "*", F.lit(None).cast("long").alias("clean_id"), F.lit(None).cast("double").alias("clean_urllen"))
    kept = r.join(F.broadcast(c.orderBy("clean_id").limit(n)), F.col(ID) == F.col("clean_id"))
    return removed.unionByName(kept).orderBy(F.col("clean_id").asc_nulls_first(), ID).limit(n)


def removed_row_count(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw rows whose id has no clean row."""
    gone = raw.select(ID).join(clean.select(ID), ID, "left_anti")
    return gone.agg(F.count(F.lit(1)).alias("rows_removed_by_cleaning"))
