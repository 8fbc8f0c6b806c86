"""Intermediate tables, gapless numbering and connected components for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: a lost executor costs a reread of files, not a recomputation.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, within: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` plus a gapless number from 0 per group of ``within``, in ``order``.

    Rows are range-partitioned and sorted, so a group of any size spreads over many tasks; each
    (partition, group) run then gets its offset from a table of run lengths. Equal rows are
    numbered in any order. ``df`` may be empty; nulls form a group and sort first.
    """
    at, run = f"{name}_at", f"{name}_run"
    placed = stored(
        df.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
        .withColumn(at, F.monotonically_increasing_id()).withColumn(run, F.shiftright(at, 33)), "numbered")
    runs = placed.groupBy(run, *within).agg(F.count("*").alias("n"), F.min(at).alias("first"))
    before = Window.partitionBy(*within).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*[F.col(c).alias(f"r_{c}") for c in (run, *within)],
                       (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    same = F.lit(True)
    for c in (run, *within):
        same = same & F.col(c).eqNullSafe(F.col(f"r_{c}"))
    return placed.join(runs, same).select(*df.columns, (F.col(at) + F.col("shift")).alias(name))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the least node it can reach.

    Alternates two steps until nothing changes: link each node's larger neighbours to its least
    neighbour, then its smaller ones. A star of any size is a grouped minimum and a join. Null
    ends and self-links are ignored.
    """
    a, b = edges.columns[:2]
    links = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u <> v").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")) \
            .select("e.*").where("u <> v").distinct()
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")) \
        .union(links.select("v", "v").distinct())
