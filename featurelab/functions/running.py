"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.sources.tables import write_snapshot


def running_totals(df: DataFrame, groups: list[str], order: str, sums: list[str]) -> DataFrame:
    """``df`` plus, for each column of ``sums``, ``<column>_so_far``: its total up to and including the row.

    Rows run by ``order`` within each group and must not tie. They are range-partitioned, so a group
    of any size spreads over many tasks; each partition's part of a group then starts from the total
    of the parts before it. The placed rows are written to the shared folder, which fixes the parts.
    """
    placed = (df.repartitionByRange(*groups, order).sortWithinPartitions(*groups, order)
              .withColumn("_part", F.spark_partition_id()))
    placed = df.sparkSession.read.schema(placed.schema).parquet(write_snapshot(placed, "running"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*groups, "_part").agg(*[F.sum(c).alias(c) for c in sums]).select(
        *groups, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums])
    inside = Window.partitionBy(*groups, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(parts, [*groups, "_part"]).select(
        *df.columns, *[(F.sum(c).over(inside) + F.col(f"_before_{c}")).alias(f"{c}_so_far") for c in sums])
