"""Mix sources to target weights by Pareto order sampling, in DataFrame operations only.

Every document of a source gets the whole copies that the source's target allows. The remaining
words are drawn as one fixed-size sample: documents are ranked by random odds divided by their odds
of inclusion, and the best ranked are taken until their words fill the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import stored

RANK_PARTS = 4096  # equal parts of the rank's range; only the part in which a sample ends is sorted
LANES = 4  # documents per source and size class that may fill the gap before the last whole document


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) plus the ``target`` of each.

    Weights repeat in code point order of the source, null last. Targets add up to ``share`` of all
    sizes; a source gets at most ``most`` times its size, and what it cannot use goes to the others
    by weight. Sources fill up in order of size over weight, and the highest level reached by the
    rest is the one at which nobody is above the limit, so no rounds are needed.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)) \
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * F.lit(float(share)) - full) / rest
    return weighed.withColumn("level", level).withColumn("level", F.max("level").over(everyone)) \
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: list[float], share: float = 1.5, most: float = 2.0,
                source: str = "source", keep: tuple[str, ...] = ("doc_id",), prefer: Column | None = None,
                seed: int = 7) -> DataFrame:
    """How much of every document a mix of all sources takes.

    Returns ``doc`` (a struct of the ``keep`` columns, so no name can clash), ``size``,
    ``source_size``, ``target`` (both of the document's source) and ``taken``: size times the whole
    copies in the mix. ``prefer`` (positive, over the columns of ``docs``) multiplies a document's
    odds in the sampled part; by default all are alike. The same rows give the same mix, however
    they are partitioned.

    A source misses its target by less than its smallest documents left out. Documents without words
    and null sizes count 0; null sources are one source; repeated rows are rows of their own, and it
    is open which of several equal rows is taken. An empty table gives an empty mix.
    """
    rows = stored(docs.select(
        F.struct(*keep).alias("doc"), F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        (F.lit(1.0) if prefer is None else prefer.cast("double")).alias("prefer"), F.monotonically_increasing_id().alias("row")), "sized")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(targets.withColumn("copies", F.floor(ratio + 1e-9)).withColumn(
        "room", F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size"))), "targets")

    chance = F.greatest(F.lit(1e-15), F.col("room") / F.greatest("source_size", F.lit(1)))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = uniform / (1 - uniform) / (chance / (1 - chance) * F.col("prefer"))
    ranked = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).drop(plan["source"]) \
        .withColumn("rank", odds / (1 + odds)).withColumn("part", F.floor(F.col("rank") * RANK_PARTS))
    ranked = stored(ranked.drop("prefer"), "ranked")
    key = F.struct("rank", "size", "row")

    # The part of the rank's range in which each source's sample ends, then the last document that fits.
    parts = ranked.where("room > 0").groupBy("source", "room", "part").agg(F.sum("size").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    ends = parts.withColumn("before", before).where("before <= room and before + words > room") \
        .select(F.col("source").alias("of"), F.col("part").alias("end"), (F.col("room") - F.col("before")).alias("left"))
    last = ranked.join(ends, ranked["source"].eqNullSafe(ends["of"]) & (F.col("part") == F.col("end"))) \
        .withColumn("sum", F.sum("size").over(Window.partitionBy("of").orderBy("rank", "size", "row").rowsBetween(
            Window.unboundedPreceding, 0))) \
        .groupBy("of", "end", "left").agg(F.max(F.when(F.col("sum") <= F.col("left"), key)).alias("last"),
                                          F.max(F.when(F.col("sum") <= F.col("left"), F.col("sum"))).alias("fits"))
    last = stored(last.select("of", "end", "last", (F.col("left") - F.coalesce("fits", F.lit(0))).alias("gap")), "ends")
    drawn = (F.col("part") < F.col("end")) | ((F.col("part") == F.col("end")) & F.coalesce(key <= F.col("last"), F.lit(False)))

    # The next document is too long for the gap: the best ranked of each size class fill it, long ones first.
    spare = ranked.join(last, ranked["source"].eqNullSafe(last["of"])).where(~drawn & (F.col("size") > 0) & (F.col("size") <= F.col("gap")))
    spare = spare.groupBy("of", "gap", F.floor(F.log2("size")).alias("class"), F.pmod(F.xxhash64("doc"), F.lit(LANES)).alias("lane")) \
        .agg(F.min(key).alias("best"))
    start = F.struct(F.col("gap"), F.array().cast("array<bigint>").alias("rows"))
    filled = F.aggregate(
        F.sort_array(F.collect_list(F.struct("class", "best")), asc=False), start,
        lambda done, x: F.when(x["best"]["size"] <= done["gap"], F.struct(
            (done["gap"] - x["best"]["size"]).alias("gap"), F.array_append(done["rows"], x["best"]["row"]).alias("rows"))).otherwise(done))
    fill = spare.groupBy("of", "gap").agg(filled["rows"].alias("fill")).select(F.col("of").alias("filled"), "fill")
    last = stored(last.join(fill, last["of"].eqNullSafe(fill["filled"]), "left").drop("filled"), "filled")

    extra = F.coalesce(drawn | F.coalesce(F.array_contains("fill", F.col("row")), F.lit(False)), F.lit(False))
    return ranked.join(last, ranked["source"].eqNullSafe(last["of"]), "left").select(
        "doc", "size", "source_size", "target", (F.col("size") * (F.col("copies") + extra.cast("long"))).alias("taken"))
