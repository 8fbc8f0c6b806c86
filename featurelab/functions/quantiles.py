"""Exact quantiles that scale: approximate brackets, then an exact pick inside them.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, which does not
survive high-cardinality columns at scale. Here each target rank is first bracketed with
``percentile_approx``. One pass then pre-aggregates the values to (value, count) pairs inside the
bracket and two weighted sentinels (below, above), so a value held by a third of all rows is one
entry. If a bracket still holds more distinct values than ``max_candidates``, it is narrowed with
an equi-depth histogram of the values inside it and the pass repeats. A bracket that misses its
rank (the sketch guarantees it will not) is widened to the full range, so the answer is always
exact. ``percentile(value, p, frequency)`` finally picks the interpolated quantile.

Quantile ``p`` of ``n`` sorted values is the value at 0-based position ``(n - 1) * p``,
interpolated linearly between its neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions.running import running_totals

_NEG = float("-inf")
_POS = float("inf")
_HIST = [i / 64 for i in range(1, 64)]


def _initial_brackets(values: DataFrame, groups: list[str], value: str, probs: list[float], accuracy: int) -> list[dict]:
    margin = 4.0 / accuracy
    edges: list[float] = []
    for p in probs:
        edges += [max(p - margin, 0.0), min(p + margin, 1.0)]
    rows = values.groupBy(*groups).agg(F.count(value).alias("_n"),
                                       F.percentile_approx(value, edges, accuracy).alias("_e")).collect()
    out = []
    for r in rows:
        for k in range(len(probs)):
            out.append({**{g: r[g] for g in groups}, "_n": r["_n"], "_k": k,
                        "_lo": r["_e"][2 * k], "_hi": r["_e"][2 * k + 1]})
    return out


def _bracket_frame(spark, brackets: list[dict], groups: list[str], schema: T.StructType) -> DataFrame:
    fields = [schema[g] for g in groups] + [
        T.StructField("_n", T.LongType()), T.StructField("_k", T.IntegerType()),
        T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType())]
    rows = [tuple(b[g] for g in groups) + (b["_n"], b["_k"], float(b["_lo"]), float(b["_hi"])) for b in brackets]
    return spark.createDataFrame(rows, T.StructType(fields))


def _positions(v: Column) -> Column:
    return F.when(v < F.col("_lo"), F.lit(-1)).when(v > F.col("_hi"), F.lit(1)).otherwise(F.lit(0))


def _ranks(n: int, p: float) -> tuple[int, int]:
    position = (n - 1) * p
    return math.floor(position), math.ceil(position)


def exact_quantiles(long_df: DataFrame, groups: list[str], value: str, probs: list[float],
                    names: list[str] | None = None, accuracy: int = 10000,
                    max_candidates: int = 1_000_000) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``groups``.

    ``long_df`` holds one row per (group, value); NULL and NaN values are ignored, infinities are
    values. Returns the group columns, ``n`` (values counted) and one column per probability
    (``names`` or ``q0, q1, ...``). A quantile that falls between -inf and +inf is NULL. Groups
    without any value are absent. Brackets, histograms and counts reaching the driver are sized
    by the number of groups and probabilities, never by the data.
    """
    names = names or [f"q{k}" for k in range(len(probs))]
    spark = long_df.sparkSession
    v = F.col(value)
    values = long_df.select(*groups, v.cast("double").alias(value)).where(v.isNotNull() & ~F.isnan(v))
    key_schema = values.schema
    brackets = _initial_brackets(values, groups, value, probs, accuracy)
    pre = None
    for attempt in range(8):
        table = F.broadcast(_bracket_frame(spark, brackets, groups, key_schema))  # groups x probabilities rows
        pos = _positions(F.col(value))
        pre = (values.join(table, groups)
               .groupBy(*groups, "_n", "_k", pos.alias("_pos"), F.when(pos == 0, F.col(value)).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c"))
               .persist())
        stats = {tuple([r[g] for g in groups] + [r["_k"]]): r for r in pre.groupBy(*groups, "_k").agg(
            F.sum(F.when(F.col("_pos") == -1, F.col("_c")).otherwise(0)).alias("below"),
            F.sum(F.when(F.col("_pos") == 0, F.col("_c")).otherwise(0)).alias("inside"),
            F.count_if(F.col("_pos") == 0).alias("distinct")).collect()}
        narrow, changed = [], False
        for b in brackets:
            s = stats[tuple([b[g] for g in groups] + [b["_k"]])]
            r0, r1 = _ranks(b["_n"], probs[b["_k"]])
            if not (s["below"] <= r0 and s["below"] + s["inside"] >= r1 + 1):
                b.update(_lo=_NEG, _hi=_POS)
                changed = True
            elif attempt < 5 and s["distinct"] > max_candidates and b["_lo"] < b["_hi"]:
                narrow.append((b, s["below"], s["inside"], r0, r1))
        if narrow:
            _narrow(values, groups, value, narrow, key_schema)
            changed = True
        if not changed:
            break
        pre.unpersist()
    aggs = [F.percentile(F.when(F.col("_k") == k, F.when(F.col("_pos") == -1, F.lit(_NEG))
                                .when(F.col("_pos") == 1, F.lit(_POS)).otherwise(F.col("_v"))),
                         F.lit(p), F.col("_c")).alias(f"_q{k}") for k, p in enumerate(probs)]
    picked = pre.groupBy(*groups, "_n").agg(*aggs)
    out = [F.col(g) for g in groups] + [F.col("_n").alias("n")]
    out += [F.when(~F.isnan(F.col(f"_q{k}")), F.col(f"_q{k}")).alias(name) for k, name in enumerate(names)]
    return picked.select(*out)


def _narrow(values: DataFrame, groups: list[str], value: str, narrow: list, key_schema) -> None:
    """Shrink crowded brackets to the histogram cells around their target ranks."""
    spark = values.sparkSession
    table = F.broadcast(_bracket_frame(spark, [b for b, *_ in narrow], groups, key_schema))
    inside = values.join(table, groups).where(_positions(F.col(value)) == 0)
    hist = {tuple([r[g] for g in groups] + [r["_k"]]): r["_e"] for r in inside.groupBy(*groups, "_k").agg(
        F.percentile_approx(value, _HIST, 10000).alias("_e")).collect()}
    for b, below, count, r0, r1 in narrow:
        edges = [b["_lo"]] + list(hist[tuple([b[g] for g in groups] + [b["_k"]])]) + [b["_hi"]]
        lo_share = (r0 - below) / max(count, 1)
        hi_share = (r1 + 1 - below) / max(count, 1)
        lo_cell = max(0, min(len(edges) - 2, math.floor(lo_share * 64) - 1))
        hi_cell = max(0, min(len(edges) - 2, math.floor(hi_share * 64) + 1))
        b["_lo"], b["_hi"] = edges[lo_cell], edges[hi_cell + 1]


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float], names: list[str], finite_only: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Exact quantiles of many columns at once: ``column``, ``n`` (values counted) and one column per probability.

    One wide pass brackets every rank, a second counts the values below each bracket; only cells inside
    a bracket become rows of their own. Their running totals, which spread over tasks, then show the
    value at each rank. NULL and NaN are ignored; infinities are values unless ``finite_only``. A quantile
    between -inf and +inf is NULL, and columns without values are absent.
    """
    spark, k = df.sparkSession, len(probs)
    schema = T.StructType([T.StructField("column", T.StringType()), T.StructField("n", T.LongType()),
                           *[T.StructField(name, T.DoubleType()) for name in names]])
    if not columns:
        return spark.createDataFrame([], schema)

    def cell(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(F.abs(value) < _POS if finite_only else ~F.isnan(value), value)

    cells = df.select(*[cell(c).alias(f"c{i}") for i, c in enumerate(columns)])
    edges = [edge for p in probs for edge in (max(p - 4.0 / accuracy, 0.0), min(p + 4.0 / accuracy, 1.0))]
    first = cells.agg(*[x for i in range(len(columns)) for x in (
        F.count(f"c{i}").alias(f"n{i}"), F.percentile_approx(f"c{i}", edges, accuracy).alias(f"e{i}"))]).first()
    slots = [(i, j, first[f"e{i}"][2 * j], first[f"e{i}"][2 * j + 1]) for i in range(len(columns)) if first[f"n{i}"] for j in range(k)]
    if not slots:
        return spark.createDataFrame([], schema)
    counts = cells.agg(*[x for at, (i, _, low, high) in enumerate(slots) for x in (
        F.count_if(F.col(f"c{i}") < low).alias(f"below{at}"), F.count_if(F.col(f"c{i}") <= high).alias(f"upto{at}"))]).first()
    wanted, inside = [], []
    for at, (i, j, low, high) in enumerate(slots):
        ranks, below = _ranks(first[f"n{i}"], probs[j]), counts[f"below{at}"]
        if not below <= ranks[0] <= ranks[1] < counts[f"upto{at}"]:  # the bracket missed: take every value
            low, high, below = _NEG, _POS, 0
        wanted.append((at, ranks[0] - below, ranks[1] - below))
        inside.append(F.when(F.col(f"c{i}").between(low, high), F.struct(F.lit(at).alias("slot"), F.col(f"c{i}").alias("value"))))
    near = cells.select(F.inline(F.array_compact(F.array(*inside)))).groupBy("slot", "value").agg(F.count("*").alias("rows"))
    ranked = running_totals(near, ["slot"], "value", ["rows"]).join(F.broadcast(spark.createDataFrame(wanted, "slot int, low long, high long")), "slot")

    def at_rank(rank: str) -> Column:
        return F.max(F.when((F.col("rows_so_far") > F.col(rank)) & (F.col("rows_so_far") - F.col("rows") <= F.col(rank)), F.col("value")))

    found = {r["slot"]: r for r in ranked.groupBy("slot").agg(at_rank("low").alias("low"), at_rank("high").alias("high")).collect()}
    out: dict[int, list] = {}
    for at, (i, j, _, _) in enumerate(slots):
        low, high = found[at]["low"], found[at]["high"]
        position = (first[f"n{i}"] - 1) * probs[j]
        value = low if low == high else low + (high - low) * (position - math.floor(position))
        out.setdefault(i, []).append(None if math.isnan(value) else value)
    return spark.createDataFrame([(columns[i], first[f"n{i}"], *values) for i, values in out.items()], schema)


def unpivot_features(df: DataFrame, features: list[str], keep: list[str] | None = None,
                     name: str = "feature", value: str = "value") -> DataFrame:
    """One row per (row, feature) with the feature name and its value as double."""
    keep = keep or []
    pairs = F.array(*[
        F.struct(F.lit(f).alias(name), F.col(f).cast(T.DoubleType()).alias(value)) for f in features
    ])
    return df.select(*keep, F.inline(pairs))
