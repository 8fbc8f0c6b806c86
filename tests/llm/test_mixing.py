"""Source targets against a filling in rounds; samples against their targets and chances."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.llm import mixing


def filled(sizes, weights, share, most):
    """Targets by handing out the excess again until nobody is above the limit."""
    target, total, free = {}, share * sum(sizes.values()), dict(weights)
    while free:
        level = (total - sum(target.values())) / sum(free.values())
        over = {s for s, w in free.items() if w * level > most * sizes[s]}
        target |= {s: most * sizes[s] for s in over} if over else {s: w * level for s, w in free.items()}
        free = {s: w for s, w in free.items() if over and s not in over}
    return target


def test_targets_equal_a_filling_in_rounds(spark):
    rng = np.random.default_rng(2)
    for n in (1, 2, 7, 40):
        sizes = {f"s{i}": int(x) for i, x in enumerate(rng.lognormal(5, 2, n))} | {None: 50, "": 0}
        order = sorted(s for s in sizes if s is not None) + [None]
        want = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(frame, [3, 1, 2], 1.5, 2).collect()}
        assert got == pytest.approx(want)


def mix(docs, **options):
    return [(r.doc, r.size, r.source_size, r.target, r.taken) for r in mixing.mix_sources(docs, F.col("words"), [3, 1, 2], **options).collect()]


def test_sources_come_near_their_targets_in_whole_copies(spark):
    rng = np.random.default_rng(8)
    source = [None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 7}" for i in range(4000)]
    rows = [(i, s, int(x)) for i, (s, x) in enumerate(zip(source, rng.lognormal(4, 1.5, 4000)))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    got = mix(docs.repartition(3))
    assert len(got) == 4000 and all(taken in (0, size, 2 * size) for _, size, _, _, taken in got)
    taken, targets = defaultdict(int), {}
    for doc, _, total, target, words in got:
        taken[source[doc.doc_id]] += words
        targets[source[doc.doc_id]] = target
        assert target <= 2 * total
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in targets.items())
    assert sorted(got, key=str) == sorted(mix(docs.repartition(7)), key=str)


def test_preferred_documents_are_drawn_more_often(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("liked"), F.lit("a").alias("source"), F.lit(10).alias("words"))
    got = mix(docs, share=0.5, prefer=F.when(F.col("liked") == 1, 4.0).otherwise(1.0), keep=("doc_id", "liked"))
    drawn = [sum(taken > 0 for doc, *_, taken in got if doc.liked == side) for side in (0, 1)]
    # Odds four times as high, half of all drawn: one third and two thirds.
    assert sum(drawn) == 3000 and drawn[1] == pytest.approx(2000, abs=120)


def test_odd_sizes_repeats_and_clashing_names(spark):
    rows = [(1, "a", 5, 1), (1, "a", 5, 1), (None, None, None, 2), (2, "b", 0, 3), (3, "a", 10**7, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long, target int")
    got = mix(docs, keep=("doc_id", "target"))
    assert sorted(doc.target for doc, *_ in got) == [1, 1, 2, 3, 4]
    assert {taken for _, size, _, _, taken in got if not size} == {0}
    assert mix(docs.limit(0)) == [] and {r[4] for r in mix(docs.where("coalesce(words, 0) = 0"))} == {0}
