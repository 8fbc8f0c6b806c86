"""Near-duplicates, shards and benchmark leaks against brute force."""

from collections import Counter

import numpy as np
from corpus_rows import PROSE

from featurelab.llm import decontaminate, shards, simhash, tables


def roots(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    rng = np.random.default_rng(4)
    bits = []
    for base in rng.integers(-2**63, 2**63 - 1, 60).tolist():
        for _ in range(8):
            bits.append(base ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False)))
    bits = sorted(set(bits))
    close = [(a, b) for i, a in enumerate(bits) for b in bits[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    assert [simhash.equal_blocks(n, 4) for n in (10**6, 10**9, 10**11)] == [2, 3, 4]
    for crowd, mates in ((simhash.CROWD, simhash.MATES), (3, simhash.MATES), (simhash.CROWD, 2**-20)):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        found = tables.components(simhash.links(frame, 4, mates)).collect()
        assert {r.node: r.root for r in found} == {n: r for n, r in roots(bits, close).items() if n in {x for p in close for x in p}}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    group = {r.doc_id: r.component_id for r in got}
    assert group[3] == group[4] == group[5 - 1] == 3 and group[0] == group[1] == group[2] == 0
    assert {r.bits for r in got if r.doc_id in (0, 1, 2)} == {0}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_numbers_are_gapless_within_groups(spark):
    rows = spark.createDataFrame([(i % 3 or None, i) for i in range(100)], "g int, v int").repartition(5)
    got = tables.number_rows(rows, ["g"], ["v"], "n").collect()
    for g in (None, 1, 2):
        own = sorted((r.v, r.n) for r in got if r.g == g)
        assert [n for _, n in own] == list(range(len(own)))


def test_shards_are_even_and_keep_groups_together(spark, odd_docs, no_docs):
    rows = [(i, i // 4 if i < 600 else None if i < 900 else 7777) for i in range(1203)]
    docs = spark.createDataFrame(rows, "doc_id long, link long")
    got = shards.balanced_shards(docs, ["doc_id"], "link", 10).collect()
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(10)) and set(sizes.values()) == {120, 121}
    for s, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    home = {r.doc_id: r.shard for r in got}
    assert sum(len({home[i + k] for k in range(4)}) > 1 for i in range(0, 600, 4)) <= 15
    assert shards.balanced_shards(odd_docs, ["doc_id"], "text", 4).count() == odd_docs.count()
    assert shards.balanced_shards(no_docs, ["doc_id"], "text", 4).count() == 0


def test_groups_that_fit_a_shard_stay_whole(spark):
    sizes = [90, 80, 70, 60, 60, 50, 45, 40, 35, 30, 3, 3, 3]
    links = [g for g, size in enumerate(sizes) for _ in range(size)]
    docs = spark.createDataFrame(list(enumerate(links + [None] * (1000 - len(links)))), "doc_id long, link long")
    for frame, shards_, whole in ((docs, 10, range(10)), (docs.where("link >= 10 or doc_id >= 900"), 5, range(10, 13))):
        got = shards.balanced_shards(frame, ["doc_id", "link"], "link", shards_).collect()
        held = Counter(r.shard for r in got)
        assert len(got) == frame.count() and len(held) == shards_ and max(held.values()) - min(held.values()) <= 1
        assert all(len({r.shard for r in got if r.link == g}) == 1 for g in whole)


def test_copied_and_reworded_items_are_found(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 6))
    items = [[word() for _ in range(30)] for _ in range(40)]
    filler = lambda n: [word() for _ in range(n)]
    changed = [w if i % 7 else word() for i, w in enumerate(items[1])]
    docs = [filler(300) + items[0] + filler(200), filler(50) + changed + filler(50), filler(400), items[2][:8] + filler(300), None]
    rows = [(i, None if d is None else " ".join(d)) for i, d in enumerate(docs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame, benchmark).collect()} == {(0, 0), (1, 1)}
    one = spark.createDataFrame([(1, PROSE)], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.find_leaks(odd_docs, one).collect()} == {3, 4, 5, 10}
    assert decontaminate.find_leaks(no_docs, benchmark).count() == 0
    assert decontaminate.find_leaks(frame, benchmark.limit(0)).count() == 0


def test_a_nearer_passage_does_not_hide_a_leak(spark):
    """Made-up words: an item's words in reverse order are nearer to it than its changed copy further on."""
    rng = np.random.default_rng(7)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 6))
    items = [[word() for _ in range(30)] for _ in range(40)]
    changed = [w if i % 7 else word() for i, w in enumerate(items[1])]
    filler = lambda: [word() for _ in range(198)]
    turned = items[1][::-1]
    docs = [filler() + turned + filler() + changed + filler(), filler() + turned + filler(), *[filler() for _ in range(30)]]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = decontaminate.find_leaks(frame, benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(0, 1)] and got[0].first_word <= 430 and got[0].end_word >= 460


def test_short_items_are_found_amid_other_words(spark):
    """Made-up words: copies of items of 5 to 11 words, each among words that no item has."""
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 6))
    items = [[word() for _ in range(5 + i % 7)] for i in range(60)]
    filler = lambda n: [word() for _ in range(n)]
    docs = [filler(int(rng.integers(0, 90))) + item + filler(80) for item in items[:40]]
    docs += [filler(40) + item[:len(item) // 2] + filler(40) for item in items]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame, benchmark).collect()} == {(i, i) for i in range(40)}


def test_longest_common_subsequence():
    def table(a, b):
        best = [0] * (len(b) + 1)
        for x in a:
            row = [0]
            for j, y in enumerate(b):
                row.append(best[j] + 1 if x == y else max(best[j + 1], row[j]))
            best = row
        return best[-1]

    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = ([bytes([x]) for x in rng.integers(0, 5, rng.integers(0, 30))] for _ in range(2))
        assert decontaminate.common_words(a, b) == table(a, b)
