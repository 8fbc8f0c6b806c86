"""Token groups of two tokenizers against a plain walk over the offsets of whole texts."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from featurelab.llm import alignment

# Made-up fragments: white space of many kinds, marks, special strings and characters that one side may change.
FRAGMENTS = [" ", "  ", "\n", "\t", "\r", "\r\n", "\xa0", "\x1c", "　", "▁", "ab", "Foo", "é", "'s", "12", "!!", ").", "😀",
             "\x00", "<s>", "<|endoftext|>", "漢字", "ﬁ", ";", "the", " of"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def walked(files):
    """Groups of a whole text as [(left ids, right ids)], or None where a side changes the text."""
    own = alignment.Aligner(*files)

    def walk(text):
        left, right = own.left.encode(" " + text, add_special_tokens=False).ids, own.right.encode(text)
        sides = [(left, own.left_bytes), (right, own.right_bytes)]
        if not text or any(b"".join(table[i] for i in ids) != (" " + text).encode() for ids, table in sides):
            return None
        ends = [list(accumulate(len(table[i]) for i in ids)) for ids, table in sides]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        return [tuple(tuple(i for i, e in zip(ids, end) if before < e <= cut) for (ids, _), end in zip(sides, ends))
                for before, cut in zip([0, *cuts], cuts)]

    return walk


def test_pointers_meet_at_the_last_token_of_a_group():
    rng = np.random.default_rng(3)
    for _ in range(200):
        total = int(rng.integers(1, 60))
        ends = [np.append(np.flatnonzero(rng.random(total - 1) < 0.4) + 1, total) for _ in range(2)]
        common = np.intersect1d(*ends)
        for end, group in zip(ends, alignment.group_ends(*[np.diff(e, prepend=0) for e in ends])):
            assert group.tolist() == np.searchsorted(common, end).tolist()


def test_groups_and_link_counts_equal_those_of_whole_texts(spark, files, walked):
    rng = random.Random(5)
    texts = [None, ""] + ["".join(rng.choices(FRAGMENTS[i % 3 * 3:], k=rng.randint(1, 9))) for i in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    aligned = alignment.align_tokens(docs, *files)
    size = alignment.aligner(*files).right.get_piece_size()
    pairs = {r.doc.doc_id: list(r.links) for r in aligned.collect()}
    got = {r.doc.doc_id: r for r in alignment.weigh_links(aligned, size).collect()}
    want = {i: walked(t) if t else None for i, t in enumerate(texts)}
    assert sum(w is not None for w in want.values()) > 300 and sum(w is None for w in want.values()) > 50
    links = {i: [(a[-1], b[-1]) for a, b in w or []] for i, w in want.items()}
    count = Counter(link for found in links.values() for link in found)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    for i, w in want.items():
        row = got[i]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in w or [])
        assert (row.n_left, row.n_right) == tuple(sum(len(g[side]) for g in w or []) for side in (0, 1))
        assert pairs[i] == [a * size + b for a, b in links[i]]
        assert row.count_sum == sum(count[link] for link in links[i])
        assert row.n_best == sum(count[link] == best[link[1]] for link in links[i])


def test_words_are_learnt_again_when_the_store_is_full(files, monkeypatch):
    texts = [b"one two three", b"four five", b"one five six", b"\xff broken"]
    whole = [list(map(str, r)) for r in alignment.Aligner(*files).texts(texts)]
    monkeypatch.setattr(alignment, "CACHED_WORDS", 2)
    small = alignment.Aligner(*files)
    assert [list(map(str, r)) for t in texts for r in small.texts([t])] == whole
    assert whole[-1][:3] == ["0", "0", ""]


def test_odd_rows_and_clashing_names(odd_docs, no_docs, files):
    aligned = alignment.align_tokens(odd_docs.withColumn("links", odd_docs["total"]), *files, keep=("doc_id", "links", "bits"))
    got = alignment.weigh_links(aligned, 32000).collect()
    assert len(got) == odd_docs.count() and {r.doc.bits for r in got} == {"x", None}
    assert {r.n_left for r in got if r.doc.doc_id in (0, 1)} == {0}
    assert alignment.weigh_links(alignment.align_tokens(no_docs, *files), 32000).count() == 0
