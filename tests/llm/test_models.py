"""Scoring, toxicity, quality and resampling against brute force and on made-up labelled rows."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from corpus_rows import PROSE, fold, fold_column
from pyspark.sql import functions as F

from featurelab.llm import importance, ppm, quality, toxicity


def test_base_score_and_counts(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    split = lambda t: (t or "").encode().lower().split() + [ppm.END]
    seen = Counter(w for r in rows if r.doc_id is not None and fold(r.doc_id, 7) != 2 for w in split(r.text))
    n, v = sum(seen.values()), len(seen)
    got = ppm.score_texts(odd_docs, fold_column(7) != 2).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert len(got) == len(rows)
    for r in got:
        words = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), n)
        assert r.base_score == pytest.approx(sum(log10((seen[w] + 1) / (n + v + 1)) for w in words))
        assert -1e6 < r.score < 0


def test_trie_probabilities_sum_to_one(spark):
    words = {b"banana": 3, b"band": 2, b"nab": 1}
    steps = Counter()
    for word, times in words.items():
        for step in ppm.byte_steps([word + b" "], 5).tolist():
            steps[step] += times
    contexts = {s >> 8 for s in steps} | {int.from_bytes(c) for c in (b"bazan", b"xx an", b"\xff\xfe\xfd\xfc\xfb")}
    rows = [(c << 8 | b, steps[c << 8 | b]) for c in contexts for b in range(256)]
    total = Counter()
    for r in ppm.step_prices(spark.createDataFrame(rows, "step long, total long"), 5, 0.3).collect():
        total[r.step >> 8] += 10**r.price
    assert set(total) == contexts
    assert all(t == pytest.approx(1) for t in total.values())


def brute_score(line, seen, order, discount):
    """Log10 probability of a line, byte by byte; ``seen`` maps contexts to counts of their next bytes."""
    line, score = b"\n" * (order - 1) + b" " + line, 0.0
    for at in range(order, len(line)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {b: n for b, n in seen.get(line[at - length:at], {}).items() if b not in excluded}
            if line[at] in counts:
                score += log10((counts[line[at]] - discount) / sum(counts.values()))
                break
            if counts:
                score += log10(discount * len(counts) / sum(counts.values()))
            excluded |= set(counts)
        else:
            score -= log10(256 - len(excluded))
    return score


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_equal_a_plain_model(spark, odd_docs, order):
    docs = odd_docs.union(spark.createDataFrame([(50, "the queen sang zzz to 漢 dogs", "", 0, 0.0)], odd_docs.schema))
    learn = F.col("doc_id") % 5 != 0
    rows = docs.select("doc_id", "text", learn.alias("learn")).collect()
    lines = {r.doc_id: b" ".join((r.text or "").encode().lower().split() + [ppm.END]) for r in rows}
    seen = {}
    for line in (lines[r.doc_id] for r in rows if r.learn):
        line = b"\n" * (order - 1) + b" " + line
        for at in range(order, len(line)):
            for length in range(order + 1):
                seen.setdefault(line[at - length:at], Counter())[line[at]] += 1
    got = ppm.score_texts(docs, learn, order=order).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.score == pytest.approx(brute_score(lines[r.doc_id], seen, order, 0.3))


def test_scoring_without_training_rows(odd_docs, no_docs):
    got = ppm.score_texts(odd_docs, F.lit(False)).collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 and r.score < 0 for r in got)
    assert ppm.score_texts(no_docs, F.lit(True)).count() == 0


def test_word_order_counts(spark):
    """Made-up texts: a copied passage is likelier than the same words in another order."""
    words = PROSE.split()
    shuffled = np.random.default_rng(6).permutation(words).tolist()
    rows = [(i, PROSE) for i in range(20)] + [(100, PROSE), (101, " ".join(shuffled))]
    got = {r.doc_id: r for r in ppm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)
    assert got[100].score > got[101].score + 5


def toxic_rows(spark):
    """Made-up texts in which an insult with a group name is toxic and either alone is not."""
    rng = np.random.default_rng(0)
    rows = []
    for i in range(1600):
        words = [f"w{n}" for n in rng.integers(0, 300, 12)]
        insult, group = i % 2, i // 2 % 2
        words += ["insultword"] * insult + ["groupname"] * group
        rows.append((i, " ".join(rng.permutation(words).tolist()), insult & group))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_pairs_of_terms_are_learnt(spark):
    rows = toxic_rows(spark)
    got = toxicity.toxicity(rows, rows, F.col("doc_id") % 5 != 0).join(rows.select("doc_id", "toxic"), "doc_id").where("doc_id % 5 = 0").collect()
    assert np.mean([r.predicted == r.toxic for r in got]) > 0.95


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1), (3, 0), (6, None), (None, 1), (99, 1), (1, 0)], "doc_id long, toxic int")
    got = toxicity.toxicity(odd_docs, labels, F.lit(True)).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in toxicity.toxicity(odd_docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert toxicity.toxicity(no_docs, labels, F.lit(True)).count() == 0


def brute_measures(text):
    words = text.encode().split()
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(odd_docs, no_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got = quality.judge_quality(odd_docs).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(texts[r.doc_id])
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(no_docs).count() == 0


def test_rules_keep_prose_and_reject_each_kind_of_junk(spark):
    rng = np.random.default_rng(1)
    words = PROSE.split()
    prose = [" ".join(rng.choice(words, 60)) for _ in range(200)]
    junk = [" | ".join(rng.choice(words, 60)) for _ in range(15)] + [" ".join(rng.choice(words, 60)).upper() for _ in range(15)]
    rows = [(i, t) for i, t in enumerate(prose + junk)]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()}
    assert kept == set(range(200))


def test_resampling_prefers_the_target(spark, odd_docs, no_docs):
    rows = [(i, " ".join(f"{'good' if i % 2 else 'bad'}{(i * k) % 17}" for k in range(30)), i % 4 == 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean")
    got = importance.resample(docs, F.col("wanted"), 0.25).collect()
    kept = [r.doc_id for r in got if r.kept]
    assert len(got) == 400 and len(kept) == 100 and all(i % 2 for i in kept)
    assert sum(r.kept for r in importance.resample(odd_docs, F.lit(None).cast("boolean"), 0.5).collect()) == (odd_docs.count() + 1) // 2
    assert importance.resample(no_docs, F.lit(True), 0.5).count() == 0
