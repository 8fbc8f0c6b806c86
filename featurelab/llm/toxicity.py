"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.text import map_texts, plain_words

SPACE = 1 << 18  # hashed terms
FACTORS = 4


def features(text: bytes) -> np.ndarray:
    """Distinct hashed terms of a text: its words and, for inflected forms, word beginnings of 5 to 7 bytes."""
    words = set(plain_words(text))
    starts = {b"^" + w[:n] for w in words if len(w) > 5 for n in (5, 6, 7)}
    found = np.fromiter(map(crc32, chain(words, starts)), np.int64, len(words) + len(starts))
    return np.unique(found % SPACE).astype(np.int32)


class FactorizationMachine:
    """Logistic model with a weight per term and, for pairs of terms, the product of their factors."""

    def __init__(self, seed: int = 1):
        self.bias = 0.0
        self.weights = np.zeros(SPACE, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.01, (SPACE, FACTORS)).astype(np.float32)

    def margins(self, terms: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of texts given by their terms end to end, and each text's sum of factors."""
        v = self.factors[terms]
        doc = np.repeat(np.arange(len(lengths)), lengths)
        total = lambda x: np.bincount(doc, x, len(lengths))
        sums = np.stack([total(v[:, f]) for f in range(FACTORS)], axis=1)
        return self.bias + total(self.weights[terms]) + 0.5 * ((sums**2).sum(1) - total((v**2).sum(1))), sums

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.05,
            decay: float = 1e-4, least: float = 3.0) -> FactorizationMachine:
        """Adaptive gradient descent on the log loss.

        Only terms that occur in at least ``least`` texts, and ``least`` standard deviations more or
        less often with label 1 than by chance, get weights and factors; the rest would be learnt by
        heart. Pairs therefore count among terms that each lean one way, such as an insult and a group name.
        """
        if not texts:
            self.factors[:] = 0
            return self
        lengths = np.array([len(t) for t in texts])
        n, toxic, terms = len(texts), labels.sum(), np.concatenate(texts)
        df = np.bincount(terms, minlength=SPACE)
        surprise = np.bincount(terms, np.repeat(labels, lengths), SPACE) - df * toxic / n
        spread = np.sqrt(df * (1 - df / n) * (toxic / n) * (1 - toxic / n)) + 1e-9
        seen = (df >= least) & (np.abs(surprise) >= least * spread)
        self.factors[~seen] = 0
        texts = [t[seen[t]] for t in texts]
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        past_w, past_v = np.full(SPACE, 1e-3, np.float32), np.full((SPACE, FACTORS), 1e-3, np.float32)
        rng = np.random.default_rng(2)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                chosen = order[i:i + batch]
                lengths = np.array([len(texts[j]) for j in chosen])
                terms = np.concatenate([texts[j] for j in chosen])
                margin, sums = self.margins(terms, lengths)
                error = np.repeat(1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen], lengths)
                own, at = np.unique(terms, return_inverse=True)
                slope = np.bincount(at, error, len(own)) + decay * self.weights[own]
                past_w[own] += slope**2
                pulls = error[:, None] * (np.repeat(sums, lengths, axis=0) - self.factors[terms])
                slopes = np.stack([np.bincount(at, pulls[:, f], len(own)) for f in range(FACTORS)], axis=1) + decay * self.factors[own]
                past_v[own] += slopes**2
                self.weights[own] -= rate * slope / np.sqrt(past_w[own])
                self.factors[own] -= 0.2 * rate * slopes / np.sqrt(past_v[own])
        return self

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        margin, _ = self.margins(np.concatenate([*texts, np.zeros(0, np.int32)]).astype(np.int64), lengths)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, learn: Column, id_column: str, text: str, label: str, most: int) -> FactorizationMachine:
    """Fit on at most ``most`` labelled documents, those first in a hash order of their ids.

    A bounded number of rows fits one task. Null labels and labels of absent documents are left out;
    a document labelled twice counts as 1 if any label is 1.
    """
    chosen = labels.where(learn & F.col(label).isNotNull() & F.col(id_column).isNotNull()).groupBy(id_column) \
        .agg(F.max(label).cast("double").alias("y")).orderBy(F.xxhash64(id_column), id_column).limit(most)
    rows = docs.select(id_column, F.col(text).alias("text")).join(F.broadcast(chosen), id_column)
    found = map_texts(rows, "text", ["y"], lambda texts: ((features(t),) for t in texts), "terms array<int>")

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*frames, pd.DataFrame({"y": [], "terms": []})])
        rows = rows.iloc[np.lexsort((rows["terms"].map(lambda t: crc32(np.asarray(t, "<i4").tobytes())), rows["y"]))]
        model = FactorizationMachine().fit([np.asarray(t, np.int64) for t in rows["terms"]], rows["y"].to_numpy(np.float64))
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    made = found.repartition(1).mapInPandas(fit, "model binary").first()
    return pickle.loads(bytes(made.model))


def toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id_column: str = "doc_id", text: str = "text",
             label: str = "toxic", most: int = 20_000, keep: list[str] | None = None) -> DataFrame:
    """(id, other ``keep`` columns, score, predicted) of every document, from its whole text alone.

    ``learn`` chooses the rows of ``labels`` to learn from (see ``train``). ``score`` is the probability
    of label 1; ``predicted`` is 1 from 0.5 on. Null and empty texts get the share of toxic texts;
    without labels every score is 0.5. Repeated rows stay and score alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, learn, id_column, text, label, most))

    def run(texts: Iterable[bytes]) -> Iterable[tuple]:
        return zip(model.value.scores([features(t) for t in texts]).tolist())

    columns = [id_column, *(c for c in keep or [] if c != id_column)]
    return map_texts(docs, text, columns, run, "score double", rows=250) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
