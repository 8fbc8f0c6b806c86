"""Find documents that repeat or paraphrase benchmark items, by latent semantic retrieval."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.tables import number_rows
from featurelab.llm.text import plain_words, with_fields

SPACE = 1 << 16  # hashed terms
PASSAGE = 24  # words of a passage
SHORT_PASSAGE = 6  # words of a passage for items that fill less than half of a usual one
RANK = 64
BLOCK = 10_000  # benchmark items searched for in one scan


class Item(NamedTuple):
    """A benchmark item; ``answer`` holds the words that a paraphrase must keep."""

    item_id: object
    words: list[bytes]
    answer: set[bytes]


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64, len(words)) % SPACE


def term_weights(docs: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequency of every hashed term, over all documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(SPACE + 1, np.int64), 0
        for frame in frames:
            for t in frame["text"]:
                total[np.unique(hashed(plain_words(t)))] += 1
            n += len(frame)
        total[SPACE] = n
        at = np.flatnonzero(total)
        yield pd.DataFrame({"term": at, "n": total[at]})

    found = docs.select(F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text")) \
        .mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(SPACE + 1)
    df[found["term"]] = found["n"]
    return np.log((df[SPACE] + 1) / (df[:SPACE] + 1)).astype(np.float32) + 0.1


def passages(terms: np.ndarray, step: int, span: int = PASSAGE) -> np.ndarray:
    """Start of each passage of ``span`` words: one every ``step`` words, and one that ends with the text."""
    last = max(0, len(terms) - span)
    return np.unique(np.append(np.arange(0, last + 1, step), last))


def latent_space(benchmark: DataFrame, text: str, weights: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Term vectors (SPACE x RANK) of a randomised SVD of the benchmark's TF-IDF passages.

    Each round multiplies the passage matrix and its transpose with a random start basis, partition by
    partition, and sums the products; only matrices of this fixed size leave a task.
    """
    basis = np.random.default_rng(5).normal(size=(SPACE, RANK)).astype(np.float32)
    for _ in range(rounds):
        def multiply(frames: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
            total = np.zeros((SPACE, RANK), np.float32)
            for frame in frames:
                for t in frame["text"]:
                    terms = hashed(plain_words(t))
                    for s in passages(terms, PASSAGE // 2):
                        own = terms[s:s + PASSAGE]
                        w = weights[own] / max(1e-9, float(np.linalg.norm(weights[own])))
                        np.add.at(total, own, np.outer(w, w @ basis[own]))
            at = np.flatnonzero(total.any(1))
            yield pd.DataFrame({"term": at, "row": [r.tobytes() for r in total[at]]})

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            total = np.frombuffer(b"".join(rows["row"]), np.float32).reshape(-1, RANK).sum(0)
            return pd.DataFrame({"term": rows["term"].iloc[:1], "row": [total.tobytes()]})

        summed = benchmark.select(F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text")).mapInPandas(
            multiply, "term int, row binary").groupBy("term").applyInPandas(add, "term int, row binary").toPandas()
        product = np.zeros((SPACE, RANK), np.float32)
        if len(summed):
            product[summed["term"]] = np.frombuffer(b"".join(summed["row"]), np.float32).reshape(-1, RANK)
        basis = np.linalg.qr(product)[0] * (np.abs(product).sum(1, keepdims=True) > 0)
    return basis.astype(np.float32)


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = left = (1 << len(a)) - 1
    for word in b:
        if found := left & places.get(word, 0):
            left = ((left + found) | (left - found)) & full
    return len(a) - left.bit_count()


def regions(near: dict[int, float], longest: int, span: int) -> list[tuple[int, int, float]]:
    """(first start, last start, best similarity) of each run of overlapping passages of ``span`` words.

    ``near`` maps starts, in rising order, to similarities. A run longer than ``longest`` words is
    continued in a new region, so that words from far apart don't add up to an item.
    """
    found: list[tuple[int, int, float]] = []
    for start, similarity in near.items():
        if found and start < found[-1][1] + span and start <= found[-1][0] + longest:
            found[-1] = found[-1][0], start, max(found[-1][2], similarity)
        else:
            found.append((start, start, similarity))
    return found


class Searcher:
    """Compares documents with a block of benchmark items, in passages of ``span`` words."""

    def __init__(self, items: list[Item], weights: np.ndarray, vectors: np.ndarray, near: float, copied: float, reworded: float,
                 span: int = PASSAGE):
        self.items, self.weights, self.vectors = items, weights, vectors
        self.near, self.copied, self.reworded, self.span = near, copied, reworded, span
        terms = [hashed(i.words) for i in items]
        self.known = np.zeros(SPACE, bool)
        self.known[np.concatenate(terms)] = True
        starts = [(i, s) for i, t in enumerate(terms) for s in passages(t, span // 2, span)]
        self.owner = np.array([i for i, _ in starts], np.int64)
        self.targets = self.unit(np.stack([self.vectors[terms[i][s:s + span]].sum(0) for i, s in starts]))

    @staticmethod
    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def search(self, words: list[bytes], terms: np.ndarray) -> list[tuple[object, float, float, int, int]]:
        """(item_id, similarity, share, first word, end word) of each item found in a text's words."""
        if not words:
            return []
        mass = self.weights[terms] ** 2
        sums = np.concatenate([[0], np.cumsum(mass)]), np.concatenate([[0], np.cumsum(mass * self.known[terms])])
        starts = passages(terms, max(1, self.span // 4), self.span)
        ends = np.minimum(starts + self.span, len(terms))
        # A passage whose weight lies mostly on words that no item has is near none of them.
        starts = starts[sums[1][ends] - sums[1][starts] >= 0.3 * (sums[0][ends] - sums[0][starts])]
        hits: dict[int, dict[int, float]] = {}
        for i in range(0, len(starts), 128):
            some = starts[i:i + 128]
            inside = np.minimum(some[:, None] + np.arange(self.span), len(terms) - 1)
            near = self.unit(self.vectors[terms[inside]].sum(1)) @ self.targets.T
            for row, target in zip(*np.nonzero(near >= self.near)):
                own, start = hits.setdefault(int(self.owner[target]), {}), int(some[row])
                own[start] = max(own.get(start, 0.0), float(near[row, target]))
        found = []
        for item, own in hits.items():
            item_id, wanted, answer = self.items[item]
            leaks = []
            for start, last, similarity in regions(own, len(wanted), self.span):
                first, end = max(0, start - len(wanted)), min(len(words), last + self.span + len(wanted))
                share = common_words(wanted, words[first:end]) / len(wanted)
                if share >= self.copied or share >= self.reworded and 2 * len(answer.intersection(words[first:end])) > len(answer):
                    leaks.append((share, similarity, first, end))
            if leaks:
                share, similarity, first, end = max(leaks)
                found.append((item_id, similarity, share, first, end))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id",
               item_text: str = "text", answer: str | None = None, near: float = 0.6, copied: float = 0.8,
               reworded: float = 0.5) -> DataFrame:
    """(id, item_id, similarity, share, first_word, end_word): one row per document and item found in it.

    Passages of documents and items meet in a latent space of their TF-IDF weights. Where their
    cosine is at least ``near``, overlapping passages form a region, and the longest common subsequence
    of the item and the words in and around each region decides: a ``copied`` share of the item is a
    leak, and so is a ``reworded`` share that also keeps most of the answer. Without an ``answer``
    column, the item's four rarest words stand for it. Items of fewer than PASSAGE / 2 words are searched
    for in short passages, and only as copies, since few words make no paraphrase. Whole texts are
    searched; the benchmark is taken in blocks of BLOCK items, with one scan of the documents each.
    Null and empty texts and items match nothing. Repeated rows are all found.
    """
    spark = docs.sparkSession
    weights = term_weights(docs, text)
    vectors = latent_space(benchmark, item_text, weights) * weights[:, None]
    rows = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).cast("binary").alias("words"),
                            (F.col(answer) if answer else F.lit(None)).cast("binary").alias("answer"))
    numbered = number_rows(rows, [], ["item", "words"], "n")
    schema = with_fields(docs.select(id_column).crossJoin(benchmark.select(F.col(item_column).alias("item_id"))), [id_column, "item_id"],
                         "similarity double, share double, first_word int, end_word int")
    found = spark.createDataFrame([], schema)
    for start in range(0, max(1, numbered.count()), BLOCK):
        items = []
        for r in numbered.where(F.col("n").between(start, start + BLOCK - 1)).collect():
            words = plain_words(bytes(r.words or b""))
            kept = plain_words(bytes(r.answer)) if r.answer else sorted(set(words), key=lambda w: (-weights[crc32(w) % SPACE], w))[:4]
            if words:
                items.append(Item(r.item, words, set(kept)))
        long = [i for i in items if len(i.words) >= PASSAGE // 2]
        short = [i for i in items if len(i.words) < PASSAGE // 2]
        searchers = spark.sparkContext.broadcast(
            [Searcher(some, weights, vectors, near, copied, least, span)
             for some, least, span in ((long, reworded, PASSAGE), (short, copied, SHORT_PASSAGE)) if some])

        def search(frames: Iterator[pd.DataFrame], searchers=searchers) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = []
                for i, text in zip(frame["id"], frame["text"]):
                    words = plain_words(text)
                    terms = hashed(words)
                    rows += [(i, *hit) for searcher in searchers.value for hit in searcher.search(words, terms)]
                yield pd.DataFrame(rows, columns=schema.names)

        found = found.union(docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
                            .mapInPandas(search, schema))
    return found
