"""Importance resampling: draw the documents that look most like a target corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.tables import number_rows, stored
from featurelab.llm.text import map_texts

BUCKETS = 10_000  # hashed words and word pairs


def grams(text: bytes) -> np.ndarray:
    """Bucket of each word and each pair of neighbouring words."""
    words = text.lower().split()
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    pairs = (hashes[:-1] * 1_000_003 ^ hashes[1:]) * 0x9E3779B1 >> 16
    return np.concatenate([hashes, pairs]) % BUCKETS


def bucket_counts(docs: DataFrame, text: str, target: str) -> np.ndarray:
    """Counts of every bucket over all documents (row 0) and over those where ``target`` holds (row 1)."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BUCKETS), np.int64)
        for frame in frames:
            for t, wanted in zip(frame["text"], frame["target"]):
                own = np.bincount(grams(t), minlength=BUCKETS)
                total[0] += own
                if wanted:
                    total[1] += own
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "raw": total[0], "target": total[1]})

    rows = docs.select(F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"), F.col(target).alias("target"))
    found = rows.mapInPandas(count, "bucket int, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect()
    table = np.zeros((2, BUCKETS))
    for r in found:
        table[:, r.bucket] = r.raw, r.target
    return table


def resample(docs: DataFrame, target: Column, share: float, id_column: str = "doc_id", text: str = "text",
             seed: int = 0) -> DataFrame:
    """(id, log_weight, draw, kept) of every document; ``kept`` marks the sample of ``share`` of all rows.

    ``log_weight`` is the log ratio of the text's probability under two models of hashed words and
    word pairs: one of the documents where ``target`` holds, one of all documents. Adding Gumbel
    noise and keeping the largest sums draws without replacement in proportion to the weights. The
    noise depends on ``seed``, id and text, so a rerun draws the same. The sample has exactly
    ceil(share * rows) rows, ties broken at random. Null and empty texts have weight 1; without
    target documents all weights are 1 and the draw is uniform.
    """
    rows = docs.select(F.col(id_column), F.col(text).alias("text"), F.coalesce(target, F.lit(False)).alias("target"))
    counts = bucket_counts(rows, "text", "target")
    odds = np.diff(np.log((counts + 1) / (counts.sum(1, keepdims=True) + BUCKETS)), axis=0)[0] if counts[1].any() else np.zeros(BUCKETS)

    def weigh(texts: Iterable[bytes]) -> Iterable[tuple]:
        return ((float(odds[grams(t)].sum()),) for t in texts)

    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, "noise"), 11) + 0.5) / F.lit(float(1 << 53))
    weighed = map_texts(rows.withColumn("noise", F.xxhash64("text")), "text", [id_column, "noise"], weigh, "log_weight double") \
        .select(id_column, "log_weight", (F.col("log_weight") - F.log(-F.log(chance))).alias("draw"))
    weighed = stored(weighed, "weights")
    wanted = int(np.ceil(share * weighed.count()))
    ranked = number_rows(weighed.withColumn("order", -F.col("draw")), [], ["order", id_column], "place")
    return ranked.select(id_column, "log_weight", "draw", (F.col("place") < wanted).alias("kept"))
