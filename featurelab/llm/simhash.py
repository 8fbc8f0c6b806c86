"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from featurelab.llm.tables import components, stored
from featurelab.llm.text import map_texts

PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 16, dtype=np.uint64)
CROWD = 16_384  # fingerprints that one task compares under one key
MATES = 64  # unrelated fingerprints that share a key, on average at most


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words.

    A-Z is lower-cased. Every occurrence of a shingle votes with its XXH64 (seed 42); a bit is set
    if more than half of the votes have it. A text with fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts, stops = (ends - lengths).tolist(), (ends - 1).tolist()
    pieces = map(line.__getitem__, map(slice, starts, stops[shingle - 1:])) if len(words) > shingle else [line]
    votes = np.fromiter(map(xxh64_intdigest, pieces, repeat(42)), np.uint64)
    total = np.zeros(64, np.int64)
    for i in range(0, len(votes), 4096):
        part = votes[i:i + 4096]
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(votes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str, shingle: int = 4) -> DataFrame:
    """``keep`` columns of ``docs`` plus ``bits``, the fingerprint of the whole text (null: empty)."""

    def run(texts: Iterable[bytes]) -> Iterable[tuple]:
        return zip(map(partial(fingerprint, shingle=shingle), texts))

    return map_texts(docs, text, keep, run, "bits long")


def equal_blocks(rows: int, distance: int, mates: float = MATES) -> int:
    """How many equal blocks a key needs so that at most ``mates`` of ``rows`` random fingerprints share it; 2 at least."""
    equal = 2
    while rows > mates * 2 ** (64 * equal / (distance + equal)) and distance + equal < 64:
        equal += 1
    return equal


def block_keys(bits: Column, distance: int, equal: int = 2) -> list[Column]:
    """Keys of which two fingerprints within ``distance`` bits share at least one.

    The 64 bits are cut into distance + equal blocks. At most ``distance`` of them can differ, so
    ``equal`` blocks are the same; there is one key for each choice of that many blocks.
    """
    blocks = distance + equal
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [F.struct(F.lit(i).alias("pair"), bits.bitwiseAND(F.lit(signed(sum(chosen)))).alias("key"))
            for i, chosen in enumerate(combinations(masks, equal))]


def linked(keys: np.ndarray, bits: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs with equal key within ``distance`` bits.

    The table of distances to the pivots is made first. Two fingerprints can be within ``distance``
    only if no coordinate differs by more, so rows are sorted by the first pivot and swept while it
    allows, the other coordinates discard most of the rest, and the survivors are verified.
    """
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, table = keys[order], table[order]
    left, step = np.arange(len(bits) - 1), 1
    while len(left):
        left = left[left + step < len(bits)]
        right = left + step
        near = (keys[left] == keys[right]) & (table[right, 0] - table[left, 0] <= distance)
        left, right = left[near], right[near]
        survives = np.abs(table[left] - table[right]).max(1, initial=0) <= distance
        a, b = order[left[survives]], order[right[survives]]
        close = np.bitwise_count(bits[a] ^ bits[b]) <= distance
        yield a[close], b[close]
        step += 1


def links(bits: DataFrame, distance: int, mates: float = MATES) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within ``distance`` bits of each other.

    Links that a task has already implied by others are left out, so a dense group gives about as
    many rows as it has members. A key shared by more than CROWD fingerprints is cut into tiles,
    and each pair of tiles is a task's work of its own. Keys grow longer with the number of
    fingerprints, so that each meets a bounded number of unrelated ones.
    """
    keys = block_keys(F.col("bits"), distance, equal_blocks(bits.count(), distance, mates))
    keyed = bits.select("bits", F.explode(F.array(keys)).alias("k")).select("bits", "k.*")
    sizes = keyed.groupBy("pair", "key").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / CROWD).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("tiles")).cast("int")
    tiled = keyed.join(sizes, ["pair", "key"]).withColumn("tiles", tiles).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .select("bits", F.xxhash64("pair", "key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))

    def connect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames) or [pd.DataFrame({"bits": [], "key": []})])
        keys, values = rows["key"].to_numpy(np.int64), rows["bits"].to_numpy(np.int64).view(np.uint64)
        root = np.arange(len(values))
        for a, b in linked(keys, values, distance):
            new = root[a] != root[b]
            for x, y in zip(a[new].tolist(), b[new].tolist()):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    root[max(x, y)] = min(x, y)
            while (root[root] != root).any():
                root = root[root]
        at = np.flatnonzero(root != np.arange(len(root)))
        yield pd.DataFrame({"a": values[at].view(np.int64), "b": values[root[at]].view(np.int64)})

    return tiled.repartition("key").mapInPandas(connect, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4, keep: list[str] | None = None) -> DataFrame:
    """(id, other ``keep`` columns, bits, group, component_id) of every document.

    Documents link if their fingerprints differ in at most ``distance`` bits; a component holds all
    that links reach, and ``component_id`` is its least id (null if it has none). ``group`` is a
    fingerprint that names the component. Null, empty and blank texts have fingerprint 0 and link
    like any other. Repeated rows stay.
    """
    columns = [id_column, *(c for c in keep or [] if c != id_column)]
    marked = stored(fingerprints(docs, columns, text, shingle), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min(id_column).alias("least")), "distinct_bits")
    named = distinct.join(components(links(distinct, distance)).withColumnRenamed("node", "bits"), "bits", "left") \
        .select("bits", "least", F.coalesce("root", "bits").alias("group"))
    named = stored(named, "groups")
    first = named.groupBy("group").agg(F.min("least").alias("component_id"))
    return marked.join(named.drop("least").join(first, "group"), "bits").select(*columns, "bits", "group", "component_id")
