"""Price every distinct term once and sum the prices over each document.

A corpus repeats its words, so work done per word should be done per *distinct* word. Tasks count
the terms of each document against a term list of their own block of documents. The lists, not the
occurrences, are shuffled by term; distinct terms are priced as an ordinary DataFrame; prices
return to the blocks and are summed there. A word in every document travels once per block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from featurelab.llm.tables import stored
from featurelab.llm.text import with_fields

BLOCK_BYTES = 32 << 20
ROWS = 1000  # documents split at a time
TERM_FIELDS = "block long, bucket int, ids binary, counts binary, totals binary, terms binary"


def buckets(spark: SparkSession) -> int:
    """How many groups the distinct terms are dealt to; follows spark.sql.shuffle.partitions, which is sized to the data."""
    return 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary per document: its slice of ``values`` (below 2**28), 7 bits a byte, the last byte of a value below 128."""
    sizes = 1 + (values >= 1 << 7) + (values >= 1 << 14) + (values >= 1 << 21)
    at = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(at[-1], np.uint8)
    for i in range(4):
        has = sizes > i
        more = sizes[has] > i + 1
        out[at[:-1][has] + i] = (values[has] >> 7 * i & 127) | more << 7
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(at[ends].astype("<i4")), pa.py_buffer(out)])


def unpacked(binaries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Values of ``packed`` binaries end to end, and how many each binary has."""
    data = np.frombuffer(b"".join(binaries), np.uint8)
    last = data < 128
    starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1]) if len(data) else np.zeros(0, np.int64)
    values = data[starts].astype(np.int64) & 127
    for i in range(1, 4):
        has = np.flatnonzero(~last[starts + i - 1]) if i == 1 else has[~last[starts[has] + i - 1]]
        values[has] |= (data[starts[has] + i].astype(np.int64) & 127) << 7 * i
    ends = np.cumsum([len(b) for b in binaries])
    return values, np.diff(np.concatenate([[0], np.cumsum(last)])[ends], prepend=0) if len(binaries) else ends


def count_terms(docs: DataFrame, keep: list[str], text: str, split: Callable[[bytes], list[bytes]],
                weight: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Stored term counts of ``docs``: one row per document, and term lists per block and bucket.

    ``split`` turns a text (null: empty) into terms, which hold no line feed. ``weight`` names a
    long column that says how much a document adds to a term's total (null: 1 each). A block closes
    once it has read ``block_bytes`` of text.
    """
    parts = buckets(docs.sparkSession)
    schema = with_fields(docs, keep, TERM_FIELDS)
    width = len(keep)
    arrow = to_arrow_schema(schema)

    def lists(block: int, index: dict, totals: np.ndarray) -> pa.RecordBatch:
        words = list(index)
        place = np.fromiter(map(crc32, words), np.int64, len(words)) % parts
        order = np.argsort(place, kind="stable")
        cuts = np.flatnonzero(np.diff(place[order])) + 1
        rows = [(block, int(place[g[0]]), g.astype("<u4").tobytes(), None, totals[g].astype("<i8").tobytes(),
                 b"\n".join([words[i] for i in g])) for g in np.split(order, cuts) if len(g)]
        made = [pa.array(c, type=t) for c, t in zip(zip(*rows), arrow.types[width:])]
        return pa.RecordBatch.from_arrays([pa.nulls(len(rows), t) for t in arrow.types[:width]] + made, schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 24, 0
        index, totals = defaultdict(count().__next__), np.zeros(1 << 16, np.int64)
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            found = [split(v.as_buffer().to_pybytes() if v.is_valid else b"") for v in batch.column(width)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            own = np.fromiter(map(index.__getitem__, chain.from_iterable(found)), np.int64, lengths.sum())
            pairs, times = np.unique(np.repeat(np.arange(len(found)) << 32, lengths) | own, return_counts=True)
            doc, own = pairs >> 32, pairs & 0xFFFFFFFF
            if len(index) > len(totals):
                totals = np.concatenate([totals, np.zeros(2 * len(index), np.int64)])
            add = batch.column(width + 1).fill_null(1).to_numpy(zero_copy_only=False)
            np.add.at(totals, own, times * add[doc])
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(found)))])
            steps = np.diff(own, prepend=0)
            first = ends[:-1][ends[:-1] < ends[1:]]
            steps[first] = own[first]
            made = [pa.array(np.full(len(found), block)), pa.nulls(len(found), pa.int32()),
                    packed(steps, ends), packed(times, ends), *[pa.nulls(len(found), t) for t in arrow.types[width + 4:]]]
            yield pa.RecordBatch.from_arrays(list(batch.columns[:width]) + made, schema=arrow)
            size += batch.column(width).nbytes
            if size >= block_bytes and index:
                yield lists(block, index, totals)
                block, size = block + 1, 0
                index, totals = defaultdict(count().__next__), np.zeros(1 << 16, np.int64)
        if index:
            yield lists(block, index, totals)

    weighed = F.col(weight).cast("long") if weight else F.lit(None).cast("long")
    return stored(docs.select(*keep, F.col(text).cast("binary").alias("_text"), weighed.alias("_weight"))
                  .mapInArrow(run, schema), "terms")


def vocabulary(counted: DataFrame) -> DataFrame:
    """(term, total) for every distinct term of a ``count_terms`` table."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        words = [w for terms in rows["terms"] for w in terms.split(b"\n")]
        index = defaultdict(count().__next__)
        own = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        totals = np.zeros(len(index), np.int64)
        np.add.at(totals, own, np.frombuffer(b"".join(rows["totals"]), "<i8"))
        return pd.DataFrame({"term": list(index), "total": totals})

    return counted.where("bucket is not null").select("bucket", "terms", "totals") \
        .groupBy("bucket").applyInPandas(merge, "term binary, total long")


def sum_prices(counted: DataFrame, keep: list[str], priced: DataFrame | Callable[[list[bytes]], np.ndarray], prices: list[str],
               worth: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] | None = None) -> DataFrame:
    """``keep`` columns of every document plus, for each price column, its sum over the document.

    ``priced`` holds ``term`` and double columns ``prices`` for every term of the vocabulary. If a
    price follows from the term alone, it may be a function from distinct terms to an array with a
    row per term instead. A term that occurs n times adds n times its price, or
    ``worth[column](n, price)`` if given. A document without terms sums to 0.
    """
    n, worth = len(prices), worth or {}

    def send_back(lists: pd.DataFrame, index: dict[bytes, int], table: np.ndarray) -> pd.DataFrame:
        values = [table[np.fromiter(map(index.__getitem__, t.split(b"\n")), np.int64)].tobytes() for t in lists["terms"]]
        return pd.DataFrame({"block": lists["block"], "bucket": lists["bucket"], "prices": values})

    def look_up(lists: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return send_back(lists, dict(zip(known["term"], range(len(known)))), known[prices].to_numpy(np.float64))

    def work_out(lists: pd.DataFrame) -> pd.DataFrame:
        distinct = list(dict.fromkeys(w for t in lists["terms"] for w in t.split(b"\n")))
        return send_back(lists, dict(zip(distinct, range(len(distinct)))), np.asarray(priced(distinct), np.float64).reshape(-1, n))

    lists = counted.where("bucket is not null").select("bucket", "block", "terms").groupBy("bucket")
    fields = "block long, bucket int, prices binary"
    if callable(priced):
        back = lists.applyInPandas(work_out, fields)
    else:
        place = (F.crc32("term") % buckets(counted.sparkSession)).cast("int").alias("bucket")
        back = lists.cogroup(priced.select(place, "term", *prices).groupBy("bucket")).applyInPandas(look_up, fields)
    schema = with_fields(counted, keep, ", ".join(f"{p} double" for p in prices))

    def add_up(rows: pd.DataFrame, back: pd.DataFrame) -> pd.DataFrame:
        listed = rows["bucket"].notna()
        places = dict(zip(rows["bucket"][listed], rows["ids"][listed]))
        at = np.frombuffer(b"".join([places[b] for b in back["bucket"]]), "<u4")
        table = np.zeros((len(at), n))
        table[at] = np.frombuffer(b"".join(back["prices"]), np.float64).reshape(-1, n)
        docs = rows[~listed]
        steps, lengths = unpacked(list(docs["ids"]))
        counts, _ = unpacked(list(docs["counts"]))
        filled = lengths > 0
        starts = (np.cumsum(lengths) - lengths)[filled]
        ids = np.cumsum(steps)
        ids -= np.repeat(np.concatenate([[0], ids])[starts], lengths[filled])
        out = docs[keep].copy()
        for i, p in enumerate(prices):
            sums = np.zeros(len(docs))
            if len(starts):
                sums[filled] = np.add.reduceat(worth.get(p, np.multiply)(counts, table[ids, i]), starts)
            out[p] = sums
        return out

    return counted.select(*keep, "block", "bucket", "ids", "counts").groupBy("block") \
        .cogroup(back.groupBy("block")).applyInPandas(add_up, schema)
