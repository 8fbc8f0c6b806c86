"""Prediction by partial matching: log-probability of texts under a byte-context trie."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from featurelab.llm.tables import stored
from featurelab.llm.text import with_fields

END = b"\t"  # the end of a text as a token; white space never occurs inside a word
ALPHABET = 256
BLOCK_BYTES = 64 << 20  # text whose distinct words and steps are listed together
ROWS = 300  # documents taken at a time
LISTED = 1 << 16  # entries of a list row
MERGED = 1 << 20  # steps that wait to be merged or priced
SHARED = 3  # bytes of the pieces whose counts every task knows


def text_tokens(text: bytes) -> list[bytes]:
    """Words of a text with A-Z lower-cased, then one end token."""
    return [*text.lower().split(), END]


def byte_steps(lines: list[bytes], order: int) -> np.ndarray:
    """For each byte of each line, line after line: ``order`` bytes of context and the byte, as one big-endian number.

    Contexts run over the whole line. Before it stand line feeds, which no line holds, and a space,
    so that its first word starts like any other.
    """
    start = b"\n" * (order - 1) + b" " if order else b""
    data = np.frombuffer(b"".join([start + line for line in lines]), np.uint8).astype(np.int64)
    steps = data.copy()
    for i in range(1, order + 1):
        steps[i:] |= data[:-i] << 8 * i
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    inside = np.repeat(np.tile([False, True], len(lines)), np.stack([np.full(len(lines), order), lengths], 1).ravel())
    return steps[inside]


class Level:
    """Training counts of all pieces of one length; a piece is a context and its next byte, as one number."""

    def __init__(self, pieces: np.ndarray, counts: np.ndarray):
        self.pieces, self.counts = pieces, counts
        self.starts = np.flatnonzero(np.diff(pieces >> 8, prepend=-1))
        self.contexts = pieces[self.starts] >> 8
        self.totals = np.add.reduceat(counts, self.starts) if len(pieces) else counts
        self.kinds = np.diff(self.starts, append=len(pieces))


def ending(pieces: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each piece."""
    return pieces & (1 << 8 * length) - 1


def look_up(wanted: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted number in a sorted list (any place if it isn't there), and whether it is there."""
    at = np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)
    return at, listed[at] == wanted


def piece_prices(pieces: np.ndarray, levels: list[Level], discount: float) -> np.ndarray:
    """Log10 probability of each piece's last byte after its context; ``levels[k]`` has contexts of k bytes.

    In a context seen T times with D different next bytes, a byte seen n times has probability
    (n - discount)/T, and discount * D/T escapes to the next shorter context. Bytes that the longer
    context has seen are excluded from the shorter one's T and D, so the probabilities of all bytes
    sum to 1. Past the empty context the bytes not yet seen are equally likely.
    """
    price, left, longer = np.zeros(len(pieces)), np.arange(len(pieces)), None
    for length, level in reversed([*enumerate(levels, 1)]):
        if not len(level.pieces):
            continue
        wanted = ending(pieces[left], length)
        at, known = look_up(wanted >> 8, level.contexts)
        total, kinds = np.where(known, level.totals[at], 0), np.where(known, level.kinds[at], 0)
        if longer:
            excluded = np.add.reduceat(level.counts[look_up(ending(longer.pieces, length), level.pieces)[0]], longer.starts)
            above, escaped = look_up(ending(pieces[left] >> 8, length), longer.contexts)
            total = total - np.where(escaped, excluded[above], 0)
            kinds = kinds - np.where(escaped, longer.kinds[above], 0)
        at, seen = look_up(wanted, level.pieces)
        share = np.where(seen, level.counts[at] - discount, discount * kinds)
        price[left] += np.log10(np.where(total > 0, share, 1) / np.maximum(total, 1))
        left, longer = left[~seen], level
    price[left] -= log10(max(1, ALPHABET - len(levels[0].pieces)))
    return price


def step_prices(steps: DataFrame, order: int, discount: float) -> DataFrame:
    """(step, price) for distinct steps with their training ``total`` (0: only to be scored); some total is above 0.

    Steps whose last SHARED context bytes agree are priced together: they hold every longer context
    that a price depends on, and there are at most 256**(order + 1 - SHARED) of them. Counts of the shorter contexts,
    at most 256**SHARED, go to all tasks.
    """
    short = min(SHARED, order + 1)
    found = steps.where("total > 0").groupBy(F.col("step").bitwiseAND((1 << 8 * short) - 1).alias("piece")) \
        .agg(F.sum("total").alias("n")).toPandas().sort_values("piece")

    def levels(pieces: np.ndarray, counts: np.ndarray, lengths: range) -> list[Level]:
        return [Level(*merge_counts([(ending(pieces, k), counts)])) for k in lengths]

    shared = steps.sparkSession.sparkContext.broadcast(levels(found["piece"].to_numpy(), found["n"].to_numpy(), range(1, short + 1)))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def priced(rows: pa.Table) -> pa.RecordBatch:
            step, total = rows["step"].to_numpy(), rows["total"].to_numpy()
            own = levels(step[total > 0], total[total > 0], range(short + 1, order + 2))
            return pa.RecordBatch.from_arrays([pa.array(step), pa.array(piece_prices(step, shared.value + own, discount))], ["step", "price"])

        waiting, size, enough = [], 0, MERGED
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= enough:
                rows = pa.Table.from_batches(waiting)
                ends = rows["ending"].to_numpy()
                whole = int(np.searchsorted(ends, ends[-1]))  # the last group may go on in the next batch
                if whole:
                    yield priced(rows.slice(0, whole))
                waiting, size = rows.slice(whole).to_batches(), size - whole
                enough = max(MERGED, 2 * size)
        if size:
            yield priced(pa.Table.from_batches(waiting))

    return steps.withColumn("ending", F.shiftright("step", 8).bitwiseAND((1 << 8 * SHARED) - 1)).select("step", "total", "ending") \
        .repartition("ending").sortWithinPartitions("ending").mapInArrow(price, "step long, price double")


def merge_counts(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct steps of several (steps, counts) lists, and their summed counts."""
    step, own = np.unique(np.concatenate([s for s, _ in lists]), return_inverse=True)
    return step, np.bincount(own, np.concatenate([n for _, n in lists])).astype(np.int64)


def list_blocks(rows: DataFrame, order: int) -> DataFrame:
    """Stored (id, learned, block, line) of every text, and lists of each block's distinct words and steps.

    A line is the text's tokens with single spaces between them. ``word_n`` and ``step_n`` count
    occurrences in learned texts. A block closes once it has read BLOCK_BYTES of text.
    """
    keep = ["id", "learned"]
    schema = with_fields(rows, keep, "block long, line binary, word array<binary>, word_n array<long>, step array<long>, step_n array<long>")
    arrow = to_arrow_schema(schema)

    def lists(block: int, words: tuple[Counter, set], steps: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        word = list(words[0].keys() | words[1])
        word_n = [words[0][w] for w in word]
        step, step_n = merge_counts(steps)
        for i in range(0, max(len(word), len(step)), LISTED):
            made = [[None], [None], [block], [None], *[[c[i:i + LISTED]] for c in (word, word_n, step, step_n)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(made, arrow.types)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, words, steps = TaskContext.get().partitionId() << 24, 0, (Counter(), set()), []
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            lines: list[bytes] = []
            sides: tuple[list[bytes], list[bytes]] = [], []
            for text, learned in zip(batch.column(2), batch.column(1).to_pylist()):
                tokens = text_tokens(text.as_buffer().to_pybytes() if text.is_valid else b"")
                words[0 if learned else 1].update(tokens)
                lines.append(b" ".join(tokens))
                sides[0 if learned else 1].append(lines[-1])
            for side, counts in zip(sides, (1, 0)):
                step, n = np.unique(byte_steps(side, order), return_counts=True)
                steps.append((step, n * counts))
            if sum(len(s) for s, _ in steps[1:]) > max(MERGED, len(steps[0][0])):
                steps = [merge_counts(steps)]
            made = [pa.array([block] * len(lines)), pa.array(lines, type=pa.binary()), *[pa.nulls(len(lines), t) for t in arrow.types[4:]]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *made], schema=arrow)
            size += sum(map(len, lines))
            if size >= BLOCK_BYTES:
                yield from lists(block, words, steps)
                block, size, words, steps = block + 1, 0, (Counter(), set()), []
        if steps:
            yield from lists(block, words, steps)

    return stored(rows.select(*keep, F.col("text").cast("binary")).mapInArrow(run, schema), "lines")


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text: str = "text", order: int = 5,
                discount: float = 0.3) -> DataFrame:
    """(id, learned, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The byte trie learns from all documents where ``learn`` holds and scores all of them. Its contexts
    of up to ``order`` bytes (6 at most) run across words, so that word order counts; each byte kind
    seen in a context gives ``discount`` of its count to the escape. ``score`` is the text's log10
    probability; ``base_score`` is that of an add-one word model.
    Null texts are empty and hold the end token alone; with nothing to learn from, every byte is
    equally likely. Repeated rows count and are scored as often as they occur.
    """
    if order > 6:
        raise ValueError("order is 6 at most")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text).alias("text"))
    blocks = list_blocks(rows, order)
    lists = blocks.where("word is not null")
    word_lists = lists.selectExpr("block", "inline(arrays_zip(word, word_n))")
    step_lists = lists.selectExpr("block", "inline(arrays_zip(step, step_n))")
    words = stored(word_lists.groupBy("word").agg(F.sum("word_n").alias("seen")), "words")
    n, v = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count(F.when(F.col("seen") > 0, 1))).first()

    if n:
        # Each step keeps the blocks that ask for its price, so that their lists are shuffled once.
        totals = stored(step_lists.groupBy("step").agg(F.sum("step_n").alias("total"), F.collect_list("block").alias("blocks")), "steps")
        priced = totals.join(step_prices(totals.select("step", "total"), order, discount), "step") \
            .select(F.explode("blocks").alias("block"), "step", "price")
    else:
        priced = step_lists.withColumn("price", F.lit(-log10(ALPHABET)))
    facts = priced.select(F.col("block").alias("place"), "step", F.lit(None).cast("binary").alias("word"), F.col("price").alias("value")) \
        .union(word_lists.join(words, "word").select("block", F.lit(None).cast("long"), "word", F.col("seen").cast("double")))
    schema = with_fields(blocks, ["id", "learned"], "n_tokens long, n_known long, base_score double, score double")
    arrow = to_arrow_schema(schema)

    def score(lines: list[bytes], steps: pd.Index, price: np.ndarray, counts: dict[bytes, float]) -> list[np.ndarray]:
        found = [line.split(b" ") for line in lines]
        lengths, sizes = (np.fromiter(map(len, some), np.int64, len(lines)) for some in (found, lines))
        seen = np.fromiter(map(counts.__getitem__, chain.from_iterable(found)), np.float64, lengths.sum())
        first = np.cumsum(lengths) - lengths
        return [lengths, np.add.reduceat((seen > 0).astype(np.int64), first), np.add.reduceat(np.log10((seen + 1) / (n + v + 1)), first),
                np.add.reduceat(price[steps.get_indexer(byte_steps(lines, order))], np.cumsum(sizes) - sizes)]

    def add_up(rows: pa.Table, facts: pa.Table) -> pa.Table:
        spelled = facts.filter(facts["step"].is_valid())
        known = facts.filter(facts["word"].is_valid())
        steps, price = pd.Index(spelled["step"].to_numpy()), spelled["value"].to_numpy()
        counts = dict(zip(known["word"].to_pylist(), known["value"].to_pylist()))
        made = [score(rows["line"].slice(i, ROWS).to_pylist(), steps, price, counts) for i in range(0, rows.num_rows, ROWS)]
        return pa.Table.from_arrays([rows["id"], rows["learned"], *[pa.array(np.concatenate(c)) for c in zip(*made)]], schema=arrow)

    out = blocks.where("line is not null").select("id", "learned", "block", "line").groupBy("block") \
        .cogroup(facts.groupBy("place")).applyInArrow(add_up, schema)
    return out.select(F.col("id").alias(id_column), "learned", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                      "base_score", "score")
