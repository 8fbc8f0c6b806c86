"""Token ids in length-delimited binary record files with checksums and an offset index.

A record is: payload length (8 bytes, little-endian), masked CRC-32C of those 8 bytes, payload,
masked CRC-32C of the payload. The payload is the ids as little-endian integers of ``width`` bytes.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from featurelab.llm.text import with_fields
from featurelab.llm.token_counts import tokenizer

CACHED_WORDS = 1_000_000
ROW = 256  # bytes that a checksum step handles side by side
INDEX = "part int, at long, file string, offset long, length long, width int, n_tokens long, before long"


@lru_cache(maxsize=1)
def crc_tables() -> tuple[np.ndarray, np.ndarray, bytes]:
    """Tables to advance a CRC-32C state by 4 bytes and by ROW zero bytes, and the bytes that lead from 0 to all ones."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0x82F63B78), np.uint32(0))

    def zeros(state: np.ndarray, n: int) -> np.ndarray:
        for _ in range(n):
            state = (state >> 8) ^ table[state & 255]
        return state

    shifted = np.arange(256, dtype=np.uint32)[None] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    state = 0xFFFFFFFF
    for _ in range(4):
        i = int(np.flatnonzero(table >> 24 == state >> 24)[0])
        state = ((state ^ int(table[i])) << 8 & 0xFFFFFFFF) | i
    return zeros(shifted, 4), zeros(shifted, ROW), struct.pack("<I", state)


def masked_crcs(payloads: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of each payload, computed side by side over rows of ROW bytes."""
    word, row, prefix = crc_tables()

    def advance(s: np.ndarray, t: np.ndarray) -> np.ndarray:
        return t[0][s & 255] ^ t[1][s >> 8 & 255] ^ t[2][s >> 16 & 255] ^ t[3][s >> 24]

    sizes = np.array([len(p) + 4 for p in payloads], np.int64)
    rows = -(-sizes // ROW)
    padded = b"".join([bytes(int(n)) + prefix + p for n, p in zip(rows * ROW - sizes, payloads)])
    words = np.ascontiguousarray(np.frombuffer(padded, "<u4").reshape(-1, ROW // 4).T)
    state = np.zeros(words.shape[1], np.uint32)
    for w in words:
        state = advance(state ^ w, word)
    ends = np.cumsum(rows)
    total = np.zeros(len(payloads), np.uint32)
    for back in range(int(rows.max(initial=0)), 0, -1):
        live = rows >= back
        total[live] = advance(total[live], row) ^ state[ends[live] - back]
    crc = total ^ np.uint32(0xFFFFFFFF)
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


class WordIds(dict):
    """Maps a word to its ids as bytes; words not yet seen are encoded together by ``learn``.

    If the tokenizer marks the ends of words and splits letters from marks, new plain words go to
    the library as one text, whose ids are cut at those ends; others are encoded one by one.
    """

    def __init__(self, path: str):
        super().__init__()
        self.library = tokenizer(path)
        size = self.library.get_vocab_size()
        self.kind = "<u2" if size <= 1 << 16 else "<u4"
        suffix = json.loads(self.library.to_str())["model"].get("end_of_word_suffix")
        self.ends = np.array([bool(suffix) and (self.library.id_to_token(i) or "").endswith(suffix) for i in range(size)])
        self.plain = self.encode(["Abc,"])[0].tolist() == np.concatenate(self.encode(["abc", ","])).tolist()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + 2 * len(new) > CACHED_WORDS:
            self.clear()
            new = list(words)
        simple = {}
        for word in new if self.plain else ():
            body = word[:-1] if word[-1] in b".," else word
            if (text := body.decode("utf-8", "replace")).isalpha():
                simple[word] = body.lower() if text.isascii() else body
        letters = list(set(simple.values()) - self.keys())
        if letters:
            ids = self.encode([b" ".join(letters).decode()])[0]
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(letters):
                data, width = ids.tobytes(), ids.itemsize
                at = (width * np.concatenate([[0], cuts])).tolist()
                self.update(zip(letters, map(data.__getitem__, map(slice, at, at[1:]))))
            else:
                simple = {}
        for word, body in simple.items():
            self[word] = self[body] if len(word) == len(body) else self[body] + self.marks(word[-1:])
        other = [w for w in new if w not in simple]
        self.update(zip(other, [e.tobytes() for e in self.encode([w.decode("utf-8", "replace") for w in other])]))

    @lru_cache(maxsize=8)
    def marks(self, mark: bytes) -> bytes:
        return self.encode([mark.decode()])[0].tobytes()

    __hash__ = object.__hash__


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One word table per Python worker, so that it outlasts a task."""
    return WordIds(path)


def open_folder(path: str) -> tuple[FileSystem, str]:
    """File system and plain path of a Hadoop-style path, such as file:/x, hdfs://host/x or /x."""
    local = path.removeprefix("file:")
    return FileSystem.from_uri("file:///" + local.lstrip("/")) if local.startswith("/") else FileSystem.from_uri(path)


def write_records(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write records under ``path`` in ascending id order.

    Returns the offset index, also kept as Parquet in ``path``/index: id, part and place in it,
    file, offset, length, width, n_tokens and ``before``, the ids in the same file before the record.
    A task writes one file under a name of its own, and the index lists the files of the tasks that
    counted, so retried tasks leave no trace in it. Words between ASCII white space are encoded on
    their own; the tokenizer must drop white space. Null texts are empty: their record holds
    ``end_id`` alone. Null ids come first; repeated ids each get a record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = word_ids(tokenizer_path), TaskContext.get().partitionId()
        width, end = np.dtype(known.kind).itemsize, np.array([end_id], known.kind).tobytes()
        system, folder = open_folder(path)
        system.create_dir(folder, recursive=True)
        name, out, offset, before, at = f"part-{part:05d}-{uuid.uuid4().hex}.rec", None, 0, 0, 0
        for batch in (whole.slice(i, 250) for whole in batches for i in range(0, whole.num_rows, 250)):
            out = out or system.open_output_stream(f"{folder}/{name}")
            texts = [v.as_buffer().to_pybytes().split() if v.is_valid else [] for v in batch.column(1)]
            known.learn({w for words in texts for w in words})
            payloads = [b"".join(map(known.__getitem__, words)) + end for words in texts]
            heads = [struct.pack("<Q", len(p)) for p in payloads]
            for head, a, p, b in zip(heads, masked_crcs(heads).tolist(), payloads, masked_crcs(payloads).tolist()):
                out.write(head + struct.pack("<I", a) + p + struct.pack("<I", b))
            sizes = np.array([len(p) for p in payloads], np.int64)
            n, n_ids, n_bytes = len(sizes), sizes // width, sizes + 16
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.full(n, part, np.int32)), pa.array(np.arange(at, at + n)), pa.array([name] * n, pa.string()),
                pa.array(offset + np.cumsum(n_bytes) - n_bytes), pa.array(n_bytes), pa.array(np.full(n, width, np.int32)),
                pa.array(n_ids), pa.array(before + np.cumsum(n_ids) - n_ids)],
                names=[id_column, "part", "at", "file", "offset", "length", "width", "n_tokens", "before"])
            at, offset, before = at + n, offset + int(n_bytes.sum()), before + int(n_ids.sum())
        if out:
            out.close()

    rows = docs.select(F.col(id_column), F.col(text).cast("binary").alias("text"), F.xxhash64(text).alias("tie"))
    placed = rows.repartitionByRange(id_column, "tie").sortWithinPartitions(id_column, "tie").select(id_column, "text")
    id_type = docs.select(id_column).schema.fields[0].dataType.simpleString()
    placed.mapInArrow(run, f"`{id_column}` {id_type}, {INDEX}").write.parquet(f"{path}/index")
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index of record files, plus ``start``: the ids of all records before each one."""
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return index.join(files, "part").withColumn("start", F.col("earlier") + F.col("before")).drop("earlier")


def read_records(index: DataFrame, path: str, keep: list[str], out: str = "ids array<int>",
                 use: Callable[[np.ndarray], tuple] = lambda ids: (ids,)) -> DataFrame:
    """``keep`` columns of the index plus what ``use`` makes of each record's ids, in the order of ``index``.

    Order the index at random for a shuffled read. Fails on a record whose length or checksum is wrong.
    """
    schema = with_fields(index, keep, out)
    types = to_arrow_schema(schema).types[len(keep):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(path)
        name, source = None, None
        for batch in (whole.slice(i, 250) for whole in batches for i in range(0, whole.num_rows, 250)):
            files, offsets, lengths, widths = (c.to_pylist() for c in batch.columns[-4:])
            records = []
            for file, offset, length in zip(files, offsets, lengths):
                if file != name:
                    name, source = file, system.open_input_file(f"{folder}/{file}")
                records.append(source.read_at(length, offset))
            heads, payloads = [r[:8] for r in records], [r[12:-4] for r in records]
            sums = np.concatenate([masked_crcs(heads), masked_crcs(payloads)])
            kept = np.frombuffer(b"".join([r[8:12] for r in records] + [r[-4:] for r in records]), "<u4")
            if (sums != kept).any() or any(struct.unpack("<Q", h)[0] != len(p) for h, p in zip(heads, payloads)):
                raise ValueError(f"damaged record in {name}")
            made = zip(*[use(np.frombuffer(p, f"<u{w}").astype("<i4")) for p, w in zip(payloads, widths)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *[pa.array(c, t) for c, t in zip(made, types)]],
                                             names=schema.names)

    return index.select(*keep, "file", "offset", "length", "width").mapInArrow(run, schema)
