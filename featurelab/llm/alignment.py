"""Align the tokens of two tokenizers on the same text.

Both tokenizers cut the same bytes. Tokens that overlap, directly or through others, form a group; a
group ends where tokens of both sides end. Every token points to the token of the other side that
reaches farthest right over it. Following the pointers twice as far in each step, all tokens of a
group arrive at its last token, which names the group.

Texts repeat their words, and no token of either side crosses the start of a word, so a word is
aligned once and its groups are strung together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import stored
from featurelab.llm.text import map_texts

CACHED_WORDS = 250_000  # per Python worker; then the store starts afresh
LEARNT = 2000  # new words aligned at a time
ROWS = 250  # texts at a time
BREAKS = " \n"  # white space at which a word may start
MARK = "▁"  # how a piece writes a space


class Word(NamedTuple):
    """What one word adds to its text."""
    groups: str
    links: bytes
    left: int
    right: int


def group_ends(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each token from the byte lengths of both sides' tokens, which cover the same bytes.

    No token is empty. Numbers count up from 0 in text order.
    """
    left_end, right_end = np.cumsum(left), np.cumsum(right)
    over_left = np.searchsorted(right_end, left_end) + len(left)
    reach = np.searchsorted(left_end, right_end)
    own = np.arange(len(left), len(left) + len(right))
    last = left_end[reach] == right_end
    pointer = np.concatenate([over_left, np.where(last, own, reach)])
    while True:
        further = pointer[pointer]
        if np.array_equal(further, pointer):
            break
        pointer = further
    number = (np.cumsum(last) - 1)[pointer - len(left)]
    return number[:len(left)], number[len(left):]


class Aligner:
    """A byte-level BPE file (left) and a sentencepiece model (right), with the words aligned so far."""

    def __init__(self, left_path: str, right_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.left = Tokenizer.from_file(left_path)
        self.left.encode_special_tokens = True
        self.left.no_truncation()
        self.left.no_padding()
        self.right = SentencePieceProcessor(model_file=right_path)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level BPE writes as themselves
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        vocabulary = self.left.get_vocab(with_added_tokens=False)
        self.left_length = np.zeros(max(self.left.get_vocab().values()) + 1, np.int64)
        self.left_length[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.left_bytes = [b""] * len(self.left_length)
        for token, i in vocabulary.items():
            self.left_bytes[i] = bytes(letters[c] for c in token if c in letters)
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.right_length = np.array([len(b) for b in self.right_bytes], np.int64)
        self.names = [np.array([f"{i}{end}" for i in range(max(len(pieces), len(self.left_length)))], object) for end in ",|;"]
        inside = "".join(f"{p}\0" for i, p in enumerate(pieces) if not self.right.is_byte(i)).replace(MARK, " ")
        breaks = "".join(c for c in BREAKS if not re.search(rf"[^\s\0]{c}", inside))
        self.word = re.compile(rf"[{breaks}]\s*\S*(?:[^\S{breaks}]\s*\S*)*" if " " in breaks else r"(?s).+")
        self.lead = len(self.right.encode("."))
        self.words: dict[str, Word | None] = {}

    def texts(self, texts: Iterable[bytes]) -> Iterator[tuple]:
        """(left, right, groups, links) of each text: token counts, groups as text, linked ids as one number each."""
        split = []
        for text in texts:
            plain = text.decode("utf-8", "ignore")
            split.append(self.word.findall(" " + plain) if plain and len(plain.encode()) == len(text) else [])
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list({w for words in split for w in words} - self.words.keys())
        for start in range(0, len(new), LEARNT):
            self.learn(new[start:start + LEARNT])
        known = self.words.__getitem__
        for words in split:
            found = list(map(known, words))
            if not found or None in found:
                yield 0, 0, "", []
                continue
            groups, links, left, right = zip(*found)
            yield sum(left), sum(right), "".join(groups)[:-1], np.frombuffer(b"".join(links), np.int64)

    def learn(self, new: list[str]) -> None:
        """Align new words; those that either side does not give back byte by byte become None."""
        left = [e.ids for e in self.left.encode_batch_fast(new, add_special_tokens=False)]
        right = [ids[self.lead:] for ids in self.right.encode(["." + w for w in new], num_threads=1)]
        same = [b"".join([self.left_bytes[i] for i in a]) == w.encode() == b"".join([self.right_bytes[i] for i in b])
                for w, a, b in zip(new, left, right)]
        if not all(same):
            self.words |= {w: None for w, good in zip(new, same) if not good}
            new, left, right = ([x for x, good in zip(xs, same) if good] for xs in (new, left, right))
        if not new:
            return
        left_ids, right_ids = (np.fromiter((i for ids in side for i in ids), np.int64) for side in (left, right))
        left_group, right_group = group_ends(self.left_length[left_ids], self.right_length[right_ids])
        left_last, right_last = (np.append(g[1:] != g[:-1], True) for g in (left_group, right_group))
        links = left_ids[left_last] * len(self.right_length) + right_ids[right_last]

        # Left tokens of a group stand before its right ones.
        through = np.cumsum(np.bincount(left_group))
        before = np.concatenate([[0], np.cumsum(np.bincount(right_group))])
        names = np.empty(len(left_ids) + len(right_ids), object)
        comma, bar, semicolon = self.names
        names[np.arange(len(left_ids)) + before[left_group]] = np.where(left_last, bar[left_ids], comma[left_ids])
        names[np.arange(len(right_ids)) + through[right_group]] = np.where(right_last, semicolon[right_ids], comma[right_ids])
        ends = np.cumsum([len(ids) for ids in right])
        of_groups, packed, names = right_group[ends - 1] + 1, links.tobytes(), names.tolist()
        start = link = 0
        for word, a, b, groups in zip(new, left, right, of_groups.tolist()):
            end = start + len(a) + len(b)
            self.words[word] = Word("".join(names[start:end]), packed[8 * link:8 * groups], len(a), len(b))
            start, link = end, groups


@lru_cache(maxsize=1)
def aligner(left_path: str, right_path: str) -> Aligner:
    """Both tokenizers, loaded once per Python worker."""
    return Aligner(left_path, right_path)


def align_tokens(docs: DataFrame, left_path: str, right_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token groups of every text under both tokenizers; the left one sees a space before the text.

    Returns ``doc`` (a struct of the ``keep`` columns, so no name can clash), ``n_left`` and
    ``n_right`` tokens, ``groups`` as ``left,left|right;left|right,right`` and ``links``: for each pair
    of tokens that end together left id * size of the right vocabulary + right id. Null and empty texts,
    and texts that a tokenizer does not give back byte by byte, have no tokens.
    """
    rows = docs.select(F.struct(*keep).alias("doc"), F.col(text).alias("text"))
    return map_texts(rows, "text", ["doc"], lambda texts: aligner(left_path, right_path).texts(texts),
                     "n_left long, n_right long, groups string, links array<long>", rows=ROWS)


def weigh_links(aligned: DataFrame, right_size: int) -> DataFrame:
    """``aligned`` with, in place of ``links``, how many there are and how they fare in the whole table.

    ``n_best`` counts the links whose pair is the most frequent one of its right id, ``count_sum`` adds
    up the frequencies. Of two tokens that end together one is the end of the other, so the number
    of different pairs is bounded by the vocabularies' total length, not by the table: their counts
    are sent to every task.
    """
    rows = stored(aligned.withColumns({"n_links": F.size("links").cast("long"), "link_row": F.monotonically_increasing_id()}), "links")
    links = rows.select("link_row", F.explode("links").alias("link"))
    of_right = Window.partitionBy(F.col("link") % right_size)
    counts = links.groupBy("link").count().withColumn("best", (F.col("count") == F.max("count").over(of_right)).cast("long"))
    sums = links.join(F.broadcast(counts), "link").groupBy("link_row").agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    none = F.lit(0).cast("long")
    return rows.join(sums, "link_row", "left").select(
        *[c for c in aligned.columns if c != "links"], "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"))
