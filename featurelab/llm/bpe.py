"""Byte-pair encoding and decoding that cuts words where no vocabulary token can reach across."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.text import map_texts
from featurelab.llm.token_counts import tokenizer

CACHED_WORDS = 500_000
SIMPLE = re.compile("([A-Za-z]+)([.,]?)")  # words whose pre-tokens need no library call, if the file splits letters from marks


class ForcedBoundaryBpe(dict):
    """Encodes words with a ``tokenizers`` BPE file; as a dict, maps a word to (ids, decoded text).

    Two neighbouring symbols that stand side by side inside no vocabulary token are never merged
    over, so a word falls into fragments at such pairs. Each distinct fragment is merged once and
    the ids are joined. Normalizing and pre-tokenizing follow the file. The file must drop white
    space before merging and have no decoder, so that tokens decode joined by one space.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if spec["decoder"] is not None or model["type"] != "BPE":
            raise ValueError("expected a BPE tokenizer without a decoder")
        self.library = tokenizer(path)
        self.end = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.joined = {pair for token in self.ids for pair in self.pairs(self.symbols(token))}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.names = {i: t for t, i in (self.ids | special).items()}
        self.splitter = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.plain = self.split("Abc,") == ["abc", ","] and self.split("abc") == ["abc"]
        self.fragments: dict[tuple[str, ...], list[int]] = {}
        self.pretokens: dict[str, tuple[bytes, str]] = {}

    def symbols(self, token: str) -> tuple[str, ...]:
        if self.end and token.endswith(self.end) and token != self.end:
            body = token[:-len(self.end)]
            return (*body[:-1], body[-1] + self.end)
        return tuple(token)

    @staticmethod
    def pairs(symbols: tuple[str, ...]) -> Iterable[tuple[str, str]]:
        return zip(symbols, symbols[1:])

    def cut(self, symbols: tuple[str, ...]) -> list[tuple[str, ...]]:
        """The fragments between forced boundaries."""
        at = [i + 1 for i, pair in enumerate(self.pairs(symbols)) if pair not in self.joined]
        return [symbols[a:b] for a, b in zip([0, *at], [*at, len(symbols)])]

    def merge(self, fragment: tuple[str, ...]) -> list[int]:
        """Ids of a fragment: the earliest-learned merge first, leftmost among equals.

        Possible merges wait in a queue by rank and place, so that time grows little faster than length.
        A part that was merged into its left neighbour becomes empty, and its waiting merges lapse.
        """
        parts, rank, n = list(fragment), self.ranks.get, len(fragment)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(r, i) for i, pair in enumerate(self.pairs(fragment)) if (r := rank(pair)) is not None]
        heapify(waiting)
        while waiting:
            r, i = heappop(waiting)
            j = after[i]
            if not parts[i] or j == n or rank((parts[i], parts[j])) != r:
                continue
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank((parts[i], parts[k]))) is not None:
                    heappush(waiting, (r, i))
            h = before[i]
            if h >= 0 and (r := rank((parts[h], parts[i]))) is not None:
                heappush(waiting, (r, h))
        return [self.ids[p] for p in parts if p]

    def split(self, text: str) -> list[str]:
        """Normalized pre-tokens by the file's own rules."""
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def finished(self, ids: list[int]) -> tuple[bytes, str]:
        return np.array(ids, "<i4").tobytes(), " ".join([self.names[i] for i in ids])

    def pretoken(self, text: str) -> tuple[bytes, str]:
        """Ids and decoded text of a normalized pre-token."""
        known = self.pretokens.get(text)
        if known is None:
            ids: list[int] = []
            for fragment in self.cut(self.symbols(text + self.end)):
                found = self.fragments.get(fragment)
                if found is None:
                    found = self.fragments[fragment] = self.merge(fragment)
                ids += found
            known = self.pretokens[text] = self.finished(ids)
        return known

    def __missing__(self, word: bytes) -> tuple[bytes, str]:
        for cache in (self, self.fragments, self.pretokens):
            if len(cache) >= CACHED_WORDS:
                cache.clear()
        text = word.decode("utf-8", "replace")
        if self.plain and (simple := SIMPLE.fullmatch(text)):
            parts = [self.pretoken(p.lower()) for p in simple.groups() if p]
        else:
            parts = []
            for piece in self.splitter.split(text) if self.splitter else [text]:
                if piece in self.special:
                    parts.append(self.finished([self.special[piece]]))
                elif piece:
                    parts += map(self.pretoken, self.split(piece))
        self[word] = made = parts[0] if len(parts) == 1 else (b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts]))
        return made


@lru_cache(maxsize=1)
def encoder(path: str) -> ForcedBoundaryBpe:
    """One encoder per Python worker, so that its caches outlast a task."""
    return ForcedBoundaryBpe(path)


def encode_decode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids array<int>, decoded string) of every document, special strings in texts included.

    Null and blank texts have no ids and decode to the empty text. Repeated rows stay.
    """

    def run(texts: Iterable[bytes]) -> Iterable[tuple]:
        bpe = encoder(tokenizer_path)
        for t in texts:
            words = [w for w in map(bpe.__getitem__, t.split()) if w[0]]
            yield np.frombuffer(b"".join([w[0] for w in words]), "<i4"), " ".join([w[1] for w in words])

    return map_texts(docs.select(F.col(id_column), F.col(text).alias("text")), "text", [id_column], run,
                     "ids array<int>, decoded string", rows=250)
