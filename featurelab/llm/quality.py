"""Document quality by weak supervision: rules vote or abstain, and a model weighs their votes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.tables import stored
from featurelab.llm.text import map_texts

SYMBOLS = b"#*$%&|<>"
SPACES = b"\t\n\v\f\r "
NOT_FIRST = bytes(range(0x80, 0xC0))  # UTF-8 bytes that continue a character
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_distinct long, n_upper long, n_lower long, n_shouts long")
WINDOW = 8
STEPS = np.random.default_rng(3).integers(1, 1 << 62, WINDOW, dtype=np.int64) * 2 + 1

# Each rule votes "bad" (1) or "good" (0) on a share of the text, and abstains (null) between its two bounds.
RULES = {
    "symbols": ("n_symbols / n_words", 0.03, 0.15),
    "repetition": ("n_repeat_words / n_words", 0.10, 0.30),
    "variety": ("1 - n_distinct / n_words", 0.70, 0.90),
    "duplicate_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.10, 0.40),
    "capitals": ("n_upper / greatest(n_upper + n_lower, 1)", 0.15, 0.40),
    "shouting": ("n_shouts / n_words", 0.03, 0.15),
    "long_words": ("word_chars / n_words / 20", 0.60, 0.90),
    "short_words": ("1 - word_chars / n_words / 20", 0.90, 0.94),
}
EXPECTED = np.array([0.005, 0.3])  # how often a sound rule votes "bad" on good and on bad documents


def measures(text: bytes) -> tuple[int, ...]:
    """The counts of MEASURES for one text."""
    count = lambda chars: len(text) - len(text.translate(None, chars))
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    repeated = 0
    if len(words) > WINDOW:
        n = len(words) - WINDOW + 1
        windows = sum(hashes[i:i + n] * STEPS[i] for i in range(WINDOW))
        _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
        found = np.flatnonzero(times[at] > 1)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, found, 1)
        np.add.at(edges, found + WINDOW, -1)
        repeated = int((np.cumsum(edges) > 0).sum())
    return (len(words), len(text.translate(None, SPACES + NOT_FIRST)), count(SYMBOLS), len(lines) - len(set(lines)), repeated,
            len(lines), len(set(words)), count(UPPER), count(LOWER), count(b"!"))


def estimate(votes: np.ndarray, counts: np.ndarray, share: float = 0.1, rounds: int = 200) -> np.ndarray:
    """Probability that a document is bad for each pattern of votes (0 good, 1 bad, 2 abstains).

    Expectation-maximisation: given how likely each pattern is to be bad, estimate how often each
    rule votes "bad" on good and on bad documents; given those rates, weigh the votes again.
    ``share`` is the expected share of bad documents. The rates lean on what a sound rule does
    (EXPECTED), so that a large group of documents with one fault isn't taken for the norm. Bad
    documents mostly have one fault and pass the rules about others, so the good votes of a pattern
    count together as one, their mean. It starts from "bad if any rule says so".
    """
    says_bad, says_good = votes == 1, votes == 0
    bad = np.where(says_bad.any(1), 0.9, 0.1)
    for _ in range(rounds):
        weights = np.stack([counts * (1 - bad), counts * bad])
        voted = weights @ (says_bad | says_good)
        rates = ((weights @ says_bad) / np.maximum(voted, 1e-9) + 3 * EXPECTED[:, None]) / 4
        passed = says_good @ np.log((1 - rates[1]) / (1 - rates[0])) / np.maximum(says_good.sum(1), 1)
        odds = np.log(share / (1 - share)) + says_bad @ np.log(rates[1] / rates[0]) + passed
        before, bad = bad, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(bad - before).max(initial=0) < 1e-9:
            break
    return bad


def judge_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None, least_words: int = 20,
                  most_repeated: float = 30) -> DataFrame:
    """``keep`` columns, the counts of MEASURES, one vote per rule, base_failed, bad and kept of every document.

    ``bad`` is the posterior probability of low quality. A document is kept if that is below one half
    and it passes the base check: at least ``least_words`` words and at most ``most_repeated`` percent
    of them in repeated 8-word windows. The model learns from the votes on all documents; it reads
    only their distinct patterns, of which there are at most 3 to the number of rules. Null, empty
    and blank texts have no words and fail. Repeated rows stay and are judged alike.
    """
    keep = keep or ["doc_id"]
    measured = map_texts(docs, text, keep, lambda texts: map(measures, texts), MEASURES)
    votes = {f"vote_{name}": F.expr(f"case when n_words = 0 then null when {share} > {bad} then 1 when {share} <= {good} then 0 end")
             for name, (share, good, bad) in RULES.items()}
    voted = stored(measured.withColumns(votes), "votes")
    seen = voted.groupBy(*votes).count().collect()
    table = np.array([[2 if r[v] is None else r[v] for v in votes] for r in seen], np.int64).reshape(-1, len(votes))
    bad = estimate(table, np.array([r["count"] for r in seen], np.float64))
    code = sum(F.coalesce(F.col(v), F.lit(2)) * 3**i for i, v in enumerate(votes))
    codes = table @ 3 ** np.arange(len(votes))
    judged = docs.sparkSession.createDataFrame([(int(c), float(b)) for c, b in zip(codes, bad)], "_code int, bad double")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return voted.withColumn("_code", code).join(F.broadcast(judged), "_code").drop("_code") \
        .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("bad") < 0.5))
