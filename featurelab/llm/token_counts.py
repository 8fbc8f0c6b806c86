"""Token counts of documents without writing or keeping their token ids."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.terms import count_terms, sum_prices


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The tokenizer file, loaded once per Python worker, without truncation or padding."""
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def token_counts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text: str = "text",
                 limit: int = 2048) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every document.

    Pre-tokens are the runs between ASCII white space, so the tokenizer must drop white space
    before it merges (as BPE with word-end marks does). Each distinct pre-token is tokenized once;
    the counts are joined to the documents' pre-token frequencies and summed. Null texts are
    empty: no bytes, no tokens. Repeated rows and ids stay as rows of their own.
    """

    def pieces(terms: list[bytes]) -> list[int]:
        found = tokenizer(tokenizer_path).encode_batch_fast([t.decode("utf-8", "replace") for t in terms], add_special_tokens=False)
        return [len(e) for e in found]

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text).alias("text"))
    counted = count_terms(rows, ["id", "n_bytes"], "text", bytes.split)
    n = F.col("n").cast("long")
    return sum_prices(counted, ["id", "n_bytes"], pieces, ["n"]).select(
        F.col("id").alias(id_column), "n_bytes", n.alias("n_tokens"), (n > limit).alias("over_limit"))
