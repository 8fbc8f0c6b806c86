import os

import pytest
from corpus_rows import PROSE

SCHEMA = "doc_id long, text string, bits string, total long, score double"


@pytest.fixture(scope="session")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, blanks, repeats, odd characters, a long text and clashing column names."""
    texts = [None, "", " \n\t", PROSE, PROSE, PROSE.upper() + ".", "été naïve ñandú Straße", "a<|endoftext|>b <|ENDOFTEXT|> it's 42nd",
             "é H̱   x​y 漢字 😀😀", "same same same " * 3000, PROSE + " indeed", "one", "\x1c\x85 a.b,c"]
    rows = [(i, t, "x", 1, 0.5) for i, t in enumerate(texts)] + [(3, PROSE, "x", 1, 0.5), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
