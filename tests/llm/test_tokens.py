"""Token ids, counts and record files against the tokenizer library itself."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from featurelab.llm import bpe, records, token_counts
from featurelab.session import fresh_path


@pytest.fixture(scope="module")
def library(word_bpe):
    return Tokenizer.from_file(word_bpe)


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding_equal_the_library(odd_docs, word_bpe, library):
    texts = odd_docs.select("doc_id", "text").collect()
    got = bpe.encode_decode(odd_docs, word_bpe).collect()
    want = sorted((str(r.doc_id), expected(library, r.text)) for r in texts)
    assert sorted((str(r.doc_id), list(r.ids)) for r in got) == want
    assert all(r.decoded == library.decode(list(r.ids), skip_special_tokens=False) for r in got)


def test_forced_boundaries_cut_words_without_changing_ids(word_bpe, library):
    encoder = bpe.ForcedBoundaryBpe(word_bpe)
    symbols = encoder.symbols("qzxjvqk" + encoder.end)
    assert len(encoder.cut(symbols)) > 1
    for word in ("qzxjvqk", "zzqxunbelievable", "thequickbrown"):
        assert np.frombuffer(encoder[word.encode()][0], "<i4").tolist() == expected(library, word)


def test_a_very_long_word_takes_seconds(word_bpe, library):
    word = "".join(np.random.default_rng(4).choice(list("acgt"), 200_000))
    assert np.frombuffer(bpe.ForcedBoundaryBpe(word_bpe)[word.encode()][0], "<i4").tolist() == expected(library, word)


def test_token_counts_equal_the_library(odd_docs, word_bpe, library):
    got = token_counts.token_counts(odd_docs, word_bpe, limit=20).collect()
    want = sorted((str(r.doc_id), len((r.text or "").encode()), len(expected(library, r.text))) for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 20) for r in got)


def test_records_round_trip_in_order_and_at_random(spark, odd_docs, word_bpe, library):
    path = fresh_path(spark, "records_test")
    index = records.write_records(odd_docs, path, word_bpe, 2)
    for order in ("start", "length"):
        rows = records.read_records(index.orderBy(order), path, ["doc_id", "start"]).collect()
        rows.sort(key=lambda r: r.start)
        assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: -1 if i is None else i)
        assert [r.start for r in rows] == np.cumsum([0] + [len(r.ids) for r in rows])[:-1].tolist()
        assert sorted(map(list, (r.ids for r in rows))) == sorted(expected(library, r.text) + [2] for r in odd_docs.collect())


def test_damaged_records_are_noticed(spark, odd_docs, word_bpe):
    path = fresh_path(spark, "damaged_test")
    index = records.write_records(odd_docs, path, word_bpe, 2)
    row = index.orderBy("length").first()
    name = f"{records.open_folder(path)[1]}/{row.file}"
    with open(name, "r+b") as f:
        f.seek(row.offset + 12)
        f.write(b"\xff")
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(index, path, ["doc_id"]).collect()


def test_checksum_of_the_standard_check_string():
    crc = 0xE3069283  # CRC-32C of "123456789"
    assert records.masked_crcs([b"123456789"])[0] == (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32


def test_empty_tables(spark, no_docs, word_bpe):
    assert bpe.encode_decode(no_docs, word_bpe).count() == 0
    assert token_counts.token_counts(no_docs, word_bpe).count() == 0
    path = fresh_path(spark, "empty_records")
    assert records.read_records(records.write_records(no_docs, path, word_bpe, 2), path, ["doc_id"]).count() == 0
