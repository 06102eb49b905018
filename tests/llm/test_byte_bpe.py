"""Byte-level BPE against the tiktoken library."""

import hashlib
import os

import pyarrow.parquet as pq
import pytest
import tiktoken
from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st

from riskflow.llm import byte_bpe
from riskflow.llm.byte_bpe import WORDS, Codec, PerfectHash

# Texts made up for the test.
TEXTS = ["", " ", "It's  two   spaces ", "naïve Größe 東京タワー 🙂🙂", "<|endoftext|>", "a\u0000b\u001cc d \n\n e",
         "x" * 3000, "ab" * 2500 + " end", "don't we'll I'd", "1234567890" * 30, "\n\t \r\n  z"]


@pytest.fixture(scope="module")
def codec():
    return Codec(byte_bpe.default_ranks())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("test", pat_str=WORDS, mergeable_ranks=codec.ranks, special_tokens={})


def test_ids_equal_the_library(codec, library):
    for text, ids in zip(TEXTS, codec.encode(TEXTS), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert codec.decode(ids.tolist()) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
def test_any_text_equals_the_library(codec, library, text):
    assert codec.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_long_texts_are_cut_where_no_word_crosses(codec, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PART", 7)
    texts = [*TEXTS, "some words,  with   gaps \n and 's ends " * 20]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert "".join(byte_bpe.parts(text)) == text
        assert ids.tolist() == library.encode_ordinary(text)


def test_perfect_hash_numbers_keys_without_gaps():
    keys = [str(k).encode() for k in range(5000)]
    assert sorted(PerfectHash(keys)(keys).tolist()) == list(range(5000))
    assert PerfectHash([])([b"x"]).tolist() == [-1]
    with pytest.raises(ValueError):
        PerfectHash([b"x", b"x"])


def test_tables_with_nulls_and_repeats(spark):
    ranks = byte_bpe.default_ranks()
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "one two", 5), (3, "one two", 5), (None, "x", 5)],
                                 "doc_id long, text string, ids int")
    encoded = byte_bpe.encode(docs, ranks)
    assert sorted((r.doc_id or 0, None if r.ids is None else len(r.ids)) for r in encoded.collect()) == [(0, 1), (1, None), (2, 0), (3, 2), (3, 2)]
    rows = byte_bpe.decode(encoded, ranks).collect()
    assert sorted((r.doc_id or 0, r.data and bytes(r.data)) for r in rows) == [(0, b"x"), (1, None), (2, b""), (3, b"one two"), (3, b"one two")]
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_every_stored_document_comes_back(spark, library):
    for scale in ("sf0.001", "odd"):
        got = {r.doc_id: tuple(r)[1:] for r in byte_bpe.encoding_digests(spark, data_dir(scale)).collect()}
        table = pq.read_table(os.path.join(data_dir(scale), "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
        assert len(got) == len(table)
        for row in table:
            text = row["text"] or ""
            ids = library.encode_ordinary(text)
            assert got[row["doc_id"]] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                          hashlib.sha256(text.encode()).hexdigest())
