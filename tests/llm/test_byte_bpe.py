"""Encoding against the tiktoken library, and the exact round trip."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lodestar.llm.byte_bpe import (
    RANKS_FILE, SPLIT_PATTERN, Decoder, Encoder, decode_ids, encode_texts, load_ranks)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def parts():
    ranks = load_ranks(PATH)
    library = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Encoder(ranks), Decoder(ranks), library


TEXTS = st.one_of(st.none(), st.text(max_size=40), st.text(alphabet="ab' \n\t é1.,the", max_size=60))


@settings(max_examples=250, deadline=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_ids_equal_the_library_and_decode_back(parts, texts):
    encoder, decoder, library = parts
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(t or "") for t in texts]
    assert decoder.decode(ids).to_pylist() == [(t or "").encode() for t in texts]


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.lists(st.tuples(
    st.sampled_from(["a", "ab", "the", "=-", "—", "é", "abcde", "hahah", " ", "7"]), st.integers(1, 900)),
    max_size=5).map(lambda parts: "".join(unit * n for unit, n in parts)), max_size=3))
def test_long_words_equal_the_library(parts, texts):
    assert parts[0].encode(pa.array(texts, pa.string())).to_pylist() == list(map(parts[2].encode_ordinary, texts))


def test_a_word_of_a_million_letters(parts):
    word = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    text = f"before {word} after"
    assert parts[0].encode(pa.array([text])).to_pylist() == [parts[2].encode_ordinary(text)]


def test_whole_table_with_odd_rows(spark, parts):
    long = "Long texts  stay whole, naïvely.\n" * 20_000
    rows = [(1, "the the", 0), (1, "the the", 0), (None, None, 1), (3, "", 2), (4, long, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in decode_ids(encode_texts(docs, PATH), PATH).collect()}
    assert list(got[4].ids) == parts[2].encode_ordinary(long)
    assert bytes(got[4].decoded).decode() == long
    assert (got[None].ids, got[3].ids, bytes(got[3].decoded)) == ([], [], b"")
    at_once = encode_texts(docs, PATH, decode=True)
    assert {r.doc_id: (r.ids, r.decoded) for r in at_once.collect()} == \
        {k: (r.ids, r.decoded) for k, r in got.items()}
    assert encode_texts(docs.limit(0), PATH).count() == 0
    unknown = spark.createDataFrame([(None,)], "ids array<int>")
    assert bytes(decode_ids(unknown, PATH).first().decoded) == b""
