"""Sequence files: ids equal the tokenizer's, and files give back every document."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodestar.llm.sequence_files import (
    TOKENIZER_FILE, PieceTokenizer, read_documents, write_sequences)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizers():
    whole = Tokenizer.from_file(PATH)
    whole.encode_special_tokens = True
    with open(PATH, encoding="utf-8") as definition:
        return PieceTokenizer(definition.read()), whole


TEXTS = st.one_of(
    st.none(), st.text(max_size=40), st.text(alphabet="ab' \n\t　é1.,the", max_size=60))


@settings(max_examples=250, deadline=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_ids_equal_the_tokenizer(tokenizers, texts):
    pieces, whole = tokenizers
    ids, sizes = pieces.encode(pa.array(texts, pa.string()))
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(x) for x in want]
    assert ids.tolist() == sum(want, [])


def test_documents_come_back_from_the_files(spark, tokenizers, scratch):
    rows = [(i, f"text number {i} " * (i % 7), "x") for i in range(40)]
    rows += [(100, None, "x"), (101, "", "x"), (102, "a very long text <|endoftext|> " * 3000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    files = write_sequences(docs, PATH, f"{scratch}/out", length=16)
    start = 0
    for got, (doc_id, text, _) in zip(
            read_documents(files).orderBy("start").collect(), rows, strict=True):
        ids = tokenizers[1].encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(got) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    with pa.memory_map(files.first().path.removeprefix("file:")) as source:
        before = pa.total_allocated_bytes()
        first = pa.ipc.open_file(source).get_batch(0)
        assert len(first.column("ids")[0]) == 16
        assert pa.total_allocated_bytes() == before


def test_empty_table_and_repeated_ids(spark, scratch):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    back = read_documents(write_sequences(docs, PATH, f"{scratch}/some")).orderBy("start").collect()
    assert [r.doc_id for r in back] == [None, 1, 1]
    assert read_documents(write_sequences(docs.limit(0), PATH, f"{scratch}/none")).count() == 0
