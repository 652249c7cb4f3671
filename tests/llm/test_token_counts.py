"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lodestar.llm import token_counts as T

TEXTS = [None, "", "'re", "'r", "'l", "'ll'", "it's  a\n\n 'tis  ", "x'rex 'velo''ll", "  ", "\n", "a \n b", "'v e",
         "<|endoftext|>a <|endoftext|>", "naïve 漢字 ٣٤ 𝒳  ok", "ab" * 70_000, " " * 5_000]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, T.TOKENIZER_FILE)


def _expected(path, texts):
    found = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [len(encoding.ids) for encoding in found]


def test_random_texts(path, monkeypatch):
    monkeypatch.setattr(T, "MAX_TRANSITIONS", 5_000)
    rng = random.Random(7)
    texts = ["".join(rng.choice("'''  \n\t sdlretvmaZ19!.é漢٣ 𝒳") for _ in range(rng.randrange(60))) for _ in range(5_000)]
    texts += ["".join(rng.choice("etaoinshrdlu") for _ in range(200)) for _ in range(200)]
    with open(path, encoding="utf-8") as file:
        counter, special = T._counter(file.read())
    classes = T.character_classes(Tokenizer.from_file(path))
    assert T.count_texts(pa.array(texts), counter, special, classes).tolist() == _expected(path, texts)


def test_documents_with_nulls_and_clashing_columns(spark, path, tmp_path):
    rows = [(i % 3, text, "kept") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = T.count_tokens(docs, path).collect()
    assert [(r.doc_id, r.text, r.n_tokens) for r in got] == [
        (i, text, n) for (i, text, _), n in zip(rows, _expected(path, TEXTS))]
    assert T.count_tokens(docs.limit(0), path).collect() == []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sizes = T.document_token_counts(spark, str(tmp_path)).collect()
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in sizes) == sorted(
        (len((t or "").encode()), n, n > 512) for t, n in zip(TEXTS, _expected(path, TEXTS)))
