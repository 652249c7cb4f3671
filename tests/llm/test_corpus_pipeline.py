"""The whole pipeline over small tables that the test makes up, odd rows and empty tables included."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, key string"


def prose(rng, n_words):
    """Made-up sentences, a few to a line."""
    syllables = ["ba", "re", "mi", "to", "lu", "sen", "dor", "vi", "ka", "no"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)]
    lines = [words[i:i + 20] for i in range(0, n_words, 20)]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


@pytest.fixture()
def tables(spark, tmp_path):
    def write(documents, items):
        rows = [(i, "web", "en", None if text is None else len(text), text, "x") for i, text in documents]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(items, "item_id string, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return write


def test_copies_poor_and_contaminated_documents_go(spark, tables):
    rng = random.Random(5)
    clean = [(i, prose(rng, 160)) for i in range(30)]
    item = prose(rng, 40).replace("\n", " ")
    first = clean[0][1]
    # Every third line of the eight has another last word, so no three lines in a row are cut as repeated.
    near = first.split("\n")
    for at in (2, 5):
        near[at] = near[at].rsplit(" ", 1)[0] + " changed."
    odd = [(100, first), (101, "\n".join(near)), (102, item + "\n" + prose(rng, 60)), (103, None), (104, ""),
           (105, "too short"), (None, prose(rng, 150)), clean[3]]
    folder = tables(clean + odd, [("q1", item), ("q2", None), (None, "")])
    kept = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in kept]
    assert sorted(i for i in ids if i is not None) == [i for i, _ in clean]
    assert ids.count(None) == 1


def test_empty_tables_give_an_empty_result(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).count() == 0
