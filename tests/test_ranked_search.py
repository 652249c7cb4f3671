"""Ranked search expands few postings of common terms and keeps every result."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lodestar.operators import ranked_search as R
from lodestar.operators.text_index import relevance_scores
from lodestar.plans import text_index as T
from lodestar.session import stored
from tests.oracle import assert_same_rows
from tests.tables import write_tables


def test_common_terms_are_hardly_expanded(spark, tmp_path):
    rng = random.Random(3)
    lines = [(f"d{i:04}", 1, " ".join(["the"] * rng.randint(1, 9) + ["of"] * rng.randint(0, 4) + ["filler"] * rng.randint(0, 40)
                                      + ["rare"] * (i % 400 == 7))) for i in range(2000)]
    folder = write_tables(spark, str(tmp_path), corpus_lines=lines, stop_list=[], search_requests=[
        (1, "the"), (2, "The rare"), (3, "of the, filler"), (4, None), (5, "rare the unknown"), (6, "unknown")])
    assert assert_same_rows(T.ranked_search(spark, folder), folder, T.RANKED_SEARCH_SQL) == 40
    scores = stored(relevance_scores(stored(T.term_frequencies(spark, folder), "tf")), "scores")
    postings, bounds = R.score_blocks(scores, 10)
    questions = spark.createDataFrame([("a", "the"), ("b", "the"), ("b", "rare")], "question string, term string")
    expanded = R.blocks_to_expand(questions, bounds).join(postings, ["term", "block"])
    n = dict(expanded.groupBy("question").agg(F.count("*")).collect())
    assert n["a"] < 200
