"""Relevance-ranked search that leaves postings aside which can't reach the results.

Postings of a term fall into ``BLOCKS`` blocks by score, so a block's number bounds every score in it.
The ``k``-th best posting of a query's strongest term is a score that ``k`` documents reach at
least. A posting can then lead to a result only if its score, together with the best
scores of the query's other terms, gets there too. Only blocks that do are expanded into
candidates; the candidates' other scores are looked up one by one.

That suits a few queries. Thousands of them would expand the postings of common terms again and again,
so large batches are answered in groups of documents, see :mod:`lodestar.operators.batch_search`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.batch_search import Postings, answer_in_groups, first_places, number_terms
from lodestar.operators.relational import top_k_per_group
from lodestar.operators.text_index import relevance_scores
from lodestar.session import stored

BLOCKS = 64

#: Batches of more different queries than this are answered in groups of documents.
FEW_QUESTIONS = 100

#: Scores are rounded to nine decimals, so bounds keep clear of them by a little more.
MARGIN = 1e-6


def score_blocks(scores: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Postings with their ``block`` (0 holds the best scores), and per term its best and ``k``-th best score.

    A term with fewer than ``k`` postings has a ``k``-th best score of 0.
    """
    first = top_k_per_group(scores, ["term"], [F.col("score").desc()], k)
    bounds = first.groupBy("term").agg(
        F.max("score").alias("best"), F.coalesce(F.max(F.when(F.col("rank") == k, F.col("score"))), F.lit(0.0)).alias("kth"))
    bounds = stored(bounds, "term-bounds")
    block = F.least(F.floor((1 - F.col("score") / F.col("best")) * BLOCKS), F.lit(BLOCKS - 1)).cast("int")
    return scores.join(bounds, "term").select("term", block.alias("block"), "doc", "score"), bounds


def blocks_to_expand(questions: DataFrame, bounds: DataFrame) -> DataFrame:
    """(question, term, block): the blocks whose postings can lead to a result.

    ``questions`` hold one row per ``question`` and ``term``.
    """
    known = questions.join(bounds, "term")
    whole = known.groupBy("question").agg(F.sum("best").alias("all_best"), F.max("kth").alias("needed"))
    others = F.col("all_best") - F.col("best")
    lowest = F.col("needed") - others - MARGIN
    last = F.least(F.floor((1 - lowest / F.col("best")) * BLOCKS), F.lit(BLOCKS - 1)).cast("int")
    reached = known.join(whole, "question").withColumn("last", last).where(F.col("best") >= lowest)
    return reached.select("question", "term", F.explode(F.sequence(F.lit(0), F.greatest("last", F.lit(0)))).alias("block"))


def best_documents(asked: DataFrame, tf: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, doc, score): the ``k`` most relevant documents of every query.

    ``asked`` has one row per query with its sorted distinct ``terms``, ``tf`` the stored
    ``(term, doc, tf)`` of the corpus. Queries with the same terms are answered once.
    """
    texts = asked.select("terms").distinct().withColumn("question", F.monotonically_increasing_id())
    texts = stored(texts, "questions")
    questions = texts.select("question", F.explode("terms").alias("term"))
    scores = stored(relevance_scores(tf, questions.select("term").distinct()), "scores")
    if texts.count() > FEW_QUESTIONS:
        found = _scores_in_groups(questions, scores, k)
    else:
        postings, bounds = score_blocks(scores, k)
        candidates = blocks_to_expand(questions, bounds).join(postings, ["term", "block"]).select("question", "doc").distinct()
        found = candidates.join(questions, "question").join(scores, ["term", "doc"]).groupBy("question", "doc").agg(
            F.round(F.sum("score"), 9).alias("score"))
    best = top_k_per_group(found, ["question"], [F.col("score").desc(), F.col("doc")], k)
    return asked.join(texts, "terms").join(best, "question").select("query_id", "rank", "doc", "score")


def _scores_in_groups(questions: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    """(question, doc, score): the ``k`` best documents of every group of documents."""
    numbers = stored(number_terms(questions), "asked-terms")
    numbered = stored(questions.join(numbers, "term").groupBy("question").agg(
        F.sort_array(F.collect_list("number")).alias("terms")), "numbered-questions")

    def best(index: Postings, asked: dict):
        total = index.totals(asked["terms"])
        rounded = np.round(total, 9)
        for i in first_places([rounded], np.flatnonzero(total), k).tolist():
            yield asked["question"], index.docs[i].as_py(), float(rounded[i])

    return answer_in_groups(numbered, scores.withColumnRenamed("score", "value"), numbers, best,
                            "question long, doc string, score double", short=True)
