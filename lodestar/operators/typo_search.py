"""Keyword search that also finds terms one typing error away.

Two terms are one edit apart only if they are equal once a letter, or none, is dropped from each. So
terms are joined on what is left after dropping any one letter, and only terms that
meet there are compared. Long terms meet on their first or last letters instead: one edit can't
change both.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.batch_search import Postings, answer_in_groups, first_places, number_terms
from lodestar.operators.relational import top_k_per_group
from lodestar.session import stored

#: Terms shorter than this must be matched exactly.
SHORTEST = 3

#: Terms from this length on meet on an end of half this length.
LONG = 40


def _meeting_points(term: Column) -> Column:
    length = F.length(term)
    without = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(
        F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, length)))
    dropped = F.when(length <= LONG + 1, F.concat(F.array(term), without)).otherwise(F.array(term))
    ends = F.when(length >= LONG, F.array(F.concat(F.lit("first "), F.left(term, F.lit(LONG // 2))),
                                          F.concat(F.lit("last "), F.right(term, F.lit(LONG // 2)))))
    return F.array_distinct(F.concat(dropped, F.coalesce(ends, F.array().cast("array<string>"))))


def similar_terms(asked: DataFrame, indexed: DataFrame) -> DataFrame:
    """(asked, term): for each distinct ``asked.term`` the distinct ``indexed.term`` at most one edit away."""
    short = F.length("asked") < SHORTEST
    points = asked.select(F.col("term").alias("asked"), F.explode(_meeting_points(F.col("term"))).alias("point"))
    others = indexed.select("term", F.explode(_meeting_points(F.col("term"))).alias("point"))
    near = points.join(others, "point").where(F.when(short, F.col("asked") == F.col("term")).otherwise(
        F.levenshtein("asked", "term", 1) >= 0))
    return near.select("asked", "term").distinct()


def search_with_typos(questions: DataFrame, tf: DataFrame, k: int) -> DataFrame:
    """(terms, rank, doc, n_exact, n_hits): the best documents that hold a match for every term.

    ``questions`` hold distinct arrays ``terms``, ``tf`` the stored ``(term, doc, tf)`` of the corpus.
    """
    questions = stored(questions.withColumn("question", F.monotonically_increasing_id()), "questions")
    asked = questions.select("question", F.explode("terms").alias("asked"))
    matches = stored(similar_terms(asked.select(F.col("asked").alias("term")).distinct(), tf.select("term").distinct()), "matches")
    numbers = stored(number_terms(matches), "matched-terms")
    # Per asked word the indexed terms that serve it, and the number of the word itself if it is indexed.
    words = matches.join(numbers, "term").groupBy("asked").agg(
        F.collect_list("number").alias("near"), F.max(F.when(F.col("asked") == F.col("term"), F.col("number"))).alias("same"))
    matched = asked.join(words, "asked").groupBy("question").agg(
        F.collect_list("near").alias("near"), F.collect_list("same").alias("same"))
    whole = matched.join(questions, "question").where(F.size("near") == F.size("terms")).select("question", "near", "same")

    def best(index: Postings, asked: dict):
        # A term may match several of a question's words, but its frequency counts once.
        n_hits = index.totals(list(set().union(*asked["near"])))
        served = n_hits > 0
        for near in asked["near"] if len(asked["near"]) > 1 else ():
            served &= index.totals(near) > 0
        n_exact = sum(((index.totals([term]) > 0).astype(int) for term in asked["same"]), np.zeros(len(index.docs), int))
        for i in first_places([n_exact, n_hits], np.flatnonzero(served), k).tolist():
            yield asked["question"], index.docs[i].as_py(), int(n_exact[i]), int(n_hits[i])

    found = answer_in_groups(stored(whole, "matched-questions"), tf.withColumnRenamed("tf", "value"), numbers, best,
                             "question long, doc string, n_exact int, n_hits long", short=True)
    best_found = top_k_per_group(found, ["question"], [F.col("n_exact").desc(), F.col("n_hits").desc(), F.col("doc")], k)
    return best_found.join(questions, "question").select("terms", "rank", "doc", "n_exact", "n_hits")
