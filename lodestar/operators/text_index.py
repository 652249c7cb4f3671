"""Tokenizing, term frequencies, inverted indexes and conjunctive keyword search.

The index is kept in long form ``(term, doc, tf)``: a hot term is many rows
spread over tasks rather than one giant row. Packed posting arrays are built
only for export. Searches run a whole batch of queries as joins; repeated
query texts are answered once and fanned back out to their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import query_terms, tokenize
from lodestar.operators.batch_search import Postings, answer_in_groups, number_terms
from lodestar.operators.relational import global_rank, top_k_per_group
from lodestar.session import stored

ORDERS = ("frequency", "document")

#: More documents than an index has, and more occurrences than a term has in one.
PLACES = MOST_OFTEN = 2 ** 31

#: Results that can be longer than this are sorted in pieces.
LONG_RESULT = 100_000


def tokenize_lines(lines: DataFrame, profile: str, keys: tuple[str, ...] = ("doc", "line_no"),
                   line: str = "line") -> DataFrame:
    """One row per term occurrence: ``keys``, ``pos`` (0-based in the line) and ``term``."""
    return lines.select(
        *keys, F.posexplode(tokenize(F.col(line), profile)).alias("pos", "term")
    )


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame | None, word: str = "word") -> DataFrame:
    """Drop occurrences whose term equals a stop word exactly (no case folding or trimming).

    The stop list is a small fixed table; the planner broadcasts it when its
    measured size allows and shuffles otherwise. ``None`` means no filtering.
    """
    if stop_words is None:
        return tokens
    stops = stop_words.select(F.col(word).alias("term")).where(F.col("term").isNotNull())
    return tokens.join(stops.distinct(), "term", "left_anti")


def term_frequencies(tokens: DataFrame, doc: str = "doc") -> DataFrame:
    """Raw occurrences of every term per document: ``(term, doc, tf)``."""
    return tokens.groupBy("term", doc).agg(F.count(F.lit(1)).alias("tf"))


def _posting_order(order: str):
    if order == "frequency":
        return [F.col("tf").desc(), F.col("doc").asc()]
    if order == "document":
        return [F.col("doc").asc()]
    raise ValueError(f"unknown posting order {order!r}; use one of {ORDERS}")


def pack_postings(tf: DataFrame, order: str = "frequency") -> DataFrame:
    """``(term, postings array<struct<doc, tf>>)``, postings sorted by ``order``.

    ``collect_list`` order is not deterministic, so the list is sorted after
    collection on a sort key that leads the struct.
    """
    if order == "frequency":
        key = F.struct((-F.col("tf")).alias("k"), F.col("doc"), F.col("tf"))
    elif order == "document":
        key = F.struct(F.col("doc").alias("k"), F.col("doc"), F.col("tf"))
    else:
        raise ValueError(f"unknown posting order {order!r}; use one of {ORDERS}")
    packed = tf.groupBy("term").agg(F.sort_array(F.collect_list(key)).alias("sorted"))
    return packed.select(
        "term",
        F.transform("sorted", lambda e: F.struct(e["doc"].alias("doc"), e["tf"].alias("tf")))
        .alias("postings"),
    )


def top_postings(tf: DataFrame, k: int = 5, order: str = "frequency") -> DataFrame:
    """The first ``k`` postings of every term as ``(term, rank, doc, tf)``."""
    return top_k_per_group(tf, ["term"], _posting_order(order), k).select(
        "term", "rank", "doc", "tf"
    )


def relevance_scores(tf: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``(term, doc, score)``: the BM25 weight of every term in every document.

    ``tf`` is read several times, so pass a stored table. Rare terms and short
    documents weigh more; a term's weight levels off as it repeats. Only the terms of
    ``wanted`` are scored, if given.
    """
    lengths = tf.groupBy("doc").agg(F.sum("tf").alias("length"))
    corpus = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    holders = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (corpus.n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    size = 0.25 + 0.75 * F.col("length") / F.lit(corpus.mean or 1.0)
    if wanted is not None:
        holders = holders.join(wanted, "term", "left_semi")
    return tf.join(holders, "term").join(lengths, "doc").select(
        "term", "doc", (rarity * 2.2 * F.col("tf") / (F.col("tf") + 1.2 * size)).alias("score"))


def _query_texts(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct query texts with their terms, plus the ``(query_id, query)`` fan-out."""
    asked = requests.where(F.col("query").isNotNull()).select("query_id", "query")
    texts = asked.select("query").distinct()
    terms = texts.select("query", F.posexplode(query_terms(F.col("query"))).alias("tpos", "term"))
    per_term = terms.groupBy("query", "term").agg(F.min("tpos").alias("tpos"))
    return asked, per_term


def search_top_postings(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """Answer ``(query_id, query)`` rows against truncated postings ``(term, rank, doc)``.

    A document is a result when it is among the given postings of every
    distinct query term; results follow the first term's ranks. A document
    listed twice for a term counts once, at its first rank. Output
    ``(query_id, rank, doc)``.
    """
    asked, qterms = _query_texts(requests)
    n_terms = qterms.groupBy("query").agg(F.count(F.lit(1)).alias("n_terms"))
    best = postings.groupBy("term", "doc").agg(F.min("rank").alias("prank"))
    hits = qterms.join(best, "term").groupBy("query", "doc").agg(
        F.count(F.lit(1)).alias("matched"),
        F.min(F.when(F.col("tpos") == 0, F.col("prank"))).alias("first_rank"),
    )
    found = hits.join(n_terms, "query").where(F.col("matched") == F.col("n_terms"))
    ranked = found.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("query").orderBy("first_rank", "doc")),
    )
    return asked.join(ranked, "query").select("query_id", "rank", "doc")


def search_all_postings(requests: DataFrame, tf: DataFrame) -> DataFrame:
    """Answer queries with every document holding all terms, from untruncated ``(term, doc, tf)``.

    Queries are answered in groups of documents, see :mod:`lodestar.operators.batch_search`. Results
    stay packed until the last step. They follow the first term's postings: tf descending, then doc.
    """
    asked, qterms = _query_texts(requests)
    texts = stored(asked.groupBy("query").agg(F.collect_list("query_id").alias("query_ids")).withColumn(
        "question", F.monotonically_increasing_id()), "questions")
    numbers = stored(number_terms(qterms), "asked-terms")
    docs = stored(global_rank(tf.select("doc").where("doc IS NOT NULL").distinct(), [F.col("doc")], "place"), "documents")
    # Sorting these numbers sorts postings by falling frequency, then by name.
    placed = stored(tf.join(qterms.select("term").distinct(), "term", "left_semi").join(docs, "doc").select(
        "term", "doc", (F.lit(PLACES) * (MOST_OFTEN - F.col("tf")) + F.col("place")).alias("value")), "placed-postings")
    df = placed.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    long_terms = df.where(F.col("df") > LONG_RESULT).select("term")
    cuts = placed.join(long_terms, "term", "left_semi").groupBy("term").agg(
        F.percentile_approx("value", [i / 64 for i in range(1, 64)]).alias("cuts"))
    whole = texts.join(qterms, "query").join(numbers, "term").join(cuts, "term", "left").groupBy("question").agg(
        F.collect_list("number").alias("terms"), F.max(F.when(F.col("tpos") == 0, F.col("number"))).alias("first"),
        F.max(F.when(F.col("tpos") == 0, F.col("cuts"))).alias("cuts"))
    results = answer_in_groups(stored(whole, "numbered-questions"), placed, numbers, _documents_with_all,
                               "question long, piece int, found array<long>")
    # Pieces of a result follow one another, so each is sorted alone.
    pieces = results.repartition("question").groupBy("question", "piece").agg(
        F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
    before = Window.partitionBy("question").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum(F.size("found")).over(before), F.lit(0)))
    ranked = pieces.join(texts, "question").select("query_ids", "before", F.posexplode("found").alias("pos", "value"))
    ranked = ranked.select(F.explode("query_ids").alias("query_id"), (F.col("before") + F.col("pos") + 1).cast("int").alias("rank"),
                           (F.col("value") % PLACES).cast("int").alias("place"))
    return ranked.join(docs, "place").select("query_id", "rank", "doc")


def _documents_with_all(index: Postings, asked: dict) -> Iterator[tuple]:
    """The first term's postings in documents that hold every term, cut where its ``cuts`` are."""
    docs, found = index.of(asked["first"])
    for term in asked["terms"]:
        if term != asked["first"]:
            held = np.zeros(len(index.docs), bool)
            held[index.of(term)[0]] = True
            found, docs = found[held[docs]], docs[held[docs]]
    pieces = np.searchsorted(np.array(asked["cuts"] or [], "int64"), found)
    for piece in np.unique(pieces).tolist():
        yield asked["question"], piece, found[pieces == piece]
