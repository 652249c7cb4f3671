"""Search for words that follow one another, across line breaks.

Lines are read with the first terms of the lines after them, so every run of terms that a phrase can
match starts in exactly one line. Runs as long as one of the phrases are compared with the phrases
as a whole, so a common word costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import tokenize
from lodestar.operators.relational import rank_within_groups

#: Lines of a document that one window looks at.
BLOCK_LINES = 1024


def lines_with_next_terms(lines: DataFrame, n_next: int) -> DataFrame:
    """(doc, line_no, terms, n): the ``n`` terms of each line and up to ``n_next`` that follow it.

    Lines without terms are left out. Documents are cut into blocks of lines, and each block also gets
    the first lines of the next one, so a long document isn't one window.
    """
    some = lines.select("doc", "line_no", tokenize(F.col("line"), "index").alias("own")).where(F.size("own") > 0)
    if not n_next:
        return some.select("doc", "line_no", F.col("own").alias("terms"), F.size("own").alias("n"))
    at = rank_within_groups(some, ["doc"], [F.col("line_no")], "at", "long").withColumn("at", F.expr("at - 1"))
    # n_next lines with terms hold at least n_next terms.
    blocks = F.sequence(F.floor((F.col("at") - n_next) / BLOCK_LINES), F.floor(F.col("at") / BLOCK_LINES))
    at = at.select("*", F.explode(blocks).alias("block")).where("block >= 0")
    following = Window.partitionBy("doc", "block").orderBy("at").rowsBetween(1, n_next)
    opening = F.slice("own", 1, n_next)
    after = F.slice(F.flatten(F.collect_list(opening).over(following)), 1, n_next)
    whole = at.withColumn("after", after).where(F.floor(F.col("at") / BLOCK_LINES) == F.col("block"))
    return whole.select("doc", "line_no", F.concat("own", "after").alias("terms"), F.size("own").alias("n"))


def phrase_hits(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, doc, n_hits, first_line): where the distinct ``phrase`` arrays occur in the lines."""
    lengths = sorted(r[0] for r in phrases.select(F.size("phrase")).distinct().collect())
    if not lengths:
        return phrases.select("phrase", F.lit("").alias("doc"), F.lit(0).cast("long").alias("n_hits"),
                              F.lit(0).cast("long").alias("first_line"))
    texts = lines_with_next_terms(lines, lengths[-1] - 1)
    starts = texts.select("doc", "line_no", "terms", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("start"))
    # Near the end of a document longer runs don't exist.
    runs = starts.select("doc", "line_no", F.explode(F.array(*(
        F.when(F.col("start") + n - 1 <= F.size("terms"), F.slice("terms", F.col("start"), F.lit(n)))
        for n in lengths))).alias("phrase"))
    return runs.join(phrases, "phrase").groupBy("phrase", "doc").agg(
        F.count(F.lit(1)).alias("n_hits"), F.min("line_no").alias("first_line"))
