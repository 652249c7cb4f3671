"""Forward word co-occurrence over ``corpus_lines``: pairs, marginals, stripes.

Terms per line come from the ``pairs`` profile (digits and '%' inside
terms) for pair statistics and from the ``stripes`` profile ('+' inside
terms) for stripes. No stop list is applied. See
:mod:`lodestar.operators.cooccurrence` for how the quadratic expansion is
spread over tasks.

Each ``*_SQL`` constant is an independent DuckDB statement of what the job
returns, over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import cooccurrence as co
from lodestar.plans.text_index import tokens_sql, corpus
from lodestar.sources.text_sinks import export_lines, pair_line, stripe_line


#: Shares that the terms of a corpus are dealt over, each with a task of its own that counts its
#: distinct pairs in memory. More shares need less memory each, but long lines are sent to more of them.
#: Up to 200 tasks, Spark writes the lines straight to their files and doesn't sort them first.
CORPUS_SHARES = 192


def _terms(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    return co.line_terms(corpus(spark, folder), profile)


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(w1, w2, n)``: ordered term pairs i < j within a line, counted over the corpus."""
    return co.pair_counts(_terms(spark, folder, "pairs"), shares=CORPUS_SHARES)


def word_follower_marginals(spark: SparkSession, folder: str) -> DataFrame:
    """``(w1, m)``: the number of forward pairs each term starts."""
    return co.follower_marginals(_terms(spark, folder, "pairs"))


def cooccurrence_pairs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``(w1, w2, rel_freq)`` = n(w1, w2) / m(w1); the export writes ``(w1,w2) TAB rel_freq``."""
    terms = _terms(spark, folder, "pairs")
    counts = co.pair_counts(terms, shares=CORPUS_SHARES)
    result = co.relative_frequencies(counts, co.follower_marginals(terms))
    return export_lines(result, pair_line(), output)


def top_followers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per term, its ``k`` most likely followers by relative frequency (ties by w2).

    Relative frequencies are computed only for the candidates that can rank,
    not for every distinct pair.
    """
    terms = _terms(spark, folder, "pairs")
    candidates = co.top_follower_candidates(terms, k, shares=CORPUS_SHARES)
    return co.top_followers(co.relative_frequencies(candidates, co.follower_marginals(terms)), k)


def cooccurrence_stripes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``(w1, stripe)``: per later term u, occurrences of w1 followed at least once by u."""
    presence = co.follower_presence_counts(_terms(spark, folder, "stripes"), shares=CORPUS_SHARES)
    result = co.stripes(presence)
    return export_lines(result, stripe_line(), output)


def write_stripes_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stripes as ``(w1, line)`` with line ``w1------>`` TAB ``{u:n, v:m, }``."""
    lines = cooccurrence_stripes(spark, folder).select("w1", stripe_line().alias("line"))
    return export_lines(lines, F.col("line"), output)


_PAIRS_SQL = f"""{tokens_sql('pairs')},
pc AS (
  SELECT a.term AS w1, b.term AS w2, count(*) AS n
  FROM tok a JOIN tok b ON a.doc = b.doc AND a.line_no = b.line_no AND a.pos < b.pos
  GROUP BY a.term, b.term
),
mg AS (SELECT w1, CAST(sum(n) AS BIGINT) AS m FROM pc GROUP BY w1)"""

PAIR_COUNTS_SQL = f"WITH {_PAIRS_SQL} SELECT w1, w2, n FROM pc"

WORD_FOLLOWER_MARGINALS_SQL = f"WITH {_PAIRS_SQL} SELECT w1, m FROM mg"

COOCCURRENCE_PAIRS_SQL = f"""WITH {_PAIRS_SQL}
SELECT pc.w1, pc.w2, pc.n / mg.m AS rel_freq FROM pc JOIN mg ON pc.w1 = mg.w1
"""

TOP_FOLLOWERS_SQL = f"""WITH {_PAIRS_SQL},
rf AS (SELECT pc.w1, pc.w2, pc.n / mg.m AS rel_freq FROM pc JOIN mg ON pc.w1 = mg.w1),
rk AS (SELECT *, row_number() OVER (PARTITION BY w1 ORDER BY rel_freq DESC, w2) AS r FROM rf)
SELECT w1, CAST(r AS INTEGER) AS rank, w2, rel_freq FROM rk WHERE r <= 5
"""

_STRIPES_SQL = f"""{tokens_sql('stripes')},
pres AS (
  SELECT DISTINCT a.doc, a.line_no, a.pos, a.term AS w1, b.term AS u
  FROM tok a JOIN tok b ON a.doc = b.doc AND a.line_no = b.line_no AND a.pos < b.pos
),
sc AS (SELECT w1, u, count(*) AS n FROM pres GROUP BY w1, u)"""

COOCCURRENCE_STRIPES_SQL = f"""WITH {_STRIPES_SQL}
SELECT w1, map_from_entries(list({{'key': u, 'value': n}})) AS stripe FROM sc GROUP BY w1
"""

WRITE_STRIPES_TEXT_SQL = f"""WITH {_STRIPES_SQL}
SELECT w1, w1 || '------>' || chr(9) || '{{'
       || string_agg(u || ':' || CAST(n AS VARCHAR) || ', ', '' ORDER BY u) || '}}' AS line
FROM sc GROUP BY w1
"""
