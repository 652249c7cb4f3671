"""More ways to search the corpus: phrases, misspelt words, and an index kept in segments.

Each ``*_SQL`` constant is an independent DuckDB statement of what the job
returns, over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import term_pattern, tokenize
from lodestar.operators.phrase_search import phrase_hits
from lodestar.operators.ranked_search import best_documents
from lodestar.operators.relational import top_k_per_group
from lodestar.operators.typo_search import search_with_typos
from lodestar.plans import text_index as T
from lodestar.session import new_output_path, stored
from lodestar.sources.index_segments import IndexSegments
from lodestar.sources.tables import written


def phrase_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per query the ``k`` documents that hold all its words in a row most often, and where first.

    Queries and lines become terms by the index profile, stop words included.
    """
    asked = T.requests(spark, folder).select("query_id", tokenize(F.col("query"), "index").alias("phrase"))
    asked = asked.where(F.size("phrase") > 0)
    hits = phrase_hits(T.corpus(spark, folder), asked.select("phrase").distinct())
    best = top_k_per_group(hits, ["phrase"], [F.col("n_hits").desc(), F.col("doc")], k)
    return asked.join(best, "phrase").select("query_id", "rank", "doc", "n_hits", "first_line")


PHRASE_SEARCH_SQL = f"""WITH {T.tokens_sql("index")},
placed AS (SELECT doc, line_no, term, row_number() OVER (PARTITION BY doc ORDER BY line_no, pos) AS nth FROM tok),
q AS (
  SELECT query_id, regexp_extract_all(lower(replace(query, chr(304), 'i' || chr(775))),
                                      '{term_pattern("index").replace("'", "''")}') AS terms
  FROM search_requests
),
qt AS (SELECT query_id, len(terms) AS n, unnest(terms) AS term, unnest(generate_series(0, len(terms) - 1)) AS i FROM q),
runs AS (
  SELECT query_id, doc, nth - i AS start, min(line_no) AS line_no
  FROM qt JOIN placed USING (term) GROUP BY query_id, n, doc, nth - i HAVING count(*) = n
),
hits AS (SELECT query_id, doc, count(*) AS n_hits, min(line_no) AS first_line FROM runs GROUP BY query_id, doc)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY n_hits DESC, doc) AS INTEGER) AS rank,
       doc, n_hits, first_line
FROM hits QUALIFY rank <= 10
"""


def typo_tolerant_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per query the ``k`` documents that hold every word, or one that is a single edit away from it."""
    asked = T.requested_terms(spark, folder)
    tf = stored(T.term_frequencies(spark, folder), "term-frequencies")
    best = search_with_typos(asked.select("terms").distinct(), tf, k)
    return asked.join(best, "terms").select("query_id", "rank", "doc", "n_exact", "n_hits")


def search_index_segments(spark: SparkSession, folder: str, k: int = 10, index: str | None = None,
                          rejects_output: str | None = None) -> DataFrame:
    """Ranked search over a stored text index and new text, as if both were one index.

    ``index`` is the folder of the segments. A new one starts with the stored index; the
    corpus lines are then added as new text. Corrupt lines and repeated terms of the stored
    index are left out and go to ``rejects_output``.
    """
    segments = IndexSegments(spark, index or new_output_path(spark, "index-segments"))
    if not segments.segments():
        loaded = T.stored_index(spark, folder)
        written(loaded.rejects, rejects_output)
        segments.add(loaded.postings.select("term", "doc", "tf"))
    segments.add(T.term_frequencies(spark, folder))
    segments.merge_small()
    return best_documents(T.requested_terms(spark, folder), stored(segments.postings(), "term-frequencies"), k)


SEARCH_INDEX_SEGMENTS_SQL = T.ranked_sql(f"""{T.STORED_POSTINGS_SQL}, {T.NEW_TF_SQL},
tfs AS (
  SELECT term, doc, CAST(sum(tf) AS BIGINT) AS tf
  FROM (SELECT term, doc, tf FROM stored_long UNION ALL SELECT term, doc, tf FROM new_tfs)
  GROUP BY term, doc HAVING sum(tf) <> 0)""")
