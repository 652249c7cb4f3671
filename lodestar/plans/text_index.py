"""Inverted indexes over ``corpus_lines`` and keyword search over ``search_requests``.

Terms come from the tokenizer profiles of :mod:`lodestar.functions.text`;
stop words are removed by exact match against ``stop_list``. The index is
computed in long form ``(term, doc, tf)``; packed posting arrays are built
only for the two index jobs and their text export.

Each ``*_SQL`` constant is an independent DuckDB statement of what the job
returns, over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import term_pattern
from lodestar.operators import text_index as ix
from lodestar.operators.ranked_search import best_documents
from lodestar.session import stored
from lodestar.sources.postings_text import read_postings
from lodestar.sources.tables import read_table, written
from lodestar.sources.text_files import read_text_lines
from lodestar.sources.text_sinks import (
    INDEX_DELIMITERS,
    ExportError,
    export_lines,
    key_value_line,
    postings_line,
)

SEARCH_DEPTH = 5


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_list")


def _tokens(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    return ix.tokenize_lines(corpus(spark, folder), profile)


def tokenize_index_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Term occurrences ``(doc, line_no, pos, term)``: digits, '+' and '%' separate terms."""
    return _tokens(spark, folder, "index")


def tokenize_pairs_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Term occurrences with the co-occurrence pairs profile: digits and '%' stay in terms."""
    return _tokens(spark, folder, "pairs")


def tokenize_stripes_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Term occurrences with the stripes profile: '+' stays in terms."""
    return _tokens(spark, folder, "stripes")


# Full Unicode lower-casing maps capital I with dot above to 'i' plus a
# combining dot (U+0307); DuckDB's lower() maps it to a plain 'i'.
_LOWER_LINE = "lower(replace(line, chr(304), 'i' || chr(775)))"


def tokens_sql(profile: str) -> str:
    pattern = term_pattern(profile).replace("'", "''")
    return f"""
t AS (SELECT doc, line_no, regexp_extract_all({_LOWER_LINE}, '{pattern}') AS terms
      FROM corpus_lines),
tok AS (
  SELECT doc, line_no, CAST(unnest(generate_series(0, len(terms) - 1)) AS INTEGER) AS pos,
         unnest(terms) AS term
  FROM t
)"""


TOKENIZE_INDEX_PROFILE_SQL = f"WITH {tokens_sql('index')} SELECT * FROM tok"
TOKENIZE_PAIRS_PROFILE_SQL = f"WITH {tokens_sql('pairs')} SELECT * FROM tok"
TOKENIZE_STRIPES_PROFILE_SQL = f"WITH {tokens_sql('stripes')} SELECT * FROM tok"


def tokens_without_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Index-profile occurrences minus exact stop-word matches; ``pos`` counted before removal."""
    return ix.remove_stop_words(_tokens(spark, folder, "index"), stop_words(spark, folder)).select(
        "doc", "line_no", "pos", "term"
    )


_KEPT_SQL = f"""{tokens_sql('index')},
kept AS (SELECT * FROM tok WHERE term NOT IN (SELECT word FROM stop_list))"""

TOKENS_WITHOUT_STOP_WORDS_SQL = f"WITH {_KEPT_SQL} SELECT doc, line_no, pos, term FROM kept"


def index_frequencies(lines: DataFrame, stops: DataFrame | None) -> DataFrame:
    """``(term, doc, tf)`` of a corpus: index profile, stop words removed."""
    tokens = ix.remove_stop_words(ix.tokenize_lines(lines, "index"), stops)
    return ix.term_frequencies(tokens)


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw occurrences of each term in each document."""
    return index_frequencies(corpus(spark, folder), stop_words(spark, folder)).select(
        "term", "doc", "tf"
    )


_TF_SQL = f"""{_KEPT_SQL},
tfs AS (SELECT term, doc, count(*) AS tf FROM kept GROUP BY term, doc)"""

NEW_TF_SQL = f"""{_KEPT_SQL},
new_tfs AS (SELECT term, doc, count(*) AS tf FROM kept GROUP BY term, doc)"""

TERM_FREQUENCIES_SQL = f"WITH {_TF_SQL} SELECT term, doc, tf FROM tfs"


def check_corpus_names(lines: DataFrame, stops: DataFrame | None) -> None:
    """Raise :class:`ExportError` when the index of ``lines`` would hold a delimiter.

    The same verdict as checking the built index, without building it.
    Terms never hold a colon, TAB or line break (those split terms), so only
    two things can break the text format: an indexed term with a backtick,
    which can only come from a line holding one, and a document named with a
    delimiter that keeps at least one term. The first pass reads the ``doc``
    column alone; lines are tokenized only where a backtick or a suspect
    document name was found.
    """
    suspect_docs = lines.select("doc").where(F.col("doc").rlike(INDEX_DELIMITERS)).distinct()
    if not suspect_docs.isEmpty():
        kept = ix.remove_stop_words(
            ix.tokenize_lines(lines.join(suspect_docs, "doc", "left_semi"), "index"), stops
        )
        found = kept.select("doc").limit(1).collect()
        if found:
            raise ExportError(
                f"document {found[0].doc!r} holds a ':', '`', TAB or line break"
            )
    ticked = lines.where(F.col("line").contains("`"))
    kept = ix.remove_stop_words(ix.tokenize_lines(ticked, "index"), stops)
    found = kept.where(F.col("term").contains("`")).select("term").limit(1).collect()
    if found:
        raise ExportError(f"term {found[0].term!r} holds a '`'")


def _index(lines: DataFrame, stops: DataFrame | None, order: str, output: str | None,
           table_output: str | None) -> DataFrame:
    if output:
        check_corpus_names(lines, stops)
    index = written(ix.pack_postings(index_frequencies(lines, stops), order), table_output)
    return export_lines(index, postings_line(), output)


def inverted_index_by_frequency(spark: SparkSession, folder: str, output: str | None = None,
                                table_output: str | None = None) -> DataFrame:
    """Per term, ``postings`` of (doc, tf) by tf descending then doc; untruncated.

    ``table_output`` stores the index as Parquet; ``output`` writes it as text
    lines ``term TAB doc:tf`doc:tf``.
    """
    return _index(corpus(spark, folder), stop_words(spark, folder), "frequency", output,
                  table_output)


def inverted_index_by_document(spark: SparkSession, folder: str, output: str | None = None,
                               table_output: str | None = None) -> DataFrame:
    """Per term, ``postings`` of (doc, tf) in document-name order (code point order)."""
    return _index(corpus(spark, folder), stop_words(spark, folder), "document", output,
                  table_output)


def text_file_index(spark: SparkSession, path: str, stops: DataFrame | None = None,
                    output: str | None = None, table_output: str | None = None,
                    lines_output: str | None = None) -> DataFrame:
    """The frequency-ordered index of a folder of text files, named by their base file names.

    ``lines_output`` also stores the lines read: document, 1-based number and text.
    The text export is in term order.
    """
    lines = read_text_lines(spark, path).withColumnRenamed("file_name", "doc")
    lines = written(lines, lines_output)
    if output:
        check_corpus_names(lines, stops)
    index = written(ix.pack_postings(index_frequencies(lines, stops), "frequency"), table_output)
    return export_lines(index, postings_line(), output, "term")


INVERTED_INDEX_BY_FREQUENCY_SQL = f"""WITH {_TF_SQL}
SELECT term, list({{'doc': doc, 'tf': tf}} ORDER BY tf DESC, doc) AS postings
FROM tfs GROUP BY term
"""

INVERTED_INDEX_BY_DOCUMENT_SQL = f"""WITH {_TF_SQL}
SELECT term, list({{'doc': doc, 'tf': tf}} ORDER BY doc) AS postings
FROM tfs GROUP BY term
"""


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per term: documents holding it (df) and total occurrences (cf)."""
    return term_frequencies(spark, folder).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf")
    )


TERM_DOCUMENT_FREQUENCY_SQL = f"""WITH {_TF_SQL}
SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS cf FROM tfs GROUP BY term
"""


def top_postings(spark: SparkSession, folder: str, k: int = SEARCH_DEPTH) -> DataFrame:
    """The first ``k`` postings per term in frequency order: ``(term, rank, doc, tf)``."""
    return ix.top_postings(term_frequencies(spark, folder), k, "frequency")


def _top_sql(order: str) -> str:
    return f"""{_TF_SQL},
top AS (
  SELECT term, doc, tf, row_number() OVER (PARTITION BY term ORDER BY {order}) AS rk
  FROM tfs QUALIFY rk <= 5
)"""


TOP_POSTINGS_SQL = f"""WITH {_top_sql('tf DESC, doc')}
SELECT term, CAST(rk AS INTEGER) AS rank, doc, tf FROM top
"""


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_requests")


def search_index(spark: SparkSession, folder: str, per_term: int = SEARCH_DEPTH,
                 output: str | None = None) -> DataFrame:
    """Answer every query: documents in the first ``per_term`` postings of each of its terms.

    Results follow the first term's posting order; the export writes
    ``query_id TAB rank TAB doc``.
    """
    postings = ix.top_postings(term_frequencies(spark, folder), per_term, "frequency")
    result = ix.search_top_postings(requests(spark, folder), postings)
    return export_lines(result, key_value_line("query_id", "rank", "doc"), output)


def search_document_ordered_index(spark: SparkSession, folder: str,
                                  per_term: int = SEARCH_DEPTH) -> DataFrame:
    """As :func:`search_index`, against the document-ordered index's first postings."""
    postings = ix.top_postings(term_frequencies(spark, folder), per_term, "document")
    return ix.search_top_postings(requests(spark, folder), postings)


def search_full_conjunctive(spark: SparkSession, folder: str) -> DataFrame:
    """Every document holding all terms of a query, from untruncated postings.

    The search reads the term frequencies three times (document counts,
    candidates, checks), so they are stored once as a table, of which each
    read takes only its columns.
    """
    tf = stored(term_frequencies(spark, folder), "term-frequencies")
    return ix.search_all_postings(requests(spark, folder), tf)


_QUERY_SQL = """
q AS (SELECT query_id, string_split(rtrim(query, ' '), ' ') AS terms
      FROM search_requests WHERE query IS NOT NULL),
qt AS (SELECT query_id, unnest(terms) AS term,
              unnest(generate_series(0, len(terms) - 1)) AS tpos FROM q),
qd AS (SELECT query_id, term, min(tpos) AS tpos FROM qt GROUP BY query_id, term),
nt AS (SELECT query_id, count(*) AS n FROM qd GROUP BY query_id)"""

_SEARCH_TOP_SQL = """
hits AS (
  SELECT qd.query_id, top.doc, count(*) AS matched,
         min(CASE WHEN qd.tpos = 0 THEN top.rk END) AS fr
  FROM qd JOIN top ON qd.term = top.term GROUP BY qd.query_id, top.doc
)
SELECT h.query_id, CAST(row_number() OVER (PARTITION BY h.query_id ORDER BY h.fr, h.doc)
       AS INTEGER) AS rank, h.doc
FROM hits h JOIN nt ON h.query_id = nt.query_id WHERE h.matched = nt.n
"""

SEARCH_INDEX_SQL = f"WITH {_top_sql('tf DESC, doc')}, {_QUERY_SQL}, {_SEARCH_TOP_SQL}"
SEARCH_DOCUMENT_ORDERED_INDEX_SQL = f"WITH {_top_sql('doc')}, {_QUERY_SQL}, {_SEARCH_TOP_SQL}"

SEARCH_FULL_CONJUNCTIVE_SQL = f"""WITH {_TF_SQL}, {_QUERY_SQL},
hits AS (
  SELECT qd.query_id, tfs.doc, count(*) AS matched,
         max(CASE WHEN qd.tpos = 0 THEN tfs.tf END) AS ftf
  FROM qd JOIN tfs ON qd.term = tfs.term GROUP BY qd.query_id, tfs.doc
)
SELECT h.query_id, CAST(row_number() OVER (PARTITION BY h.query_id ORDER BY h.ftf DESC, h.doc)
       AS INTEGER) AS rank, h.doc
FROM hits h JOIN nt ON h.query_id = nt.query_id WHERE h.matched = nt.n
"""


def write_postings_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The frequency-ordered index as ``(term, line)`` text lines.

    Fails, writing nothing, when a term or document holds a colon, backtick,
    TAB or line break. ``output`` writes the lines to a new folder.
    """
    check_corpus_names(corpus(spark, folder), stop_words(spark, folder))
    index = ix.pack_postings(term_frequencies(spark, folder), "frequency")
    return export_lines(index.select("term", postings_line().alias("line")), F.col("line"), output)


WRITE_POSTINGS_TEXT_SQL = f"""WITH {_TF_SQL}
SELECT term, term || chr(9) || string_agg(doc || ':' || CAST(tf AS VARCHAR), '`' ORDER BY tf DESC, doc)
       AS line
FROM tfs GROUP BY term
"""


def stored_index(spark: SparkSession, folder: str):
    """The stored text index of ``posting_lines`` loaded into long form, with its quarantine."""
    return read_postings(read_table(spark, folder, "posting_lines"))


def read_posting_lines(spark: SparkSession, folder: str, table_output: str | None = None,
                       rejects_output: str | None = None) -> DataFrame:
    """Long-form ``(term, rank, doc, tf)`` of a stored text index; corrupt lines quarantined."""
    loaded = stored_index(spark, folder)
    written(loaded.rejects, rejects_output)
    return written(loaded.postings, table_output)


STORED_POSTINGS_SQL = r"""
pl AS (
  SELECT file_name, line_no, line, strpos(line, chr(9)) AS tab,
         CASE WHEN strpos(line, chr(9)) > 0 THEN split_part(line, chr(9), 1) END AS term,
         regexp_replace(substr(line, strpos(line, chr(9)) + 1), '`+$', '') AS rest
  FROM posting_lines
),
ok AS (
  SELECT *, string_split(rest, '`') AS entries FROM pl
  WHERE tab > 0 AND term <> '' AND rest <> ''
    AND len(list_filter(string_split(rest, '`'),
            lambda e: NOT regexp_full_match(e, '[^:]+:[0-9]+')
                 OR TRY_CAST(split_part(e, ':', 2) AS BIGINT) IS NULL)) = 0
),
uniq AS (SELECT term FROM ok GROUP BY term HAVING count(*) = 1),
stored AS (
  SELECT ok.term, CAST(unnest(generate_series(1, len(entries))) AS INTEGER) AS rank,
         unnest(entries) AS entry
  FROM ok JOIN uniq ON ok.term = uniq.term
),
stored_long AS (
  SELECT term, rank, split_part(entry, ':', 1) AS doc,
         CAST(split_part(entry, ':', 2) AS BIGINT) AS tf
  FROM stored
)"""

READ_POSTING_LINES_SQL = f"WITH {STORED_POSTINGS_SQL} SELECT term, rank, doc, tf FROM stored_long"


def search_stored_index(spark: SparkSession, folder: str, per_term: int = SEARCH_DEPTH) -> DataFrame:
    """Answer the query batch against the stored index's first ``per_term`` entries per term."""
    postings = stored_index(spark, folder).postings.where(F.col("rank") <= per_term)
    return ix.search_top_postings(requests(spark, folder), postings)


SEARCH_STORED_INDEX_SQL = f"""WITH {STORED_POSTINGS_SQL},
top AS (SELECT term, doc, min(rank) AS rk FROM stored_long WHERE rank <= 5 GROUP BY term, doc),
{_QUERY_SQL}, {_SEARCH_TOP_SQL}"""


def posting_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of a stored text index: ``(file_name, line_no, line, reason)``.

    Reasons: ``no_tab``, ``empty_term``, ``no_entries``, ``bad_entry`` (an
    entry without exactly one colon, an empty document or a non-integer tf)
    and ``repeated_term`` (every line of a term stored more than once).
    """
    return stored_index(spark, folder).rejects


POSTING_LINE_REJECTS_SQL = r"""
WITH pl AS (
  SELECT file_name, line_no, line, strpos(line, chr(9)) AS tab,
         split_part(line, chr(9), 1) AS term,
         regexp_replace(substr(line, strpos(line, chr(9)) + 1), '`+$', '') AS rest
  FROM posting_lines
), c AS (
  SELECT *, CASE
      WHEN tab = 0 THEN 'no_tab'
      WHEN term = '' THEN 'empty_term'
      WHEN rest = '' THEN 'no_entries'
      WHEN len(list_filter(string_split(rest, '`'),
               lambda e: NOT regexp_full_match(e, '[^:]+:[0-9]+')
                         OR TRY_CAST(split_part(e, ':', 2) AS BIGINT) IS NULL)) > 0
        THEN 'bad_entry'
    END AS reason
  FROM pl
), rep AS (SELECT term FROM c WHERE reason IS NULL GROUP BY term HAVING count(*) > 1)
SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, 'repeated_term' FROM c
WHERE reason IS NULL AND term IN (SELECT term FROM rep)
"""


def extend_stored_index(spark: SparkSession, folder: str, output: str | None = None,
                        table_output: str | None = None,
                        rejects_output: str | None = None) -> DataFrame:
    """The stored text index with the corpus lines added as new text, in frequency order.

    Frequencies of a term in a document add up, so lines can be added in any
    number of runs. Stored terms stay as they are; only new text is tokenized.
    """
    loaded = stored_index(spark, folder)
    written(loaded.rejects, rejects_output)
    if output:
        check_corpus_names(corpus(spark, folder), stop_words(spark, folder))
    both = loaded.postings.select("term", "doc", "tf").union(term_frequencies(spark, folder))
    index = ix.pack_postings(both.groupBy("term", "doc").agg(F.sum("tf").alias("tf")), "frequency")
    return export_lines(written(index, table_output), postings_line(), output)


EXTEND_STORED_INDEX_SQL = f"""WITH {STORED_POSTINGS_SQL}, {_TF_SQL},
every AS (
  SELECT term, doc, CAST(sum(tf) AS BIGINT) AS tf
  FROM (SELECT term, doc, tf FROM stored_long UNION ALL SELECT term, doc, tf FROM tfs)
  GROUP BY term, doc)
SELECT term, list({{'doc': doc, 'tf': tf}} ORDER BY tf DESC, doc) AS postings
FROM every GROUP BY term
"""


def requested_terms(spark: SparkSession, folder: str) -> DataFrame:
    """(query_id, terms): queries as sorted distinct terms, made like those of corpus lines."""
    asked = requests(spark, folder).select("query_id", F.col("query").alias("line"))
    terms = ix.remove_stop_words(
        ix.tokenize_lines(asked, "index", ("query_id",)), stop_words(spark, folder))
    return terms.groupBy("query_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def ranked_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most relevant documents per query, by BM25 over the terms that they hold.

    Queries become terms like corpus lines do, and queries with the same terms
    are answered once. Postings that can't reach the results aren't expanded.
    """
    tf = stored(term_frequencies(spark, folder), "term-frequencies")
    return best_documents(requested_terms(spark, folder), tf, k)


def ranked_sql(tfs: str) -> str:
    """Ranked search over the view ``tfs`` that the given clauses define."""
    return f"""WITH {tfs},
lens AS (SELECT doc, sum(tf) AS len FROM tfs GROUP BY doc),
dfs AS (SELECT term, count(*) AS df FROM tfs GROUP BY term),
scored AS (
  SELECT term, doc, ln(1 + ((SELECT count(*) FROM lens) - df + 0.5) / (df + 0.5)) * 2.2 * tf
         / (tf + 1.2 * (0.25 + 0.75 * len / (SELECT avg(len) FROM lens))) AS score
  FROM tfs JOIN lens USING (doc) JOIN dfs USING (term)
),
qt AS (
  SELECT DISTINCT query_id, unnest(regexp_extract_all(
    lower(replace(query, chr(304), 'i' || chr(775))), '{term_pattern("index").replace("'", "''")}')) AS term
  FROM search_requests
),
found AS (
  SELECT query_id, doc, round(sum(score), 9) AS score
  FROM qt JOIN scored USING (term) WHERE term NOT IN (SELECT word FROM stop_list) GROUP BY query_id, doc
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc) AS INTEGER)
       AS rank, doc, score
FROM found QUALIFY rank <= 10
"""


RANKED_SEARCH_SQL = ranked_sql(_TF_SQL)
