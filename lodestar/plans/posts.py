"""Post collection and hashtag analytics over ``posts`` and ``tag_count_lines``.

Hashtags are pieces of a post split on space, TAB, LF, CR and FF, trimmed
of characters at or below U+0020, lower-cased, and starting with '#'.
Counting is a grouped count with map-side partial aggregation, so a
hashtag carried by a sixth of all posts becomes one row per task before the
shuffle.

Each ``*_SQL`` constant is an independent DuckDB statement of what the job
returns, over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lodestar.operators import posts as ops
from lodestar.operators.day_summaries import add_posts, range_ranking, read_summaries
from lodestar.session import new_output_path
from lodestar.sources.count_lines import read_key_counts, rejected_key_counts
from lodestar.sources.tables import SCHEMAS, read_if_exists, read_table, written
from lodestar.sources.text_sinks import export_lines, key_value_line

# Example search used when a job is run without arguments.
DEFAULT_TERM = "flashsale"
DEFAULT_SINCE = "2026-03-01"
DEFAULT_UNTIL = "2026-03-08"
COLLECTION_LIMIT = 60_000

# Size of the sketches behind distinct-hashtag estimates, as a power of two.
SKETCH_LOG_SIZE = 12


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def collect_posts(spark: SparkSession, folder: str, term: str = DEFAULT_TERM,
                  since: date | str = DEFAULT_SINCE, until: date | str = DEFAULT_UNTIL,
                  lang: str | None = "en", limit: int = COLLECTION_LIMIT) -> DataFrame:
    """Posts matching ``term`` in ``[since, until)`` UTC and ``lang``, newest ids first.

    One row per post (re-fetched copies merged), at most ``limit`` rows,
    ranked 1.. in descending post_id order.
    """
    return ops.search_posts(posts(spark, folder), term, since, until, lang, limit)


def collection_filter_sql() -> str:
    """DuckDB predicate of the example collection (default term, dates and language)."""
    return (
        f"contains(lower(text), '{DEFAULT_TERM}') AND lang = 'en'"
        f" AND created_at >= TIMESTAMPTZ '{DEFAULT_SINCE} 00:00:00+00'"
        f" AND created_at < TIMESTAMPTZ '{DEFAULT_UNTIL} 00:00:00+00'"
    )


COLLECT_POSTS_SQL = f"""
WITH d AS (SELECT DISTINCT post_id, created_at, text FROM posts WHERE {collection_filter_sql()})
SELECT CAST(row_number() OVER (ORDER BY post_id DESC) AS INTEGER) AS rank, post_id, created_at, text
FROM d ORDER BY post_id DESC LIMIT {COLLECTION_LIMIT}
"""


def hashtag_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Occurrences of every hashtag; the export writes ``hashtag TAB n``."""
    counts = ops.hashtag_counts(posts(spark, folder))
    return export_lines(counts, key_value_line("hashtag", "n"), output)


# Full Unicode lower-casing maps capital I with dot above to 'i' plus U+0307.
HASHTAG_ROWS_SQL = r"""
pieces AS (
  SELECT post_id, created_at, lang,
         unnest(string_split_regex(text, '[ \t\n\r\f]')) AS piece
  FROM {source}
),
tags AS (
  SELECT post_id, created_at, lang,
         lower(replace(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                       chr(304), 'i' || chr(775))) AS hashtag
  FROM pieces
),
h AS (SELECT * FROM tags WHERE starts_with(hashtag, '#'))"""

HASHTAG_COUNTS_SQL = f"""WITH {HASHTAG_ROWS_SQL.format(source='posts')}
SELECT hashtag, count(*) AS n FROM h GROUP BY hashtag
"""


def hashtag_counts_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Hashtag counts as ``(hashtag, line)`` with line ``hashtag TAB n``, the format
    :func:`read_tag_count_lines` reads back."""
    lines = ops.hashtag_counts(posts(spark, folder)).select(
        "hashtag", key_value_line("hashtag", "n").alias("line")
    )
    return export_lines(lines, F.col("line"), output)


HASHTAG_COUNTS_TEXT_SQL = f"""WITH {HASHTAG_ROWS_SQL.format(source='posts')}
SELECT hashtag, hashtag || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM h GROUP BY hashtag
"""


def daily_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each hashtag per UTC calendar day of posting."""
    dated = posts(spark, folder).withColumn("day", ops.utc_day(F.col("created_at")))
    return ops.hashtag_counts(dated, "day").select("day", "hashtag", "n")


DAILY_HASHTAG_COUNTS_SQL = f"""WITH {HASHTAG_ROWS_SQL.format(source='posts')}
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, hashtag, count(*) AS n
FROM h GROUP BY ALL
"""


def hashtag_counts_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences per language tag; a null tag is its own group."""
    return ops.hashtag_counts(posts(spark, folder), "lang").select("lang", "hashtag", "n")


HASHTAG_COUNTS_BY_LANGUAGE_SQL = f"""WITH {HASHTAG_ROWS_SQL.format(source='posts')}
SELECT lang, hashtag, count(*) AS n FROM h GROUP BY ALL
"""


def approx_distinct_hashtags_per_day(spark: SparkSession, folder: str,
                                     log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct hashtags per UTC day, from a HyperLogLog sketch per day."""
    tags = ops.extract_hashtags(
        posts(spark, folder).withColumn("day", ops.utc_day(F.col("created_at"))), "day"
    )
    return tags.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("hashtag", F.lit(log_size)))
        .cast("double").alias("est_distinct")
    )


def approx_top_hashtags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags with their counts.

    Counts come from the partially aggregated grouped count, which is
    exact at no extra cost, so every estimate is the true count.
    """
    top = ops.top_counts(ops.hashtag_counts(posts(spark, folder)), k)
    return top.select("hashtag", F.col("n").cast("double").alias("est_n"))


def term_hashtag_ranking(spark: SparkSession, folder: str, term: str = DEFAULT_TERM,
                         since: date | str = DEFAULT_SINCE, until: date | str = DEFAULT_UNTIL,
                         lang: str | None = "en", limit: int = COLLECTION_LIMIT,
                         k: int = 10) -> DataFrame:
    """Top ``k`` hashtags among the posts :func:`collect_posts` returns, in one plan."""
    collected = ops.search_posts(posts(spark, folder), term, since, until, lang, limit)
    return ops.top_counts(ops.hashtag_counts(collected), k)


TERM_HASHTAG_RANKING_SQL = f"""
WITH sel AS (
  SELECT DISTINCT post_id, created_at, lang, text FROM posts WHERE {collection_filter_sql()}
  ORDER BY post_id DESC LIMIT {COLLECTION_LIMIT}
), {HASHTAG_ROWS_SQL.format(source='sel')},
c AS (SELECT hashtag, count(*) AS n FROM h GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM c ORDER BY n DESC, hashtag LIMIT 10
"""


def related_hashtags(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per hashtag, the ``k`` others with the largest share of posts in common.

    The share is posts holding both over posts holding either. Each post counts
    once, and pairs are only formed inside a post.
    """
    return ops.related_hashtags(posts(spark, folder), k)


RELATED_HASHTAGS_SQL = f"""WITH {HASHTAG_ROWS_SQL.format(source='posts')},
d AS (SELECT DISTINCT post_id, hashtag FROM h),
n AS (SELECT hashtag, count(*) AS n FROM d GROUP BY hashtag),
p AS (
  SELECT a.hashtag, b.hashtag AS related, count(*) AS n_shared
  FROM d a JOIN d b ON a.post_id = b.post_id AND a.hashtag <> b.hashtag GROUP BY ALL
),
s AS (
  SELECT p.*, n_shared / (x.n + y.n - n_shared) AS share
  FROM p JOIN n x ON x.hashtag = p.hashtag JOIN n y ON y.hashtag = p.related
)
SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY share DESC, related) AS INTEGER)
       AS rank, related, n_shared, share
FROM s QUALIFY rank <= 5
"""


# --- earlier count outputs ------------------------------------------------------

def tag_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tag_count_lines")


def read_tag_count_lines(spark: SparkSession, folder: str,
                         rejects_output: str | None = None) -> DataFrame:
    """Valid ``key n`` lines as ``(file_name, line_no, key, n)``; ``rejects_output``
    stores the quarantine of the other lines with their reason."""
    lines = tag_count_lines(spark, folder)
    written(rejected_key_counts(lines), rejects_output)
    return read_key_counts(lines)


_COUNT_LINES_SQL = r"""
f AS (
  SELECT file_name, line_no,
         string_split_regex(regexp_replace(line, '[ \t\n\r\f\x0B]+$', ''), '[ \t\n\r\f\x0B]')
         AS fields
  FROM tag_count_lines
),
kc AS (
  SELECT file_name, line_no, fields[1] AS key, TRY_CAST(fields[2] AS BIGINT) AS n FROM f
  WHERE len(fields) = 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
    AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL
)"""

READ_TAG_COUNT_LINES_SQL = f"WITH {_COUNT_LINES_SQL} SELECT file_name, line_no, key, n FROM kc"


def top_hashtags(spark: SparkSession, folder: str, k: int = 10,
                 output: str | None = None) -> DataFrame:
    """Sum counts per key over every count file and rank the ``k`` largest totals."""
    counts = read_key_counts(tag_count_lines(spark, folder))
    totals = counts.groupBy(F.col("key").alias("hashtag")).agg(F.sum("n").alias("n"))
    return export_lines(ops.top_counts(totals, k), key_value_line("hashtag", "n"), output, "rank")


TOP_HASHTAGS_SQL = f"""WITH {_COUNT_LINES_SQL},
t AS (SELECT key AS hashtag, CAST(sum(n) AS BIGINT) AS n FROM kc GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM t ORDER BY n DESC, hashtag LIMIT 10
"""


# --- keyed post table ---------------------------------------------------------

def upsert_posts(spark: SparkSession, incoming: DataFrame, table: str) -> None:
    """Merge posts into the Parquet table at ``table`` keyed by post_id.

    Only ids not yet stored are appended, so re-running with the same input
    (or any part of it) changes nothing. The table is partitioned by the UTC
    day of ``created_at``; a re-fetched post carries the same day, so the
    anti-join matches on ``(day, post_id)``. Spark does not prune partitions
    for an anti-join, so the stored ids are first semi-joined with the
    incoming days: that join gets dynamic partition pruning, and only the id
    column of the days the incoming posts fall on is read, not the whole
    history. The stored file list is fixed when the plan is built, so the
    append never sees its own output. Rows are gathered by day before writing,
    in tasks of even size, so a merge adds few files to each day.
    """
    fresh = unseen_posts(spark, incoming, table).hint("rebalance", "day")
    fresh.write.mode("append").partitionBy("day").parquet(table)


def _post_table(spark: SparkSession, table: str) -> DataFrame:
    return read_if_exists(spark, table, StructType([*SCHEMAS["posts"], StructField("day", DateType())]))


def unseen_posts(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Incoming posts, once per post_id, whose ``(day, post_id)`` the table does not hold yet."""
    fresh = (
        incoming.select("post_id", "created_at", "lang", "text")
        .dropDuplicates(["post_id"])
        .withColumn("day", ops.utc_day(F.col("created_at")))
    )
    # Pruning needs the day list broadcast. Its size is bounded by the date type
    # itself: at most 3.65 million days (years 1 to 9999), a few tens of MB
    # however many posts arrive; a batch spans a handful.
    days = F.broadcast(fresh.select("day").distinct())
    touched = _post_table(spark, table).select("day", "post_id").join(days, "day", "left_semi")
    return fresh.join(touched, ["day", "post_id"], "left_anti")


def read_post_table(spark: SparkSession, table: str) -> DataFrame:
    """The keyed post table as ``(post_id, created_at, lang, text)``."""
    return _post_table(spark, table).select("post_id", "created_at", "lang", "text")


def posts_upsert_by_id(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the collected posts into a table keyed by post_id and return the table.

    ``table`` defaults to a new folder under the session's shared checkpoint folder.
    """
    target = table or new_output_path(spark, "posts_by_id")
    upsert_posts(spark, posts(spark, folder), target)
    return read_post_table(spark, target)


POSTS_UPSERT_BY_ID_SQL = """
SELECT DISTINCT post_id, created_at, lang, text FROM posts
"""


def hashtag_range_ranking(spark: SparkSession, folder: str, k: int = 10,
                          ranges: list[tuple[date, date]] | None = None, table: str | None = None) -> DataFrame:
    """The top ``k`` hashtags of each range of days, estimated from small daily summaries alone.

    The posts are first merged into the summaries of ``table``, by default a new folder. ``ranges`` are
    (first day, last day), by default the week that begins with each day that has posts.
    """
    table = table or new_output_path(spark, "day-summaries")
    add_posts(spark, posts(spark, folder), table)
    summaries = read_summaries(spark, table)
    if ranges is None:
        wanted = summaries.select(F.col("day").alias("first_day"), F.date_add("day", 6).alias("last_day"))
    else:
        wanted = spark.createDataFrame(ranges, "first_day date, last_day date")
    return range_ranking(summaries, wanted, k)


def tag_count_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of earlier count outputs: ``(file_name, line_no, line, reason)``.

    ``fields`` when a line does not split into exactly two fields, ``count``
    when the second is not a 64-bit decimal integer.
    """
    return rejected_key_counts(tag_count_lines(spark, folder))


TAG_COUNT_LINE_REJECTS_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, line,
         string_split_regex(regexp_replace(line, '[ \t\n\r\f\x0B]+$', ''), '[ \t\n\r\f\x0B]')
         AS fields
  FROM tag_count_lines
)
SELECT file_name, line_no, line,
       CASE WHEN len(fields) <> 2 THEN 'fields' ELSE 'count' END AS reason
FROM f
WHERE len(fields) <> 2 OR NOT regexp_full_match(fields[2], '[+-]?[0-9]+')
   OR TRY_CAST(fields[2] AS BIGINT) IS NULL
"""
