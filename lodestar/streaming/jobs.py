"""Structured Streaming jobs: post collection, running counts and streamed search.

Each job reads a table as a file stream (new Parquet files are new input), keeps
its progress in a checkpoint, and catches up with everything available before
returning the result table. Run it again with the same ``checkpoint`` and
``output`` to continue after a stop: committed batches are not re-read and a
replayed batch replaces its own output. No job holds state between batches.
When the paths are not given, fresh ones are taken under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.records import valid_review
from lodestar.operators import posts as post_ops
from lodestar.operators import text_index as ix
from lodestar.plans import posts as _posts_plans
from lodestar.plans import reviews as _review_plans
from lodestar.plans import text_index as _index_plans
from lodestar.plans.posts import (
    DEFAULT_SINCE,
    DEFAULT_TERM,
    DEFAULT_UNTIL,
    read_post_table,
    upsert_posts,
)
from lodestar.plans.text_index import (
    SEARCH_DEPTH,
    index_frequencies,
    requests,
    stop_words,
    term_frequencies,
)
from lodestar.session import new_output_path
from lodestar.sources.tables import SCHEMAS, read_if_exists
from lodestar.streaming.sinks import (
    merge_batches,
    read_batches,
    read_totals,
    run_until_caught_up,
    write_batches,
)

POSTINGS_SCHEMA = "term string, rank int, doc string, tf bigint"


def table_stream(spark: SparkSession, folder: str, name: str, source: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table of ``folder``, one file or a folder of part files, or every file of ``source``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source:
        return reader.parquet(source)
    # A file stream takes a single file only as a match of a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _paths(spark: SparkSession, name: str, checkpoint: str | None,
           output: str | None) -> tuple[str, str]:
    if checkpoint and output:
        return checkpoint, output
    base = new_output_path(spark, name)
    return checkpoint or f"{base}/checkpoint", output or f"{base}/table"


def stream_post_collection(spark: SparkSession, folder: str, term: str = DEFAULT_TERM,
                           since: date | str = DEFAULT_SINCE, until: date | str = DEFAULT_UNTIL,
                           lang: str | None = "en", checkpoint: str | None = None,
                           output: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Collect each matching post once in a keyed post table; returns ``(post_id, created_at, text)``.

    Every batch adds the posts that the table doesn't hold yet, so a post that
    is fetched again, however much later, changes nothing.
    """
    checkpoint, output = _paths(spark, "post_collection", checkpoint, output)
    stream = table_stream(spark, folder, "posts", source, max_files_per_trigger)
    selected = stream.where(post_ops.post_matches(term, since, until, lang))

    def add(batch: DataFrame, batch_id: int) -> None:
        upsert_posts(batch.sparkSession, batch, output)

    run_until_caught_up(selected.writeStream.foreachBatch(add), checkpoint)
    return read_post_table(spark, output).select("post_id", "created_at", "text")


def _running(spark: SparkSession, stream: DataFrame, totals: Callable[[DataFrame], DataFrame],
             keys: list[str], name: str, checkpoint: str | None, output: str | None,
             merge: bool) -> DataFrame:
    """Sums per key over all batches, from the ``totals`` of each; ``merge`` shortens later reads."""
    checkpoint, output = _paths(spark, name, checkpoint, output)
    run_until_caught_up(stream.writeStream.foreachBatch(write_batches(output, totals)), checkpoint)
    schema = totals(stream).schema
    if merge:
        merge_batches(spark, output, keys, schema)
    return read_totals(spark, output, keys, schema)


def stream_hashtag_counts(spark: SparkSession, folder: str, checkpoint: str | None = None,
                          output: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None,
                          merge: bool = False) -> DataFrame:
    """Running ``(hashtag, n)`` over the post stream, every arriving row counting."""
    stream = table_stream(spark, folder, "posts", source, max_files_per_trigger)
    return _running(spark, stream, post_ops.hashtag_counts, ["hashtag"], "hashtag_counts",
                    checkpoint, output, merge)


def stream_hourly_hashtag_windows(spark: SparkSession, folder: str, checkpoint: str | None = None,
                                  output: str | None = None, source: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  merge: bool = False) -> DataFrame:
    """``(window_start, hashtag, n)`` per one-hour UTC window of posting; late posts count in theirs."""
    stream = table_stream(spark, folder, "posts", source, max_files_per_trigger)

    def counts(posts: DataFrame) -> DataFrame:
        hour = F.window("created_at", "1 hour").getField("start")
        return post_ops.hashtag_counts(posts.withColumn("window_start", hour), "window_start")

    return _running(spark, stream, counts, ["window_start", "hashtag"], "hourly_hashtags",
                    checkpoint, output, merge)


def stream_review_averages(spark: SparkSession, folder: str, checkpoint: str | None = None,
                           output: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None,
                           merge: bool = False) -> DataFrame:
    """Running ``(business_id, n_reviews, avg_stars)`` over valid streamed reviews."""
    stream = table_stream(spark, folder, "review_rows", source, max_files_per_trigger)

    def sums(reviews: DataFrame) -> DataFrame:
        return reviews.where(valid_review()).groupBy("business_id").agg(
            F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("sum_stars"))

    totals = _running(spark, stream, sums, ["business_id"], "review_averages",
                      checkpoint, output, merge)
    return totals.select(
        "business_id", "n_reviews", (F.col("sum_stars") / F.col("n_reviews")).alias("avg_stars")
    )


def stream_term_frequencies(spark: SparkSession, folder: str, checkpoint: str | None = None,
                            output: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None,
                            merge: bool = False) -> DataFrame:
    """Running ``(term, doc, tf)`` as corpus lines arrive; the stop list is a static table."""
    stream = table_stream(spark, folder, "corpus_lines", source, max_files_per_trigger)
    stops = stop_words(spark, folder)
    return _running(spark, stream, lambda lines: index_frequencies(lines, stops), ["term", "doc"],
                    "term_frequencies", checkpoint, output, merge)


def stream_search_requests(spark: SparkSession, folder: str, checkpoint: str | None = None,
                           output: str | None = None, index: str | None = None,
                           source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer streamed ``(query_id, query)`` rows against the frequency-ordered index.

    The index's first postings are built once from the corpus and stored as
    Parquet at ``index`` (reused when it already holds an index); each
    micro-batch of queries is then one batch search joined against it.
    """
    checkpoint, output = _paths(spark, "search_requests", checkpoint, output)
    if index is None:
        index = new_output_path(spark, "search_index_postings")
    if read_if_exists(spark, index, POSTINGS_SCHEMA).isEmpty():
        ix.top_postings(term_frequencies(spark, folder), SEARCH_DEPTH).write.mode(
            "append").parquet(index)
    postings = read_if_exists(spark, index, POSTINGS_SCHEMA)

    def answer(batch: DataFrame) -> DataFrame:
        return ix.search_top_postings(batch, postings)

    stream = table_stream(spark, folder, "search_requests", source, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write_batches(output, answer)), checkpoint)
    return read_batches(spark, output, answer(requests(spark, folder)).schema).drop("batch_id")


# Independent DuckDB statements of each stream's final result, over views
# named like the tables; the tests compare the two.
STREAM_HASHTAG_COUNTS_SQL = _posts_plans.HASHTAG_COUNTS_SQL
STREAM_REVIEW_AVERAGES_SQL = _review_plans.BUSINESS_RATING_SUMMARY_SQL
STREAM_TERM_FREQUENCIES_SQL = _index_plans.TERM_FREQUENCIES_SQL
STREAM_SEARCH_REQUESTS_SQL = _index_plans.SEARCH_INDEX_SQL

STREAM_POST_COLLECTION_SQL = f"""
SELECT DISTINCT post_id, created_at, text FROM posts WHERE {_posts_plans.collection_filter_sql()}
"""

STREAM_HOURLY_HASHTAG_WINDOWS_SQL = f"""WITH {_posts_plans.HASHTAG_ROWS_SQL.format(source='posts')}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS window_start,
       hashtag, count(*) AS n
FROM h GROUP BY ALL
"""
