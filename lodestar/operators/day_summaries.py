"""Top hashtags of any range of days from small summaries, one per day.

A summary keeps the ``SUMMARY_SIZE`` most frequent hashtags of its day, each less the count of the
first one left out. Summaries made so can be merged again and again: together they miss at most
one occurrence in ``SUMMARY_SIZE`` of a hashtag's count, however many days or deliveries they cover.

Stored summaries are versioned per day. New posts add a version to their own days only, and
readers take the newest one of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.posts import hashtag_counts, utc_day
from lodestar.operators.relational import top_k_per_group
from lodestar.session import stored
from lodestar.sources.tables import read_if_exists

SUMMARY_SIZE = 2000
SUMMARIES = "version long, day date, hashtag string, n long"


def summarized(counts: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """(day, hashtag, n) cut to the summary of each day; rows of several summaries are merged.

    A row without a hashtag says that the day has posts.
    """
    merged = counts.groupBy("day", "hashtag").agg(F.sum("n").alias("n"))
    tags = merged.where("hashtag IS NOT NULL")
    first = top_k_per_group(tags, ["day"], [F.col("n").desc(), F.col("hashtag")], size + 1)
    cut = F.max(F.when(F.col("rank") > size, F.col("n"))).over(Window.partitionBy("day"))
    kept = first.withColumn("cut", F.coalesce(cut, F.lit(0))).where(F.col("rank") <= size)
    return kept.select("day", "hashtag", (F.col("n") - F.col("cut")).alias("n")).union(merged.where("hashtag IS NULL"))


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The newest summary of every day."""
    rows = read_if_exists(spark, table, SUMMARIES)
    newest = rows.groupBy("day").agg(F.max("version").alias("version"))
    return rows.join(newest, ["day", "version"]).select("day", "hashtag", "n")


def add_posts(spark: SparkSession, posts: DataFrame, table: str) -> None:
    """Merge new posts into the stored summaries of their days."""
    dated = posts.select("text", utc_day(F.col("created_at")).alias("day"))
    days = dated.select("day", F.lit(None).cast("string").alias("hashtag"), F.lit(0).cast("long").alias("n")).distinct()
    new = stored(summarized(hashtag_counts(dated, "day").union(days)), "day-summaries")
    old = read_summaries(spark, table).join(new.select("day").distinct(), "day", "left_semi")
    version = (read_if_exists(spark, table, SUMMARIES).agg(F.max("version")).first()[0] or 0) + 1
    merged = stored(summarized(old.unionByName(new)), "day-summaries")
    merged.select(F.lit(version).cast("long").alias("version"), "day", "hashtag", "n").write.mode("append").parquet(table)


def range_ranking(summaries: DataFrame, ranges: DataFrame, k: int) -> DataFrame:
    """(first_day, last_day, rank, hashtag, est_n): the top ``k`` hashtags of each range of days."""
    days = ranges.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    counts = days.join(summaries.where("hashtag IS NOT NULL"), "day").groupBy("first_day", "last_day", "hashtag").agg(
        F.sum("n").cast("double").alias("est_n"))
    return top_k_per_group(counts, ["first_day", "last_day"], [F.col("est_n").desc(), F.col("hashtag")], k).select(
        "first_day", "last_day", "rank", "hashtag", "est_n")
