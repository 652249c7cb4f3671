"""Post selection, hashtag extraction and hashtag counting."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import hashtag_pieces, normalize_hashtag
from lodestar.operators.relational import top_k, top_k_per_group
from lodestar.session import stored


def utc_midnight(day: date | str) -> datetime:
    """00:00 UTC of a calendar day given as a date or ``YYYY-MM-DD``."""
    if isinstance(day, str):
        day = date.fromisoformat(day)
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def post_matches(term: str, since: date | str, until: date | str,
                 lang: str | None = "en") -> Column:
    """Lower-cased text contains the term, ``since <= created_at < until`` (UTC), lang equal."""
    cond = (
        F.lower(F.col("text")).contains(term.lower())
        & (F.col("created_at") >= F.lit(utc_midnight(since)))
        & (F.col("created_at") < F.lit(utc_midnight(until)))
    )
    if lang is not None:
        cond = cond & (F.col("lang") == F.lit(lang))
    return cond


def matching_posts(posts: DataFrame, term: str, since: date | str, until: date | str,
                   lang: str | None = "en") -> DataFrame:
    """Posts matching :func:`post_matches`, each post once.

    Repeated fetches of one post (identical rows sharing a post_id) are kept
    once; the dedup is a partially aggregated shuffle of the matches only.
    """
    return posts.where(post_matches(term, since, until, lang)).dropDuplicates(["post_id"])


def search_posts(posts: DataFrame, term: str, since: date | str, until: date | str,
                 lang: str | None = "en", limit: int = 60_000) -> DataFrame:
    """Matching posts, newest ids first, up to ``limit``, ranked 1.."""
    found = matching_posts(posts, term, since, until, lang)
    return top_k(found, [F.col("post_id").desc()], limit).select(
        "rank", "post_id", "created_at", "text"
    )


def extract_hashtags(posts: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per hashtag occurrence: ``keep`` columns and ``hashtag``.

    Text splits on space, TAB, LF, CR and FF; each piece is trimmed of
    characters at or below U+0020 and lower-cased; pieces starting with '#'
    are hashtags, attached punctuation kept. Only hashtag pieces are exploded.
    """
    pieces = posts.select(*keep, F.explode(hashtag_pieces(F.col("text"))).alias("piece"))
    return pieces.select(*keep, normalize_hashtag(F.col("piece")).alias("hashtag"))


def hashtag_counts(posts: DataFrame, *by: str) -> DataFrame:
    """Occurrences per hashtag (and per ``by`` columns), partially aggregated per task."""
    tags = extract_hashtags(posts, *by)
    return tags.groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("n"))


def top_counts(counts: DataFrame, k: int = 10, key: str = "hashtag", n: str = "n") -> DataFrame:
    """The ``k`` largest counts, ties by key ascending, ranked 1..k."""
    return top_k(counts, [F.col(n).desc(), F.col(key).asc()], k).select("rank", key, n)


def related_hashtags(posts: DataFrame, k: int = 5) -> DataFrame:
    """``(hashtag, rank, related, n_shared, share)``: the ``k`` tags that share most posts with each."""
    tags = posts.dropDuplicates(["post_id"]).select(F.array_sort(F.array_distinct(
        F.transform(hashtag_pieces(F.col("text")), normalize_hashtag))).alias("tags"))
    # Counts are stored, so that the joins below can split a very common hashtag.
    counts = stored(tags.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n")), "hashtag-posts")
    pairs = tags.select("tags", F.posexplode("tags").alias("i", "hashtag")).select(
        "hashtag", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("related"))
    shared = pairs.groupBy("hashtag", "related").agg(F.count(F.lit(1)).alias("n_shared"))
    other = counts.select(F.col("hashtag").alias("related"), F.col("n").alias("n_related"))
    share = F.col("n_shared") / (F.col("n") + F.col("n_related") - F.col("n_shared"))
    rated = shared.join(counts, "hashtag").join(other, "related").select(
        "hashtag", "related", "n_shared", share.alias("share"))
    both = rated.union(rated.select("related", "hashtag", "n_shared", "share"))
    ranked = top_k_per_group(both, ["hashtag"], [F.col("share").desc(), F.col("related")], k)
    return ranked.select("hashtag", "rank", "related", "n_shared", "share")
