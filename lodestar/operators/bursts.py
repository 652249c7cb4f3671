"""When hashtags were suddenly used far more than usual.

A hashtag is either in its usual state or in a burst, where posts hold it twice as often. A run of
hours weighs how much better a burst explains it, less a fixed price for starting one. The
heaviest set of separate runs is found in one pass over the hours in which the hashtag occurs; hours
without it only cost something.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import hashtag_pieces, normalize_hashtag


def heaviest_runs(uses: list[tuple[int, int, int]], cost: float, price: float) -> list[tuple[int, int, int, float]]:
    """(first, last, n, weight) of the runs of hours that weigh most in total.

    ``uses`` hold, for each hour with the hashtag, its posts with it, all its posts and all
    posts before it. Each post costs ``cost`` within a run, and a run costs ``price``.
    """
    closed, runs = 0.0, None  # the best total without an open run
    inside, start, n, others, after = -math.inf, 0, 0, (0.0, None), 0  # the same with one, and what came before it
    for i, (held, posts, earlier) in enumerate(uses):
        inside -= (earlier - after) * cost
        if closed - price > inside:
            inside, start, n, others = closed - price, i, 0, (closed, runs)
        inside += held * math.log(2) - posts * cost
        n, after = n + held, earlier + posts
        if inside > closed:
            closed, runs = inside, (others[1], (start, i, n, inside - others[0]))
    found = []
    while runs:
        runs, run = runs
        found.append(run)
    return found[::-1]


def hashtag_bursts(posts: DataFrame) -> DataFrame:
    """(hashtag, start_hour, end_hour, n_posts, weight): every burst, from its first to its last hour.

    Posts count once by ``post_id`` and hold a hashtag or not. Hours are UTC; those without posts are left out.
    """
    hour = F.floor(F.unix_seconds("created_at") / 3600)
    tags = F.array_distinct(F.transform(hashtag_pieces(F.col("text")), normalize_hashtag))
    once = posts.dropDuplicates(["post_id"]).select(hour.alias("hour"), tags.alias("tags"))
    # One row per hour, so a window over all of them stays small.
    hours = once.groupBy("hour").agg(F.count(F.lit(1)).alias("posts"))
    hours = hours.withColumn("earlier", F.coalesce(F.sum("posts").over(
        Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    n_hours, n_posts = hours.agg(F.count(F.lit(1)), F.sum("posts")).first()
    uses = once.select("hour", F.explode("tags").alias("hashtag")).groupBy("hashtag", "hour").agg(F.count(F.lit(1)).alias("held"))
    packed = uses.join(hours, "hour").groupBy("hashtag").agg(
        F.sort_array(F.collect_list(F.struct("hour", "held", "posts", "earlier"))).alias("uses"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for hashtag, uses in zip(batch["hashtag"], batch["uses"]):
                share = sum(u["held"] for u in uses) / n_posts
                counts = [(u["held"], u["posts"], u["earlier"]) for u in uses]
                for first, last, n, weight in heaviest_runs(counts, math.log1p(share), math.log(n_hours)):
                    rows.append((hashtag, uses[first]["hour"], uses[last]["hour"], n, weight))
            yield pd.DataFrame(rows, columns=["hashtag", "first", "last", "n_posts", "weight"])

    found = packed.mapInPandas(find, "hashtag string, first long, last long, n_posts long, weight double")
    return found.select("hashtag", F.timestamp_seconds(F.col("first") * 3600).alias("start_hour"),
                        F.timestamp_seconds(F.col("last") * 3600).alias("end_hour"), "n_posts", "weight")
