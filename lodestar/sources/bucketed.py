"""Tables stored in buckets of their join key, so later joins need no shuffle.

A bucket can't be split while a query runs, so the rows of one key are dealt over
several parts first: facts go to one part each, dimension rows to all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import new_output_path

#: Rows of one key spread over up to this many buckets.
PARTS_PER_KEY = 16

PART = "_part"


def store_in_buckets(df: DataFrame, name: str, key: str, buckets: int, spread_by: str | None = None) -> DataFrame:
    """Store ``df`` in the shared folder as a catalog table with one sorted file per bucket.

    With ``spread_by``, a row's part follows from that column; rows without a value share one.
    Without it every row is stored once per part, which suits dimensions. Two tables with
    equal ``buckets`` join by :func:`join_buckets`. The table's name is new in every call.
    """
    parts = F.sequence(F.lit(0), F.lit(PARTS_PER_KEY - 1))
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS_PER_KEY)).cast("int") if spread_by else F.explode(parts)
    return _saved(df.withColumn(PART, part), name, buckets, key, PART)


def store_by_key(df: DataFrame, name: str, key: str) -> DataFrame:
    """Store ``df`` in buckets that keep all rows of a key together.

    Joins and aggregates by ``key`` then leave its rows where they are, however often they run.
    """
    return _saved(df, name, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _saved(df: DataFrame, name: str, buckets: int, *keys: str) -> DataFrame:
    path = new_output_path(df.sparkSession, name)
    table = os.path.basename(path).replace("-", "_")
    (df.repartition(buckets, *keys)
     .write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def join_buckets(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join of a fact table and a dimension that are stored in equal buckets of ``key``."""
    return facts.join(dimension, [key, PART]).drop(PART)
