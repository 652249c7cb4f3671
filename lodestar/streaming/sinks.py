"""Restart-safe sinks for streaming results.

Running totals need no streaming state: counts and sums add up. Each micro-batch
writes the totals of its own rows to ``<path>/batches/batch_id=<n>`` and replaces
that folder when it is replayed after a failure, so a restart never doubles a row
and a row counts however late it comes. :func:`read_totals` adds the batches up, and
:func:`merge_batches` sums old ones into one table so that reading stays cheap.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from lodestar.sources.tables import read_if_exists

MERGES_SCHEMA = "through bigint, path string"


def write_batches(path: str, transform: Callable[[DataFrame], DataFrame]
                  ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each transformed micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path.rstrip('/')}/batches/batch_id={batch_id}"
        transform(batch).write.mode("overwrite").parquet(folder)

    return write


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every written row with its ``batch_id``; no rows when no batch has run."""
    return read_if_exists(spark, f"{path.rstrip('/')}/batches",
                          StructType([*schema, StructField("batch_id", LongType())]))


def _last_merge(spark: SparkSession, path: str):
    merges = read_if_exists(spark, f"{path.rstrip('/')}/merges", MERGES_SCHEMA)
    return merges.orderBy(F.col("through").desc()).first()


def read_totals(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The sums per key over all batches; every column but the keys is added up."""
    rows = read_batches(spark, path, schema)
    merge = _last_merge(spark, path)
    if merge:
        merged = spark.read.schema(schema).parquet(merge.path)
        rows = rows.where(F.col("batch_id") > merge.through).drop("batch_id").union(merged)
    values = [name for name in schema.names if name not in keys]
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in values))


def merge_batches(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> None:
    """Write the totals so far as one table that later reads start from.

    Run it while the stream is stopped. It counts only once it is complete, and
    leaves the batch folders in place; those up to the noted batch may be deleted.
    """
    last = read_batches(spark, path, schema).agg(F.max("batch_id").alias("id")).first().id
    if last is None:
        return
    merged = f"{path.rstrip('/')}/merged/{uuid.uuid4().hex}"
    read_totals(spark, path, keys, schema).write.parquet(merged)
    noted = spark.createDataFrame([(last, merged)], MERGES_SCHEMA)
    noted.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/merges")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    Starting again with the same checkpoint resumes after the last committed
    batch, so nothing is lost or repeated.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
