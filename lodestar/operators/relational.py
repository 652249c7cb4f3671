"""Relational building blocks: filters, joins, keyed aggregates and top-k.

All operators are plain DataFrame transformations so Catalyst can push
filters into the scan, prune columns and plan partial aggregation. Joins
carry no broadcast hints: the planner (and AQE at run time) broadcasts a
side only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a shuffle join beyond it, with skew splitting enabled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import shared_dir


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` as a case-sensitive substring."""
    return df.where(F.col(column).contains(text))


def join_dimension(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join against the distinct rows of a dimension.

    Exact repeats in the dimension merge; rows that differ in payload each join.
    """
    return facts.join(dim.distinct(), key, "inner")


def semi_join(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Facts whose key appears in ``dim``; repeated dimension rows never multiply facts."""
    return facts.join(dim.select(key), key, "left_semi")


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Row count per key, repeats included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def avg_by_key(df: DataFrame, keys: Sequence[str], column: str, name: str = "avg") -> DataFrame:
    """Unrounded mean per key, no minimum group size."""
    return df.groupBy(*keys).agg(F.avg(column).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Planned as a per-partition top-k merged on one task (TakeOrderedAndProject),
    so only ``k`` rows per partition ever move, and ranking the survivors is a
    window over at most ``k`` rows. Each task keeps room for ``k`` rows, so to rank a
    whole table use :func:`global_rank`.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order``, computed without one big task."""
    return rank_within_groups(df, [], order, rank)


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       rank: str = "rank", rank_type: str = "int") -> DataFrame:
    """Every row with its 1-based position in ``order`` inside its ``group``, however big the group.

    A window partitioned by the group would sort a hot group on one task.
    Instead the rows are range-partitioned and sorted on ``group`` then
    ``order``, so a big group spans many tasks, and the sort is checkpointed
    to the shared folder so positions and per-partition counts come from the
    same data even if a task is recomputed. Each partition holds a contiguous
    run of every group it touches; a row's rank is the group's rows in
    earlier partitions (a running sum over one row per partition and group)
    plus its place in the run.
    """
    shared_dir(df.sparkSession)
    ordered = (
        df.orderBy(*[F.col(g) for g in group], *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    runs = ordered.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(*group) if group else Window
    before = before.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keys = [F.col("_part").alias("_k_part")] + [
        F.col(g).alias(f"_k{i}") for i, g in enumerate(group)
    ]
    offsets = offsets.select(*keys, "_first", "_offset")
    # Null-safe on the group columns: a null group is a group like any other.
    same_run = [ordered["_part"] == offsets["_k_part"]] + [
        ordered[g].eqNullSafe(offsets[f"_k{i}"]) for i, g in enumerate(group)
    ]
    ranked = ordered.join(offsets, same_run, "inner")
    return ranked.withColumn(
        rank, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast(rank_type)
    ).drop("_part", "_row", "_first", "_offset", "_k_part",
           *[f"_k{i}" for i in range(len(group))])


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group with their rank.

    ``row_number() <= k`` over a partitioned window is planned with a
    WindowGroupLimit, which trims each group to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def share_of_group(counts: DataFrame, totals: DataFrame, key: str, count: str, total: str,
                   name: str) -> DataFrame:
    """Each count divided by its group's total, joined on ``key``.

    Totals are computed separately (one row per group) and joined, instead of
    a window over the whole group, so a hot group never lands on one task.
    """
    return counts.join(totals, key).withColumn(name, F.col(count) / F.col(total))
