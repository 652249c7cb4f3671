"""Distributed ranking checked against a brute-force ranking in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lodestar.operators.relational import global_rank, rank_within_groups


def _rows():
    rng = random.Random(7)
    rows = []
    # One hot group holding most rows, a few small ones, and a null group.
    for i in range(3000):
        rows.append(("hot", rng.randint(0, 20), f"d{i:05d}"))
    for g in ("a", "b", "c"):
        for i in range(rng.randint(1, 40)):
            rows.append((g, rng.randint(0, 5), f"{g}{i:03d}"))
    rows.append((None, 1, "n1"))
    rows.append((None, 1, "n0"))
    return rows


def test_rank_within_groups_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, score int, doc string").repartition(7)
    got = {
        (r.grp, r.doc): r.rank
        for r in rank_within_groups(
            df, ["grp"], [F.col("score").desc(), F.col("doc").asc()]
        ).collect()
    }
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(members, start=1):
            expected[(g, r[2])] = i
    assert got == expected


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 5000, numPartitions=6).withColumn("k", (F.col("id") * 7919) % 5000)
    ranks = {r.k: r.rank for r in global_rank(df, [F.col("k").desc()]).collect()}
    assert ranks == {k: 5000 - k for k in range(5000)}
