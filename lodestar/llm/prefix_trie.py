"""The tree of shared openings of conversations, with totals over every subtree.

Each distinct sequence of first turns is a node. A node is known by its depth and a key:
the combined digests of its turns. All turns are sorted once, and each task runs over its part of
the order; a conversation that spans several parts takes its depth and key from one to the next.

Subtree totals are summed in bands of ``BAND`` depths: nodes send their values to
the ancestors in their band only. The band roots, with what their bands hold, form a tree
that is ``BAND`` times flatter and is summed in the same way; their totals then go to the
ancestors in the band above. So a node has at most ``BAND`` receivers and the number of
rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import shared_dir, stored

BAND = 32
WORD = r"[^\x20\x09-\x0D]+"

#: Conversations with ids in a range of this size are joined to one text before hashing.
IDS = 8192

NODE = ["depth", "k1", "k2"]
PREFIXES = "conv_id long, depth int, k1 long, k2 long, p1 long, p2 long, words long, last boolean"


class Place(NamedTuple):
    """Where a run over sorted turns stands: a conversation, its turns so far and their key."""

    conv_id: int | None = None
    depth: int = 0
    k1: int = 0
    k2: int = 0


def _digest_at(digests: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Turn digests mixed with their depths, so that the order of turns counts."""
    mixed = digests + depth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def _walk(batches: Iterator[pa.RecordBatch], place: Place) -> Iterator[tuple[dict[str, np.ndarray], Place]]:
    """Depths and keys of sorted turns, starting from ``place``; every conversation opens with its root."""
    for batch in batches:
        columns = {name: np.asarray(batch.column(name)) for name in ("conv_id", "is_turn", "d1", "d2", "words")}
        conv = columns["conv_id"]
        if not len(conv):
            continue
        first = np.flatnonzero(np.concatenate([[conv[0] != place.conv_id], conv[1:] != conv[:-1]]))
        columns = {name: np.insert(c, first, conv[first] if name == "conv_id" else 0) for name, c in columns.items()}
        roots = first + np.arange(len(first))
        kept = columns["is_turn"].astype(bool)
        kept[roots] = True
        conv, is_turn, words = (columns[c][kept] for c in ("conv_id", "is_turn", "words"))
        if not len(conv):
            continue
        start = np.concatenate([[True], conv[1:] != conv[:-1]])
        run, start = np.cumsum(start) - 1, np.flatnonzero(start)
        going_on = (run == 0) & (conv[0] == place.conv_id)
        turns = np.cumsum(is_turn, dtype=np.int64)
        depth = turns - (turns - is_turn)[start][run] + np.where(going_on, place.depth, 0)
        rows = {"conv_id": conv, "depth": depth.astype(np.int32), "words": words}
        for i, before in ((1, place.k1), (2, place.k2)):
            own = np.where(is_turn > 0, _digest_at(columns[f"d{i}"][kept].view(np.uint64), depth), np.uint64(0))
            so_far = np.bitwise_xor.accumulate(own)
            key = so_far ^ (so_far ^ own)[start][run] ^ np.where(going_on, np.int64(before).view(np.uint64), np.uint64(0))
            rows[f"k{i}"], rows[f"p{i}"] = key.view(np.int64), (key ^ own).view(np.int64)
        place = Place(*(int(rows[c][-1]) for c in Place._fields))
        yield rows, place


def _ends_of_parts(ordered: DataFrame, places: dict[int, Place]) -> dict[int, tuple[int, Place]]:
    """For each part of the order that isn't empty: its first conversation and where it ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        first, place = None, None
        for rows, place in _walk(batches, places.get(part, Place())):
            first = int(rows["conv_id"][0]) if first is None else first
        if place:
            yield pa.RecordBatch.from_pylist([{"part": part, "first": first, **place._asdict()}])

    found = ordered.mapInArrow(run, "part long, first long, conv_id long, depth long, k1 long, k2 long").collect()
    return {r.part: (r.first, Place(*r[2:])) for r in sorted(found)}


def _carried(ends: dict[int, tuple[int, Place]], join: Callable[[Place, Place], Place]) -> dict[int, Place]:
    """Where each part starts: at the end of the one before it."""
    starts, place = {}, Place()
    for part, (first, end) in ends.items():
        starts[part] = place
        place = join(place, end) if first == end.conv_id == place.conv_id else end
    return starts


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The node and parent of each conversation at each depth, and whether it ends there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("is_turn"), "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = rows.select("conv_id", "is_turn", "turn", *(F.xxhash64(F.lit(i), "digest").alias(f"d{i}") for i in (1, 2)),
                       F.col("words").cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).alias("is_turn")),
                                allowMissingColumns=True).fillna(0, ["d1", "d2", "words"])
    shared_dir(turns.sparkSession)
    # Checkpointed, so that every pass below sees the same parts.
    ordered = rows.orderBy("conv_id", "is_turn", F.col("turn").asc_nulls_first(), "d1", "d2").drop("turn").checkpoint()
    # Depths first: keys depend on them.
    depths = _carried(_ends_of_parts(ordered, {}), lambda a, b: b._replace(depth=a.depth + b.depth))
    ends = _ends_of_parts(ordered, {part: at._replace(k1=0, k2=0) for part, at in depths.items()})
    places = _carried(ends, lambda a, b: b._replace(k1=a.k1 ^ b.k1, k2=a.k2 ^ b.k2))
    firsts = [first for first, _ in ends.values()]
    following = dict(zip(ends, firsts[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held = None
        for rows, _ in _walk(batches, places.get(part, Place())):
            if held:
                yield finished(held, rows["conv_id"][0])
            held = rows
        if held:
            yield finished(held, following.get(part))

    def finished(rows: dict[str, np.ndarray], following: int | None) -> pa.RecordBatch:
        conv = rows["conv_id"]
        last = np.concatenate([conv[1:] != conv[:-1], [conv[-1] != following]])
        return pa.RecordBatch.from_pydict(
            {c: rows[c] for c in ("conv_id", "depth", "k1", "k2", "p1", "p2", "words")} | {"last": last})

    return ordered.mapInArrow(run, PREFIXES)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its sorted pieces of text, fed piece by piece."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _ends_batch(done)
    if node:
        yield _ends_batch([(*node, digest.hexdigest())])


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"depth": pa.int32(), "k1": pa.int64(), "k2": pa.int64(), "ends_sha256": pa.string()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _ends(prefixes: DataFrame) -> DataFrame:
    """Per node where conversations end, the digest of their ids."""
    ranges = prefixes.where("last").groupBy(*NODE, F.expr(f"conv_id DIV {IDS}").alias("range")).agg(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>").alias("ids"))
    pieces = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, F.array_join("ids", ",").alias("ids"))
    return pieces.mapInArrow(_hash_ids, "depth int, k1 long, k2 long, ends_sha256 string")


def _received(nodes: DataFrame, prefixes: DataFrame, step: int) -> DataFrame:
    """What nodes send to the ancestors in the band above them, at depths that ``step`` divides."""
    band = step * BAND
    sent = nodes.where("depth > 0").select(
        "conv_id", F.col("depth").alias("sender"), "n_leaves", "saved_tokens",
        F.explode(F.expr(f"sequence((depth - {step}) DIV {band} * {band}, depth - {step}, {step})")).alias("depth"))
    return sent.join(prefixes.select("conv_id", *NODE), ["conv_id", "depth"]).select(
        *NODE, "n_leaves", "saved_tokens", (F.col("depth") == F.col("sender") - 1).cast("long").alias("n_children"))


def _totals(nodes: DataFrame, prefixes: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """Nodes at depths that ``step`` divides, with the totals of their subtrees."""
    summed = ("n_leaves", "saved_tokens", "n_children")

    def add(own: DataFrame, received: DataFrame) -> DataFrame:
        sums = own.unionByName(received, allowMissingColumns=True).groupBy(*NODE).agg(
            *(F.max(c).alias(c) for c in ("conv_id", "n_convs", "p1", "p2")), *(F.sum(c).alias(c) for c in summed))
        return stored(sums, "subtree-totals")

    band = step * BAND
    if band > deepest:
        return add(nodes, _received(nodes, prefixes, step))
    inside = add(nodes, _received(nodes.where(f"depth % {band} <> 0"), prefixes, step))
    roots = _totals(inside.where(f"depth % {band} = 0"), prefixes, deepest, band)
    return add(inside, _received(roots, prefixes, step))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` (integer) names a node's smallest conversation and ``depth`` its number of turns,
    so the two together identify it; ``parent_conv_id`` and ``depth - 1`` its parent (null for
    the root, the opening without turns). ``n_convs`` conversations begin so, ``n_children``
    nodes follow it directly, its subtree has ``n_leaves`` nodes without children, and
    ``saved_tokens`` words would be saved there if every node were stored once. ``ends_sha256`` is the digest
    of the ids of conversations that end in the node, in order and joined by commas.

    Turns are taken by number, nulls first; equal numbers in a fixed order of their contents.
    Null roles and texts count as empty, repeated rows as repeated turns. Turns without a
    conversation id belong to none and are left out. ``conversations`` names ids that may have no
    turns. Other columns are ignored, and empty tables give no nodes.
    """
    prefixes = stored(_prefixes(turns, conversations), "conversation-prefixes")
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends"),
        *(F.min(c).alias(c) for c in ("p1", "p2", "words")))
    nodes = stored(nodes.select(
        *NODE, "conv_id", "n_convs", "p1", "p2", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), F.lit(0).cast("long").alias("n_children")), "trie-nodes")
    totals = _totals(nodes, prefixes, nodes.agg(F.max("depth")).first()[0] or 0)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                           F.col("conv_id").alias("parent_conv_id"))
    return totals.join(_ends(prefixes), NODE, "left").join(parents, ["depth", "p1", "p2"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
