"""The tree of shared openings against a plain computation over small, odd tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from lodestar.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string, depth string, k1 string"


def _plain(turns: list[tuple], ids: set[int]) -> list[tuple]:
    convs = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(convs[c])] for c in sorted(convs)}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
            children[node[:-1]] += 1
    return sorted((
        found[0], len(node), members[node[:-1]][0] if node else -1, len(found), children[node], leaves[node],
        saved[node], hashlib.sha256(",".join(str(c) for c in found if len(paths[c]) == len(node)).encode()).hexdigest(),
    ) for node, found in members.items())


def _check(spark, turns, ids=()):
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    got = P.prefix_trie(spark.createDataFrame(turns, SCHEMA), named).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == _plain(turns, set(ids) - {None})
    return got


def test_shared_openings_with_nulls_repeats_and_clashing_columns(spark):
    # Chat turns made up for this test.
    turns = [(c, t, r, x, "other", None) for c, t, r, x in [
        (7, None, "user", "hi there you"), (7, 1, "assistant", "hello"), (7, 2, "user", None),
        (-3, 0, "user", "hi there you"), (-3, 5, "assistant", "hello"), (-3, 6, "user", ""),
        (9, 0, "user", "hi there you"), (9, 1, "assistant", "good\nday"), (9, 1, "assistant", "good\nday"),
        (20000, 3, None, "hi there you"), (11, 0, "user", "hi there you"), (None, 0, "user", "lost"),
    ]]
    _check(spark, turns, ids=(5, 7, None))


def test_no_conversations_give_no_nodes(spark):
    assert _check(spark, []) == []


def test_deep_conversations_are_summed_band_by_band(spark, monkeypatch):
    monkeypatch.setattr(P, "BAND", 3)
    monkeypatch.setattr(P, "IDS", 2)
    # Chat turns made up for this test.
    turns = [(c, t, "user", f"turn {t if t < fork else t * 100 + c}", None, None)
             for c, fork, length in [(0, 99, 13), (1, 99, 13), (2, 9, 12), (3, 4, 10), (4, 4, 1), (5, 0, 3)]
             for t in range(length)]
    _check(spark, turns)
