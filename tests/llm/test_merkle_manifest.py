"""Merkle proofs against a plain tree over lists, on groups of many sizes."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lodestar.llm import merkle_manifest as M


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for proof, place in zip(proofs, places):
            start = place // 8 * 8
            proof.append(("".join(digests[start:place]), "".join(digests[place + 1:start + 8])))
        places = [place // 8 for place in places]
        digests = [_hash(*digests[i:i + 8]) for i in range(0, len(digests), 8)]
    return digests[0], proofs


def _check(spark, sizes: dict[str | None, int]):
    rows = [(i * 7 % 1000, group, f"text {i}", None) for group, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string, rank string")
    records = docs.withColumn("digest", M.record_digest("id", "lang", "text"))
    got = M.merkle_proofs(records, "lang", ["id"]).withColumn(
        "folded", M.folded(F.col("digest"), F.col("proof"))).collect()
    groups = {}
    for i, group, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0])):
        fields = (f"{len(str(v))}:{v}" if v is not None else "-" for v in (i, group, text))
        groups.setdefault(group, []).append((i, _hash(*fields)))
    trees = {g: _tree([digest for _, digest in found]) for g, found in groups.items()}
    root, above = _tree([top for top, _ in trees.values()])
    want = {(i, g): (digest, trees[g][0], root, proof + up)
            for (g, found), up in zip(groups.items(), above) for (i, digest), proof in zip(found, trees[g][1])}
    assert len(got) == len(rows)
    for row in got:
        proof = [tuple(level) for level in row.proof]
        assert (row.digest, row.subroot, row.root, proof) == want[row.id, row.lang]
        assert row.folded == root


@pytest.mark.parametrize("digits", [1, 2])
def test_proofs_of_groups_of_several_blocks(spark, monkeypatch, digits):
    monkeypatch.setattr(M, "DIGITS", digits)
    monkeypatch.setattr(M, "BLOCK", 8 ** digits)
    _check(spark, {"en": 75, "fr": 8, None: 9, "de": 1, "": 64})


def test_single_and_repeated_records(spark):
    _check(spark, {"en": 1})
    record = spark.createDataFrame([(1, None)] * 3, "id long, text string").withColumn(
        "digest", M.record_digest("id", "text"))
    got = M.merkle_proofs(record, "text", ["id"]).select("digest", "root").distinct().collect()
    assert [r.root for r in got] == [_hash(got[0].digest * 3)]
    assert M.merkle_proofs(record.limit(0), "text", ["id"]).count() == 0
