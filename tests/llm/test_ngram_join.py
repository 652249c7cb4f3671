"""Near-duplicate groups against all pairs of sets, compared by brute force."""

import random
import re

import pytest

from lodestar.llm import ngram_join
from lodestar.llm.components import connected_components
from lodestar.llm.ngram_join import keep_one_per_group, near_duplicate_groups


def shingles(text, n):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} - {()}


def brute_force(docs, n, percent):
    sets = {i: shingles(t, n) for i, t in docs.items()}
    name = {i: i for i in docs}

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    for a in docs:
        for b in docs:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                name[high] = low
    return {i: (len(sets[i]), root(i)) for i in docs}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[f"new{rng.randrange(10**6)}"], [], [words[at], "More"]])
    return " ".join(words)


def sample_texts(rng):
    draw = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = []
    for size, copies in ((60, 90), (140, 60), (12, 20), (4, 6), (1300, 6)):
        base = draw(size)
        texts += [edited(rng, base, rng.randrange(0, 5)) for _ in range(copies)]
    passage = " ".join(draw(40))
    texts += [passage + " " + " ".join(draw(rng.randrange(3, 40))) for _ in range(60)]
    texts += ["", None, "one", "ONE", "one two", "x y z", texts[0], texts[0].upper(), "a b " * 30_000]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("n, percent, frequent_from", [(4, 85, None), (5, 80, None), (4, 85, 1), (2, 80, 1)])
def test_groups_equal_brute_force(spark, monkeypatch, n, percent, frequent_from):
    """Also with nearly all shared shingles taken as frequent, as in a large table."""
    if frequent_from:
        count = ngram_join._cell_counts
        monkeypatch.setattr(ngram_join, "_cell_counts", lambda counted: (count(counted)[0], frequent_from))
    docs = sample_texts(random.Random(n * percent))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, key string")
    got = near_duplicate_groups(table, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(docs, n, percent)


def test_one_text_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, 1), (2, text + " end", 2), (9, "other words", 3), (None, None, 4), (5, None, 5), (None, text, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id int")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.set_id for r in kept.collect()) == [2, 3, 4, 5]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_with_equal_or_missing_ids_are_told_apart(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(100)) for c in "abc")
    rows = [(1, first, "x"), (1, first, "x"), (1, first + " end", "x"), (2, first, "x"),
            (2, "a text of its own", "own"), (None, second, "y"), (None, second, "y"), (None, second + " end", "y"),
            (None, third, "no id"), (7, third + " end", "z"), (3, "", "empty"), (3, "", "empty"), (None, None, "null")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    kept = [(r.doc_id, r.text_key) for r in keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, "x"), (2, "own"), (None, "y"), (7, "z"), (3, "empty"), (3, "empty"), (None, "null")], key=str)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(-5, 100), (7, 7)]
    table = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(table).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: -5 for i in range(100, 160)}
