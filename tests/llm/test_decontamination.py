"""Benchmark passages against a brute-force window search."""

import random
import re

from lodestar.llm.decontamination import find_benchmark_passages, hit_words, remove_contaminated


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        keys = {tuple(own[i:i + window]) for i in range(max(1, len(own) - window + 1))} - {()}
        for size in {len(k) for k in keys}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in keys:
                    hit.update(range(i, i + size))
                    found.add(item_id)
    return len(words), len(hit), found


def test_hits_equal_brute_force_in_one_and_in_several_blocks(spark):
    rng = random.Random(4)
    draw = lambda n: "".join(rng.choice("ABc é9") + rng.choice([" ", ", ", "-"]) for _ in range(n))
    items = [(i, draw(rng.choice([0, 2, 5, 9]))) for i in range(12)]
    docs = [(i, draw(rng.randrange(60))) for i in range(60)] + [(60, None), (61, ""), (62, "a " * 90_000)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: brute_force(text, items, 4) for i, text in docs}
    for block_chars in (10_000, 60):
        found = find_benchmark_passages(table, benchmark, window=4, block_chars=block_chars)
        got = found.select("row.doc_id", "text", "n_words", hit_words().alias("n"), "item_ids", "hits").collect()
        assert {r.doc_id: (r.n_words, r.n, set(r.item_ids)) for r in got} == want
        for r in got:
            for h in r.hits:
                assert len(words_of(r.text[h.start:h.end])) == h.last - h.first + 1


def test_removal_keeps_clean_rows_and_clashing_columns(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame(
        [(1, f"Well: {item.upper()}!", 7), (2, "clean text", 8), (None, None, 9), (2, "clean text", 8)],
        "doc_id long, text string, hits int")
    benchmark = spark.createDataFrame([(5, item), (None, None)], "item_id long, text string")
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.hits for r in kept.collect()) == [8, 8, 9]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 4
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0
