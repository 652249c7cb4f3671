"""Phrase search, search with typing errors and index segments on small corpora."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from lodestar.operators import phrase_search as PS
from lodestar.plans import search as S
from lodestar.plans import text_index as T
from lodestar.sources.index_segments import MERGE_AT, IndexSegments
from tests.oracle import assert_same_rows, normalized
from tests.tables import rows, write_tables


def test_phrases_cross_lines_and_overlap(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(PS, "BLOCK_LINES", 4)
    rng = random.Random(2)
    lines = [("ex", 3, "A b, a"), ("ex", 7, "b a")]
    lines += [(f"d{d}", i * 2, " ".join(rng.choice("abc") for _ in range(rng.choice([0, 0, 1, 1, 2, 5])))) for d in range(4) for i in range(40)]
    folder = write_tables(spark, str(tmp_path), corpus_lines=lines, search_requests=[
        (1, "a b a"), (2, "A"), (3, None), (4, " ,"), (5, "b. C a a b c"), (6, "a b z"), (7, "a a a a a a a a a a a a")])
    assert assert_same_rows(S.phrase_search(spark, folder), folder, S.PHRASE_SEARCH_SQL) == 10
    assert (1, "ex", 2, 3) in {(r.query_id, r.doc, r.n_hits, r.first_line) for r in S.phrase_search(spark, folder).collect()}


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_words_with_typing_errors(spark, tmp_path):
    rng = random.Random(4)
    long = "abcdefghij" * 4
    words = ["cat", "cart", "car", "art", "act", "at", "a", "été", "étés", "ete", "the", long, long[1:], long + "x",
             long[:30] + "q" + long[31:], "abcdefghij" * 5]
    docs = {f"d{i:02}": [rng.choice(words) for _ in range(rng.randint(1, 8))] for i in range(60)}
    asked = ["cat", "Cat art", "at", "été car", "cta", "", None, "the cat", long, long[:-1] + "q cat", "cat cart car", "zzz cat"]
    folder = write_tables(spark, str(tmp_path), corpus_lines=[(d, 1, " ".join(t)) for d, t in docs.items()],
                          stop_list=[("the",)], search_requests=list(enumerate(asked)))
    want = []
    for number, query in enumerate(asked):
        terms = set((query or "").lower().split()) - {"the"}
        found = []
        for doc, held in docs.items():
            tf = Counter(t for w in held for t in [w] if w != "the")
            near = {q: {t for t in tf if t == q or len(q) > 2 and _one_edit(q, t)} for q in terms}
            if terms and all(near.values()):
                found.append((-len(terms & tf.keys()), -sum(tf[t] for t in set().union(*near.values())), doc))
        want += [(number, rank + 1, doc, -exact, -hits) for rank, (exact, hits, doc) in enumerate(sorted(found)[:10])]
    assert sorted(rows(S.typo_tolerant_search(spark, folder))) == sorted(want)


def test_segments_answer_like_one_index(spark, tmp_path):
    text = [(f"d{i % 7}", i, f"word{'abc'[i % 3]} common {'x' * (i % 5)}") for i in range(60)]
    folder = write_tables(spark, str(tmp_path), corpus_lines=text, stop_list=[("common",)], search_requests=[
        (1, "worda x"), (2, "xx common wordb"), (3, "common"), (4, None)], posting_lines=[("p", 1, "broken")])
    index = IndexSegments(spark, str(tmp_path / "index"))
    assert index.segments() == {} and index.postings().count() == 0
    seen = set()
    for part in range(MERGE_AT + 2):
        lines = spark.createDataFrame([r for r in text if r[1] % (MERGE_AT + 2) == part], "doc string, line_no long, line string")
        before = index.segments()
        index.add(T.index_frequencies(lines, T.stop_words(spark, folder)))
        assert before.items() < index.segments().items()
        seen |= index.segments().keys()
    index.merge_small()
    assert len(index.segments()) < MERGE_AT and not index.segments().keys() <= seen
    whole = T.term_frequencies(spark, folder)
    assert normalized(index.postings().collect()) == normalized(whole.collect())
    ranked = normalized(T.ranked_search(spark, folder).collect())
    assert normalized(S.search_index_segments(spark, folder).collect()) == ranked
