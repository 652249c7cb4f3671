"""Quality measures against a plain per-text count, and the cascade's verdict."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lodestar.llm.quality_rules import (
    RULES, Rule, base_measures, judge_quality, keep_good_documents, order_rules, passes)

PROSE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2)
               if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab é#\n\t |\x0b", max_size=60)), max_size=6))
def test_measures_equal_a_plain_count(texts):
    got = base_measures(pa.array(texts, pa.string()))
    assert [tuple(int(v[i]) for v in got.values()) for i in range(len(texts))] == \
        [tuple(map(int, plain_measures(t))) for t in texts]


def test_verdict_does_not_depend_on_rule_order():
    texts = pa.array([PROSE, PROSE.upper(), PROSE.replace(" ", " | "), "x " * 90, ""])
    verdict = list(passes(texts, RULES))
    assert verdict[:4] == [True, False, False, False]
    assert list(passes(texts, RULES[::-1])) == verdict
    assert {r.name for r in order_rules(texts)} == {r.name for r in RULES}


def test_odd_rows_and_extra_columns(spark):
    rows = [(1, PROSE, 5), (1, PROSE, 5), (None, PROSE.upper(), 6), (3, None, None), (4, "", 7),
            (5, PROSE * 2000, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    judged = sorted(((r.doc_id or 0, r.n_words, r.kept) for r in judge_quality(docs).collect()))
    assert judged[:3] == [(0, 80, False), (1, 80, True), (1, 80, True)]
    assert [r[2] for r in judged[3:]] == [False, False, False]
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [r.n_words for r in kept.collect()] == [5, 5]
    assert judge_quality(docs.limit(0)).count() == 0


def test_rules_get_small_slices_of_large_batches(spark):
    text = " ".join(f"word{i}" for i in range(10_000))
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string").coalesce(1)
    rule = Rule("much at once", lambda texts: np.full(len(texts), texts.nbytes > 2_000_000))
    assert keep_good_documents(docs, (rule,)).count() == 40
    assert judge_quality(docs, (rule,)).where("kept").count() == 40
