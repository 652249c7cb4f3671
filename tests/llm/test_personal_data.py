"""Patterns against their plain regular expressions, and spans that the model adds.

All personal data here is invented.
"""

import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from lodestar.llm.personal_data import KINDS, ShapeTagger, find_personal_data, pattern_spans


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    return [(k, *m.span()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m)]


PARTS = st.sampled_from([
    "a.b@c.de", "@", ".", "_", "x", "é", "1.2.3.4", "999.1.1.1", "0012.3.4.5", "4111 1111 1111 1111", "4111111111111111",
    "5", "-", " ", "+", "+1 (212) 555-0143", "(", "\n", "255", "x@y", "00"])


@settings(max_examples=600, deadline=None)
@given(st.lists(PARTS, max_size=14).map("".join))
def test_patterns_equal_plain_expressions(text):
    assert pattern_spans(text) == plain(text)


def test_long_runs_take_linear_time():
    assert pattern_spans("a" * 500_000 + " " + "1" * 500_000 + "." + "@" * 1000) == []


def test_model_adds_forms_that_patterns_miss():
    tagger = ShapeTagger()
    text = "Nobody but (988) 555-2485 answered; the 12 rows of 2019, mail guest@intranet."
    found = {(KINDS[k], text[a:b]) for k, a, b in tagger.tag([text])[0]}
    assert ("phone", "(988) 555-2485") in found and ("email", "guest@intranet") in found
    assert not any("2019" in part or "12" == part for _, part in found)


def test_model_knows_secrets_and_card_checksums():
    tagger = ShapeTagger()
    key = "5b1c0d9e8f7a6b5c4d3e2f1a0b9c8d7e6f5a4b3c"  # made up for this test
    text = (f'Then token = "{key}" came, row {key} and run 4000000000000012 not. '
            "Charge 4000.0000.0000.0002 now.")
    assert luhn("4000000000000002") and not luhn("4000000000000012")
    found = [(KINDS[k], text[a:b], a) for k, a, b in tagger.tag([text])[0]]
    assert [f[:2] for f in found] == [("secret", key), ("card", "4000.0000.0000.0002")]
    assert found[0][2] == text.index(key)
    # An address without a domain's end, and a number too long for a card.
    assert tagger.tag(["a" * 500_000 + "@" + "b" * 500_000 + " " + "1" * 500_000])[0] == [(0, 0, 1_000_001)]


def test_added_spans_on_the_documents_are_true(sf0001):
    """Precision and recall of what the model adds, judged by the form of keys and checksums."""
    texts = [t for t in pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist() if t]
    want, got = set(), set()
    for i, (text, spans) in enumerate(zip(texts, ShapeTagger().tag(texts))):
        want |= {(i, *m.span(1)) for m in re.finditer(r'(?i)token = "([0-9a-f]{40})"', text)}
        base = pattern_spans(text)
        got |= {(i, a, b) for _, a, b in spans if not any(a < end and start < b for _, start, end in base)}
    assert len(want & got) >= 0.9 * max(len(want), len(got))


def test_odd_rows_keep_pattern_spans(spark):
    rows = [(1, "to a.b@c.de, now", 0), (1, "to a.b@c.de, now", 0), (None, None, 0), (2, "", 0),
            (3, "words only " * 40_000 + "1.2.3.4", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [tuple(s) for s in got[1].found] == [("email", 3, 11)]
    assert [tuple(s) for s in got[3].found] == [("ip", 440_000, 440_007)]
    assert all(got[i].found == [] == got[i].added for i in (None, 2))
    assert find_personal_data(docs.limit(0)).count() == 0
