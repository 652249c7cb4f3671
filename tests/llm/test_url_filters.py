"""Address verdicts against a plain rule search, and exact answers of the cascade."""

import random
import re

import pytest

from lodestar.llm.url_filters import build_cascade, first_filter_bits, judge_addresses, match_list

ALLOWED = ["com/", "www.example.com/en/", "b.org/x", None]
BLOCKED = ["example.com/en/", "net/es/", "net/fr/", "b.org/x", "org"]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    best = (-1, None, "allow")
    for verdict, rules in (("allow", ALLOWED), ("block", BLOCKED)):
        for rule in filter(None, rules):
            on, _, start = rule.partition("/")
            start = "/" + start if "/" in rule else ""
            if (host == on or host.endswith("." + on)) and path.startswith(start) and len(rule) >= best[0]:
                best = (len(rule), rule, verdict)
    return host, path, best[1], best[2]


URLS = [
    None, "", "no scheme", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/1?x=/fr/",
    "https://example.com/en/", "https://example.com/EN/", "http://a.net/es/x#y", "http://net/fr/", "http://anet/fr/",
    "x://y://net/es/", "http://b.org/x/y", "http://c.b.org/xyz", "http://é.org", "http://a..org/", "http://net?q/fr/",
    "http://" + "long." * 20_000 + "net/fr/" + "p" * 5000,
]


def test_verdicts_equal_a_plain_search(spark):
    keys = lambda rules: spark.createDataFrame([(r,) for r in rules], "key string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, rule string")
    got = judge_addresses(pages, keys(ALLOWED), keys(BLOCKED)).collect()
    assert {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == \
        {i: plain(u) for i, u in enumerate(URLS * 2)}
    assert judge_addresses(pages.limit(0), keys(ALLOWED), keys(BLOCKED)).count() == 0
    assert {r.verdict for r in judge_addresses(pages, keys([]), keys([])).collect()} == {"allow"}


@pytest.mark.parametrize("max_bits", [1 << 27, 4000])
def test_membership_is_exact_for_all_keys(spark, max_bits):
    """Thousands of keys, so that single filters make mistakes; also with the list cut in parts."""
    rng = random.Random(3)
    listed = {f"k{i}" for i in rng.sample(range(20_000), 1500)}
    table = spark.createDataFrame([(k,) for k in sorted(listed)] + [("elsewhere",)], "key string")
    asked = spark.range(20_000).selectExpr("array(concat('k', id)) AS candidates")
    found = match_list(asked, table, "hit", max_bits).where("hit IS NOT NULL").collect()
    assert {r.hit for r in found} == listed
    if max_bits > 4000:
        universe = spark.range(20_000).selectExpr("concat('k', id) AS key")
        assert len(build_cascade(table, universe).filters) > 2


def test_filters_stay_small_for_a_short_list_in_a_large_corpus(spark):
    universe = spark.range(400_000).selectExpr("concat('k', id) AS key")
    listed = universe.limit(0).union(spark.createDataFrame([(f"k{i * 999}",) for i in range(20)], "key string"))
    filters = build_cascade(listed, universe, first_filter_bits(20, 400_000)).filters
    assert all(len(later) < len(filters[0]) for later in filters[1:])
    assert len(build_cascade(listed, universe).filters[1]) > 10 * len(filters[0])
