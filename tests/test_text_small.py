"""Hand-sized corpora, posts and dump lines pinning tokenizing, indexing, search and parsing."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lodestar.plans import caret_dump as C
from lodestar.plans import cooccurrence as CO
from lodestar.plans import posts as P
from lodestar.plans import text_index as T
from lodestar.sources.caret import RejectedLineError
from tests.tables import caret_lines, corpus_rows, rows, write_tables


def _terms(df):
    return [r.term for r in df.orderBy("doc", "line_no", "pos").collect()]


@pytest.fixture(scope="module")
def token_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    return write_tables(spark, path, corpus_lines=corpus_rows({"t.txt": "C++ isn't 100% R2D2 a&b Été"}),
                        stop_list=[("the",)])


def test_tokenizer_profiles(spark, token_folder):
    assert _terms(T.tokenize_index_profile(spark, token_folder)) == [
        "c", "isn", "t", "r", "d", "a&b", "été"]
    assert _terms(T.tokenize_pairs_profile(spark, token_folder)) == [
        "c", "isn", "t", "100%", "r2d2", "a&b", "été"]
    assert _terms(T.tokenize_stripes_profile(spark, token_folder)) == [
        "c++", "isn", "t", "r", "d", "a&b", "été"]


def test_tokenizer_splits_on_every_white_space_and_skips_blank_lines(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), corpus_lines=[
        ("d", 1, "a\tb\x0bc\x0cd\re"), ("d", 2, ""), ("d", 3, "   \t "), ("d", 4, "x_y|z")],
        stop_list=[])
    assert _terms(T.tokenize_index_profile(spark, folder)) == ["a", "b", "c", "d", "e", "x", "y", "z"]


@pytest.fixture(scope="module")
def cooc_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cooc"))
    return write_tables(spark, path, corpus_lines=corpus_rows({"c.txt": "a b a b\nb c\n\nsolo"}))


def test_pair_counts_and_relative_frequencies(spark, cooc_folder):
    counts = sorted(rows(CO.pair_counts(spark, cooc_folder)))
    assert counts == [("a", "a", 1), ("a", "b", 3), ("b", "a", 1), ("b", "b", 1), ("b", "c", 1)]
    rel = {(r.w1, r.w2): r.rel_freq for r in CO.cooccurrence_pairs(spark, cooc_folder).collect()}
    assert rel == {("a", "a"): 0.25, ("a", "b"): 0.75, ("b", "a"): pytest.approx(1 / 3),
                   ("b", "b"): pytest.approx(1 / 3), ("b", "c"): pytest.approx(1 / 3)}
    assert sorted(rows(CO.word_follower_marginals(spark, cooc_folder))) == [("a", 4), ("b", 3)]


def test_stripes_count_presence_not_pairs(spark, cooc_folder):
    got = {r.w1: dict(r.stripe) for r in CO.cooccurrence_stripes(spark, cooc_folder).collect()}
    assert got == {"a": {"a": 1, "b": 2}, "b": {"a": 1, "b": 1, "c": 1}}
    lines = dict(rows(CO.write_stripes_text(spark, cooc_folder)))
    assert lines["a"] == "a------>\t{a:1, b:2, }"


def test_top_followers(spark, cooc_folder):
    got = [(r.w1, r.rank, r.w2) for r in
           CO.top_followers(spark, cooc_folder, k=2).orderBy("w1", "rank").collect()]
    assert got == [("a", 1, "b"), ("a", 2, "a"), ("b", 1, "a"), ("b", 2, "b")]


def test_top_followers_break_ties_at_the_cut_by_follower(spark, tmp_path):
    # x is followed by z three times and by c, b and a twice each.
    text = "x z c\nx z b\nx z a\nx c b a"
    folder = write_tables(spark, str(tmp_path), corpus_lines=corpus_rows({"t.txt": text}))
    got = [(r.w1, r.rank, r.w2, r.rel_freq) for r in
           CO.top_followers(spark, folder, k=2).where("w1 = 'x'").orderBy("rank").collect()]
    assert got == [("x", 1, "z", pytest.approx(3 / 9)), ("x", 2, "a", pytest.approx(2 / 9))]


def test_long_lines_are_split_into_blocks_without_changing_counts(spark, tmp_path):
    words = [f"w{i % 7}" for i in range(300)]
    folder = write_tables(spark, str(tmp_path), corpus_lines=[("d", 1, " ".join(words))])
    from lodestar.operators import cooccurrence as co
    from lodestar.plans.text_index import corpus
    terms = co.line_terms(corpus(spark, folder), "pairs")
    small_blocks = co.pair_counts(terms, chunk_terms=16, partitions=4)
    total = small_blocks.agg({"n": "sum"}).collect()[0][0]
    assert total == 300 * 299 // 2
    brute = {}
    for i in range(300):
        for j in range(i + 1, 300):
            brute[(words[i], words[j])] = brute.get((words[i], words[j]), 0) + 1
    assert {(r.w1, r.w2): r.n for r in small_blocks.collect()} == brute
    followed = {}
    for i in range(300):
        for u in set(words[i + 1:]):
            followed[(words[i], u)] = followed.get((words[i], u), 0) + 1
    for chunk_terms in (16, 299, 512):
        got = co.follower_presence_counts(terms, chunk_terms=chunk_terms, partitions=4)
        assert {(r.w1, r.u): r.n for r in got.collect()} == followed


def test_term_ids_round_trip_even_when_hashes_collide(spark, tmp_path, monkeypatch):
    from lodestar.operators import cooccurrence as co
    from lodestar.plans.text_index import corpus
    lines = [("d", 1, "été Été a a+b"), ("d", 2, "a"), ("e", 1, "b  100% été")]
    folder = write_tables(spark, str(tmp_path), corpus_lines=lines)
    terms = co.line_terms(corpus(spark, folder), "pairs")
    for collide in (False, True):
        if collide:
            monkeypatch.setattr(co, "term_id", lambda term: F.length(term).cast("long"))
        _check_round_trip(co, terms)


def _check_round_trip(co, terms):
    ids, vocabulary = co.encode_terms(terms)
    decoded = co.decode_terms(
        ids.selectExpr("doc", "line_no", "posexplode(terms) AS (pos, id)"), vocabulary, ("id",)
    )
    got = {(r.doc, r.line_no, r.pos, r.id) for r in decoded.collect()}
    expected = {(r.doc, r.line_no, i, t) for r in terms.collect() for i, t in enumerate(r.terms)}
    assert got == expected
    assert vocabulary.count() == len({t for *_, t in expected})
    assert vocabulary.select("id").distinct().count() == vocabulary.count()


SEARCH_CORPUS = {
    "d1": "The sea, the ship.",
    "d2": "sea sea",
    "d3": "sea sea sea",
    "d4": "sea sea sea sea",
    "d5": "sea sea sea sea sea ship ship ship",
    "d6": "sea sea sea sea sea sea ship ship",
}

QUERIES = [
    (1, "sea"), (2, "sea ship"), (3, "ship sea"), (4, "ship ship"), (5, "ship "),
    (6, "sea  ship"), (7, "Sea"), (8, "the sea"), (9, None), (10, ""), (11, " sea"),
]


@pytest.fixture(scope="module")
def search_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("search"))
    return write_tables(spark, path, corpus_lines=corpus_rows(SEARCH_CORPUS),
                        stop_list=[("the",)], search_requests=QUERIES)


def _answers(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.doc)
    return out


def test_indexes(spark, search_folder):
    by_freq = {r.term: [(p.doc, p.tf) for p in r.postings]
               for r in T.inverted_index_by_frequency(spark, search_folder).collect()}
    assert by_freq == {
        "sea": [("d6", 6), ("d5", 5), ("d4", 4), ("d3", 3), ("d2", 2), ("d1", 1)],
        "ship": [("d5", 3), ("d6", 2), ("d1", 1)],
    }
    by_doc = {r.term: [p.doc for p in r.postings]
              for r in T.inverted_index_by_document(spark, search_folder).collect()}
    assert by_doc == {"sea": ["d1", "d2", "d3", "d4", "d5", "d6"], "ship": ["d1", "d5", "d6"]}
    assert sorted(rows(T.term_document_frequency(spark, search_folder))) == [
        ("sea", 6, 21), ("ship", 3, 6)]


def test_search_truncates_before_intersecting(spark, search_folder):
    assert _answers(T.search_index(spark, search_folder)) == {
        1: ["d6", "d5", "d4", "d3", "d2"],
        2: ["d6", "d5"],
        3: ["d5", "d6"],
        4: ["d5", "d6", "d1"],
        5: ["d5", "d6", "d1"],
    }


def test_full_conjunctive_search(spark, search_folder):
    got = _answers(T.search_full_conjunctive(spark, search_folder))
    assert got[2] == ["d6", "d5", "d1"]
    assert got[1] == ["d6", "d5", "d4", "d3", "d2", "d1"]
    assert set(got) == {1, 2, 3, 4, 5}


def test_document_ordered_search(spark, search_folder):
    got = _answers(T.search_document_ordered_index(spark, search_folder))
    assert got[1] == ["d1", "d2", "d3", "d4", "d5"]
    assert got[2] == ["d1", "d5"]


def test_stored_index_round_trip_and_search(spark, search_folder, tmp_path):
    out = str(tmp_path / "index")
    T.inverted_index_by_frequency(spark, search_folder, output=out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["sea\td6:6`d5:5`d4:4`d3:3`d2:2`d1:1", "ship\td5:3`d6:2`d1:1"]
    stored = [("idx/part-0", i + 1, line) for i, line in enumerate(lines)]
    folder = write_tables(spark, str(tmp_path / "t"), posting_lines=stored,
                          search_requests=QUERIES)
    assert _answers(T.search_stored_index(spark, folder)) == _answers(
        T.search_index(spark, search_folder))


def test_corrupt_index_lines_are_quarantined(spark, tmp_path):
    stored = [
        ("f", 1, "good\ta:2`b:1`"),
        ("f", 2, "space a:1"),
        ("f", 3, "badtf\ta:x"),
        ("f", 4, "colon\ta:b:1"),
        ("f", 5, "rep\ta:1"),
        ("f", 6, "rep\tb:2"),
        ("f", 7, "\ta:1"),
        ("f", 8, "dupdoc\ta:3`a:1"),
    ]
    folder = write_tables(spark, str(tmp_path), posting_lines=stored)
    got = sorted(rows(T.read_posting_lines(spark, folder)))
    assert got == [("dupdoc", 1, "a", 3), ("dupdoc", 2, "a", 1), ("good", 1, "a", 2),
                   ("good", 2, "b", 1)]
    rejected = {r.line_no: r.reason for r in T.stored_index(spark, folder).rejects.collect()}
    assert rejected == {2: "no_tab", 3: "bad_entry", 4: "bad_entry", 5: "repeated_term",
                        6: "repeated_term", 7: "empty_term"}


def test_index_export_refuses_delimiters(spark, tmp_path):
    from lodestar.sources.text_sinks import ExportError
    folder = write_tables(spark, str(tmp_path), corpus_lines=[("a:b.txt", 1, "word")],
                          stop_list=[])
    with pytest.raises(ExportError):
        T.write_postings_text(spark, folder)


@pytest.mark.parametrize("lines, stops, refused", [
    ([("d.txt", 1, "a`b c")], [], True),
    ([("d.txt", 1, "a`b c")], [("a`b",)], False),
    ([("a:b.txt", 1, "the")], [("the",)], False),
    ([("a`b.txt", 1, "word"), ("ok.txt", 1, "x")], [], True),
    ([("tab\tname", 1, "x")], [], True),
    ([("ok.txt", 1, "x:y `")], [], True),
    ([("ok.txt", 1, "x:y `")], [("`",)], False),
])
def test_corpus_name_check_agrees_with_the_built_index(spark, tmp_path, lines, stops, refused):
    from lodestar.sources.text_sinks import ExportError
    folder = write_tables(spark, str(tmp_path), corpus_lines=lines, stop_list=stops)
    corpus, stop_words = T.corpus(spark, folder), T.stop_words(spark, folder)
    built = {c for r in T.term_frequencies(spark, folder).collect() for c in r.term + r.doc}
    assert bool(built & set(":`\t\r\n")) == refused
    try:
        T.check_corpus_names(corpus, stop_words)
    except ExportError:
        assert refused
    else:
        assert not refused


def test_stop_list_is_verbatim(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), corpus_lines=[("d", 1, "The the of and x")],
                          stop_list=[("The",), ("and ",), (" of",), ("",), ("the",), ("the",)])
    assert _terms(T.tokens_without_stop_words(spark, folder)) == ["of", "and", "x"]
    assert sorted(rows(T.term_frequencies(spark, folder))) == [
        ("and", "d", 1), ("of", "d", 1), ("x", "d", 1)]


# Made-up posts for the test.
POSTS = [
    (1, "2026-03-01 10:00:00", "en", "Go #Spark #spark, #SPARK # a#b"),
    (2, "2026-03-01 23:59:59", "en", "sale\t#Deals,\n#deals #FlashSale"),
    (2, "2026-03-01 23:59:59", "en", "sale\t#Deals,\n#deals #FlashSale"),
    (3, "2026-03-02 00:00:00", None, "flashsale again \x0b#x\x0b"),
    (4, "2026-02-28 12:00:00", "en", "early flashsale #old"),
    (5, "2026-03-03 08:00:00", "fr", "#FlashSale en français"),
]


@pytest.fixture(scope="module")
def post_folder(spark, tmp_path_factory):
    from datetime import datetime, timezone
    parsed = [(i, datetime.fromisoformat(t).replace(tzinfo=timezone.utc), lang, text)
              for i, t, lang, text in POSTS]
    path = str(tmp_path_factory.mktemp("posts"))
    return write_tables(spark, path, posts=parsed)


def test_hashtags(spark, post_folder):
    got = dict(rows(P.hashtag_counts(spark, post_folder)))
    assert got == {"#spark": 2, "#spark,": 1, "#": 1, "#deals,": 2, "#deals": 2,
                   "#flashsale": 3, "#x": 1, "#old": 1}
    by_lang = {(r.lang, r.hashtag): r.n for r in P.hashtag_counts_by_language(spark, post_folder).collect()}
    assert by_lang[(None, "#x")] == 1
    assert by_lang[("fr", "#flashsale")] == 1
    days = {(str(r.day), r.hashtag): r.n for r in P.daily_hashtag_counts(spark, post_folder).collect()}
    assert days[("2026-03-01", "#flashsale")] == 2
    assert days[("2026-03-02", "#x")] == 1


def test_collect_posts_dedups_and_filters(spark, post_folder):
    got = [(r.rank, r.post_id) for r in P.collect_posts(
        spark, post_folder, term="FLASHSALE", since="2026-03-01", until="2026-03-03").collect()]
    assert sorted(got) == [(1, 2)]
    top = rows(P.term_hashtag_ranking(spark, post_folder, term="sale", since="2026-03-01",
                                      until="2026-03-04"))
    # The re-fetched post 2 is collected once, so its hashtags count once.
    assert sorted(top) == [(1, "#deals", 1), (2, "#deals,", 1), (3, "#flashsale", 1)]


def test_upsert_is_idempotent(spark, post_folder, tmp_path):
    from lodestar.sources.tables import read_table
    table = str(tmp_path / "posts_table")
    incoming = read_table(spark, post_folder, "posts")
    P.upsert_posts(spark, incoming.where("post_id <= 2"), table)
    assert P.read_post_table(spark, table).count() == 2
    first = P.posts_upsert_by_id(spark, post_folder, table=table)
    assert first.count() == 5
    before = sorted(tuple(r) for r in first.collect())
    P.upsert_posts(spark, incoming.where("post_id >= 3"), table)
    again = P.posts_upsert_by_id(spark, post_folder, table=table)
    assert sorted(tuple(r) for r in again.collect()) == before
    assert again.select("post_id").distinct().count() == 5


def test_upsert_reads_only_the_days_it_touches(spark, post_folder, tmp_path):
    from lodestar.sources.tables import read_table
    table = str(tmp_path / "posts_table")
    incoming = read_table(spark, post_folder, "posts")
    P.upsert_posts(spark, incoming, table)
    batch = incoming.where("post_id = 2")
    plan = P.unseen_posts(spark, batch, table)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
    assert P.unseen_posts(spark, batch, table).count() == 0


def test_count_lines(spark, tmp_path):
    lines = [
        ("c/part-0", 1, "#a 2"), ("c/part-0", 2, "#b\t4"), ("c/part-0", 3, "#a 3 "),
        ("c/part-0", 4, "#c  9"), ("c/part-0", 5, "plain 1"), ("c/part-0", 6, "k"),
        ("c/part-0", 7, " k 2"), ("c/part-0", 8, "k many"), ("c/part-0", 9, "neg -5"),
        ("c/part-1", 1, "big 99999999999"), ("c/part-1", 2, "huge 99999999999999999999"),
        ("c/part-1", 3, ""), ("c/part-1", 4, "#a +1"),
    ]
    folder = write_tables(spark, str(tmp_path), tag_count_lines=lines)
    parsed = {(r.file_name, r.line_no): (r.key, r.n)
              for r in P.read_tag_count_lines(spark, folder).collect()}
    assert parsed == {("c/part-0", 1): ("#a", 2), ("c/part-0", 2): ("#b", 4),
                      ("c/part-0", 3): ("#a", 3), ("c/part-0", 5): ("plain", 1),
                      ("c/part-0", 9): ("neg", -5), ("c/part-1", 1): ("big", 99999999999),
                      ("c/part-1", 4): ("#a", 1)}
    top = [(r.hashtag, r.n) for r in P.top_hashtags(spark, folder, k=3).orderBy("rank").collect()]
    assert top == [("big", 99999999999), ("#a", 6), ("#b", 4)]


def test_hashtag_text_round_trip(spark, post_folder, tmp_path):
    out = str(tmp_path / "tags")
    P.hashtag_counts_text(spark, post_folder, output=out)
    from lodestar.sources.count_lines import read_key_counts
    from lodestar.sources.text_files import read_text_lines
    back = read_key_counts(read_text_lines(spark, out))
    assert dict((r.key, r.n) for r in back.collect()) == dict(rows(P.hashtag_counts(spark, post_folder)))


# Made-up dump lines, including malformed ones.
DUMP = (
    caret_lines("business_0000.txt", "b1^1 Elm St^List(Cafes)\nb6^^6 Pine St^List(Gyms)\nb8^^List(None)\n")
    + caret_lines("review_0000.txt", "r1^u1^b1^5.0\nr9^u1^b1\nr10^u1^b1^4.0^x\nr11^u1^b1^good\n"
                  "r12^u1^b1^NaN\nr13^u1^b1^ 3.5 \nr14^u1^b1^1e999")
    + caret_lines("users_0001.txt", "u1^Ada K.^extra\nu3\nu2^Bo L.")
    + caret_lines("Business_0001.txt", "x^y^z")
    + caret_lines("tip_0000.txt", "a^b")
)


@pytest.fixture(scope="module")
def dump_folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("dump")), caret_file_lines=DUMP)


def test_caret_records(spark, dump_folder):
    assert [(r.business_id, r.address) for r in C.caret_business_records(spark, dump_folder).collect()] == [
        ("b1", "1 Elm St"), ("b6", "6 Pine St")]
    reviews = [(r.review_id, r.stars) for r in C.caret_review_records(spark, dump_folder).collect()]
    assert sorted(reviews) == [("r1", 5.0), ("r13", 3.5)]
    users = [(r.user_id, r.name) for r in C.caret_user_records(spark, dump_folder).collect()]
    assert sorted(users) == [("u1", "Ada K."), ("u2", "Bo L.")]


def test_caret_rejects_and_strict_mode(spark, dump_folder):
    rejects = {(r.file_name, r.line_no): (r.target, r.reason)
               for r in C.caret_rejected_lines(spark, dump_folder).collect()}
    assert rejects == {
        ("business_0000.txt", 3): ("business", "arity"),
        ("business_0000.txt", 4): ("business", "arity"),
        ("review_0000.txt", 2): ("review", "arity"),
        ("review_0000.txt", 3): ("review", "arity"),
        ("review_0000.txt", 4): ("review", "number"),
        ("review_0000.txt", 5): ("review", "number"),
        ("review_0000.txt", 7): ("review", "number"),
        ("users_0001.txt", 2): ("users", "arity"),
    }
    with pytest.raises(RejectedLineError):
        C.caret_review_records(spark, dump_folder, strict=True)


def test_pairs_of_words_are_not_shuffled(spark, tmp_path):
    from lodestar.operators import cooccurrence as co
    lines = [("d", i, " ".join(f"w{i * j % 97}" for j in range(20))) for i in range(30)]
    terms = co.line_terms(spark.createDataFrame(lines, "doc string, line_no long, line string"), "pairs")
    for counts in (co.pair_counts(terms, partitions=4), co.stripes(co.follower_presence_counts(terms, partitions=4))):
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["share"]
