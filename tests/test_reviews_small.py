"""Hand-sized business, review and user tables pinning each rule of the review jobs."""

from __future__ import annotations

import pytest

from lodestar.plans import reviews as R
from tests.tables import ranked, rows, write_tables

BUSINESS = [
    ("b1", "1 Elm StPalo Alto, CA 94301", "List(Cafes)"),
    ("b1", "1 Elm StPalo Alto, CA 94301", "List(Cafes)"),
    ("b2", "2 Oak Ave Palo Alto, CA 94301", "List(Bars)"),
    ("b3", "3 Quad RdStanford, CA 94305", "List(Books)"),
    ("b3", "3 Quad RdStanford, CA 94305", "List(Gifts)"),
    ("b4", "4 Stanford Ave Troy, NY 12180", "List(Pizza)"),
    ("b5", "5 SUNNY Ln Austin, TX 78701-1234", "List(Tacos)"),
    ("b6", "6 Pine St Waco, TX 76701", "List(Gyms)"),
    ("b7", "7 Bay Rd Amherst, MA 01002", "List(Inns)"),
    # Odd rows: a null field, and a lower-case state.
    ("b8", None, "List(None)"),
    ("b9x", "9 Low St Dallas, tx 75001", "List(Odd)"),
]

REVIEW = [
    ("r1", "u1", "b1", 5.0),
    ("r2", "u2", "b1", 4.0),
    ("r3", "u1", "b3", 3.0),
    ("r4", "u1", "b3", 3.0),
    ("r5", "u3", "b5", 1.0),
    ("r6", "u2", "b5", 2.0),
    ("r7", "u9", "b9", 5.0),
    ("r8", "u3", "b4", 2.0),
    # Odd rows: missing stars, NaN, infinity, missing business.
    ("r9", "u1", "b1", None),
    ("r10", "u1", "b1", float("nan")),
    ("r11", "u1", "b7", float("inf")),
    ("r12", "u2", None, 4.0),
]

USERS = [
    ("u1", "Ada K."),
    (" u2", "ada k."),
    ("u3", "Bo L."),
    ("u4", "Ada K."),
    ("u5", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reviews"))
    return write_tables(spark, path, business_rows=BUSINESS, review_rows=REVIEW,
                        reviewer_rows=USERS)


def test_ny_substring_matches_inside_words(spark, folder):
    got = sorted(rows(R.ny_business_counts(spark, folder)))
    assert got == [("b4", "4 Stanford Ave Troy, NY 12180", 1),
                   ("b5", "5 SUNNY Ln Austin, TX 78701-1234", 1)]


def test_palo_alto_needs_word_character_before(spark, folder):
    assert rows(R.palo_alto_address_counts(spark, folder)) == [("1 Elm StPalo Alto, CA 94301", 2)]


def test_top_zip_codes_keep_leading_zero_and_drop_zip_plus_four(spark, folder):
    got = ranked(R.top_zip_codes(spark, folder), "zip", "n")
    assert got == [("94301", 3), ("94305", 2), ("01002", 1), ("12180", 1), ("75001", 1),
                   ("76701", 1)]
    assert ranked(R.top_zip_codes(spark, folder, k=2), "zip", "n") == [("94301", 3), ("94305", 2)]


def test_ratings_from_reviews_alone(spark, folder):
    top = ranked(R.top_rated_businesses(spark, folder), "business_id", "avg_stars")
    assert top == [("b9", 5.0), ("b1", 4.5), ("b3", 3.0), ("b4", 2.0), ("b5", 1.5)]
    low = ranked(R.lowest_rated_businesses(spark, folder), "business_id", "avg_stars")
    assert low == list(reversed(top))
    assert ranked(R.top_rated_businesses(spark, folder, k=2), "business_id") == [("b9",), ("b1",)]


def test_details_variants_take_slots(spark, folder):
    got = ranked(R.top_rated_business_details(spark, folder), "business_id", "categories",
                 "avg_stars")
    assert got == [("b1", "List(Cafes)", 4.5), ("b3", "List(Books)", 3.0),
                   ("b3", "List(Gifts)", 3.0), ("b4", "List(Pizza)", 2.0),
                   ("b5", "List(Tacos)", 1.5)]


def test_match_totals_not_inflated_by_variants(spark, folder):
    assert rows(R.business_match_totals(spark, folder)) == [(4, 7)]


def test_match_totals_zero_row_when_nothing_matches(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), business_rows=[("x", "a", "c")],
                          review_rows=[("r", "u", "y", 1.0)])
    assert rows(R.business_match_totals(spark, folder)) == [(0, 0)]


def test_user_average_rating_per_id_and_spelling(spark, folder):
    got = sorted(rows(R.user_average_rating(spark, folder, name="ADA K.")))
    # u2 also has a review without a business; it still counts for the user.
    assert got == [("Ada K.", pytest.approx(11 / 3)), ("ada k.", pytest.approx(10 / 3))]


def test_stanford_reviews_are_a_bag(spark, folder):
    assert sorted(rows(R.stanford_review_ratings(spark, folder))) == [("u1", 3.0), ("u1", 3.0)]


def test_top_reviewers_known_users_only(spark, folder):
    got = ranked(R.top_reviewers(spark, folder), "user_id", "name")
    assert got == [("u1", "Ada K."), ("u2", "ada k."), ("u3", "Bo L.")]


def test_texas_counts_accept_zip_plus_four(spark, folder):
    assert rows(R.texas_review_counts(spark, folder)) == [("b5", 2)]


def test_business_variant_report(spark, folder):
    got = sorted(rows(R.business_variant_report(spark, folder)))
    assert got == [("b1", 2, 1), ("b3", 2, 2)]


def test_orphans_and_businesses_without_reviews(spark, folder):
    assert rows(R.orphan_review_report(spark, folder)) == [("b9", 1)]
    got = sorted(rows(R.businesses_without_reviews(spark, folder)))
    assert got == [("b2", 1), ("b6", 1), ("b7", 1), ("b8", 1), ("b9x", 1)]


def test_zip_and_state_rollups(spark, folder):
    zips = {r.zip: (r.n_businesses, r.n_reviews, r.avg_stars)
            for r in R.zip_code_rating_summary(spark, folder).collect()}
    assert zips["94301"] == (2, 2, 4.5)
    assert zips["76701"] == (1, 0, None)
    states = {r.state: (r.n_businesses, r.n_reviews)
              for r in R.state_review_counts(spark, folder).collect()}
    assert states == {"CA": (3, 4), "NY": (1, 1), "TX": (2, 2), "MA": (1, 0)}
    per_zip = ranked(R.top_businesses_per_zip(spark, folder, k=1), "zip", "business_id")
    assert ("94301", "b1") in per_zip


def test_reviewer_activity_and_dedup(spark, folder):
    act = {r.user_id: (r.n_reviews, r.n_businesses, r.avg_stars)
           for r in R.reviewer_activity(spark, folder).collect()}
    assert act["u1"] == (3, 2, pytest.approx(11 / 3))
    assert act["u2"] == (3, 2, pytest.approx(10 / 3))
    dedup = R.review_exact_dedup(spark, folder)
    assert dedup.count() == len(REVIEW)
    assert dedup.distinct().count() == dedup.count()


def test_reviews_with_details_fan_out_per_variant(spark, folder):
    got = R.reviews_with_business_details(spark, folder)
    assert got.where("business_id = 'b3'").count() == 4
    assert got.where("business_id = 'b9'").count() == 0


def test_stored_review_details_join_without_a_shuffle(spark, folder):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = R.stored_review_details(spark, folder, buckets=3)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert sorted(rows(got), key=str) == sorted(rows(R.reviews_with_business_details(spark, folder)), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_user_name_lookup_trims_ids(spark, folder):
    got = sorted(rows(R.user_name_lookup(spark, folder, name="ada k.")))
    assert got == [("u1", "Ada K."), ("u2", "ada k."), ("u4", "Ada K.")]


def test_approx_distinct_reviewers(spark, folder):
    got = dict(rows(R.approx_distinct_reviewers_per_business(spark, folder)))
    assert got == {"b1": 2.0, "b3": 1.0, "b4": 1.0, "b5": 2.0, "b9": 1.0}


def test_text_exports(spark, folder, tmp_path):
    out = str(tmp_path / "ny")
    R.ny_business_counts(spark, folder, output=out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["b4^4 Stanford Ave Troy, NY 12180\t1", "b5^5 SUNNY Ln Austin, TX 78701-1234\t1"]
    with pytest.raises(Exception):
        R.ny_business_counts(spark, folder, output=out)
    top = str(tmp_path / "top")
    totals = str(tmp_path / "totals")
    R.top_rated_business_details(spark, folder, k=2, output=top, totals_output=totals)
    assert [r.value for r in spark.read.text(top).collect()] == [
        "b1\t1 Elm StPalo Alto, CA 94301\tList(Cafes)\t4.5",
        "b3\t3 Quad RdStanford, CA 94305\tList(Books)\t3.0",
    ]
    assert [r.value for r in spark.read.text(totals).collect()] == ["4\t7"]
