"""Plan shape (no Python, no cross products, pruned scans) and laws between jobs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from lodestar.plans import caret_dump, cooccurrence, posts, reviews, text_index
from tests.oracle import duckdb_rows, normalized

BATCH_MODULES = (reviews, caret_dump, posts, text_index, cooccurrence)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF")

JOBS = [
    pytest.param(module, name, id=name)
    for module in BATCH_MODULES
    for name in sorted(dir(module))
    if isinstance(getattr(module, f"{name.upper()}_SQL", None), str)
]


@pytest.fixture(scope="module")
def folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", JOBS)
def test_plan_has_no_python_or_cross_product(spark, folder, module, name):
    plan = _plan(getattr(module, name)(spark, folder))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scans_are_pruned_and_filters_pushed(spark, folder):
    plan = _plan(reviews.top_rated_businesses(spark, folder))
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    for part in ("IsNotNull(business_id)", "IsNotNull(stars)", "Not(EqualTo(stars,Infinity))"):
        assert part in pushed
    plan = _plan(posts.collect_posts(spark, folder))
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    for part in ("EqualTo(lang,en)", "GreaterThanOrEqual(created_at", "LessThan(created_at"):
        assert part in pushed


def test_approximate_queries_within_bounds(spark, folder):
    exact_days = dict(duckdb_rows(folder, posts.HASHTAG_ROWS_SQL.join(
        ["WITH ", " SELECT CAST(timezone('UTC', created_at) AS DATE), count(DISTINCT hashtag)"
                  " FROM h GROUP BY 1"]).format(source="posts")))
    for row in posts.approx_distinct_hashtags_per_day(spark, folder).collect():
        assert abs(row.est_distinct - exact_days[row.day]) <= 0.1 * exact_days[row.day]
    exact_users = dict(duckdb_rows(folder, """
        SELECT business_id, count(DISTINCT user_id) FROM review_rows
        WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(stars)
        GROUP BY 1"""))
    got = reviews.approx_distinct_reviewers_per_business(spark, folder).collect()
    assert len(got) == len(exact_users)
    for row in got:
        assert abs(row.est_reviewers - exact_users[row.business_id]) <= 0.1 * exact_users[row.business_id]
    exact = dict(duckdb_rows(folder, f"WITH {posts.HASHTAG_ROWS_SQL.format(source='posts')} "
                                     "SELECT hashtag, count(*) FROM h GROUP BY 1"))
    tenth = sorted(exact.values(), reverse=True)[9]
    top = posts.approx_top_hashtags(spark, folder).collect()
    assert len(top) == 10
    for row in top:
        assert abs(row.est_n - exact[row.hashtag]) <= 0.02 * exact[row.hashtag]
        assert exact[row.hashtag] >= 0.9 * tenth
    returned = {r.hashtag for r in top}
    assert {h for h, n in exact.items() if n > 1.1 * tenth} <= returned


def test_results_do_not_depend_on_partitioning(spark, folder):
    from lodestar.operators import cooccurrence as co
    terms = co.line_terms(text_index.corpus(spark, folder), "pairs")
    a = co.pair_counts(terms, partitions=3, chunk_terms=7)
    b = co.pair_counts(terms, partitions=17, chunk_terms=1 << 20)
    assert normalized(a.collect()) == normalized(b.collect())


def test_estimates_of_small_groups_are_within_bounds(spark):
    """Thousands of groups of 1 to 12 users, where one lost user is already too many."""
    rows = spark.range(80_000).selectExpr("CAST(id % 8000 AS STRING) AS business_id",
                                          "CAST(id * id AS STRING) AS user_id", "id % 8000 AS g",
                                          "id DIV 8000 AS i").where("i <= g % 12")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(reviews.SKETCH_LOG_SIZE)))
    groups = rows.groupBy("business_id").agg(estimate.alias("est"), F.count_distinct("user_id").alias("n"))
    assert groups.where("abs(est - n) > 0.1 * n").count() == 0


def test_reviews_are_counted_before_the_state_join(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reviews.texas_review_counts(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tree = plan[:plan.index("(1) ")]
    assert tree.index("SortMergeJoin") < tree.index("HashAggregate")


def test_relative_frequencies_sum_to_one(spark, folder):
    sums = cooccurrence.cooccurrence_pairs(spark, folder).groupBy("w1").agg(
        F.sum("rel_freq").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_index_orders_hold_the_same_postings(spark, folder):
    def flat(df):
        return normalized(df.select("term", F.explode("postings").alias("p"))
                          .select("term", "p.doc", "p.tf").collect())
    assert flat(text_index.inverted_index_by_frequency(spark, folder)) == flat(
        text_index.inverted_index_by_document(spark, folder))


def test_truncated_search_results_are_full_results(spark, folder):
    top = text_index.search_index(spark, folder).select("query_id", "doc")
    full = text_index.search_full_conjunctive(spark, folder).select("query_id", "doc")
    assert top.join(full, ["query_id", "doc"], "left_anti").count() == 0
