"""How much of the work meets in one task."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestar.operators import cooccurrence as co
from lodestar.plans import cooccurrence
from lodestar.sources.bucketed import store_by_key
from tests.tables import corpus_rows, write_tables


def test_every_share_of_terms_has_its_own_task(spark):
    ids = spark.range(500).select(F.array("id", F.col("id") + 7, F.lit(3).cast("long")).alias("terms"))
    for partitions, most in ((100, 1), (co.SHARES, 1), (16, 4)):
        tasks = co._first_terms(ids, co.CHUNK_TERMS, partitions).groupBy(F.spark_partition_id()).agg(
            F.count_distinct("share").alias("shares")).collect()
        assert sum(t.shares for t in tasks) == co.SHARES and max(t.shares for t in tasks) == most


def test_stripes_get_repeated_terms_of_other_shares_once(spark):
    line = [i * i % 50 for i in range(400)] + [7, 60, 7]
    ids = spark.createDataFrame([(line,)], "terms array<int>")
    for chunk_terms in (co.CHUNK_TERMS, 150):
        found = co._first_terms(ids, chunk_terms, 8, shares=8, repeats=False).select("w1", "rest").collect()
        assert Counter((r.w1, frozenset(r.rest)) for r in found if r.rest) == Counter(
            (term, frozenset(line[i + 1:])) for i, term in enumerate(line[:-1]))
        for r in found:
            others = [term for term in r.rest if term % 8 != r.w1 % 8]
            assert len(others) == len(set(others))


def test_tables_stored_by_key_are_joined_where_they_are(spark):
    rows = spark.range(100).select((F.col("id") % 7).alias("key"), "id")
    left, right = store_by_key(rows, "left", "key"), store_by_key(rows.select("key").distinct(), "right", "key")
    counts = left.join(right.hint("merge"), "key").groupBy("key").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sum(r["count"] for r in counts.collect()) == 100


@pytest.mark.parametrize("job", [cooccurrence.top_followers, cooccurrence.pair_counts, cooccurrence.cooccurrence_pairs,
                                 cooccurrence.cooccurrence_stripes, cooccurrence.write_stripes_text])
def test_pairs_of_a_corpus_are_counted_in_small_tasks(spark, tmp_path, job):
    assert _tasks_that_count(spark, tmp_path, job) == [cooccurrence.CORPUS_SHARES]


def _tasks_that_count(spark, folder, job):
    """The tasks that lines are sent to. Above the threshold Spark would sort the lines first, and spill them."""
    write_tables(spark, str(folder), corpus_lines=corpus_rows({"a.txt": "a b a b\nb c"}))
    assert 2 * co.SHARES < cooccurrence.CORPUS_SHARES <= int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    plan = job(spark, str(folder))._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"Exchange hashpartitioning\(share#\d+, (\d+)\)", plan)]


def test_lines_are_sent_with_short_ids_unless_too_many_clash(spark, monkeypatch):
    words = spark.createDataFrame([(["a", "b", "cc"],)], "terms array<string>")
    ids, _ = co.encode_terms(words)
    assert ids.schema["terms"].dataType.elementType.typeName() == "integer"
    monkeypatch.setattr(co, "term_id", lambda term: F.length(term))
    monkeypatch.setattr(co, "MAX_CLASHES", 1)
    ids, vocabulary = co.encode_terms(words)
    assert ids.schema["terms"].dataType.elementType.typeName() == "long"
    assert {r.id: r.term for r in vocabulary.collect()} == dict(zip(ids.first().terms, ("a", "b", "cc")))


def test_only_lines_of_several_chunks_are_sent_with_a_length(spark):
    line = list(range(20))
    ids = spark.createDataFrame([(line,), ([5, 6],), ([5],), ([],), (None,)], "terms array<int>")
    for chunk_terms, with_length in ((co.CHUNK_TERMS, set()), (8, set(range(16)))):
        found = [r for r in co._first_terms(ids, chunk_terms, 8, shares=8).collect() if r.rest]
        assert Counter((r.w1, *r.rest) for r in found) == Counter([(5, 6), *(tuple(line[i:]) for i in range(19))])
        assert {r.w1 for r in found if r.own is not None} == with_length
