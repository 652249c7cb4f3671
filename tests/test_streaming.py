"""Streaming jobs: many small batches, a stop and a restart give the batch result."""

from __future__ import annotations

import os
import shutil

import pytest

from lodestar.plans import posts as P
from lodestar.plans import reviews as R
from lodestar.plans import text_index as T
from lodestar.streaming import jobs as S
from tests.oracle import normalized


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


@pytest.fixture(scope="module")
def folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "odd")


def _split(spark, folder, name, target, parts):
    """Copy a table into ``parts`` files so a stream sees several batches."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    df.repartition(parts).write.parquet(target)
    return sorted(f for f in os.listdir(target) if f.endswith(".parquet"))


def _move_in(src, dst, files):
    os.makedirs(dst, exist_ok=True)
    for f in files:
        shutil.copyfile(os.path.join(src, f), os.path.join(dst, f))


def test_hashtag_counts_survive_a_restart(spark, folder, tmp_path):
    staged = str(tmp_path / "staged")
    files = _split(spark, folder, "posts", staged, 6)
    source = str(tmp_path / "source")
    checkpoint, output = str(tmp_path / "chk"), str(tmp_path / "out")
    _move_in(staged, source, files[:3])
    S.stream_hashtag_counts(spark, folder, checkpoint=checkpoint, output=output,
                            source=source, max_files_per_trigger=1)
    _move_in(staged, source, files[3:])
    final = S.stream_hashtag_counts(spark, folder, checkpoint=checkpoint, output=output,
                                    source=source, max_files_per_trigger=2)
    _same(final, P.hashtag_counts(spark, folder))
    again = S.stream_hashtag_counts(spark, folder, checkpoint=checkpoint, output=output,
                                    source=source)
    _same(again, P.hashtag_counts(spark, folder))


def test_post_collection_once_per_post(spark, folder, tmp_path):
    staged = str(tmp_path / "staged")
    files = _split(spark, folder, "posts", staged, 4)
    source = str(tmp_path / "source")
    checkpoint, output = str(tmp_path / "chk"), str(tmp_path / "out")
    kwargs = dict(term="a", since="2026-02-01", until="2026-04-01", checkpoint=checkpoint,
                  output=output, source=source, max_files_per_trigger=1)
    _move_in(staged, source, files[:2])
    S.stream_post_collection(spark, folder, **kwargs)
    _move_in(staged, source, files[2:])
    got = S.stream_post_collection(spark, folder, **kwargs)
    want = P.collect_posts(spark, folder, term="a", since="2026-02-01", until="2026-04-01",
                           limit=10_000).select("post_id", "created_at", "text")
    _same(got, want)


def test_review_averages_and_term_frequencies(spark, folder, tmp_path):
    staged = str(tmp_path / "reviews")
    _split(spark, folder, "review_rows", staged, 5)
    got = S.stream_review_averages(spark, folder, source=staged, max_files_per_trigger=2)
    _same(got, R.business_rating_summary(spark, folder))
    lines = str(tmp_path / "lines")
    _split(spark, folder, "corpus_lines", lines, 3)
    tf = S.stream_term_frequencies(spark, folder, source=lines, max_files_per_trigger=1)
    _same(tf, T.term_frequencies(spark, folder))


def test_hourly_windows_sum_to_totals(spark, folder, tmp_path):
    staged = str(tmp_path / "posts")
    _split(spark, folder, "posts", staged, 3)
    windows = S.stream_hourly_hashtag_windows(spark, folder, source=staged,
                                              max_files_per_trigger=1)
    per_tag = windows.groupBy("hashtag").sum("n").withColumnRenamed("sum(n)", "n")
    _same(per_tag, P.hashtag_counts(spark, folder))
    assert windows.where("minute(window_start) <> 0 OR second(window_start) <> 0").count() == 0


def test_streamed_search_equals_batch_search(spark, folder, tmp_path):
    staged = str(tmp_path / "requests")
    _split(spark, folder, "search_requests", staged, 3)
    got = S.stream_search_requests(spark, folder, source=staged, max_files_per_trigger=1)
    _same(got, T.search_index(spark, folder))


RUNNING = {
    "stream_hashtag_counts": ("posts", P.hashtag_counts),
    "stream_review_averages": ("review_rows", R.business_rating_summary),
    "stream_term_frequencies": ("corpus_lines", T.term_frequencies),
    "stream_search_requests": ("search_requests", T.search_index),
}


@pytest.mark.parametrize("name", RUNNING)
def test_tables_stored_as_folders_with_a_stop_between(spark, folder, tmp_path, name):
    """The table gains part files between two runs; totals are merged after the first."""
    table, batch = RUNNING[name]
    home = str(tmp_path / "tables")
    for other in ("corpus_lines", "stop_list"):
        if other != table:
            os.makedirs(home, exist_ok=True)
            shutil.copyfile(os.path.join(folder, f"{other}.parquet"), os.path.join(home, f"{other}.parquet"))
    files = _split(spark, folder, table, str(tmp_path / "staged"), 4)
    paths = {"checkpoint": str(tmp_path / "chk"), "output": str(tmp_path / "out")}
    once = {} if name == "stream_search_requests" else {"merge": True}
    for part in (files[:2], files[2:]):
        _move_in(str(tmp_path / "staged"), os.path.join(home, f"{table}.parquet"), part)
        got = getattr(S, name)(spark, home, max_files_per_trigger=1, **paths, **once)
        once = {}
    _same(got, batch(spark, folder))


def test_hourly_windows_and_collection_from_a_folder_table(spark, folder, tmp_path):
    home = str(tmp_path / "tables")
    _split(spark, folder, "posts", os.path.join(home, "posts.parquet"), 3)
    _same(S.stream_hourly_hashtag_windows(spark, home), S.stream_hourly_hashtag_windows(spark, folder))
    _same(S.stream_post_collection(spark, home), S.stream_post_collection(spark, folder))
