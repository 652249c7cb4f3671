"""Exports hold what the jobs return, and never overwrite anything."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.errors import AnalysisException

from lodestar.plans import caret_dump, cooccurrence, posts, reviews, text_index
from tests.oracle import normalized

OUTPUTS = ("output", "table_output", "rejects_output", "totals_output")
CASES = [
    pytest.param(job, option, id=f"{name}-{option}")
    for module in (reviews, caret_dump, posts, text_index, cooccurrence)
    for name, job in sorted(vars(module).items())
    if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
    for option in OUTPUTS if option in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job, option", CASES)
def test_export_agrees_with_the_result_and_refuses_to_overwrite(spark, folder, tmp_path, job, option):
    target = str(tmp_path / "out")
    result = job(spark, folder, **{option: target})
    assert normalized(result.collect()) == normalized(job(spark, folder).collect())
    text = any(name.endswith(".txt") for name in os.listdir(target))
    stored = (spark.read.text if text else spark.read.parquet)(target)
    if option in ("output", "table_output"):
        # Line breaks inside addresses and hashtags end a text line as well.
        assert stored.count() >= result.count() if text else stored.count() == result.count()
        if text and "rank" in result.columns and "query_id" not in result.columns:
            keys = [str(r[1]) for r in result.orderBy("rank").collect()]
            assert [r.value.split("\t")[0] for r in stored.collect()] == keys
    with pytest.raises(AnalysisException):
        job(spark, folder, **{option: target})
