"""Every job with a DuckDB statement of its result returns the same rows as that statement.

Runs on the sf0.01 tables and on the small tables full of nulls, repeats and
repeated keys, so both typical and odd rows are covered.
"""

from __future__ import annotations

import os

import pytest

from lodestar.plans import caret_dump, cooccurrence, posts, reviews, search, text_index
from lodestar.streaming import jobs as streaming
from tests.oracle import assert_same_rows

MODULES = (reviews, caret_dump, posts, text_index, search, cooccurrence, streaming)

CASES = [
    pytest.param(module, name, id=name)
    for module in MODULES
    for name in sorted(dir(module))
    if not name.startswith("_") and callable(getattr(module, name))
    and isinstance(getattr(module, f"{name.upper()}_SQL", None), str)
]


def test_most_jobs_have_a_statement():
    assert len(CASES) >= 60


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_duckdb_statement(spark, module, name, table_set):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, table_set)
    job = getattr(module, name)
    assert_same_rows(job(spark, folder), folder, getattr(module, f"{name.upper()}_SQL"))
