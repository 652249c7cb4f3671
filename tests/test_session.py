"""Tables kept in the shared folder."""

import os

import pytest

from lodestar.session import discard, shared_dir, stored


def test_only_stored_tables_can_be_discarded(spark):
    folder = shared_dir(spark).removeprefix("file:")
    kept, gone = (stored(spark.range(n), f"numbers-{n}") for n in (3, 5))
    assert gone.count() == 5
    discard(gone)
    names = [name for name in os.listdir(folder) if name.startswith("numbers-")]
    assert kept.count() == 3 and not any(name.startswith("numbers-5-") for name in names)
    for table in (gone, spark.read.parquet(*kept.inputFiles())):
        with pytest.raises(KeyError):
            discard(table)
    assert kept.count() == 3
