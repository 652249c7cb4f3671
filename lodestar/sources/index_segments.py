"""A text index kept in segments, so that new text never rewrites what is stored.

Each delivery of postings ``(term, doc, tf)`` is written once as a segment of its own. A
catalogue table lists the segments of every version; a change appends a version, so readers see the
old index until the new one is complete, and a job that fails leaves it as it was. Small segments
are merged into larger ones when ``MERGE_AT`` of about the same size exist, so their number
grows with the logarithm of the index. One job at a time may write.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_if_exists

MERGE_AT = 4
CATALOGUE = "version long, segment string, n_postings long"
POSTINGS = "term string, doc string, tf long"


class IndexSegments:
    """The segments under one folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _current(self) -> tuple[int, dict[str, int]]:
        rows = read_if_exists(self.spark, f"{self.folder}/catalogue", CATALOGUE)
        newest = rows.agg(F.max("version")).first()[0] or 0
        return newest, {r.segment: r.n_postings for r in rows.where(F.col("version") == newest).collect()}

    def segments(self) -> dict[str, int]:
        """The live segments with their numbers of postings."""
        return self._current()[1]

    def _replace(self, old: list[str], postings: DataFrame) -> None:
        """Write one new segment and list it in place of ``old`` ones, whose files stay."""
        version, live = self._current()
        name = f"segment-{uuid.uuid4().hex[:12]}"
        postings.write.parquet(f"{self.folder}/{name}")
        live = {n: size for n, size in live.items() if n not in old}
        live[name] = self._read([name]).count()
        rows = [(version + 1, n, size) for n, size in live.items()]
        self.spark.createDataFrame(rows, CATALOGUE).coalesce(1).write.mode("append").parquet(f"{self.folder}/catalogue")

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], POSTINGS)
        return self.spark.read.schema(POSTINGS).parquet(*(f"{self.folder}/{name}" for name in names))

    def add(self, postings: DataFrame) -> None:
        """Store ``(term, doc, tf)`` of new text as a segment; stored segments stay as they are."""
        self._replace([], _summed(postings))

    def merge_small(self) -> None:
        """Merge segments until fewer than ``MERGE_AT`` are left of every size class."""
        while True:
            classes = defaultdict(list)
            for name, size in self.segments().items():
                classes[int(math.log(max(size, 1), MERGE_AT))].append(name)
            full = [names for _, names in sorted(classes.items()) if len(names) >= MERGE_AT]
            if not full:
                return
            self._replace(full[0], _summed(self._read(full[0])))

    def postings(self) -> DataFrame:
        """``(term, doc, tf)`` over all segments; a frequency of 0 counts as absent."""
        return _summed(self._read(list(self.segments()))).where("tf <> 0")


def _summed(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term", "doc").agg(F.sum("tf").alias("tf"))
