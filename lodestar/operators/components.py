"""Connected components of links between ids, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, smallest) for every id of ``links`` (id, other): the smallest id that a chain of links leads to.

    In every round each id adopts the smallest name among its neighbours and then that name's own name, so
    names travel twice as far each time. Rounds end when no name changes.
    """
    links = links.where("id <> other").select("id", "other")
    links = stored(links.union(links.select("other", "id")).distinct(), "links")
    names = stored(links.select("id").distinct().withColumn("smallest", F.col("id")), "names")
    while True:
        heard = links.join(names.select(F.col("id").alias("other"), "smallest"), "other").groupBy("id").agg(
            F.min("smallest").alias("heard"))
        nearer = stored(names.join(heard, "id").select(
            "id", F.least("smallest", "heard").alias("smallest"), F.col("smallest").alias("before")), "names")
        named = nearer.select(F.col("id").alias("smallest"), F.col("smallest").alias("further"))
        new = stored(nearer.join(named, "smallest").select("id", F.col("further").alias("smallest"), "before"), "names")
        if new.where("smallest <> before").isEmpty():
            return new.select("id", "smallest")
        names = new.select("id", "smallest")
