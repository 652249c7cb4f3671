"""Business listings whose addresses mean the same place despite different spelling.

Addresses are compared by their digits and by their letters, without case, spaces or punctuation. Digits
must be equal; letters may differ by one that is missing. Two texts are so alike only if one is equal to
the other, or to what is left of it without some letter, so they meet in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.components import smallest_reachable
from lodestar.session import stored

#: A ZIP code's four further digits, which many listings leave out.
ZIP_EXTENSION = r"(?<=[0-9]{5})-[0-9]{4}$"


def address_spelling(listings: DataFrame) -> DataFrame:
    """Distinct (business_id, digits, letters) of the listings whose address has letters."""
    address = F.lower(F.regexp_replace("address", ZIP_EXTENSION, ""))
    return listings.select("business_id", F.regexp_replace(address, "[^0-9]", "").alias("digits"),
                           F.regexp_replace(address, r"\P{L}", "").alias("letters")).where("letters <> ''").distinct()


def listings_by_place(listings: DataFrame) -> DataFrame:
    """(business_id, place_id, n_ids): each id with the smallest id of its place and the number of ids there.

    ``listings`` hold ``business_id`` and ``address``. All listings of an id share a place. Ids
    without a usable address are places of their own.
    """
    ids = listings.select("business_id").distinct()
    spelt = stored(address_spelling(listings), "address-spellings")
    # Ids with one spelling are linked to the first of them, so a shared address needs no pairs.
    firsts = stored(spelt.groupBy("digits", "letters").agg(F.min("business_id").alias("first")), "first-listings")
    same = spelt.join(firsts, ["digits", "letters"]).select(F.col("business_id").alias("id"), F.col("first").alias("other"))
    shorter = firsts.select("digits", F.col("first").alias("id"), F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("letters")),
        lambda i: F.concat(F.substring("letters", F.lit(1), i - 1), F.substring("letters", i + 1, F.length("letters")))))).alias("letters"))
    near = shorter.where("letters <> ''").join(firsts, ["digits", "letters"]).select("id", F.col("first").alias("other"))
    places = smallest_reachable(same.union(near))
    placed = ids.join(places.withColumnRenamed("id", "business_id"), "business_id", "left").select(
        "business_id", F.coalesce("smallest", "business_id").alias("place_id"))
    placed = stored(placed, "placed-listings")
    return placed.join(placed.groupBy("place_id").agg(F.count(F.lit(1)).alias("n_ids")), "place_id").select(
        "business_id", "place_id", "n_ids")
