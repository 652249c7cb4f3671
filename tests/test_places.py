"""Listings of one place against comparing all pairs."""

from __future__ import annotations

import random
import re

from lodestar.operators.places import listings_by_place
from tests.tables import rows


def _spelling(address: str) -> tuple[str, str]:
    address = re.sub(r"(?<=[0-9]{5})-[0-9]{4}$", "", address).lower()
    return re.sub("[^0-9]", "", address), "".join(c for c in address if c.isalpha())


def _alike(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    return a == b or len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_places_equal_brute_force(spark):
    rng = random.Random(1)
    streets = ["Maple St", "Été Road", "Oak Av", "Elm", "A"]
    listings = [("none", None), ("digits", "12 34"), ("digits2", "12 34"), ("a", "1 A"), ("b", "1 B")]
    for i in range(120):
        address = f"{rng.randrange(4)} {rng.choice(streets)}{rng.choice(['', ' ', chr(10)])}Palo Alto, CA 94301{rng.choice(['', '-1234'])}"
        for _ in range(rng.choice([0, 0, 1, 2])):
            cut = rng.randrange(len(address) - 12)
            address = address[:cut] + address[cut + 1:]
        listings.append((f"b{rng.randrange(90):02}", rng.choice([address, address.upper()])))
    place = {i: i for i, _ in listings}
    usable = [(i, *_spelling(a)) for i, a in listings if a and _spelling(a)[1]]
    moved = True
    while moved:
        moved = False
        for i, digits, letters in usable:
            for j, other_digits, other_letters in usable:
                if place[j] < place[i] and digits == other_digits and _alike(letters, other_letters):
                    place[i], moved = place[j], True
    sizes = list(place.values())
    assert sorted(rows(listings_by_place(spark.createDataFrame(listings, "business_id string, address string")))) == sorted(
        (i, p, sizes.count(p)) for i, p in place.items())


def test_no_listings(spark):
    assert rows(listings_by_place(spark.createDataFrame([], "business_id string, address string"))) == []
