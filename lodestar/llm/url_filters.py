"""Allow and block lists for page addresses, held in cascades of Bloom filters.

The first filter of a cascade holds the listed keys, the second those keys of the
corpus that the first lets through by mistake, the third the listed keys that the
second lets through, and so on until no mistake is left. As the filters are built over
all keys that the corpus can ask for, every answer is exact, and no lookup needs a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import stored

BITS_PER_KEY = 10
HASHES = 5

#: Bits of the largest filter that is sent to the tasks (16 MB). A longer list is
#: cut into parts that are looked up one after the other.
MAX_FILTER_BITS = 1 << 27

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules as host and path; the longest that fits an address decides.
ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield ((h1 + np.uint64(i + HASHES * level) * (h2 | np.uint64(1))) >> np.uint64(7)) % np.uint64(bits)


def _contains(filter_bits: np.ndarray, h1: np.ndarray, h2: np.ndarray, level: int) -> np.ndarray:
    found = np.ones(len(h1), bool)
    for at in _positions(h1, h2, level, 8 * len(filter_bits)):
        found &= (filter_bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found


@dataclass(frozen=True)
class Cascade:
    """Filters for alternately listed and other keys; exact for every key it was built over."""

    filters: tuple[np.ndarray, ...]

    def listed(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Whether the keys with these two hashes are on the list."""
        answer = np.full(len(h1), len(self.filters) % 2 == 1)
        asked = np.arange(len(h1))
        for level, bits in enumerate(self.filters):
            inside = _contains(bits, h1[asked], h2[asked], level)
            answer[asked[~inside]] = level % 2 == 1
            asked = asked[inside]
        return answer


# The number goes first: after the key it would only remix one 64-bit value, and two keys that share that
# value could never be told apart.
def _first_hash(key: Column) -> Column:
    return F.xxhash64(F.lit(1), key)


def _second_hash(key: Column) -> Column:
    return F.xxhash64(F.lit(2), key)


def first_filter_bits(n_listed: int, n_universe: int) -> int:
    """Bits per key with which a list's filter lets through about as many other keys as it holds.

    So the next filter is no larger than the first, however many keys the corpus has.
    """
    share = min(0.5, max(1, n_listed) / max(1, n_universe))
    return max(BITS_PER_KEY, math.ceil(-HASHES / math.log1p(-share ** (1 / HASHES))))


def _build_filter(keys: DataFrame, n_keys: int, level: int, bits_per_key: int) -> np.ndarray:
    """One filter; tasks send only the distinct bytes that they set."""
    size = max(8, math.ceil(n_keys * bits_per_key / 8))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, np.uint8)
        for batch in batches:
            h1, h2 = (batch.column(i).to_numpy().view(np.uint64) for i in range(2))
            for at in _positions(h1, h2, level, 8 * size):
                np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        used = np.flatnonzero(bits)
        yield pa.RecordBatch.from_pydict({"at": pa.array(used, pa.int64()), "bits": pa.array(bits[used], pa.int32())})

    out = np.zeros(size, np.uint8)
    parts = keys.select("h1", "h2").mapInArrow(set_bits, "at long, bits int")
    merged = parts.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out[merged["at"].to_numpy()] = merged["bits"].to_numpy()
    return out


def _passing(keys: DataFrame, bits: np.ndarray, level: int) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h1, h2 = (batch.column(name).to_numpy().view(np.uint64) for name in ("h1", "h2"))
            yield batch.filter(pa.array(_contains(shared.value, h1, h2, level)))

    return keys.mapInArrow(keep, keys.schema)


def build_cascade(listed: DataFrame, universe: DataFrame, first_bits: int = BITS_PER_KEY) -> Cascade:
    """A cascade for the keys in ``listed`` among all in ``universe`` (both with a ``key``).

    ``first_bits`` are the bits per key of its first filter, see :func:`first_filter_bits`.
    """
    h1, h2 = _first_hash(F.col("key")).alias("h1"), _second_hash(F.col("key")).alias("h2")
    hashed = lambda df: df.where("key IS NOT NULL").select("key", h1, h2)
    inside = stored(hashed(listed.distinct()), "listed-keys")
    outside = hashed(universe).join(inside.select("key"), "key", "left_anti")
    filters: list[np.ndarray] = []
    while n_keys := inside.count():
        filters.append(_build_filter(inside, n_keys, len(filters), BITS_PER_KEY if filters else first_bits))
        mistaken = stored(_passing(outside, filters[-1], len(filters) - 1), "mistaken-keys")
        inside, outside = mistaken, inside
    return Cascade(tuple(filters))


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, with A-Z lower-cased, and ``path``; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def candidate_keys(path_lengths: list[int], most_labels: int) -> Column:
    """Every key that could fit an address: its host and parent domains with path starts, longest first.

    Only domains of up to ``most_labels`` labels and path starts of the given lengths are on a list.
    """
    labels = F.split(F.substring_index("host", ".", -most_labels), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(
        F.transform(F.array(*map(F.lit, path_lengths)), lambda n: F.substring(F.col("path"), F.lit(1), n)),
        lambda start: F.array_contains(F.array(*map(F.lit, path_lengths)), F.length(start)))
    keys = F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s)))))
    return F.when(F.col("host") != "", F.array_sort(keys, lambda a, b: F.length(b) - F.length(a)))


def _longest_listed(pages: DataFrame, cascade: Cascade, name: str, part: Column) -> DataFrame:
    """Set ``name`` to the longest candidate on the list, if it beats the one found before."""
    shared = pages.sparkSession.sparkContext.broadcast(cascade)
    asked = F.filter("candidates", lambda key: part(key))
    rows = pages.withColumns({
        "asked": asked, "asked_h1": F.transform(asked, _first_hash), "asked_h2": F.transform(asked, _second_hash)})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h1, h2 = (batch.column(f"asked_h{i}").flatten().to_numpy(zero_copy_only=False)
                      .astype(np.int64).view(np.uint64) for i in (1, 2))
            flags = iter(shared.value.listed(h1, h2).tolist())
            found = [next((key for key, on in [(key, next(flags)) for key in keys or ()] if on), None)
                     for keys in batch.column("asked").to_pylist()]
            before = batch.column(name).to_pylist()
            best = [max((x for x in pair if x is not None), key=len, default=None) for pair in zip(before, found)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(best, pa.string()) if c == name else batch.column(c) for c in columns], names=columns)

    columns = pages.columns
    return rows.mapInArrow(look_up, pages.schema)


def match_list(pages: DataFrame, listed: DataFrame, name: str, max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Add column ``name``: the longest of the row's ``candidates`` that is a ``key`` of ``listed``."""
    universe = stored(pages.select(F.explode("candidates").alias("key")).distinct(), "address-keys")
    n_listed = listed.count()
    first_bits = first_filter_bits(n_listed, universe.count())
    parts = max(1, math.ceil(n_listed * first_bits / max_bits))
    pages = pages.withColumn(name, F.lit(None).cast("string"))
    for i in range(parts):
        own = lambda key, i=i: F.pmod(F.xxhash64(key), F.lit(parts)) == i
        cascade = build_cascade(listed.where(own(F.col("key"))), universe.where(own(F.col("key"))), first_bits)
        pages = _longest_listed(pages, cascade, name, own)
        pages = stored(pages, "matched-pages") if i + 1 < parts else pages
    return pages


def judge_addresses(pages: DataFrame, allowed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Each input row as ``row`` with ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    Rules are keys of host and path start, like ``example.com/en/``. One fits its host
    and all subdomains where the path starts with its path. The longest wins, a block
    over an equal allow. Addresses that no rule fits, null and empty ones included,
    are on no block list and so are allowed. Repeated rows are treated alike.
    """
    length = F.length(F.regexp_extract("key", r"(?s)^[^/]*(.*)$", 1))
    labels = F.size(F.split(F.substring_index("key", "/", 1), r"\."))
    shapes = allowed.union(blocked).where("key IS NOT NULL").select(length, labels).distinct().collect()
    lengths = sorted({r[0] for r in shapes})
    rows = with_host_and_path(pages.select(F.struct("*").alias("row"), "url")).drop("url")
    keys = candidate_keys(lengths, max(r[1] for r in shapes)) if shapes else F.array().cast("array<string>")
    rows = match_list(match_list(rows.withColumn("candidates", keys), allowed, "allow"), blocked, "block")
    blocks = F.length(F.coalesce("block", F.lit(""))) >= F.length(F.coalesce("allow", F.lit("")))
    blocks = F.col("block").isNotNull() & blocks
    return rows.select(
        "row", "host", "path", F.when(blocks, F.col("block")).otherwise(F.col("allow")).alias("rule"),
        F.when(blocks, "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    keys = lambda rules: spark.createDataFrame([(rule,) for rule in rules], "key string")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_addresses(pages, keys(ALLOWED), keys(BLOCKED)).select(
        "row.page_id", "host", "path", "rule", "verdict")
