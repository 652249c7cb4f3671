"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Two texts link when their sets of shingles are similar enough. Linked texts must share
a shingle among the first few of each set, its prefix, in an order that puts rare
shingles first. Rare shingles of a prefix are indexed one by one. Frequent ones fall
into classes; the prefix is extended by one shingle per class, so that linked texts
share two of one class, and pairs within a class are indexed. Texts
without frequent shingles in their prefix must meet in several places, for which the
prefix is extended too, so a passage in common isn't enough. Texts that meet in the index
are verified on their whole sets.

Only components are wanted, so texts that meet are first compared with one central
text each. What is then still apart, and could link by its sizes, its places in the
prefixes and its sketch, is compared pair by pair, so no link between components is lost.
A sketch is a few bits per text that bound how much two sets differ, so the texts of a
large, loosely similar group meet in the index but make few pairs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrow_text import SMALL_SLICE_BYTES, filled, split_words, text_slices
from lodestar.llm.components import connected_components
from lodestar.session import discard, stored

SHINGLE_WORDS = 5
MIN_PERCENT = 80

#: Cells that count shingles by hash. Their number is fixed; it only shapes the order.
CELLS = 1 << 22
CHUNK = 1 << 17
#: The largest count of a cell; a hundred terabytes of text make a usual cell a thousandth of it.
MOST = (1 << 32) - 1

FREQUENT_CLASSES = 4

#: Sets this large index frequent shingles singly, as their pairs would be too many.
LARGE_SET = 1000
#: Sets this small may share too few shingles for a pair.
SMALL_SET = 16
#: For each so many shingles of a set, one more of its prefix must be shared.
SHINGLES_PER_SPARE = 50

#: Other texts that one with frequent shingles is compared with besides the central one.
CHANCES = 4

MIX = np.uint64(0x9E3779B97F4A7C15)

#: Columns of a sketch, each with 64 bits.
SKETCH = ("sketch_0", "sketch_1", "sketch_2", "sketch_3")


def _chained(hashes: np.ndarray, starts: np.ndarray, n_words: int) -> np.ndarray:
    """A 64-bit hash of the ``n_words`` words from each start on."""
    out = np.full(len(starts), n_words, np.uint64)
    for k in range(n_words):
        out = (out ^ hashes[starts + k]) * MIX
        out ^= out >> np.uint64(29)
    return out


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, as 64-bit integers.

    A-Z count as lower case. Fewer words than a shingle has make one shingle of all.
    """
    owner, codes, vocabulary = split_words(pc.ascii_lower(filled(texts)))
    hashes = pd.util.hash_array(
        np.asarray(vocabulary.to_numpy(zero_copy_only=False), dtype=object), categorize=False)[codes]
    counts = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(counts)
    full = np.arange(max(0, len(codes) - n_words + 1))
    full = full[owner[full] == owner[full + n_words - 1]] if len(full) else full
    shingles = _chained(hashes, full, n_words).view(np.int64)
    bounds = np.cumsum(np.maximum(counts - n_words + 1, 0))
    sets = [np.unique(part) for part in np.split(shingles, bounds[:-1])] if len(texts) else []
    for i in np.flatnonzero((counts > 0) & (counts < n_words)):
        sets[i] = _chained(hashes, ends[i:i + 1] - counts[i], int(counts[i])).view(np.int64)
    return sets


def _set_id(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 64-bit words per set: each shingle flips one bit.

    Shingles that two sets share flip the same bits in both, so sketches differ in no
    more bits than the sets differ in shingles.
    """
    n_bits = 64 * len(SKETCH)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    bit = (np.concatenate(sets).view(np.uint64) >> np.uint64(24)) % np.uint64(n_bits)
    odd = np.bincount(owner * n_bits + bit.astype(np.int64), minlength=len(sets) * n_bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sets), len(SKETCH))


def _count_shingles(docs: DataFrame, n_words: int) -> DataFrame:
    """A row per document (doc_id, n, set_id, sketch), and rows (chunk, counts) of each task's cell counts."""
    schema = "doc_id long, n long, set_id long, chunk int, counts binary, " + ", ".join(f"{c} long" for c in SKETCH)
    names = [field.split()[0] for field in schema.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.uint32)
        for batch in text_slices(batches, max_bytes=SMALL_SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), n_words)
            if sets:
                cells += np.bincount(np.concatenate(sets) & (CELLS - 1), minlength=CELLS).astype(np.uint32)
                none = pa.nulls(len(sets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(map(len, sets), pa.int64()),
                     pa.array(map(_set_id, sets), pa.int64()), none.cast(pa.int32()), none.cast(pa.binary()),
                     *map(pa.array, _sketches(sets).T.copy())], names=names)
        if cells.any():
            chunks = [zlib.compress(part.tobytes(), 1) for part in np.split(cells, CELLS // CHUNK)]
            none = pa.nulls(len(chunks), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, pa.array(range(len(chunks)), pa.int32()), pa.array(chunks, pa.binary()),
                 *[none] * len(SKETCH)], names=names)

    return docs.select("doc_id", "text").mapInArrow(count, schema)


def _cell_counts(counted: DataFrame) -> tuple[np.ndarray, int]:
    """Shingles per cell, and the count above which a cell holds a frequent one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                own = np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint32)
                sums[chunk] = sums.get(chunk, 0) + own.astype(np.int64)
        if sums:
            counts = [np.minimum(c, MOST).astype(np.uint32).tobytes() for c in sums.values()]
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(sums, pa.int32()), "counts": counts})

    cells = np.zeros(CELLS, np.uint32)
    sums = counted.where("chunk IS NOT NULL").select("chunk", "counts").repartition("chunk")
    for row in sums.mapInArrow(add, "chunk int, counts binary").collect():
        cells[row.chunk * CHUNK:(row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, np.uint32)
    usual = np.median(cells)
    return cells, int(usual + 4 * np.sqrt(usual) + 16)


def prefix_signatures(
    shingles: np.ndarray, cells: np.ndarray, frequent: int, min_percent: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Index keys of a set, how many of its shingles surely come before a shared one, and keys to share.

    Shingles are ordered by the count of their cell. A cell with few shingles holds
    none that many texts share, so widely shared passages stay behind.
    """
    n = len(shingles)
    rank = cells[shingles & (CELLS - 1)]
    length = n - -(-min_percent * n // 100) + 1
    spare = n // SHINGLES_PER_SPARE
    order = np.argsort(rank, kind="stable")[:length + max(spare, FREQUENT_CLASSES)]
    at = np.flatnonzero(rank[order[:length + FREQUENT_CLASSES]] > frequent)
    if n < SMALL_SET or 100 * n >= min_percent * LARGE_SET or not (rank[order[:length + spare]] > frequent).any():
        singles, need = length + spare, 1 + spare
    else:
        singles, need = int(np.count_nonzero(rank[order[:length]] <= frequent)), 1
    keys, places = [shingles[order[:singles]]], [np.arange(min(singles, n))]
    if n < LARGE_SET and len(at):
        tokens = shingles[order[at]]
        kinds = (tokens >> 40) & (FREQUENT_CLASSES - 1)
        for kind in range(FREQUENT_CLASSES):
            own, own_at = tokens[kinds == kind], at[kinds == kind]
            first, second = np.triu_indices(len(own), 1)
            keys.append(((own[first].view(np.uint64) * MIX) ^ own[second].view(np.uint64)).view(np.int64))
            places.append(np.maximum(own_at[first] - FREQUENT_CLASSES, 0))
    return np.concatenate(keys), np.concatenate(places), need


def _signatures(docs: DataFrame, cells: np.ndarray, frequent: int, n_words: int, min_percent: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(cells)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SMALL_SLICE_BYTES):
            sets = [s for s in shingle_sets(batch.column("text"), n_words) if len(s)]
            if not sets:
                continue
            keys, places, needs = zip(*(prefix_signatures(s, shared.value, frequent, min_percent) for s in sets))
            per_set = [[_set_id(s) for s in sets], list(map(len, sets)), needs]
            repeated = np.repeat(np.array(per_set, np.int64), list(map(len, keys)), axis=1)
            columns = [np.concatenate(keys), repeated[0],
                       *(c.astype(np.int32) for c in (*repeated[1:], np.concatenate(places)))]
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, columns)), names=["key", "set_id", "n", "need", "place"])

    return docs.where("doc_id IS NOT NULL").select("text").mapInArrow(
        sign, "key long, set_id long, n int, need int, place int")


def _wanted_sets(docs: DataFrame, wanted: DataFrame, n_words: int) -> DataFrame:
    """(set_id, n, shingles) of the wanted (doc_id, set_id); a filter of fixed size spares the others."""
    cell = F.pmod(F.col("doc_id"), F.lit(CELLS)).cast("int")
    passing = np.zeros(CELLS, bool)
    passing[wanted.select(cell.alias("cell")).distinct().toArrow()["cell"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(passing))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_cells = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices([batch.filter(pa.array(open_cells[ids % CELLS]))], max_bytes=SMALL_SLICE_BYTES):
                sets = shingle_sets(part.column("text"), n_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(_set_id, sets), pa.int64()),
                     pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "set_id", "shingles"])

    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        collect, "doc_id long, set_id long, shingles array<long>")
    return found.join(wanted, ["doc_id", "set_id"]).dropDuplicates(["set_id"]).select("set_id", "shingles")


def _similar(shared: Column, n_a: Column, n_b: Column, min_percent: int) -> Column:
    return 100 * shared >= min_percent * (n_a + n_b - shared)


def _sketch_allows(a: str, b: str, min_percent: int) -> Column:
    """Whether sets of the rows ``a`` and ``b`` can be similar enough, by the bits in which their sketches differ."""
    differing = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH), F.lit(0))
    return (100 + min_percent) * differing <= (100 - min_percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _possible(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) that sizes and sketches don't rule out."""
    first, second = texts.alias("first"), texts.alias("second")
    both = (pairs.join(first, F.col("a") == F.col("first.set_id")).join(second, F.col("b") == F.col("second.set_id")))
    sizes = _similar(F.least("first.n", "second.n"), F.col("first.n"), F.col("second.n"), min_percent)
    return both.where(sizes & _sketch_allows("first", "second", min_percent)).select("a", "b")


def _links(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where(_similar(common, F.size("a_shingles"), F.size("b_shingles"), min_percent)).select("a", "b"))


def _labelled(entries: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Index entries with their component and sketch, without keys whose entries are all in one."""
    own = stored(entries.join(labels, entries.set_id == labels.node, "left").select(
        *entries.columns, F.coalesce("component", "set_id").alias("component")), "index-entries")
    open_keys = stored(own.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                       .where("low <> high").select("key"), "open-keys")
    return stored(own.join(open_keys, "key").join(texts.select("set_id", *SKETCH), "set_id"), "open-entries")


def _star_pairs(entries: DataFrame, order: Column) -> DataFrame:
    """Each text with the first one, by ``order``, that shares enough index keys with it."""
    centres = stored(entries.groupBy("key").agg(F.min_by("set_id", order).alias("a")), "centres")
    met = entries.join(centres, "key").where("a <> set_id").groupBy("a", F.col("set_id").alias("b"))
    return met.agg(F.count("*").alias("met"), F.min("need").alias("need")).where("met >= need").select("a", "b")


def _chance_pairs(entries: DataFrame) -> DataFrame:
    """A few others that share a key with each text, picked by hash, in case no central text links."""
    other = F.min_by("set_id", F.xxhash64("key", "set_id")).alias("a")
    centres = stored(entries.groupBy("key").agg(other), "centres")
    met = entries.join(centres, "key").where("a <> set_id")
    pick = F.pmod(F.col("a"), F.lit(CHANCES)).alias("pick")
    return met.groupBy(F.col("set_id").alias("b"), pick).agg(F.min("a").alias("a")).select("a", "b")


def _open_pairs(entries: DataFrame, min_percent: int) -> DataFrame:
    """All pairs in different components that share enough keys and could be similar."""
    a, b = entries.where("need > 1").alias("a"), entries.where("need > 1").alias("b")
    most = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    sizes = _similar(F.least("a.n", "b.n"), F.col("a.n"), F.col("b.n"), min_percent)
    met = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.set_id") < F.col("b.set_id"))
                  & (F.col("a.component") != F.col("b.component")) & sizes & _sketch_allows("a", "b", min_percent))
           .groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
           .agg(F.count("*").alias("met"), F.min(F.least("a.need", "b.need")).alias("need"),
                F.max(most).alias("most"), F.min("a.n").alias("a_n"), F.min("b.n").alias("b_n")))
    rare = met.where((F.col("met") >= F.col("need"))
                     & _similar(F.col("most"), F.col("a_n"), F.col("b_n"), min_percent)).select("a", "b")
    return rare.union(_frequent_pairs(entries, most, min_percent)).distinct()


def _frequent_pairs(entries: DataFrame, most: Column, min_percent: int) -> DataFrame:
    """The open pairs of texts for which one shared key is enough.

    Entries of a key with the same size and place are tested as one; only groups that
    could link, and hold more than one component, are expanded.
    """
    groups = stored(entries.groupBy("key", "n", "place").agg(
        F.min("need").alias("need"), F.min("component").alias("low"), F.max("component").alias("high")),
        "entry-groups")
    a, b = groups.alias("a"), groups.alias("b")
    once = F.struct("a.n", "a.place") <= F.struct("b.n", "b.place")
    apart = F.least("a.low", "b.low") < F.greatest("a.high", "b.high")
    one_is_enough = F.least("a.need", "b.need") == 1
    could = stored(
        a.join(b, (F.col("a.key") == F.col("b.key")) & once & apart & one_is_enough
               & _similar(most, F.col("a.n"), F.col("b.n"), min_percent))
        .select("a.key", "a.n", "a.place", F.col("b.n").alias("other_n"), F.col("b.place").alias("other_place")),
        "groups-to-compare")
    a = entries.join(could, ["key", "n", "place"]).alias("a")
    same_group = ((F.col("a.key") == F.col("b.key")) & (F.col("a.other_n") == F.col("b.n"))
                  & (F.col("a.other_place") == F.col("b.place")))
    return (a.join(entries.alias("b"), same_group & (F.col("a.component") != F.col("b.component"))
                   & (F.least("a.need", "b.need") == 1) & _sketch_allows("a", "b", min_percent))
            .select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")))


def near_duplicate_groups(
    docs: DataFrame, n_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts link when the Jaccard similarity of their sets of ``n_words``-word
    shingles is ``min_percent`` or more; a component is named by its smallest
    ``doc_id``. Null and empty texts have no shingles and stand alone. A row
    without ``doc_id`` joins its equal texts but makes no link itself. Repeated
    rows are treated alike, other columns are ignored. ``doc_id`` is an integer.
    """
    counted = stored(_count_shingles(docs, n_words), "shingle-counts")
    rows = counted.where("chunk IS NULL").select("doc_id", "n", "set_id")
    texts = stored(
        counted.where("set_id IS NOT NULL").groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"), *(F.min(c).alias(c) for c in ("n", *SKETCH))), "distinct-sets")
    ids = texts.select("set_id", "doc_id")

    signed = stored(_signatures(docs, *_cell_counts(counted), n_words, min_percent), "signatures")
    shared = stored(signed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-keys")
    entries = stored(signed.join(shared, "key").distinct(), "shared-entries")
    discard(signed, shared)

    def sets_of(pairs: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """The whole sets of the texts in the pairs, read from the documents unless known."""
        wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        if known is None:
            return stored(_wanted_sets(docs, stored(wanted.join(ids, "set_id"), "wanted-sets"), n_words), "sets")
        missing = stored(wanted.join(known, "set_id", "left_anti").join(ids, "set_id"), "wanted-sets")
        return known if missing.isEmpty() else known.union(stored(_wanted_sets(docs, missing, n_words), "sets"))

    # In a group of near copies the text with the fewest changes has its shared shingles first.
    place = F.when(F.col("need") > 1, 0).otherwise(F.col("place")).cast("long")
    central = F.shiftleft(place, 40) + F.pmod(F.col("set_id"), F.lit(1 << 40))
    chance = _chance_pairs(entries.where("need = 1"))
    pairs = stored(_possible(_star_pairs(entries, central).union(chance).distinct(), texts, min_percent), "pairs")
    sets = sets_of(pairs)
    labels = connected_components(_links(pairs, sets, min_percent))
    pairs = stored(_open_pairs(_labelled(entries, labels, texts), min_percent), "pairs")
    if not pairs.isEmpty():
        links = _links(pairs, sets_of(pairs, sets), min_percent)
        labels = connected_components(links.union(labels))

    named = ids.join(labels, texts.set_id == labels.node, "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    least = stored(named.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component-names")
    names = stored(named.join(least, "component").select("set_id", "component_id"), "set-components")
    return rows.join(names, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, n_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest ``doc_id``.

    Texts alone make the groups, so rows with equal or missing ids are told apart by
    what they hold. A row without ``doc_id`` stays only where its group has no other.
    Of equal rows one stays. Null and empty texts all stay.
    """
    text_key = F.xxhash64("text")
    # The text's hash serves as its id: every text has one, and equal texts share it.
    groups = near_duplicate_groups(docs.select(text_key.alias("doc_id"), "text"), n_words, min_percent)
    groups = stored(groups.where("n_shingles > 0").select(
        F.col("doc_id").alias("text_key"), F.col("component_id").alias("group")).distinct(), "text-groups")
    rows = docs.groupBy("doc_id", text_key.alias("text_key")).agg(F.count("*").alias("n"))
    rows = stored(rows.join(groups, "text_key"), "grouped-rows")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = stored(rows.groupBy("group").agg(F.min(order).alias("first"), F.sum("n").alias("size"))
                   .where("size > 1").select("group", "first"), "first-rows")
    copies = stored(
        rows.join(first, "group").withColumn("is_first", order == F.col("first")).where("n > 1 OR NOT is_first")
        .select("doc_id", "text_key", "is_first"), "near-duplicates")

    same = docs["doc_id"].eqNullSafe(copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["text_key"])
    kept = docs.join(copies, same, "left_anti")
    repeated = copies.where("is_first")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), n_words=4, min_percent=85)
