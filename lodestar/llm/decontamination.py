"""Find benchmark passages in documents with one Aho-Corasick automaton.

The automaton holds the windows of all normalised benchmark items as sequences of
word numbers. Every text is scanned once; matches are mapped back to offsets in
the original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrow_text import SMALL_SLICE_BYTES, filled, text_slices
from lodestar.session import new_output_path

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

#: Benchmark characters that one automaton takes. A larger benchmark is scanned for
#: in several passes, so the memory of a task doesn't grow with it.
BLOCK_CHARS = 1_000_000

#: Runs of digits, letters a-z and characters outside ASCII, in text with A-Z lower-cased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

HITS = "array<struct<first:int,last:int,start:int,end:int>>"


def _words(texts: pa.Array) -> list[list[str]]:
    return [WORD.findall(text) for text in pc.ascii_lower(filled(texts)).to_pylist()]


@lru_cache(maxsize=1)
def _automaton(items: tuple[str, ...], window: int) -> tuple[dict[str, int], ahocorasick.Automaton]:
    """Word numbers, and the automaton that gives a window's length and its items' positions."""
    numbers: dict[str, int] = {}
    holders = defaultdict(set)
    for place, words in enumerate(_words(pa.array(items, pa.string()))):
        coded = tuple(numbers.setdefault(word, len(numbers) + 1) for word in words)
        for i in range(max(1, len(coded) - window + 1) if coded else 0):
            holders[coded[i:i + window]].add(place)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for key, places in holders.items():
        automaton.add_word(key, (len(key), tuple(places)))
    automaton.make_automaton()
    return numbers, automaton


def _merged(spans: list[dict]) -> list[dict]:
    """Spans in order, with those that share or adjoin words made one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if out and span["first"] <= out[-1]["last"] + 1:
            if span["last"] > out[-1]["last"]:
                out[-1] = out[-1] | {"last": span["last"], "end": span["end"]}
        else:
            out.append(span)
    return out


def _find(text: str, words: list[str], numbers: dict[str, int], automaton) -> tuple[list[dict], set[int]]:
    matches = list(automaton.iter(tuple([numbers.get(word, 0) for word in words])))
    if not matches:
        return [], set()
    # Lower-casing A-Z keeps every offset, so words lie where they lie in the original.
    at = [m.span() for m in WORD.finditer(text)]
    spans = [{"first": last - length + 1, "last": last, "start": at[last - length + 1][0], "end": at[last][1]}
             for last, (length, _) in matches]
    return _merged(spans), {place for _, (_, places) in matches for place in places}


def _scan(rows: DataFrame, items: list, window: int) -> DataFrame:
    """Add what one block of items hits to the columns ``hits`` and ``item_ids``."""
    shared = rows.sparkSession.sparkContext.broadcast(
        ([item.item_id for item in items], tuple(item.text or "" for item in items)))
    schema = rows.schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shared.value
        numbers, automaton = _automaton(texts, window)
        searched = len(automaton) > 0
        for batch in text_slices(batches, max_bytes=SMALL_SLICE_BYTES):
            lowered = pc.ascii_lower(filled(batch.column("text")))
            words = _words(lowered)
            hits, found = batch.column("hits").to_pylist(), batch.column("item_ids").to_pylist()
            for i, text in enumerate(lowered.to_pylist() if searched else ()):
                if words[i]:
                    spans, places = _find(text, words[i], numbers, automaton)
                    if spans:
                        hits[i] = _merged(hits[i] + spans)
                        found[i] = list({*found[i], *(ids[p] for p in places)} - {None})
            new = {"n_words": list(map(len, words)), "hits": hits, "item_ids": found}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name)
                 for f in batch.schema], names=batch.schema.names)

    return rows.mapInArrow(scan, schema)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Where each document holds ``window`` consecutive words of a benchmark item.

    Columns: ``row`` (the input row), ``text``, ``n_words``, ``hits`` (merged spans:
    first and last word, character offsets in the text) and ``item_ids`` (distinct,
    unordered). A shorter item counts as one window. Null texts and items have no
    words; an item without an id gives hits but no id. Repeated rows are treated alike.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    rows = docs.select(
        F.struct("*").alias("row"), "text", F.lit(0).alias("n_words"),
        F.array().cast(HITS).alias("hits"), F.array().cast(f"array<{id_type}>").alias("item_ids"))
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        if i:
            path = new_output_path(docs.sparkSession, "benchmark-scan")
            rows.write.parquet(path)
            rows = docs.sparkSession.read.schema(rows.schema).parquet(path)
        rows = _scan(rows, benchmark.select("item_id", "text").where(block == i).collect(), window)
    return rows


def hit_words() -> Column:
    """Number of words inside the hits."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)


def is_contaminated(min_percent: int = MIN_HIT_PERCENT) -> Column:
    """A hit that makes up at least ``min_percent`` of the document's words."""
    return (hit_words() > 0) & (100 * hit_words() >= min_percent * F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no substantial benchmark passage, with all their columns."""
    return find_benchmark_passages(docs, benchmark).where(~is_contaminated()).select("row.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words in benchmark passages, the items found and the verdict."""
    found = find_benchmark_passages(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
        spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "row.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
