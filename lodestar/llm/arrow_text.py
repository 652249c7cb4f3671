"""Vectorised text helpers for Arrow batches inside Spark tasks.

Texts are handled in slices of bounded size, and repeated words are coded once
per slice, so the cost of per-word work follows the distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

#: For work that small slices don't slow down: what it makes of a slice takes many times the slice's memory.
SMALL_SLICE_BYTES = 1 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one row.

    Memory that Arrow keeps in reserve is given back at the end, as idle workers outlive their tasks.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def filled(texts: pa.Array) -> pa.Array:
    """The texts with null as the empty text."""
    return pc.fill_null(texts, "")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: (text number, word code) per word, and the distinct words."""
    return _coded(pc.ascii_split_whitespace(filled(texts)))


def split_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    r"""Non-empty pieces between ``\n``, coded like words."""
    return _coded(pc.split_pattern(filled(texts), "\n"))


def _coded(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if empty >= 0:
        some = codes != empty
        codes, owner = codes[some], owner[some]
    return owner, codes, coded.dictionary


def count_bytes(texts: pa.Array, characters: str) -> np.ndarray:
    """Occurrences of the given ASCII characters in each text."""
    data = filled(texts).cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    if not len(data) or offsets[-1] == offsets[0]:
        return np.zeros(len(data), np.int64)
    wanted = np.zeros(256, bool)
    wanted[list(characters.encode("ascii"))] = True
    content = np.frombuffer(data.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    found = np.flatnonzero(wanted[content])
    return np.diff(np.searchsorted(found, offsets - offsets[0]))
