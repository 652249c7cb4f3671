"""Token ids as equal-length sequences in Arrow files with random access.

Documents go in ascending id order, each closed by an end id, into rows of a fixed
number of ids. Every partition writes one file in the Arrow stream-file format, whose
footer leads to each batch, so a reader can map a file and take any sequence without
copying. Columns of a file:

* ``ids``: fixed-size list of unsigned integers, padded with 0 in the last sequence,
* ``mask``: fixed-size list of booleans, false for padding,
* ``ends``: fixed-size list of booleans, true at the last id of a document,
* ``doc_ids``: the documents that end in the sequence, in order.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm.arrow_text import text_slices
from lodestar.llm.pieces import LATER, cut_pieces, spread
from lodestar.session import new_output_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0
BATCH_SEQUENCES = 256
ENCODE_BYTES = 16 << 20
JOINED_PIECES = 256
BATCH_TEXTS = 64


class PieceTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level tokens are spelled with one character per byte.
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.id_type = np.uint16 if len(self.n_bytes) <= 1 << 16 else np.uint32

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn and their counts; few encodings are held at a time."""
        flat, counts = [np.empty(0, self.id_type)], []
        for i in range(0, len(texts), BATCH_TEXTS):
            for encoding in self.tokenizer.encode_batch_fast(texts[i:i + BATCH_TEXTS], add_special_tokens=False):
                flat.append(np.array(encoding.ids, self.id_type))
                counts.append(len(flat[-1]))
        return np.concatenate(flat), np.array(counts, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text."""
        owner, codes, pieces, kinds = cut_pieces(texts)
        # Pieces that open with a space before other text keep apart when joined,
        # so many of them go through the tokenizer in one call.
        joinable = (kinds == LATER) & np.fromiter((len(p) > 1 for p in pieces), bool, len(pieces))
        order = np.concatenate([np.flatnonzero(joinable), np.flatnonzero(~joinable)])
        joined = [pieces[i] for i in order[:joinable.sum()]]
        flat, _ = self._ids(
            ["".join(joined[i:i + JOINED_PIECES]) for i in range(0, len(joined), JOINED_PIECES)])
        piece_ends = np.cumsum(np.fromiter((len(p.encode()) for p in joined), np.int64, len(joined)))
        counts = np.diff(np.searchsorted(np.cumsum(self.n_bytes[flat]), piece_ends, "right"), prepend=0)
        others, other_counts = self._ids([pieces[i] for i in order[joinable.sum():]])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        counts = np.concatenate([counts, other_counts])
        codes = place[codes]
        ids = spread(codes, np.concatenate([flat, others]), counts)
        sizes = np.bincount(owner, weights=counts[codes], minlength=len(texts))
        return ids, sizes.astype(np.int64)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> PieceTokenizer:
    """Kept by a Python worker from one task to the next."""
    return PieceTokenizer(definition)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _file_schema(id_type: type, length: int) -> pa.Schema:
    return pa.schema({
        "ids": pa.list_(pa.from_numpy_dtype(id_type), length),
        "mask": pa.list_(pa.bool_(), length),
        "ends": pa.list_(pa.bool_(), length),
        "doc_ids": pa.list_(pa.int64()),
    })


def _sequences(schema: pa.Schema, ids: np.ndarray, ends: np.ndarray, doc_ids: list) -> pa.RecordBatch:
    """Rows of full length; the last one is padded."""
    length = schema.field("ids").type.list_size
    padding = -len(ids) % length
    mask = np.arange(len(ids) + padding) < len(ids)
    ids, ends = np.pad(ids, (0, padding)), np.pad(ends, (0, padding))
    per_row = np.concatenate([[0], np.cumsum(ends.reshape(-1, length).sum(axis=1))])
    return pa.RecordBatch.from_arrays([
        *(pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask, ends)),
        pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), pa.array(doc_ids, pa.int64())),
    ], schema=schema)


def write_sequences(
    docs: DataFrame, tokenizer_path: str, output: str,
    length: int = SEQUENCE_LENGTH, end_id: int = END_ID,
) -> DataFrame:
    """Write the token ids of all documents under ``output``; return the list of files.

    The result has a row per file: ``part`` (files in this order hold ascending
    document ids), ``path`` and ``n_ids``. It is read from Parquet under ``output``
    and names only files of tasks that Spark committed, so a file left by a lost
    executor is never read. Null and empty texts are a lone end id. Repeated and
    null document ids are kept, null first. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as definition:
        shared = spark.sparkContext.broadcast(definition.read())
    folder = f"{output}/sequences"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, max_bytes=ENCODE_BYTES)
        first = next(slices, None)
        if first is None:
            return
        tokenizer = _tokenizer(shared.value)
        schema = _file_schema(tokenizer.id_type, length)
        part = TaskContext.get().partitionId()
        system, base = _filesystem(folder)
        system.create_dir(base, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        n_ids = 0
        ids, ends, doc_ids = np.empty(0, tokenizer.id_type), np.empty(0, bool), []
        with system.open_output_stream(f"{base}/{name}") as sink, pa.ipc.new_file(sink, schema) as out:
            while first is not None:
                own, sizes = tokenizer.encode(first.column("text"))
                closing = np.cumsum(sizes)
                own = np.insert(own, closing, end_id)
                last = np.zeros(len(own), bool)
                last[closing + np.arange(len(sizes))] = True
                n_ids += len(own)
                ids, ends = np.concatenate([ids, own]), np.concatenate([ends, last])
                doc_ids += first.column("doc_id").to_pylist()
                first = next(slices, None)
                while len(ids) >= (step := BATCH_SEQUENCES * length) or (first is None and len(ids)):
                    done = int(ends[:step].sum())
                    out.write_batch(_sequences(schema, ids[:step], ends[:step], doc_ids[:done]))
                    ids, ends, doc_ids = ids[step:], ends[step:], doc_ids[done:]
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"], "n_ids": [n_ids]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = f"{output}/files"
    ordered.mapInArrow(write, "part int, path string, n_ids long").write.parquet(files)
    return spark.read.parquet(files)


def read_documents(files: DataFrame) -> DataFrame:
    """Read written files back, one task per file.

    Per document in file order: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` with the end id, and ``ids_crc32`` over its ids as unsigned
    32-bit little-endian integers.
    """
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_file(row["path"], row["start"])

    return listed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _read_file(path: str, start: int) -> Iterator[pa.RecordBatch]:
    system, name = _filesystem(path)
    size = crc = 0
    with system.open_input_file(name) as source:
        reader = pa.ipc.open_file(source)
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            real = int(pc.sum(batch.column("mask").flatten()).as_py())
            ids = batch.column("ids").flatten().to_numpy()[:real].astype("<u4")
            stops = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
            rows, at = [], 0
            for doc_id, stop in zip(batch.column("doc_ids").flatten().to_pylist(), stops.tolist()):
                size, crc = size + stop - at, zlib.crc32(ids[at:stop], crc)
                rows.append((doc_id, start, size, crc))
                start, size, crc, at = start + size, 0, 0, stop
            size, crc = size + real - at, zlib.crc32(ids[at:], crc)
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_token_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents as sequence files and list the documents read from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_documents(write_sequences(docs, path, new_output_path(spark, "token-sequences")))
