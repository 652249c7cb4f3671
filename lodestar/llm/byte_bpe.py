"""Byte-level BPE encoding and decoding with DuckDB queries inside each Spark task.

A task cuts its texts into words, and a recursive query contracts the leftmost
pair of minimum rank in every distinct word until no pair can merge. Very long words
are contracted in overlapping windows. Decoding joins the ids to their bytes and
aggregates them in order. Null ids, like empty ones, decode to empty bytes.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrow_text import text_slices
from lodestar.llm.pieces import cut_pieces, spread

RANKS_FILE = "byte_bpe_50k.tiktoken"

#: The published split pattern of the rank files; every match is encoded by itself.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Larger slices repeat more words, and each distinct word is encoded once per slice.
ENCODE_BYTES = 24 << 20

#: A query holds every step of its words, so a word of n bytes takes up to n * n / 2 ids.
#: Words go through one query while the squares of their lengths add up to this.
QUERY_CELLS = 16_000_000

#: Longer words are cut into windows this many bytes apart, each half as long again.
#: Runs of one character have tokens of 1, 2, 3 or 4 times a power of two bytes, which fit in.
WINDOW_STRIDE = 192

# A pair's key holds the merged id above its place, so the least key is the leftmost
# pair of minimum rank. Finished words come out once more, marked as done.
ENCODE_WORDS_SQL = """
WITH RECURSIVE steps AS (
  SELECT word, tokens, false AS done FROM words
  UNION ALL
  SELECT s.word,
         CASE WHEN b.key IS NULL THEN s.tokens
              ELSE s.tokens[1 : (b.key & 4294967295) - 1] || [(b.key >> 32)::INTEGER]
                   || s.tokens[(b.key & 4294967295) + 2 :] END,
         b.key IS NULL
  FROM (SELECT word, tokens FROM steps WHERE NOT done) s
  JOIN (SELECT p.word, min((m.merged::BIGINT << 32) | p.place) AS key
        FROM (SELECT word, unnest(tokens) AS a, unnest(tokens[2:]) AS b,
                     generate_subscripts(tokens, 1) AS place
              FROM steps WHERE NOT done) p
        LEFT JOIN merges m ON m.a = p.a AND m.b = p.b
        GROUP BY p.word) b ON b.word = s.word
)
SELECT word, tokens FROM steps WHERE done ORDER BY word
"""

DECODE_RUNS_SQL = """
SELECT run, unhex(string_agg(v.digits, '' ORDER BY place)) AS bytes
FROM (SELECT run, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM runs)
JOIN vocabulary v USING (token)
GROUP BY run ORDER BY run
"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    lines = map(bytes.split, content.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def load_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file, see :func:`read_ranks`."""
    with open(path, "rb") as file:
        return read_ranks(file.read())


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose joined bytes are a token: (a, b, merged)."""
    pairs = [(ranks[token[:i]], ranks[token[i:]], merged)
             for token, merged in ranks.items() for i in range(1, len(token))
             if token[:i] in ranks and token[i:] in ranks]
    columns = zip(*pairs) if pairs else ([], [], [])
    return pa.table({name: pa.array(values, pa.int32())
                     for name, values in zip(("a", "b", "merged"), columns)})


def _database() -> duckdb.DuckDBPyConnection:
    # Without a folder to spill to; the size of the queries is bounded instead.
    return duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})


def _joined_windows(windows: list[np.ndarray], sizes: np.ndarray, stride: int) -> np.ndarray | None:
    """The ids of a word from those of its windows, or None if two neighbours share no token.

    Both neighbours of a shared token are contracted as they would be in the whole word:
    no pair ever joins across its ends, so what lies on one side can't change the other.
    """
    parts, first = [], 0
    for number, (ids, after) in enumerate(zip(windows, windows[1:])):
        starts = np.cumsum(sizes[ids]) - sizes[ids] - stride
        later = np.cumsum(sizes[after]) - sizes[after]
        # Equal starts and ids mean the same token; those of one window are distinct.
        _, mine, other = np.intersect1d(
            starts << 32 | ids, later << 32 | after, assume_unique=True, return_indices=True)
        if not len(mine):
            return None
        middle = len(mine) // 2
        parts.append(ids[first:mine[middle]])
        first = other[middle]
    return np.concatenate([*parts, windows[-1][first:]])


class Encoder:
    """Encodes arrays of texts; holds one in-memory DuckDB with the merge table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern)
        self.byte_ids = [ranks[bytes([i])] for i in range(256)]
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.con = _database()
        self.con.register("merge_rows", merge_table(ranks))
        self.con.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; null and empty texts have none."""
        owner, codes, pieces, _ = cut_pieces(texts)
        matches = [self.split.findall(piece) for piece in pieces]
        coded = pa.array(itertools.chain.from_iterable(matches), pa.string()).dictionary_encode()
        word_ids, word_sizes = self._encode_words(coded.dictionary.to_pylist())
        word_codes = coded.indices.to_numpy(zero_copy_only=False)
        piece_words = np.fromiter(map(len, matches), np.int64, len(matches))
        piece_ids = spread(word_codes, word_ids, word_sizes)
        ends = np.concatenate([[0], np.cumsum(word_sizes[word_codes])])
        last = np.cumsum(piece_words)
        piece_sizes = ends[last] - ends[last - piece_words]
        sizes = np.bincount(owner, weights=piece_sizes[codes], minlength=len(texts))
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets), pa.array(spread(codes, piece_ids, piece_sizes)))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and how many each has."""
        content = [word.encode() for word in words]
        long = {i: word for i, word in enumerate(content)
                if len(word) > WINDOW_STRIDE * 3 // 2 and word not in self.ranks}
        # A long word's first byte holds its place.
        ids, sizes = self._encode_short([word[:1] if i in long else word for i, word in enumerate(content)])
        if not long:
            return ids, sizes
        lists = np.split(ids, np.cumsum(sizes)[:-1])
        for i, found in self._encode_long(long, WINDOW_STRIDE).items():
            lists[i] = found
        return np.concatenate(lists), np.fromiter(map(len, lists), np.int64, len(lists))

    def _encode_long(self, words: dict[int, bytes], stride: int) -> dict[int, np.ndarray]:
        """Ids per word, from overlapping windows, so the work grows with a word's length only.

        Words whose windows don't fit together are tried again with windows twice as long.
        """
        reach = stride * 3 // 2
        cuts = {i: [word[at:at + reach] for at in range(0, max(1, len(word) - stride // 2), stride)]
                for i, word in words.items()}
        ids, sizes = self._encode_short([window for own in cuts.values() for window in own])
        windows = iter(np.split(ids.astype(np.int64), np.cumsum(sizes)[:-1]))
        done, failed = {}, {}
        for i, own in cuts.items():
            joined = _joined_windows(list(itertools.islice(windows, len(own))), self.sizes, stride)
            if joined is None:
                failed[i] = words[i]
            else:
                done[i] = joined.astype(np.int32)
        return done | (self._encode_long(failed, 2 * stride) if failed else {})

    def _encode_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn and their numbers, in queries of bounded size."""
        cells = np.cumsum([len(word) ** 2 for word in words], dtype=np.int64) // QUERY_CELLS
        cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(words)]
        parts = [self._query(words[a:b]) for a, b in itertools.pairwise(cuts) if a < b]
        ids, sizes = zip((np.empty(0, np.int32), np.empty(0, np.int64)), *parts)
        return np.concatenate(ids), np.concatenate(sizes)

    def _query(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        known = [self.ranks.get(word) for word in words]
        # A word that is a token starts, and stays, as that one token.
        tokens = [[self.byte_ids[b] for b in word] if token is None else (token,)
                  for word, token in zip(words, known)]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        self.con.register("words", pa.table({
            "word": pa.array(np.arange(len(words), dtype=np.int32)),
            "tokens": pa.ListArray.from_arrays(
                offsets, np.fromiter(itertools.chain.from_iterable(tokens), np.int32, offsets[-1]))}))
        lists = self.con.sql(ENCODE_WORDS_SQL).to_arrow_table()["tokens"].combine_chunks()
        self.con.unregister("words")
        return lists.flatten().to_numpy(), np.asarray(pa.compute.list_value_length(lists))


class Decoder:
    """Turns id lists back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values()) + 1
        self.opens = np.zeros(size, bool)
        self.opens[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.con = _database()
        self.con.register("tokens", pa.table({
            "token": pa.array(list(ranks.values()), pa.int32()),
            "digits": pa.array([token.hex() for token in ranks])}))
        self.con.execute("CREATE TABLE vocabulary AS SELECT * FROM tokens")

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each id list. Runs that start at a space are decoded once each."""
        flat = ids.flatten().to_numpy().astype(np.int32, copy=False)
        lengths = np.asarray(pa.compute.list_value_length(ids), dtype=np.int64)
        if not len(flat):
            return pa.array([b""] * len(ids), pa.binary())
        begins = self.opens[flat]
        begins[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        starts = np.flatnonzero(begins)
        offsets = np.append(starts, len(flat)).astype(np.int64) * 4
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
        ).dictionary_encode()
        content = coded.dictionary
        run_ends = np.frombuffer(content.buffers()[1], np.int64)[:len(content) + 1] // 4
        self.con.register("runs", pa.table({
            "run": pa.array(np.arange(len(content), dtype=np.int32)),
            "tokens": pa.ListArray.from_arrays(
                run_ends.astype(np.int32), np.frombuffer(content.buffers()[2], np.int32)[:run_ends[-1]])}))
        decoded = self.con.sql(DECODE_RUNS_SQL).to_arrow_table()["bytes"].combine_chunks()
        self.con.unregister("runs")
        parts = decoded.take(coded.indices)
        owner = np.repeat(np.arange(len(ids)), lengths)[starts]
        joined = pa.LargeListArray.from_arrays(
            np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int64), parts)
        return pa.compute.binary_join(joined, pa.scalar(b"", parts.type)).cast(pa.binary())


def _shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def _encoder(content: bytes, pattern: str) -> Encoder:
    """Kept by a Python worker from one task to the next."""
    return Encoder(read_ranks(content), pattern)


@lru_cache(maxsize=1)
def _decoder(content: bytes) -> Decoder:
    return Decoder(read_ranks(content))


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decode: bool = False,
    slice_bytes: int = ENCODE_BYTES,
) -> DataFrame:
    """Every input column but with ``text`` replaced by ``ids``, its token ids in order.

    Null and empty texts get an empty list. An ``ids`` column of the input is replaced.
    With ``decode`` the same tasks also turn the ids back into bytes, as ``decoded``.
    Texts are encoded in slices of ``slice_bytes``: smaller ones take less memory and more time.
    """
    ranks = _shared_ranks(docs.sparkSession, ranks_path)
    new = {"ids": F.array(F.lit(0))} | ({"decoded": F.lit(b"")} if decode else {})
    kept = [c for c in docs.columns if c not in ("text", *new)]
    names = [*kept, *new]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, pattern)
        decoder = _decoder(ranks.value) if decode else None
        for batch in text_slices(batches, max_bytes=slice_bytes):
            ids = encoder.encode(batch.column("text"))
            made = [ids, decoder.decode(ids)] if decode else [ids]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *made], names=names)

    schema = docs.select(*kept, *(column.alias(name) for name, column in new.items())).schema
    return docs.select(*kept, "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The input with a column ``decoded``: the bytes that ``ids`` stand for."""
    ranks = _shared_ranks(encoded.sparkSession, ranks_path)
    kept = [c for c in encoded.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(ranks.value)
        for batch in batches:
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, decoder.decode(batch.column("ids"))], names=[*kept, "decoded"])

    schema = encoded.select(*kept, F.lit(b"").alias("decoded")).schema
    return encoded.select(*kept).mapInArrow(decode, schema)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the decoded bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
