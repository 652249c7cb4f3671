"""Token counts of texts from compiled finite-state transducers, without making tokens.

Two deterministic transducers stand for a byte-level BPE tokenizer:

* One reads character classes and cuts texts where the tokenizer's split pattern ends a match.
  Texts are cut into chunks. A chunk's state map says where each entry state leads;
  the maps are composed by a parallel prefix scan, which gives every chunk its true entry
  state, and then all chunks are read side by side.
* One reads the bytes of a piece, and its transitions carry the number of tokens that a byte
  adds to (or, where tokens merge, takes from) the encoding. A state holds what later bytes can
  depend on: every token that may still end further on, with the token before it. States and
  transitions are compiled when a text first needs them and kept for later ones.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from lodestar.llm.arrow_text import filled, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 512

CHUNK = 256
#: Compiled transitions that a task keeps; beyond that it starts afresh.
MAX_TRANSITIONS = 1_000_000

# Character classes. Letters of contractions ('s, 't, 'm, 'd, 're, 've, 'll) stand apart.
SYMBOL, LETTER, NUMBER, SPACE, BLANK, QUOTE, SHORT, R_OR_V, E, L, END = range(11)
LETTERS = (LETTER, SHORT, R_OR_V, E, L)

# States of the cutting transducer: runs of one kind, an opening quote and what may follow it,
# and white space by its length (one or more) and its last character.
(BEGIN, WORD, DIGITS, SYMBOLS, QUOTED, QUOTED_R, QUOTED_L, CONTRACTED,
 ONE_SPACE, ONE_BLANK, SPACES, BLANKS) = range(12)
STATES = 12

CUT_HERE, CUT_BEFORE = 1, 2


def _cutting_transducer() -> tuple[np.ndarray, np.ndarray]:
    """(next state, cuts) per state and class: a cut before the character read or the one before it."""
    opens = {QUOTE: QUOTED, SYMBOL: SYMBOLS, NUMBER: DIGITS, SPACE: ONE_SPACE, BLANK: ONE_BLANK, END: BEGIN,
             **dict.fromkeys(LETTERS, WORD)}
    after_space = {**opens, QUOTE: SYMBOLS, SPACE: SPACES, BLANK: BLANKS}
    white = (SPACE, BLANK, END)
    states, cuts = np.zeros((2, STATES, END + 1), np.uint8)
    for c, opened in opens.items():
        following = {state: (opened, CUT_HERE) for state in range(STATES)}
        following[BEGIN] = opened, 0
        for state, own in ((WORD, LETTERS), (DIGITS, (NUMBER,)), (SYMBOLS, (SYMBOL, QUOTE))):
            if c in own:
                following[state] = state, 0
        if c in (SYMBOL, QUOTE):
            following[QUOTED] = SYMBOLS, 0
        elif c in (SHORT, R_OR_V, L):
            following[QUOTED] = {SHORT: CONTRACTED, R_OR_V: QUOTED_R, L: QUOTED_L}[c], 0
        for state, last in ((QUOTED_R, E), (QUOTED_L, L)):
            following[state] = (CONTRACTED, 0) if c == last else (opened, CUT_BEFORE | (0 if c in LETTERS else CUT_HERE))
        following[ONE_SPACE] = after_space[c], 0
        following[SPACES] = after_space[c], 0 if c in white else CUT_BEFORE
        following[ONE_BLANK] = (after_space[c], 0) if c in white else (opened, CUT_HERE)
        following[BLANKS] = (after_space[c], 0) if c in white else (opened, CUT_HERE | CUT_BEFORE)
        for state, (target, cut) in following.items():
            states[state, c], cuts[state, c] = target, cut if c != END else cut & CUT_BEFORE
    return states.ravel(), cuts.ravel()


NEXT_STATE, CUTS = _cutting_transducer()


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """The class of every code point, as the tokenizer's own split pattern sees it."""
    classes = np.zeros(0x110000, np.uint8)
    points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    # Unicode versions differ between libraries, so letters, numbers and white space are tried out.
    tried = "".join(regex.findall(r"[\p{L}\p{N}\s]", points))
    spans = tokenizer.pre_tokenizer.pre_tokenize_str("".join(f" a{c} 1{c} !{c}." for c in tried))
    whole = {start for _, (start, end) in spans if end - start >= 3}
    for i, c in enumerate(tried):
        at = 10 * i
        classes[ord(c)] = (LETTER if at in whole else NUMBER if at + 3 in whole else
                           SYMBOL if at + 6 in whole else BLANK)
    for characters, own in ((" ", SPACE), ("'", QUOTE), ("stmd", SHORT), ("rv", R_OR_V), ("e", E), ("l", L)):
        classes[[ord(c) for c in characters]] = own
    return classes


def find_cuts(classes: np.ndarray) -> np.ndarray:
    """For every character, whether a match of the split pattern starts there."""
    n_chunks = -(-len(classes) // CHUNK)
    columns = np.full(n_chunks * CHUNK, END, np.uint8)
    columns[:len(classes)] = classes
    columns = np.ascontiguousarray(columns.reshape(n_chunks, CHUNK).T).astype(np.intp)
    width = END + 1
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (n_chunks, 1))
    for column in columns:
        maps = NEXT_STATE[maps * width + column[:, None]]
    # Prefix scan: after each step a map spans twice as many chunks.
    reach = 1
    while reach < n_chunks:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.concatenate([[BEGIN], maps[:-1, BEGIN]]).astype(np.intp)
    cuts = np.empty((CHUNK, n_chunks), np.uint8)
    for i, column in enumerate(columns):
        at = state * width + column
        cuts[i], state = CUTS[at], NEXT_STATE[at].astype(np.intp)
    cuts = cuts.T.ravel()[:len(classes)]
    starts = (cuts & CUT_HERE).astype(bool)
    starts[:-1] |= (cuts[1:] & CUT_BEFORE).astype(bool)
    return starts


class TokenCounter:
    """The counting transducer of a merge list, compiled as pieces need it."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        ids = {bytes([b]): b for b in range(256)}
        self.merged, self.parts = {}, {}
        for left, right in merges:
            pair, new = (ids[left], ids[right]), 256 + len(self.parts)
            ids[left + right] = self.merged[pair] = new
            self.parts[new] = pair
        # Tokens by their bytes: node -> byte -> node, and the token that ends in a node.
        self.children, self.ending = [{}], [None]
        for token, number in ids.items():
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.ending.append(None)
                node = self.children[node][byte]
            self.ending[node] = number
        self._edge = lru_cache(1 << 17)(self._edge)
        self._stay_apart = lru_cache(1 << 18)(self._stay_apart)
        self._forget()

    def _forget(self) -> None:
        self.states = [((0, None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.transitions: dict[int, tuple[int, int]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at a token's left (0) or right (1) edge while it forms, each with the merge that ends it."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until, token = token, self.parts[token][side]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens come out as they are, with no earlier merge between them."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                merge = self.merged.get((a, b))
                # Of equal merges the leftmost comes first.
                if merge is not None and merge < a_until and merge <= b_until:
                    return False
        return True

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        open_tokens, last = [], None
        for node, before, count in self.states[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.ending[node]
            if last is None and token is not None and (before is None or self._stay_apart(before, token)):
                last, added = token, count + 1
            if self.children[node]:
                open_tokens.append((node, before, count))
        following = (*((node, before, count - added) for node, before, count in open_tokens), (0, last, 0))
        if following not in self.numbers:
            self.numbers[following] = len(self.states)
            self.states.append(following)
        return self.numbers[following], added

    def count(self, piece: bytes) -> int:
        if len(self.transitions) > MAX_TRANSITIONS:
            self._forget()
        state = total = 0
        transitions = self.transitions
        for byte in piece:
            key = state << 8 | byte
            step = transitions.get(key)
            if step is None:
                step = transitions[key] = self._compile(state, byte)
            state, added = step
            total += added
        return total


def _byte_of_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in the tokenizer's file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(0x100 + i): b for i, b in enumerate(others)}}


@lru_cache(1)
def _counter(definition: str) -> tuple[TokenCounter, str]:
    """The transducer of a tokenizer and a pattern of its added tokens."""
    described = json.loads(definition)
    added = described["added_tokens"]
    if described["normalizer"] or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError("tokenizers that change texts aren't supported")
    of = _byte_of_characters()
    merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
    counter = TokenCounter([(bytes(of[c] for c in a), bytes(of[c] for c in b)) for a, b in merges])
    return counter, "|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))


def count_texts(texts: pa.Array, counter: TokenCounter, special: str, classes: np.ndarray) -> np.ndarray:
    """Tokens of every text; null counts as empty."""
    texts = filled(texts).cast(pa.large_string())
    parts = pc.split_pattern_regex(texts, special) if special else pc.list_(texts)
    n_parts = np.asarray(pc.list_value_length(parts), dtype=np.int64)
    flat = parts.flatten()
    n_tokens = n_parts - 1
    data = flat.cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    content = pa.py_buffer(data.buffers()[2] or b"").slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    offsets = offsets - offsets[0]
    if not offsets[-1]:
        return n_tokens
    points = np.frombuffer(str(content, "utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((np.frombuffer(content, np.uint8) & 0xC0) != 0x80)
    ends = np.searchsorted(at, offsets[1:])
    # Every part is followed by an end, so that nothing is matched across parts.
    starts = find_cuts(np.insert(classes[points], ends, END))
    starts = np.delete(starts, ends + np.arange(len(ends)))
    firsts = np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])
    starts[firsts] = True
    bounds = np.append(at[starts], offsets[-1])
    pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), content])
    pieces = pieces.dictionary_encode()
    counts = np.fromiter(map(counter.count, pieces.dictionary.to_pylist()), np.int64, len(pieces.dictionary))
    totals = np.concatenate([[0], np.cumsum(counts[np.asarray(pieces.indices)])])
    totals = np.diff(totals[np.searchsorted(bounds, offsets)])
    return n_tokens + np.add.reduceat(np.append(totals, 0), np.cumsum(n_parts) - n_parts)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole ``text``, as the tokenizer's library would make them.

    ``tokenizer`` is the path of a byte-level BPE file. Its special tokens count as one where a text
    spells them out; none are added. Null and empty texts have no tokens, other columns stay as
    they are, and one named like ``count`` is replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    classes = character_classes(Tokenizer.from_str(definition))
    changes = np.flatnonzero(np.diff(classes, prepend=255))
    values, lengths = classes[changes], np.diff(changes, append=len(classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, special = _counter(definition)
        classes = np.repeat(values, lengths)
        for batch in text_slices(batches, text):
            yield batch.append_column(count, pa.array(count_texts(batch.column(text), counter, special, classes)))

    docs = docs.drop(count)
    return docs.mapInArrow(run, StructType([*docs.schema, StructField(count, LongType())]))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and number of tokens of every document, and whether they exceed ``MAX_TOKENS``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
