"""Quality rules as a short-circuit cascade.

Each rule looks at texts that no earlier rule rejected. The order comes from a
small sample: rules that reject much for little time go first. The order changes
the work, never the verdict, which is the same for any order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrow_text import SMALL_SLICE_BYTES, count_bytes, filled, split_lines, split_words, text_slices

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A named test: ``rejects`` maps an array of texts to a boolean per text."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def word_counts(texts: pa.Array) -> np.ndarray:
    owner, _, _ = split_words(texts)
    return np.bincount(owner, minlength=len(texts))


def too_many_symbols(texts: pa.Array) -> np.ndarray:
    """More than one mark-up or table symbol per ten words."""
    return _ratio(count_bytes(texts, SYMBOLS), word_counts(texts)) > 0.1


def shouting(texts: pa.Array) -> np.ndarray:
    """More than half of the cased letters are capitals."""
    upper = np.asarray(pc.utf8_length(pc.replace_substring_regex(filled(texts), r"\P{Lu}+", "")))
    lower = np.asarray(pc.utf8_length(pc.replace_substring_regex(filled(texts), r"\P{Ll}+", "")))
    return _ratio(upper, upper + lower) > 0.5


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """More than half of the lines repeat an earlier one."""
    owner, _, _ = split_lines(texts)
    return _ratio(duplicate_lines(texts), np.bincount(owner, minlength=len(texts))) > 0.5


def one_word_dominates(texts: pa.Array) -> np.ndarray:
    """One word makes up more than three tenths of the text."""
    owner, codes, vocabulary = split_words(texts)
    pairs, counts = np.unique(owner * (len(vocabulary) + 1) + codes, return_counts=True)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, pairs // (len(vocabulary) + 1), counts)
    return _ratio(most, np.bincount(owner, minlength=len(texts))) > 0.3


def few_real_words(texts: pa.Array) -> np.ndarray:
    """Fewer than half of the words hold a letter."""
    owner, codes, vocabulary = split_words(texts)
    lettered = np.asarray(pc.match_substring_regex(vocabulary, r"\pL"), dtype=bool)
    with_letter = np.bincount(owner[lettered[codes]], minlength=len(texts))
    return _ratio(with_letter, np.bincount(owner, minlength=len(texts))) < 0.5


RULES = (
    Rule("symbols", too_many_symbols),
    Rule("shouting", shouting),
    Rule("repeated_lines", repeated_lines),
    Rule("one_word", one_word_dominates),
    Rule("few_real_words", few_real_words),
)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    owner, codes, lines = split_lines(texts)
    worded = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines))) > 0
    owner, codes = owner[worded[codes]], codes[worded[codes]]
    distinct = np.unique(owner * (len(lines) + 1) + codes) // (len(lines) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def repeated_window_words(owner: np.ndarray, codes: np.ndarray, n_texts: int) -> np.ndarray:
    """Words inside three-word windows that their text holds twice or more."""
    covered = np.zeros(len(codes), bool)
    if len(codes) >= 3:
        base = int(codes.max()) + 1
        _, pair = np.unique(codes[:-1] * base + codes[1:], return_inverse=True)
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        _, triple = np.unique(pair[inside] * base + codes[inside + 2], return_inverse=True)
        _, key, counts = np.unique(
            triple * n_texts + owner[inside], return_inverse=True, return_counts=True)
        for shift in range(3):
            covered[inside[counts[key] > 1] + shift] = True
    return np.bincount(owner[covered], minlength=n_texts)


def order_rules(texts: pa.Array, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Rules by rejected texts per second on a sample, best first; names settle ties."""
    def worth(rule: Rule) -> tuple[float, str]:
        start = time.perf_counter()
        rejected = int(np.sum(rule.rejects(texts)))
        return -rejected / max(time.perf_counter() - start, 1e-9), rule.name

    return sorted(rules, key=worth) if len(texts) else list(rules)


def passes(texts: pa.Array, rules: Sequence[Rule]) -> np.ndarray:
    """True where no rule rejects; each rule sees only the texts still standing."""
    standing = np.arange(len(texts))
    for rule in rules:
        if not len(standing):
            break
        standing = standing[~rule.rejects(texts.take(pa.array(standing)))]
    verdict = np.zeros(len(texts), bool)
    verdict[standing] = True
    return verdict


def base_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, character, symbol and repetition counts of each text, and the base verdict."""
    owner, codes, vocabulary = split_words(texts)
    n_words = np.bincount(owner, minlength=len(texts))
    lengths = np.asarray(pc.utf8_length(vocabulary), dtype=np.int64)
    word_chars = np.bincount(owner, weights=lengths[codes], minlength=len(texts))
    repeated = repeated_window_words(owner, codes, len(texts))
    return {
        "n_words": n_words,
        "word_chars": word_chars.astype(np.int64),
        "n_symbols": count_bytes(texts, SYMBOLS),
        "n_dup_lines": duplicate_lines(texts),
        "n_repeat_words": repeated,
        "base_failed": (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words),
    }


def _sampled_order(docs: DataFrame, rules: Sequence[Rule], rows: int, chars: int) -> list[Rule]:
    sample = docs.select(F.substring("text", 1, chars).alias("text")).head(rows)
    return order_rules(pa.array([r.text or "" for r in sample], pa.string()), rules)


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500, sample_chars: int = 20_000
) -> DataFrame:
    """Measure every whole text and say whether it is kept.

    One row per input row: ``doc_id``, the base measures, ``base_failed`` and
    ``kept``. Null and empty texts have no words, so they fail the base rule.
    Repeated rows are judged alike; other columns are ignored. The first
    ``sample_rows`` rows, cut to ``sample_chars`` characters, only set the
    order in which the rules run.
    """
    order = _sampled_order(docs, rules, sample_rows, sample_chars)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SMALL_SLICE_BYTES):
            texts = filled(batch.column("text"))
            measures = base_measures(texts)
            kept = np.zeros(len(texts), bool)
            sound = np.flatnonzero(~measures["base_failed"])
            kept[sound] = passes(texts.take(pa.array(sound)), order)
            columns = {"doc_id": batch.column("doc_id"), **measures, "kept": kept}
            yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {id_type}, {counts}, base_failed boolean, kept boolean")


def keep_good_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500, sample_chars: int = 20_000
) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    order = _sampled_order(docs, rules, sample_rows, sample_chars)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SMALL_SLICE_BYTES):
            texts = filled(batch.column("text"))
            sound = np.flatnonzero(~base_measures(texts)["base_failed"])
            good = sound[passes(texts.take(pa.array(sound)), order)]
            yield batch.take(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
