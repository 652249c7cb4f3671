"""Toxic spans and document scores from a linear-chain conditional random field.

Labels come per document. Word starts and whole words that are far more frequent in
toxic documents than chance allows turn them into labelled words; the field learns
from those, and its marginals give each document's score and the offending offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrow_text import filled, split_words, text_slices
from lodestar.llm.chain_crf import ChainCrf, fit_chain
from lodestar.llm.ngram_join import shingle_sets

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
START_LENGTHS = (3, 4, 5, 6, 7)
LEVELS = 6
SEGMENT_WORDS = 32
MAX_SEGMENTS = 4000
THRESHOLD = 0.7

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _pieces(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Whole words as ``word$`` and their starts as ``^st``; null where a word is too short."""
    words = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pN]+", "")
    lengths = pc.utf8_length(words)
    none = pa.scalar(None, words.type)
    yield pc.if_else(pc.greater(lengths, 0), pc.binary_join_element_wise(words, "$", ""), none)
    for n in START_LENGTHS:
        start = pc.binary_join_element_wise("^", pc.utf8_slice_codeunits(words, 0, n), "")
        yield pc.if_else(pc.greater_equal(lengths, n), start, none)


@dataclass
class ToxicityModel:
    """Telling word pieces with their strength, the chain over them, and the document curve."""

    pieces: pa.Array
    levels: np.ndarray
    crf: ChainCrf | None = None
    curve: np.ndarray | None = None

    def word_levels(self, vocabulary: pa.Array) -> np.ndarray:
        """Strongest evidence in each distinct word: 0 for none, up to ``LEVELS``."""
        best = np.zeros(len(vocabulary), np.int64)
        for pieces in _pieces(vocabulary):
            found = pc.fill_null(pc.index_in(pieces, value_set=self.pieces), len(self.levels))
            best = np.maximum(best, np.append(self.levels, 0)[np.asarray(found)])
        return best

    def marginals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word to be toxic, and the number of words per text."""
        owner, codes, vocabulary = split_words(texts)
        lengths = np.bincount(owner, minlength=len(texts))
        if self.crf is None or not len(codes):
            return np.zeros(len(codes)), lengths
        return self.crf.marginals(_features(self.word_levels(vocabulary)[codes], lengths), lengths)[:, 1], lengths

    def document_scores(self, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Score between 0 and 1 from the highest marginal, the likely toxic words and the length."""
        if self.curve is None:
            return np.zeros(len(lengths))
        return 1 / (1 + np.exp(-_evidence(chances, lengths) @ self.curve))


def _features(levels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Two features per word: its own level, and the stronger level next to it."""
    before, after = np.roll(levels, 1), np.roll(levels, -1)
    ends = np.cumsum(lengths)[lengths > 0]
    before[ends - lengths[lengths > 0]] = 0
    after[ends - 1] = 0
    return np.column_stack([levels, LEVELS + 1 + np.maximum(before, after)])


def _evidence(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    owner = np.repeat(np.arange(len(lengths)), lengths)
    highest = np.zeros(len(lengths))
    np.maximum.at(highest, owner, chances)
    likely = np.bincount(owner, weights=np.where(chances > 0.1, chances, 0), minlength=len(lengths))
    return np.column_stack([np.ones(len(lengths)), highest, np.log1p(likely), np.log1p(lengths) / 10])


def _without_copies(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Positions of texts whose least shingle is new to their class: copies would make every word telling."""
    least = [shingles[0] if len(shingles) else 0 for shingles in shingle_sets(texts, 3)]
    keys = np.column_stack([np.array(least, np.int64), toxic])
    return np.sort(np.unique(keys, axis=0, return_index=True)[1])


def _telling_pieces(texts: pa.Array, toxic: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Pieces whose spread over toxic and other texts is no accident, with their level."""
    owner, codes, vocabulary = split_words(texts)
    names, found = [], []
    for pieces in _pieces(vocabulary):
        coded = pieces.dictionary_encode()
        number = np.asarray(pc.fill_null(coded.indices, -1), dtype=np.int64)[codes]
        pairs = np.unique((owner * (len(coded.dictionary) + 1) + number)[number >= 0])
        piece, text = pairs % (len(coded.dictionary) + 1), pairs // (len(coded.dictionary) + 1)
        counts = [np.bincount(piece[toxic[text] == side], minlength=len(coded.dictionary)) for side in (True, False)]
        names.append(coded.dictionary)
        found.append(np.array(counts))
    names, (bad, good) = pa.concat_arrays(names), np.concatenate(found, axis=1)
    share = toxic.mean()
    total = bad + good
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = 2 * (np.where(bad, bad * np.log(bad / (total * share)), 0)
                        + np.where(good, good * np.log(good / (total * (1 - share))), 0))
    odds = np.log((bad + 0.1) / (good + 0.1) * (1 - share) / share)
    # Among so many pieces, this much surprise is expected less than once in ten fits.
    telling = np.flatnonzero((surprise > 2 * np.log(10 * max(1, len(total)))) & (odds > 1))
    return names.take(pa.array(telling)), np.clip(odds[telling].astype(np.int64), 1, LEVELS)


def fit_toxicity(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fit on texts with a label each. Without both labels the model scores everything 0."""
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(pa.array([], pa.string()), np.empty(0, np.int64))
    own = pa.array(_without_copies(texts, toxic))
    model = ToxicityModel(*_telling_pieces(texts.take(own), toxic[own]))
    owner, codes, vocabulary = split_words(texts)
    lengths = np.bincount(owner, minlength=len(texts))
    levels = model.word_levels(vocabulary)[codes]
    # The chain learns from stretches of words, those with evidence first.
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    segment = np.cumsum(place % SEGMENT_WORDS == 0) - 1
    strength = np.bincount(segment, weights=levels)
    chosen = np.zeros(len(strength), bool)
    chosen[np.argsort(-strength, kind="stable")[:MAX_SEGMENTS // 2]] = True
    chosen[::max(1, 2 * len(strength) // MAX_SEGMENTS)] = True
    inside = chosen[segment]
    sizes = np.bincount(segment)[chosen]
    model.crf = fit_chain(
        _features(levels[inside], sizes), (toxic[owner] & (levels > 0))[inside].astype(np.int64), sizes,
        n_features=2 * (LEVELS + 1), n_states=2)
    model.curve = _fit_curve(_evidence(*model.marginals(texts)), toxic)
    return model


def _fit_curve(known: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method."""
    curve = np.zeros(known.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-known @ curve))
        slope = known.T @ (toxic - chance) - 0.1 * curve
        bend = known.T @ (known * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def held_out() -> Column:
    """Documents whose labels are for measuring only: a third, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``per_class`` toxic and as many other documents, picked by hash."""
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    side = lambda toxic: usable.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    # The limit above bounds what is broadcast.
    chosen = F.broadcast(side(1).union(side(0)))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toArrow().combine_chunks()
    return pc.cast(rows["text"].combine_chunks(), pa.string()), np.asarray(rows["toxic"]) == 1


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: ``doc_id``, ``score`` and ``spans``, the character offsets of toxic words.

    Only the text counts. Null and empty texts have no words and get the lowest
    score. Repeated rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = filled(batch.column("text"))
            chances, lengths = shared.value.marginals(texts)
            starts = np.cumsum(lengths) - lengths
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            bad = np.flatnonzero(chances >= 0.5)
            owners = np.searchsorted(np.cumsum(lengths), bad, side="right")
            for i in np.unique(owners).tolist():
                words = [m.span() for m in WORD.finditer(texts[i].as_py())]
                spans[i] = [dict(zip(("start", "end"), words[k])) for k in (bad[owners == i] - starts[i]).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.document_scores(chances, lengths)),
                 pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))],
                names=["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, score double, spans array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(*labelled_sample(docs, labels.where(~held_out())))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
