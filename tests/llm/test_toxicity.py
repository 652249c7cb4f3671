"""The chain against enumeration of all state sequences, and accuracy on held-out documents."""

import itertools
import os

import numpy as np
import pyarrow as pa

from lodestar.llm.chain_crf import ChainCrf, fit_chain, runs
from lodestar.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity


def test_marginals_and_best_states_equal_enumeration():
    rng = np.random.default_rng(5)
    crf = ChainCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([3, 0, 5, 1, 4])
    features = rng.integers(0, 4, (lengths.sum(), 2))
    marginals, best = crf.marginals(features, lengths), crf.best_states(features, lengths)
    at = 0
    for n in lengths:
        local = crf.scores(features[at:at + n]) if n else np.empty((0, 3))
        weights = {s: sum(local[i, k] for i, k in enumerate(s)) + sum(crf.transition[a, b] for a, b in zip(s, s[1:]))
                   for s in itertools.product(range(3), repeat=int(n))}
        total = sum(np.exp(w) for w in weights.values())
        for i in range(n):
            for k in range(3):
                chance = sum(np.exp(w) for s, w in weights.items() if s[i] == k) / total
                assert abs(marginals[at + i, k] - chance) < 1e-9
        assert tuple(best[at:at + n]) == max(weights, key=weights.get)
        at += n


def test_fitting_learns_states_that_depend_on_neighbours():
    rng = np.random.default_rng(1)
    lengths = np.full(200, 10)
    states = (np.cumsum(rng.random(2000) < 0.15) % 2).astype(int)
    features = np.where(rng.random(2000) < 0.8, states, 1 - states)[:, None]
    crf = fit_chain(features, states, lengths, n_features=2, n_states=2)
    assert np.mean(crf.best_states(features, lengths) == states) > np.mean(features[:, 0] == states) + 0.03
    assert list(runs(np.array([0, 2, 2, 2, 1]), np.array([2, 3]))) == [(0, 1, 1, 2), (1, 0, 1, 2), (1, 2, 2, 1)]


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    hits = sum(r.predicted and labels[r.doc_id] for r in rows)
    # About one toxic label in fifteen is on a text without any toxic word left.
    assert hits >= 0.85 * sum(labels[r.doc_id] for r in rows)
    assert hits >= 0.95 * sum(r.predicted for r in rows)


def test_spans_and_odd_rows(spark):
    """The insult is a made-up word."""
    calm = [f"some calm words number {i} here" for i in range(60)]
    texts = pa.array(calm + [t.replace("words", "grumblefink words") for t in calm])
    model = fit_toxicity(texts, np.arange(120) >= 60)
    rows = [(1, "what a Grumblefink!", 1), (1, "what a Grumblefink!", 1), (2, None, 1), (None, "", 1),
            (3, "calm words " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert got[1].score > 0.7 and [tuple(s) for s in got[1].spans] == [(7, 19)]
    assert max(got[i].score for i in (2, 3, None)) < 0.3
    assert score_toxicity(docs.limit(0), model).count() == 0
    unlabelled = fit_toxicity(pa.array([], pa.string()), np.array([], bool))
    assert {r.score for r in score_toxicity(docs, unlabelled).collect()} == {0.0}
