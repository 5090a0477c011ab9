"""Toxicity by learning from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning (Kiryo et al., 2017): no text is
assumed to be harmless. The risk of calling a text toxic is estimated from the
unlabelled texts, less the part that the toxic ones among them account for by
the class prior, and never allowed to fall below zero.

Features are words and word beginnings, which also match inflected insults. The
ones that set toxic texts apart are selected first, so scores of long texts are
not swayed by thousands of neutral words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.text import Block, blocks, find_words, mix
from formcast.llm.training import mean_labels, sampled_texts

BEGINNINGS = (4, 5, 6)


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) of lower-cased words and of their first 4, 5 and 6 bytes, and the row of each."""
    words = find_words(block, lower=True)
    rows, found, owners = words.rows(), [words.hashes], [words.rows()]
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    begun, length = np.zeros(len(words.hashes), np.uint64), words.ends - words.starts
    last = max(len(block.data) - 1, 0)
    for i in range(max(BEGINNINGS)):
        begun = begun * np.uint64(257) + lower[block.data[np.minimum(words.starts + i, last)]] + np.uint64(1)
        if i + 1 in BEGINNINGS:
            long = length > i
            found.append(mix(begun[long] + np.uint64(i)))
            owners.append(rows[long])
    return (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate(owners)


def _distinct(features: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows.astype(np.uint64) << np.uint64(32) | features)
    return (both & np.uint64(0xFFFFFFFF)).astype(np.uint32), (both >> np.uint64(32)).astype(np.int64)


class ToxicityModel:
    """Weights of selected features; a text's margin is their sum over those it contains."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias
        self.seen = np.zeros(1 << 16, bool)
        self.seen[features >> np.uint32(16)] = True

    def find(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Index of each selected feature in each text, once, and the text's row."""
        features, rows = word_features(block)
        likely = self.seen[features >> np.uint32(16)]
        features, rows = features[likely], rows[likely]
        at = np.minimum(np.searchsorted(self.features, features), max(len(self.features) - 1, 0))
        exact = self.features[at] == features if len(self.features) else np.zeros(0, bool)
        return _distinct(at[exact].astype(np.uint32), rows[exact])

    def score(self, block: Block) -> np.ndarray:
        at, rows = self.find(block)
        margin = np.bincount(rows, self.weights[at], len(block)) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def select_features(positive: list[np.ndarray], unlabelled: list[np.ndarray], most: int, least_texts: int = 3) -> np.ndarray:
    """The features whose share of toxic texts most exceeds their share of unlabelled ones, sorted."""
    found, often = np.unique(np.concatenate(positive), return_counts=True)
    found, often = found[often >= least_texts], often[often >= least_texts]
    rest = np.concatenate(unlabelled)
    at = np.minimum(np.searchsorted(found, rest), max(len(found) - 1, 0))
    other = np.bincount(at[found[at] == rest] if len(found) else at[:0], minlength=len(found))
    p, u = often / len(positive), other / len(unlabelled)
    both = (often + other) / (len(positive) + len(unlabelled))
    z = (p - u) / np.sqrt(both * (1 - both) * (1 / len(positive) + 1 / len(unlabelled)) + 1e-12)
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(found[best[z[best] > 4]])


def fit_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Linear model of least non-negative positive-unlabelled logistic risk, by Adam."""
    width = positive.shape[1]
    w = np.append(np.zeros(width), np.log(prior / (1 - prior)))
    m, v = np.zeros(width + 1), np.zeros(width + 1)
    xs = [np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (positive, unlabelled)]
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -50, 50))) for x in xs)
        # Gradients of the mean losses of calling a text toxic (1) or harmless (0).
        toxic = xs[0].T @ (p - 1) / len(p)
        harmless_p, harmless_u = xs[0].T @ p / len(p), xs[1].T @ u / len(u)
        harmless_risk = -np.log1p(-np.minimum(u, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-7)).mean()
        slope = prior * toxic + harmless_u - prior * harmless_p if harmless_risk >= 0 else prior * harmless_p - harmless_u
        slope[:-1] += penalty * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _collect(texts: DataFrame) -> list[np.ndarray]:
    """Distinct features of each text of a bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                features, rows = _distinct(*word_features(block))
                bounds = np.searchsorted(rows, np.arange(len(block) + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([features[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], names=["features"]
                )

    rows = texts.select("text").mapInArrow(run, "features binary").toArrow().column("features")
    return [np.frombuffer(x.as_buffer(), np.uint32) for x in rows]


def _table(texts: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.stack([np.isin(features, x, assume_unique=True) for x in texts]).astype(np.float32)


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    held_out: Callable[[Column], Column],
    prior: float | None = None,
    positive_rows: int = 2_000,
    unlabelled_rows: int = 5_000,
    features: int = 1_000,
) -> DataFrame:
    """Score each document's toxicity: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (1 toxic); other columns are ignored, and only the text enters a
    score. Documents for which ``held_out`` is true are not learnt from. At most
    ``positive_rows`` toxic texts and ``unlabelled_rows`` others, taken whatever
    their label, form the training sample. ``prior`` is the share of toxic texts,
    by default that among the usable labels. Null and empty texts get the score
    of a text without any telling word. Without toxic examples every score is 0.
    ``predicted`` is 1 from a score of 0.3 on.
    """
    usable = ~held_out(F.col("doc_id"))
    known = mean_labels(labels, "toxic", usable)
    if prior is None:
        prior = known.agg(F.avg("label")).first()[0] or 0.0
    prior = min(max(prior, 1e-4), 0.5)
    positive = _collect(sampled_texts(documents, known.where("label >= 0.5"), positive_rows))
    others = documents.where(usable).select(F.col("doc_id").cast("long").alias("doc_id"))
    unlabelled = _collect(sampled_texts(documents, others, unlabelled_rows)) if positive else []
    model = None
    if positive and unlabelled:
        chosen = select_features(positive, unlabelled, features)
        weights, bias = fit_nnpu(_table(positive, chosen), _table(unlabelled, chosen), prior)
        model = ToxicityModel(chosen, weights, bias)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores = model.score(block) if model else np.zeros(len(block))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), pa.array(scores)], names=["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
