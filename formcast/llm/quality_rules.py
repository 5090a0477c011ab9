"""Quality rules: counting rules, and a calibrated n-gram classifier behind a fixed threshold.

The classifier is a logistic regression on the shares of hashed words and of
hashed three-byte sequences. It is trained on all labelled rows but a fifth, on
which it is calibrated (Platt scaling). Tasks add up the slopes of their rows, so
only sums of the model's size reach the driver. Documents are counted and scored
in one pass over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.statistics import surface_counts
from formcast.llm.text import Block, Words, blocks, find_words
from formcast.llm.training import mean_labels
from formcast.llm.work import WorkFolder, split_by_keys

WORD_BITS, CHAR_BITS = 9, 11
WIDTH = (1 << WORD_BITS) + (1 << CHAR_BITS)
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
PENALTY = 1e-5
ROWS_AT_ONCE = 1_024
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngram_shares(block: Block, words: Words) -> np.ndarray:
    """Square roots of the shares of each hashed word and each hashed three-byte sequence, per text."""
    rows = len(block)
    word = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    by_word = np.bincount(words.rows() * (1 << WORD_BITS) + word, minlength=rows << WORD_BITS).reshape(rows, -1)
    data = block.data.astype(np.uint32)
    code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    code = (code * np.uint32(0x27D4EB2F) >> np.uint32(32 - CHAR_BITS)).astype(np.int64)
    row = np.repeat(np.arange(rows), np.diff(block.offsets))
    inside = row[:-2] == row[2:]
    by_char = np.bincount((row[:-2] * (1 << CHAR_BITS) + code)[inside], minlength=rows << CHAR_BITS).reshape(rows, -1)
    parts = [np.sqrt(x / np.maximum(x.sum(axis=1, keepdims=True), 1), dtype=np.float32) for x in (by_word, by_char)]
    return np.hstack(parts)


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], w: np.ndarray, steps: int, memory: int = 10) -> np.ndarray:
    """Minimise a smooth convex function, given with its slope, by the limited-memory BFGS method."""
    value, slope = loss(w)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, shares = -slope, []
        for moved, turned in reversed(past):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 4.0)
        for (moved, turned), share in zip(past, reversed(shares), strict=True):
            way = way + moved * (share - turned @ way / (moved @ turned))
        size = 1.0
        after, bent = loss(w + way)
        while after > value + 1e-4 * size * (slope @ way) + 1e-9 * abs(value) and size > 1e-3:
            size /= 4
            after, bent = loss(w + size * way)
        if after > value + 1e-9 * abs(value):
            break
        if size * way @ (bent - slope) > 1e-12:
            past = [*past, (size * way, bent - slope)][-memory:]
        w, value, slope = w + size * way, after, bent
    return w


def logistic_loss(x: np.ndarray, y: np.ndarray, w: np.ndarray, counts: np.ndarray | float = 1.0) -> np.ndarray:
    """Slope of the summed logistic loss for each weight and the bias, which is last in ``w``, and then the loss itself."""
    margin = x @ w[:-1].astype(x.dtype) + w[-1]
    off = counts * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - y)
    return np.concatenate([off.astype(x.dtype) @ x, [off.sum(), (counts * (np.logaddexp(0, margin) - y * margin)).sum()]])


class NgramModel:
    """Weights, and the scale and offset that turn a margin into a probability."""

    def __init__(self, w: np.ndarray):
        self.weights, self.bias = w[:-1].astype(np.float32), float(w[-1])
        self.slope, self.offset = 1.0, 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias

    def calibrate(self, margin: np.ndarray, good: np.ndarray, counts: np.ndarray) -> None:
        """Fit scale and offset to groups of rows: their mean margin, how many are good, and how many there are."""
        # Platt's targets keep probabilities away from 0 and 1.
        high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((counts - good).sum() + 2)
        target, spread = (good * high + (counts - good) * low) / counts, float(np.abs(margin).max()) or 1.0

        def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
            sums = logistic_loss(margin[:, None] / spread, target, w, counts) / counts.sum()
            return sums[-1], sums[:-1]

        slope, self.offset = minimise(loss, np.zeros(2), 100).tolist()
        self.slope = slope / spread

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.margin(x) * self.slope + self.offset)))


def _labelled_texts(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Texts with their label. Most texts without one are left out before texts are shuffled.

    Labels grow with the documents, so they are never broadcast.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("doc_id").cast("long")).alias("key"))
    _, maybe = split_by_keys(texts, "key", known.select(F.xxhash64("doc_id").alias("key")))
    return maybe.drop("key").join(known.hint("merge"), "doc_id")


def _labelled_shares(documents: DataFrame, known: DataFrame) -> DataFrame:
    """N-gram shares of every labelled text, its label, and whether it is set apart for calibration."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                shares = ngram_shares(block, find_words(block)).astype(np.float16)
                rest = [batch.column(i).slice(block.first, len(block)) for i in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in shares], pa.binary()), *rest], names=["shares", "label", "apart"])

    texts = _labelled_texts(documents, known)
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    return texts.select("text", "label", apart.alias("apart")).mapInArrow(run, "shares binary, label double, apart boolean")


def _read_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(first, ROWS_AT_ONCE)
            x = np.frombuffer(b"".join(part.column("shares").to_pylist()), np.float16).reshape(len(part), WIDTH)
            yield x.astype(np.float32), part.column("label").to_numpy()


def fit_ngrams(documents: DataFrame, labels: DataFrame, usable: Column | None = None, steps: int = 15) -> NgramModel | None:
    """Train on all documents with a usable label for ``quality``; None unless both labels occur."""
    known = mean_labels(labels, "quality", F.lit(True) if usable is None else usable)
    rows = WorkFolder(documents.sparkSession, "quality-rules").save(_labelled_shares(documents, known))
    found = {(r.apart, r.good): r["count"] for r in rows.groupBy("apart", (F.col("label") >= 0.5).alias("good")).count().collect()}
    if len({good for _, good in found}) < 2:
        return None
    # With too few labels for both, the same rows serve to fit and to calibrate.
    fitted, rest = (rows.where("NOT apart"), rows.where("apart")) if len(found) == 4 else (rows, rows)
    n = sum(count for (apart, _), count in found.items() if len(found) < 4 or not apart)

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(logistic_loss(x, y, w) for x, y in _read_shares(batches))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total, pa.float64())], names=["i", "part"])

        summed = fitted.select("shares", "label").mapInArrow(run, "i int, part double").groupBy("i").agg(F.sum("part").alias("total")).collect()
        sums = np.array([r.total for r in sorted(summed)]) / n
        sums[: len(w) - 1] += PENALTY * w[:-1]
        return sums[-1] + PENALTY / 2 * (w[:-1] @ w[:-1]), sums[:-1]

    model = NgramModel(minimise(loss, np.zeros(WIDTH + 1), steps))

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y in _read_shares(batches):
            yield pa.RecordBatch.from_arrays([pa.array(model.margin(x), pa.float64()), pa.array(y >= 0.5)], names=["margin", "good"])

    group = F.round(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), "margin")), 1)
    told = rest.select("shares", "label").mapInArrow(margins, "margin double, good boolean").groupBy(group.alias("near"))
    told = told.agg(F.avg("margin"), F.count_if("good"), F.count("*")).collect()
    model.calibrate(*np.array([r[1:] for r in sorted(told)], float).T)
    return model


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_quality: float = 0.3,
) -> DataFrame:
    """Judge each document by counting rules and by its n-grams.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored. Returns per row
    ``doc_id``, the counts of ``statistics.surface_counts``, ``base_failed``
    (fewer than ``min_words`` words, or more than ``max_repeat_percent`` % of them
    in repeated runs of three), ``quality`` (calibrated probability of label 1)
    and ``kept``: not failed, and a quality of at least ``min_quality``. A null
    text has no words and so fails. ``usable`` limits the labels learnt from.
    Unless both labels occur, there is nothing to learn, quality is null and the
    counting rules decide alone.
    """
    model = fit_ngrams(documents, labels, usable)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block)
                counts = surface_counts(block, words)
                quality = pa.array(model.score(ngram_shares(block, words)), pa.float64()) if model else pa.nulls(len(block), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), *(pa.array(counts[n], pa.int64()) for n in COUNTS), quality],
                    names=["doc_id", *COUNTS, "quality"],
                )

    schema = "doc_id long, " + "".join(f"{n} long, " for n in COUNTS) + "quality double"
    judged = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("quality", F.lit(1.0)) >= min_quality)
    )


def keep_by_rules(documents: DataFrame, labels: DataFrame, min_quality: float = 0.3) -> DataFrame:
    """Documents that ``judge_quality`` keeps with its usual rules, with all their columns."""
    model = fit_ngrams(documents, labels)

    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        verdicts = [np.zeros(0, bool)]
        for block in blocks(texts):
            words = find_words(block)
            counts = surface_counts(block, words)
            fine = (counts["n_words"] >= MIN_WORDS) & (100 * counts["n_repeat_words"] <= MAX_REPEAT_PERCENT * counts["n_words"])
            verdicts.append(fine & (model.score(ngram_shares(block, words)) >= min_quality) if model else fine)
        return pa.array(np.concatenate(verdicts))

    return documents.where(kept(F.col("text").cast("string")))
