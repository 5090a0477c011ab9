"""Document quality from random Fourier features, ridge regression and isotonic calibration.

Random Fourier features approximate a Gaussian kernel over the surface
statistics of a document. Tasks sum their parts of the normal equations, Spark
adds the parts up, and only the sums, whose size is that of the model, reach the
driver. Isotonic regression over score bins turns ridge scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.statistics import NAMES, profile
from formcast.llm.text import blocks, find_words
from formcast.llm.training import mean_labels
from formcast.llm.work import WorkFolder

FEATURES = 192
BINS = 512


def _profiles(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                values = profile(block, find_words(block)).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), *map(pa.array, np.ascontiguousarray(values.T))],
                    names=["doc_id", *NAMES],
                )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{n} float" for n in NAMES))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(n).to_numpy(zero_copy_only=False) for n in NAMES], axis=1).astype(np.float64)


class FourierModel:
    """Ridge regression on cosines of random projections of scaled statistics."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, features: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centre, self.scale = centre, scale
        self.turns = rng.normal(0, 1 / np.sqrt(len(centre)), (len(centre), features))
        self.phase = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.knots = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def expand(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.centre) / self.scale, -8, 8)
        return np.hstack([np.cos(x @ self.turns + self.phase), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.expand(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.knots), 0, 1)


def _normal_equations(rows: DataFrame, model: FourierModel) -> np.ndarray:
    """Sums of z z' and, in the last column, z y over all training rows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            z = model.expand(_matrix(batch))
            own = z.T @ np.hstack([z, batch.column("label").to_numpy(zero_copy_only=False)[:, None]])
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], names=["i", "sums"])

    def add(table: pa.Table) -> pa.Table:
        values = np.stack(table.column("sums").to_numpy()).sum(axis=0)
        return pa.table({"i": table.column("i").slice(0, 1), "sums": pa.array([values])})

    summed = rows.mapInArrow(parts, "i long, sums array<double>").groupBy("i").applyInArrow(add, "i long, sums array<double>")
    return np.array([r.sums for r in sorted(summed.collect(), key=lambda r: r.i)])


def isotonic(x: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of means at increasing x by pooling adjacent violators."""
    pools: list[list[float]] = []
    for at, m, w in zip(x, mean, weight, strict=True):
        pools.append([at * w, m * w, w])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools])


def fit_quality(rows: DataFrame, features: int = FEATURES, ridge: float = 1.0) -> FourierModel | None:
    """Fit on rows of statistics and a 0/1 ``label``; None without any row."""
    moments = rows.agg(F.count("*").alias("n"), *[f(n).alias(f"{f.__name__}_{n}") for n in NAMES for f in (F.avg, F.stddev_pop)]).first()
    if not moments["n"]:
        return None
    centre = np.array([moments[f"avg_{n}"] for n in NAMES])
    scale = np.array([moments[f"stddev_pop_{n}"] or 1.0 for n in NAMES])
    model = FourierModel(centre, scale, features)
    sums = _normal_equations(rows, model)
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * np.eye(features + 1), sums[:, -1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch))), batch.column("label")], names=["raw", "label"])

    bins = F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), "raw")) * BINS)
    found = rows.mapInArrow(scored, "raw double, label double").groupBy(bins.alias("bin")).agg(F.avg("raw"), F.avg("label"), F.count("*"))
    x, mean, weight = np.array([r[1:] for r in sorted(found.collect())], float).T
    model.knots = isotonic(x, mean, weight)
    return model


def _learn(profiles: DataFrame, labels: DataFrame, usable: Column, work: WorkFolder) -> FourierModel | None:
    known = mean_labels(labels, "quality", usable)
    return fit_quality(work.save(profiles.join(known, "doc_id").select("label", *NAMES)))


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Callable[[Column], Column]) -> DataFrame:
    """Score each document's quality: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored, and only the text's
    statistics enter a score. ``held_out`` tells from a doc_id whether its label
    must not be learnt from. Null and empty texts are scored like any text, from
    zero statistics. Null labels and labels without a document are skipped; of
    several labels for a document the mean counts. Without any usable label,
    every score is 0.5. ``predicted`` is 1 from a score of 0.3 on.
    """
    work = WorkFolder(documents.sparkSession, "quality-classifier")
    profiles = work.save(_profiles(documents))
    model = _learn(profiles, labels, ~held_out(F.col("doc_id")), work)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch)) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    scored = profiles.mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Documents that score ``least`` or more, with all their columns; without usable labels, all of them."""
    work = WorkFolder(documents.sparkSession, "quality-classifier")
    model = _learn(_profiles(documents), labels, F.lit(True), work)
    if model is None:
        return documents

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        scores = [model.score(profile(block, find_words(block))) for block in blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]) >= least)

    return documents.where(good(F.col("text").cast("string")))
