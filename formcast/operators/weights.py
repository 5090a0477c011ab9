"""Learn how much each check-in answer should weigh, from how hard sessions felt.

Good answers should go with easier sessions. Per athlete, the perceived exertion of
a day's sessions is regressed on the z-scores of that day's answers. What a
regression needs are sums of products, which Spark aggregates before any shuffle;
all athletes' sums together give weights for everyone, and each athlete's own sums
move theirs away from these as far as their number of sessions warrants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.config import COMPONENTS, DEFAULT_CONFIG, ModelConfig
from formcast.operators.sessions import pearson

#: So many sessions of an athlete count as much as what is known from all athletes.
PRIOR_PAIRS = 300.0
#: No component weighs less than this share of the mean weight.
LEAST_SHARE = 0.02


def _products() -> dict[str, Column]:
    """Sums over pairs; a missing z counts as 0, the athlete's usual answer."""
    z = [F.coalesce(F.col(f"z_{c}"), F.lit(0.0)) for c in COMPONENTS]
    y = F.col("rpe").cast("double")
    sums = {"n": F.count("*").cast("double"), "y": F.sum(y)}
    sums |= {f"x{i}": F.sum(a) for i, a in enumerate(z)} | {f"xy{i}": F.sum(a * y) for i, a in enumerate(z)}
    return sums | {f"xx{i}_{j}": F.sum(z[i] * z[j]) for i in range(len(z)) for j in range(i, len(z))}


def _centred(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of pairs, and products of deviations from the athlete's own means: among components, and with the exertion."""
    k = len(COMPONENTS)
    n, y, x, xy = rows[:, 0], rows[:, 1], rows[:, 2 : 2 + k], rows[:, 2 + k : 2 + 2 * k]
    upper = np.triu_indices(k)
    xx = np.zeros((len(rows), k, k))
    xx[:, upper[0], upper[1]] = xx[:, upper[1], upper[0]] = rows[:, 2 + 2 * k :]
    some = np.maximum(n, 1)[:, None]
    return n, xx - x[:, :, None] * x[:, None, :] / some[:, :, None], xy - x * y[:, None] / some


def _as_weights(slopes: np.ndarray, total: float) -> np.ndarray:
    """Positive weights that sum to ``total``; a better answer should mean less exertion, so slopes count with their sign turned."""
    useful = np.maximum(-slopes, 0)
    useful = np.maximum(useful, LEAST_SHARE * np.maximum(useful.mean(axis=-1, keepdims=True), 1e-12))
    return useful * total / useful.sum(axis=-1, keepdims=True)


def learn_weights(athletes: DataFrame, pairs: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, prior: float = PRIOR_PAIRS) -> DataFrame:
    """Component weights for every athlete in ``athletes`` (``athlete_id``), from rated sessions with that day's z-scores.

    ``pairs`` has ``athlete_id``, ``rpe`` and the z columns. Returns
    ``athlete_id``, ``component``, ``weight`` and ``n_pairs``. Weights are above 0,
    and an athlete's sum to that of the configured ones. An athlete without pairs
    gets what all athletes' pairs tell; without any pairs at all, the configured
    weights hold.
    """
    total, sums = sum(cfg.weights[c] for c in COMPONENTS), _products()
    own = pairs.groupBy("athlete_id").agg(*[v.alias(k) for k, v in sums.items()])
    k = len(COMPONENTS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.zeros(1 + k * k + k)
        for batch in batches:
            n, xx, xy = _centred(np.stack([c.to_numpy() for c in batch.columns], axis=1))
            whole += np.concatenate([[n.sum()], xx.sum(axis=0).ravel(), xy.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(whole))), pa.array(whole)], names=["slot", "value"])

    found = own.select(*sums).mapInArrow(add_up, "slot long, value double").groupBy("slot").agg(F.sum("value")).collect()
    whole = np.zeros(1 + k * k + k)
    for slot, value in found:
        whole[slot] = value
    mean_xx, mean_xy = whole[1:-k].reshape(k, k) / max(whole[0], 1), whole[-k:] / max(whole[0], 1)
    ridge = np.eye(k) * 1e-3
    common = np.linalg.solve(mean_xx + ridge, mean_xy)
    if not (common < 0).any():
        common = -np.array([cfg.weights[c] for c in COMPONENTS])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1)
            n, xx, xy = _centred(rows)
            held = prior * (mean_xx + ridge)
            slopes = np.linalg.solve(xx + held, (xy + held @ common)[:, :, None])[:, :, 0]
            weights = _as_weights(slopes, total)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), k))),
                    pa.array(list(COMPONENTS) * len(batch), pa.string()),
                    pa.array(weights.ravel()),
                    pa.array(np.repeat(n.astype(np.int64), k)),
                ],
                names=["athlete_id", "component", "weight", "n_pairs"],
            )

    rows = athletes.select("athlete_id").distinct().join(own, "athlete_id", "left")
    return rows.mapInArrow(fit, "athlete_id long, component string, weight double, n_pairs long")


def weight_quality(weights: DataFrame, pairs: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """How the exertion of ``pairs`` goes with the weighted mean of the non-null z-scores, by learned and by configured weights.

    One row: ``n_pairs``, ``r_learned`` and ``r_configured``. The lower r is, the
    better good answers foretell easy sessions.
    """
    own = weights.groupBy("athlete_id").pivot("component", list(COMPONENTS)).agg(F.first("weight"))

    def mean_z(weight) -> Column:
        given = [(F.col(f"z_{c}"), weight(c)) for c in COMPONENTS]
        return sum(F.coalesce(z * w, F.lit(0.0)) for z, w in given) / sum(F.when(z.isNotNull(), w).otherwise(0.0) for z, w in given)

    both = pairs.join(own, "athlete_id").select("rpe", mean_z(F.col).alias("learned"), mean_z(lambda c: F.lit(cfg.weights[c])).alias("configured"))
    rpe = F.col("rpe").cast("double")
    return both.agg(F.count("*").alias("n_pairs"), pearson(F.col("learned"), rpe).alias("r_learned"), pearson(F.col("configured"), rpe).alias("r_configured"))
