"""Vector clustering and compression against plain loops in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.llm import queries
from formcast.llm.centroids import cluster_vectors
from formcast.llm.vector_codes import Codebook, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, distance string, codes string"


def vectors(n: int, dimensions: int, seed: int = 2) -> list[tuple]:
    rng = random.Random(seed)
    return [(i, [round(rng.gauss(i % 3, 0.7) * 8) / 8 for _ in range(dimensions)], i % 4 or None, "x", "y") for i in range(n)]


def odd_vectors(dimensions: int) -> list[tuple]:
    rows = vectors(150, dimensions)
    one = rows[7][1]
    return [
        *rows,
        rows[7],
        (None, one, 1, None, None),
        (900, None, 1, None, None),
        (901, [], 1, None, None),
        (902, one[1:], 1, None, None),
        (903, [None, *one[1:]], 1, None, None),
        (904, [math.nan, *one[1:]], 1, None, None),
        (905, [math.inf, *one[1:]], 1, None, None),
    ]


def usable(rows: list[tuple], dimensions: int, scale: int) -> list[tuple]:
    fits = lambda v: v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    return [(r[0], [math.floor(scale * x) for x in r[1]], r[2]) for r in rows if fits(r[1])]


def nearest(x: list[int], entries: list[list[int]]) -> tuple[int, int]:
    return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), i) for i, e in enumerate(entries))


def moved(entries: list[list[int]], rows: list[list[int]]) -> list[list[int]]:
    own = [[] for _ in entries]
    for x in rows:
        own[nearest(x, entries)[1]].append(x)
    return [[sum(c) // len(xs) for c in zip(*xs, strict=True)] if xs else e for e, xs in zip(entries, own, strict=True)]


@pytest.mark.parametrize(("clusters", "rounds"), [(5, 0), (5, 3), (500, 1)])
def test_clusters_match_a_plain_loop(spark, clusters, rounds):
    rows = odd_vectors(6)
    plain = usable(rows, 6, 1024)
    name = lambda r: hashlib.sha256(f"9:{'' if r[0] is None else r[0]}".encode()).hexdigest()
    centroids = [r[1] for r in sorted(plain, key=lambda r: (name(r), r[1]))[:clusters]]
    for _ in range(rounds):
        centroids = moved(centroids, [r[1] for r in plain])
    found, means = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters, rounds, dimensions=6, seed=9)
    assert means.tolist() == centroids
    expected = [(i, *nearest(x, centroids)[::-1]) for i, x, _ in plain]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(("entries", "rounds"), [(12, 2), (256, 1)])
def test_codes_match_a_plain_loop(spark, entries, rounds):
    rows = odd_vectors(6)
    plain = usable(rows, 6, 256)
    first = sorted(plain, key=lambda r: (r[0] is None, r[0], r[1]))[:entries]
    cut = lambda x, part: x[2 * part : 2 * part + 2]
    books = [[cut(r[1], part) for r in first] for part in range(3)]
    for _ in range(rounds):
        books = [moved(book, [cut(r[1], part) for r in plain]) for part, book in enumerate(books)]
    found, codebooks = compress_vectors(spark.createDataFrame(rows, SCHEMA), 3, entries, rounds, dimensions=6, carry=("label",))
    assert codebooks.tolist() == books
    best = [[nearest(cut(x, part), books[part]) for part in range(3)] for _, x, _ in plain]
    expected = [(i, label, bytes(b for _, b in own), sum(d for d, _ in own)) for (i, _, label), own in zip(plain, best, strict=True)]
    assert sorted(((r[0], r[1], bytes(r[2]), r[3]) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_search_finds_the_first_of_equally_near_entries():
    rng = np.random.default_rng(3)
    for size in (1, 2, 40):
        entries, parts = rng.integers(-3, 4, (size, 3)), rng.integers(-4, 5, (500, 3))
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        entry, distance = Codebook(entries).nearest(parts)
        assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_no_vectors_and_too_large_ones(spark):
    none = spark.createDataFrame([(1, None, 1, "", "")], SCHEMA)
    assert cluster_vectors(none)[0].count() == compress_vectors(none)[0].count() == 0
    large = spark.createDataFrame([(1, [1e30] * 64, 1, "", "")], SCHEMA)
    with pytest.raises(Exception, match="would not fit"):
        cluster_vectors(large)


def test_reports_add_up(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    n = table.where("embedding IS NOT NULL").count()
    clusters = queries.vector_clusters(spark, odd)
    per = clusters.groupBy("cluster").agg(F.sum("distance").alias("d"), F.min("cluster_inertia").alias("own"), F.min("inertia").alias("all")).collect()
    assert clusters.count() == n and len(per) == 8
    assert all(r.d == r.own and r["all"] == sum(x.d for x in per) for r in per)
    codes = queries.vector_codes(spark, odd).join(table.select("vec_id", "label"), "vec_id").collect()
    assert len(codes) == n and all(len(r.code) == 32 for r in codes)
    assert all(r.label_error == sum(x.error for x in codes if x.label == r.label) for r in codes[:40] + [x for x in codes if x.label is None])
