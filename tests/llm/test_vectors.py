"""Exact search and centroid clustering of vectors against plain numpy, on made-up vectors."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanledger.llm.centroid_clusters import cluster_vectors, nearest_centroids
from cleanledger.llm.exact_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, node string, score string, cluster string"


def made_up_vectors(dims: int) -> list[tuple]:
    """Clusters of near-equal vectors, a large group of equal ones, ties, odd components and lengths."""
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in centres[i % 6]]) for i in range(240)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]
    rows += [(2000 + i, [float(i % 3 - 1)] * dims) for i in range(30)]
    bad = [[float("nan")] + [1.0] * (dims - 1), [float("inf")] * dims, [None] + [1.0] * (dims - 1), None, [1.0] * (dims + 1)]
    rows += [(3000 + 50 * i, v) for i, v in enumerate(bad)]
    return [(i, v, "x", None, "y") for i, v in rows]


def usable(rows: list[tuple], dims: int | None = None) -> list[tuple[int, list[float]]]:
    return [(r[0], [float(np.float32(x)) for x in r[1]]) for r in rows
            if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and dims in (None, len(r[1]))]


@pytest.mark.parametrize("k,slices", [(5, 2), (3, 3), (1, 1)])
def test_search_equals_comparing_all(spark, k, slices):
    rows = made_up_vectors(7)
    df = spark.createDataFrame(rows + rows[:40], SCHEMA).repartition(3)
    got = {tuple(r) for r in top_matches(df, F.col("vec_id") % 50 == 0, k, slices=slices, block_rows=64, query_rows=4).collect()}
    codes = {i: [int(np.floor(256 * x)) for x in v] for i, v in usable(rows)}
    want = set()
    for q in (i for i in codes if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], c)), i) for i, c in codes.items()
                        if i != q and len(c) == len(codes[q]))
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    assert got == want and len(want) > 5


def test_search_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (None, [1.0, 0.0]), (50, [])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_matches(few, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, 1, 256 * 128)]
    assert top_matches(few.limit(0), F.col("vec_id") % 50 == 0).collect() == []


def test_walking_sorted_lists_finds_the_nearest_centroid():
    rng = np.random.default_rng(3)
    for k, dims in ((1, 1), (8, 3), (40, 2), (5, 64)):
        x, c = rng.integers(-9, 9, (500, dims)), rng.integers(-9, 9, (k, dims))
        apart = np.square(x[:, None] - c[None]).sum(axis=2)
        cluster, distance = nearest_centroids(x, c)
        assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def plain_clusters(rows: list[tuple[int, list[float]]], k: int, rounds: int) -> list[tuple]:
    x = [[int(np.floor(1024 * c)) for c in v] for _, v in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), x[i]))
    centroids = [x[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in x:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(col) // len(m) for col in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [nearest(v) for v in x]
    total = [sum(d for d, n in found if n == c) for c in range(len(centroids))]
    return sorted((i, n, d, total[n], sum(total), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for (i, _), (d, n) in zip(rows, found))


def test_clusters_equal_plain_rounds(spark):
    rows = made_up_vectors(9)
    rows += rows[:20]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for k, rounds in ((8, 10), (3, 1)):
        got = sorted(tuple(r) for r in cluster_vectors(df, k, rounds, dims=9).collect())
        assert got == plain_clusters(usable(rows, 9), k, rounds)


def test_clusters_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.0]), (2, [0.0, 0.0]), (None, [0.5, 0.0])], "vec_id long, embedding array<float>")
    got = cluster_vectors(few, dims=2).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in got) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert cluster_vectors(few.limit(0), dims=2).collect() == []
