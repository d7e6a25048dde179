"""Clusters equal those of plain whole-number k-means, on odd vectors too."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from arenalake.llm.clustering import cluster_vectors, nearest, walsh_hadamard


def _brute_force(rows, clusters, rounds):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in kept.values():
            members[assign(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = {i: assign(v) for i, v in kept.items()}
    inertia = [sum(d for d, n in found.values() if n == c) for c in range(len(centroids))]
    return {i: (n, d, inertia[n], sum(inertia), [str(x) for x in centroids[n]]) for i, (d, n) in found.items()}


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_clusters_match_brute_force(spark, size):
    rng = random.Random(3)
    centers = [[rng.gauss(0, size) for _ in range(64)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, size / 3) for x in rng.choice(centers)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # ties
    rows += [(400, None), (401, []), (402, [1.0] * 63), (403, [1.0] * 65), (404, [1.0] * 63 + [None])]
    rows += [(405, [math.nan] + [0.0] * 63), (406, [math.inf] * 64), (407, [0.0] * 64), (408, [-0.001] * 64)]
    table = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<double>, cluster long").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in cluster_vectors(table).collect()}
    assert found == _brute_force(rows, 16, 3)


def test_few_no_and_huge_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([(1, None)], kind)).count() == 0
    few = cluster_vectors(spark.createDataFrame([(1, [0.5] * 64), (2, [3e38] * 64), (2, [3e38] * 64)], kind)).collect()
    assert sorted((r.vec_id, r.distance, r.cluster_inertia) for r in few) == [(1, 0, 0), (2, 0, 0), (2, 0, 0)]


def test_transform_keeps_distances_and_ties_take_the_smaller_number():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-99, 99, (2, 50, 64))
    assert (((walsh_hadamard(a) - walsh_hadamard(b)) ** 2).sum(axis=1) == 64 * ((a - b) ** 2).sum(axis=1)).all()
    cluster, distance = nearest(a, np.concatenate((b[:3], a[:2], a[:2])))
    assert cluster[:2].tolist() == [3, 4] and distance[:2].tolist() == [0, 0]
