"""Clusters equal a plain search over every centroid, in exact integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ridewright.llm import clustering


def plain_clusters(rows, clusters, rounds):
    """{vec_id: (cluster, squared distance, centroid digest)} with Python's integers."""
    vectors = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows}
    start = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [vectors[i] for i in start]
    for number in range(rounds + 1):
        found = {}
        for i, v in vectors.items():
            found[i] = min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
        if number < rounds:
            for n in range(len(centroids)):
                members = [vectors[i] for i in vectors if found[i][1] == n]
                if members:
                    centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, digests[n]) for i, (d, n) in found.items()}


def test_clusters_equal_a_plain_search(spark):
    rng = random.Random(5)
    centres = [[rng.uniform(-2, 2) for _ in range(4)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in centres[i % 5]]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)] + [(400, [300.0, 0.0, 0.0, -9.5])]
    odd = [(500, None), (501, [1.0]), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (504, [float("inf")] * 4), (505, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int")
    found = clustering.cluster(table.repartition(3), clusters=7, rounds=4, components=4).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == plain_clusters(rows, 7, 4)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster)


def test_bounds_spare_most_comparisons(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (6, 8))
    vectors = np.concatenate([c + rng.integers(-20, 20, (50, 8)) for c in centres])
    history = centres[None]
    state = clustering.assign(vectors, history, None)
    compared = []
    plain = clustering.distances
    monkeypatch.setattr(clustering, "distances", lambda v, c: compared.append(len(v)) or plain(v, c))
    history = np.concatenate([history, history + rng.integers(-3, 3, history.shape)])
    cluster, distance, _, _ = clustering.assign(vectors, history, state)
    assert (distance == plain(vectors, history[-1]).min(axis=1)).all() and (cluster == state[0]).all()
    assert sum(compared) == 0


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (3, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.distance) for r in clustering.cluster(table, components=2).collect()} == {(None, 0), (3, 0)}
    assert clustering.cluster(table.limit(0), components=2).collect() == []
