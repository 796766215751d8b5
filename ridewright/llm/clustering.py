"""Centroid clustering of integer vectors, exact to the last digit, with ns-bounds.

Every vector keeps its cluster and a lower bound on its distance to all other centroids, with the
round in which that bound was measured. All centroids of earlier rounds are remembered, so a bound
loosens by how far a centroid is now from where it was then, which is less than the sum of its steps.
Only vectors whose bound fails are compared with every centroid again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.llm.storage import stored

# Larger components could overflow a squared distance.
LARGEST = 1 << 26
# Bounds are floats; this much slack covers their rounding.
SLACK = 1e-5
STATE = "vec_id long, vector binary, cluster int, distance long, others float, measured int"
SUMS = "cluster int, n long, sums array<long>"


def _matrix(column: pa.Array, components: int) -> np.ndarray:
    """Vectors of a batch; each is stored in the smallest integer type that holds it."""
    found = np.empty((len(column), components), np.int64)
    sizes = np.array([len(value.as_buffer()) for value in column], np.int64) // components
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        joined = b"".join(column.take(pa.array(rows)).to_pylist())
        found[rows] = np.frombuffer(joined, f"i{size}").reshape(-1, components)
    return found


def _quantise(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = []
        for value in batch.column("embedding"):
            vector = np.floor(np.array(value.as_py(), np.float64) * scale)
            largest = np.abs(vector).max()
            if largest > LARGEST:
                raise ValueError(f"a component is too large for exact distances: {largest}")
            vectors.append(vector.astype("i1" if largest < 128 else "i2" if largest < 1 << 15 else "i4").tobytes())
        yield pa.record_batch([batch.column("vec_id"), pa.array(vectors, pa.binary())], ["vec_id", "vector"])


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column per centroid."""
    return np.stack([np.square(vectors - centroid).sum(axis=1) for centroid in centroids], axis=1)


def assign(vectors: np.ndarray, history: np.ndarray, state: tuple[np.ndarray, ...] | None) -> tuple[np.ndarray, ...]:
    """Nearest centroid of the last round in ``history`` (rounds, centroids, components) for every vector.

    ``state`` is what the round before returned: cluster, squared distance, the bound on the distance
    to all others, and the round it was measured in.
    """
    now, centroids = len(history) - 1, history[-1]
    if state is None:
        cluster, distance = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64)
        others, measured = np.full(len(vectors), -1, np.float32), np.zeros(len(vectors), np.int32)
        failed = np.arange(len(vectors))
    else:
        cluster, _, others, measured = (x.copy() for x in state)
        distance = np.square(vectors - centroids[cluster]).sum(axis=1)
        moved = np.sqrt(np.square(history - centroids).sum(axis=2))  # since each earlier round
        # The farthest that any centroid but the vector's own has come since then.
        farthest = np.stack([np.delete(moved, c, axis=1).max(axis=1, initial=0) for c in range(len(centroids))], axis=1)
        bound = others - farthest[measured, cluster]
        failed = np.flatnonzero(bound <= np.sqrt(distance) * (1 + SLACK) + SLACK)
    if len(failed):
        exact = distances(vectors[failed], centroids)
        nearest, rows = exact.argmin(axis=1), np.arange(len(failed))  # ties: the smaller number
        cluster[failed], distance[failed] = nearest, exact[rows, nearest]
        exact[rows, nearest] = np.iinfo(np.int64).max
        others[failed], measured[failed] = np.sqrt(exact.min(axis=1)) * (1 - SLACK), now
    return cluster, distance, others, measured


def _assign(batches: Iterator[pa.RecordBatch], history: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = ["cluster", "distance", "others", "measured"]
    for batch in batches:
        vectors = _matrix(batch.column("vector"), history.shape[2])
        state = tuple(batch.column(c).to_numpy() for c in names) if "cluster" in batch.schema.names else None
        found = assign(vectors, history, state)
        yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), *map(pa.array, found)], ["vec_id", "vector", *names])


def _sum(batches: Iterator[pa.RecordBatch], clusters: int, components: int) -> Iterator[pa.RecordBatch]:
    counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, components), np.int64)
    for batch in batches:
        vectors, cluster = _matrix(batch.column("vector"), components), batch.column("cluster").to_numpy()
        for c in np.unique(cluster):
            counts[c] += (cluster == c).sum()
            sums[c] += vectors[cluster == c].sum(axis=0)
    used = np.flatnonzero(counts)
    yield pa.record_batch(
        [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
    )


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every cluster's mean, rounded down; clusters without vectors keep their centroid."""
    clusters, components = centroids.shape
    partial = state.select("vector", "cluster").mapInArrow(lambda batches: _sum(batches, clusters, components), SUMS)
    totals = partial.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(components)))
    means = centroids.copy()
    for row in totals.collect():  # a row per cluster
        means[row.cluster] = [total // row.n for total in row[2:]]
    return means


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: float = 64, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding, ...) after turning each component x into floor(scale * x).

    The first centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256. Returns per
    vector: vec_id, cluster, squared distance to its centroid, the sum of these over the cluster
    (cluster_inertia) and over all vectors (inertia), and the centroid's SHA-256. Vectors of another
    length and those with null or non-finite components are left out. Rows that repeat count as
    often as they occur. With fewer vectors than ``clusters`` there are fewer clusters.
    """
    spark = vectors.sparkSession
    usable = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    plain = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    state = stored(plain.mapInArrow(lambda batches: _quantise(batches, scale), "vec_id long, vector binary"), "clusters-start")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = state.orderBy(name, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    history = _matrix(pa.array([bytes(row.vector) for row in first], pa.binary()), components)[None]
    for number in range(rounds + 1):
        shared = spark.sparkContext.broadcast(history)
        state = stored(state.mapInArrow(lambda batches, shared=shared: _assign(batches, shared.value), STATE), f"clusters-{number}")
        if number < rounds:
            history = np.concatenate([history, _means(state, history[-1])[None]])
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in history[-1]]
    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per cluster
    total = sum(inertia.values())
    rows = [(c, inertia[c], total, digests[c]) for c in sorted(inertia)]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])
