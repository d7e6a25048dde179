"""Assign vectors to their nearest centroids, and move the centroids, in whole numbers.

The Walsh-Hadamard transform of a difference has its squared length times the
number of components, so distances can be summed coefficient by coefficient. The
sum over the first few is never more than the whole. For each vector the
centroid that looks nearest after the coarsest coefficients is measured in full;
centroids that have passed that distance are out, and the others go on to finer
coefficients until all are summed. Everything is a whole number, so ties are
real ones and any split of the table gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.sources.storage import new_folder

COMPONENTS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
# Coefficients summed before each look at which centroids are out.
LEVELS = (4, 8, 16, 32, 64)

# Components up to this size are exact in 64-bit sums of squares; larger ones take Python's whole numbers.
_NARROW = 1 << 24
_SLICE_ROWS = 4096
# Sums are sent in parts of so many bits, which Spark can add up without overflow.
_PART_BITS, _PARTS = 40, 5
_LIMIT = 2.0 ** (_PART_BITS * _PARTS)


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform rows of a power of two of whole numbers, coefficients of few sign changes first."""
    n = rows.shape[1]
    half = 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(rows), n)
        half *= 2
    at = np.arange(n)
    signs = np.array([[(int(i) & int(j)).bit_count() & 1 for j in at] for i in at])
    return rows[:, np.argsort(np.count_nonzero(np.diff(signs), axis=1))]


def _squares(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number on a tie, and the squared distance."""
    rows, targets = walsh_hadamard(vectors), walsh_hadamard(centroids)
    first = LEVELS[0]
    apart = rows[:, None, :first] - targets[None, :, :first]
    sums = (apart * apart).sum(axis=2)
    likely = np.argmin(sums, axis=1)
    bound = _squares(rows - targets[likely])
    vector, centroid = np.nonzero(sums <= bound[:, None])
    sums = sums[vector, centroid]
    for low, high in zip(LEVELS, LEVELS[1:], strict=False):
        sums = sums + _squares(rows[vector, low:high] - targets[centroid, low:high])
        stay = np.flatnonzero(sums <= bound[vector])
        vector, centroid, sums = vector[stay], centroid[stay], sums[stay]
    # The likely centroid itself always stays, so each vector has an entry.
    begins = np.searchsorted(vector, np.arange(len(vectors)))
    best = np.minimum.reduceat(sums, begins)
    hit = np.flatnonzero(sums == best[vector])
    return centroid[hit[np.searchsorted(vector[hit], np.arange(len(vectors)))]], best // vectors.shape[1]


def _whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of ``floor(scale * component)``."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, COMPONENTS) * scale)
    if np.abs(values).max(initial=0) < _NARROW:
        return values.astype(np.int64)
    return np.array([[int(v) for v in row] for row in values.tolist()], object)


def _assigned(batch: pa.RecordBatch, centroids: list[list[int]], scale: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a batch: its vectors, their centroids and squared distances."""
    targets = np.array(centroids, object)
    narrow = np.abs(targets).max() < _NARROW
    for at in range(0, len(batch), _SLICE_ROWS):
        part = slice(at, min(at + _SLICE_ROWS, len(batch)))
        vectors = _whole_numbers(batch.column(batch.num_columns - 1)[part], scale)
        if narrow and vectors.dtype != object:
            yield part, vectors, *nearest(vectors, targets.astype(np.int64))
        else:
            yield part, vectors, *nearest(vectors.astype(object), targets)


def _moved(vectors: DataFrame, centroids: list[list[int]], scale: int) -> list[list[int]]:
    """Each centroid as the rounded-down mean of the vectors nearest to it; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = np.zeros(len(centroids), np.int64)
        totals = [[0] * COMPONENTS for _ in centroids]
        for batch in batches:
            for _, rows, cluster, _ in _assigned(batch, centroids, scale):
                members += np.bincount(cluster, minlength=len(centroids))
                for c in np.unique(cluster).tolist():
                    totals[c] = [a + int(b) for a, b in zip(totals[c], rows[cluster == c].sum(axis=0), strict=True)]
        found = [(c, i, t) for c in np.flatnonzero(members).tolist() for i, t in enumerate(totals[c])]
        low = (1 << _PART_BITS) - 1
        parts = [[t >> _PART_BITS * p & low for _, _, t in found] for p in range(_PARTS - 1)]
        parts.append([t >> _PART_BITS * (_PARTS - 1) for _, _, t in found])
        columns = [[c for c, _, _ in found], [i for _, i, _ in found], [int(members[c]) for c, _, _ in found], *parts]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["cluster", "component", "members", *(f"part{p}" for p in range(_PARTS))]
    sums = vectors.select("vector").mapInArrow(add_up, ", ".join(f"{n} long" for n in names))
    moved = [list(c) for c in centroids]
    # One row for each component of each centroid, whatever the table's size.
    for cluster, component, members, *parts in sums.groupBy(*names[:2]).agg(*(F.sum(n) for n in names[2:])).collect():
        moved[cluster][component] = sum(p << _PART_BITS * i for i, p in enumerate(parts)) // members
    return moved


def _first_centroids(vectors: DataFrame, clusters: int, scale: int) -> list[list[int]]:
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    chosen = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()["vector"]
    return [[int(v) for v in row] for part in chosen.chunks for row in _whole_numbers(part, scale)]


def cluster_vectors(
    table: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> DataFrame:
    """One row per vector: its id, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    Vectors count that have 64 components, none of them null, infinite (or past
    10**58) or not a number; other rows are left out, and a table without any
    gives no rows.
    Components become ``floor(scale * component)``. The first centroids are the
    vectors whose ids hash lowest; each round assigns all vectors and moves the
    centroids to their means, rounded down. ``centroid`` holds the components
    of the cluster's last centroid as decimal text. A row counts as often as it
    is repeated. Distances and sums that pass 64 bits are null.
    """
    usable = (F.size(vector) == COMPONENTS) & F.forall(vector, lambda v: v.isNotNull() & (F.abs(v.cast("double") * scale) < _LIMIT))
    vectors = table.where(usable).select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    centroids = _first_centroids(vectors, clusters, scale)
    for _ in range(rounds if centroids else 0):
        centroids = _moved(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, distance in _assigned(batch, centroids, scale):
                short = [d if d < 1 << 63 else None for d in distance.tolist()]
                columns = [batch.column(0)[part], pa.array(cluster, pa.int32()), pa.array(short, pa.int64())]
                yield pa.record_batch(columns, names=["id", "cluster", "distance"])

    spark, folder = table.sparkSession, new_folder(table.sparkSession, "clusters")
    kind = vectors.schema["id"].dataType.simpleString()
    vectors.mapInArrow(assign, f"id {kind}, cluster int, distance long").write.parquet(folder)
    found = spark.read.parquet(folder)
    whole = F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)")))
    inertia = {r[0]: None if r[1] is None else int(r[1]) for r in found.groupBy("cluster").agg(whole).collect()}
    total = None if None in inertia.values() else sum(inertia.values())
    rows = [
        (c, *(n if n is not None and n < 1 << 63 else None for n in (inertia[c], total)), [str(v) for v in centroids[c]])
        for c in sorted(inertia)
    ]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<string>")
    # The summary has one row for each centroid.
    return found.withColumnRenamed("id", id_column).join(F.broadcast(summary), "cluster").select(
        id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
