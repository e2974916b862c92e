"""Exact k-means over integer vectors that skips most distances.

Each vector keeps an upper bound of its distance to its own centroid and a lower bound of the
distance to all others. When centroids move, the lower bound must be loosened by as much as any
of them can have come nearer. That is at most the way it moved, and often less: the vectors of a
cluster lie in a sphere around its old centroid, and in the plane through the centre of that
sphere and the path of another centroid one sees under which angle it came nearer. A vector whose bounds still do not overlap keeps its cluster without a look at the other
centroids; the rest are compared with all of them, in whole numbers.

The vectors are written once a round with their bounds, so a lost executor repeats part of one
round. Only sums and radii of clusters reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.texts import load, stored

#: Larger components could have distances that 64 bits do not hold.
LARGEST = 1 << 26
_STATE = "vec_id long, vector array<int>, cluster int, distance long, upper double, lower double"
_ROWS_AT_ONCE = 4096
_SLACK = 1e-9  # relative error that is allowed for in bounds


def whole_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 256, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``, each component x of ``column`` as the integer floor(scale * x).

    Vectors that are null, have another number of components, or a component that is null, NaN
    or infinite are left out. Components that do not fit exact distances are an error.
    """
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    too_large = F.exists("vector", lambda x: F.abs(x) > LARGEST)
    checked = F.when(too_large, F.raise_error(F.lit(f"components above {LARGEST / scale} are not supported")))
    kept = vectors.where((F.size(column) == dimensions) & usable)
    return (kept.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))
            .select("vec_id", F.coalesce(checked.cast("array<int>"), F.col("vector").cast("array<int>")).alias("vector")))


def first_centroids(vectors: DataFrame, count: int, salt: str) -> np.ndarray:
    """The ``count`` vectors with the smallest SHA-256 of ``salt`` and their id, in that order.

    Rows without an id come last, and rows that share one are ordered by their components.
    """
    order = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid.

    Parts of the sum may overflow, but it is right modulo 2**64 and small enough itself.
    """
    return ((vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids ** 2).sum(axis=1))


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """By how much, at most, each centroid has come nearer to any point of a sphere.

    A centroid that moves a little comes nearer to a point by that way times the cosine of the
    angle between the two directions. In the plane through its path and the centre of the sphere,
    the sphere is seen under an angle around its centre. The direction of the centre only turns
    away while the centroid moves on, so the first look at it and the widest view of the sphere
    bound the angle for the whole path. From inside the sphere there is no bound but the way itself;
    a negative result says that the centroid has left all points behind.
    """
    way = new - old
    moved = np.sqrt((way ** 2).sum(axis=1))
    length = np.maximum(moved, 1e-300)
    along = ((centre - old) * way).sum(axis=1) / length
    first = np.sqrt(((centre - old) ** 2).sum(axis=1))
    off = np.sqrt(np.maximum(first ** 2 - along ** 2, 0))
    closest = np.hypot(off, along - np.clip(along, 0, moved))
    outside = closest > radius
    direction = np.arctan2(off, along)
    view = np.arcsin(np.where(outside, radius / np.maximum(closest, 1e-300), 1.0))
    nearer = moved * np.cos(np.where(outside, np.maximum(direction - view, 0), 0))
    return np.minimum(nearer + 1e-6 * moved, moved)


@dataclass
class Move:
    """How centroids moved: each one's way, and what lower bounds in its cluster lose."""

    own: np.ndarray
    others: np.ndarray

    @classmethod
    def between(cls, old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> Move:
        old, new = old.astype(float), new.astype(float)
        own = np.sqrt(((new - old) ** 2).sum(axis=1))
        others = np.zeros(len(old))
        for i in range(len(old)):
            rest = np.arange(len(old)) != i
            others[i] = approach(old[i], radii[i], old[rest], new[rest]).max(initial=-np.inf)
        return cls(own, np.where(np.isfinite(others), others, 0.0))


def assign(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest centroid (of equally near ones the first), squared distance, and both bounds."""
    distances = squared_distances(vectors, centroids)
    nearest = distances.argmin(axis=1)
    rows = np.arange(len(vectors))
    best = distances[rows, nearest]
    distances[rows, nearest] = np.iinfo(np.int64).max
    return (nearest.astype(np.int32), best, np.sqrt(best) * (1 + _SLACK),
            np.sqrt(distances.min(axis=1)) * (1 - _SLACK))


def reassign(vectors: np.ndarray, centroids: np.ndarray, move: Move, cluster: np.ndarray,
             upper: np.ndarray, lower: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """As :func:`assign`, from the result before the centroids moved; and which rows were compared with all."""
    loss = move.others[cluster]
    lower = lower - loss - _SLACK * (np.abs(loss) + np.abs(lower))
    own = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    unclear = np.sqrt(own) * (1 + _SLACK) >= lower
    out = (cluster.copy(), own, np.sqrt(own) * (1 + _SLACK), lower)
    if unclear.any():
        for values, found in zip(out, assign(vectors[unclear], centroids)):
            values[unclear] = found
    return out, unclear


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _assigned(rows: DataFrame, centroids: np.ndarray, move: Move | None) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(start, _ROWS_AT_ONCE)
                if move is None:
                    found = assign(_rows(batch), centroids)
                else:
                    before = [batch.column(c).to_numpy() for c in ("cluster", "upper", "lower")]
                    found, _ = reassign(_rows(batch), centroids, move, *before)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), *map(pa.array, found)],
                    ["vec_id", "vector", "cluster", "distance", "upper", "lower"])

    return rows.mapInArrow(run, _STATE)


def _cluster_sums(count: int) -> Callable:
    """Per task and cluster: members, the sum of each component, and the radius."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members, radii = None, np.zeros(count, np.int64), np.zeros(count)
        for batch in batches:
            vectors, cluster = _rows(batch), batch.column("cluster").to_numpy()
            if sums is None:
                sums = np.zeros((count, vectors.shape[1]), np.int64)
            np.add.at(sums, cluster, vectors)
            members += np.bincount(cluster, minlength=count)
            np.maximum.at(radii, cluster, batch.column("upper").to_numpy())
        if sums is not None:
            used = np.flatnonzero(members)
            width = sums.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used, width).astype(np.int32)),
                 pa.array(np.tile(np.arange(width, dtype=np.int32), len(used))), pa.array(sums[used].ravel()),
                 pa.array(np.repeat(members[used], width)), pa.array(np.repeat(radii[used], width))],
                ["cluster", "place", "total", "members", "radius"])

    return run


def _means(assigned: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The floor of each cluster's mean, empty clusters staying where they are; and the radii."""
    parts = assigned.mapInArrow(_cluster_sums(len(centroids)),
                                "cluster int, place int, total long, members long, radius double")
    sums = parts.groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"),
        F.max("radius").alias("radius"))
    means, radii = centroids.copy(), np.zeros(len(centroids))
    for row in sums.collect():  # clusters times components
        means[row["cluster"], row["place"]] = int(row["total"]) // row["members"]
        radii[row["cluster"]] = row["radius"]
    return means, radii


def cluster(vectors: DataFrame, start: np.ndarray, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Assign every row of ``vectors`` to one of ``len(start)`` clusters, and the final centroids.

    ``vectors`` has ``vec_id`` and ``vector`` (see :func:`whole_vectors`). A round assigns all rows
    to their nearest centroid (of equally near ones the first) and moves each centroid to the
    floor of its rows' mean; after the last, rows are assigned once more. The result has ``vec_id``,
    ``cluster`` and the squared ``distance``. Repeated rows count as often as they are there.
    """
    centroids, move, rows = start, None, vectors
    for _ in range(rounds if len(start) else 0):
        rows = stored(_assigned(rows, centroids, move), "clustered-vectors")
        means, radii = _means(rows, centroids)
        move, centroids = Move.between(centroids, means, radii), means
    if not len(start):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), start
    return stored(_assigned(rows, centroids, move).select("vec_id", "cluster", "distance"), "clusters"), centroids


def describe(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with the inertia of each row's cluster and of all, and a digest of its centroid."""
    found = {r["cluster"]: r["inertia"] for r in
             assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(i, inertia, sum(found.values()), digests[i]) for i, inertia in sorted(found.items())]
    clusters = assigned.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of all ``embeddings`` with 64 finite components, after five rounds."""
    vectors = stored(whole_vectors(load(spark, tables_dir, "embeddings")), "whole-vectors")
    return describe(*cluster(vectors, first_centroids(vectors, 40, "2:"), rounds=5))
