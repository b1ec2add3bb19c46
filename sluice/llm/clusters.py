"""Nearest-centroid clustering in exact integers, with dot products that are kept up to date.

Every vector is stored with its dot product with each centroid. When centroids move, only
the components that changed are multiplied, and their part is added to the stored
products; the nearest centroid then follows from the products and the centroids'
squared lengths. All arithmetic is on integers, so repeated runs and other partitionings
give the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import Workspace
from sluice.llm.vectors import lists, scaled_rows, schema_with_id


def _points(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = scaled_rows(batch.column(1), size)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), lists(x, pa.int32())], names=["id", "x"])
    return run


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _moved(old: np.ndarray, new: np.ndarray):
    """Rows of (id, x[, dots]) with the products, cluster and distance for the centroids ``new``; ``old`` are those of ``dots``."""
    changes = [(np.flatnonzero(d), d[d != 0]) for d in new - old]
    lengths = (new**2).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), new.shape[1])
            dots = _matrix(batch.column(2), len(new)) if batch.num_columns > 2 else np.zeros((len(x), len(new)), np.int64)
            for c, (at, by) in enumerate(changes):
                if len(at):
                    dots[:, c] += x[:, at] @ by
            far = lengths - 2 * dots
            nearest = far.argmin(axis=1)
            distance = far[np.arange(len(x)), nearest] + (x**2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists(dots, pa.int64()), pa.array(nearest, pa.int32()), pa.array(distance)],
                                             names=["id", "x", "dots", "cluster", "distance"])
    return run


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per cluster of a task: its size, and the sum of each component."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        cluster = batch.column(0).to_numpy()
        if not len(cluster):
            continue
        x = _matrix(batch.column(1), len(batch.column(1)[0]))
        for c in np.unique(cluster):
            own = x[cluster == c]
            totals[int(c)] = totals.get(int(c), 0) + np.append(own.sum(axis=0), len(own))
    rows = [(c, i, int(v)) for c, total in totals.items() for i, v in enumerate(total)]
    columns = zip(*rows) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, (pa.int32(), pa.int32(), pa.int64()))], names=["cluster", "place", "total"])


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster; a cluster without vectors keeps its centroid."""
    parts = state.select("cluster", "x").mapInArrow(_sums, "cluster int, place int, total long")
    found = {(r.cluster, r.place): int(r.total) for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    out, size = centroids.copy(), centroids.shape[1]
    for c in {cluster for cluster, _ in found}:
        out[c] = [found[c, i] // found[c, size] for i in range(size)]
    return out


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", size: int = 64,
                    clusters: int = 16, rounds: int = 3) -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds of moving centroids to their clusters' means.

    A component counts as floor(64 * component). The first centroids are the ``clusters``
    vectors whose ids have the smallest SHA-256 hashes; with fewer vectors there are fewer.
    Distances are squared Euclidean ones, and ties go to the smaller cluster number.

    Returns id, cluster, distance, ``cluster_inertia`` and ``inertia`` (sums of the distances in
    the cluster and over all) and the cluster's ``centroid``. Null vectors and those with
    another size or with null, NaN or infinite components are left out; repeated rows each
    count. Other columns don't matter. Memory is bounded by a batch of vectors, and what
    reaches the driver by the centroids.
    """
    work = Workspace(vectors.sparkSession, "clusters")
    points = vectors.select(F.col(id_column).alias("id"), F.col(column)).mapInArrow(
        _points(size), schema_with_id(vectors, id_column, "x array<int>", "id"))
    drawn = points.orderBy(F.sha2(F.concat_ws(":", F.lit("1"), F.col("id").cast("string")), 256), F.col("id").isNull(), "x").limit(clusters).select("x").collect()
    new = np.array([r.x for r in drawn], np.int64).reshape(-1, size)
    schema = schema_with_id(vectors, id_column, "x array<int>, dots array<long>, cluster int, distance long", "id")
    if not len(new):
        return vectors.sparkSession.createDataFrame([], schema_with_id(
            vectors, id_column, "cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"))
    old, state = np.zeros_like(new), points
    for turn in range(rounds):
        state = work.store(state.mapInArrow(_moved(old, new), schema).drop("distance"), "vectors").select("id", "x", "dots", "cluster")
        old, new = new, _means(state, new)
        state = state.drop("cluster")
    ended = work.store(state.mapInArrow(_moved(old, new), schema).select("id", "cluster", "distance"), "assigned")
    inertia = {r.cluster: int(r.total) for r in ended.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), new[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return ended.join(F.broadcast(facts), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
