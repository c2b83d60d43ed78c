"""Exact k-means on whole numbers, with bounds that spare most distances.

When all distances of a vector have been computed, the distance to its second
nearest centroid is kept as a bound. Later on no other centroid can have come
closer than that bound less the way it has moved since. The way is measured
from where the centroid stood then to where it stands now, so detours do not
add up; for this, the centroids of all rounds are kept. A vector whose own
centroid is still nearer than the bound stays where it is, and all others are
compared with every centroid again. The results are those of comparing all
vectors with all centroids in every round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.scratch import remove, save
from adlens.session import ship_package

LIMIT = 1 << 27  # with components up to here, squared distances of 64 components fit 64 bits
MARGIN = 1e-9  # far above the rounding errors of the bounds
STATE = "vec_id long, vector array<int>, cluster int, distance long, since int, bound double"


def whole_vectors(vectors: DataFrame, width: int = 64, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with each component x as floor(``scale`` * x), for rows of exactly ``width`` components.

    Rows take no part if they lack a vec_id, hold null or non-finite
    components, or ones too large for exact distances.
    """
    usable = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False)) & ~F.isnan(x)
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == width) & F.forall("embedding", usable))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def draw_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors of the ``count`` rows whose ``seed``:vec_id has the smallest SHA-256, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest, "vec_id", "vector").limit(count).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def cluster(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) for each row of ``vectors``, and the last centroids.

    ``vectors`` are whole numbers (see ``whole_vectors``). In each round every
    vector goes to the nearest centroid by squared distance, of equally near
    ones to the first; then each centroid moves to the mean of its vectors,
    rounded down, or stays if it has none. After the last round the vectors
    are assigned once more. Without centroids there are no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    history = [centroids]
    state, path = save(vectors.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.lit(0).alias("since"), F.lit(-1.0).alias("bound")), "vectors")
    for round_number in range(rounds + 1):
        state, next_path = save(state.mapInArrow(_assigner(history), STATE), "vectors")
        remove(spark, path)
        path = next_path
        if round_number < rounds:
            history.append(_means(state, history[-1]))
    return state.select("vec_id", "cluster", "distance"), history[-1]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width).astype(np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector to each centroid."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    # products of small numbers are exact in floating point, too, and much faster
    kind = np.float64 if largest**2 * vectors.shape[1] < 1 << 52 else np.int64
    products = (vectors.astype(kind) @ centroids.T.astype(kind)).astype(np.int64)
    return (vectors**2).sum(axis=1)[:, None] - 2 * products + (centroids**2).sum(axis=1)


def reassign(vectors: np.ndarray, history: list[np.ndarray], clusters: np.ndarray, since: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """New clusters, squared distances, and the rounds and values of the bounds, with the last centroids of ``history``."""
    now = history[-1]
    clusters, since, bounds = clusters.copy(), since.copy(), bounds.copy()
    own = ((vectors - now[clusters]) ** 2).sum(axis=1)
    # the farthest way that any centroid but the own one has moved since each round
    moved = np.stack([np.sqrt(((now - then) ** 2).sum(axis=1)) for then in history])
    others = np.where(np.eye(len(now), dtype=bool), 0, moved[:, None, :]).max(axis=2)
    again = np.flatnonzero(np.sqrt(own) * (1 + MARGIN) >= (bounds - others[since, clusters]) * (1 - MARGIN))
    if len(again):
        distances = squared_distances(vectors[again], now)
        clusters[again] = distances.argmin(axis=1)
        own[again] = distances.min(axis=1)
        np.put_along_axis(distances, clusters[again][:, None], np.iinfo(np.int64).max, axis=1)
        since[again], bounds[again] = len(history) - 1, np.sqrt(distances.min(axis=1))
    return clusters, own, since, bounds


def _assigner(history: list[np.ndarray]):
    history = list(history)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [batch.column(name).to_numpy() for name in ("cluster", "since", "bound")]
            found = reassign(_matrix(batch.column("vector"), history[0].shape[1]), history, *numbers)
            yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), *map(pa.array, found)], ["vec_id", "vector", "cluster", "distance", "since", "bound"])

    return of


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; tasks add up their own vectors first."""
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            np.add.at(sums, batch.column("cluster").to_numpy(), np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        held = np.flatnonzero(sums[:, -1])
        yield pa.record_batch([pa.array(held, pa.int32()), pa.array(sums[held].tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = state.select("cluster", "vector").mapInArrow(add, "cluster int, sums array<long>")
    totals = parts.select("cluster", F.posexplode("sums").alias("at", "value")).groupBy("cluster", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    sums = [[0] * (width + 1) for _ in range(count)]
    for row in totals.collect():  # one number for each component of each centroid
        sums[row.cluster][row["at"]] = int(row.total)
    return np.array([[total // own[-1] for total in own[:-1]] if own[-1] else old.tolist() for own, old in zip(sums, centroids)], np.int64)
