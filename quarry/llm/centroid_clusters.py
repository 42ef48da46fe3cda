"""K-means clusters of whole-number vectors, with inner products that are kept from round to round.

Every vector is stored with its exact inner product with each centroid. When centroids move, a
product changes by the vector's components times the centroid's changes, so only components that
did change are read. Distances follow from the products, and the nearest centroid from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

STATE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def whole_number_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: the components times ``scale``, rounded down.

    Left out are vectors with another number of components than ``width`` and those holding null
    or non-finite ones. A scaled component must fit 32 bits; a larger one makes the job fail.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return embeddings.where((F.size("embedding") == width) & finite).select("vec_id", scaled.alias("vector"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _move(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Each vector's products after its centroids moved, with its nearest centroid (``STATE``)."""
    changes, sizes = new - old, (new ** 2).sum(axis=1)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], new.shape[1])
            products = _matrix(batch["products"], len(new))
            for centroid, change in enumerate(changes):
                changed = np.flatnonzero(change)
                products[:, centroid] += vectors[:, changed] @ change[changed]
            distances = (vectors ** 2).sum(axis=1)[:, None] - 2 * products + sizes
            nearest = distances.argmin(axis=1)  # the first of equal ones
            starts = np.arange(len(vectors) + 1, dtype=np.int32) * len(new)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(starts, products.ravel()),
                 pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(vectors)), nearest])],
                ["vec_id", "vector", "products", "cluster", "distance"])

    return state.mapInArrow(move, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; a cluster without vectors keeps its centroid.

    Tasks send one sum per cluster and component, so a large cluster is added up where it lies.
    """
    k, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], width)
            np.add.at(totals, batch["cluster"].to_numpy(), np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        cluster, place = np.indices(totals.shape, np.int32)
        yield pa.RecordBatch.from_arrays([cluster.ravel(), place.ravel(), totals.ravel()], ["cluster", "place", "total"])

    totals = np.zeros((k, width + 1), np.int64)
    sums = state.select("vector", "cluster").mapInArrow(add_up, "cluster int, place int, total long")
    for row in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        totals[row.cluster, row.place] = row.total
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(embeddings: DataFrame, first: Column, k: int = 40, rounds: int = 5, width: int = 64,
                    scale: int = 256) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each usable vector.

    Centroids start as the ``k`` vectors that come first by ``first`` (ties by vector) and are
    numbered in that order; with fewer vectors there are fewer centroids. Each round assigns every
    vector to its nearest centroid, ties to the smaller number, and moves centroids to the rounded
    down means. A last assignment follows. ``distance`` is squared; the inertias sum it over the
    cluster and over all. The digest is of the centroid's components, joined by commas. Rows that
    repeat an id or a vector count each; other columns of ``embeddings`` are ignored. See
    :func:`whole_number_vectors` for vectors left out.
    """
    spark = embeddings.sparkSession
    vectors = whole_number_vectors(embeddings, width, scale)
    chosen = vectors.orderBy(first.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([row.vector for row in chosen], np.int64).reshape(-1, width)
    placed = np.zeros_like(centroids)
    state = vectors.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    for _ in range(rounds if chosen else 0):
        state = materialize(_move(state, placed, centroids))
        placed, centroids = centroids, _means(state, centroids)
        if (placed == centroids).all():
            break
    if not chosen:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    assigned = materialize(_move(state, placed, centroids).select("vec_id", "cluster", "distance"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(c, i, sum(inertia.values()), digests[c]) for c, i in inertia.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # one row per centroid
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                                  "inertia", "centroid_sha256")
