"""Clusters against a plain version that computes every distance anew. All vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from quarry.llm.centroid_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def by_hash():
    return F.sha2(F.col("vec_id").cast("string"), 256)


def plain_clusters(rows, k, rounds, width):
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
            if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(str(i).encode()).hexdigest())[:k]]
    square = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((square(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = lambda n: sum(d for d, other in found.values() if n in (None, other))
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return sorted((i, n, d, inertia(n), inertia(None), digest(centroids[n])) for i, (d, n) in found.items())


def drawn_rows(spark, n, width):
    draw = random.Random(n)
    vectors = [[draw.gauss(draw.choice([0, 0, 3]), 1) for _ in range(width)] for _ in range(n)]
    vectors += [vectors[0]] * (n // 3) + [[0.0] * width] * 3
    odd = [None, [], [1.0] * (width - 1), [1.0] * (width + 1), [None] * width, [math.nan] * width, [math.inf] * width]
    frame = spark.createDataFrame([(i, v, "old") for i, v in enumerate(vectors + odd)], SCHEMA)
    return frame, [tuple(r) for r in frame.collect()]


def test_clusters_match_plain_distances(spark):
    for n, k, width in ((300, 7, 5), (40, 12, 3), (2, 9, 4)):
        frame, rows = drawn_rows(spark, n, width)
        for rounds in (0, 1, 6):
            got = cluster_vectors(frame.repartition(5), by_hash(), k, rounds, width)
            assert sorted(map(tuple, got.collect())) == plain_clusters(rows, k, rounds, width)


def test_clusters_of_no_vectors_and_of_repeated_ids(spark):
    frame, _ = drawn_rows(spark, 6, 4)
    none = cluster_vectors(frame.limit(0), by_hash(), 3, 2, 4)
    assert none.count() == 0
    twice = frame.union(frame).withColumn("vec_id", F.when(F.col("vec_id") > 1, F.col("vec_id")))
    rows = cluster_vectors(twice, by_hash(), 3, 2, 4)
    assert rows.schema.names == none.schema.names and rows.count() == 2 * (6 + 2 + 3)
