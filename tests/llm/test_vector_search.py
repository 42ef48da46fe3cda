"""Vector searches against brute force on vectors made by the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import term_search, vector_blocks, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, n=900, width=24):
    vectors = np.random.default_rng(6).standard_normal((n, width)).astype(np.float32) / 5
    vectors[100:400] = vectors[100]  # one very common vector
    odd = [(n, None, 0), (n + 20, [None] * width, 0), (n + 40, [float("nan")] * width, 0), (n + 60, [0.0] * width, 0),
           (n + 80, [], 0), (None, vectors[0].tolist(), 0), (0, vectors[0].tolist(), 1)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + odd, SCHEMA), vectors.astype(float)


def expected(ids, vectors, every, k):
    out = []
    for q in ids[ids % every == 0]:
        scores = (vectors * vectors[np.searchsorted(ids, q)]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out += [(q, rank + 1, ids[i], scores[i]) for rank, i in enumerate(order)]
    return out


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "CANDIDATES_PER_BLOCK", 300)
    monkeypatch.setattr(vector_blocks, "QUERIES_PER_BLOCK", 20)


def test_codes_find_the_nearest(spark):
    df, vectors = table(spark)
    got = vector_codes.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect()
    want = expected(np.arange(len(vectors)), vectors, 20, 7)
    found = {(r.query_id, r.vec_id) for r in got} & {(q, v) for q, _, v, _ in want}
    assert len(got) == len(want) and len(found) >= 0.98 * len(want)


def test_terms_find_the_exact_best(spark):
    df, vectors = table(spark)
    got = sorted(map(tuple, term_search.top_by_terms(df, F.col("vec_id") % 50 == 0, k=5).collect()))
    ids = np.append(np.arange(len(vectors)), len(vectors) + 60)  # a zero vector takes part
    weights = np.floor(np.vstack([vectors, np.zeros(vectors.shape[1])]) * 256)
    assert got == expected(ids, weights, 50, 5)


def test_empty_and_single_tables(spark):
    for rows in ([], [(0, [1.0, 2.0], 0)]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert vector_codes.nearest_vectors(df, F.col("vec_id") % 20 == 0).count() == 0
        assert term_search.top_by_terms(df, F.col("vec_id") % 50 == 0).count() == 0
