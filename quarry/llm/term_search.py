"""Exact top-k search by inner product over whole-number weights, one term at a time.

A vector is a sparse row: each dimension is a term, each component its whole-number weight. A
block of candidates is turned into postings, the candidates' weights by term. A query adds its
weight times the postings of each of its terms into one array of scores, so every candidate that
shares a term is scored exactly; a partial selection then finds the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.vector_blocks import best_rows, matrix, search_blocks, usable_vectors

# Components are multiplied by this and rounded down.
WEIGHT_STEPS = 256
LONGEST = 2 ** 63 - 1


def whole_weights(vectors: np.ndarray) -> np.ndarray:
    """Each component's weight; beyond 53 bits as Python's integers, so nothing is rounded."""
    weights = np.floor(vectors * WEIGHT_STEPS)
    if np.abs(weights).max(initial=0) < 2 ** 53:
        return weights.astype(np.int64)
    return np.vectorize(int, otypes=[object])(weights)


def postings(weights: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """By term, the places of the rows that have it and their weights there.

    A term that most rows have keeps one weight for every row instead of a list of places.
    """
    out = []
    for column in weights.T:
        places = np.flatnonzero(column)
        out.append((slice(None), np.ascontiguousarray(column)) if 2 * len(places) > len(column)
                   else (places, column[places]))
    return out


def search_terms(queries: pa.Table, rows: pa.Table, width: int, k: int):
    """Each query's id with the ids and scores of its ``k`` best rows."""
    ids, weights = rows["vec_id"].to_numpy(), whole_weights(matrix(rows["embedding"], width))
    asked = whole_weights(matrix(queries["embedding"], width))
    largest = int(np.abs(weights).max(initial=0)) * int(np.abs(asked).max(initial=0)) * width
    kind = np.int64 if largest < LONGEST else object
    by_term = postings(weights.astype(kind))
    for query_id, terms in zip(queries["vec_id"].to_numpy(), asked):
        scores = np.zeros(len(ids), kind)
        for term in np.flatnonzero(terms):
            places, held = by_term[term]
            scores[places] += held * kind(terms[term]) if kind is np.int64 else held * int(terms[term])
        others = np.flatnonzero(ids != query_id)
        scores = scores[others] if kind is np.int64 else np.array(
            [min(max(int(s), -LONGEST), LONGEST) for s in scores[others]], np.int64)
        best = best_rows(scores, ids[others], k)
        yield query_id, ids[others][best], scores[best]


def top_by_terms(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` rows of highest inner product.

    Weights are ``floor(256 * component)`` and scores whole numbers, held within the range of a
    long. ``is_query`` is a condition on ``vec_id``; a query is compared with every vector but
    its own, ties go to the smaller id. Null vectors and those holding null or non-finite
    components take no part; of shorter vectors the missing components count as zero.
    """
    width = max(embeddings.agg(F.max(F.size("embedding"))).first()[0] or 1, 1)
    vectors = usable_vectors(embeddings, zero_vectors=True).select(F.col("vec_id").cast("long"), "embedding")
    return search_blocks(vectors, is_query, k, "long", lambda queries, rows: search_terms(queries, rows, width, k))
