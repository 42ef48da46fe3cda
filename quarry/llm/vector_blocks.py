"""Searching a table of vectors with some of its own rows, block by block.

Queries and candidates are dealt into blocks of bounded size, and each pair of a query block and
a candidate block is one group of work that keeps only its best rows. No task sees more than two
blocks, and the best rows of all blocks are merged per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096


def usable_vectors(embeddings: DataFrame, zero_vectors: bool) -> DataFrame:
    """``vec_id`` and ``embedding`` of each id whose vector is whole.

    Left out are null ids, null or empty vectors, vectors holding null or non-finite components
    and, unless ``zero_vectors``, those with zeros only. A repeated id counts once, with its
    smallest vector in array order.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    keep = F.col("vec_id").isNotNull() & (F.size(vector) > 0) & finite
    if not zero_vectors:
        keep = keep & F.exists(vector, lambda x: x != 0)
    return (embeddings.select("vec_id", "embedding").where(keep)
                      .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Arrow lists as rows of doubles, the shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def search_blocks(vectors: DataFrame, is_query: Column, k: int, score_type: str,
                  search: Callable[[pa.Table, pa.Table], Iterator[tuple[int, np.ndarray, np.ndarray]]]) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows found for each query.

    ``vectors`` has ``vec_id`` and what ``search`` reads. ``search`` takes a table of queries and
    one of candidates and yields, for each query, its id with the ids and scores of its best
    candidates, at most ``k``.
    """
    vectors = materialize(vectors)
    n_queries, n_rows = vectors.agg(F.count_if(is_query), F.count(F.lit(1))).first()
    query_blocks, row_blocks = (max(1, -(-n // size)) for n, size in
                                ((n_queries, QUERIES_PER_BLOCK), (n_rows, CANDIDATES_PER_BLOCK)))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))))

    queries = dealt(vectors.where(is_query), "query_block", query_blocks, "row_block", row_blocks)
    rows = dealt(vectors, "row_block", row_blocks, "query_block", query_blocks)

    def search_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, row_ids, scores = [], [], []
        if len(left) and len(right):
            for query_id, ids, found in search(left, right):
                query_ids.append(np.full(len(ids), query_id))
                row_ids.append(ids)
                scores.append(found)
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, int)
        kind = pa.float64() if score_type == "double" else pa.int64()
        return pa.table({"query_id": pa.array(join(query_ids), pa.int64()), "vec_id": pa.array(join(row_ids), pa.int64()),
                         "score": pa.array(join(scores), kind)})

    keys = ["query_block", "row_block"]
    found = (queries.groupBy(*keys).cogroup(rows.groupBy(*keys))
                    .applyInArrow(search_pair, f"query_id long, vec_id long, score {score_type}"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
