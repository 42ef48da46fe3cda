"""Nearest vectors by inner product from randomly rotated one-bit codes.

Every vector is turned by one random rotation and kept as the signs of its components, packed
into bits, with two correction scalars: its length and how well the signs point along it. An
inner product is estimated from the bits and the scalars, with an error bound. Only vectors whose
estimate plus bound reaches the best exact scores so far are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.vector_blocks import best_rows, matrix, search_blocks, usable_vectors

# Width of the error bound in standard errors of the estimate.
BOUND_WIDTH = 3.0
# Queries estimated at once; with a full block of candidates this takes 4 MB.
QUERIES_AT_ONCE = 64


def random_rotation(width: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated rows, the rows' lengths, and the cosines of signs and rows."""
    # scaling by the largest component first keeps the squares of huge or tiny numbers in range
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    turned = vectors / largest @ rotation
    length = np.linalg.norm(turned, axis=1)
    alignment = np.abs(turned).sum(axis=1) / (length * np.sqrt(vectors.shape[1]))
    return np.packbits(turned >= 0, axis=1), length * largest[:, 0], np.minimum(alignment, 1.0)


def index_vectors(vectors: DataFrame, width: int, seed: int) -> DataFrame:
    """``vectors`` with ``code``, ``length`` and ``alignment``, computed for every row."""
    rotation = random_rotation(width, seed)

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                code, length, alignment = encode(matrix(pa.chunked_array([batch["embedding"]]), width), rotation)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["embedding"], pa.array([c.tobytes() for c in code], pa.binary()),
                     pa.array(length), pa.array(alignment)],
                    ["vec_id", "embedding", "code", "length", "alignment"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        add_codes, f"vec_id long, embedding {kind}, code binary, length double, alignment double")


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors of largest inner product.

    ``is_query`` is a condition on ``vec_id``. A query is compared with every vector but its own;
    scores are exact, ties go to the smaller id. Null or zero vectors and those holding null or
    non-finite components take no part; of shorter vectors the missing components count as zero.
    """
    vectors = usable_vectors(embeddings, zero_vectors=False)
    width = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = max(width, 1)
    rotation = random_rotation(width, seed)

    def search(queries: pa.Table, rows: pa.Table):
        ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["embedding"], width)
        code = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(code, axis=1, count=width).astype(np.float32) * 2 - 1
        length, alignment = rows["length"].to_numpy(), rows["alignment"].to_numpy()
        scale = length / (alignment * np.sqrt(width))
        bound = BOUND_WIDTH * length * np.sqrt(1 - alignment ** 2) / alignment / np.sqrt(max(width - 1, 1))
        query_ids, points = queries["vec_id"].to_numpy(), matrix(queries["embedding"], width)
        for start in range(0, len(query_ids), QUERIES_AT_ONCE):
            part = points[start:start + QUERIES_AT_ONCE]
            size = np.abs(part).max(axis=1, keepdims=True)
            turned = part / size @ rotation
            estimates = turned.astype(np.float32) @ signs.T * scale * size
            reaches = np.linalg.norm(turned, axis=1) * size[:, 0]
            for query_id, point, estimate, reach in zip(query_ids[start:], part, estimates, reaches):
                estimate[ids == query_id] = -np.inf
                enough = -np.finfo(float).max
                if len(ids) > k + 1:
                    likely = np.argpartition(estimate, -k)[-k:]
                    enough = (vectors[likely] * point).sum(axis=1).min()
                places = np.flatnonzero(estimate + bound * reach >= enough)
                scores = (vectors[places] * point).sum(axis=1)
                best = best_rows(scores, ids[places], k)
                yield query_id, ids[places][best], scores[best]

    return search_blocks(index_vectors(vectors, width, seed), is_query, k, "double", search)
