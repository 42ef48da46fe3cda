"""Approximate aggregates with stated error bounds.

* distinct users per group: HyperLogLog++ (``approx_count_distinct``), whose registers
  merge by maximum, so the estimate does not depend on partitioning.
* distinct words: a bottom-k (k minimum values) sketch of 64-bit hashes. The k smallest
  distinct hashes of the whole corpus are the k smallest of the per-partition bottom-k
  sets, so the result is independent of partitioning, and exact below k distinct values.
* heavy hitters: mergeable Misra-Gries summaries per partition, summed per word. Each
  estimate undercounts by at most N/(k+1).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

# Relative standard error of HyperLogLog++ distinct-user estimates.
DISTINCT_RSD = 0.01
# Bottom-k sketch size: relative standard error about 1/sqrt(k - 2), 0.78% here.
BOTTOM_K = 16_384
# Misra-Gries counters per partition summary: estimates undercount by at most N/(k+1).
HEAVY_HITTER_COUNTERS = 4_000

_TWO_63 = 9.223372036854775808e18
_TWO_64 = 1.8446744073709551616e19


def approx_distinct_by_group(df: DataFrame, keys: list[str], value: str, rsd: float = DISTINCT_RSD,
                             name: str = "estimate") -> DataFrame:
    """Per group: HyperLogLog++ estimate of distinct ``value`` and the exact row count."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name),
                                 F.count(F.lit(1)).alias("events"))


def _bottom_k_partition(k: int):
    def run(batches):
        best = np.empty(0, dtype=np.int64)
        for batch in batches:
            best = np.union1d(best, batch["h"].to_numpy(dtype=np.int64))[:k]
        yield pd.DataFrame({"h": best})
    return run


def bottom_k_distinct(df: DataFrame, value: str, k: int = BOTTOM_K) -> DataFrame:
    """One row, ``estimate``: distinct non-null ``value`` count from a bottom-k sketch.

    Hashes are computed in the JVM; each task keeps only its k smallest distinct hashes
    (numpy over Arrow batches), and the global k smallest are taken with a bounded
    top-k. Exact when there are fewer than k distinct values.
    """
    hashes = df.select(F.xxhash64(F.col(value)).alias("h"), F.col(value)).filter(F.col(value).isNotNull())
    sketch = hashes.select("h").mapInPandas(_bottom_k_partition(k), "h long")
    smallest = sketch.distinct().orderBy("h").limit(k)
    u_k = (F.max("h").cast("double") + F.lit(_TWO_63) + F.lit(1.0)) / F.lit(_TWO_64)
    n = F.count(F.lit(1))
    return smallest.agg(F.when(n < k, n).otherwise(F.round((F.lit(k) - 1) / u_k).cast("long"))
                        .alias("estimate"))


def _misra_gries_partition(k: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch["word"]
            total += len(words)
            counts = counts.add(words.value_counts(), fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"word": counts.index.astype(object), "count": counts.to_numpy(dtype=np.int64)})
        yield pd.concat([out, pd.DataFrame({"word": [None], "count": [total]})], ignore_index=True)
    return run


def heavy_hitters(words: DataFrame, support: float = 0.001, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Words whose share of all tokens is at least ``support``, with count estimates and rank.

    With N tokens, every estimate lies in [true - N/(k+1), true]. Words are reported when
    their estimate reaches ``support*N - N/(k+1)``, so every word at or above ``support``
    is reported and none below ``support - 2N/(k+1)``. At most 1/(support - N/(k+1))
    words qualify, which bounds the final ranking window.
    """
    summaries = words.select("word").mapInPandas(_misra_gries_partition(k), "word string, count long")
    summed = materialize(summaries.groupBy("word").agg(F.sum("count").alias("count_estimate")))
    total = summed.filter(F.col("word").isNull()).agg(F.sum("count_estimate")).first()[0] or 0
    margin = 1.0 / (k + 1)
    reported = summed.filter(F.col("word").isNotNull() & (F.col("count_estimate") >= (support - margin) * total))
    rank = F.row_number().over(Window.orderBy(F.col("count_estimate").desc(), F.col("word")))
    return reported.select("word", "count_estimate", rank.cast("int").alias("rank"))
