"""Mixing sources to target weights by fitting word budgets.

Each source has a budget of words. Whole copies of a source fill most of it. For the rest, its
documents are counted by exact length and a bounded knapsack chooses how many of each length to
take so that their words add up to the rest. Short and long documents are taken at the same rate.
How the share of a rare length is rounded, and which documents of a length are taken, depends on
seeded draws.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import with_global_position
from quarry.session import materialize

# Weights of the sources in name order, repeated.
WEIGHTS = (5, 2, 1)
# No document is taken more often.
MOST_COPIES = 3
# Words that are at most left to the exact search once each length has given its share.
SEARCH_WORDS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target``: the words wanted from each source.

    Sources in code point order, null last, share the sum of all sizes by weight. A target stops
    at ``MOST_COPIES`` times its source's size; what is above goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_global_position(totals, [F.col("source").asc_nulls_last()], name="place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = materialize(ranked.select("source", "source_size", weight.cast("double").alias("weight"),
                                       (F.col("source_size") * MOST_COPIES).cast("double").alias("most")))
    # words per unit of weight; each round sets aside the sources that reach their limit with it
    total, share = ranked.agg(F.sum("source_size"), F.sum("source_size") / F.sum("weight")).first()
    while share is not None:
        full = F.col("most") <= F.col("weight") * share
        taken, weight_left = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (taken or 0.0)) / weight_left if weight_left else share
        if raised <= share:
            break
        share = raised
    return ranked.select("source", "source_size",
                         F.least(F.col("most"), F.col("weight") * F.lit(share)).alias("target"))


def exact_fill(lengths: np.ndarray, counts: np.ndarray, budget: int, order: np.ndarray) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as can be.

    Bit ``s`` of ``reached`` tells that some choice has ``s`` words. Counts are split into powers
    of two, and ``parcels`` keeps which one reached a sum first, so the choice can be read back.
    Lengths are tried in ``order``.
    """
    taken = np.zeros(len(lengths), np.int64)
    reached, parcels, limit = 1, [], (1 << budget + 1) - 1
    for i in order:
        left, size = int(min(counts[i], budget // lengths[i])), 1
        while left > 0 and not reached >> budget:
            size = min(size, left)
            new = reached << int(lengths[i]) * size & limit & ~reached
            if new:
                parcels.append((i, size, new))
                reached |= new
            left, size = left - size, size * 2
    total = reached.bit_length() - 1
    for i, size, new in reversed(parcels):
        if new >> total & 1:
            taken[i] += size
            total -= int(lengths[i]) * size
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 13) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words, at most their sum.

    Each length gives its proportional share, rounded up or down by a draw, so that lengths of few
    documents are taken at the same rate as others. Single documents in drawn order then make up
    for the rounding, and the knapsack fits the last words exactly.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    draw = np.random.default_rng(seed)
    taken = np.minimum(np.floor(counts * (budget / total) + draw.random(len(counts))).astype(np.int64), counts)
    order = draw.permutation(len(lengths))
    left = budget - int((lengths * taken).sum())
    room = min(SEARCH_WORDS // 2, budget)  # for the knapsack to choose from
    while left < room:
        for i in order[taken[order] > 0]:
            if left >= room:
                break
            taken[i] -= 1
            left += int(lengths[i])
    for reserve in (room, 0):
        while left > SEARCH_WORDS:
            before = left
            for i in order[(taken < counts)[order]]:
                if left > SEARCH_WORDS and lengths[i] <= left - reserve:
                    taken[i] += 1
                    left -= int(lengths[i])
            if left == before:
                break
    return taken + exact_fill(lengths, counts - taken, min(left, SEARCH_WORDS), order)


def _fit_source(histogram: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Whole copies and further documents to take, for each length of one source."""
    histogram = histogram.sort_values("size")  # draws go by place
    lengths, counts = histogram["size"].to_numpy(np.int64), histogram["documents"].to_numpy(np.int64)
    target, total = float(histogram["target"].iloc[0]), int((lengths * counts).sum())
    copies = min(int(target / total + 1e-9), MOST_COPIES)
    rest = int(round(target - copies * total)) if copies < MOST_COPIES else 0
    histogram["copies"] = copies
    histogram["extra"] = fit_budget(lengths, counts, max(rest, 0), seed)
    return histogram[["source", "size", "copies", "extra"]]


def mix_sources(documents: DataFrame, seed: int = 13, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often the mix takes each document.

    ``size`` counts the words between white space of the whole text, 0 for a null text. Reruns
    agree: documents of a source and size are chosen by a draw on ``seed`` and ``doc_id``. Texts
    without words fill no budget and are never taken.
    """
    return _mix_sizes(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), seed, weights)


def word_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _mix_sizes(sizes: DataFrame, seed: int, weights: tuple[int, ...]) -> DataFrame:
    """``sizes`` (``doc_id, source, size`` and others) with ``source_size, target, copies``."""
    kept = sizes.columns
    sizes = materialize(sizes)
    targets = materialize(source_targets(sizes, weights))
    histogram = sizes.where(F.col("size") > 0).groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    # one row per source and length, so a group is bounded by the number of different lengths
    t = targets.withColumnRenamed("source", "_source")
    plan = (histogram.join(t, F.col("source").eqNullSafe(F.col("_source"))).select("source", "size", "documents", "target")
                     .groupBy("source").applyInPandas(lambda rows: _fit_source(rows, seed), "source string, size long, copies int, extra long"))
    plan = materialize(plan)
    # a document's place among those of its source and length, from one sort of all documents
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    placed = materialize(with_global_position(sizes, order, name="place"))
    first = placed.groupBy("source", "size").agg(F.min("place").alias("first"))
    groups = (first.alias("f").join(plan.alias("p"), F.col("f.source").eqNullSafe(F.col("p.source"))
                                    & (F.col("f.size") == F.col("p.size")), "left")
                   .join(t, F.col("f.source").eqNullSafe(F.col("_source")))
                   .select(F.col("f.source").alias("_source"), F.col("f.size").alias("_size"), "first",
                           F.coalesce("copies", F.lit(0)).alias("whole"), F.coalesce("extra", F.lit(0)).alias("extra"),
                           "source_size", "target"))
    copies = F.col("whole") + (F.col("place") - F.col("first") < F.col("extra")).cast("int")
    return (placed.join(groups, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
                  .select(*kept, "source_size", "target", copies.alias("copies")))


def repeat_by_mix(documents: DataFrame, seed: int = 13, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``documents`` with each row as often as the mix takes it: not at all up to three times.

    Each row has its own number of copies, also where rows repeat an id. Rows are told apart by their
    place, so ``documents`` must be a stored table or another one that is read in the same order again.
    All columns stay as they are.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.monotonically_increasing_id().alias("place_read"))
    sizes = rows.select("row.doc_id", "row.source", word_count(F.col("row.text")).alias("size"), "place_read")
    copies = _mix_sizes(sizes, seed, weights).where("copies > 0").select("place_read", "copies")
    return rows.join(copies, "place_read").select("row", F.explode(F.expr("array_repeat(0, copies)"))).select("row.*")
