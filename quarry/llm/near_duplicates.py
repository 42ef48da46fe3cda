"""Classes of near-duplicate documents by order min-hash.

A text is a row of runs of five words (shingles), each told apart from its repeats by its
occurrence number. Many hash functions each pick the few smallest shingles and keep them in text
order. Two texts that agree on such a pick share most of their shingles in the same order. Texts
with a common pick are candidates; an alignment within a narrow band then decides. Classes are
the connected components of the aligned pairs.

Exact copies are one text here, so they cost nothing further. A pick that many texts share is
never expanded into all pairs: its texts are compared with the most typical of them, which joins
most copies at little cost. What these leaders cannot show is found at the end: two texts of
similarity 0.8 must share one of their rarest shingles, so texts of different classes that do are
aligned as well.
"""

from __future__ import annotations

import string
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from quarry.llm.words import mixed, shingles, word_hashes
from quarry.operators.graph import connected_components
from quarry.session import materialize

SHINGLE_WORDS = 5
PUNCTUATION = string.punctuation.encode()
SIMILARITY = 0.8

# Picks for every text: how many, and of how many shingles each. Two texts of similarity 0.8
# share a pick of six with a chance of a quarter, so all 32 fail in one case of ten thousand.
PICKS, PICKED = 32, 6
# Short texts also get picks of two shingles, as one edit changes a large part of them.
SHORT_SHINGLES, SHORT_PICKS, SHORT_PICKED = 24, 12, 2
# Hashes of candidate texts up to which they are sent to all tasks; more are joined by a shuffle.
BROADCAST_TEXTS = 500_000


def labelled_shingles(text: bytes) -> np.ndarray:
    """Shingles of a text in order; repeats of a shingle differ by their occurrence number.

    Words stand between white space. Case and the punctuation around a word do not count, but a
    mark that stands alone is a word.
    """
    text_words = [word.strip(PUNCTUATION) or word for word in text.lower().split()]
    found = shingles(word_hashes(text_words), SHINGLE_WORDS)
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    place = np.arange(len(found))
    starts = np.maximum.accumulate(np.where(np.append(True, ordered[1:] != ordered[:-1])[:len(found)], place, 0))
    occurrence = np.empty(len(found), np.uint64)
    occurrence[order] = place - starts
    return mixed(found + occurrence * np.uint64(0xD6E8FEB86659FD93))


def _multipliers(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2 ** 63, count, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


HASHES = _multipliers(PICKS, 1), _multipliers(SHORT_PICKS, 2)


def picks(text_shingles: np.ndarray) -> np.ndarray:
    """One key for each hash function: its smallest shingles in text order."""
    keys = []
    for hashes, size in ((HASHES[0], PICKED), (HASHES[1], SHORT_PICKED)):
        if size == SHORT_PICKED and len(text_shingles) > SHORT_SHINGLES or not len(text_shingles):
            continue
        size = min(size, len(text_shingles))
        smallest = np.argpartition(text_shingles * hashes, size - 1, axis=1)[:, :size]
        chosen = text_shingles[np.sort(smallest, axis=1)]
        key = hashes[:, 0].copy()
        for column in chosen.T:
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
        keys.append(key)
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles aligned in order as a share of all shingles of two texts; 0 if below ``least``.

    Repeats within a text count once, at their first place, so the longest alignment is the longest rising sequence
    of their places in the other text. At a similarity of ``least`` no aligned pair of places
    lies further apart than the number of shingles left over, which gives the band.
    """
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    band = (len(a) + len(b)) * (1 - least) / (1 + least)
    _, in_a, in_b = np.intersect1d(a, b, return_indices=True)
    close = np.abs(in_a - in_b) <= band
    places = in_b[close][np.argsort(in_a[close])]
    if len(places) < least / (1 + least) * (len(a) + len(b)) - 1e-9:
        return 0.0
    rising: list[int] = []
    if np.all(places[1:] > places[:-1]):
        aligned = len(places)
    else:
        for place in places.tolist():
            at = bisect_left(rising, place)
            rising[at:at + 1] = [place]
        aligned = len(rising)
    similarity = aligned / (len(a) + len(b) - aligned)
    return similarity if similarity >= least - 1e-12 else 0.0


SKETCH = StructType([StructField("shingles", LongType()), StructField("picks", ArrayType(LongType()))])


@F.pandas_udf(SKETCH)
def _sketches(texts: pd.Series) -> pd.DataFrame:
    found = [labelled_shingles(text) for text in texts]
    return pd.DataFrame({"shingles": [len(f) for f in found], "picks": [picks(f) for f in found]})


@F.pandas_udf(BinaryType())
def _packed_shingles(texts: pd.Series) -> pd.Series:
    """The shingles of each text as 32-bit values, to be split and hashed once for all alignments."""
    return pd.Series([(labelled_shingles(text) >> np.uint64(32)).astype("<u4").tobytes() for text in texts], dtype=object)


@F.pandas_udf(ArrayType(IntegerType()))
def _different_shingles(packed: pd.Series) -> pd.Series:
    return pd.Series([np.unique(np.frombuffer(x, "<i4")) for x in packed], dtype=object)


@F.pandas_udf(DoubleType())
def _similarities(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([aligned_similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) for x, y in zip(a, b)], dtype=float)


def _leader_pairs(members: DataFrame) -> DataFrame:
    """``a, b, weight``: texts with the leaders of their picks, and how typical each leader is.

    The leader of a pick is its most typical text, that whose picks the most texts share. In a
    group of edited copies this is the text nearest to what they were made from, so it is alike to
    most of them, and it leads nearly all picks of the group. Leaders are found by a combining
    aggregate, so a pick that very many texts share is never gathered.
    """
    typical = materialize(members.groupBy("node").agg(F.struct(F.sum("texts").alias("texts"), "node").alias("weight")))
    members = members.join(typical, "node")
    leaders = members.groupBy("pick").agg(F.max(F.struct("weight", "shingles")).alias("leader"))
    near = ((F.least("shingles", "leader.shingles") >= SIMILARITY * F.greatest("shingles", "leader.shingles"))
            & (F.col("weight") < F.col("leader.weight")))
    return (members.join(leaders, "pick").where(near)
                   .groupBy(F.col("node").alias("a"), F.col("leader.weight.node").alias("b"))
                   .agg(F.first("leader.weight").alias("weight")))


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """``node, shingles, shingle, after``: the rarest shingles of each text, one of which any near copy shares.

    All texts order their shingles alike, by the number of texts that have them. A near copy shares
    at least ``SIMILARITY`` of a text's shingles, so not all of these can come after the ones kept.
    ``after`` counts the shingle itself and those that follow it. Shingles of a single text only
    take up places.
    """
    found = materialize(texts.select("node", (F.length("packed") / 4).cast("long").alias("shingles"),
                                     _different_shingles("packed").alias("different")))
    rows = found.select("node", F.explode("different").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    ordered = (rows.join(shared, "shingle").groupBy("node")
                   .agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("ordered")))
    kept = F.size("ordered") - F.ceil(F.col("shingles") * SIMILARITY - 1e-6) + 1
    return (ordered.join(found.select("node", "shingles"), "node").where(kept > 0)
                   .select("node", "shingles", F.size("ordered").alias("size"),
                           F.posexplode(F.slice("ordered", F.lit(1), kept.cast("int"))).alias("place", "rare"))
                   .select("node", "shingles", "rare.shingle", (F.col("size") - F.col("place")).alias("after")))


def _rare_pairs(rare: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of texts of different classes that share a rare shingle and may reach ``SIMILARITY``."""
    rare = rare.join(classes, "node")
    mixed_classes = rare.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rare = materialize(rare.join(mixed_classes.select("shingle"), "shingle"))
    a, b = (rare.select("shingle", *(F.col(name).alias(f"{name}_{side}") for name in ("node", "class", "shingles", "after")))
            for side in "ab")
    least = SIMILARITY / (1 + SIMILARITY) * (F.col("shingles_a") + F.col("shingles_b")) - 1e-6
    near = ((F.col("class_a") < F.col("class_b")) & (F.least("after_a", "after_b") >= least)
            & (F.least("shingles_a", "shingles_b") >= SIMILARITY * F.greatest("shingles_a", "shingles_b")))
    return (a.join(b, "shingle").where(near)
             .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``node, class``: the hash of each text that may have near duplicates, and that of its class.

    ``node`` is ``xxhash64`` of the whole text. Texts that are not listed are alone in their class.
    """
    texts = documents.select(F.xxhash64("text").alias("node"), F.col("text").cast("binary").alias("text"))
    sketches = materialize(texts.select("node", _sketches("text").alias("s")).select("node", "s.*"))
    members = (sketches.groupBy("node").agg(F.first("shingles").alias("shingles"), F.first("picks").alias("picks"))
                       .select("node", "shingles", F.explode("picks").alias("pick")))
    shared = members.groupBy("pick").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    members = materialize(members.join(shared, "pick"))
    candidates = materialize(members.select("node").distinct())
    few = candidates.count() <= BROADCAST_TEXTS
    texts = materialize(texts.join(F.broadcast(candidates) if few else candidates, "node")
                             .groupBy("node").agg(F.first("text").alias("text"))
                             .select("node", _packed_shingles("text").alias("packed")))

    def align(pairs: DataFrame) -> DataFrame:
        first, second = (texts.select(F.col("node").alias(side), F.col("packed").alias(f"packed_{side}")) for side in "ab")
        alike = _similarities("packed_a", "packed_b") > 0
        return materialize(pairs.join(first, "a").join(second, "b").select(*pairs.columns, alike.alias("alike")))

    led = align(_leader_pairs(members))
    leaders = led.where("alike").groupBy(F.col("a").alias("node")).agg(F.max("weight")["node"].alias("class"))
    classes = materialize(candidates.join(leaders, "node", "left").select("node", F.coalesce("class", "node").alias("class")))
    tested = led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = align(_rare_pairs(_rare_shingles(texts), classes).join(tested, ["a", "b"], "left_anti"))
    merged = connected_components(led.union(rest.withColumn("weight", F.lit(None)).select(*led.columns)).where("alike"))
    return (candidates.join(merged.withColumnRenamed("component", "class"), "node", "left")
                      .select("node", F.coalesce("class", "node").alias("class")))


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, copies``: each document with the smallest id of its class and the class's size.

    Exact copies and texts whose aligned runs of five words reach a similarity of 0.8 share a
    class, as do texts linked by others. A null text counts as empty; texts without words are
    only alike if they are equal. ``class_id`` is null if all
    ids of a class are null.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    classes = near_duplicate_classes(documents)
    rows = documents.select("doc_id", F.xxhash64("text").alias("node"))
    rows = rows.join(classes, "node", "left").select("doc_id", F.coalesce("class", "node").alias("class"))
    rows = materialize(rows)
    sizes = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies"))
    return rows.join(sizes, "class").select("doc_id", "class_id", "copies")


def keep_one_of_each_class(documents: DataFrame) -> DataFrame:
    """``documents`` without the near duplicates of a kept document.

    Of each class one text stays, that of the smallest hash, in one row; rows of equal text are
    told apart by their place in the table. Columns and their order stay as they are.
    """
    node = F.xxhash64(F.coalesce("text", F.lit("")))
    classes = near_duplicate_classes(documents.select(F.coalesce("text", F.lit("")).alias("text")))
    dropped = classes.where(F.col("class") != F.col("node")).select(F.col("node").alias("_node"))
    rows = documents.select(F.struct(*documents.columns).alias("_row"), node.alias("_node"),
                            F.monotonically_increasing_id().alias("_place"))
    first = rows.groupBy("_node").agg(F.min("_place").alias("_place")).join(dropped, "_node", "left_anti")
    return rows.join(first, ["_node", "_place"]).select("_row.*")
