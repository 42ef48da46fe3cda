"""Toxicity scores from a classifier that is indifferent to which group a text mentions.

A logistic regression on the words of labelled documents and the beginnings of those words.
Texts that mention a group are paired with counterfactual copies in which the group's name is
swapped for another one of its kind or for a neutral word. Score changes between a text and its
copies are penalised while fitting, so naming a group does not make a text look toxic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from quarry.llm import logistic
from quarry.llm.labelled import labelled_sample
from quarry.llm.words import words
from quarry.session import materialize

# Names of groups by kind; the first word of each line is the neutral one.
GROUP_NAMES = [line.encode().split() for line in (
    "people women men girls boys females males",
    "person woman man girl boy female male",
    "believers muslims christians jews hindus buddhists sikhs atheists catholics protestants",
    "religious muslim christian jewish hindu buddhist sikh atheist catholic protestant islamic",
    "citizens immigrants refugees foreigners migrants natives",
    "local african asian european american mexican chinese indian arab latino hispanic",
    "human black white brown",
    "adult gay lesbian straight bisexual transgender queer heterosexual homosexual",
    "neighbour disabled blind deaf autistic elderly old young",
)]
NEUTRAL = {name: kind[0] for kind in GROUP_NAMES for name in kind}
NEXT = {name: kind[(i + 1) % len(kind)] for kind in GROUP_NAMES for i, name in enumerate(kind)}

# A beginning of this many bytes stands for the inflections and compounds of a word.
STEM_BYTES = 5
# Labelled documents used for fitting, at most.
SAMPLE_LIMIT = 20_000
# A feature is kept if toxic and other texts differ in using it by this many standard errors.
MIN_DIFFERENCE = 5.0
MIN_TEXTS = 8

SAMPLE_TYPE = StructType([StructField("features", ArrayType(LongType())),
                          StructField("gone", ArrayType(ArrayType(LongType()))),
                          StructField("new", ArrayType(ArrayType(LongType())))])


def features(text_words: list[bytes]) -> np.ndarray:
    """Sorted codes of the distinct words of a text and of their beginnings."""
    distinct = set(text_words)
    stems = {word[:STEM_BYTES] for word in distinct if len(word) >= STEM_BYTES}
    codes = list(map(xxhash.xxh3_64_intdigest, distinct))
    codes += [xxhash.xxh3_64_intdigest(stem, 1) for stem in stems]
    return np.unique(np.array(codes, np.uint64).view(np.int64))


def counterfactuals(text_words: list[bytes]) -> list[list[bytes]]:
    """The text with its group names swapped for others and for neutral words; none without names."""
    if NEXT.keys().isdisjoint(text_words):
        return []
    return [[swap.get(word, word) for word in text_words] for swap in (NEXT, NEUTRAL)]


@F.pandas_udf(SAMPLE_TYPE)
def _sample_features(texts: pd.Series) -> pd.DataFrame:
    """The features of each text, and those that each counterfactual copy loses and gains."""
    rows = []
    for text in texts:
        own = features(text_words := words(text))
        copies = [features(copy) for copy in counterfactuals(text_words)]
        rows.append((own, [np.setdiff1d(own, copy) for copy in copies], [np.setdiff1d(copy, own) for copy in copies]))
    return pd.DataFrame(rows, columns=SAMPLE_TYPE.names)


def _telling_features(sample: DataFrame, n_toxic: int, n_other: int) -> np.ndarray:
    """Codes used by clearly different shares of toxic and other texts, in order."""
    share = F.col("in_all") / (n_toxic + n_other)
    error = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other)) + 1e-9
    difference = F.col("in_toxic") / n_toxic - (F.col("in_all") - F.col("in_toxic")) / n_other
    counts = (sample.select(F.explode("features").alias("code"), "label").groupBy("code")
                    .agg(F.count(F.lit(1)).alias("in_all"), F.sum("label").alias("in_toxic")).where(F.col("in_all") >= MIN_TEXTS))
    telling = counts.where(F.abs(difference) > MIN_DIFFERENCE * error).select("code").toArrow()
    return np.sort(telling["code"].to_numpy())


def _only(names: np.ndarray, codes: Column) -> Column:
    """Lists of codes without those that aren't among ``names``."""

    @F.pandas_udf("array<long>")
    def keep(lists: pd.Series) -> pd.Series:
        return lists.map(lambda codes: codes[np.isin(codes, names)])

    return keep(codes)


def _rows(feature_lists: list[np.ndarray], names: np.ndarray, signs: list[np.ndarray] | None = None):
    columns, values, counts = [], [], []
    for i, codes in enumerate(feature_lists):
        known = np.isin(codes, names, assume_unique=signs is None)
        columns.append(np.searchsorted(names, codes[known]))
        values.append(signs[i][known] if signs else np.ones(known.sum()))
        counts.append(known.sum())
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return logistic.SparseRows(np.concatenate([[0], np.cumsum(counts)]).astype(int), join(columns, int),
                               join(values, float))


def fit_toxicity(sample: DataFrame, limit: int = SAMPLE_LIMIT, swap_penalty: float = 10.0,
                 ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature codes, their weights and the bias, from rows of ``text`` (bytes) and ``label``.

    At most ``limit`` rows are used. Only telling features reach the driver, as numbers, so long texts
    don't add to its memory. With labels of one kind only, no feature is kept and the score is that
    label's share.
    """
    sample = materialize(sample.select(_sample_features("text").alias("f"), "label").select("f.*", "label").limit(limit))
    n, n_toxic = (int(x or 0) for x in sample.agg(F.count(F.lit(1)), F.sum("label")).first())
    if not 0 < n_toxic < n:
        share = (n_toxic + 0.5) / (n + 1)
        return np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share)))
    names = _telling_features(sample, n_toxic, n - n_toxic)
    table = sample.select(_only(names, F.col("features")).alias("features"), "label").toArrow()
    swaps = sample.select(F.inline(F.arrays_zip("gone", "new"))).select(
        _only(names, F.col("gone")).alias("gone"), _only(names, F.col("new")).alias("new")).toArrow()
    arrays = lambda column: [np.asarray(codes.values, np.int64) for codes in column]
    gone, new = arrays(swaps["gone"]), arrays(swaps["new"])
    changes = [np.concatenate(pair) for pair in zip(gone, new)]
    signs = [np.repeat([-1.0, 1.0], [len(g), len(n)]) for g, n in zip(gone, new)]
    weights, bias = logistic.fit(_rows(arrays(table["features"]), names), np.asarray(table["label"].to_numpy(), float), len(names),
                                 ridge, unchanged=_rows(changes, names, signs), unchanged_weight=swap_penalty)
    return names, weights, bias


def toxicity_score(text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Probability from 0 to 1 that a whole text is toxic; a null text counts as empty."""
    names, weights, bias = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [weights[np.isin(names, features(words(t)), assume_unique=True)].sum() for t in texts]
        return pd.Series(logistic.sigmoid(np.asarray(sums, float) + bias))

    return score(text.cast("binary"))


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column,
                   limit: int = SAMPLE_LIMIT) -> DataFrame:
    """``documents`` with ``score`` (probability of being toxic) and ``predicted`` (1 from 0.5).

    The classifier learns from the labelled documents that meet ``training``, a condition on
    the ``doc_id`` of ``labels``, at most ``limit`` of them; every document is scored by its
    whole text. Columns named ``score`` or ``predicted`` are replaced.
    """
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", training, limit), limit)
    scored = documents.withColumn("score", toxicity_score(F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
