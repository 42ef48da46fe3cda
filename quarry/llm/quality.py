"""Quality scores learned from preferences between documents.

A Bradley-Terry model: the chance that one document is preferred to another is the logistic
function of the difference of their scores, and a score is a weighted sum of features of the
text's shape. Every labelled document takes part: each good one is preferred to each other one.
The score that separates the labelled documents best becomes the threshold.

All those pairs are never made. Documents of one label with nearly equal scores differ from any
other document by nearly the same amount, so sums over such groups stand for their pairs. Each
step towards the best weights needs these sums once, added up where the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.llm import logistic
from quarry.llm.labelled import chosen_labels
from quarry.llm.words import words
from quarry.session import materialize

# Scores are grouped in steps of this size up to this far from 0, where the chance hardly changes.
SCORE_STEP = 0.25
SCORE_RANGE = 50.0
# Weight of the squared weights in the loss, which keeps them finite when labels separate fully.
RIDGE = 1e-4
MOST_STEPS = 40
# The score that stands for the threshold.
KEEP_FROM = 0.7

# Characters whose share of the text is a feature.
MARKS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#$%&*+=@^~", b"/<>[\\]_{|}", b".,:;",
         b"\"'()-", b"\n", b" \t"]


def text_shape(text: bytes | None) -> list[float]:
    """Features of a text's form: shares of kinds of characters and of repeated words, sizes."""
    text = text or b""
    text_words = words(text)
    size, n = max(len(text), 1), max(len(text_words), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [np.sqrt(counts[list(marks)].sum() / size) for marks in MARKS]
    lengths = sum(map(len, text_words))
    return [*shares, len(set(text_words)) / n ** 0.9, sum(map(eq, text_words, text_words[1:])) / n,
            lengths / n / 10, np.log1p(len(text_words)) / 10, float(len(text_words) < 3)]


@F.pandas_udf(ArrayType(DoubleType()))
def _shapes(texts: pd.Series) -> pd.Series:
    return pd.Series([text_shape(text) for text in texts])


def _best_cut(scores: np.ndarray, good: np.ndarray, poor: np.ndarray) -> float:
    """The value between two of the ascending ``scores`` that separates the labels with the fewest
    errors in each; ``good`` and ``poor`` count the documents at each score."""
    if len(scores) < 2:
        return float(scores[0])
    errors = (np.cumsum(good) / good.sum() + 1 - np.cumsum(poor) / poor.sum())[:-1]
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    widest = best[np.argmax(scores[best + 1] - scores[best])]
    return float(scores[widest] + scores[widest + 1]) / 2


def _score_groups(rows: DataFrame, centre: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> dict[bool, np.ndarray]:
    """Per label, the sums over each group of nearly equal scores: the matrices of ``u * u'``, where
    ``u`` is 1 followed by a document's scaled features."""
    width = len(weights) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            good = batch["good"].to_numpy(zero_copy_only=False)
            scaled = (batch["shape"].flatten().to_numpy().reshape(len(good), -1) - centre) / spread
            groups = np.floor(np.clip(scaled @ weights, -SCORE_RANGE, SCORE_RANGE) / SCORE_STEP).astype(int) * 2 + good
            extended = np.hstack([np.ones((len(good), 1)), scaled])
            for group in np.unique(groups):
                members = extended[groups == group]
                found[group] = found.get(group, 0) + members.T @ members
        if found:
            cells = np.tile(np.arange(width * width), len(found))
            yield pa.record_batch([pa.array(np.repeat(list(found), width * width)), pa.array(cells),
                                   pa.array(np.concatenate([m.ravel() for m in found.values()]))], ["group", "cell", "value"])

    table = (rows.mapInArrow(sums, "group long, cell long, value double").groupBy("group", "cell")
                 .agg(F.sum("value").alias("value")).orderBy("group", "cell").toArrow())
    matrices = table["value"].to_numpy().reshape(-1, width, width)
    good = table["group"].to_numpy()[::width * width] % 2 == 1
    return {label: matrices[good == label] for label in (True, False)}


def _preference_loss(groups: dict[bool, np.ndarray], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The mean logistic loss over all pairs of a good and another document, its gradient and its curvature."""
    good, poor = groups[True], groups[False]
    n_good, n_poor = good[:, 0, 0], poor[:, 0, 0]
    sum_good, sum_poor = good[:, 0, 1:], poor[:, 0, 1:]
    lead = (sum_good @ weights / n_good)[:, None] - sum_poor @ weights / n_poor
    wrong = logistic.sigmoid(-lead)
    unsure = wrong * (1 - wrong)
    pairs = n_good.sum() * n_poor.sum()
    loss = n_good @ np.logaddexp(0, -lead) @ n_poor / pairs + RIDGE * weights @ weights / 2
    gradient = ((wrong.T @ n_good) @ sum_poor - (wrong @ n_poor) @ sum_good) / pairs + RIDGE * weights
    mixed = sum_good.T @ unsure @ sum_poor
    curvature = (np.tensordot(unsure @ n_poor, good[:, 1:, 1:], 1) + np.tensordot(unsure.T @ n_good, poor[:, 1:, 1:], 1)
                 - mixed - mixed.T) / pairs + RIDGE * np.eye(len(weights))
    return loss, gradient, curvature


def fit_quality(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Feature weights and the score threshold, from all rows of ``shape`` (see :func:`text_shape`) and ``label``.

    Only sums over groups of documents reach the driver. Without documents of both labels there are
    no preferences: all weights are zero and every document passes.
    """
    width = len(text_shape(b""))
    rows = materialize(labelled.select("shape", (F.col("label") > 0.5).alias("good")))
    weights = np.zeros(width)
    groups = _score_groups(rows, weights, np.ones(width), weights)
    if not len(groups[True]) or not len(groups[False]):
        return weights, 0.0
    everything = groups[True].sum(axis=0) + groups[False].sum(axis=0)
    centre = everything[0, 1:] / everything[0, 0]
    spread = np.sqrt(np.maximum(np.diag(everything)[1:] / everything[0, 0] - centre ** 2, 0)) + 1e-6
    least, start, move = np.inf, weights, np.zeros(width)
    for _ in range(MOST_STEPS):
        loss, gradient, curvature = _preference_loss(_score_groups(rows, centre, spread, start + move), start + move)
        if loss > 1.01 * least:  # too far
            move = move / 2
            continue
        least, start = loss, start + move
        move = -np.linalg.solve(curvature, gradient)
        if -gradient @ move < 0.01 * loss:  # twice what this last step gains
            start = start + move
            break
    # sums of the same rows in another order differ in their last digits, which reruns must not show
    weights = np.round(start / spread, 6)
    score = sum((F.col("shape")[i] * float(weight) for i, weight in enumerate(weights)), F.lit(0.0))
    middle = float(centre @ weights)
    near = F.round(F.least(F.greatest(score, F.lit(middle - SCORE_RANGE)), F.lit(middle + SCORE_RANGE)), 3)
    counts = (rows.groupBy(near.alias("score")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor"))
                  .orderBy("score").toArrow())
    return weights, _best_cut(*(counts[name].to_numpy() for name in ("score", "good", "poor")))


def quality_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Score from 0 to 1 of a whole text, ``KEEP_FROM`` at the threshold; a null text counts as empty."""
    weights, threshold = model
    shift = np.log(KEEP_FROM / (1 - KEEP_FROM))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        shapes = np.array([text_shape(text) for text in texts], float).reshape(len(texts), len(weights))
        return pd.Series(logistic.sigmoid(shapes @ weights - threshold + shift + 1e-9))

    return score(text.cast("binary"))


def score_quality(documents: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``documents`` with ``score`` (higher: better) and ``predicted`` (1 from ``KEEP_FROM``).

    The model learns from all labelled documents that meet ``training``, a condition on the
    ``doc_id`` of ``labels``; every document is scored by its whole text. Columns named ``score``
    or ``predicted`` are replaced.
    """
    # features are taken before the join, so no text is shuffled
    shapes = documents.select("doc_id", _shapes(F.col("text").cast("binary")).alias("shape"))
    model = fit_quality(shapes.join(chosen_labels(labels, "quality", training), "doc_id"))
    scored = documents.withColumn("score", quality_score(F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
