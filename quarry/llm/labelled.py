"""Choosing the labelled documents that a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checksum_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's decimal text modulo ``parts``, for splits that every reader can repeat."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts))


def chosen_labels(labels: DataFrame, label: str, training: Column) -> DataFrame:
    """``doc_id`` and ``label`` of all labelled documents that meet ``training``, a condition on ``doc_id``.

    Null ids and labels are left out; of several labels for one id the largest counts.
    """
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & training)
                  .groupBy("doc_id").agg(F.max(label).cast("double").alias("label")))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, training: Column,
                    limit: int) -> DataFrame:
    """Texts of at most ``limit`` labelled documents: ``text`` as UTF-8 bytes and ``label``.

    ``training`` is a condition on the ``doc_id`` of ``labels``. Ids are taken in the order of
    a hash, so reruns choose the same ones. Only the chosen ids and labels, never more than
    ``limit`` rows, are sent to the tasks that read the texts, so no text is shuffled. Null ids
    and labels are left out; of several labels for one id the largest counts.
    """
    chosen = chosen_labels(labels, label, training).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
