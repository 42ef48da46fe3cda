"""From raw documents to token ids: filter, drop near copies, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import keep_one_of_each_class
from quarry.llm.private_data import redact_private_data
from quarry.llm.quality import score_quality
from quarry.llm.sentencepiece_codec import encode_documents
from quarry.llm.source_mix import repeat_by_mix
from quarry.session import scratch_path
from quarry.sources.readers import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs.withColumn("kept", F.struct(*docs.columns)).select("doc_id", "text", "kept"),
                           read_table(spark, sf_dir, "labels"), F.lit(True))
    return scored.where(F.col("predicted") == 1).select("kept.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_class(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact_private_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_by_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    encoded = encode_documents(docs.select("doc_id", "source", "lang", "text"))
    return encoded.select("doc_id", "source", "lang", F.col("encoded.n_ids").alias("n_tokens"),
                          F.split("encoded.ids", " ").cast("array<int>").alias("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("personal data", redact),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
