"""Named jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each job takes ``(spark, tables)``, where ``tables`` is a folder of ``{name}.parquet`` tables,
and runs over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_codec
from quarry.llm.centroid_clusters import cluster_vectors
from quarry.llm.html_text import extract_main_text
from quarry.llm.labelled import checksum_remainder
from quarry.llm.license_notices import find_license_notices
from quarry.llm.near_duplicates import group_near_duplicates
from quarry.llm.private_data import KINDS, count_of_kind, find_private_data, span_list
from quarry.llm.quality import score_quality
from quarry.llm.sentencepiece_codec import encode_documents
from quarry.llm.source_mix import mix_sources
from quarry.llm.term_search import top_by_terms
from quarry.llm.toxicity import score_toxicity
from quarry.llm.vector_codes import nearest_vectors
from quarry.sources.readers import read_table


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every page and its length in characters."""
    pages = extract_main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out for measuring."""
    held_out = checksum_remainder(F.col("doc_id"), 5) == 0
    scored = score_toxicity(read_table(spark, tables, "documents").select("doc_id", "text"),
                            read_table(spark, tables, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for measuring."""
    held_out = checksum_remainder(F.col("doc_id"), 4) == 2
    scored = score_quality(read_table(spark, tables, "documents").select("doc_id", "text"),
                           read_table(spark, tables, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, found through one-bit codes."""
    return nearest_vectors(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def embedding_top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 highest whole-number inner products of every fiftieth embedding, by exhaustive search."""
    return top_by_terms(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding in one of 40 clusters, which start from vectors drawn by a hash of their ids."""
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(read_table(spark, tables, "embeddings"), drawn, k=40, rounds=5)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = find_license_notices(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "license.n_words", F.col("license.n_phrases").alias("n_base"), "license.first_word",
        "license.last_word", F.array_join("license.phrase_labels", ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"), "license.score")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mix_sources(read_table(spark, tables, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = encode_documents(read_table(spark, tables, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", F.col("encoded.n_ids").alias("n_tokens"),
                          F.sha2("encoded.ids", 256).alias("ids_sha256"),
                          F.sha2("encoded.decoded", 256).alias("decoded_sha256"))


def document_byte_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level token ids of every document and the bytes they decode to, as digests."""
    encoded = byte_codec.encode_documents(read_table(spark, tables, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", F.size("encoded.ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("encoded.ids", ","), 256).alias("ids_sha256"),
                          F.sha2("encoded.decoded", 256).alias("decoded_sha256"))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the class of its exact and near copies."""
    return group_near_duplicates(read_table(spark, tables, "documents").select("doc_id", "text"))


def document_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts of the known forms, and all spans."""
    found = find_private_data(read_table(spark, tables, "documents").select("doc_id", "text"))
    counts = [count_of_kind(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
