"""Readers. Every reader takes one path, several paths or a comma-separated list of paths,
and passes a fixed schema so nothing is inferred."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.schemas import (EVENT_LOG_SCHEMA, IMPRESSION_SCHEMA, LISTING_FIELDS,
                            SESSION_RECORD_SCHEMA)

# Spark's built-in Avro file format, addressed by class name so it loads without the
# short-name registration of the external module.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def split_paths(paths: str | Iterable[str]) -> list[str]:
    """Normalise one path, an iterable of paths or a comma-separated list to a list."""
    if isinstance(paths, str):
        return [p.strip() for p in paths.split(",") if p.strip()]
    out: list[str] = []
    for p in paths:
        out.extend(split_paths(p))
    return out


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{folder}/{name}.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read text files as documents: one row per line, ``doc_id`` and ``line``.

    ``doc_id`` is unique per line, so equal lines stay separate documents.
    """
    return (spark.read.text(split_paths(paths))
            .select(F.monotonically_increasing_id().alias("doc_id"), F.col("value").alias("line")))


def read_event_log(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read the headerless tab-separated click log with its fixed 16-column schema.

    There is no quoting; each line is split on tabs and fields are taken by position, so
    cities with spaces stay whole and empty fields stay empty text. Short lines give nulls
    for their missing trailing fields. ``source_file`` is the path of the delivering file.
    """
    lines = spark.read.text(split_paths(paths)).select(
        F.split(F.col("value"), "\t", -1).alias("_f"), F.col("_metadata.file_path").alias("source_file"))
    return lines.select(*[F.get("_f", i).alias(name) for i, name in enumerate(EVENT_LOG_SCHEMA.fieldNames())],
                        "source_file")


def read_impressions(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read headerless ``vin, impression_type, n`` CSV as text columns.

    ``n`` stays text so malformed counts can be quarantined rather than silently nulled.
    Surrounding white space is kept, so `` VDP`` is not ``VDP``.
    """
    return (spark.read.schema(IMPRESSION_SCHEMA)
            .option("header", "false").option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(split_paths(paths)))


def read_listings(spark: SparkSession, paths: str | Iterable[str], view: str | None = None) -> DataFrame:
    """Read the listing CSV export (with a header) as text columns; optionally register a view."""
    df = (spark.read.option("header", "true").option("inferSchema", "false").option("nullValue", "null")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(split_paths(paths)))
    df = df.select(*[F.col(c).cast("string") for c in LISTING_FIELDS if c in df.columns])
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_session_records(spark: SparkSession, paths: str | Iterable[str], fmt: str = "avro") -> DataFrame:
    """Read key/value session records (``key``, ``value`` struct) from Avro or Parquet files."""
    reader = spark.read.schema(SESSION_RECORD_SCHEMA)
    if fmt == "avro":
        return reader.format(AVRO).load(split_paths(paths))
    return reader.format(fmt).load(split_paths(paths))


def read_city_buckets(spark: SparkSession, path: str) -> DataFrame:
    """``bucket, position, line``: the lines of city-hashed outputs with their 0-based places in each output.

    Lines are numbered where they are read. The sizes of the pieces before, one row per piece of a
    file, turn the numbers into places, so no output is read by a single task.
    """
    lines = spark.read.text(path).select(
        F.col("bucket").cast("int").alias("bucket"), F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("number"))
    earlier = Window.partitionBy("bucket").orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("bucket", "file", "start").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")) \
                  .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return (lines.join(F.broadcast(pieces), ["bucket", "file", "start"])
                 .select("bucket", (F.col("number") - F.col("first") + F.col("before")).alias("position"), "line"))
