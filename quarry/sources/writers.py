"""Writers of text, CSV and Avro outputs.

Each writer keeps the line structure of the job it serves: ``key<TAB>value`` lines sorted
by key within each file, JSON values, tuple lines, city-hashed outputs and single-file
reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sessions import sort_sessions
from quarry.operators.vehicles import sort_report
from quarry.schemas import SESSION_RECORD_AVRO_SCHEMA
from quarry.session import materialize
from quarry.sources.readers import AVRO


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_of(*cols: str) -> Column:
    """A JSON object of the named columns, nulls written as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def write_kv_text(df: DataFrame, key: str | Column, value: str | Column, path: str,
                  mode: str = "error") -> None:
    """Write ``key<TAB>value`` lines, sorted by key within each output file."""
    (df.select(_col(key).cast("string").alias("_k"), _col(value).cast("string").alias("_v"))
       .sortWithinPartitions("_k")
       .select(F.concat_ws("\t", "_k", "_v").alias("value"))
       .write.mode(mode).text(path))


def write_json_text(df: DataFrame, key_cols: list[str], value_cols: list[str], path: str,
                    mode: str = "error") -> None:
    """Write ``key<TAB>{json}`` lines; a key of several columns is itself written as JSON."""
    key = F.col(key_cols[0]).cast("string") if len(key_cols) == 1 else json_of(*key_cols)
    write_kv_text(df, key, json_of(*value_cols), path, mode)


def write_tuple_text(df: DataFrame, line: Column, order: list[str | Column] | None, path: str,
                     single_file: bool = False, mode: str = "error") -> None:
    """Write one pre-rendered tuple line per row, e.g. ``(word,count)``.

    With ``order`` and ``single_file`` the lines land in one file in that order (for small
    reports); otherwise each file is sorted by ``order``.
    """
    out = df.select(line.alias("value"), *[_col(o).alias(f"_o{i}") for i, o in enumerate(order or [])])
    keys = [f"_o{i}" for i in range(len(order or []))]
    if single_file:
        out = out.repartition(1)
    if keys:
        out = out.sortWithinPartitions(*keys)
    out.select("value").write.mode(mode).text(path)


def write_city_buckets(df: DataFrame, path: str, line: Column, files: int | None = None, mode: str = "error") -> None:
    """Write sessions into city-hashed outputs, the folders ``bucket=k`` of the column ``bucket``.

    All sessions of a city share a bucket. Each output is sorted by user id as text, then city: its
    files, taken in name order, are one sorted sequence. A large output is written by several tasks;
    ``files`` sets the number of tasks for all outputs together.
    """
    # dealing out ranges reads the rows twice, so they are computed once before
    rows = materialize(df.select("bucket", "user_id", "city", line.alias("value")))
    sort_sessions(rows, ["bucket"], files).select("bucket", "value").write.mode(mode).partitionBy("bucket").text(path)


def write_single_csv(df: DataFrame, order: list[str], path: str, mode: str = "error") -> None:
    """Write a (small) report as one headerless CSV file sorted by ``order``."""
    sort_report(df, order).coalesce(1).write.mode(mode).option("header", "false").csv(path)


def write_session_records(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write key/value session records as Avro with enum-typed event type and subtype."""
    (df.select("key", "value").write.mode(mode).format(AVRO)
       .option("avroSchema", SESSION_RECORD_AVRO_SCHEMA).save(path))


def write_by_category(df: DataFrame, path: str, category: str = "session_type",
                      mode: str = "error") -> None:
    """Route key/value session records to one Avro output folder per category, in one pass."""
    (df.select("key", "value", category).write.mode(mode).format(AVRO)
       .option("avroSchema", SESSION_RECORD_AVRO_SCHEMA)
       .partitionBy(category).save(path))


def write_index_segments(segments: DataFrame, path: str) -> None:
    """Write an index cut into ``word, segment`` rows as Parquet, in that order within and across files.

    The order lets a reader of one word skip all other files and blocks by their value ranges.
    """
    (segments.repartitionByRange("word", "segment").sortWithinPartitions("word", "segment").write.parquet(path))
