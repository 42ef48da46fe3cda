"""Streaming jobs run over a table folder: each reads its input table as a file stream,
processes everything available, and returns the maintained result table.

Progress, state and output live in a new run folder under ``spark.checkpoint.dir``.
Re-running :func:`resume` with the same run folder continues from the last committed input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry import streaming as st
from quarry.plans.log_jobs import PARSE_EVENT_LOG_SQL
from quarry.schemas import EVENT_LOG_SCHEMA
from quarry.session import scratch_path
from pyspark.sql.types import StringType, StructField, StructType

TEXT_SCHEMA = StructType([StructField("line", StringType())])
LOG_SCHEMA = StructType(EVENT_LOG_SCHEMA.fields + [StructField("source_file", StringType())])


@dataclass
class StreamRun:
    """Locations of one streaming job: its input folder, progress checkpoint and output table."""
    source: str
    checkpoint: str
    output: str
    max_files_per_batch: int | None = None


def new_run(spark: SparkSession, source: str, name: str) -> StreamRun:
    root = scratch_path(spark, name)
    return StreamRun(source=source, checkpoint=f"{root}/checkpoint", output=f"{root}/table")


def _file_stream(spark: SparkSession, run: StreamRun, schema: StructType) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if run.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", run.max_files_per_batch)
    return reader.parquet(run.source)


def _table_source(tables: str, name: str) -> str:
    """A path that a file stream takes for a table stored as one file or as a folder of files.

    A stream refuses the plain path of a single file but reads what a path with a wildcard finds.
    """
    return f"{tables.rstrip('/')}/{name}.parque[t]"


def run_word_count(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Process all available text files of ``run.source``; return the current word counts."""
    q = st.run_to_table(st.word_count_stream(_file_stream(spark, run, TEXT_SCHEMA)),
                        run.output, run.checkpoint)
    q.awaitTermination()
    return st.current_table(spark, run.output, ["word"], ["count"])


def run_field_profile(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Process all available log files of ``run.source``; return the current profile."""
    q = st.run_to_table(st.field_profile_stream(_file_stream(spark, run, LOG_SCHEMA)),
                        run.output, run.checkpoint)
    q.awaitTermination()
    return st.current_table(spark, run.output, ["field", "value"], ["count"])


def run_vin_activity(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Process all available log files; return per-vehicle activity from per-user state."""
    q = st.run_to_table(st.user_vin_state_stream(_file_stream(spark, run, LOG_SCHEMA)),
                        run.output, run.checkpoint)
    q.awaitTermination()
    state = st.current_table(spark, run.output, ["user_id"], st.jobs.USER_STATE_VALUES)
    return st.vin_activity_from_state(state)


def run_vehicle_catalog(spark: SparkSession, run: StreamRun, compact_after: int = 10) -> DataFrame:
    """Process all available log files; return the current record of every vehicle."""
    table = st.CompactedTable(spark, run.output, st.merge_vehicle_records, compact_after)
    table.add(st.vehicle_records(spark.createDataFrame([], LOG_SCHEMA)), -1)  # readable before any input arrives
    q = st.run_to_compacted_table(_file_stream(spark, run, LOG_SCHEMA), st.vehicle_records, table, run.checkpoint)
    q.awaitTermination()
    return st.vehicle_catalog(table.read())


def streaming_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts maintained by a stream over the corpus table's files."""
    return run_word_count(spark, new_run(spark, _table_source(tables, "text_lines"), "word-count"))


def streaming_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Field-value profile maintained by a stream over the click-log table's files."""
    return run_field_profile(spark, new_run(spark, _table_source(tables, "event_log"), "field-profile"))


def streaming_vin_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per-vehicle session activity maintained by a stream over the click-log table's files."""
    return run_vin_activity(spark, new_run(spark, _table_source(tables, "event_log"), "vin-activity"))


def streaming_vehicle_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """One current record per vehicle, kept by a stream over the click-log table's files in a compacted table."""
    return run_vehicle_catalog(spark, new_run(spark, _table_source(tables, "event_log"), "vehicle-catalog"), compact_after=1)


STREAMING_VEHICLE_CATALOG_SQL = """
WITH e AS (SELECT * FROM ({events}) WHERE vin IS NOT NULL)
SELECT vin, count(*) AS events, min(event_time) AS first_seen_at, max(event_time) AS last_seen_at, {latest}
FROM e GROUP BY vin
""".format(events=PARSE_EVENT_LOG_SQL, latest=", ".join(
    f"max({{'t': event_time, 'k': {key}, 'v': {column}}}) FILTER (WHERE {usable}).v AS {column}" for column, key, usable in [
        (c, f"encode({c})", f"{c} IS NOT NULL") for c in ("make", "model")] + [("year", "year", "year IS NOT NULL")]
    + [("trim", "encode(trim)", "trim IS NOT NULL"), ("price", "price", "price > 0"), ("mileage", "mileage", "mileage > 0")]))
