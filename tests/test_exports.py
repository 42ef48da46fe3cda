"""End-to-end runs from raw files to written outputs, with their counters."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.operators import events as ev
from quarry.operators import sessions as ss
from quarry.plans import exports
from quarry.schemas import EVENT_LOG_FIELDS, SESSION_TYPES
from quarry.sources import readers, writers


def scratch():
    return tempfile.mkdtemp(prefix="quarry-export-test-")


def read_lines(folder):
    out = []
    for p in sorted(glob.glob(f"{folder}/**/part-*", recursive=True)):
        out.extend(open(p, encoding="utf-8").read().splitlines())
    return out


def write_tsv(raw, folder):
    line = F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in EVENT_LOG_FIELDS])
    raw.select(line).write.text(folder)


def test_word_count_run(spark, small_tables):
    root = scratch()
    spark.read.parquet(f"{small_tables}/text_lines.parquet").select(F.col("line").alias("value")) \
        .repartition(2).write.text(f"{root}/in")
    counters = exports.run_word_count(spark, f"{root}/in", f"{root}/out")
    n_lines = spark.read.parquet(f"{small_tables}/text_lines.parquet").count()
    assert counters["input_lines"] == n_lines
    for p in glob.glob(f"{root}/out/part-*"):
        words = [x.split("\t")[0] for x in open(p, encoding="utf-8").read().splitlines()]
        assert words == sorted(words, key=lambda w: w.encode())


def test_sorted_word_count_lines(spark):
    root = scratch()
    spark.createDataFrame([("b a",), ("B a",)], "value string").write.text(f"{root}/in")
    exports.run_word_count_sorted(spark, f"{root}/in", f"{root}/out")
    assert read_lines(f"{root}/out") == ["(B,1)", "(a,2)", "(b,1)"]


def test_parse_and_profile_runs(spark, odd_tables):
    root = scratch()
    raw = spark.read.parquet(f"{odd_tables}/event_log.parquet").filter(F.col("event").isNotNull())
    write_tsv(raw, f"{root}/log")
    c = exports.run_parse_event_log(spark, f"{root}/log", f"{root}/typed", f"{root}/bad")
    assert c["lines"] == raw.count()
    assert c["malformed"] == spark.read.parquet(f"{root}/bad").count()
    assert spark.read.parquet(f"{root}/typed").count() + c["malformed"] == c["lines"]
    p = exports.run_field_value_profile(spark, f"{root}/log", f"{root}/profile")
    assert p["lines_read"] == raw.count()
    total = sum(int(x.rsplit("\t", 1)[1]) for x in read_lines(f"{root}/profile"))
    assert total == ev.profile_pairs(raw).count()


def test_city_session_run_counters(spark, small_tables):
    root = scratch()
    raw = spark.read.parquet(f"{small_tables}/event_log.parquet")
    write_tsv(raw, f"{root}/log")
    c = exports.run_city_sessions(spark, f"{root}/log", f"{root}/out")
    want = ss.city_session_counters(ev.short_events(raw.withColumn(
        "city", F.coalesce("city", F.lit(""))).withColumn("vin", F.coalesce("vin", F.lit(""))))).first()
    assert c["sessions"] == want.sessions and c["showers"] == want.showers
    lines = read_lines(f"{root}/out")
    assert len(lines) == c["sessions"] - c["showers_dropped"]
    assert all(x.startswith("((") for x in lines)
    assert len(glob.glob(f"{root}/out/bucket=*")) <= 6


def test_classify_and_sample_run(spark, small_tables):
    root = scratch()
    recs = spark.read.parquet(f"{small_tables}/session_records.parquet")
    writers.write_session_records(recs, f"{root}/in")
    c = exports.run_classify_and_sample(spark, f"{root}/in", f"{root}/out")
    assert c["written"] == ss.classify_and_sample_sessions(recs).count()
    assert c["read"] == c["written"] + c["rejected"] == recs.count()
    for r in ss.session_category_counters(recs).collect():
        got = [c[f"{r.session_type}_{name}"] for name in ("read", "written", "rejected", "oversized")]
        assert got == [r.total, r.written, r.rejected, r.oversized]
    exports.run_subtype_stats_rollup(spark, f"{root}/in", f"{root}/stats")
    lines = read_lines(f"{root}/stats")
    assert len(lines) == 65 and lines[0].startswith("{\"session_type\"")


def test_log_to_stored_sessions_to_samples(spark, small_tables):
    """The output of one run is the input of the next."""
    root = scratch()
    raw = spark.read.parquet(f"{small_tables}/event_log.parquet")
    write_tsv(raw, f"{root}/log")
    c = exports.run_user_sessions(spark, f"{root}/log", f"{root}/sessions", f"{root}/bad")
    assert c["lines"] == raw.count() and c["malformed"] == spark.read.parquet(f"{root}/bad").count() > 0
    summaries = ss.log_session_summaries(ev.parse_event_log(readers.read_event_log(spark, f"{root}/log")))
    want = summaries.groupBy("session_type").agg(F.count("*").alias("sessions"), F.sum("n_events").alias("events")).collect()
    assert (c["sessions"], c["events"]) == (sum(r.sessions for r in want), sum(r.events for r in want))
    sampled = exports.run_classify_and_sample(spark, f"{root}/sessions", f"{root}/sampled")
    assert {r.session_type: r.sessions for r in want} == {
        kind: sampled[f"{kind}_read"] for kind in SESSION_TYPES if sampled[f"{kind}_read"]}


def test_runs_leave_existing_outputs_alone(spark):
    root = scratch()
    spark.createDataFrame([("a b",)], "value string").write.text(f"{root}/in")
    exports.run_word_count(spark, f"{root}/in", f"{root}/out")
    with pytest.raises(AnalysisException):
        exports.run_word_count(spark, f"{root}/in", f"{root}/out")
    assert read_lines(f"{root}/out") == ["a\t1", "b\t1"]
