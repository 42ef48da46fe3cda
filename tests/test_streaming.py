"""Streaming jobs: restarts neither lose nor repeat input, and results equal batch jobs."""

from __future__ import annotations

import tempfile

from conftest import normalise
from quarry.operators import events as ev
from quarry.operators import text
from quarry.plans import stream_jobs as sj


def _copy_files(src_folder, dst_folder, names):
    import os
    import shutil
    os.makedirs(dst_folder, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src_folder, n), os.path.join(dst_folder, n))


def _parquet_names(folder):
    import os
    return sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))


def test_word_count_survives_restart(spark, small_tables):
    lines = spark.read.parquet(f"{small_tables}/text_lines.parquet").select("line")
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    lines.repartition(4).write.parquet(f"{root}/staged")
    names = _parquet_names(f"{root}/staged")
    run = sj.StreamRun(source=f"{root}/landing", checkpoint=f"{root}/ckpt", output=f"{root}/out",
                       max_files_per_batch=1)
    _copy_files(f"{root}/staged", run.source, names[:2])
    first = sj.run_word_count(spark, run)
    assert first.count() > 0
    _copy_files(f"{root}/staged", run.source, names[2:])
    final = sj.run_word_count(spark, run)
    assert normalise(final.collect()) == normalise(text.word_count(lines).collect())


def test_field_profile_stream_equals_batch(spark, odd_tables):
    raw = spark.read.parquet(f"{odd_tables}/event_log.parquet")
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    raw.repartition(3).write.parquet(f"{root}/landing")
    run = sj.StreamRun(source=f"{root}/landing", checkpoint=f"{root}/ckpt", output=f"{root}/out")
    got = sj.run_field_profile(spark, run)
    assert normalise(got.collect()) == normalise(ev.field_value_profile(raw).collect())


def test_vin_activity_late_lines_move_credit(spark, small_tables):
    from tests_support import log_rows
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    run = sj.StreamRun(source=f"{root}/landing", checkpoint=f"{root}/ckpt", output=f"{root}/out")
    early = log_rows(spark, [("u1", "click features", "V2", "2017-09-26 10:00:00.000000")])
    early.coalesce(1).write.parquet(f"{root}/part1")
    _copy_files(f"{root}/part1", run.source, _parquet_names(f"{root}/part1"))
    got = {r.vin: r.unique_users for r in sj.run_vin_activity(spark, run).collect()}
    assert got == {"V2": 1}
    late = log_rows(spark, [("u1", "visit badges", "V1", "2017-09-25 10:00:00.000000")])
    late.coalesce(1).write.parquet(f"{root}/part2")
    _copy_files(f"{root}/part2", run.source, _parquet_names(f"{root}/part2"))
    got = {r.vin: (r.unique_users, dict(r.clicks)) for r in sj.run_vin_activity(spark, run).collect()}
    assert got == {"V1": (1, {"FEATURES": 1})}


def test_field_profile_stopped_mid_stream_resumes_exactly(spark, small_tables):
    from quarry import streaming as st
    raw = spark.read.parquet(f"{small_tables}/event_log.parquet")
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    raw.repartition(4).write.parquet(f"{root}/staged")
    names = _parquet_names(f"{root}/staged")
    run = sj.StreamRun(source=f"{root}/landing", checkpoint=f"{root}/ckpt", output=f"{root}/out",
                       max_files_per_batch=1)
    _copy_files(f"{root}/staged", run.source, names[:3])
    stream = st.field_profile_stream(sj._file_stream(spark, run, sj.LOG_SCHEMA))
    query = st.run_to_table(stream, run.output, run.checkpoint, available_now=False, processing_time="1 second")
    for _ in range(120):
        if any(p["numInputRows"] > 0 for p in query.recentProgress):
            break
        query.awaitTermination(1)
    query.stop()
    _copy_files(f"{root}/staged", run.source, names[3:])
    final = sj.run_field_profile(spark, run)
    assert normalise(final.collect()) == normalise(ev.field_value_profile(raw).collect())


def test_vehicle_catalog_survives_stops_in_any_order_of_arrival(spark, small_tables, monkeypatch):
    import pytest
    from quarry.streaming import CompactedTable
    raw = spark.read.parquet(f"{small_tables}/event_log.parquet")
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    raw.repartition(5).write.parquet(f"{root}/staged")
    names = _parquet_names(f"{root}/staged")
    run = sj.StreamRun(source=f"{root}/landing", checkpoint=f"{root}/ckpt", output=f"{root}/out", max_files_per_batch=1)
    _copy_files(f"{root}/staged", run.source, names[3:])
    assert sj.run_vehicle_catalog(spark, run, compact_after=2).count() > 0
    _copy_files(f"{root}/staged", run.source, names[:3])
    # the query stops after a new base is written but before it is listed
    with monkeypatch.context() as patched:
        patched.setattr(CompactedTable, "compact", lambda self: self.read().write.parquet(self.commits.new_folder("base")) or 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            sj.run_vehicle_catalog(spark, run, compact_after=2)
    final = sj.run_vehicle_catalog(spark, run, compact_after=2)
    whole = sj.st.vehicle_catalog(sj.st.vehicle_records(raw))
    assert normalise(final.collect()) == normalise(whole.collect())
    empty = sj.StreamRun(source=f"{root}/staged", checkpoint=f"{root}/ckpt2", output=f"{root}/out2")
    table = CompactedTable(spark, empty.output, sj.st.merge_vehicle_records)
    table.add(sj.st.vehicle_records(raw.limit(0)), -1)
    assert table.read().count() == 0
