"""Session typing, sampling, statistics and city sessions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarry.operators import sessions as ss
from quarry.schemas import EVENT_FIELDS, SESSION_RECORD_SCHEMA


def ev(kind: str, vin: str = "V1", time: str = "2017-09-26 16:08:11.000000"):
    t, s = kind.split(" ", 1)
    e = {f: None for f in EVENT_FIELDS}
    e.update(event_type=t.upper(), event_subtype=s.upper().replace(" ", "_"), event_time=time, vin=vin,
             features=[])
    return e


def records(spark, sessions: dict[str, list[dict]]):
    rows = [(k, {"user_id": k, "events": v}) for k, v in sessions.items()]
    return spark.createDataFrame(rows, SESSION_RECORD_SCHEMA)


CASES = {
    "a": (["edit contact form", "click features"], "submitter", False),
    "b": (["edit features", "visit contact form"], "visitor", False),
    "c": (["click features", "show badge detail"], "clicker", False),
    "d": (["display alternative", "visit contact form"], "shower", True),
    "e": (["show badge detail", "edit features"], "shower", False),
    "f": (["show contact form"], "shower", False),
    "g": (["edit features"], "other", False),
    "h": ([], "other", False),
    "i": (["click features"] * 99, "clicker", False),
    "j": (["click features"] * 100, "other", False),
}


def test_session_types(spark):
    recs = records(spark, {k: [ev(x) for x in v[0]] for k, v in CASES.items()})
    got = {r.user_id: r.session_type for r in ss.session_types(recs).collect()}
    assert got == {k: v[1] for k, v in CASES.items()}


def test_passive_showers_differ_from_showers(spark):
    rows = []
    for k, (events, _, passive) in CASES.items():
        for i, e in enumerate(events[:3]):
            t, s = e.split(" ", 1)
            rows.append((k, "Austin", t, s, f"2017-09-26 16:08:1{i}.000000", "V1"))
    short = spark.createDataFrame(rows, "user_id string, city string, event_type string, event_subtype string, "
                                        "event_time string, vin string")
    got = {r.user_id: r.passive for r in ss.passive_shower_flags(short).collect()}
    assert got == {k: v[2] for k, v in CASES.items() if v[0]}


def test_rollup_example(spark):
    recs = records(spark, {"u1": [ev("visit badges")] * 3, "u2": [ev("visit features")]})
    rows = ss.subtype_stats_rollup(ss.record_summaries(recs)).collect()
    assert len(rows) == 26
    got = {(r.session_type, r.event_subtype): (r.session_count, r.total_count, r.sum_of_squares, r.mean, r.variance)
           for r in rows}
    for t in ["visitor", "any"]:
        assert got[(t, "BADGES")] == (2, 3, 9, 1.5, 2.25)
        assert got[(t, "FEATURES")] == (2, 1, 1, 0.5, 0.25)
        assert got[(t, "any")] == (2, 2, 2, 1.0, 0.0)
        assert got[(t, "PHOTO_MODAL")] == (2, 0, 0, 0.0, 0.0)


def test_any_rows_add_up(spark, tables):
    recs = spark.read.parquet(f"{tables}/session_records.parquet")
    rows = ss.subtype_stats_rollup(ss.record_summaries(recs)).collect()
    by = {}
    for r in rows:
        by.setdefault(r.event_subtype, {})[r.session_type] = r
    for sub, types in by.items():
        typed = [v for k, v in types.items() if k != "any"]
        assert types["any"].session_count == sum(v.session_count for v in typed)
        assert types["any"].total_count == sum(v.total_count for v in typed)
        assert types["any"].sum_of_squares == sum(v.sum_of_squares for v in typed)


def test_category_counters_add_up_and_match_sample(spark, tables):
    recs = spark.read.parquet(f"{tables}/session_records.parquet")
    counters = {r.session_type: r for r in ss.session_category_counters(recs).collect()}
    assert sum(r.total for r in counters.values()) == recs.count()
    kept = {r.session_type: r["count"] for r in
            ss.classify_and_sample_sessions(recs).groupBy("session_type").count().collect()}
    for t, r in counters.items():
        assert r.written + r.rejected == r.total
        assert kept.get(t, 0) == r.written
        if t not in ("clicker", "shower"):
            assert r.rejected == 0
    for t, rate in ss.CATEGORY_KEEP_RATES.items():
        n = counters[t].total
        assert abs(counters[t].written - rate * n) <= 4 * math.sqrt(rate * (1 - rate) * n) + 1


def test_city_sampling_bounds_and_counters(spark, tables):
    from quarry.operators.events import short_events
    short = short_events(spark.read.parquet(f"{tables}/event_log.parquet"))
    kept = ss.city_sessions_bucketed(short)
    c = ss.city_session_counters(short).first()
    p = c.showers
    assert abs((p - c.showers_dropped) - 0.1 * p) <= 4 * math.sqrt(0.09 * p) + 1
    assert kept.count() == c.sessions - c.showers_dropped
    assert kept.agg(F.sum(F.size("events"))).first()[0] == c.events_after
    again = ss.city_sessions_bucketed(short.repartition(5))
    assert sorted(r.user_id + str(r.city) for r in kept.collect()) == \
        sorted(r.user_id + str(r.city) for r in again.collect())


def test_city_sessions_sorted_with_ties(spark):
    rows = [("u", "c", "visit", "b", "2017-09-26 10:00:00.000000", "V2"),
            ("u", "c", "click", "a", "2017-09-26 10:00:00.000000", None),
            ("u", "c", "visit", "b", "2017-09-25 10:00:00.000000", "V1"),
            ("u", None, "visit", "b", "2017-09-25 10:00:00.000000", "V1"),
            ("u", "null", "visit", "b", "2017-09-25 10:00:00.000000", "V1")]
    short = spark.createDataFrame(rows, "user_id string, city string, event_type string, event_subtype string, "
                                        "event_time string, vin string")
    got = {r.city: [(e.event_type, e.vin) for e in r.events] for r in ss.city_sessions(short).collect()}
    assert got["c"] == [("visit", "V1"), ("click", None), ("visit", "V2")]
    assert set(got) == {"c", None, "null"}


def test_city_session_line_format(spark):
    rows = [("u", "Ocala", "visit", "badges", "2017-09-26 10:00:00.000000", "V1")]
    short = spark.createDataFrame(rows, "user_id string, city string, event_type string, event_subtype string, "
                                        "event_time string, vin string")
    line = ss.city_sessions(short).select(ss.city_session_line(ss.city_sessions(short))).first()[0]
    assert line == "((u,Ocala),[<visit:badges,2017-09-26 10:00:00.000000,V1>])"


def test_log_session_types_count_distinct_events(spark):
    from quarry.operators.events import parse_event_log
    from tests_support import log_rows
    raw = log_rows(spark, [("u1", "click features"), ("u1", "click features"), ("u2", "visit badges")])
    summaries = ss.log_session_summaries(parse_event_log(raw))
    got = {r.session_type: (r.sessions, r.events) for r in ss.session_type_counts(summaries).collect()}
    assert got == {"clicker": (1, 1), "visitor": (1, 1)}


def test_flat_city_session_events_match_arrays(spark, odd_tables):
    from quarry.operators.events import short_events
    short = short_events(spark.read.parquet(f"{odd_tables}/event_log.parquet"))
    arrays = ss.city_sessions(short).select("user_id", "city", F.posexplode("events").alias("position", "e")) \
        .select("user_id", "city", F.col("position").cast("int"), "e.*")
    flat = ss.city_session_events(short)
    key = ["user_id", "city", "position"]
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted(map(tuple, arrays.select(*flat.columns).collect()),
                                                                  key=repr)
    assert flat.count() == flat.select(*key).distinct().count()


def test_classify_flag_sample_sort_helpers(spark):
    recs = records(spark, {k: [ev(x) for x in v[0]] for k, v in CASES.items()})
    sessions = ss.flag_oversized(ss.classify_sessions(ss.record_sessions(recs)))
    got = {r.user_id: (r.session_type, r.oversized) for r in sessions.collect()}
    assert got["j"] == ("other", True) and got["i"] == ("clicker", False)
    kept = ss.sample_by_category(sessions, {"clicker": 0.0}).collect()
    assert {r.user_id for r in kept} == set(CASES) - {"c", "i"}


def test_distinct_city_sessions(spark):
    rows = [("u", "c", "visit", "b", "2017-09-26 10:00:00.000000", "V1")] * 3
    short = spark.createDataFrame(rows, "user_id string, city string, event_type string, event_subtype string, "
                                        "event_time string, vin string")
    assert len(ss.city_sessions(short).first().events) == 3
    assert len(ss.city_sessions(short, distinct=True).first().events) == 1


def test_flat_user_session_events_match_arrays(spark, odd_tables):
    from quarry.operators.events import parse_event_log
    events = parse_event_log(spark.read.parquet(f"{odd_tables}/event_log.parquet"))
    arrays = ss.user_sessions(events).select("user_id", F.posexplode("events").alias("position", "e")) \
        .select("user_id", F.col("position").cast("int"), "e.vin", "e.event_type", "e.event_subtype")
    flat = ss.user_session_events(events).select("user_id", "position", "vin", "event_type", "event_subtype")
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted(map(tuple, arrays.collect()), key=repr)


def test_user_sessions_orders_and_record_chain(spark, small_tables):
    import tempfile
    from quarry.operators.events import parse_event_log
    from quarry.sources import readers, writers
    from tests_support import log_rows
    raw = log_rows(spark, [("u1", "visit badges", "V1", "2017-09-26 10:00:00.000000"),
                           ("u1", "click features", "V2", "2017-09-26 11:00:00.000000"),
                           ("u1", "click features", "V2", "2017-09-26 11:00:00.000000")])
    events = parse_event_log(raw)
    by_time = ss.user_sessions(events).first().events
    assert [(e.event_type, e.vin) for e in by_time] == [("VISIT", "V1"), ("CLICK", "V2")]
    by_record = ss.user_sessions(events, order="record").first().events
    assert [e.event_type for e in by_record] == ["CLICK", "VISIT"]
    assert by_time[0].event_time == "2017-09-26 10:00:00.000000"
    full = parse_event_log(spark.read.parquet(f"{small_tables}/event_log.parquet"))
    folder = tempfile.mkdtemp(prefix="quarry-chain-test-")
    writers.write_session_records(ss.as_session_records(ss.user_sessions(full)), f"{folder}/sessions")
    back = readers.read_session_records(spark, f"{folder}/sessions")
    typed = {r.user_id: r.session_type for r in ss.session_types(back).collect()}
    flat = {r.user_id: r.session_type for r in ss.log_session_summaries(full).collect()}
    assert typed == flat
