"""Stored sessions that grow by deliveries. All log lines are made up for the tests."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import normalise
from quarry.operators import session_store as st
from quarry.operators.events import parse_event_log
from quarry.operators.sessions import distinct_events, event_id, log_session_summaries
from quarry.plans.log_jobs import session_store_by_day
from quarry.schemas import EVENT_FIELDS
from tests_support import log_rows


def events(spark, *lines):
    return parse_event_log(log_rows(spark, [(u, e, "V1", f"2017-09-{t}:00.000000") for u, e, t in lines]))


def report(changed):
    return {r.user_id: (r.events_added, r.late_events, r.n_events, r.session_type) for r in changed.collect()}


def test_merges_add_only_new_events(spark):
    path = tempfile.mkdtemp(prefix="quarry-store-test-")
    store = st.SessionStore(spark, path)
    assert store.users().count() == 0 and store.events().count() == 0
    first = events(spark, ("a", "visit badges", "20 10:00"), ("a", "visit badges", "20 10:00"), ("b", "show badges", "20 11:00"))
    assert report(store.merge(first)) == {"a": (1, 0, 1, "visitor"), "b": (1, 0, 1, "shower")}
    assert report(store.merge(first)) == {}
    # one line of user a is late and one is delivered again; the store is opened anew
    more = events(spark, ("a", "visit badges", "20 10:00"), ("a", "click badges", "19 09:00"), ("a", "visit badges", "21 09:00"))
    store = st.SessionStore(spark, path)
    assert report(store.merge(more)) == {"a": (2, 1, 3, "clicker")}
    assert {r.user_id: r.n_events for r in store.users().collect()} == {"a": 3, "b": 1}


def test_failed_merge_leaves_the_store_as_it_was(spark, monkeypatch):
    store = st.SessionStore(spark, path := tempfile.mkdtemp(prefix="quarry-store-test-"))
    store.merge(events(spark, ("a", "visit badges", "20 10:00")))
    later = events(spark, ("a", "visit badges", "20 11:00"))
    monkeypatch.setattr(store.commits, "add", lambda *parts: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.merge(later)
    store = st.SessionStore(spark, path)
    assert store.events().count() == 1
    assert report(store.merge(later)) == {"a": (1, 0, 2, "visitor")}


def test_daily_merges_equal_a_full_rebuild(spark, small_tables):
    log = parse_event_log(spark.read.parquet(f"{small_tables}/event_log.parquet"))
    added, last = {}, {}
    for r in session_store_by_day(spark, small_tables).collect():
        added[r.user_id] = added.get(r.user_id, 0) + r.events_added
        last[r.user_id] = max(last.get(r.user_id, (0, "")), (r.events_after, r.session_type))
    want = {r.user_id: (r.n_events, r.session_type) for r in log_session_summaries(log).collect()}
    assert last == want and added == {user: n for user, (n, _) in want.items()}
    store = st.SessionStore(spark, tempfile.mkdtemp(prefix="quarry-store-test-"))
    store.merge(log.where("event_time < '2017-09-25'"))
    store.merge(log)
    columns = ["user_id", *EVENT_FIELDS]
    assert normalise(store.events().select(*columns).collect()) == normalise(distinct_events(log).select(*columns).collect())


def test_only_ids_of_stored_events_are_compared(spark):
    store = st.SessionStore(spark, tempfile.mkdtemp(prefix="quarry-store-test-"))
    store.merge(events(spark, ("a", "visit badges", "20 10:00")))
    plan = store.new_events(events(spark, ("a", "visit badges", "20 10:00")))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftAnti, \(id#\d+ = id#\d+\)", plan)


def test_event_ids_differ_where_events_do(spark):
    # made-up events that read alike when their fields are simply joined
    fields = {"features": [None, [], [""], [None], ["a", "b"], ["ab"], ["a", None]], "make": [None, "", "-", "1:a"], "price": [None, 1.5]}
    rows = [(c, m, f, p) for c in (None, "1:a") for m in fields["make"] for f in fields["features"] for p in fields["price"]]
    some = spark.createDataFrame(rows, "city string, make string, features array<string>, price double")
    rest = [F.lit(None).cast("string").alias(c) for c in ["user_id", *EVENT_FIELDS] if c not in some.columns]
    assert some.select("*", *rest).select(event_id().alias("id")).distinct().count() == len(rows)
    zeros = spark.createDataFrame([(0.0,), (-0.0,)], "price double").select(
        "price", F.array().cast("array<string>").alias("features"),
        *[F.lit("x").alias(c) for c in ["user_id", *EVENT_FIELDS] if c not in ("price", "features")])
    assert zeros.select(event_id()).distinct().count() == 1
