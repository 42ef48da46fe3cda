"""Click-log validation, typing, profiling and reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import events as ev
from quarry.schemas import EVENT_LOG_FIELDS

# A made-up log line: user, event, time, city, vin, then vehicle fields and features.
BASE = ["u1", "click dealer phone", "2017-09-26 16:08:11.000000", "Wake Forest", "V1", "used", "2012", "Make",
        "Model", "LX", "pickup", "crew cab", "5747", "1000", "t", "Heated Seats:Sunroof:"]


def log(spark, rows):
    data = [tuple(r) + ("dt=2017-09-26/events-0000.tsv",) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in EVENT_LOG_FIELDS + ["source_file"]))


def line(**changes):
    row = dict(zip(EVENT_LOG_FIELDS, BASE))
    row.update(changes)
    return [row[c] for c in EVENT_LOG_FIELDS]


def test_typing(spark):
    r = ev.parse_event_log(log(spark, [line()])).first()
    assert (r.event_type, r.event_subtype, r.city, r.condition) == ("CLICK", "DEALER_PHONE", "Wake Forest", "Used")
    assert (r.year, r.price, r.mileage, r.body_style, r.cab_style) == (2012, 5747.0, 1000, "Pickup", "Crew")
    assert r.free_carfax_report is True and r.features == ["Heated Seats", "Sunroof"]
    assert str(r.event_time) == "2017-09-26 16:08:11"


def test_defaults_and_nulls(spark):
    r = ev.parse_event_log(log(spark, [line(city="null", condition="", body_style="Roadster", cab_style="",
                                             features="", price="", free_carfax_report="")])).first()
    assert (r.city, r.condition, r.body_style, r.cab_style, r.price) == (None, "Used", None, None, None)
    assert r.features == [] and r.free_carfax_report is False


def test_quarantine_reasons_in_order(spark):
    rows = [line(user_id=""), line(event="hover price"), line(event="visit"), line(event_time=""),
            line(year="n/a"), line(price="12995.0"), line(mileage="1.5"), line(user_id=None, event="x")]
    reasons = [r.reason for r in ev.event_log_quarantine(log(spark, rows)).collect()]
    assert reasons == ["missing_user", "unknown_event", "bad_time", "bad_number", "bad_number", "missing_user"]


def test_parse_plus_quarantine_is_input(spark, odd_tables):
    raw = spark.read.parquet(f"{odd_tables}/event_log.parquet")
    assert ev.parse_event_log(raw).count() + ev.event_log_quarantine(raw).count() == raw.count()


def test_raise_mode_fails(spark):
    import pytest
    with pytest.raises(Exception, match="malformed click-log line"):
        ev.parse_event_log(log(spark, [line(), line(user_id="")]), on_error="raise").collect()


def test_short_events_keep_raw_text(spark):
    rows = ev.short_events(log(spark, [line(event="Show Badge Detail"), line(event="visit"),
                                      line(user_id="")])).collect()
    assert [(r.event_type, r.event_subtype, r.city) for r in rows] == \
        [("show", "badge detail", "Wake Forest"), ("visit", "", "Wake Forest")]


def test_field_profile_rendering(spark):
    rows = [line(), line(event="show badge detail", price="12196968", year="", features="")]
    got = {(r.field, r.value): r["count"] for r in ev.field_value_profile(log(spark, rows)).collect()}
    assert got[("price", "5747.0")] == 1 and got[("price", "12196968.0")] == 1
    assert got[("event_type", "click")] == 1 and got[("event_subtype", "dealer phone")] == 1
    assert got[("free_carfax_report", "true")] == 2 and got[("features", "Sunroof")] == 1
    assert got[("year", "2012")] == 1 and ("year", "") not in got


def test_quality_report_shape(spark, odd_tables):
    raw = spark.read.parquet(f"{odd_tables}/event_log.parquet")
    rep = ev.event_log_quality_report(raw).orderBy("position").collect()
    assert [r.column_name for r in rep] == EVENT_LOG_FIELDS + ["source_file"]
    n = raw.count()
    assert all(r.rows == n for r in rep)
    city = [r for r in rep if r.column_name == "city"][0]
    assert city.nulls == raw.filter(F.col("city").isNull()).count()
    assert city.distinct_values == raw.filter(F.col("city").isNotNull()).select("city").distinct().count()
