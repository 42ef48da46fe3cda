"""Readers and writers, checked by writing to a new folder and reading back."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from conftest import normalise
from quarry.operators import sessions as ss
from quarry.schemas import EVENT_LOG_FIELDS
from quarry.sources import readers, writers


def scratch():
    return tempfile.mkdtemp(prefix="quarry-io-test-")


def test_event_log_tsv_round_trip(spark, odd_tables):
    raw = spark.read.parquet(f"{odd_tables}/event_log.parquet").filter(F.col("event").isNotNull())
    folder = scratch()
    lines = raw.select(F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in EVENT_LOG_FIELDS]))
    lines.write.text(f"{folder}/a")
    back = readers.read_event_log(spark, [f"{folder}/a"])
    assert back.count() == raw.count()
    want = raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EVENT_LOG_FIELDS])
    got = back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EVENT_LOG_FIELDS])
    assert normalise(got.collect()) == normalise(want.collect())
    assert back.filter(F.col("source_file").isNull()).count() == 0


def test_paths_as_list_or_comma_text(spark):
    folder = scratch()
    spark.createDataFrame([("a b",), ("a",)], "value string").write.text(f"{folder}/one")
    spark.createDataFrame([("c",)], "value string").write.text(f"{folder}/two")
    assert readers.read_lines(spark, f"{folder}/one,{folder}/two").count() == 3
    assert readers.read_lines(spark, [f"{folder}/one", f"{folder}/two"]).count() == 3


def test_impressions_and_listings_csv(spark):
    folder = scratch()
    # made-up impression and listing rows, including a blank count and a padded price
    with open(f"{folder}/imp.csv", "w") as f:
        f.write("V1,SRP,4\nV1, VDP,\nV2,srp,7.5\n")
    imp = readers.read_impressions(spark, f"{folder}/imp.csv").collect()
    assert [tuple(r) for r in imp] == [("V1", "SRP", "4"), ("V1", " VDP", None), ("V2", "srp", "7.5")]
    with open(f"{folder}/listings.csv", "w") as f:
        f.write("vin,event,event_time,year,make,model,trim,price,mileage\nV1,visit badges,t,2012,M,X,LX, 9995,0\n")
    lst = readers.read_listings(spark, f"{folder}/listings.csv", view="listings_view")
    assert lst.first().price == " 9995"
    assert spark.sql("SELECT count(*) FROM listings_view").first()[0] == 1


def test_session_records_avro_round_trip(spark, small_tables):
    recs = spark.read.parquet(f"{small_tables}/session_records.parquet")
    folder = scratch()
    writers.write_session_records(recs, f"{folder}/avro")
    back = readers.read_session_records(spark, f"{folder}/avro")
    assert normalise(back.collect()) == normalise(recs.collect())


def test_write_by_category(spark, small_tables):
    recs = spark.read.parquet(f"{small_tables}/session_records.parquet")
    kept = ss.classify_and_sample_sessions(recs)
    folder = scratch()
    writers.write_by_category(kept, f"{folder}/out")
    back = readers.read_session_records(spark, f"{folder}/out")
    assert back.count() == kept.count()
    assert {os.path.basename(p) for p in glob.glob(f"{folder}/out/session_type=*")} <= \
        {f"session_type={t}" for t in ["submitter", "clicker", "shower", "visitor", "other"]}


def test_kv_text_sorted_per_file(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "word string, count long")
    folder = scratch()
    writers.write_kv_text(df.coalesce(1), "word", "count", f"{folder}/kv")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{folder}/kv/part-*")))
    assert text == "a\t1\nb\t2\nc\t3\n"


def test_city_buckets_one_file_per_bucket(spark, small_tables):
    from quarry.operators.events import short_events
    short = short_events(spark.read.parquet(f"{small_tables}/event_log.parquet"))
    sessions = ss.city_sessions_bucketed(short)
    folder = scratch()
    writers.write_city_buckets(sessions, f"{folder}/b", ss.city_session_line(sessions))
    total = 0
    for d in glob.glob(f"{folder}/b/bucket=*"):
        parts = glob.glob(f"{d}/part-*")
        assert len(parts) == 1
        lines = open(parts[0]).read().splitlines()
        keys = [line[2:].split("),[", 1)[0] for line in lines]
        assert keys == sorted(keys) or len(keys) <= 1
        total += len(lines)
    assert total == sessions.count()


def test_single_csv_report(spark):
    df = spark.createDataFrame([("b", "x", 1), ("a", "y", 2), ("a", "x", 3)], "make string, model string, n int")
    folder = scratch()
    writers.write_single_csv(df, ["make", "model"], f"{folder}/r")
    parts = glob.glob(f"{folder}/r/part-*")
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == ["a,x,3", "a,y,2", "b,x,1"]


def test_event_log_keeps_empty_text_and_short_lines(spark):
    folder = scratch()
    # made-up log lines: one with empty fields, one short line without trailing fields
    with open(f"{folder}/log.tsv", "w") as f:
        f.write("u1\tvisit badges\t\tWake Forest\t\tUsed\t2012\tM\tX\t\tSedan\t\t5\t6\tt\t\nu2\tclick\n")
    rows = readers.read_event_log(spark, f"{folder}/log.tsv").collect()
    assert (rows[0].event_time, rows[0].city, rows[0].vin, rows[0].features) == ("", "Wake Forest", "", "")
    assert (rows[1].event, rows[1].event_time, rows[1].features) == ("click", None, None)


def test_tuple_text_in_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1)], "word string, count long")
    folder = scratch()
    line = F.format_string("(%s,%d)", F.col("word"), F.col("count"))
    writers.write_tuple_text(df, line, [F.col("word")], f"{folder}/t", single_file=True)
    parts = glob.glob(f"{folder}/t/part-*")
    assert len(parts) == 1 and open(parts[0]).read().splitlines() == ["(a,1)", "(b,2)"]


def test_json_text_with_record_key(spark):
    df = spark.createDataFrame([("visitor", "any", 2, None)], "session_type string, event_subtype string, n long, m double")
    folder = scratch()
    writers.write_json_text(df.coalesce(1), ["session_type", "event_subtype"], ["n", "m"], f"{folder}/j")
    text = "".join(open(p).read() for p in glob.glob(f"{folder}/j/part-*"))
    assert text == '{"session_type":"visitor","event_subtype":"any"}\t{"n":2,"m":null}\n'


def test_city_buckets_range_partitioned_stay_sorted(spark, small_tables):
    from quarry.operators.events import short_events
    short = short_events(spark.read.parquet(f"{small_tables}/event_log.parquet"))
    sessions = ss.city_sessions_bucketed(short)
    folder = scratch()
    writers.write_city_buckets(sessions, f"{folder}/b", ss.city_session_line(sessions), files=20)
    total = 0
    for d in glob.glob(f"{folder}/b/bucket=*"):
        keys = []
        for p in sorted(glob.glob(f"{d}/part-*")):
            rows = [r for r in open(p, encoding="utf-8").read().splitlines()]
            keys.extend(tuple(r[2:].split("),[", 1)[0].split(",", 1)) for r in rows)
        total += len(keys)
        assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))
    assert total == sessions.count()


def test_city_sessions_are_read_back_in_their_places(spark):
    """Sessions of a few users and cities, some with line breaks, nulls and empty names, made up for the test."""
    from quarry.sources import read_city_buckets
    cities = ["Ocala", "San\nTomé", "a\r\nb", None, "null", "", "Oakvale"]
    rows = [(user, city, "click", "badges", f"2017-09-2{i % 9} 10:00:00", "V1") for i in range(3) for user in ["u10", "u9", "ü", "u1"] for city in cities]
    short = spark.createDataFrame(rows, "user_id string, city string, event_type string, event_subtype string, event_time string, vin string")
    sessions = ss.city_sessions_bucketed(short)
    want = {}
    key = lambda r: (r.user_id.encode(), r.city is not None, (r.city or "").encode())
    for r in sorted(sessions.collect(), key=key):
        events = ", ".join(f"<{e.event_type}:{e.event_subtype},{e.event_time},{e.vin}>" for e in r.events)
        city = "null" if r.city is None else r.city.replace("\r", " ").replace("\n", " ")
        want.setdefault(r.bucket, []).append(f"(({r.user_id},{city}),[{events}])")
    for files in (None, 1, 17):
        folder = tempfile.mkdtemp(prefix="quarry-buckets-test-")
        writers.write_city_buckets(sessions, f"{folder}/b", ss.city_session_line(sessions), files)
        got = {}
        for r in read_city_buckets(spark, f"{folder}/b").orderBy("bucket", "position").collect():
            assert r.position == len(got.setdefault(r.bucket, []))
            got[r.bucket].append(r.line)
        assert got == want
