"""Numbers, enums, times and ids at the edges of what the jobs accept. All inputs are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.events import to_enum
from quarry.operators import events as ev
from quarry.operators.indexes import email_addresses
from quarry.operators.sessions import user_session_events, user_sessions
from quarry.operators.text import word_count
from quarry.plans import stream_jobs
from tests_support import log_rows


def test_profile_prices_keep_their_digits(spark):
    prices = {"1e-12": "0.000000000001", "0.00012345678912": "0.00012345678912", "5747": "5747.0",
              "12345678.5": "12345678.5", "1e7": "10000000.0", "-2.5e-5": "-0.000025", "1e400": None, "9995d": None}
    raw = log_rows(spark, [("u", "click features")]).crossJoin(
        spark.createDataFrame([(p,) for p in prices], "p string")).withColumn("price", F.col("p"))
    got = {r.value for r in ev.profile_pairs(raw).where("field = 'price'").collect()}
    assert got == {v for v in prices.values() if v}


def test_enums_ignore_case_only(spark):
    df = spark.createDataFrame([("new",), (" New ",)], "c string")
    assert [r[0] for r in df.select(to_enum(F.col("c"), ["New", "Used"])).collect()] == ["New", None]


def test_addresses_belong_to_the_latest_message(spark):
    line = "Message-ID: <1> From: a@x.test Message-ID: <2> To: b@x.test"
    got = {tuple(r) for r in email_addresses(spark.createDataFrame([(line,)], "line string")).collect()}
    assert got == {("<1>", "From", "a@x.test"), ("<2>", "To", "b@x.test")}


def test_paths_without_a_day_have_no_arrival_date(spark):
    raw = log_rows(spark, [("u", "click features")]).withColumn("source_file", F.lit("events.tsv"))
    assert ev.late_arrivals_by_file(raw).first().arrival_date is None


def test_streaming_jobs_read_tables_of_files_and_folders(spark, small_tables, tmp_path):
    lines = spark.read.parquet(f"{small_tables}/text_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/text_lines.parquet")
    want = sorted(map(tuple, word_count(lines).collect()))
    for tables in (small_tables, str(tmp_path)):
        assert sorted(map(tuple, stream_jobs.streaming_word_count(spark, tables).collect())) == want
