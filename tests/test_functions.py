"""Column functions on small built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import (city_bucket, event_rest_words, event_subtype_enum, event_type_enum,
                              event_type_word, is_event_time, is_number, is_whole_number, java_string_hash,
                              or_default, split_list, to_enum, to_flag, to_number, tokens, uniform_draw)
from quarry.functions.text import term_counts


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_city_buckets_match_known_placements(spark):
    # city names with known output buckets of the six-way city split
    expected = {"null": 5, "Oakvale": 3, "Cedar Hollow": 4, "San Tomé": 1, "Norr Ålby": 3, "Ocala": 0,
                "Madison": 1, "Charlotte": 2, "Manassas": 3, "Belgrade": 4, None: 0, "": 0}
    df = one_col(spark, list(expected))
    got = {r.x: r.b for r in df.select("x", city_bucket(F.col("x")).alias("b")).collect()}
    assert got == expected


def test_java_string_hash_wraps_and_handles_surrogates(spark):
    def reference(s):
        h = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= 1 << 31 else h
    values = ["a", "Wake Forest", "x" * 40, "a\U0001F600b", "İlk"]
    df = one_col(spark, values)
    got = {r.x: r.h for r in df.select("x", java_string_hash(F.col("x")).alias("h")).collect()}
    assert got == {v: reference(v) for v in values}


def test_uniform_draw_is_reproducible_and_in_range(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = [r.u for r in df.select(uniform_draw(42, F.col("k")).alias("u")).collect()]
    b = [r.u for r in df.repartition(5).orderBy("k").select(uniform_draw(42, F.col("k")).alias("u")).collect()]
    assert all(0 <= u < 1 for u in a)
    assert sorted(a) == sorted(b)
    assert 0.45 < sum(a) / len(a) < 0.55
    c = [r.u for r in df.select(uniform_draw(7, F.col("k")).alias("u")).collect()]
    assert a != c


def test_event_parts_and_enums(spark):
    df = one_col(spark, ["click dealer phone", "Show Badge Detail", "visit", "hover price", None, "edit  features"])
    rows = df.select(event_type_word(F.col("x")).alias("t"), event_rest_words(F.col("x")).alias("r"),
                     event_type_enum(F.col("x")).alias("te"), event_subtype_enum(F.col("x")).alias("se")).collect()
    assert [tuple(r) for r in rows] == [
        ("click", "dealer phone", "CLICK", "DEALER_PHONE"), ("Show", "Badge Detail", "SHOW", "BADGE_DETAIL"),
        ("visit", "", "VISIT", None), ("hover", "price", None, None), (None, None, None, None),
        ("edit", " features", "EDIT", None)]


def test_number_time_and_list_checks(spark):
    df = one_col(spark, ["12995", "12995.0", "-1", "n/a", "", None, "1e3", " 9995", ".5"])
    rows = df.select(is_whole_number(F.col("x")).alias("w"), is_number(F.col("x")).alias("n"),
                     to_number(F.col("x"), "int").alias("i"), to_number(F.col("x")).alias("d")).collect()
    assert [r.w for r in rows] == [True, False, True, False, False, False, False, False, False]
    assert [r.n for r in rows] == [True, True, True, False, False, False, True, False, True]
    assert [r.i for r in rows][:3] == [12995, None, -1]
    times = one_col(spark, ["2017-09-26 16:08:11.000000", "2017-09-26 16:08:11", "2017-09-26", "", None,
                            "2017-13-40 10:00:00"])
    assert [r.t for r in times.select(is_event_time(F.col("x")).alias("t")).collect()] == \
        [True, True, False, False, False, False]
    lists = one_col(spark, ["a:b:", "", None, "::a"])
    assert [r.l for r in lists.select(split_list(F.col("x")).alias("l")).collect()] == [["a", "b"], [], [], ["a"]]


def test_enum_flag_default(spark):
    df = one_col(spark, ["used", " CPO ", "junk", None, "t"])
    rows = df.select(to_enum(F.col("x"), ["New", "Used", "CPO"]).alias("e"), to_flag(F.col("x")).alias("f"),
                     or_default(F.col("x"), "NONE").alias("d")).collect()
    assert [r.e for r in rows] == ["Used", None, None, None, None]
    assert [r.f for r in rows] == [False, False, False, False, True]
    assert [r.d for r in rows] == ["used", " CPO ", "junk", "NONE", "t"]


def test_tokens_and_term_counts(spark):
    df = one_col(spark, ["b a b\tc", "", "   "])
    rows = df.select(tokens(F.col("x")).alias("t"), term_counts(tokens(F.col("x"))).alias("c")).collect()
    assert rows[0].t == ["b", "a", "b", "c"]
    assert [(c.word, c.tf) for c in rows[0].c] == [("a", 1), ("b", 2), ("c", 1)]
    assert rows[1].c == [] and rows[2].c == []
