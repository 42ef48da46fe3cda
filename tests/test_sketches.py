"""Approximate aggregates against exact answers computed by brute force."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators import sketches
from quarry.operators import sessions as ss


def test_bottom_k_exact_when_small(spark):
    df = spark.createDataFrame([(f"w{i % 900}",) for i in range(5000)], "word string").repartition(6)
    assert sketches.bottom_k_distinct(df, "word").first()[0] == 900


def test_bottom_k_within_bound(spark):
    n = 60_000
    df = spark.range(0, 3 * n).select((F.col("id") % n).cast("string").alias("word"))
    est = sketches.bottom_k_distinct(df, "word", k=4096).first()[0]
    assert abs(est - n) <= 0.05 * n
    again = sketches.bottom_k_distinct(df.repartition(3), "word", k=4096).first()[0]
    assert again == est


def test_heavy_hitters_guarantees(spark, small_tables):
    lines = spark.read.parquet(f"{small_tables}/text_lines.parquet")
    words = lines.select(F.explode(tokens(F.col("line"))).alias("word")).select(F.lower("word").alias("word"))
    exact = collections.Counter(r.word for r in words.collect())
    n = sum(exact.values())
    got = {r.word: (r.count_estimate, r.rank) for r in sketches.heavy_hitters(words.repartition(4), k=500).collect()}
    margin = n / 501
    for w, c in exact.items():
        if c >= 0.001 * n and c - margin >= (0.001 - 1 / 501) * n:
            assert w in got
    for w, (est, _) in got.items():
        assert exact[w] >= est >= exact[w] - margin
    ranks = sorted(r for _, r in got.values())
    assert ranks == list(range(1, len(got) + 1))


def test_approx_distinct_users_close(spark, tables):
    short = spark.read.parquet(f"{tables}/event_log.parquet").filter(F.coalesce("user_id", F.lit("")) != "")
    est = {r.city: r.users_estimate for r in sketches.approx_distinct_by_group(short, ["city"], "user_id",
                                                                                  name="users_estimate").collect()}
    exact = {r.city: r.n for r in short.groupBy("city").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and (lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1)


def test_session_length_quantiles(spark, tables):
    recs = spark.read.parquet(f"{tables}/session_records.parquet")
    lengths = collections.defaultdict(list)
    for r in ss.session_types(recs).collect():
        lengths[r.session_type].append(r.n_events)
    for r in ss.session_length_quantiles(recs).collect():
        assert r.sessions == len(lengths[r.session_type])
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(lengths[r.session_type], q, v)


def test_distinct_words_on_corpus(spark, tables):
    from quarry.plans import analytics_jobs, text_jobs
    est = analytics_jobs.approx_distinct_words(spark, tables).first()[0]
    exact = text_jobs.text_counters(spark, tables).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact
    if exact < sketches.BOTTOM_K:
        assert est == exact


def test_top_words_on_corpus(spark, tables):
    from quarry.plans import analytics_jobs
    lines = spark.read.parquet(f"{tables}/text_lines.parquet")
    words = lines.select(F.explode(tokens(F.col("line"))).alias("w")).select(F.lower("w").alias("word"))
    exact = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    n = sum(exact.values())
    got = {r.word: r.count_estimate for r in analytics_jobs.approx_top_words(spark, tables).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0005 * n and abs(exact[w] - c) <= 0.0005 * n for w, c in got.items())
