"""Global positions, running totals and positions within groups against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators.ranking import with_global_position, with_positions_within, with_running_totals


def test_global_position_and_running_totals(spark):
    words = ["b", "a", "ab", "B", "é", "ba", "", "zz"]
    df = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    ranked = with_global_position(df, [F.col("word")]).collect()
    order = sorted(words, key=lambda w: w.encode())
    assert {r.word: r.position for r in ranked} == {w: i + 1 for i, w in enumerate(order)}
    running = with_running_totals(df, [F.col("word")], sums=["n"], maxes=[]).collect()
    n_of = dict(zip(words, range(1, len(words) + 1)))
    acc, want = 0, {}
    for w in order:
        acc += n_of[w]
        want[w] = acc
    assert {r.word: r.n for r in running} == want


def test_words_with_one_prefix_spread_over_tasks(spark):
    df = spark.range(100_000).select(F.format_string("http%06d", F.pmod(F.col("id") * 7919, F.lit(100_000))).alias("word"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        ranked = with_global_position(df, [F.col("word")])
        assert ranked.where(F.col("position") != F.substring("word", 5, 6).cast("int") + 1).count() == 0
        assert ranked.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(merging, "true")


def test_positions_within_groups_with_many_copies(spark):
    rows = [("k1", "t1", "x")] * 2500 + [("k1", "t0", "y"), ("k1", "t2", "a"), (None, "t1", "z"), ("k2", None, "q")]
    rows += [("k1", "t1", "w")] * 3
    df = spark.createDataFrame(rows, "k string, t string, v string").repartition(4)
    out = with_positions_within(df, ["k"], [F.col("t").asc_nulls_first(), F.col("v")], F.col("t"),
                                copies_per_task=100).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append((r.position, r.t, r.v))
    for key, items in by_key.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(len(items)))
        want = sorted(((t, v) for k, t, v in rows if k == key), key=lambda x: ((x[0] is not None, x[0] or ""), x[1]))
        assert [(t, v) for _, t, v in items] == want


def test_positions_within_distinct_rows(spark):
    rows = [("k", f"t{i % 7}", f"v{i}") for i in range(50)] + [(None, "t1", "a")]
    df = spark.createDataFrame(rows, "k string, t string, v string")
    out = with_positions_within(df, ["k"], [F.col("t"), F.col("v")], F.col("t"), distinct_rows=True).collect()
    got = sorted((r.position, r.t, r.v) for r in out if r.k == "k")
    assert [(t, v) for _, t, v in got] == sorted((t, v) for k, t, v in rows if k == "k")
    assert [p for p, _, _ in got] == list(range(50))


def test_rows_are_shuffled_once_for_their_positions(spark):
    small = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(small)
    spark.conf.set(small, "-1")
    try:
        df = spark.range(100).select((F.col("id") % 7).alias("k"), "id", F.lit("wide").alias("text"))
        placed = with_positions_within(df, ["k"], [F.col("id")], F.floor(F.col("id") / 10), distinct_rows=True)
        plan = placed._jdf.queryExecution().executedPlan().toString()
        # the rows, the sizes of sub-buckets twice, and their sums
        assert plan.count("Exchange hashpartitioning") <= 4
        assert len(placed.collect()) == 100
    finally:
        spark.conf.set(small, before)
