"""Text statistics on small built corpora and their laws on the corpus tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators import text

# A made-up three-line corpus: mixed case, punctuation stuck to words, digits, a blank line.
LINES = ["The dog, the DOG.", "the dog 16", ""]


def corpus(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_word_count_keeps_case_and_punctuation(spark):
    got = as_dict(text.word_count(corpus(spark, LINES)), "word", "count")
    assert got == {"The": (1,), "dog,": (1,), "the": (2,), "DOG.": (1,), "dog": (1,), "16": (1,)}


def test_single_word_counts(spark):
    assert as_dict(text.word_count(corpus(spark, ["Yadayada"])), "word", "count") == {"Yadayada": (1,)}
    got = as_dict(text.word_count(corpus(spark, ["Yadayada", "Yadayada Yadayada"])), "word", "count")
    assert got == {"Yadayada": (3,)}


def test_word_line_stats_cleans_and_uses_containing_lines_only(spark):
    got = as_dict(text.word_line_stats(corpus(spark, LINES)), "word", "document_count", "mean", "variance")
    assert got["the"] == (2, 1.5, 0.25)
    assert got["dog"] == (2, 1.5, 0.25)
    assert got["6"] == (1, 1.0, 0.0)


def test_word_stats_full_per_word(spark):
    got = as_dict(text.word_stats_full(corpus(spark, LINES)), "word",
                  "total_count", "sum_of_squares", "document_count", "min", "max")
    assert got["the"] == (3, 5, 2, 1, 2)
    for w in ["16", "dog", "dog,", "dog."]:
        assert got[w] == (1, 1, 1, 1, 1)


def test_word_stats_running_last_row(spark):
    rows = text.word_stats_running(corpus(spark, LINES)).orderBy("word").collect()
    last = rows[-1]
    assert last["word"] == "the"
    assert (last["total_count"], last["sum_of_squares"], last["document_count"], last["min"], last["max"]) == \
        (7, 9, 6, 1, 2)


def test_text_counters(spark):
    r = text.text_counters(corpus(spark, LINES)).first()
    assert (r["input_lines"], r["words"], r["distinct_words"]) == (3, 7, 6)


def test_tokens_split_only_on_listed_whitespace(spark):
    # made-up line with tabs, a form feed, a non-breaking space and non-ASCII words
    df = corpus(spark, ["a\tb\fc d  straße\r\nİlk", "   "])
    words = [r["word"] for r in text.line_tokens(df).orderBy("position").collect()]
    assert words == ["a", "b", "c d", "straße", "İlk"]


def test_written_tokens_hold_each_line_once(spark, tmp_path):
    # made-up lines of random words, 2 MB in all, which only a dictionary can keep small
    draw = random.Random(4)
    lines = corpus(spark, [" ".join(f"{draw.getrandbits(36):09x}" for _ in range(1000)) for _ in range(200)])
    text.line_tokens(lines).write.parquet(path := str(tmp_path / "tokens"))
    assert spark.read.parquet(path).count() == 200_000
    assert sum(file.stat().st_size for file in (tmp_path / "tokens").glob("*.parquet")) < 8_000_000


def test_sorted_positions_are_byte_order(spark):
    df = corpus(spark, ["alpha Zeta éclair beta", "Zeta"])
    rows = text.word_count_sorted(df).orderBy("position").collect()
    assert [r["word"] for r in rows] == ["Zeta", "alpha", "beta", "éclair"]
    assert [r["position"] for r in rows] == [1, 2, 3, 4]


def test_laws_on_corpus(spark, odd_tables):
    lines = spark.read.parquet(f"{odd_tables}/text_lines.parquet")
    counters = text.text_counters(lines).first()
    assert text.word_count(lines).agg(F.sum("count")).first()[0] == counters["words"]
    assert text.line_tokens(lines).count() == counters["words"]
    assert text.term_frequencies(lines).agg(F.sum("tf")).first()[0] == counters["words"]
    running = text.word_stats_running(lines).orderBy(F.col("word").desc()).first()
    assert running["total_count"] == counters["words"]


def test_positions_do_not_depend_on_partitioning(spark, small_tables):
    lines = spark.read.parquet(f"{small_tables}/text_lines.parquet")
    a = sorted(text.word_count_sorted(lines).collect())
    b = sorted(text.word_count_sorted(lines.repartition(7)).collect())
    assert a == b
