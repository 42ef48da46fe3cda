"""Text statistics over a corpus where every row (line) is one document.

Inputs are DataFrames with a ``line`` column. Equal lines are separate documents.
Per-document counts are computed inside each row; only per-word aggregates shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.arrays import let
from quarry.functions.stats import mean_of, variance_of
from quarry.functions.text import clean_for_index, clean_for_stats, term_counts, tokens
from quarry.operators.ranking import with_global_position, with_running_totals
from quarry.session import materialize

PROFILES = ("raw", "lower", "stats", "verse")
# Bytes of lines whose tokens one task writes; a column's dictionary in a Parquet file takes up to 1 MB.
LINE_BYTES_PER_TASK = 600_000


def tokenize(docs: DataFrame, profile: str = "raw", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``word`` plus the ``keep`` columns.

    Profiles: ``raw`` keeps tokens as written; ``lower`` lower-cases them; ``stats``
    lower-cases and deletes the statistics punctuation and digits 1-5; ``verse``
    lower-cases and deletes the index punctuation. Tokens that become empty are dropped.
    """
    return docs.select(*keep, F.explode(profile_words(F.col("line"), profile)).alias("word"))


def line_tokens(docs: DataFrame) -> DataFrame:
    """One row per raw token occurrence: the whole ``line``, 0-based ``position`` and ``word``.

    A larger corpus is spread over tasks of little text, so that a Parquet file written from them holds
    each line once, in its dictionary, and not once for every token.
    """
    size = docs.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    if size > LINE_BYTES_PER_TASK:
        docs = docs.repartition(size // LINE_BYTES_PER_TASK + 1)
    return docs.select("line", F.posexplode(tokens(F.col("line"))).alias("position", "word")) \
               .select("line", F.col("position").cast("int"), "word")


def word_count(docs: DataFrame) -> DataFrame:
    """Occurrences of every raw token (case and punctuation kept): ``word, count``."""
    return tokenize(docs, "raw").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_sorted(docs: DataFrame) -> DataFrame:
    """Word count with ``position``, the 1-based rank of the word in UTF-8 byte order."""
    counts = word_count(docs)
    return with_global_position(counts, [F.col("word")]) \
        .select("word", "count", F.col("position").cast("int"))


def profile_words(line: Column, profile: str) -> Column:
    """The array of a line's words under a tokenising profile."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    words = tokens(line)
    if profile == "lower":
        words = F.transform(words, F.lower)
    elif profile == "stats":
        words = F.filter(F.transform(words, lambda w: clean_for_stats(F.lower(w))), lambda w: w != "")
    elif profile == "verse":
        words = F.filter(F.transform(words, lambda w: clean_for_index(F.lower(w))), lambda w: w != "")
    return words


def term_frequencies(docs: DataFrame, profile: str = "lower") -> DataFrame:
    """Count each word within each document: ``line, word, tf``.

    Counting happens inside each row (sorted token array, run lengths), so no shuffle is
    needed and equal lines stay separate documents.
    """
    return docs.select("line", F.inline(term_counts(profile_words(F.col("line"), profile))))


def _word_moments(tf: DataFrame) -> DataFrame:
    return tf.groupBy("word").agg(
        F.sum("tf").alias("total_count"),
        F.sum(F.col("tf") * F.col("tf")).alias("sum_of_squares"),
        F.count(F.lit(1)).alias("document_count"),
        F.min("tf").alias("min"),
        F.max("tf").alias("max"),
    )


def word_line_stats(docs: DataFrame) -> DataFrame:
    """Per cleaned word: lines containing it, and the mean and population variance of its
    per-line count over only those lines."""
    m = _word_moments(term_frequencies(docs, "stats"))
    return m.select("word", "document_count",
                    mean_of(F.col("document_count"), F.col("total_count")).alias("mean"),
                    variance_of(F.col("document_count"), F.col("total_count"),
                                F.col("sum_of_squares")).alias("variance"))


def word_stats_full(docs: DataFrame) -> DataFrame:
    """Per lower-cased word: total count, sum of squared per-line counts, lines containing
    it, min and max per-line count, mean and population variance."""
    m = _word_moments(term_frequencies(docs, "lower"))
    return m.select("word", "total_count", "sum_of_squares", "document_count", "min", "max",
                    mean_of(F.col("document_count"), F.col("total_count")).alias("mean"),
                    variance_of(F.col("document_count"), F.col("total_count"),
                                F.col("sum_of_squares")).alias("variance"))


def word_stats_running(docs: DataFrame) -> DataFrame:
    """Word statistics accumulated over words in byte order, as a single ordered reducer
    that never resets its sums would emit them: sums and max carried from word to word,
    min fixed at 1, mean and variance from the running sums."""
    full = word_stats_full(docs).select("word", "total_count", "sum_of_squares", "document_count", "max")
    running = with_running_totals(full, [F.col("word")],
                                  sums=["total_count", "sum_of_squares", "document_count"],
                                  maxes=["max"])
    return running.select(
        "word", "total_count", "sum_of_squares", "document_count",
        F.lit(1).cast("long").alias("min"), "max",
        mean_of(F.col("document_count"), F.col("total_count")).alias("mean"),
        variance_of(F.col("document_count"), F.col("total_count"), F.col("sum_of_squares")).alias("variance"))


def text_counters(docs: DataFrame) -> DataFrame:
    """Corpus totals in one row: ``input_lines`` (blank and repeated lines included),
    ``words`` (raw tokens) and ``distinct_words``."""
    per_line = docs.select(F.posexplode_outer(tokens(F.col("line"))).alias("pos", "word"))
    return per_line.agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).cast("long").alias("input_lines"),
        F.count("word").alias("words"),
        F.count_distinct("word").alias("distinct_words"),
    )


def corpus_phrases(docs: DataFrame, min_count: int = 2, min_score: float = 10.83) -> DataFrame:
    """``first_word, second_word, occurrences, score``: neighbouring words that meet more often than by chance.

    Words are cleaned as for word statistics; each forms a pair with the next one left in its line.
    The score is the log-likelihood ratio of the pair against independence; 10.83 is exceeded by
    chance in one of 1,000 cases. Pairs seen less often than expected are left out.
    """
    pairs = docs.select(let(profile_words(F.col("line"), "stats"), lambda w: F.arrays_zip(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)))).alias("p"))
    counts = materialize(pairs.select(F.inline("p").alias("first_word", "second_word"))
                              .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("occurrences")))
    n = counts.select(F.sum("occurrences")).scalar()
    begin, end = (counts.groupBy(word).agg(F.sum("occurrences").alias(name))
                  for word, name in (("first_word", "_begin"), ("second_word", "_end")))
    both, b, e = F.col("occurrences"), F.col("_begin"), F.col("_end")
    cells = [(both, b, e), (b - both, b, n - e), (e - both, n - b, e), (n - b - e + both, n - b, n - e)]
    terms = [F.when(o > 0, o * F.log(o * n.cast("double") / (row.cast("double") * column))).otherwise(0.0) for o, row, column in cells]
    return (counts.where(both >= min_count).join(begin, "first_word").join(end, "second_word")
                  .where(both * n.cast("double") > b.cast("double") * e)
                  .withColumn("score", 2 * (terms[0] + terms[1] + terms[2] + terms[3])).where(F.col("score") >= min_score)
                  .select("first_word", "second_word", "occurrences", "score"))
