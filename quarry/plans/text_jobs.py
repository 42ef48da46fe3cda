"""Jobs over the text corpus table ``text_lines`` (one document per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import text
from quarry.sources.readers import read_table


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines").select("line")


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every raw token of the corpus."""
    return text.word_count(_lines(spark, tables))


def corpus_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Two-word phrases of the corpus: neighbours that meet more often than chance explains."""
    return text.corpus_phrases(_lines(spark, tables))


def word_count_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """Word count with each word's rank in byte order."""
    return text.word_count_sorted(_lines(spark, tables))


def line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw token occurrence with its line and position."""
    return text.line_tokens(_lines(spark, tables))


def term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Per line, the count of each lower-cased word."""
    return text.term_frequencies(_lines(spark, tables), "lower")


def word_line_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per cleaned word: lines containing it, mean and variance of its per-line count."""
    return text.word_line_stats(_lines(spark, tables))


def word_stats_full(spark: SparkSession, tables: str) -> DataFrame:
    """Per lower-cased word: sums, extremes and moments of its per-line count."""
    return text.word_stats_full(_lines(spark, tables))


def word_stats_running(spark: SparkSession, tables: str) -> DataFrame:
    """Word statistics accumulated over words in byte order."""
    return text.word_stats_running(_lines(spark, tables))


def text_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus totals: lines, tokens, distinct tokens."""
    return text.text_counters(_lines(spark, tables))


def java_lower(expr: str) -> str:
    """SQL lower-casing that matches the JVM's: dotted capital I becomes i plus a combining
    dot, and a capital sigma ending a word becomes the final sigma."""
    return (f"lower(regexp_replace(replace({expr}, 'İ', 'i̇'), "
            f"'(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))")


# Raw tokens: maximal runs of characters other than space, tab, LF, CR and form feed.
_TOKENS_SQL = r"""
  SELECT t.word FROM text_lines,
  UNNEST(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS t(word)
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY word
"""

WORD_COUNT_SORTED_SQL = f"""
SELECT word, count, CAST(row_number() OVER (ORDER BY encode(word)) AS INTEGER) AS position
FROM ({WORD_COUNT_SQL})
"""

TEXT_COUNTERS_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS input_lines,
       (SELECT count(*) FROM ({_TOKENS_SQL})) AS words,
       (SELECT count(DISTINCT word) FROM ({_TOKENS_SQL})) AS distinct_words
"""

LINE_TOKENS_SQL = r"""
SELECT line, CAST(pos - 1 AS INTEGER) AS position, toks[pos] AS word
FROM (SELECT line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines),
     LATERAL (SELECT UNNEST(range(1, len(toks) + 1)) AS pos)
"""

_DOC_TOKENS_SQL = r"""
  SELECT d.doc, t.word FROM (SELECT row_number() OVER () AS doc, line FROM text_lines) d,
  UNNEST(regexp_extract_all(d.line, '[^ \t\n\r\f]+')) AS t(word)
"""

TERM_FREQUENCIES_SQL = f"""
SELECT any_value(d.line) AS line, {{lw}} AS word, count(*) AS tf
FROM (SELECT row_number() OVER () AS doc, line FROM text_lines) d,
     UNNEST(regexp_extract_all(d.line, '[^ \\t\\n\\r\\f]+')) AS t(word)
GROUP BY d.doc, {{lw}}
""".replace("{lw}", java_lower("t.word"))

_WORD_MOMENTS = """
SELECT word, CAST(sum(tf) AS BIGINT) AS total_count, CAST(sum(tf * tf) AS BIGINT) AS sum_of_squares,
       count(*) AS document_count, min(tf) AS min, max(tf) AS max
FROM (SELECT doc, word, count(*) AS tf FROM ({inner}) GROUP BY doc, word) GROUP BY word
"""

WORD_STATS_FULL_SQL = """
SELECT word, total_count, sum_of_squares, document_count, min, max,
       total_count / document_count AS mean,
       sum_of_squares / document_count - (total_count / document_count) ^ 2 AS variance
FROM ({moments})
""".format(moments=_WORD_MOMENTS.format(
    inner=f"SELECT doc, {java_lower('word')} AS word FROM ({_DOC_TOKENS_SQL})"))

WORD_LINE_STATS_SQL = """
SELECT word, document_count, total_count / document_count AS mean,
       sum_of_squares / document_count - (total_count / document_count) ^ 2 AS variance
FROM ({moments})
""".format(moments=_WORD_MOMENTS.format(
    inner=f"""SELECT doc, w AS word FROM (
                SELECT doc, translate({java_lower('word')}, '.,?!();_"12345', '') AS w FROM ({_DOC_TOKENS_SQL}))
              WHERE w <> ''"""))

CORPUS_PHRASES_SQL = f"""
WITH w AS (
  SELECT lid, list_filter(list_transform(regexp_extract_all(line, '[^ \t\n\r\f]+'), lambda t: translate({java_lower('t')}, '.,?!();_"12345', '')),
                          lambda t: t <> '') AS ws
  FROM (SELECT row_number() OVER () AS lid, line FROM text_lines)),
p AS (SELECT first_word, second_word, count(*) AS o FROM (
        SELECT unnest(ws[:-2]) AS first_word, unnest(ws[2:]) AS second_word FROM w WHERE len(ws) > 1) GROUP BY 1, 2),
c AS (SELECT *, sum(o) OVER (PARTITION BY first_word) AS b, sum(o) OVER (PARTITION BY second_word) AS e, sum(o) OVER () AS n FROM p),
s AS (SELECT *, 2 * (o * ln(o * n / (b * e)) + CASE WHEN b > o THEN (b - o) * ln((b - o) * n / (b * (n - e))) ELSE 0 END
                     + CASE WHEN e > o THEN (e - o) * ln((e - o) * n / ((n - b) * e)) ELSE 0 END
                     + CASE WHEN n - b - e + o > 0 THEN (n - b - e + o) * ln((n - b - e + o) * n / ((n - b) * (n - e))) ELSE 0 END) AS score
      FROM (SELECT first_word, second_word, o::DOUBLE AS o, b::DOUBLE AS b, e::DOUBLE AS e, n::DOUBLE AS n FROM c))
SELECT first_word, second_word, CAST(o AS BIGINT) AS occurrences, score FROM s WHERE o >= 2 AND o * n > b * e AND score >= 10.83
"""

WORD_STATS_RUNNING_SQL = f"""
SELECT word, total_count, sum_of_squares, document_count, CAST(1 AS BIGINT) AS min, max,
       total_count / document_count AS mean,
       sum_of_squares / document_count - (total_count / document_count) ^ 2 AS variance
FROM (
  SELECT word,
         CAST(sum(total_count) OVER w AS BIGINT) AS total_count,
         CAST(sum(sum_of_squares) OVER w AS BIGINT) AS sum_of_squares,
         CAST(sum(document_count) OVER w AS BIGINT) AS document_count,
         max(max) OVER w AS max
  FROM ({WORD_STATS_FULL_SQL})
  WINDOW w AS (ORDER BY encode(word) ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""
