"""Tokenising and cleaning of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, LF, CR and form feed.
TOKEN_PATTERN = "[^ \t\n\r\f]+"

# Characters deleted from lower-cased tokens before word statistics: punctuation, the
# underscore, the double quote and the digits 1 to 5 (only these digits).
STATS_DELETED = '.,?!();_"12345'

# Characters deleted from verse words before indexing; quotes, apostrophes, hyphens and
# underscores stay.
INDEX_DELETED = ",.][?!@$%^*&:;()"


def tokens(text: Column) -> Column:
    """Array of the whitespace-separated tokens of ``text``; no empty tokens, null for null."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def clean_for_stats(word: Column) -> Column:
    """Delete the statistics punctuation and digits 1-5 from a token."""
    return F.translate(word, STATS_DELETED, "")


def clean_for_index(word: Column) -> Column:
    """Delete the index punctuation from a verse token."""
    return F.translate(word, INDEX_DELETED, "")


def term_counts(words: Column) -> Column:
    """``array<struct<word, tf>>``: each distinct element of ``words`` with its count.

    The array is sorted once and counted by run lengths, so a document's term
    frequencies are computed inside its own row, with no shuffle.
    """
    from quarry.functions.arrays import let

    def runs(sorted_words: Column) -> Column:
        n = F.size(sorted_words)
        starts = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                          lambda i: (i == 1) | (F.try_element_at(sorted_words, i)
                                                != F.try_element_at(sorted_words, i - 1)))
        starts = F.when(n > 0, starts).otherwise(F.array().cast("array<int>"))

        def cells(st: Column) -> Column:
            return F.transform(st, lambda s, j: F.struct(
                F.try_element_at(sorted_words, s).alias("word"),
                (F.coalesce(F.try_element_at(st, j + 2), n + 1) - s).cast("long").alias("tf")))
        return let(starts, cells)
    return let(F.array_sort(words), runs)
