"""Jobs over the e-mail header table ``mail_lines`` and the verse table ``verse_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import indexes as ix
from quarry.operators.graph import standing
from quarry.session import scratch_path
from quarry.sources.readers import read_table
from quarry.sources.writers import write_index_segments


def _addresses(spark: SparkSession, tables: str) -> DataFrame:
    return ix.email_addresses(read_table(spark, tables, "mail_lines"))


def email_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Every header address occurrence: message id, role and address."""
    return _addresses(spark, tables)


def email_address_index(spark: SparkSession, tables: str) -> DataFrame:
    """Per role and address, the distinct message ids carrying it."""
    return ix.email_address_index(_addresses(spark, tables))


def email_correspondent_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct messages per sender and recipient."""
    return ix.email_correspondent_pairs(_addresses(spark, tables))


def _verse_words(spark: SparkSession, tables: str) -> DataFrame:
    return ix.verse_words(read_table(spark, tables, "verse_lines"))


def verse_words(spark: SparkSession, tables: str) -> DataFrame:
    """Reference and cleaned words of each verse line."""
    return _verse_words(spark, tables)


def verse_index_by_word(spark: SparkSession, tables: str) -> DataFrame:
    """Word to sorted distinct references, ranked by word."""
    return ix.verse_index_by_word(_verse_words(spark, tables))


def verse_index_by_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Word to sorted distinct references, ranked by reference count."""
    return ix.verse_index_by_frequency(_verse_words(spark, tables))


def verse_index_segments(spark: SparkSession, tables: str) -> DataFrame:
    """The verse index stored in segments of 100 references, as read back from the stored index."""
    path = scratch_path(spark, "verse-index")
    write_index_segments(ix.verse_index_segments(_verse_words(spark, tables)), path)
    return spark.read.parquet(path)


def book_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """The ten words that most set each book apart from the others."""
    return ix.book_keywords(_verse_words(spark, tables))


def correspondent_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Every e-mail address by its standing: mail from well-ranked senders counts for more."""
    pairs = ix.email_correspondent_pairs(_addresses(spark, tables))
    return standing(pairs.withColumnRenamed("messages", "weight")).withColumnRenamed("node", "address")


def _java_lower(expr: str) -> str:
    from quarry.plans.text_jobs import java_lower
    return java_lower(expr)


VERSE_WORDS_SQL = r"""
SELECT ref, word FROM (
  SELECT toks[1] AS ref, translate(unnest(toks[2:]), ',.][?!@$%^*&:;()', '') AS word
  FROM (SELECT regexp_extract_all({lowered}, '[^ \t\n\r\f]+') AS toks FROM verse_lines))
WHERE word <> ''
""".replace("{lowered}", _java_lower("line"))


# The header scan restated with window functions over (line, token position).
EMAIL_ADDRESSES_SQL = r"""
WITH lines AS (SELECT row_number() OVER () AS lid, line FROM mail_lines),
toks AS (
  SELECT lid, generate_subscripts(t, 1) AS pos, unnest(t) AS tok
  FROM (SELECT lid, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines)),
cut AS (
  SELECT lid, min(pos) FILTER (WHERE regexp_matches(tok, 'Subject:|Mime-Version:|X-From:')) AS stop_at
  FROM toks GROUP BY lid),
kept AS (
  SELECT t.lid, t.pos, t.tok FROM toks t JOIN cut c USING (lid)
  WHERE c.stop_at IS NULL OR t.pos < c.stop_at),
ids AS (
  SELECT k.lid, any_value(n.tok) AS message_id
  FROM kept k JOIN kept n ON n.lid = k.lid AND n.pos = k.pos + 1
  WHERE k.tok = 'Message-ID:' AND k.pos = (SELECT min(pos) FROM kept x WHERE x.lid = k.lid AND x.tok = 'Message-ID:')
  GROUP BY k.lid),
scan AS (
  SELECT lid, pos, tok,
         lag(tok) OVER (PARTITION BY lid ORDER BY pos) AS prev,
         last_value(CASE WHEN tok IN ('From:', 'To:', 'Cc:', 'Bcc:') THEN tok END IGNORE NULLS)
           OVER (PARTITION BY lid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_role
  FROM kept)
SELECT i.message_id, rtrim(CASE WHEN s.prev IN ('From:', 'To:', 'Cc:', 'Bcc:') THEN s.prev ELSE s.last_role END, ':') AS role,
       replace(s.tok, ',', '') AS address
FROM scan s JOIN ids i USING (lid)
WHERE s.tok NOT IN ('From:', 'To:', 'Cc:', 'Bcc:', 'Message-ID:')
  AND (s.prev IN ('From:', 'To:', 'Cc:', 'Bcc:')
       OR (coalesce(s.prev, '') <> 'Message-ID:' AND contains(s.tok, '@') AND s.last_role IS NOT NULL))
"""

EMAIL_ADDRESS_INDEX_SQL = f"""
SELECT role, address, list(DISTINCT message_id ORDER BY encode(message_id)) AS message_ids
FROM ({EMAIL_ADDRESSES_SQL}) GROUP BY role, address
"""

EMAIL_CORRESPONDENT_PAIRS_SQL = f"""
WITH a AS ({EMAIL_ADDRESSES_SQL})
SELECT s.address AS sender, r.address AS recipient, count(DISTINCT s.message_id) AS messages
FROM a s JOIN a r ON s.message_id = r.message_id
WHERE s.role = 'From' AND r.role IN ('To', 'Cc', 'Bcc')
GROUP BY s.address, r.address
"""

_VERSE_INDEX_SQL = f"""
SELECT word, list(ref ORDER BY book, non_numeric, chapter, verse, encode(ref)) AS refs
FROM (
  SELECT word, ref, encode(split_part(ref, ':', 1)) AS book,
         NOT (regexp_matches(split_part(ref, ':', 2), '^\\d+$') AND regexp_matches(split_part(ref, ':', 3), '^\\d+$'))
           AS non_numeric,
         CASE WHEN regexp_matches(split_part(ref, ':', 2), '^\\d+$') AND regexp_matches(split_part(ref, ':', 3), '^\\d+$')
              THEN CAST(split_part(ref, ':', 2) AS HUGEINT) END AS chapter,
         CASE WHEN regexp_matches(split_part(ref, ':', 2), '^\\d+$') AND regexp_matches(split_part(ref, ':', 3), '^\\d+$')
              THEN CAST(split_part(ref, ':', 3) AS HUGEINT) END AS verse
  FROM (SELECT DISTINCT word, ref FROM ({VERSE_WORDS_SQL})))
GROUP BY word
"""

VERSE_INDEX_BY_WORD_SQL = f"""
SELECT word, refs, CAST(row_number() OVER (ORDER BY encode(word)) AS INTEGER) AS position
FROM ({_VERSE_INDEX_SQL})
"""

VERSE_INDEX_BY_FREQUENCY_SQL = f"""
SELECT word, CAST(len(refs) AS BIGINT) AS n_refs, refs,
       CAST(row_number() OVER (ORDER BY len(refs) DESC, encode(word)) AS INTEGER) AS position
FROM ({_VERSE_INDEX_SQL})
"""

VERSE_INDEX_SEGMENTS_SQL = f"""
SELECT word, segment, refs[segment * 100 + 1:segment * 100 + 100] AS refs, refs[segment * 100 + 1] AS first_ref,
       refs[least(segment * 100 + 100, len(refs))] AS last_ref, len(refs) AS n_refs
FROM (SELECT word, refs, unnest(range((len(refs) + 99) // 100)) AS segment FROM ({_VERSE_INDEX_SQL}))
"""

BOOK_KEYWORDS_SQL = f"""
WITH c AS (SELECT split_part(ref, ':', 1) AS book, word, count(*) AS occurrences FROM ({VERSE_WORDS_SQL}) GROUP BY 1, 2),
s AS (SELECT *, round(occurrences * ln((SELECT count(DISTINCT book) FROM c) / books), 6) AS score
      FROM (SELECT *, count(*) OVER (PARTITION BY word) AS books FROM c))
SELECT book, CAST(row_number() OVER (PARTITION BY book ORDER BY score DESC, encode(word)) AS INTEGER) AS rank, word, occurrences, books, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
