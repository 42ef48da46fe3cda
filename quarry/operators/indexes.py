"""Inverted indexes: e-mail header addresses to message ids, and verse words to references.

The e-mail header scan is a small state machine; it is expressed with array functions
over each line's tokens, so it runs per row with no shuffle and costs O(tokens x headers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.arrays import let
from quarry.functions.text import clean_for_index, tokens
from quarry.operators.ranking import with_global_position, with_positions_within
from quarry.session import materialize

# Header tokens that set the current role, and the tokens that end the scanned part.
ROLE_HEADERS = ["From:", "To:", "Cc:", "Bcc:"]
ID_HEADER = "Message-ID:"
STOP_PATTERN = "Subject:|Mime-Version:|X-From:"


def _scanned_tokens(line: Column) -> Column:
    toks = tokens(line)
    stop = F.array_position(F.transform(toks, lambda t: t.rlike(STOP_PATTERN)), True)
    return F.when(stop > 0, F.slice(toks, 1, stop - 1)).otherwise(toks)


def _is_role(t: Column) -> Column:
    return F.coalesce(t.isin(ROLE_HEADERS), F.lit(False))


def _is_header(t: Column) -> Column:
    return F.coalesce(t.isin(ROLE_HEADERS + [ID_HEADER]), F.lit(False))


def _scan(toks: Column) -> Column:
    """The emitted cells of one line's tokens, each under the latest message id before it.

    What stands before a line's first id belongs to that id."""
    n = F.size(toks)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    id_at = F.filter(positions, lambda j: (F.try_element_at(toks, j) == ID_HEADER) & (j < n))

    def cells(role_at: Column) -> Column:
        def cell(i: Column) -> Column:
            t = F.try_element_at(toks, i)
            prev = F.when(i > 1, F.try_element_at(toks, i - 1))
            after_role = _is_role(prev) & ~_is_header(t)
            last_role = F.array_max(F.filter(role_at, lambda j: j < i))
            loose = (~after_role & ~_is_header(t) & F.coalesce(prev != ID_HEADER, F.lit(True))
                     & F.coalesce(t.contains("@"), F.lit(False)) & last_role.isNotNull())
            role = F.when(after_role, prev).otherwise(F.try_element_at(toks, last_role))
            latest_id = F.coalesce(F.array_max(F.filter(id_at, lambda j: j < i)), F.get(id_at, 0))
            return F.struct((after_role | loose).alias("emit"),
                            F.try_element_at(toks, latest_id + 1).alias("message_id"),
                            F.regexp_replace(role, ":$", "").alias("role"),
                            F.regexp_replace(t, ",", "").alias("address"))
        return F.filter(F.transform(positions, cell), lambda c: c["emit"])

    role_at = F.filter(positions, lambda j: _is_role(F.try_element_at(toks, j)))
    return let(role_at, cells)


def email_addresses(lines: DataFrame) -> DataFrame:
    """Every From, To, Cc and Bcc address of each header line: ``message_id, role, address``.

    Tokens are scanned up to the first one containing ``Subject:``, ``Mime-Version:`` or
    ``X-From:``. The id is the token after the latest ``Message-ID:``; a role header emits the next
    token unless it is itself a header; other tokens with ``@`` are emitted under the latest
    role. Commas are deleted from emitted tokens. Lines without an id give no rows.
    """
    cells = lines.select(F.inline(let(_scanned_tokens(F.col("line")), _scan)))
    return cells.filter(F.col("message_id").isNotNull()).select("message_id", "role", "address")


def email_address_index(addresses: DataFrame) -> DataFrame:
    """Per (role, address): the distinct message ids carrying it, in byte order.

    ``collect_set`` combines map-side, so repeated lines and a busy notification address
    are reduced before the shuffle; the posting list itself is the output.
    """
    return (addresses.groupBy("role", "address")
                     .agg(F.array_sort(F.collect_set("message_id")).alias("message_ids")))


def email_correspondent_pairs(addresses: DataFrame) -> DataFrame:
    """Distinct messages per (sender, recipient): every From address of a message id paired
    with every To, Cc and Bcc address of the same id.

    Addresses are gathered once per message id (a message's own header lines), paired inside
    that row, and counted per pair; repeated lines and recipients listed twice add nothing.
    """
    per_message = addresses.groupBy("message_id").agg(
        F.collect_set(F.when(F.col("role") == "From", F.col("address"))).alias("senders"),
        F.collect_set(F.when(F.col("role").isin("To", "Cc", "Bcc"), F.col("address"))).alias("recipients"))
    pairs = per_message.select(F.explode("senders").alias("sender"), "recipients") \
                       .select("sender", F.explode("recipients").alias("recipient"))
    return pairs.groupBy("sender", "recipient").agg(F.count(F.lit(1)).alias("messages"))


# ---------------------------------------------------------------- verses

def verse_words(lines: DataFrame) -> DataFrame:
    """Reference and cleaned lower-case words of each verse line: ``ref, word``."""
    def split_verse(toks: Column) -> Column:
        words = F.filter(F.transform(F.slice(toks, 2, 1 << 30), clean_for_index), lambda w: w != "")
        return F.struct(F.get(toks, 0).alias("ref"), words.alias("words"))
    return (lines.select(let(tokens(F.lower(F.col("line"))), split_verse).alias("v"))
                 .select(F.col("v.ref").alias("ref"), F.explode("v.words").alias("word")))


def _ref_sort_key(ref: Column) -> Column:
    """Sort key of a reference: book text, numeric chapter and verse, then text; references
    whose chapter or verse is not a whole number follow the numeric ones of their book."""
    parts = F.split(ref, ":")
    book = F.substring_index(ref, ":", 1)
    chapter = F.when(F.get(parts, 1).rlike(r"^\d+$"), F.get(parts, 1).try_cast("decimal(38,0)"))
    verse = F.when(F.get(parts, 2).rlike(r"^\d+$"), F.get(parts, 2).try_cast("decimal(38,0)"))
    numeric = chapter.isNotNull() & verse.isNotNull()
    return F.struct(book.alias("book"), (~numeric).alias("non_numeric"),
                    F.when(numeric, chapter).alias("chapter"), F.when(numeric, verse).alias("verse"),
                    ref.alias("ref"))


def sort_refs(refs: Column) -> Column:
    """Sort an array of references by book, numeric chapter, numeric verse, then text."""
    return F.transform(F.array_sort(F.transform(refs, _ref_sort_key)), lambda k: k["ref"])


def verse_index(words: DataFrame) -> DataFrame:
    """Per word: the distinct references containing it, in book, chapter, verse order."""
    refs = words.groupBy("word").agg(F.collect_set("ref").alias("_refs"))
    return refs.select("word", sort_refs(F.col("_refs")).alias("refs"))


def verse_index_by_word(words: DataFrame) -> DataFrame:
    """The verse index with ``position``, the word's rank in byte order."""
    ranked = with_global_position(verse_index(words), [F.col("word")])
    return ranked.select("word", "refs", F.col("position").cast("int"))


def verse_index_by_frequency(words: DataFrame) -> DataFrame:
    """The verse index ranked by distinct references, most first, ties by word."""
    idx = verse_index(words).withColumn("n_refs", F.size("refs").cast("long"))
    ranked = with_global_position(idx, [F.col("n_refs").desc(), F.col("word")])
    return ranked.select("word", "n_refs", "refs", F.col("position").cast("int"))


SEGMENT_REFS = 100


def verse_index_segments(words: DataFrame, size: int = SEGMENT_REFS) -> DataFrame:
    """The verse index with each word's references cut into segments of ``size``: ``word, segment, refs,
    first_ref, last_ref, n_refs``.

    References get their places from sorts of one word and chapter at a time, so a word found in most
    verses is never one row. Only a word's last segment may be shorter; ``n_refs`` counts all of them.
    """
    refs = words.select("word", "ref").distinct().withColumn("key", _ref_sort_key(F.col("ref")))
    chapter = F.struct("key.book", "key.non_numeric", "key.chapter")
    placed = with_positions_within(refs, ["word"], [F.col("key")], chapter, distinct_rows=True)
    segments = (placed.groupBy("word", F.floor(F.col("position") / size).alias("segment"))
                      .agg(F.array_sort(F.collect_list(F.struct("position", "ref"))).alias("placed"))
                      .select("word", "segment", F.col("placed.ref").alias("refs")))
    totals = refs.groupBy("word").agg(F.count(F.lit(1)).alias("n_refs"))
    return segments.join(totals, "word").select("word", "segment", "refs", F.get("refs", 0).alias("first_ref"),
                                                F.element_at("refs", -1).alias("last_ref"), "n_refs")


def book_keywords(words: DataFrame, top: int = 10) -> DataFrame:
    """``book, rank, word, occurrences, books, score``: the words that most set each book apart.

    The score is the word's occurrences in the book times ln(all books / books with the word), rounded
    to 6 decimals; words of every book score 0 and are left out. Each task keeps its ``top`` words of a
    book before they meet, so no book's words are ever sorted together.
    """
    book = F.substring_index("ref", ":", 1)
    counts = materialize(words.groupBy(book.alias("book"), "word").agg(F.count(F.lit(1)).alias("occurrences")))
    n_books = counts.select(F.count_distinct("book")).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    score = F.round(F.col("occurrences") * F.log(n_books / F.col("books")), 6)
    best = Window.partitionBy("book").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).where(F.col("score") > 0)
                  .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
                  .select("book", "rank", "word", "occurrences", "books", "score"))
