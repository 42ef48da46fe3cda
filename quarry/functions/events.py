"""Parsing of click-log fields: event words, enums, numbers, times and lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.schemas import EVENT_SUBTYPES, EVENT_TYPES

# `YYYY-MM-DD HH:MM:SS` with an optional fraction of a second.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
# An optionally signed whole number of digits.
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+\z"
# An optionally signed decimal number, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def null_if_blank(c: Column) -> Column:
    """Null for null or empty text, else the text."""
    return F.when(c != "", c)


def event_type_word(event: Column) -> Column:
    """The part of an event before its first space (the whole event if it has none)."""
    return F.substring_index(event, " ", 1)


def event_rest_words(event: Column) -> Column:
    """The part of an event after its first space, empty text when there is none, null for
    a null event."""
    pos = F.instr(event, " ")
    return F.when(pos > 0, event.substr(pos + 1, F.length(event))).when(event.isNotNull(), F.lit(""))


def event_type_enum(event: Column) -> Column:
    """Upper-cased first word of an event when it is a known event type, else null."""
    word = F.upper(event_type_word(event))
    return F.when(word.isin(EVENT_TYPES), word)


# Subtype text (lower case, words separated by one space) to its enum symbol.
_SUBTYPE_BY_TEXT = {s.lower().replace("_", " "): s for s in EVENT_SUBTYPES}


def event_subtype_enum(event: Column) -> Column:
    """The rest of an event as an enum symbol (``badge detail`` gives BADGE_DETAIL, any
    case), or null when it names no subtype. A literal-map lookup, no string rewriting."""
    symbols = F.create_map(*[x for text, sym in _SUBTYPE_BY_TEXT.items() for x in (F.lit(text), F.lit(sym))])
    return F.try_element_at(symbols, F.lower(event_rest_words(event)))


def is_event_time(t: Column) -> Column:
    """True when ``t`` is a valid `YYYY-MM-DD HH:MM:SS[.fff]` time (false for null)."""
    return F.coalesce(t.rlike(EVENT_TIME_PATTERN) & F.try_to_timestamp(t).isNotNull(), F.lit(False))


def is_whole_number(s: Column) -> Column:
    """True when ``s`` is an optionally signed whole number (false for null)."""
    return F.coalesce(s.rlike(WHOLE_NUMBER_PATTERN), F.lit(False))


def is_number(s: Column) -> Column:
    """True when ``s`` reads as a decimal number (false for null)."""
    return F.coalesce(s.rlike(NUMBER_PATTERN), F.lit(False))


def split_list(s: Column, sep: str = ":") -> Column:
    """Split a separated list, dropping empty items; null or empty input gives an empty array."""
    parts = F.split(F.coalesce(s, F.lit("")), sep)
    return F.filter(parts, lambda x: x != "")


def to_enum(c: Column, symbols: list[str]) -> Column:
    """Canonical spelling of ``c`` among ``symbols``, ignoring case;
    null when nothing matches."""
    lowered = F.lower(c)
    expr = F.lit(None).cast("string")
    for sym in reversed(symbols):
        expr = F.when(lowered == sym.lower(), F.lit(sym)).otherwise(expr)
    return expr


def to_number(c: Column, kind: str = "double") -> Column:
    """Parse text as ``int``, ``long`` or ``double``; null for empty or malformed text."""
    check = is_number(c) if kind == "double" else is_whole_number(c)
    return F.when(check, c.try_cast(kind))


def to_flag(c: Column) -> Column:
    """``t`` is true; anything else, null included, is false."""
    return F.coalesce(c == "t", F.lit(False))


def or_default(c: Column, default) -> Column:
    """An empty or null field takes the schema default."""
    return F.coalesce(null_if_blank(c), F.lit(default))
