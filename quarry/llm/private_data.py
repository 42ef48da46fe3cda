"""Personal data in texts: known forms, and further identifiers found through their contexts.

Addresses and numbers of known form are the seeds. The words around a seed make patterns, such as
"call" before a number, or "call" before and "today" after it. The form of the number does not
count, so "call +1 (212) 555-0199" also leads to "call (212) 555-0199". Patterns and the values seen with them
form a graph that is scored in rounds. A pattern is as good as the values it is seen with. All values
of a good pattern are identifiers, for example a mistyped card number in a place where card numbers
stand, and count as seeds from then on. If they also stand after "badge", that word leads to badge
numbers that no known form describes. The search ends when a round finds no further good pattern.

Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

# Possessive parts give the same matches as plain ones here, in time that grows with the text.
# An address starts where its run of characters does, or right after the address before.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_IN_RANGE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


# Kinds in order of rank: a quick sign that a text may have some, the form, and what a match must meet.
KINDS = {
    "email": ("@", EMAIL, lambda m: F.lit(True)),
    "ip": (r"[0-9]\.[0-9]", IP, lambda m: m.rlike(IP_IN_RANGE)),
    "card": ("[0-9]", CARD, lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m))),
    "phone": (r"\+[0-9]", PHONE, lambda m: F.length(_digits(m)).between(10, 15)),
}
# The kind of what only its context gives away.
DISCOVERED = "identifier"

# A word with at least four digits may be an identifier, and so may groups of digits with six in all.
CANDIDATE = r"(?<!\S)(?:[^\s0-9]*+[0-9]){4}\S*+"
CANDIDATE_GROUPS = (r"(?<!\S)(?=[+(]*+[0-9](?:[\x20().-]{0,3}+[0-9]){5})"
                    r"[+(]*+[0-9]++(?:[\x20().-]{1,3}+[0-9]++)++\S*+")
# Contexts are told apart by this many characters on either side of a value.
CONTEXT_CHARS = 40
# A pattern needs this share of seeds among its values, and this many different ones.
GOOD_PATTERN, LEAST_SEEDS = 0.8, 3
# Spans, and documents with any, up to which their list (24 bytes each) is sent to all tasks.
BROADCAST_SPANS = 200_000

SPAN = "struct<start:int,rank:int,stop:int>"


def _spans(text: Column, rank: int, sign: str, pattern: str, keep) -> Column:
    """Spans of the matches of ``pattern`` that meet ``keep``, counted in characters from 0.

    Splitting a text at a pattern gives what stands between the matches, so the lengths of both
    add up to the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        stop = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"))
        kept = F.coalesce(keep(pair["match"]) & pair["match"].isNotNull(), F.lit(False))
        return F.struct(stop.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(sign), F.aggregate(pairs, start, step)["spans"]).otherwise(none)


def _text_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, text)


def _mention(text: Column, span: Column, known: bool) -> Column:
    """A span with its value and its patterns: the word before it, and the words on both sides."""
    before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
    value = F.substring(text, span["start"] + 1, span["stop"] - span["start"])
    after = F.substring(text, span["stop"] + 1, F.lit(CONTEXT_CHARS))
    kind = F.when(value.contains("@"), "address").otherwise("number")
    word = F.concat_ws(" ", F.lower(F.regexp_extract(before, r"(\S+)\s*$", 1)), kind)
    both = F.concat_ws(" ", word, F.lower(F.regexp_extract(after, r"^\S*\s+(\S+)", 1)))
    return F.struct(span["start"].alias("start"), span["stop"].alias("stop"), F.sha2(value, 256).alias("value"),
                    F.array_distinct(F.array(word, both)).alias("patterns"), F.lit(known).alias("known"))


def known_forms(documents: DataFrame) -> DataFrame:
    """``key, doc_id, known, mentions`` of each document: spans of known form, and all values with patterns."""
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", text.alias("text")).withColumns(
        {kind: _spans(F.col("text"), rank, *form) for rank, (kind, form) in enumerate(KINDS.items())}
        | {name: _spans(F.col("text"), len(KINDS), "[0-9]", form, lambda m: F.lit(True))
           for name, form in (("words", CANDIDATE), ("groups", CANDIDATE_GROUPS))})
    apart_from = lambda spans: lambda span: ~F.exists(spans, lambda k: (k["start"] < span["stop"]) & (span["start"] < k["stop"]))
    found = found.withColumn("known", F.concat(*KINDS)).withColumn("groups", F.filter("groups", apart_from("known")))
    found = found.withColumn(DISCOVERED, F.concat("groups", F.filter("words", apart_from(F.concat("known", "groups")))))
    mentions = F.concat(F.transform("known", lambda s: _mention(F.col("text"), s, True)),
                        F.transform(DISCOVERED, lambda s: _mention(F.col("text"), s, False)))
    return found.select(_text_key(F.col("doc_id"), F.col("text")).alias("key"), "doc_id", "known", mentions.alias("mentions"))


def good_patterns(mentions: DataFrame) -> DataFrame:
    """``pattern`` of those whose values are nearly all seeds, with the values they discover as further seeds.

    Seeds are only ever added and each round must add a good pattern, so the rounds come to an end.
    """
    edges = materialize(mentions.groupBy("pattern", "value").agg(F.max("known").alias("seed")))
    # patterns with fewer values can never have enough seeds
    enough = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= LEAST_SEEDS)
    edges, n_good = materialize(edges.join(enough, "pattern")), 0
    while True:
        seeds = edges.where("seed").groupBy("pattern", "values").agg(F.count(F.lit(1)).alias("seeds"))
        good = materialize(seeds.where((F.col("seeds") >= LEAST_SEEDS)
                                       & (F.col("seeds") >= GOOD_PATTERN * (F.col("values") + 0.5))).select("pattern"))
        n_before, n_good = n_good, good.count()
        if n_good == n_before:
            return good
        found = edges.join(good, "pattern").where(~F.col("seed")).select("value", F.lit(True).alias("found")).distinct()
        edges = materialize(edges.join(found, "value", "left")
                                 .select("pattern", "value", "values", (F.col("seed") | F.col("found").isNotNull()).alias("seed")))


def find_private_data(documents: DataFrame) -> DataFrame:
    """``key, doc_id, known, spans`` of each document, from its whole text.

    ``known`` are the spans of known form and ``spans`` those with the discovered ones, both as
    ``start`` (characters from 0), ``rank`` of the kind and ``stop`` (exclusive), in that order.
    A null text counts as empty.
    """
    found = materialize(known_forms(documents))
    mentions = found.select("key", F.inline("mentions")).withColumn("pattern", F.explode("patterns"))
    new = (mentions.where(~F.col("known")).join(good_patterns(mentions), "pattern")
                   .select("key", F.struct("start", F.lit(len(KINDS)).alias("rank"), "stop").cast(SPAN).alias("span"))
                   .groupBy("key").agg(F.collect_set("span").alias("spans")))
    spans = F.concat("known", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")))
    return _with_spans(found, new).select("key", "doc_id", F.array_sort("known").alias("known"), F.array_sort(spans).alias("spans"))


def _with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``rows`` left-joined to ``key, spans``, without a shuffle of ``rows`` if there are few spans."""
    spans = materialize(spans)
    size = spans.select(F.coalesce(F.sum(F.size("spans") + 1), F.lit(0))).first()[0]
    return rows.join(F.broadcast(spans) if size <= BROADCAST_SPANS else spans, "key", "left")


def count_of_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of a known kind."""
    rank = [*KINDS].index(kind)
    return F.size(F.filter(spans, lambda span: span["rank"] == rank)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    names = F.array(*map(F.lit, [*KINDS, DISCOVERED]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redact_private_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, as in ``[email]``.

    Overlapping spans are replaced together. Null texts and all other columns, whatever their names,
    stay as they are.
    """
    spans = find_private_data(documents).where(F.size("spans") > 0).groupBy("key").agg(F.first("spans").alias("spans"))
    names = F.array(*map(F.lit, [*KINDS, DISCOVERED]))
    text = F.col("row.text")

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(apart, F.concat(state["out"], gap, F.lit("["), F.get(names, span["rank"]), F.lit("]"))).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], span["stop"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    redacted = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    rows = documents.select(F.struct(*documents.columns).alias("row"),
                            _text_key(F.col("doc_id"), F.coalesce("text", F.lit(""))).alias("key"))
    text = F.when(F.col("spans").isNull(), text).otherwise(redacted)
    return _with_spans(rows, spans).select(F.col("row").withField("text", text).alias("row")).select("row.*")
