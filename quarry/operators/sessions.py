"""Sessions: city sessions from short events, user sessions from typed events, and the
classification, sampling and statistics of stored key/value session records.

Wherever only counts or flags are needed they are computed from flat events with grouped
aggregates (``count_if``, ``bool_or``), which combine map-side, so a crawler holding a large
share of all lines never becomes one oversized array. Arrays are built only where the
session itself is the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import city_bucket, uniform_draw
from quarry.functions.stats import mean_of, variance_of
from quarry.operators.ranking import with_positions_within
from quarry.schemas import EVENT_FIELDS, EVENT_SUBTYPES, EVENT_TYPES

OVERSIZED_EVENTS = 100
DEFAULT_SEED = 42
# Passive city sessions kept by the city-session sampler.
PASSIVE_KEEP_RATE = 0.1
# Share of each session type kept by the classify-and-sample job; others are all kept.
CATEGORY_KEEP_RATES = {"clicker": 0.1, "shower": 0.5}

SHORT_EVENT = ["event_type", "event_subtype", "event_time", "vin"]


# ---------------------------------------------------------------- city sessions

def _engaged(event_type: Column, event_subtype: Column) -> Column:
    """An engaged event: type edit, change, submit or click, or a contact form outside a visit."""
    return (event_type.isin("edit", "change", "submit", "click")
            | ((event_subtype == "contact form") & (F.coalesce(event_type, F.lit("")) != "visit")))


def _shown(event_type: Column) -> Column:
    return event_type.isin("show", "display")


def city_sessions(short: DataFrame, distinct: bool = False) -> DataFrame:
    """One session per (user, city) as written, its short events in time order.

    Repeats are kept unless ``distinct``; ties in time are broken by type, subtype, then vin
    (nulls first).
    """
    ordered = F.struct("event_time", "event_type", "event_subtype", "vin")
    gather = F.collect_set(ordered) if distinct else F.collect_list(ordered)
    return (short.groupBy("user_id", "city").agg(gather.alias("_events"))
                 .select("user_id", "city",
                         F.transform(F.array_sort("_events"),
                                     lambda e: F.struct(*[e[c].alias(c) for c in SHORT_EVENT]))
                          .alias("events")))


def city_session_events(short: DataFrame) -> DataFrame:
    """City sessions in flat form: one row per event with its 0-based ``position`` in the
    session's time order (same order as :func:`city_sessions`).

    Unlike the array form, no session is gathered into one row: positions are computed per
    (user, city, second) and offset by the sizes of earlier seconds, so a crawler's session
    is spread over many tasks.
    """
    order = [F.col("event_time").asc_nulls_first(), F.col("event_type").asc_nulls_first(),
             F.col("event_subtype").asc_nulls_first(), F.col("vin").asc_nulls_first()]
    second = F.substring(F.col("event_time"), 1, 19)
    return with_positions_within(short, ["user_id", "city"], order, second) \
        .select("user_id", "city", F.col("position").cast("int"), *SHORT_EVENT)


def passive_shower_flags(short: DataFrame) -> DataFrame:
    """Per city session: its event count and whether it was only shown something."""
    return (short.groupBy("user_id", "city").agg(
                F.count(F.lit(1)).alias("n_events"),
                F.coalesce(F.bool_or(_shown(F.col("event_type"))), F.lit(False)).alias("_shown"),
                F.coalesce(F.bool_or(_engaged(F.col("event_type"), F.col("event_subtype"))),
                           F.lit(False)).alias("_engaged"))
            .select("user_id", "city", "n_events",
                    (F.col("_shown") & ~F.col("_engaged")).alias("passive")))


def passive_of_events(events: Column) -> Column:
    """Passive flag of a city session's ``events`` array."""
    shown = F.exists(events, lambda e: F.coalesce(_shown(e["event_type"]), F.lit(False)))
    engaged = F.exists(events, lambda e: F.coalesce(_engaged(e["event_type"], e["event_subtype"]),
                                                     F.lit(False)))
    return shown & ~engaged


def keep_city_session(passive: Column, seed: int, rate: float) -> Column:
    return ~passive | (uniform_draw(seed, F.col("user_id"), F.col("city")) < rate)


def city_sessions_bucketed(short: DataFrame, seed: int = DEFAULT_SEED, rate: float = PASSIVE_KEEP_RATE,
                           n_buckets: int = 6) -> DataFrame:
    """City sessions with a ``rate`` share of passive showers kept, plus the output bucket.

    The keep decision depends only on ``seed`` and (user, city), so reruns and retried tasks
    agree; the bucket is the city's 32-bit string hash modulo ``n_buckets``.
    """
    sessions = city_sessions(short)
    return (sessions.filter(keep_city_session(passive_of_events(F.col("events")), seed, rate))
                    .withColumn("bucket", city_bucket(F.col("city"), n_buckets)))


def city_session_counters(short: DataFrame, seed: int = DEFAULT_SEED,
                          rate: float = PASSIVE_KEEP_RATE) -> DataFrame:
    """Audit of the city-session sampler, from flat events with the same keep decision."""
    flags = passive_shower_flags(short).withColumn(
        "_kept", keep_city_session(F.col("passive"), seed, rate))
    return flags.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("long").alias("events_before"),
        F.count_if("passive").alias("showers"),
        F.count_if(F.col("passive") & ~F.col("_kept")).alias("showers_dropped"),
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("n_events"))), F.lit(0)).cast("long").alias("events_after"))


def city_bucket_assignment(short: DataFrame, n_buckets: int = 6) -> DataFrame:
    """Per city as written: its output bucket, distinct users and lines."""
    return (short.groupBy("city").agg(F.count_distinct("user_id").alias("sessions"),
                                      F.count(F.lit(1)).alias("events"))
                 .select("city", city_bucket(F.col("city"), n_buckets).alias("bucket"),
                         "sessions", "events"))


def format_short_event(e: Column) -> Column:
    """Render ``<type:subtype,time,vin>``."""
    return F.format_string("<%s:%s,%s,%s>", e["event_type"], e["event_subtype"],
                           e["event_time"], e["vin"])


def city_session_line(sessions: DataFrame) -> Column:
    """Render ``((user,city),[<event>, ...])`` for a city session row; line breaks inside it become spaces."""
    line = F.format_string("((%s,%s),[%s])", F.col("user_id"), F.col("city"),
                           F.array_join(F.transform("events", format_short_event), ", "))
    return F.translate(line, "\r\n", "  ")


def sort_sessions(sessions: DataFrame, first: list[str], files: int | None = None) -> DataFrame:
    """Sessions in total order by the columns ``first``, then user id as text, then city, nulls first.

    Tasks get consecutive ranges of the order, ``files`` of them if given, so a large city is spread.
    """
    order = [F.col(c).asc_nulls_first() for c in [*first, "user_id", "city"]]
    ranges = sessions.repartitionByRange(files, *order) if files else sessions.repartitionByRange(*order)
    return ranges.sortWithinPartitions(*order)


# ---------------------------------------------------------------- session typing

def session_type_of(n_events: Column, submitted: Column, clicked: Column, shown: Column,
                    visited: Column) -> Column:
    """First matching rule wins: oversized, submitter, clicker, shower, visitor, other."""
    return (F.when(n_events >= OVERSIZED_EVENTS, F.lit("other"))
             .when(submitted, F.lit("submitter"))
             .when(clicked, F.lit("clicker"))
             .when(shown, F.lit("shower"))
             .when(visited, F.lit("visitor"))
             .otherwise(F.lit("other")))


def _is_submit(t: Column, s: Column) -> Column:
    return F.coalesce(t.isin("EDIT", "CHANGE", "SUBMIT") & (s == "CONTACT_FORM"), F.lit(False))


def _is_type(t: Column, *types: str) -> Column:
    return F.coalesce(t.isin(*types), F.lit(False))


def _array_flags(events: Column) -> dict[str, Column]:
    ev = F.coalesce(events, F.array())
    return {
        "n_events": F.size(ev),
        "submitted": F.exists(ev, lambda e: _is_submit(e["event_type"], e["event_subtype"])),
        "clicked": F.exists(ev, lambda e: _is_type(e["event_type"], "CLICK")),
        "shown": F.exists(ev, lambda e: _is_type(e["event_type"], "SHOW", "DISPLAY")),
        "visited": F.exists(ev, lambda e: _is_type(e["event_type"], "VISIT")),
    }


def session_type_column(events: Column) -> Column:
    """Session type of an ``events`` array column."""
    f = _array_flags(events)
    return session_type_of(f["n_events"], f["submitted"], f["clicked"], f["shown"], f["visited"])


def flat_session_flags() -> list[Column]:
    """Aggregates over a session's typed events: their number and what session types depend on."""
    t, s = F.col("event_type"), F.col("event_subtype")
    return [
        F.count(F.lit(1)).alias("n_events"),
        F.bool_or(_is_submit(t, s)).alias("submitted"),
        F.bool_or(_is_type(t, "CLICK")).alias("clicked"),
        F.bool_or(_is_type(t, "SHOW", "DISPLAY")).alias("shown"),
        F.bool_or(_is_type(t, "VISIT")).alias("visited"),
    ]


def _subtype_counts_flat() -> list[Column]:
    return [F.count_if(F.col("event_subtype") == s).alias(f"_c_{s}") for s in EVENT_SUBTYPES]


def _has_subtype(subtype: str):
    return lambda e: F.coalesce(e["event_subtype"] == subtype, F.lit(False))


def _subtype_counts_array(events: Column) -> list[Column]:
    ev = F.coalesce(events, F.array())
    return [F.size(F.filter(ev, _has_subtype(s))).cast("long").alias(f"_c_{s}") for s in EVENT_SUBTYPES]


# ---------------------------------------------------------------- user sessions from the log

def distinct_events(events: DataFrame) -> DataFrame:
    """Typed events with exact repeats removed (all fields compared, nulls equal).

    The shuffle is keyed by every field, so one user's lines spread over all tasks.
    """
    return events.dropDuplicates(["user_id", *EVENT_FIELDS])


def _exact_text(value: Column) -> Column:
    """A text with its length before it, so that joined texts differ wherever their parts do; null differs from empty."""
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def event_id() -> Column:
    """16 bytes that stand for a typed event: a cryptographic digest of ``user_id`` and all event fields.

    Equal events have equal ids, so repeats can be found without moving the events themselves.
    """
    features = F.array_join(F.transform("features", _exact_text), "")
    price = (F.col("price") + F.lit(0.0)).cast("string")  # minus zero equals zero
    texts = {"features": features, "price": price}
    fields = [_exact_text(texts.get(c, F.col(c).cast("string"))) for c in ["user_id", *EVENT_FIELDS]]
    return F.substring(F.unhex(F.sha2(F.concat(*fields).cast("binary"), 256)), 1, 16)


def _time_text(time: Column) -> Column:
    """A time as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, untouched by the session's time zone."""
    text = time.cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def user_sessions(events: DataFrame, order: str = "time") -> DataFrame:
    """One session per user of typed events: ``user_id, events`` with repeats removed.

    ``order='time'`` sorts by time, ties broken by the remaining fields; ``order='record'``
    sorts by the record's natural order (type, subtype, then time), enums by position.
    """
    others = [c for c in EVENT_FIELDS if c != "event_time"]
    if order == "time":
        leading = lambda e: []
    elif order == "record":
        leading = lambda e: [F.array_position(F.array(*map(F.lit, EVENT_TYPES)), e["event_type"]).alias("_t"),
                             F.array_position(F.array(*map(F.lit, EVENT_SUBTYPES)), e["event_subtype"]).alias("_s"),
                             e["event_type"].alias("event_type"), e["event_subtype"].alias("event_subtype")]
    else:
        raise ValueError("order must be 'time' or 'record'")
    # each event travels once; what it is sorted by is derived where the session is put together
    key = lambda e: F.struct(*leading(e), e["event_time"].alias("_time"), *[e[c].alias(f"_{c}") for c in others])
    event = lambda k: F.struct(*[_time_text(k["_time"]).alias(c) if c == "event_time" else
                                 k[f"_{c}"].cast("float").alias(c) if c == "price" else k[f"_{c}"].alias(c) for c in EVENT_FIELDS])
    return (distinct_events(events).groupBy("user_id").agg(F.collect_list(F.struct(*EVENT_FIELDS)).alias("_events"))
            .select("user_id", F.transform(F.array_sort(F.transform("_events", key)), event).alias("events")))


def user_session_events(events: DataFrame) -> DataFrame:
    """User sessions in flat form: each distinct typed event with its 0-based ``position`` in
    the session's time order (ties broken by the remaining fields), as in
    :func:`user_sessions`, without gathering a session into one row."""
    dedup = distinct_events(events)
    order = [F.col("event_time").asc_nulls_first(),
             *[F.col(c).asc_nulls_first() for c in EVENT_FIELDS if c != "event_time"]]
    minute = F.date_trunc("minute", F.col("event_time")).cast("timestamp_ntz")
    return with_positions_within(dedup, ["user_id"], order, minute, distinct_rows=True) \
        .select("user_id", F.col("position").cast("int"), *EVENT_FIELDS)


def as_session_records(sessions: DataFrame) -> DataFrame:
    """Key/value session records (``key`` = user id, ``value`` = the session) from user
    sessions, ready for :func:`quarry.sources.writers.write_session_records`."""
    return sessions.select(F.col("user_id").alias("key"),
                           F.struct(F.col("user_id"), F.col("events")).alias("value"))


def log_session_summaries(events: DataFrame) -> DataFrame:
    """Per user session of typed events (repeats removed): event count, type flags, the 12
    subtype counts and ``session_type``. Computed with map-side combining aggregates."""
    per_user = distinct_events(events).groupBy("user_id").agg(*flat_session_flags(), *_subtype_counts_flat())
    return per_user.withColumn("session_type", session_type_of(
        F.col("n_events"), F.coalesce(F.col("submitted"), F.lit(False)),
        F.coalesce(F.col("clicked"), F.lit(False)), F.coalesce(F.col("shown"), F.lit(False)),
        F.coalesce(F.col("visited"), F.lit(False))))


def session_type_counts(summaries: DataFrame) -> DataFrame:
    """Per session type: sessions, total events and oversized sessions."""
    return summaries.groupBy("session_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("long").alias("events"),
        F.count_if(F.col("n_events") >= OVERSIZED_EVENTS).alias("oversized"))


# ---------------------------------------------------------------- subtype statistics

def _subtype_moments(summaries: DataFrame, with_any: bool) -> DataFrame:
    """Sessions, total and sum of squares of the per-session count, by session type and subtype.

    The counts are summed per session type first, so only one row per type is turned into one
    row per subtype. Sessions without a subtype count as zeros; ``any`` counts one per session.
    """
    counts = {s: F.col(f"_c_{s}").cast("long") for s in EVENT_SUBTYPES}
    if with_any:
        counts["any"] = F.lit(1).cast("long")
    by_type = summaries.filter(F.col("session_type") != "other").groupBy("session_type").agg(
        F.count(F.lit(1)).alias("session_count"),
        *[F.struct(F.lit(s).alias("event_subtype"), F.sum(c).alias("total_count"),
                   F.sum(c * c).alias("sum_of_squares")).alias(f"_m_{s}") for s, c in counts.items()])
    return by_type.select("session_type", "session_count", F.inline(F.array(*[f"_m_{s}" for s in counts])))


def _with_moments(df: DataFrame) -> DataFrame:
    return df.select("session_type", "event_subtype", "session_count", "total_count", "sum_of_squares",
                     mean_of(F.col("session_count"), F.col("total_count")).alias("mean"),
                     variance_of(F.col("session_count"), F.col("total_count"),
                                 F.col("sum_of_squares")).alias("variance"))


def subtype_stats(summaries: DataFrame) -> DataFrame:
    """Per session type (other left out) and each of the 12 subtypes: moments of the
    per-session subtype count, sessions without the subtype counted as zeros."""
    return _with_moments(_subtype_moments(summaries, False))


def subtype_stats_rollup(summaries: DataFrame) -> DataFrame:
    """:func:`subtype_stats` plus an ``any`` session type over all four types and an ``any``
    subtype counting one per session, as grouping sets over the per-type sums."""
    totals = (_subtype_moments(summaries, True).rollup("event_subtype", "session_type")
              .agg(*[F.sum(c).alias(c) for c in ("session_count", "total_count", "sum_of_squares")])
              .filter(F.col("event_subtype").isNotNull()))
    return _with_moments(totals.withColumn("session_type", F.coalesce(F.col("session_type"), F.lit("any"))))


# ---------------------------------------------------------------- stored session records

def record_sessions(records: DataFrame) -> DataFrame:
    """``user_id`` (the record key) and ``events`` of stored key/value session records."""
    return records.select(F.col("key").alias("user_id"), F.col("value.events").alias("events"))


def session_events_flat(records: DataFrame) -> DataFrame:
    """One row per stored event with its 0-based position in the session."""
    return (record_sessions(records)
            .select("user_id", F.posexplode("events").alias("position", "e"))
            .select("user_id", F.col("position").cast("int"), *[F.col("e")[c].alias(c) for c in EVENT_FIELDS]))


def session_types(records: DataFrame) -> DataFrame:
    """Per stored session: its event count and session type."""
    s = record_sessions(records)
    return s.select("user_id", F.size(F.coalesce("events", F.array())).cast("int").alias("n_events"),
                    session_type_column(F.col("events")).alias("session_type"))


def record_summaries(records: DataFrame) -> DataFrame:
    """Per stored session: event count, the 12 subtype counts and the session type."""
    s = record_sessions(records)
    return s.select("user_id", F.size(F.coalesce("events", F.array())).alias("n_events"),
                    *_subtype_counts_array(F.col("events")),
                    session_type_column(F.col("events")).alias("session_type"))


def oversized_sessions(records: DataFrame) -> DataFrame:
    """Stored sessions of 100 or more events, with distinct vehicles and time span."""
    s = record_sessions(records).withColumn("n_events", F.size(F.coalesce("events", F.array())))
    return s.filter(F.col("n_events") >= OVERSIZED_EVENTS).select(
        "user_id", F.col("n_events").cast("int"),
        F.size(F.array_distinct(F.filter(F.transform("events", lambda e: e["vin"]),
                                         lambda v: v.isNotNull()))).cast("long").alias("distinct_vins"),
        F.array_min(F.transform("events", lambda e: e["event_time"])).alias("first_time"),
        F.array_max(F.transform("events", lambda e: e["event_time"])).alias("last_time"))


def _category_keep(seed: int, rates: dict[str, float]) -> Column:
    return _category_keep_on("user_id", seed, rates)


def flag_oversized(sessions: DataFrame, limit: int = OVERSIZED_EVENTS) -> DataFrame:
    """Add ``oversized``: the session (``events`` array) has ``limit`` or more events."""
    return sessions.withColumn("oversized", F.size(F.coalesce("events", F.array())) >= limit)


def classify_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``session_type`` to sessions with an ``events`` array (first matching rule wins)."""
    return sessions.withColumn("session_type", session_type_column(F.col("events")))


def sample_by_category(sessions: DataFrame, rates: dict[str, float] | None = None,
                       seed: int = DEFAULT_SEED, key: str = "user_id") -> DataFrame:
    """Keep a reproducible ``rates[type]`` share of each listed session type, all of others.

    The draw depends only on ``seed`` and the session key, so retried tasks and reruns
    keep the same sessions.
    """
    rates = CATEGORY_KEEP_RATES if rates is None else rates
    return sessions.withColumn("_u", F.col(key)).filter(_category_keep_on("_u", seed, rates)).drop("_u")


def _category_keep_on(key: str, seed: int, rates: dict[str, float]) -> Column:
    draw = uniform_draw(seed, F.col(key))
    keep = F.lit(True)
    for category, rate in rates.items():
        keep = F.when(F.col("session_type") == category, draw < rate).otherwise(keep)
    return keep


def mark_sampled_sessions(records: DataFrame, seed: int = DEFAULT_SEED,
                          rates: dict[str, float] | None = None) -> DataFrame:
    """All stored records (``key``, ``value``) with ``session_type``, ``oversized`` and ``kept``, whether
    the sample has them."""
    rates = CATEGORY_KEEP_RATES if rates is None else rates
    typed = records.select("key", "value", F.col("key").alias("user_id"),
                           session_type_column(F.col("value.events")).alias("session_type"),
                           (F.size(F.coalesce("value.events", F.array())) >= OVERSIZED_EVENTS).alias("oversized"))
    return typed.withColumn("kept", _category_keep(seed, rates)).drop("user_id")


def classify_and_sample_sessions(records: DataFrame, seed: int = DEFAULT_SEED,
                                 rates: dict[str, float] | None = None) -> DataFrame:
    """Type stored sessions and keep a reproducible share of clickers and showers.

    Returns the kept records (``key``, ``value``) with ``session_type`` and ``oversized``,
    ready for :func:`quarry.sources.writers.write_by_category`. Oversized sessions are typed
    other and written, not dropped.
    """
    return mark_sampled_sessions(records, seed, rates).filter("kept").drop("kept")


def session_category_counters(records: DataFrame, seed: int = DEFAULT_SEED,
                              rates: dict[str, float] | None = None) -> DataFrame:
    """Per session type: sessions read, written and rejected by the sampler, and oversized."""
    rates = CATEGORY_KEEP_RATES if rates is None else rates
    typed = session_types(records).withColumn("_kept", _category_keep(seed, rates))
    return typed.groupBy("session_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("_kept").alias("written"),
        F.count_if(~F.col("_kept")).alias("rejected"),
        F.count_if(F.col("n_events") >= OVERSIZED_EVENTS).alias("oversized"))


def session_length_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per session type: sessions and approximate 0.5, 0.9 and 0.99 quantiles of length.

    ``percentile_approx`` returns observed lengths with rank error at most n/accuracy and
    merges its summaries map-side.
    """
    q = F.percentile_approx("n_events", [0.5, 0.9, 0.99], accuracy)
    return (session_types(records).groupBy("session_type")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("session_type", "sessions", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))
