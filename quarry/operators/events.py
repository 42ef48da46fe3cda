"""Click-log operators: validation, typing, short events and feed-quality reports.

The raw log is a DataFrame of the 16 text fields (plus ``source_file`` when known).
Null and empty fields are treated alike wherever the log is interpreted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.events import (event_rest_words, event_subtype_enum, event_type_enum,
                                     event_type_word, is_event_time, is_number, is_whole_number,
                                     null_if_blank, split_list, to_enum, to_flag)
from quarry.schemas import (BODY_STYLES, CAB_STYLES, CONDITIONS, DEFAULT_CONDITION,
                            EVENT_LOG_FIELDS)

# Quarantine reasons, in the order the checks run.
MISSING_USER = "missing_user"
UNKNOWN_EVENT = "unknown_event"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) == ""


def rejection_reason(raw: DataFrame) -> Column:
    """The first reason a raw log line fails validation, or null when it is valid."""
    year, price, mileage = F.col("year"), F.col("price"), F.col("mileage")
    bad_number = ((~_blank(year) & ~is_whole_number(year))
                  | (~_blank(mileage) & ~is_whole_number(mileage))
                  | (~_blank(price) & ~is_number(price)))
    return (F.when(_blank(F.col("user_id")), F.lit(MISSING_USER))
             .when(F.coalesce(event_type_enum(F.col("event")).isNull(), F.lit(True)), F.lit(UNKNOWN_EVENT))
             .when(~is_event_time(F.col("event_time")), F.lit(BAD_TIME))
             .when(bad_number, F.lit(BAD_NUMBER)))


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """The raw log with a ``reason`` column, null for valid lines."""
    return raw.withColumn("reason", rejection_reason(raw))


def event_log_quarantine(raw: DataFrame) -> DataFrame:
    """Lines that fail validation, raw fields unchanged, with the first failing ``reason``."""
    return with_rejection_reason(raw).filter(F.col("reason").isNotNull())


def _text_or_null(c: Column) -> Column:
    """Null for null, empty text or the text ``null``."""
    return F.when(F.coalesce(c, F.lit("")).isin("", "null"), F.lit(None).cast("string")).otherwise(c)


def typed_events(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type validated log lines; the columns follow the session record's event fields, then ``keep`` as they are."""
    cab_word = F.lower(F.substring_index(F.trim(F.col("cab_style")), " ", 1))
    return valid.select(
        F.col("user_id"),
        event_type_enum(F.col("event")).alias("event_type"),
        event_subtype_enum(F.col("event")).alias("event_subtype"),
        F.to_timestamp_ntz(F.col("event_time")).alias("event_time"),
        _text_or_null(F.col("city")).alias("city"),
        _text_or_null(F.col("vin")).alias("vin"),
        F.coalesce(to_enum(F.col("condition"), CONDITIONS), F.lit(DEFAULT_CONDITION)).alias("condition"),
        null_if_blank(F.col("year")).try_cast("int").alias("year"),
        _text_or_null(F.col("make")).alias("make"),
        _text_or_null(F.col("model")).alias("model"),
        _text_or_null(F.col("trim")).alias("trim"),
        to_enum(F.col("body_style"), BODY_STYLES).alias("body_style"),
        to_enum(cab_word, CAB_STYLES).alias("cab_style"),
        null_if_blank(F.col("price")).try_cast("double").alias("price"),
        null_if_blank(F.col("mileage")).try_cast("int").alias("mileage"),
        to_flag(F.col("free_carfax_report")).alias("free_carfax_report"),
        split_list(F.col("features"), ":").alias("features"),
        *keep,
    )


class MalformedLogError(ValueError):
    """Raised when malformed lines are found and dropping them is not allowed."""


def parse_event_log(raw: DataFrame, on_error: str = "drop", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed click-log events, one row per valid line (repeats kept), with the columns ``keep`` of the log.

    ``on_error='drop'`` leaves malformed lines out (see :func:`event_log_quarantine` for
    them and their reasons); ``on_error='raise'`` makes the job fail on the first
    malformed line instead. The check runs inside the scan, so no extra pass is needed.
    """
    checked = with_rejection_reason(raw)
    if on_error == "raise":
        checked = checked.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("malformed click-log line: "), F.col("reason"))))
             .otherwise(F.col("reason")))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'raise'")
    return typed_events(checked.filter(F.col("reason").isNull()), keep)


def short_events(raw: DataFrame) -> DataFrame:
    """First five log fields of lines with a user, type and subtype as raw lower-case text."""
    event = F.col("event")
    has_user = F.col("user_id").isNotNull() & (F.col("user_id") != "")
    return raw.filter(has_user).select(
        "user_id", "city",
        F.lower(event_type_word(event)).alias("event_type"),
        F.when(event.isNotNull(), F.lower(event_rest_words(event))).alias("event_subtype"),
        "event_time", "vin")


# Field labels of the value profile, in log order after the event is split in two.
PROFILE_FIELDS = ["user_id", "event_type", "event_subtype", "event_time", "city", "vin",
                  "condition", "year", "make", "model", "trim", "body_style", "cab_style",
                  "price", "mileage", "free_carfax_report", "features"]


def _plain_decimal(d: Column) -> Column:
    """A double with at least one fractional digit, no exponent and all its digits; null if infinite.

    A number such as ``1.5E-7`` is written by moving its decimal point.
    """
    text = d.cast("string")
    sign = F.when(d < 0, "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), r"[-.]", ""), r"(?<=\d)0+$", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    large = F.concat(sign, F.substring(whole, F.lit(1), power + 1), F.lit("."),
                     F.rpad(F.substring(whole, power + 2, F.length(whole)), F.greatest(F.length(whole) - power - 1, F.lit(1)), "0"))
    return (F.when(F.abs(d) == float("inf"), F.lit(None)).when(F.instr(text, "E") == 0, text)
             .when(power < 0, small).otherwise(large))


def _whole_text(c: Column) -> Column:
    """A whole number re-written plainly (``007`` gives ``7``); null if it does not parse."""
    return F.when(is_whole_number(c), c.try_cast("long").cast("string"))


def profile_pairs(raw: DataFrame) -> DataFrame:
    """One ``(field, value)`` row per non-empty field of every line, features itemised."""
    event = F.col("event")
    n_words = F.size(F.split(F.coalesce(event, F.lit("")), " "))
    price = F.when(is_number(F.col("price")), _plain_decimal(F.col("price").try_cast("double")))
    flag = (F.when(F.col("free_carfax_report") == "t", F.lit("true"))
             .when(F.col("free_carfax_report") == "f", F.lit("false")))
    values = {
        "user_id": F.col("user_id"),
        "event_type": event_type_word(event),
        "event_subtype": F.when(n_words.isin(2, 3), event_rest_words(event)),
        "event_time": F.col("event_time"),
        "city": F.col("city"), "vin": F.col("vin"), "condition": F.col("condition"),
        "year": _whole_text(F.col("year")),
        "make": F.col("make"), "model": F.col("model"), "trim": F.col("trim"),
        "body_style": F.col("body_style"), "cab_style": F.col("cab_style"),
        "price": price, "mileage": _whole_text(F.col("mileage")),
        "free_carfax_report": flag,
    }
    fixed = F.array(*[F.struct(F.lit(k).alias("field"), v.cast("string").alias("value"))
                      for k, v in values.items()])
    features = F.transform(split_list(F.col("features"), ":"),
                           lambda x: F.struct(F.lit("features").alias("field"), x.alias("value")))
    return (raw.select(F.inline(F.concat(fixed, features)))
               .filter(F.col("value").isNotNull() & (F.col("value") != "")))


def field_value_profile(raw: DataFrame) -> DataFrame:
    """Frequency of every value of every log field: ``field, value, count``."""
    return profile_pairs(raw).groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))


def event_log_quality_report(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, empty values and distinct non-null values.

    The table is unpivoted to ``(column, value)`` and aggregated twice, so the distinct
    counts need no per-column expansion and hot values are combined before the shuffle.
    """
    columns = columns or [c for c in EVENT_LOG_FIELDS + ["source_file"] if c in raw.columns]
    pairs = raw.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias("value"))
        for i, c in enumerate(columns)])))
    per_value = pairs.groupBy("position", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("column_name", "position").agg(
                F.sum("n").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("empties"),
                F.count("value").alias("distinct_values"))
            .select("column_name", F.col("position").cast("int"), "rows", "nulls", "empties",
                    "distinct_values"))


def late_arrivals_by_file(raw: DataFrame) -> DataFrame:
    """Per delivered file: lines, late lines (event day before arrival day), lines without a
    usable time and the largest delay in days."""
    arrival = F.regexp_extract("source_file", r"dt=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    good_time = is_event_time(F.col("event_time"))
    delay = F.datediff(F.col("arrival_date"), F.to_date(F.try_to_timestamp(F.col("event_time"))))
    return (raw.select("source_file", "event_time", arrival.alias("arrival_date"))
               .withColumn("_good", good_time)
               .withColumn("_delay", F.when(F.col("_good"), delay))
               .groupBy("source_file").agg(
                   F.first("arrival_date").alias("arrival_date"),
                   F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("_delay") > 0).alias("late_rows"),
                   F.count_if(~F.col("_good")).alias("bad_time_rows"),
                   F.coalesce(F.max(F.when(F.col("_delay") > 0, F.col("_delay"))), F.lit(0)).cast("int")
                    .alias("max_delay_days")))


def event_type_daily_counts(events: DataFrame) -> DataFrame:
    """Daily events and distinct users per event type and subtype of typed events."""
    return (events.groupBy(F.to_date("event_time").alias("day"), "event_type", "event_subtype")
                  .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def duplicate_log_lines(raw: DataFrame) -> DataFrame:
    """Per user id as written: lines delivered, distinct lines over the 16 log fields
    (two nulls equal), repeated lines and distinct delivering files."""
    line = F.struct(*[F.col(c) for c in EVENT_LOG_FIELDS])
    return (raw.groupBy("user_id").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_distinct(line).alias("distinct_lines"),
                F.count_distinct("source_file").alias("files"))
            .select("user_id", "lines", "distinct_lines",
                    (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"), "files"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per user of typed events: events, distinct vehicles and cities, first and last time."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("vin").alias("vins"),
        F.count_distinct("city").alias("cities"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"))
