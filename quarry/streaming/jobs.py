"""Streaming jobs: word count, click-log field profile and per-vehicle session activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.events import parse_event_log, profile_pairs
from quarry.operators.text import tokenize
from quarry.operators.vehicles import vin_activity
from quarry.schemas import EVENT_FIELDS, EVENT_SUBTYPES


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running count of every raw token of a stream of ``line`` rows."""
    return tokenize(lines.select("line"), "raw").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def field_profile_stream(raw_log: DataFrame) -> DataFrame:
    """Running field-value profile of a stream of raw click-log lines."""
    return profile_pairs(raw_log).groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))


def user_vin_state_stream(raw_log: DataFrame) -> DataFrame:
    """Per-user session state of a stream of raw log lines: the first event's order key and
    vin, a flag per clicked subtype and the contact-form flag.

    These aggregates are unchanged by repeated lines and are updated by late ones, so a late
    line that precedes a session's first event moves its credit to the new first vin.
    """
    events = parse_event_log(raw_log, on_error="drop")
    order = F.struct(F.col("event_time"), *[F.col(c) for c in EVENT_FIELDS if c != "event_time"])
    t, s = F.col("event_type"), F.col("event_subtype")
    return events.groupBy("user_id").agg(
        F.min_by("vin", order).alias("vin"),
        *[F.bool_or(F.coalesce((t == "CLICK") & (s == sub), F.lit(False))).alias(f"clicked_{sub}")
          for sub in EVENT_SUBTYPES],
        F.bool_or(F.coalesce((t == "EDIT") | (s == "CONTACT_FORM"), F.lit(False))).alias("edited"))


USER_STATE_VALUES = ["vin", *[f"clicked_{s}" for s in EVENT_SUBTYPES], "edited"]


def vin_activity_from_state(user_state: DataFrame) -> DataFrame:
    """Per-vehicle activity from the current per-user state table."""
    clicked = F.filter(F.array(*[F.when(F.col(f"clicked_{s}"), F.lit(s)) for s in EVENT_SUBTYPES]),
                       lambda x: x.isNotNull())
    features = user_state.filter(F.col("vin").isNotNull()).select("user_id", "vin", clicked.alias("clicked"),
                                                                 "edited")
    return vin_activity(features)


# Columns of the vehicle catalog, each with its latest usable value.
CATALOG_VALUES = ["make", "model", "year", "trim", "price", "mileage"]


def vehicle_records(raw_log: DataFrame) -> DataFrame:
    """Per vehicle of some raw log lines: its valid lines, their first and last time, and the latest known value
    of each catalog column with its time. Such records merge in any order."""
    events = parse_event_log(raw_log).where(F.col("vin").isNotNull())
    usable = {c: F.col(c) > 0 if c in ("price", "mileage") else F.col(c).isNotNull() for c in CATALOG_VALUES}
    return events.groupBy("vin").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_seen_at"), F.max("event_time").alias("last_seen_at"),
        *[F.max(F.when(known, F.struct("event_time", c))).alias(c) for c, known in usable.items()])


def merge_vehicle_records(records: DataFrame) -> DataFrame:
    """One record per vehicle from the records of several batches."""
    return records.groupBy("vin").agg(
        F.sum("events").alias("events"), F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
        *[F.max(c).alias(c) for c in CATALOG_VALUES])


def vehicle_catalog(records: DataFrame) -> DataFrame:
    """The catalog's plain columns: of values known at the same latest time, the largest."""
    return records.select("vin", "events", "first_seen_at", "last_seen_at", *[F.col(f"{c}.{c}").alias(c) for c in CATALOG_VALUES])
