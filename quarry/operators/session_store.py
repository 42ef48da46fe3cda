"""User sessions that are stored and extended by one delivery of the log at a time.

The store holds each distinct event once, in folders by the day of the event, and one row per user
with the totals of the session. A delivery is compared only with the stored events of the days that
it has events of, so merging a day doesn't read or shuffle the rest of the store's events. Both
parts of a merge are listed together when they are complete: after a failure the store is as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sessions import event_id, flat_session_flags, session_type_of
from quarry.schemas import EVENT_FIELDS
from quarry.sources.commits import CommitList

EVENTS = ("user_id string, event_type string, event_subtype string, event_time timestamp_ntz, city string, vin string, "
          "condition string, year int, make string, model string, trim string, body_style string, cab_style string, "
          "price double, mileage int, free_carfax_report boolean, features array<string>, event_day date")
FLAGS = ["submitted", "clicked", "shown", "visited"]
USERS = ("user_id string, n_events long, submitted boolean, clicked boolean, shown boolean, visited boolean, "
         "last_time timestamp_ntz, events_added long, late_events long, session_type string")


class SessionStore:
    """The sessions stored under ``path``; an empty or missing folder is a store without sessions."""

    def __init__(self, spark: SparkSession, path: str):
        self.commits = CommitList(spark, path)
        parts = self.commits.parts()
        self.event_folders, self.user_folders = ([part.folder for part in parts if part.kind == kind] for kind in ("events", "users"))

    def events(self) -> DataFrame:
        """All stored events: ``user_id``, the event fields and ``event_day``.

        They are the events of :func:`quarry.operators.sessions.user_sessions` over all merged logs."""
        return self.commits.read("events", self.event_folders, EVENTS)

    def users(self, merge: int = -1) -> DataFrame:
        """One row per user after the last or the given merge (from 0): totals, session type and what the merge added."""
        return self.commits.read("users", [self.user_folders[merge]] if self.user_folders else [], USERS)

    def new_events(self, events: DataFrame) -> DataFrame:
        """Each distinct typed event that is not stored yet, with its ``event_day``.

        Events meet by their ids: each given event is moved once, and of a stored one only the id.
        """
        given = events.select("user_id", *EVENT_FIELDS, F.to_date("event_time").alias("event_day"))
        days = [row[0] for row in given.select("event_day").distinct().collect()]  # one row per calendar day
        stored = self.events().where(F.col("event_day").isin(days)).select(event_id().alias("id"))
        return given.withColumn("id", event_id()).repartition("id").dropDuplicates().join(stored, "id", "left_anti").drop("id")

    def merge(self, events: DataFrame) -> DataFrame:
        """Add typed events and return the users whose session changed.

        ``events_added`` are new to the session; ``late_events`` of them lie before the latest event that
        the user had. Events that are stored already add nothing.
        """
        new = self.new_events(events)
        number, folder = len(self.user_folders), self.commits.new_folder("events")
        new.write.partitionBy("event_day").parquet(folder)
        added = self.commits.read("events", [folder], EVENTS)

        before = self.users()
        known = before.select("user_id", F.col("last_time").alias("known_time"))
        changes = (added.join(known, "user_id", "left").groupBy("user_id").agg(
            *flat_session_flags(), F.max("event_time").alias("last_time"),
            F.count_if(F.col("event_time") < F.col("known_time")).alias("late_events")))
        old, add = before.alias("old"), changes.alias("add")
        n_added = F.coalesce("add.n_events", F.lit(0))
        merged = old.join(add, "user_id", "full").select(
            "user_id", (F.coalesce("old.n_events", F.lit(0)) + n_added).alias("n_events"),
            *[(F.coalesce(f"old.{flag}", F.lit(False)) | F.coalesce(f"add.{flag}", F.lit(False))).alias(flag) for flag in FLAGS],
            F.greatest("old.last_time", "add.last_time").alias("last_time"), n_added.alias("events_added"),
            F.coalesce("add.late_events", F.lit(0)).alias("late_events"))
        users = self.commits.new_folder("users")
        merged.withColumn("session_type", session_type_of(F.col("n_events"), *map(F.col, FLAGS))).write.parquet(users)
        self.commits.add(("events", number, folder), ("users", number, users))
        self.event_folders.append(folder)
        self.user_folders.append(users)
        return self.changed(number)

    def changed(self, merge: int) -> DataFrame:
        """The users whose session the given merge changed."""
        return self.users(merge).where("events_added > 0")
