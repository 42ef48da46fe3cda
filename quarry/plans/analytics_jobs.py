"""Approximate aggregates and the vehicle graph, over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import events as ev
from quarry.operators import graph, sketches
from quarry.operators.text import tokenize
from quarry.session import checkpoint_dir
from quarry.sources.readers import read_table


def approx_distinct_users_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Per city as written: estimated distinct users and exact lines."""
    short = ev.short_events(read_table(spark, tables, "event_log"))
    return sketches.approx_distinct_by_group(short, ["city"], "user_id", name="users_estimate")


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct raw tokens of the corpus."""
    words = tokenize(read_table(spark, tables, "text_lines").select("line"), "raw")
    return sketches.bottom_k_distinct(words, "word").select(
        F.col("estimate").alias("distinct_words_estimate"))


def approx_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Heavy-hitter lower-cased words with estimated counts and rank."""
    words = tokenize(read_table(spark, tables, "text_lines").select("line"), "lower")
    return sketches.heavy_hitters(words)


def vin_user_components(spark: SparkSession, tables: str) -> DataFrame:
    """Vehicles grouped into components linked by shared viewers."""
    checkpoint_dir(spark)
    events = ev.parse_event_log(read_table(spark, tables, "event_log"))
    return graph.vin_user_components(events.select("user_id", "vin"))


APPROX_DISTINCT_USERS_EXACT_SQL = """
SELECT city, count(DISTINCT user_id) AS users, count(*) AS events
FROM event_log WHERE coalesce(user_id, '') <> '' GROUP BY city
"""
