"""Jobs over the raw click log table ``event_log`` (and ``impressions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import events as ev
from quarry.operators import sessions as ss
from quarry.operators import vehicles as vh
from quarry.operators.session_store import SessionStore
from quarry.session import scratch_path
from quarry.sources.readers import read_city_buckets, read_table
from quarry.sources.writers import write_city_buckets


def _raw_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "event_log")


def _parsed_log(spark: SparkSession, tables: str) -> DataFrame:
    return ev.parse_event_log(_raw_log(spark, tables), on_error="drop")


def parse_event_log(spark: SparkSession, tables: str) -> DataFrame:
    """Typed events of every valid log line."""
    return _parsed_log(spark, tables)


def event_log_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Log lines that fail validation, with the first reason."""
    return ev.event_log_quarantine(_raw_log(spark, tables))


def short_events(spark: SparkSession, tables: str) -> DataFrame:
    """First five fields of each line with a user, type and subtype as lower-case text."""
    return ev.short_events(_raw_log(spark, tables))


def field_value_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency of every value of every log field."""
    return ev.field_value_profile(_raw_log(spark, tables))


def event_log_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, nulls, empties and distinct values per raw log column."""
    return ev.event_log_quality_report(_raw_log(spark, tables))


def late_arrivals_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: lines, late lines, lines without a usable time, largest delay."""
    return ev.late_arrivals_by_file(_raw_log(spark, tables))


def event_type_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily valid events and distinct users per event type and subtype."""
    return ev.event_type_daily_counts(_parsed_log(spark, tables))


def duplicate_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per user id: delivered, distinct and repeated lines, and delivering files."""
    return ev.duplicate_log_lines(_raw_log(spark, tables))


def user_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per user: valid events, distinct vehicles and cities, first and last time."""
    return ev.user_activity_summary(_parsed_log(spark, tables))


# ---------------------------------------------------------------- city sessions

def _short(spark: SparkSession, tables: str) -> DataFrame:
    return ev.short_events(_raw_log(spark, tables))


def city_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """One time-ordered session per user and city."""
    return ss.city_sessions(_short(spark, tables))


def city_session_events(spark: SparkSession, tables: str) -> DataFrame:
    """City sessions as one row per event with its position in the session."""
    return ss.city_session_events(_short(spark, tables))


def passive_shower_flags(spark: SparkSession, tables: str) -> DataFrame:
    """City sessions that were only shown something and never engaged."""
    return ss.passive_shower_flags(_short(spark, tables))


def city_sessions_bucketed(spark: SparkSession, tables: str) -> DataFrame:
    """City sessions with a tenth of passive showers kept, and their output bucket."""
    return ss.city_sessions_bucketed(_short(spark, tables))


def city_sessions_written(spark: SparkSession, tables: str) -> DataFrame:
    """The sampled city sessions written as text into six sorted outputs, and read back with their places."""
    sessions, path = city_sessions_bucketed(spark, tables), scratch_path(spark, "city-sessions")
    write_city_buckets(sessions, path, ss.city_session_line(sessions))
    return read_city_buckets(spark, path)


def city_session_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Audit counts of the city-session sampler."""
    return ss.city_session_counters(_short(spark, tables))


def city_bucket_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Each city with its output bucket, users and lines."""
    return ss.city_bucket_assignment(_short(spark, tables))


# ---------------------------------------------------------------- user sessions from the log

def session_store_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Each delivery day merged into the stored user sessions, and what it changed for which user.

    The events are first laid out in one folder per delivery day, as logs arrive.
    """
    staged, arrival = scratch_path(spark, "deliveries"), F.regexp_extract("source_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    log = _raw_log(spark, tables).withColumn("arrival_date", arrival.try_cast("date"))
    ev.parse_event_log(log, keep=("arrival_date",)).write.partitionBy("arrival_date").parquet(staged)
    log = spark.read.parquet(staged)
    days = [row[0] for row in log.select("arrival_date").distinct().orderBy("arrival_date").collect()]
    store, changes = SessionStore(spark, scratch_path(spark, "session-store")), None
    for day in days:
        changed = store.merge(log.where(F.col("arrival_date").eqNullSafe(F.lit(day)))).select(
            F.lit(day).cast("date").alias("arrival_date"), "user_id", "events_added", "late_events",
            F.col("n_events").alias("events_after"), "session_type")
        changes = changed if changes is None else changes.union(changed)
    return changes


def user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """One time-ordered session per user of valid lines, repeats removed."""
    return ss.user_sessions(_parsed_log(spark, tables))


def user_session_events(spark: SparkSession, tables: str) -> DataFrame:
    """User sessions as one row per distinct valid event with its position."""
    return ss.user_session_events(_parsed_log(spark, tables))


def session_type_counts_from_log(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions, events and oversized sessions per session type of the log's user sessions."""
    return ss.session_type_counts(ss.log_session_summaries(_parsed_log(spark, tables)))


def subtype_stats_from_log(spark: SparkSession, tables: str) -> DataFrame:
    """Per session type and subtype (with ``any`` totals): moments of per-session counts."""
    return ss.subtype_stats_rollup(ss.log_session_summaries(_parsed_log(spark, tables)))


def vin_report_from_log(spark: SparkSession, tables: str) -> DataFrame:
    """Per credited vehicle: sessions, clicks by kind, contact-form sessions, impressions."""
    activity = vh.vin_activity(vh.log_vin_features(_parsed_log(spark, tables)))
    totals = vh.impression_totals(read_table(spark, tables, "impressions"))
    return vh.vin_report(activity, totals)


# Typed-event validation in SQL, shared by the oracle statements below.
_VALID_LOG = r"""
  SELECT * FROM event_log
  WHERE coalesce(user_id, '') <> ''
    AND upper(split_part(coalesce(event, ''), ' ', 1)) IN ('VISIT','CLICK','SHOW','DISPLAY','SUBMIT','EDIT','CHANGE')
    AND regexp_matches(coalesce(event_time, ''), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
    AND try_cast(event_time AS TIMESTAMP) IS NOT NULL
    AND (coalesce(year, '') = '' OR regexp_matches(year, '^[+-]?\d+$'))
    AND (coalesce(mileage, '') = '' OR regexp_matches(mileage, '^[+-]?\d+$'))
    AND (coalesce(price, '') = '' OR regexp_matches(price, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
"""

SHORT_EVENTS_SQL = """
SELECT user_id, city, lower(split_part(event, ' ', 1)) AS event_type,
       CASE WHEN event IS NULL THEN NULL
            WHEN strpos(event, ' ') > 0 THEN lower(substr(event, strpos(event, ' ') + 1))
            ELSE '' END AS event_subtype,
       event_time, vin
FROM event_log WHERE coalesce(user_id, '') <> ''
"""

EVENT_LOG_QUARANTINE_SQL = r"""
SELECT * FROM (
  SELECT user_id, event, event_time, city, vin, condition, year, make, model, trim, body_style,
         cab_style, price, mileage, free_carfax_report, features, source_file,
    CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user'
         WHEN upper(split_part(coalesce(event, ''), ' ', 1)) NOT IN
              ('VISIT','CLICK','SHOW','DISPLAY','SUBMIT','EDIT','CHANGE') THEN 'unknown_event'
         WHEN NOT regexp_matches(coalesce(event_time, ''), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
              OR try_cast(event_time AS TIMESTAMP) IS NULL THEN 'bad_time'
         WHEN (coalesce(year, '') <> '' AND NOT regexp_matches(year, '^[+-]?\d+$'))
           OR (coalesce(mileage, '') <> '' AND NOT regexp_matches(mileage, '^[+-]?\d+$'))
           OR (coalesce(price, '') <> '' AND NOT regexp_matches(price, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
              THEN 'bad_number'
    END AS reason
  FROM event_log) WHERE reason IS NOT NULL
"""

LATE_ARRIVALS_BY_FILE_SQL = r"""
SELECT source_file, any_value(arrival) AS arrival_date, count(*) AS rows,
       count(*) FILTER (WHERE good AND datediff('day', try_cast(event_time AS TIMESTAMP)::DATE, arrival) > 0) AS late_rows,
       count(*) FILTER (WHERE NOT good) AS bad_time_rows,
       CAST(coalesce(max(CASE WHEN good THEN datediff('day', try_cast(event_time AS TIMESTAMP)::DATE, arrival) END)
                     FILTER (WHERE good AND datediff('day', try_cast(event_time AS TIMESTAMP)::DATE, arrival) > 0), 0) AS INTEGER)
         AS max_delay_days
FROM (SELECT source_file, event_time,
             CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS arrival,
             coalesce(regexp_matches(event_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
                      AND try_cast(event_time AS TIMESTAMP) IS NOT NULL, false) AS good
      FROM event_log)
GROUP BY source_file
"""

DUPLICATE_LOG_LINES_SQL = """
SELECT user_id, count(*) AS lines,
       count(DISTINCT (event, event_time, city, vin, condition, year, make, model, trim, body_style,
                       cab_style, price, mileage, free_carfax_report, features)) AS distinct_lines,
       count(*) - count(DISTINCT (event, event_time, city, vin, condition, year, make, model, trim,
                                  body_style, cab_style, price, mileage, free_carfax_report, features))
         AS repeated_lines,
       count(DISTINCT source_file) AS files
FROM event_log GROUP BY user_id
"""

EVENT_TYPE_DAILY_COUNTS_SQL = f"""
SELECT CAST(CAST(event_time AS TIMESTAMP) AS DATE) AS day, upper(split_part(event, ' ', 1)) AS event_type,
       CASE WHEN replace(upper(substr(event, strpos(event, ' ') + 1)), ' ', '_') IN
            ('ALTERNATIVE','BADGES','BADGE_DETAIL','CONTACT_BANNER','CONTACT_BUTTON','CONTACT_FORM',
             'DEALER_PHONE','FEATURES','GET_DIRECTIONS','MARKET_REPORT','PHOTO_MODAL','VEHICLE_HISTORY')
             AND strpos(event, ' ') > 0
            THEN replace(upper(substr(event, strpos(event, ' ') + 1)), ' ', '_') END AS event_subtype,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM ({_VALID_LOG}) GROUP BY ALL
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS events,
       count(DISTINCT CASE WHEN coalesce(vin, '') IN ('', 'null') THEN NULL ELSE vin END) AS vins,
       count(DISTINCT CASE WHEN coalesce(city, '') IN ('', 'null') THEN NULL ELSE city END) AS cities,
       min(CAST(event_time AS TIMESTAMP)) AS first_time, max(CAST(event_time AS TIMESTAMP)) AS last_time
FROM ({_VALID_LOG}) GROUP BY user_id
"""

PASSIVE_SHOWER_FLAGS_SQL = f"""
SELECT user_id, city, count(*) AS n_events,
       coalesce(bool_or(event_type IN ('show', 'display')), false)
       AND NOT coalesce(bool_or(event_type IN ('edit', 'change', 'submit', 'click')
                                OR (event_subtype = 'contact form' AND coalesce(event_type, '') <> 'visit')), false)
         AS passive
FROM ({SHORT_EVENTS_SQL}) GROUP BY user_id, city
"""

CITY_SESSIONS_SQL = f"""
SELECT user_id, city,
       list({{'event_type': event_type, 'event_subtype': event_subtype, 'event_time': event_time, 'vin': vin}}
            ORDER BY event_time ASC NULLS FIRST, event_type ASC NULLS FIRST, event_subtype ASC NULLS FIRST,
                     vin ASC NULLS FIRST) AS events
FROM ({SHORT_EVENTS_SQL}) GROUP BY user_id, city
"""

_SUBTYPE_LIST = ("'ALTERNATIVE','BADGES','BADGE_DETAIL','CONTACT_BANNER','CONTACT_BUTTON','CONTACT_FORM',"
                 "'DEALER_PHONE','FEATURES','GET_DIRECTIONS','MARKET_REPORT','PHOTO_MODAL','VEHICLE_HISTORY'")


def _canonical(expr: str, symbols: list[str]) -> str:
    whens = " ".join(f"WHEN '{s.lower()}' THEN '{s}'" for s in symbols)
    return f"CASE {expr} {whens} END"


PARSE_EVENT_LOG_SQL = f"""
SELECT user_id, upper(split_part(event, ' ', 1)) AS event_type,
       CASE WHEN strpos(event, ' ') > 0
             AND replace(upper(substr(event, strpos(event, ' ') + 1)), ' ', '_') IN ({_SUBTYPE_LIST})
            THEN replace(upper(substr(event, strpos(event, ' ') + 1)), ' ', '_') END AS event_subtype,
       CAST(event_time AS TIMESTAMP) AS event_time,
       CASE WHEN coalesce(city, '') IN ('', 'null') THEN NULL ELSE city END AS city,
       CASE WHEN coalesce(vin, '') IN ('', 'null') THEN NULL ELSE vin END AS vin,
       coalesce({_canonical("lower(trim(condition))", ["New", "Used", "CPO"])}, 'Used') AS condition,
       CAST(nullif(year, '') AS INTEGER) AS year,
       CASE WHEN coalesce(make, '') IN ('', 'null') THEN NULL ELSE make END AS make,
       CASE WHEN coalesce(model, '') IN ('', 'null') THEN NULL ELSE model END AS model,
       CASE WHEN coalesce(trim, '') IN ('', 'null') THEN NULL ELSE trim END AS trim,
       {_canonical("lower(trim(body_style))", ["Chassis", "Convertible", "Coupe", "Hatchback", "Minivan",
                                               "Pickup", "SUV", "Sedan", "Van", "Wagon"])} AS body_style,
       {_canonical("lower(split_part(trim(cab_style), ' ', 1))", ["Regular", "Extended", "Crew"])} AS cab_style,
       CAST(nullif(price, '') AS DOUBLE) AS price,
       CAST(nullif(mileage, '') AS INTEGER) AS mileage,
       coalesce(free_carfax_report = 't', false) AS free_carfax_report,
       list_filter(string_split(coalesce(features, ''), ':'), lambda x: x <> '') AS features
FROM ({_VALID_LOG})
"""

_PROFILE_PARTS = [
    "SELECT 'user_id' AS field, user_id AS value FROM event_log",
    "SELECT 'event_type', split_part(event, ' ', 1) FROM event_log",
    "SELECT 'event_subtype', CASE WHEN len(string_split(event, ' ')) IN (2, 3) "
    "THEN substr(event, strpos(event, ' ') + 1) END FROM event_log",
    *[f"SELECT '{c}', {c} FROM event_log" for c in ["event_time", "city", "vin", "condition"]],
    "SELECT 'year', CASE WHEN regexp_matches(year, '^[+-]?\\d+$') THEN CAST(CAST(year AS BIGINT) AS VARCHAR) END "
    "FROM event_log",
    *[f"SELECT '{c}', {c} FROM event_log" for c in ["make", "model", "trim", "body_style", "cab_style"]],
    "SELECT 'price', CASE WHEN regexp_matches(price, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
    "THEN CAST(CAST(price AS DOUBLE) AS VARCHAR) END FROM event_log",
    "SELECT 'mileage', CASE WHEN regexp_matches(mileage, '^[+-]?\\d+$') "
    "THEN CAST(CAST(mileage AS BIGINT) AS VARCHAR) END FROM event_log",
    "SELECT 'free_carfax_report', CASE free_carfax_report WHEN 't' THEN 'true' WHEN 'f' THEN 'false' END "
    "FROM event_log",
    "SELECT 'features', unnest(string_split(coalesce(features, ''), ':')) FROM event_log",
]

FIELD_VALUE_PROFILE_SQL = f"""
SELECT field, value, count(*) AS count FROM ({" UNION ALL ".join(_PROFILE_PARTS)})
WHERE value IS NOT NULL AND value <> '' GROUP BY field, value
"""

_QUALITY_COLUMNS = ["user_id", "event", "event_time", "city", "vin", "condition", "year", "make", "model", "trim",
                    "body_style", "cab_style", "price", "mileage", "free_carfax_report", "features", "source_file"]

EVENT_LOG_QUALITY_REPORT_SQL = """
SELECT column_name, CAST(position AS INTEGER) AS position, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls, count(*) FILTER (WHERE value = '') AS empties,
       count(DISTINCT value) AS distinct_values
FROM ({parts}) GROUP BY column_name, position
""".format(parts=" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, {c} AS value FROM event_log"
    for i, c in enumerate(_QUALITY_COLUMNS)))

CITY_SESSION_EVENTS_SQL = f"""
SELECT user_id, city,
       CAST(row_number() OVER (PARTITION BY user_id, city
            ORDER BY event_time ASC NULLS FIRST, event_type ASC NULLS FIRST, event_subtype ASC NULLS FIRST,
                     vin ASC NULLS FIRST) - 1 AS INTEGER) AS position,
       event_type, event_subtype, event_time, vin
FROM ({SHORT_EVENTS_SQL})
"""

# The 32-bit city hash restated over the city's characters (all cities in the basic plane).
CITY_BUCKET_ASSIGNMENT_SQL = f"""
SELECT city, CAST(CASE WHEN city IS NULL OR city = '' THEN 0
                       ELSE abs((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 6) END AS INTEGER) AS bucket,
       sessions, events
FROM (
  SELECT city, count(DISTINCT user_id) AS sessions, count(*) AS events,
         list_reduce(list_prepend(0::BIGINT, list_transform(string_split(coalesce(city, ''), ''),
                                                            lambda c: unicode(c)::BIGINT)),
                     lambda h, x: (h * 31 + x) % 4294967296) AS h
  FROM ({SHORT_EVENTS_SQL}) GROUP BY city)
"""

# User sessions in SQL: distinct typed events per user, then the session type by the first
# matching rule.
_SESSION_TYPE_SQL = f"""
  WITH e AS (SELECT DISTINCT * FROM ({PARSE_EVENT_LOG_SQL})),
  s AS (
    SELECT user_id, count(*) AS n,
           coalesce(bool_or(event_type IN ('EDIT', 'CHANGE', 'SUBMIT') AND event_subtype = 'CONTACT_FORM'), false) AS sub,
           coalesce(bool_or(event_type = 'CLICK'), false) AS clk,
           coalesce(bool_or(event_type IN ('SHOW', 'DISPLAY')), false) AS shw,
           coalesce(bool_or(event_type = 'VISIT'), false) AS vis,
           {", ".join(f"count(*) FILTER (WHERE event_subtype = '{x}') AS c_{x.lower()}" for x in
                      _SUBTYPE_LIST.replace("'", "").split(","))}
    FROM e GROUP BY user_id)
  SELECT *, CASE WHEN n >= 100 THEN 'other' WHEN sub THEN 'submitter' WHEN clk THEN 'clicker'
                 WHEN shw THEN 'shower' WHEN vis THEN 'visitor' ELSE 'other' END AS session_type
  FROM s
"""

SESSION_TYPE_COUNTS_FROM_LOG_SQL = f"""
SELECT session_type, count(*) AS sessions, CAST(sum(n) AS BIGINT) AS events,
       count(*) FILTER (WHERE n >= 100) AS oversized
FROM ({_SESSION_TYPE_SQL}) GROUP BY session_type
"""

SUBTYPE_STATS_FROM_LOG_SQL = """
WITH t AS ({typed}),
cells AS (
  {cells}
  UNION ALL SELECT session_type, 'any', 1 FROM t WHERE session_type <> 'other')
SELECT coalesce(session_type, 'any') AS session_type, event_subtype, count(*) AS session_count,
       CAST(sum(c) AS BIGINT) AS total_count, CAST(sum(c * c) AS BIGINT) AS sum_of_squares,
       sum(c) / count(*) AS mean, sum(c * c) / count(*) - (sum(c) / count(*)) ^ 2 AS variance
FROM cells GROUP BY GROUPING SETS ((session_type, event_subtype), (event_subtype))
""".format(typed=_SESSION_TYPE_SQL, cells=" UNION ALL ".join(
    f"SELECT session_type, '{x}' AS event_subtype, CAST(c_{x.lower()} AS BIGINT) AS c FROM t "
    f"WHERE session_type <> 'other'" for x in _SUBTYPE_LIST.replace("'", "").split(",")))

USER_SESSION_EVENTS_SQL = f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_time NULLS FIRST,
         event_type NULLS FIRST, event_subtype NULLS FIRST, city NULLS FIRST, vin NULLS FIRST, condition NULLS FIRST,
         year NULLS FIRST, make NULLS FIRST, model NULLS FIRST, trim NULLS FIRST, body_style NULLS FIRST,
         cab_style NULLS FIRST, price NULLS FIRST, mileage NULLS FIRST, free_carfax_report NULLS FIRST,
         features NULLS FIRST) - 1 AS INTEGER) AS position,
       event_type, event_subtype, event_time, city, vin, condition, year, make, model, trim, body_style,
       cab_style, CAST(price AS FLOAT) AS price, mileage, free_carfax_report, features
FROM (SELECT DISTINCT * FROM ({PARSE_EVENT_LOG_SQL}))
"""

VIN_REPORT_FROM_LOG_SQL = f"""
WITH e AS ({PARSE_EVENT_LOG_SQL}),
first AS (
  SELECT user_id, vin FROM (
    SELECT user_id, vin, row_number() OVER (PARTITION BY user_id ORDER BY event_time NULLS FIRST,
           event_type NULLS FIRST, event_subtype NULLS FIRST, city NULLS FIRST, vin NULLS FIRST) AS r FROM e)
  WHERE r = 1 AND vin IS NOT NULL),
flags AS (
  SELECT user_id, coalesce(bool_or(event_type = 'EDIT' OR event_subtype = 'CONTACT_FORM'), false) AS edited
  FROM e GROUP BY user_id),
clicks AS (SELECT DISTINCT user_id, event_subtype AS s FROM e WHERE event_type = 'CLICK' AND event_subtype IS NOT NULL),
act AS (
  SELECT f.vin, count(*) AS unique_users, count(*) FILTER (WHERE g.edited) AS edit_contact_form
  FROM first f JOIN flags g USING (user_id) GROUP BY f.vin),
km AS (
  SELECT vin, map_from_entries(list(struct_pack(k := s, v := n))) AS clicks FROM (
    SELECT f.vin, c.s, count(*) AS n FROM first f JOIN clicks c USING (user_id) GROUP BY f.vin, c.s)
  GROUP BY vin),
imp AS (SELECT vin, sum(CASE WHEN impression_type = 'SRP' THEN CAST(n AS BIGINT) ELSE 0 END) AS srps,
               sum(CASE WHEN impression_type = 'VDP' THEN CAST(n AS BIGINT) ELSE 0 END) AS vdps
        FROM impressions WHERE regexp_matches(coalesce(n, ''), '^[+-]?\\d+$') GROUP BY vin)
SELECT act.vin, unique_users, coalesce(km.clicks, MAP {{}}) AS clicks, edit_contact_form,
       CAST(coalesce(srps, 0) AS BIGINT) AS marketplace_srps, CAST(coalesce(vdps, 0) AS BIGINT) AS marketplace_vdps
FROM act LEFT JOIN km ON act.vin = km.vin LEFT JOIN imp ON act.vin = imp.vin
"""
