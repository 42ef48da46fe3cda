"""Jobs over stored key/value session records (``session_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import sessions as ss
from quarry.operators import vehicles as vh
from quarry.sources.readers import read_table


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "session_records")


def session_events_flat(spark: SparkSession, tables: str) -> DataFrame:
    """One row per stored event with its position in the session."""
    return ss.session_events_flat(_records(spark, tables))


def session_types(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored session's event count and type."""
    return ss.session_types(_records(spark, tables))


def oversized_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Stored sessions of 100 or more events."""
    return ss.oversized_sessions(_records(spark, tables))


def classify_and_sample_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Typed stored sessions with a reproducible share of clickers and showers kept."""
    return ss.classify_and_sample_sessions(_records(spark, tables))


def session_category_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Per session type: read, written, rejected and oversized sessions of the sampler."""
    return ss.session_category_counters(_records(spark, tables))


def subtype_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per session type and subtype: moments of per-session subtype counts."""
    return ss.subtype_stats(ss.record_summaries(_records(spark, tables)))


def subtype_stats_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Subtype statistics with ``any`` totals over types and subtypes."""
    return ss.subtype_stats_rollup(ss.record_summaries(_records(spark, tables)))


def approx_session_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per session type: approximate median, 90th and 99th percentile of length."""
    return ss.session_length_quantiles(_records(spark, tables))


def session_vin_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each session credited to its first vin, with click kinds and contact flag."""
    return vh.session_vin_features(_records(spark, tables))


def vin_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per credited vin: sessions, sessions per click kind, contact-form sessions."""
    return vh.vin_activity(vh.session_vin_features(_records(spark, tables)))


def vin_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per credited vin: session activity joined with impression totals."""
    activity = vh.vin_activity(vh.session_vin_features(_records(spark, tables)))
    totals = vh.impression_totals(read_table(spark, tables, "impressions"))
    return vh.vin_report(activity, totals)


# Typed sessions in SQL: user, length and type by the first matching rule.
_TYPED_SQL = """
  SELECT key AS user_id, len(coalesce(value.events, [])) AS n_events, value.events AS events,
    CASE WHEN len(coalesce(value.events, [])) >= 100 THEN 'other'
         WHEN len(list_filter(coalesce(value.events, []), lambda e: e.event_type IN ('EDIT','CHANGE','SUBMIT')
                                                    AND e.event_subtype = 'CONTACT_FORM')) > 0 THEN 'submitter'
         WHEN len(list_filter(coalesce(value.events, []), lambda e: e.event_type = 'CLICK')) > 0 THEN 'clicker'
         WHEN len(list_filter(coalesce(value.events, []), lambda e: e.event_type IN ('SHOW','DISPLAY'))) > 0 THEN 'shower'
         WHEN len(list_filter(coalesce(value.events, []), lambda e: e.event_type = 'VISIT')) > 0 THEN 'visitor'
         ELSE 'other' END AS session_type
  FROM session_records
"""

SESSION_TYPES_SQL = f"SELECT user_id, CAST(n_events AS INTEGER) AS n_events, session_type FROM ({_TYPED_SQL})"

OVERSIZED_SESSIONS_SQL = """
SELECT key AS user_id, CAST(len(value.events) AS INTEGER) AS n_events,
       CAST(len(list_distinct(list_filter([e.vin FOR e IN value.events], lambda v: v IS NOT NULL))) AS BIGINT) AS distinct_vins,
       list_min([e.event_time FOR e IN value.events]) AS first_time,
       list_max([e.event_time FOR e IN value.events]) AS last_time
FROM session_records WHERE len(coalesce(value.events, [])) >= 100
"""

SESSION_EVENTS_FLAT_SQL = """
SELECT key AS user_id, CAST(i - 1 AS INTEGER) AS position, e.event_type, e.event_subtype, e.event_time, e.city,
       e.vin, e.condition, e.year, e.make, e.model, e.trim, e.body_style, e.cab_style, e.price, e.mileage,
       e.free_carfax_report, e.features
FROM (SELECT key, value.events[i] AS e, i
      FROM session_records, LATERAL (SELECT UNNEST(range(1, len(coalesce(value.events, [])) + 1)) AS i))
"""

_SUBTYPES = ["ALTERNATIVE", "BADGES", "BADGE_DETAIL", "CONTACT_BANNER", "CONTACT_BUTTON", "CONTACT_FORM",
             "DEALER_PHONE", "FEATURES", "GET_DIRECTIONS", "MARKET_REPORT", "PHOTO_MODAL", "VEHICLE_HISTORY"]

_CELLS_SQL = f"""
  SELECT t.session_type, s.subtype AS event_subtype,
         CAST(len(list_filter(coalesce(t.events, []), lambda e: e.event_subtype = s.subtype)) AS BIGINT) AS c
  FROM ({_TYPED_SQL}) t, (SELECT UNNEST({_SUBTYPES!r}) AS subtype) s
  WHERE t.session_type <> 'other'
"""

SUBTYPE_STATS_SQL = f"""
SELECT session_type, event_subtype, count(*) AS session_count, CAST(sum(c) AS BIGINT) AS total_count,
       CAST(sum(c * c) AS BIGINT) AS sum_of_squares, sum(c) / count(*) AS mean,
       sum(c * c) / count(*) - (sum(c) / count(*)) ^ 2 AS variance
FROM ({_CELLS_SQL}) GROUP BY session_type, event_subtype
"""

SUBTYPE_STATS_ROLLUP_SQL = f"""
SELECT coalesce(session_type, 'any') AS session_type, event_subtype, count(*) AS session_count,
       CAST(sum(c) AS BIGINT) AS total_count, CAST(sum(c * c) AS BIGINT) AS sum_of_squares,
       sum(c) / count(*) AS mean, sum(c * c) / count(*) - (sum(c) / count(*)) ^ 2 AS variance
FROM ({_CELLS_SQL}
      UNION ALL SELECT session_type, 'any', 1 FROM ({_TYPED_SQL}) WHERE session_type <> 'other')
GROUP BY GROUPING SETS ((session_type, event_subtype), (event_subtype))
"""

SESSION_VIN_FEATURES_SQL = """
SELECT key AS user_id, value.events[1].vin AS vin,
       list_sort(list_distinct(list_filter([e.event_subtype FOR e IN value.events IF e.event_type = 'CLICK'],
                                           lambda x: x IS NOT NULL))) AS clicked,
       coalesce(len(list_filter(value.events, lambda e: e.event_type = 'EDIT' OR e.event_subtype = 'CONTACT_FORM')) > 0,
                false) AS edited
FROM session_records WHERE len(coalesce(value.events, [])) > 0 AND value.events[1].vin IS NOT NULL
"""

VIN_ACTIVITY_SQL = f"""
WITH f AS ({SESSION_VIN_FEATURES_SQL}),
a AS (SELECT vin, count(*) AS unique_users, count(*) FILTER (WHERE edited) AS edit_contact_form FROM f GROUP BY vin),
c AS (SELECT vin, s, count(*) AS n FROM (SELECT vin, unnest(clicked) AS s FROM f) GROUP BY vin, s),
m AS (SELECT vin, map_from_entries(list(struct_pack(k := s, v := n))) AS clicks FROM c GROUP BY vin)
SELECT a.vin, a.unique_users, coalesce(m.clicks, MAP {{}}) AS clicks, a.edit_contact_form
FROM a LEFT JOIN m ON a.vin = m.vin
"""

VIN_REPORT_SQL = f"""
WITH act AS ({VIN_ACTIVITY_SQL}),
imp AS (SELECT vin, sum(CASE WHEN impression_type = 'SRP' THEN CAST(n AS BIGINT) ELSE 0 END) AS srps,
               sum(CASE WHEN impression_type = 'VDP' THEN CAST(n AS BIGINT) ELSE 0 END) AS vdps
        FROM impressions WHERE regexp_matches(coalesce(n, ''), '^[+-]?\\d+$') GROUP BY vin)
SELECT act.vin, unique_users, clicks, edit_contact_form, CAST(coalesce(srps, 0) AS BIGINT) AS marketplace_srps,
       CAST(coalesce(vdps, 0) AS BIGINT) AS marketplace_vdps
FROM act LEFT JOIN imp ON act.vin = imp.vin
"""
