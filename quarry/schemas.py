"""Fixed schemas and enum symbol lists of the clickstream records.

Schemas are never inferred: every reader passes one of these constants.
"""

from pyspark.sql.types import (ArrayType, BooleanType, FloatType, IntegerType, StringType,
                               StructField, StructType)

# The 16 tab-separated fields of one click-log line, in file order.
EVENT_LOG_FIELDS = [
    "user_id", "event", "event_time", "city", "vin", "condition", "year", "make", "model",
    "trim", "body_style", "cab_style", "price", "mileage", "free_carfax_report", "features",
]
EVENT_LOG_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_LOG_FIELDS])

# Headerless impression CSV: vehicle id, impression kind, count (kept as text for validation).
IMPRESSION_FIELDS = ["vin", "impression_type", "n"]
IMPRESSION_SCHEMA = StructType([StructField(name, StringType()) for name in IMPRESSION_FIELDS])

# Listing export with a header; every column is text.
LISTING_FIELDS = ["vin", "event", "event_time", "year", "make", "model", "trim", "price", "mileage"]
LISTING_SCHEMA = StructType([StructField(name, StringType()) for name in LISTING_FIELDS])

# Enum symbols of the session record schema, in schema order.
EVENT_TYPES = ["CHANGE", "CLICK", "DISPLAY", "EDIT", "SHOW", "SUBMIT", "VISIT"]
EVENT_SUBTYPES = [
    "ALTERNATIVE", "BADGES", "BADGE_DETAIL", "CONTACT_BANNER", "CONTACT_BUTTON", "CONTACT_FORM",
    "DEALER_PHONE", "FEATURES", "GET_DIRECTIONS", "MARKET_REPORT", "PHOTO_MODAL", "VEHICLE_HISTORY",
]
CONDITIONS = ["New", "Used", "CPO"]
DEFAULT_CONDITION = "Used"
BODY_STYLES = ["Chassis", "Convertible", "Coupe", "Hatchback", "Minivan", "Pickup", "SUV", "Sedan",
               "Van", "Wagon"]
CAB_STYLES = ["Regular", "Extended", "Crew"]

# Session types, in the order the classification rules try them.
SESSION_TYPES = ["submitter", "clicker", "shower", "visitor", "other"]

EVENT_SCHEMA = StructType([
    StructField("event_type", StringType()),
    StructField("event_subtype", StringType()),
    StructField("event_time", StringType()),
    StructField("city", StringType()),
    StructField("vin", StringType()),
    StructField("condition", StringType()),
    StructField("year", IntegerType()),
    StructField("make", StringType()),
    StructField("model", StringType()),
    StructField("trim", StringType()),
    StructField("body_style", StringType()),
    StructField("cab_style", StringType()),
    StructField("price", FloatType()),
    StructField("mileage", IntegerType()),
    StructField("free_carfax_report", BooleanType()),
    StructField("features", ArrayType(StringType())),
])
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

SESSION_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("events", ArrayType(EVENT_SCHEMA)),
])

# Key/value session record as stored: the key is the user id.
SESSION_RECORD_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("value", SESSION_SCHEMA),
])

# Avro schema for writing session records that keep the enum types of the record format.
SESSION_RECORD_AVRO_SCHEMA = """
{"type": "record", "name": "SessionRecord", "namespace": "quarry.sessions", "fields": [
  {"name": "key", "type": ["null", "string"]},
  {"name": "value", "type": ["null", {"type": "record", "name": "Session", "fields": [
    {"name": "user_id", "type": ["null", "string"]},
    {"name": "events", "type": ["null", {"type": "array", "items": ["null", {"type": "record", "name": "Event", "fields": [
      {"name": "event_type", "type": ["null", {"type": "enum", "name": "EventType", "symbols": %(types)s}]},
      {"name": "event_subtype", "type": ["null", {"type": "enum", "name": "EventSubtype", "symbols": %(subtypes)s}]},
      {"name": "event_time", "type": ["null", "string"]},
      {"name": "city", "type": ["null", "string"]},
      {"name": "vin", "type": ["null", "string"]},
      {"name": "condition", "type": ["null", "string"]},
      {"name": "year", "type": ["null", "int"]},
      {"name": "make", "type": ["null", "string"]},
      {"name": "model", "type": ["null", "string"]},
      {"name": "trim", "type": ["null", "string"]},
      {"name": "body_style", "type": ["null", "string"]},
      {"name": "cab_style", "type": ["null", "string"]},
      {"name": "price", "type": ["null", "float"]},
      {"name": "mileage", "type": ["null", "int"]},
      {"name": "free_carfax_report", "type": ["null", "boolean"]},
      {"name": "features", "type": ["null", {"type": "array", "items": ["null", "string"]}]}
    ]}]}]}
  ]}]}
]}
""" % {"types": str(EVENT_TYPES).replace("'", '"'), "subtypes": str(EVENT_SUBTYPES).replace("'", '"')}
