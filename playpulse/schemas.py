"""Declared schemas of the inputs and of the relations the jobs produce.

Raw payload leaves are declared as text so one malformed value never fails a
read; staging types them.
"""

from pyspark.sql import types as T

S = T.StringType()

EVENT_DATA = T.StructType([T.StructField(n, S) for n in
                           ["activity_id", "source", "duration", "completed", "collection_id", "loading_time"]])
EVENT_CONTEXT = T.StructType([
    T.StructField("device", T.StructType([T.StructField(n, S) for n in ["device_id", "brand", "model"]])),
    T.StructField("os", T.StructType([T.StructField(n, S) for n in ["name", "version"]])),
    T.StructField("app", T.StructType([T.StructField(n, S) for n in ["version", "build"]])),
])

# Raw device events, as parsed from JSON lines.
APP_EVENTS = T.StructType([
    T.StructField("event_id", S), T.StructField("name", S), T.StructField("occurred_at", S),
    T.StructField("user_id", S), T.StructField("child_id", S),
    T.StructField("data", EVENT_DATA), T.StructField("context", EVENT_CONTEXT),
])

# Account records exported by the backend.
APP_USERS = T.StructType([
    T.StructField("user_id", S), T.StructField("children_ids", T.ArrayType(S)),
    T.StructField("country_code", S), T.StructField("registration_at", S),
    T.StructField("trial_start_at", S), T.StructField("trial_end_at", S),
    T.StructField("subscription_start_at", S), T.StructField("subscription_expire_at", S),
])

# Content metadata from the app backend.
ACTIVITIES = T.StructType([T.StructField(n, S) for n in ["activity_id", "name", "type", "subtype"]])

# Analytics-side play log, catalog and store purchases (CSV seeds).
ACTIVITY_EVENTS = T.StructType([
    T.StructField("event_id", S), T.StructField("user_id", T.LongType()),
    T.StructField("activity_id", S), T.StructField("event_type", S),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("duration_seconds", T.LongType()),
    T.StructField("completed", T.BooleanType()),
])
CONTENT_CATALOG = T.StructType([T.StructField(n, S) for n in ["activity_id", "activity_name", "theme", "price_tier"]])
SUBSCRIPTIONS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("subscription_date", T.DateType()),
    T.StructField("platform", S), T.StructField("price_usd", T.DecimalType(10, 2)),
])

MART_KEYS = ["date", "country_code", "os_name", "os_version", "app_version",
             "subscription_status", "activity_type", "collection_id"]
MART_COLUMNS = MART_KEYS + ["activities_played", "total_time_spent", "completion_rate"]

ENRICHED_COLUMNS = ["event_id", "user_id", "activity_id", "occurred_at", "duration_seconds", "completed_flag",
                    "os_name", "os_version", "app_version", "collection_id", "activity_name", "activity_type",
                    "activity_subtype", "country_code", "subscription_status", "date"]

# Stored relations.
ENRICHED = T.StructType([
    T.StructField("event_id", S), T.StructField("user_id", S), T.StructField("activity_id", S),
    T.StructField("occurred_at", T.TimestampNTZType()), T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("completed_flag", T.BooleanType()), T.StructField("os_name", S),
    T.StructField("os_version", S), T.StructField("app_version", S), T.StructField("collection_id", S),
    T.StructField("activity_name", S), T.StructField("activity_type", S), T.StructField("activity_subtype", S),
    T.StructField("country_code", S), T.StructField("subscription_status", S), T.StructField("date", T.DateType()),
])
MART = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(k, S) for k in MART_KEYS[1:]]
    + [T.StructField("activities_played", T.LongType()), T.StructField("total_time_spent", T.DoubleType()),
       T.StructField("completion_rate", T.DoubleType())])
