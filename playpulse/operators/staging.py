"""Staging: flatten and type the raw events, users and activities.

Text is kept exactly as stored (no trimming or case folding). Payload numbers
are read leniently (a bad duration becomes null); times and flags are read
strictly, so an unreadable one fails the job instead of silently vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.expressions import lenient_double, strict_boolean, strict_timestamp

STAGED_EVENT_COLUMNS = ["event_id", "user_id", "occurred_at", "activity_id", "source", "duration_seconds",
                        "completed_flag", "collection_id", "loading_time_seconds", "device_name", "os_name",
                        "os_version", "app_version", "event_name"]

USER_TIME_COLUMNS = ["registration_at", "trial_start_at", "trial_end_at", "subscription_start_at",
                     "subscription_expire_at"]


def stage_events(raw: DataFrame, name: str = "activity_exit") -> DataFrame:
    """Keep one event type and flatten its payload and device context.

    `device_name` is the device brand. The event-type filter and the nested
    field selection reach the Parquet scan (pushed filter, pruned struct).
    """
    d, c = "data", "context"
    return (raw.where(F.col("name") == F.lit(name))
            .select(
                F.col("event_id"),
                F.col("user_id"),
                strict_timestamp(F.col("occurred_at"), "occurred_at").alias("occurred_at"),
                F.col(f"{d}.activity_id").alias("activity_id"),
                F.col(f"{d}.source").alias("source"),
                lenient_double(F.col(f"{d}.duration")).alias("duration_seconds"),
                strict_boolean(F.col(f"{d}.completed"), "data.completed").alias("completed_flag"),
                F.col(f"{d}.collection_id").alias("collection_id"),
                lenient_double(F.col(f"{d}.loading_time")).alias("loading_time_seconds"),
                F.col(f"{c}.device.brand").alias("device_name"),
                F.col(f"{c}.os.name").alias("os_name"),
                F.col(f"{c}.os.version").alias("os_version"),
                F.col(f"{c}.app.version").alias("app_version"),
                F.col("name").alias("event_name"),
            ))


def stage_users(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Id, country and the five lifecycle times as TIMESTAMP_NTZ; children are dropped. `carry` columns are passed through."""
    return raw.select(
        F.col("user_id"), F.col("country_code"),
        *[strict_timestamp(F.col(c), c).alias(c) for c in USER_TIME_COLUMNS], *carry)


def stage_activities(raw: DataFrame) -> DataFrame:
    """Content metadata renamed with an `activity_` prefix, values unchanged."""
    return raw.select(
        F.col("activity_id"),
        F.col("name").alias("activity_name"),
        F.col("type").alias("activity_type"),
        F.col("subtype").alias("activity_subtype"))


def stage_parsed_events(parsed: DataFrame, name: str = "activity_exit", carry: tuple[str, ...] = ()) -> DataFrame:
    """The staged events relation from events parsed out of landing lines
    (already typed and validated), for one event type. `carry` columns are
    passed through after the staged ones."""
    return (parsed.where(F.col("name") == F.lit(name))
            .select("event_id", "user_id", "occurred_at", "activity_id", "source", "duration_seconds",
                    "completed_flag", "collection_id", "loading_time_seconds",
                    F.col("device_brand").alias("device_name"), "os_name", "os_version", "app_version",
                    F.col("name").alias("event_name"), *carry))
