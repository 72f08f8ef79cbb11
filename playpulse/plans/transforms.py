"""Reshaping and derived-column jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.operators import derive, reshape
from playpulse.operators.staging import stage_events, stage_users
from playpulse.plans.mart import (ENGAGEMENT_MART_SQL, ENRICHED_EVENTS_SQL, STAGED_EVENTS_SQL, enriched_from_raw,
                                  mart_from_tables)
from playpulse.schemas import MART_KEYS
from playpulse.sources.tables import read_table

STATUSES = ["free", "trial", "subscribed", "lapsed"]


def select_star_except_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.star(stage_events(read_table(spark, tables_dir, "app_events")),
                        except_=["DEVICE_NAME", "Event_Name"], prefix="evt_")


def flat_raw_events(raw: DataFrame) -> DataFrame:
    """Raw events with the payload fields lifted to text columns."""
    return raw.select("event_id", "name", "occurred_at", "user_id", "child_id",
                      *[F.col(f"data.{f}").alias(f) for f in
                        ["activity_id", "source", "duration", "completed", "collection_id", "loading_time"]])


def blank_strings_to_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.blank_strings_to_null(flat_raw_events(read_table(spark, tables_dir, "app_events")))


def column_value_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.column_value_frequencies(stage_events(read_table(spark, tables_dir, "app_events")),
                                            "collection_id")


def pivot_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = enriched_from_raw(*(read_table(spark, tables_dir, t) for t in ("app_events", "app_users",
                                                                                "activities")))
    return reshape.pivot(enriched, ["activity_type"], "subscription_status", STATUSES).select(
        "activity_type", *[F.col(s).cast("long").alias(s) for s in STATUSES])


def deduplicate_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "app_events")
    return reshape.deduplicate(raw, ["event_id"], [(F.col("occurred_at").try_cast("timestamp_ntz"), "desc")])


def union_relations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.union_relations([read_table(spark, tables_dir, "activities"),
                                    read_table(spark, tables_dir, "content_catalog")],
                                   ["activities", "content_catalog"])


def unpivot_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.unpivot(read_table(spark, tables_dir, "app_users"), exclude=["user_id"],
                           remove=["children_ids"], field_name="field_name", value_name="value")


def surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.assign_surrogate_keys(mart_from_tables(spark, tables_dir), MART_KEYS)


def null_safe_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.null_safe_measures(mart_from_tables(spark, tables_dir), MART_KEYS,
                                     sums={"time_spent_or_zero": ["total_time_spent"]},
                                     ratios={"seconds_per_play": ("total_time_spent", "activities_played")})


def duration_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.bucket_histogram(stage_events(read_table(spark, tables_dir, "app_events")),
                                   "duration_seconds", 0, 3600, 12)


def haversine_distances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each content download travelled from its serving hub, in miles and kilometres;
    null where the device shared no position."""
    points = ("device_latitude", "device_longitude", "hub_latitude", "hub_longitude")
    downloads = read_table(spark, tables_dir, "content_downloads").select("download_id", "hub", *points)
    return derive.haversine_distances(derive.haversine_distances(downloads, *points, "mi"), *points, "km")


def url_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.url_breakdown(read_table(spark, tables_dir, "pages"), "url", ["utm_source", "page"],
                                keep=["page_id"])


# Reference SQL (DuckDB dialect) over the input tables.
SELECT_STAR_EXCEPT_SQL = (
    "SELECT event_id AS evt_event_id, user_id AS evt_user_id, occurred_at AS evt_occurred_at, "
    "activity_id AS evt_activity_id, source AS evt_source, duration_seconds AS evt_duration_seconds, "
    "completed_flag AS evt_completed_flag, collection_id AS evt_collection_id, "
    "loading_time_seconds AS evt_loading_time_seconds, os_name AS evt_os_name, os_version AS evt_os_version, "
    f"app_version AS evt_app_version FROM ({STAGED_EVENTS_SQL})")
_FLAT = ("SELECT event_id, name, occurred_at, user_id, child_id, data.activity_id AS activity_id, "
         "data.source AS source, data.duration AS duration, data.completed AS completed, "
         "data.collection_id AS collection_id, data.loading_time AS loading_time FROM app_events")
BLANK_STRINGS_TO_NULL_SQL = (
    "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in
                          ["event_id", "name", "occurred_at", "user_id", "child_id", "activity_id", "source",
                           "duration", "completed", "collection_id", "loading_time"]) + f" FROM ({_FLAT})")
COLUMN_VALUE_FREQUENCIES_SQL = (f"SELECT collection_id AS value, COUNT(*) AS n_records FROM ({STAGED_EVENTS_SQL}) "
                                "GROUP BY 1 ORDER BY n_records DESC, value ASC NULLS LAST")
UNPIVOT_COLUMNS_SQL = ("SELECT user_id, field_name, value FROM app_users, (VALUES "
                       + ", ".join(f"('{c}')" for c in ["country_code", "registration_at", "trial_start_at",
                                                         "trial_end_at", "subscription_start_at",
                                                         "subscription_expire_at"])
                       + ") AS f(field_name) CROSS JOIN LATERAL (SELECT CASE field_name "
                       + " ".join(f"WHEN '{c}' THEN {c}" for c in ["country_code", "registration_at",
                                                                    "trial_start_at", "trial_end_at",
                                                                    "subscription_start_at",
                                                                    "subscription_expire_at"])
                       + " END AS value)")
UNION_RELATIONS_SQL = (
    "SELECT activity_id, name, type, subtype, NULL::VARCHAR AS activity_name, NULL::VARCHAR AS theme, "
    "NULL::VARCHAR AS price_tier, 'activities' AS source_relation FROM activities UNION ALL "
    "SELECT activity_id, NULL, NULL, NULL, activity_name, theme, price_tier, 'content_catalog' FROM content_catalog")
SURROGATE_KEYS_SQL = (
    "SELECT " + ", ".join(MART_KEYS) + ", md5(concat_ws('-', "
    + ", ".join(f"coalesce(CAST({k} AS VARCHAR), '{derive.SURROGATE_KEY_NULL}')" for k in MART_KEYS)
    + f")) AS surrogate_key FROM ({ENGAGEMENT_MART_SQL})")
NULL_SAFE_MEASURES_SQL = (
    "SELECT " + ", ".join(MART_KEYS) + ", coalesce(total_time_spent, 0) AS time_spent_or_zero, "
    "CASE WHEN activities_played = 0 THEN NULL ELSE total_time_spent / activities_played END AS seconds_per_play "
    f"FROM ({ENGAGEMENT_MART_SQL})")
DURATION_HISTOGRAM_SQL = (
    "SELECT CAST(CASE WHEN duration_seconds IS NULL THEN NULL WHEN duration_seconds < 0 THEN 0 "
    "WHEN duration_seconds >= 3600 THEN 13 ELSE 1 + floor(duration_seconds / 300) END AS BIGINT) AS bucket, "
    f"COUNT(*) AS n_events FROM ({STAGED_EVENTS_SQL}) GROUP BY 1")
URL_BREAKDOWN_SQL = r"""
SELECT page_id,
  regexp_extract(url, '^(?:[^:/?#]+://)?([^/?#]*)', 1) AS host,
  regexp_extract(url, '^(?:[^:/?#]+://)?[^/?#]*(?:/([^?#]*))?', 1) AS path,
  CASE WHEN regexp_matches(url, '^[^?#]*\?(?:[^&#]*&)*?utm_source=([^&#]*)')
       THEN regexp_extract(url, '^[^?#]*\?(?:[^&#]*&)*?utm_source=([^&#]*)', 1) END AS utm_source,
  CASE WHEN regexp_matches(url, '^[^?#]*\?(?:[^&#]*&)*?page=([^&#]*)')
       THEN regexp_extract(url, '^[^?#]*\?(?:[^&#]*&)*?page=([^&#]*)', 1) END AS page
FROM pages
"""
PIVOT_STATUS_COUNTS_SQL = (
    "SELECT activity_type, " + ", ".join(
        f"CAST(SUM(CASE WHEN subscription_status = '{s}' THEN 1 ELSE 0 END) AS BIGINT) AS {s}" for s in STATUSES)
    + f" FROM ({ENRICHED_EVENTS_SQL}) GROUP BY activity_type")
