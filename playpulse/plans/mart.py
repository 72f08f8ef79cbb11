"""The daily engagement mart: plays, time spent and completion rate per date
and seven segment dimensions, and the job that builds and stores it.

The mart is the summary every report reads. Its aggregation is a hash
aggregate with a map-side partial step, so one hot segment (a shared account,
a null country) is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.expressions import count_true, ratio_half_up, seconds_sum
from playpulse.functions.sqltext import round_ratio_sql
from playpulse.operators.enrich import enrich_events
from playpulse.operators.staging import stage_activities, stage_events, stage_users
from playpulse.plans.storage import read_by_date, write_by_date
from playpulse.schemas import ENRICHED, MART, MART_COLUMNS, MART_KEYS
from playpulse.session import ensure_adaptive, new_run_root
from playpulse.sources.tables import read_table

MART_VIEW = "engagement_mart"


def daily_engagement(enriched: DataFrame) -> DataFrame:
    """One row per distinct (date + seven dimensions), nulls grouping together.

    activities_played counts non-null event ids (repeats count each time);
    total_time_spent sums the non-null seconds exactly and is null when all
    are null; completion_rate is the share of rows with a true flag (a null
    flag is not completed), rounded half-up to 3 places.
    """
    return (enriched.groupBy(*MART_KEYS)
            .agg(F.count("event_id").alias("activities_played"),
                 seconds_sum(F.col("duration_seconds")).cast("double").alias("total_time_spent"),
                 ratio_half_up(count_true(F.col("completed_flag")), F.count(F.lit(1)), 3).alias("completion_rate"))
            .select(*MART_COLUMNS))


def enriched_from_raw(raw_events: DataFrame, raw_users: DataFrame, raw_activities: DataFrame) -> DataFrame:
    """Staged exit events enriched with user, content and status (lazy)."""
    return enrich_events(stage_events(raw_events), stage_users(raw_users), stage_activities(raw_activities))


def mart_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart over the whole input tables, as a lazy plan."""
    return daily_engagement(enriched_from_raw(read_table(spark, tables_dir, "app_events"),
                                              read_table(spark, tables_dir, "app_users"),
                                              read_table(spark, tables_dir, "activities")))


def build_engagement_mart(raw_events: DataFrame, raw_users: DataFrame, raw_activities: DataFrame,
                          out_root: str, publish_as: str | None = MART_VIEW) -> DataFrame:
    """Full build: write the enriched events and the mart, both stored by date.

    The mart is aggregated from the stored enriched table, so the join is
    never recomputed; the stored mart is published as a view for SQL.
    Returns the stored mart.
    """
    spark = raw_events.sparkSession
    ensure_adaptive(spark)
    enriched_path, mart_path = f"{out_root}/enriched_events", f"{out_root}/engagement_mart"
    write_by_date(enriched_from_raw(raw_events, raw_users, raw_activities), enriched_path, replace="all")
    enriched = read_by_date(spark, enriched_path, ENRICHED)
    write_by_date(daily_engagement(enriched), mart_path, replace="all")
    mart = read_by_date(spark, mart_path, MART)
    if publish_as:
        mart.createOrReplaceTempView(publish_as)
    return mart


def build_engagement_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the mart from the input tables in a fresh run folder."""
    return build_engagement_mart(read_table(spark, tables_dir, "app_events"),
                                 read_table(spark, tables_dir, "app_users"),
                                 read_table(spark, tables_dir, "activities"),
                                 new_run_root(spark, "build_engagement_mart"))


def enrich_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched events stored by date and return the stored rows."""
    root = new_run_root(spark, "enrich_events")
    write_by_date(enriched_from_raw(read_table(spark, tables_dir, "app_events"),
                                    read_table(spark, tables_dir, "app_users"),
                                    read_table(spark, tables_dir, "activities")),
                  f"{root}/enriched_events", replace="all")
    return read_by_date(spark, f"{root}/enriched_events", ENRICHED)


def stage_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_events(read_table(spark, tables_dir, "app_events"))


def stage_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_users(read_table(spark, tables_dir, "app_users"))


def stage_activities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_activities(read_table(spark, tables_dir, "activities"))


# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs.
STAGED_EVENTS_SQL = """
SELECT event_id, user_id, CAST(occurred_at AS TIMESTAMP) AS occurred_at,
       data.activity_id AS activity_id, data.source AS source,
       TRY_CAST(data.duration AS DOUBLE) AS duration_seconds,
       CASE lower(data.completed) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS completed_flag,
       data.collection_id AS collection_id, TRY_CAST(data.loading_time AS DOUBLE) AS loading_time_seconds,
       context.device.brand AS device_name, context.os.name AS os_name, context.os.version AS os_version,
       context.app.version AS app_version, name AS event_name
FROM app_events WHERE name = 'activity_exit'
"""

STAGED_USERS_SQL = """
SELECT user_id, country_code, CAST(registration_at AS TIMESTAMP) AS registration_at,
       CAST(trial_start_at AS TIMESTAMP) AS trial_start_at, CAST(trial_end_at AS TIMESTAMP) AS trial_end_at,
       CAST(subscription_start_at AS TIMESTAMP) AS subscription_start_at,
       CAST(subscription_expire_at AS TIMESTAMP) AS subscription_expire_at
FROM app_users
"""

STAGED_ACTIVITIES_SQL = """
SELECT activity_id, name AS activity_name, type AS activity_type, subtype AS activity_subtype FROM activities
"""

def enriched_events_sql(events_sql: str, users_sql: str, activities_sql: str) -> str:
    """Reference SQL enriching staged events with staged users and activities."""
    return f"""
WITH e AS ({events_sql}), u AS ({users_sql}), a AS ({activities_sql})
SELECT e.event_id, e.user_id, e.activity_id, e.occurred_at, e.duration_seconds, e.completed_flag,
       e.os_name, e.os_version, e.app_version, e.collection_id,
       a.activity_name, a.activity_type, a.activity_subtype, u.country_code,
       CASE WHEN u.subscription_start_at IS NOT NULL
                 AND e.occurred_at BETWEEN u.subscription_start_at AND u.subscription_expire_at THEN 'subscribed'
            WHEN e.occurred_at BETWEEN u.trial_start_at AND u.trial_end_at THEN 'trial'
            WHEN e.occurred_at < u.trial_start_at THEN 'free'
            WHEN u.trial_start_at IS NULL THEN 'free'
            ELSE 'lapsed' END AS subscription_status,
       CAST(e.occurred_at AS DATE) AS date
FROM e LEFT JOIN u ON e.user_id = u.user_id LEFT JOIN a ON e.activity_id = a.activity_id
"""


def engagement_mart_sql(enriched_sql: str) -> str:
    """Reference SQL for the daily mart over enriched events."""
    return f"""
SELECT date, country_code, os_name, os_version, app_version, subscription_status, activity_type, collection_id,
       CAST(COUNT(event_id) AS BIGINT) AS activities_played,
       CAST(SUM(CAST(duration_seconds AS DECIMAL(38,6))) AS DOUBLE) AS total_time_spent,
       {round_ratio_sql("SUM(CASE WHEN completed_flag THEN 1 ELSE 0 END)", "COUNT(*)", 3)} AS completion_rate
FROM ({enriched_sql}) enriched
GROUP BY ALL
"""


ENRICHED_EVENTS_SQL = enriched_events_sql(STAGED_EVENTS_SQL, STAGED_USERS_SQL, STAGED_ACTIVITIES_SQL)
ENGAGEMENT_MART_SQL = engagement_mart_sql(ENRICHED_EVENTS_SQL)
