"""One job from landing objects to a checked daily mart.

    landing objects -> bronze per bucket (compacted, mirrored)
                    -> parsed events / users / activities (bad lines quarantined)
                    -> staged -> enriched (stored by date) -> mart (stored by date)
                    -> data checks (report stored)

A first run, or a run with full_refresh, rebuilds both stored tables. Later
runs load only events newer than the stored high-water mark, upsert them by
event_id and recompute the mart's latest dates; rerunning unchanged input
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse import schemas
from playpulse.operators import quality as q
from playpulse.operators.enrich import enrich_events
from playpulse.operators.staging import stage_activities, stage_parsed_events, stage_users
from playpulse.plans.checks import analysis_checks, analysis_models
from playpulse.plans.incremental import load_after_high_water, refresh_recent_days
from playpulse.plans.ingest import (ACTIVITIES_BUCKET, EVENTS_BUCKET, LANDING_ACTIVITIES_SQL, LANDING_USERS_SQL,
                                    PARSED_EVENTS_ALL_SQL, USERS_BUCKET, parse_counts, store_parsed)
from playpulse.plans.mart import MART_VIEW, daily_engagement, engagement_mart_sql, enriched_events_sql
from playpulse.plans.storage import read_by_date, table_exists, write_by_date
from playpulse.schemas import ENRICHED, MART, MART_KEYS
from playpulse.session import ensure_adaptive, new_run_root
from playpulse.sources import jsonlines
from playpulse.sources.landing import compact_landing_objects, kept_lines
from playpulse.sources.tables import read_table


def pipeline_checks() -> list[q.Check]:
    """The default checks that apply to the pipeline's own outputs."""
    checks = [q.not_null_check(m, c) for m, c in [
        ("stage_events", "event_id"), ("stage_events", "user_id"), ("stage_events", "occurred_at"),
        ("stage_users", "user_id"), ("stage_activities", "activity_id"),
        ("enrich_events", "event_id"), ("enrich_events", "user_id"),
        ("build_engagement_mart", "date"), ("build_engagement_mart", "country_code"),
        ("build_engagement_mart", "activities_played"), ("build_engagement_mart", "total_time_spent"),
        ("build_engagement_mart", "completion_rate")]]
    checks += [q.Check(m, "unique", c, (lambda col: lambda df: q.unique(df, col))(c)) for m, c in [
        ("stage_events", "event_id"), ("stage_users", "user_id"), ("stage_activities", "activity_id"),
        ("enrich_events", "event_id")]]
    checks.append(q.accepted_range_check("build_engagement_mart", "completion_rate", 0, 1))
    checks.append(q.Check("build_engagement_mart", "unique_combination_of_columns", ",".join(MART_KEYS),
                          lambda df: q.unique_combination_of_columns(df, MART_KEYS)))
    return checks


def run_engagement_build(landing: DataFrame, root: str, full_refresh: bool = False,
                         extra_models: dict[str, DataFrame] | None = None,
                         extra_checks: list[q.Check] | None = None) -> DataFrame:
    """Run the whole build against storage under `root`; returns the stored mart.

    Layout under root: bronze/ and bronze_mirror/ (text per bucket), parsed/<bucket>/
    (status=good|bad), enriched_events/ and engagement_mart/ (by date),
    quality/report and quality/failures/. The mart is also published as the
    temporary view 'engagement_mart'.
    """
    spark = landing.sparkSession
    ensure_adaptive(spark)
    compact_landing_objects(landing, f"{root}/bronze", f"{root}/bronze_mirror")

    def parse(bucket, parser):
        # From the objects themselves, so that each quarantined line names its own.
        lines = kept_lines(landing.where(F.col("bucket") == bucket))
        return store_parsed(parser(lines), f"{root}/parsed/{bucket}")

    ev_all, ev_good, _ = parse(EVENTS_BUCKET, jsonlines.parse_event_lines)
    us_all, us_good, _ = parse(USERS_BUCKET, jsonlines.parse_user_lines)
    ac_all, ac_good, _ = parse(ACTIVITIES_BUCKET, jsonlines.parse_activity_lines)

    staged_events = stage_parsed_events(ev_good.select(*[c for c in jsonlines.PARSED_EVENT_COLUMNS
                                                         if c != "object_key"]))
    staged_users = stage_users(us_good.select(*schemas.APP_USERS.fieldNames()))
    staged_activities = stage_activities(ac_good.select(*schemas.ACTIVITIES.fieldNames()))
    batch = enrich_events(staged_events, staged_users, staged_activities)

    enriched_path, mart_path = f"{root}/enriched_events", f"{root}/engagement_mart"
    if full_refresh or not table_exists(spark, enriched_path):
        write_by_date(batch, enriched_path, replace="all")
        enriched = read_by_date(spark, enriched_path, ENRICHED)
        write_by_date(daily_engagement(enriched), mart_path, replace="all")
    else:
        load_after_high_water(spark, enriched_path, batch)
        refresh_recent_days(spark, enriched_path, mart_path, days=3)
    enriched = read_by_date(spark, enriched_path, ENRICHED)
    mart = read_by_date(spark, mart_path, MART)
    mart.createOrReplaceTempView(MART_VIEW)

    models = {"stage_events": staged_events, "stage_users": staged_users,
              "stage_activities": staged_activities, "enrich_events": enriched,
              "build_engagement_mart": mart, **(extra_models or {})}
    q.store_quality_report(models, pipeline_checks() + (extra_checks or []), f"{root}/quality")
    (parse_counts(ev_all).withColumn("bucket", F.lit(EVENTS_BUCKET))
     .unionByName(parse_counts(us_all).withColumn("bucket", F.lit(USERS_BUCKET)))
     .unionByName(parse_counts(ac_all).withColumn("bucket", F.lit(ACTIVITIES_BUCKET)))
     .write.mode("overwrite").parquet(f"{root}/quality/parse_counts"))
    return mart


def run_engagement_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full build from the landing objects on fresh storage; the check report
    also covers the play-log analyses, so all 25 default checks run."""
    return run_engagement_build(read_table(spark, tables_dir, "landing_files"),
                                new_run_root(spark, "run_engagement_build"), full_refresh=True,
                                extra_models=analysis_models(spark, tables_dir), extra_checks=analysis_checks())


# Reference SQL (DuckDB dialect): the mart a full build produces from the landing objects.
_LANDING_STAGED_EVENTS_SQL = (
    "SELECT event_id, user_id, occurred_at, activity_id, source, duration_seconds, completed_flag, collection_id, "
    "loading_time_seconds, device_brand AS device_name, os_name, os_version, app_version, name AS event_name "
    f"FROM ({PARSED_EVENTS_ALL_SQL}) WHERE is_good AND name = 'activity_exit'")
RUN_ENGAGEMENT_BUILD_SQL = engagement_mart_sql(
    enriched_events_sql(_LANDING_STAGED_EVENTS_SQL, LANDING_USERS_SQL, LANDING_ACTIVITIES_SQL))
