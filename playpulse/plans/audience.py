"""Reports on accounts: what they play together, how long they stay, and one summary that dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.expressions import ratio_half_up, seconds_sum
from playpulse.functions.sqltext import round_ratio_sql
from playpulse.operators.staging import stage_activities, stage_events, stage_users
from playpulse.plans.mart import ENRICHED_EVENTS_SQL, STAGED_EVENTS_SQL, STAGED_USERS_SQL, enriched_from_raw
from playpulse.plans.publish import publish
from playpulse.schemas import MART_KEYS
from playpulse.session import ensure_adaptive, new_run_root
from playpulse.sources.tables import read_table

GRAINS = ["day", "week", "month", "year"]
SUMMARY_VIEW = "engagement_summary"


def engagement_summary(enriched: DataFrame) -> DataFrame:
    """Plays, seconds, completion rate and distinct accounts per period and segment.

    One row per grain (day, week from Monday, month, year), period_start, dimension ('all' or a
    segment column of the mart) and value; a null value is a segment of its own. An account's
    events in a segment are put in order of date, so that its first one in each day, week, month
    and year can be marked. The marks are then summed per day and the days per period: events are
    moved once for each dimension and never copied to the longer periods.
    """
    dimensions = F.array(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
                         *(F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in MART_KEYS if c != "date"))
    # Events without an account are no one's first, so they needn't meet in one task.
    apart = F.when(F.col("user_id").isNull(), F.xxhash64(*enriched.columns)).alias("apart")
    events = enriched.select("date", "user_id", apart, "duration_seconds", "completed_flag", F.inline(dimensions))
    in_order = Window.partitionBy("user_id", "apart", "dimension", "value").orderBy("date")
    events = events.withColumns({"before": F.lag("date").over(in_order), "first": F.lag(F.lit(1)).over(in_order).isNull()})
    start = lambda day, grain: F.col(day) if grain == "day" else F.trunc(day, grain)
    joins = lambda grain: F.col("user_id").isNotNull() & (F.col("first") | ~start("date", grain).eqNullSafe(start("before", grain)))
    daily = (events.groupBy("date", "dimension", "value")
             .agg(F.count(F.lit(1)).alias("plays"), seconds_sum(F.col("duration_seconds")).alias("seconds"), F.count_if("completed_flag").alias("completed"),
                  *(F.count_if(joins(g)).alias(f"{g}_accounts") for g in GRAINS)))
    periods = F.array(*(F.struct(F.lit(g).alias("grain"), start("date", g).alias("period_start"), F.col(f"{g}_accounts").alias("accounts")) for g in GRAINS))
    keys = ["grain", "period_start", "dimension", "value"]
    return (daily.select("dimension", "value", "plays", "seconds", "completed", F.inline(periods)).groupBy(*keys)
            .agg(F.sum("plays").alias("activities_played"), seconds_sum(F.col("seconds")).cast("double").alias("total_time_spent"),
                 ratio_half_up(F.sum("completed"), F.sum("plays"), 3).alias("completion_rate"), F.sum("accounts").alias("active_accounts"))
            .select(*keys, "activities_played", "total_time_spent", "completion_rate", "active_accounts"))


def registration_retention_weekly(users: DataFrame, events: DataFrame) -> DataFrame:
    """(cohort_week, week_number, accounts, active_accounts, retention) from staged users and events.

    An account belongs to the week of its earliest registration. Each cohort has one row for every
    week from its own to that of the last event, as far as events reach back; weeks in which
    nobody played are zero.
    """
    monday = lambda time: F.to_date(F.date_trunc("week", time))
    cohorts = users.groupBy("user_id").agg(monday(F.min("registration_at")).alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("accounts"))
    weeks = events.select("user_id", monday("occurred_at").alias("week")).distinct()
    number = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number")
    active = weeks.join(cohorts, "user_id").groupBy("cohort_week", number).agg(F.count(F.lit(1)).alias("active_accounts"))
    # One row with the first and last week of all events.
    reach = events.agg(monday(F.min("occurred_at")).alias("first"), monday(F.max("occurred_at")).alias("last"))
    start = F.greatest("cohort_week", "first")
    calendar = (sizes.join(F.broadcast(reach)).where(start <= F.col("last"))
                .select("cohort_week", "accounts", F.explode(F.sequence(start, F.col("last"), F.expr("INTERVAL 7 DAYS"))).alias("week"))
                .select("cohort_week", "accounts", number))
    found = F.coalesce("active_accounts", F.lit(0))
    return (calendar.join(active, ["cohort_week", "week_number"], "left")
            .select("cohort_week", "week_number", "accounts", found.alias("active_accounts"), (found / F.col("accounts")).alias("retention")))


def related_activities(events: DataFrame, activities: DataFrame, top: int = 10) -> DataFrame:
    """(activity_id, rank, related_activity_id, shared_accounts, similarity): for each activity the `top`
    others with the largest share of players in common (accounts that played both, over those that played either).

    Accounts are reduced to the distinct activities they played, so repeated plays cost nothing and
    even a shared account brings no more rows than the catalog has activities. Pairs are formed in
    one direction and counted inside each task before they are shuffled.
    """
    ensure_adaptive(events.sparkSession)
    known = activities.select("activity_id").distinct()
    played = events.where(F.col("user_id").isNotNull()).select("user_id", "activity_id").distinct().join(known, "activity_id", "left_semi")
    players = played.groupBy("activity_id").agg(F.count(F.lit(1)).alias("players"))
    left, right = (played.select("user_id", F.col("activity_id").alias(side)) for side in ("a", "b"))
    shared = left.join(right, "user_id").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_accounts"))
    either = F.col("a_players") + F.col("b_players") - F.col("shared_accounts")
    scored = (shared.join(players.toDF("a", "a_players"), "a").join(players.toDF("b", "b_players"), "b")
              .withColumn("similarity", F.col("shared_accounts") / either))
    both = scored.select("shared_accounts", "similarity", F.inline(F.array(
        F.struct(F.col("a").alias("activity_id"), F.col("b").alias("related_activity_id")),
        F.struct(F.col("b").alias("activity_id"), F.col("a").alias("related_activity_id")))))
    best = Window.partitionBy("activity_id").orderBy(F.desc("similarity"), "related_activity_id")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("activity_id", "rank", "related_activity_id", "shared_accounts", "similarity"))


def engagement_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the summary and publish it in the catalog, for SQL from any session."""
    ensure_adaptive(spark)
    enriched = enriched_from_raw(*(read_table(spark, tables_dir, t) for t in ("app_events", "app_users", "activities")))
    return publish(engagement_summary(enriched), SUMMARY_VIEW, f"{new_run_root(spark, SUMMARY_VIEW)}/summary", kind="table")


def registration_retention_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registration_retention_weekly(stage_users(read_table(spark, tables_dir, "app_users")), stage_events(read_table(spark, tables_dir, "app_events")))


def related_activities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_activities(stage_events(read_table(spark, tables_dir, "app_events")), stage_activities(read_table(spark, tables_dir, "activities")))


# Reference SQL (DuckDB dialect) over the input tables.
_SEGMENTS = ", ".join(f"{{'d': '{c}', 'v': {c}}}" for c in MART_KEYS if c != "date")
ENGAGEMENT_SUMMARY_SQL = f"""
WITH e AS ({ENRICHED_EVENTS_SQL}),
s AS (SELECT *, unnest([{{'d': 'all', 'v': NULL}}, {_SEGMENTS}]) AS segment FROM e),
g AS (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM s)
SELECT grain, CAST(date_trunc(grain, date) AS DATE) AS period_start, segment.d AS dimension, segment.v AS value,
       COUNT(*) AS activities_played, CAST(SUM(CAST(duration_seconds AS DECIMAL(38,6))) AS DOUBLE) AS total_time_spent,
       {round_ratio_sql("COUNT(*) FILTER (completed_flag)", "COUNT(*)", 3)} AS completion_rate, COUNT(DISTINCT user_id) AS active_accounts
FROM g GROUP BY ALL
"""
REGISTRATION_RETENTION_WEEKLY_SQL = f"""
WITH e AS ({STAGED_EVENTS_SQL}),
c AS (SELECT user_id, CAST(date_trunc('week', min(registration_at)) AS DATE) AS cohort_week FROM ({STAGED_USERS_SQL}) GROUP BY 1),
w AS (SELECT unnest(generate_series(date_trunc('week', min(occurred_at)), date_trunc('week', max(occurred_at)), INTERVAL 7 DAY)) AS week FROM e),
k AS (SELECT cohort_week, CAST(week AS DATE) AS week, COUNT(*) AS accounts FROM c JOIN w ON week >= cohort_week GROUP BY 1, 2),
p AS (SELECT cohort_week, CAST(date_trunc('week', occurred_at) AS DATE) AS week, COUNT(DISTINCT user_id) AS n FROM e JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, accounts, coalesce(n, 0) AS active_accounts,
       coalesce(n, 0) / accounts AS retention
FROM k LEFT JOIN p USING (cohort_week, week)
"""
RELATED_ACTIVITIES_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, activity_id FROM ({STAGED_EVENTS_SQL})
           WHERE user_id IS NOT NULL AND activity_id IN (SELECT activity_id FROM activities)),
n AS (SELECT activity_id, COUNT(*) AS players FROM p GROUP BY 1),
s AS (SELECT x.activity_id AS a, y.activity_id AS b, COUNT(*) AS shared FROM p x JOIN p y USING (user_id) WHERE x.activity_id <> y.activity_id GROUP BY 1, 2),
r AS (SELECT a, b, shared, shared / (na.players + nb.players - shared) AS similarity
      FROM s JOIN n na ON na.activity_id = a JOIN n nb ON nb.activity_id = b)
SELECT a AS activity_id, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank,
       b AS related_activity_id, shared AS shared_accounts, similarity
FROM r QUALIFY rank <= 10
"""
