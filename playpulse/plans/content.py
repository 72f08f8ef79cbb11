"""Reports on content: what leads to a purchase, what loads slowly, what nobody plays any more, and what trials lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.operators.staging import stage_events, stage_users
from playpulse.plans.analyses import attempts_with_catalog
from playpulse.plans.mart import STAGED_EVENTS_SQL, STAGED_USERS_SQL
from playpulse.session import ensure_adaptive
from playpulse.sources.tables import read_table


def themes_before_subscribing(attempts: DataFrame, subscriptions: DataFrame, days: int = 7) -> DataFrame:
    """(theme, purchases, purchase_share, attempts): content played in the days before a purchase, most purchases first.

    A purchase is a distinct account and date. Each is spread over the `days` days before it, so
    that it meets plays by equal account and day; plays are counted per account, day and theme
    first, so a busy account brings a few rows a day.
    """
    purchases = subscriptions.select("user_id", "subscription_date").distinct()
    total = purchases.agg(F.count(F.lit(1)).alias("total"))
    eve = purchases.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("before")).withColumn(
        "day", F.expr("date_sub(subscription_date, before)"))
    played = attempts.groupBy("user_id", F.to_date("created_at").alias("day"), "theme").agg(F.count(F.lit(1)).alias("n"))
    per_purchase = eve.join(played, ["user_id", "day"]).groupBy("user_id", "subscription_date", "theme").agg(F.sum("n").alias("n"))
    per_theme = per_purchase.groupBy("theme").agg(F.count(F.lit(1)).alias("purchases"), F.sum("n").alias("attempts"))
    return (per_theme.join(F.broadcast(total)).select("theme", "purchases", (F.col("purchases") / F.col("total")).alias("purchase_share"), "attempts")
            .orderBy(F.desc("purchases"), "theme"))


def loading_times_by_release(events: DataFrame) -> DataFrame:
    """(os_name, app_version, events, median_seconds, p95_seconds) of staged events with a loading time.

    Exact percentiles that occur in the data. They are read off running counts of the distinct
    loading times of each release, so a release's events are never gathered or sorted.
    """
    keys = ["os_name", "app_version"]
    counts = (events.where(F.col("loading_time_seconds").isNotNull()).groupBy(*keys, F.col("loading_time_seconds").alias("seconds"))
              .agg(F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy(*keys)
    ranked = counts.withColumn("up_to", F.sum("n").over(whole.orderBy("seconds"))).withColumn("total", F.sum("n").over(whole))
    at_least = lambda percent: F.min(F.when(100 * F.col("up_to") >= percent * F.col("total"), F.col("seconds")))
    return ranked.groupBy(*keys).agg(F.sum("n").alias("events"), at_least(50).alias("median_seconds"), at_least(95).alias("p95_seconds"))


def activities_by_last_play(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog with last_played_at and session_count of each activity, longest unplayed first; never played ones lead."""
    plays = (play_log.where(F.col("event_type") == "activity_exit").groupBy("activity_id")
             .agg(F.max("created_at").alias("last_played_at"), F.count(F.lit(1)).alias("session_count")))
    return (catalog.join(plays, "activity_id", "left")
            .select("activity_id", "activity_name", "theme", "price_tier", "last_played_at", F.coalesce("session_count", F.lit(0)).alias("session_count"))
            .orderBy(F.asc_nulls_first("last_played_at"), "activity_id"))


def trial_conversion(users: DataFrame, events: DataFrame) -> DataFrame:
    """(trial_month, trials, converted, conversion_rate, avg_plays_converted, avg_plays_other) from staged users and events.

    An account has one trial: the earliest start, with the latest end given for it. It converted
    if any of its records has a subscription that starts at or after the trial's start. Plays are
    the account's events inside the trial. The events of the busiest account are split over
    several tasks by adaptive execution.
    """
    ensure_adaptive(users.sparkSession)
    trial = users.where(F.col("trial_start_at").isNotNull() & F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("trial_start_at").alias("start"))
    trials = (users.join(trial, "user_id").groupBy("user_id", "start")
              .agg(F.max(F.when(F.col("trial_start_at") == F.col("start"), F.col("trial_end_at"))).alias("end"),
                   F.coalesce(F.bool_or(F.col("subscription_start_at") >= F.col("start")), F.lit(False)).alias("converted")))
    plays = (events.select("user_id", "occurred_at").join(trials.select("user_id", "start", "end"), "user_id")
             .where(F.col("occurred_at").between(F.col("start"), F.col("end"))).groupBy("user_id").agg(F.count(F.lit(1)).alias("plays")))
    per_trial = trials.join(plays, "user_id", "left").withColumn("plays", F.coalesce("plays", F.lit(0)))
    month = F.trunc(F.to_date("start"), "month").alias("trial_month")
    return (per_trial.groupBy(month).agg(
        F.count(F.lit(1)).alias("trials"), F.count_if("converted").alias("converted"),
        F.avg(F.when(F.col("converted"), F.col("plays"))).alias("avg_plays_converted"),
        F.avg(F.when(~F.col("converted"), F.col("plays"))).alias("avg_plays_other"))
        .select("trial_month", "trials", "converted", (F.col("converted") / F.col("trials")).alias("conversion_rate"),
                "avg_plays_converted", "avg_plays_other"))


def themes_before_subscribing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, catalog, subscriptions = (read_table(spark, tables_dir, t) for t in ("activity_events", "content_catalog", "subscriptions"))
    return themes_before_subscribing(attempts_with_catalog(log, catalog), subscriptions)


def loading_times_by_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading_times_by_release(stage_events(read_table(spark, tables_dir, "app_events")))


def activities_by_last_play_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activities_by_last_play(read_table(spark, tables_dir, "activity_events"), read_table(spark, tables_dir, "content_catalog"))


def trial_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_conversion(stage_users(read_table(spark, tables_dir, "app_users")), stage_events(read_table(spark, tables_dir, "app_events")))


# Reference SQL (DuckDB dialect) over the input tables.
THEMES_BEFORE_SUBSCRIBING_SQL = """
WITH p AS (SELECT DISTINCT user_id, subscription_date FROM subscriptions),
a AS (SELECT e.user_id, CAST(e.created_at AS DATE) AS day, c.theme FROM activity_events e JOIN content_catalog c USING (activity_id)
      WHERE event_type = 'activity_exit')
SELECT theme, COUNT(DISTINCT (p.user_id, subscription_date)) AS purchases,
       COUNT(DISTINCT (p.user_id, subscription_date)) / (SELECT COUNT(*) FROM p) AS purchase_share, COUNT(*) AS attempts
FROM a JOIN p ON a.user_id = p.user_id AND subscription_date - day BETWEEN 1 AND 7 GROUP BY theme
"""
LOADING_TIMES_BY_RELEASE_SQL = f"""
SELECT os_name, app_version, COUNT(*) AS events, quantile_disc(loading_time_seconds, 0.5) AS median_seconds,
       quantile_disc(loading_time_seconds, 0.95) AS p95_seconds
FROM ({STAGED_EVENTS_SQL}) WHERE loading_time_seconds IS NOT NULL GROUP BY 1, 2
"""
ACTIVITIES_BY_LAST_PLAY_SQL = """
SELECT c.activity_id, activity_name, theme, price_tier, max(e.created_at) AS last_played_at, COUNT(e.event_id) AS session_count
FROM content_catalog c LEFT JOIN activity_events e ON e.activity_id = c.activity_id AND e.event_type = 'activity_exit'
GROUP BY ALL ORDER BY last_played_at NULLS FIRST, c.activity_id
"""
TRIAL_CONVERSION_SQL = f"""
WITH u AS ({STAGED_USERS_SQL}), e AS ({STAGED_EVENTS_SQL}),
t AS (SELECT user_id, min(trial_start_at) AS s FROM u WHERE trial_start_at IS NOT NULL GROUP BY 1),
k AS (SELECT t.user_id, s, max(trial_end_at) FILTER (trial_start_at = s) AS f, coalesce(bool_or(subscription_start_at >= s), false) AS c
      FROM t JOIN u USING (user_id) GROUP BY 1, 2),
n AS (SELECT k.*, (SELECT COUNT(*) FROM e WHERE e.user_id = k.user_id AND occurred_at BETWEEN s AND f) AS plays FROM k)
SELECT CAST(date_trunc('month', s) AS DATE) AS trial_month, COUNT(*) AS trials, COUNT(*) FILTER (c) AS converted,
       COUNT(*) FILTER (c) / COUNT(*) AS conversion_rate, avg(plays) FILTER (c) AS avg_plays_converted,
       avg(plays) FILTER (NOT c) AS avg_plays_other
FROM n GROUP BY 1
"""
