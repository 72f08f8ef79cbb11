"""Business questions over the analytics play log, content catalog and store
subscriptions: completion by theme, engagement by price tier, and what
subscribing does to daily completions.

The catalog is broadcast after a size check. Subscription cohorts are small
next to the play log, so the log is first cut to the cohort's users with a
semi join and only then aggregated per user and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.expressions import count_true, ratio_half_up
from playpulse.functions.sqltext import round_ratio_sql
from playpulse.operators.joins import broadcast_if_small
from playpulse.sources.tables import read_table

EXIT = "activity_exit"


def exits(events: DataFrame) -> DataFrame:
    """Activity-exit rows of the play log."""
    return events.where(F.col("event_type") == F.lit(EXIT))


def attempts_with_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exit events inner-joined to the catalog; unknown activities drop out."""
    cat = broadcast_if_small(catalog.select("activity_id", "theme", "price_tier"))
    return (exits(events).join(cat, "activity_id", "inner")
            .select("event_id", "user_id", "activity_id", "created_at", "duration_seconds", "completed",
                    "theme", "price_tier"))


def completion_rate_by_theme(attempts: DataFrame) -> DataFrame:
    """Percent of attempts completed per theme, half-up to 2 places, highest first."""
    return (attempts.groupBy("theme")
            .agg(ratio_half_up(count_true(F.col("completed")) * F.lit(100), F.count("event_id"), 2)
                 .alias("completion_rate_pct"))
            .orderBy(F.col("completion_rate_pct").desc_nulls_last(), F.col("theme").asc_nulls_last()))


def price_tier_engagement(attempts: DataFrame) -> DataFrame:
    """Sessions (exit events) and mean non-null duration per price tier."""
    return (attempts.groupBy("price_tier")
            .agg(F.count(F.lit(1)).alias("session_count"),
                 ratio_half_up(F.sum("duration_seconds"), F.count("duration_seconds"), 2)
                 .alias("avg_duration_seconds"))
            .orderBy(F.col("price_tier").asc_nulls_last()))


def user_daily_completions(events: DataFrame) -> DataFrame:
    """Per user and day with any exit: the number of completed exits (may be 0)."""
    return (exits(events).groupBy("user_id", F.to_date("created_at").alias("event_date"))
            .agg(count_true(F.col("completed")).alias("completed_activities")))


def month_cohort(subscriptions: DataFrame, month: str) -> DataFrame:
    """Subscription rows dated in `month` ('yyyy-MM'); a range filter on the date column."""
    start = F.to_date(F.lit(f"{month}-01"))
    return subscriptions.where((F.col("subscription_date") >= start)
                               & (F.col("subscription_date") < F.add_months(start, 1)))


def cohort_events(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Play-log rows of the cohort's users only (semi join on a size-checked key set)."""
    users = broadcast_if_small(cohort.select("user_id").distinct())
    return events.join(users, "user_id", "left_semi")


def align_to_subscription(subscriptions: DataFrame, events: DataFrame, month: str) -> DataFrame:
    """Each subscription of the month left-joined to that user's daily completions.

    diff_days = subscription_date - event_date, so a positive value is a day
    before subscribing. A subscriber with no exits keeps one row of nulls.
    """
    cohort = month_cohort(subscriptions, month)
    daily = user_daily_completions(cohort_events(events, cohort))
    return (cohort.join(daily, "user_id", "left")
            .select("platform", "user_id", "subscription_date", "event_date", "completed_activities",
                    F.datediff("subscription_date", "event_date").alias("diff_days")))


def _window_mean(lo: int, hi: int) -> F.Column:
    inside = F.col("diff_days").between(lo, hi)
    return ratio_half_up(F.sum(F.when(inside, F.col("completed_activities"))),
                         F.count(F.when(inside, F.lit(1))), 2)


def subscription_impact(aligned: DataFrame) -> DataFrame:
    """Per platform, mean completions per active user-day, as the established report defines it.

    'before' averages diff_days -7..-1 and 'after' 1..7. Because diff_days is
    subscription date minus event date, 'before' actually covers the days
    after subscribing and 'after' the days before; use
    `subscription_impact_per_user` for the question as asked.
    """
    return (aligned.groupBy("platform")
            .agg(_window_mean(-7, -1).alias("avg_completed_before"),
                 _window_mean(1, 7).alias("avg_completed_after"))
            .orderBy(F.col("platform").asc_nulls_last()))


def subscription_impact_per_user(subscriptions: DataFrame, events: DataFrame, month: str,
                                 days: int = 7) -> DataFrame:
    """Per platform, mean completed activities per subscription in the `days`
    truly before and after subscribing; inactive subscribers count as 0.
    Exact repeated subscription rows count once."""
    cohort = month_cohort(subscriptions, month).distinct()
    daily = user_daily_completions(cohort_events(events, cohort))
    diff = F.datediff("subscription_date", "event_date")
    per_sub = (cohort.join(daily, "user_id", "left")
               .groupBy("user_id", "subscription_date", "platform", "price_usd")
               .agg(F.coalesce(F.sum(F.when(diff.between(1, days), F.col("completed_activities"))), F.lit(0))
                    .alias("before"),
                    F.coalesce(F.sum(F.when(diff.between(-days, -1), F.col("completed_activities"))), F.lit(0))
                    .alias("after")))
    return (per_sub.groupBy("platform")
            .agg(ratio_half_up(F.sum("before"), F.count(F.lit(1)), 2).alias("avg_completed_before"),
                 ratio_half_up(F.sum("after"), F.count(F.lit(1)), 2).alias("avg_completed_after"))
            .orderBy(F.col("platform").asc_nulls_last()))


RETENTION_DAYS = (7, 14, 30)


def subscription_retention(subscriptions: DataFrame, events: DataFrame,
                           days: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """Per subscription month and platform: how many subscriptions are still
    followed by play N days later, for each N in `days`.

    A subscription is a distinct (user, date, platform) with the platform
    trimmed and lower-cased, so store rows repeated or differing only in case
    or padding count once. It is observable at N when its date plus N days is
    on or before the play log's last day, and retained at N when its user has
    any play-log event on or after that day. retention_<N>d is retained over
    observable, half-up to 3 places (null when nothing is observable yet), so
    a recent cohort is not counted as lost before the log could show it.

    The play log is reduced to one last-play date per user by an aggregate
    with a map-side partial step (a heavy account is one row per task before
    the shuffle); only that per-user table meets the subscriptions.
    """
    subs = subscriptions.select("user_id", "subscription_date",
                                F.lower(F.trim(F.col("platform"))).alias("platform")).distinct()
    last_play = (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
                 .agg(F.max(F.to_date("created_at")).alias("last_play_date")))
    log_end = events.agg(F.max(F.to_date("created_at"))).first()[0]
    counts = [F.count(F.lit(1)).alias("subscribers")]
    for n in days:
        due = F.date_add(F.col("subscription_date"), n)
        observable = (due <= F.lit(log_end)) if log_end is not None else F.lit(False)
        counts += [count_true(observable).alias(f"observable_{n}d"),
                   count_true(F.col("last_play_date") >= due).alias(f"retained_{n}d")]
    rates = [ratio_half_up(F.col(f"retained_{n}d"), F.col(f"observable_{n}d"), 3).alias(f"retention_{n}d")
             for n in days]
    return (subs.join(last_play, "user_id", "left")
            .groupBy(F.trunc("subscription_date", "month").alias("subscription_month"), "platform")
            .agg(*counts)
            .select("*", *rates)
            .orderBy(F.col("subscription_month").asc_nulls_last(), F.col("platform").asc_nulls_last()))


def _play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_events")


def attempts_with_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts_with_catalog(_play_log(spark, tables_dir), read_table(spark, tables_dir, "content_catalog"))


def completion_rate_by_theme_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_rate_by_theme(attempts_with_catalog_job(spark, tables_dir))


def price_tier_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_tier_engagement(attempts_with_catalog_job(spark, tables_dir))


def user_daily_completions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_daily_completions(_play_log(spark, tables_dir))


def align_to_subscription_job(spark: SparkSession, tables_dir: str, month: str = "2024-01") -> DataFrame:
    return align_to_subscription(read_table(spark, tables_dir, "subscriptions"), _play_log(spark, tables_dir), month)


def subscription_impact_job(spark: SparkSession, tables_dir: str, month: str = "2024-01") -> DataFrame:
    return subscription_impact(align_to_subscription_job(spark, tables_dir, month))


def subscription_impact_per_user_job(spark: SparkSession, tables_dir: str, month: str = "2024-01") -> DataFrame:
    return subscription_impact_per_user(read_table(spark, tables_dir, "subscriptions"),
                                        _play_log(spark, tables_dir), month)


def subscription_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscription_retention(read_table(spark, tables_dir, "subscriptions"), _play_log(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the input tables.
ATTEMPTS_WITH_CATALOG_SQL = """
SELECT e.event_id, e.user_id, e.activity_id, e.created_at, e.duration_seconds, e.completed, c.theme, c.price_tier
FROM activity_events e JOIN content_catalog c ON e.activity_id = c.activity_id
WHERE e.event_type = 'activity_exit'
"""
COMPLETION_RATE_BY_THEME_SQL = (
    f"SELECT theme, {round_ratio_sql('100 * SUM(CASE WHEN completed THEN 1 ELSE 0 END)', 'COUNT(event_id)', 2)} "
    f"AS completion_rate_pct FROM ({ATTEMPTS_WITH_CATALOG_SQL}) a GROUP BY theme "
    "ORDER BY completion_rate_pct DESC NULLS LAST, theme ASC NULLS LAST")
PRICE_TIER_ENGAGEMENT_SQL = (
    "SELECT price_tier, CAST(COUNT(*) AS BIGINT) AS session_count, "
    f"{round_ratio_sql('SUM(duration_seconds)', 'COUNT(duration_seconds)', 2)} AS avg_duration_seconds "
    f"FROM ({ATTEMPTS_WITH_CATALOG_SQL}) a GROUP BY price_tier ORDER BY price_tier ASC NULLS LAST")
USER_DAILY_COMPLETIONS_SQL = """
SELECT user_id, CAST(created_at AS DATE) AS event_date,
       CAST(SUM(CASE WHEN completed THEN 1 ELSE 0 END) AS BIGINT) AS completed_activities
FROM activity_events WHERE event_type = 'activity_exit' GROUP BY 1, 2
"""
ALIGN_TO_SUBSCRIPTION_SQL = f"""
SELECT s.platform, s.user_id, s.subscription_date, d.event_date, d.completed_activities,
       CAST(s.subscription_date - d.event_date AS INTEGER) AS diff_days
FROM subscriptions s LEFT JOIN ({USER_DAILY_COMPLETIONS_SQL}) d ON s.user_id = d.user_id
WHERE s.subscription_date >= DATE '2024-01-01' AND s.subscription_date < DATE '2024-02-01'
"""
SUBSCRIPTION_IMPACT_SQL = f"""
SELECT platform,
  {round_ratio_sql("SUM(CASE WHEN diff_days BETWEEN -7 AND -1 THEN completed_activities END)",
                   "COUNT(CASE WHEN diff_days BETWEEN -7 AND -1 THEN 1 END)", 2)} AS avg_completed_before,
  {round_ratio_sql("SUM(CASE WHEN diff_days BETWEEN 1 AND 7 THEN completed_activities END)",
                   "COUNT(CASE WHEN diff_days BETWEEN 1 AND 7 THEN 1 END)", 2)} AS avg_completed_after
FROM ({ALIGN_TO_SUBSCRIPTION_SQL}) a GROUP BY platform ORDER BY platform ASC NULLS LAST
"""
SUBSCRIPTION_IMPACT_PER_USER_SQL = f"""
WITH cohort AS (SELECT DISTINCT * FROM subscriptions
                WHERE subscription_date >= DATE '2024-01-01' AND subscription_date < DATE '2024-02-01'),
done AS (SELECT user_id, CAST(created_at AS DATE) AS d FROM activity_events
         WHERE event_type = 'activity_exit' AND completed),
per_sub AS (
  SELECT c.user_id, c.subscription_date, c.platform, c.price_usd,
         COUNT(CASE WHEN c.subscription_date - done.d BETWEEN 1 AND 7 THEN 1 END) AS before,
         COUNT(CASE WHEN done.d - c.subscription_date BETWEEN 1 AND 7 THEN 1 END) AS after
  FROM cohort c LEFT JOIN done ON c.user_id = done.user_id GROUP BY ALL)
SELECT platform, {round_ratio_sql("SUM(before)", "COUNT(*)", 2)} AS avg_completed_before,
       {round_ratio_sql("SUM(after)", "COUNT(*)", 2)} AS avg_completed_after
FROM per_sub GROUP BY platform ORDER BY platform ASC NULLS LAST
"""


def _subscription_retention_sql(days: tuple[int, ...] = RETENTION_DAYS) -> str:
    counts = ",\n       ".join(
        f"CAST(SUM(CASE WHEN subscription_date + {n} <= log_end THEN 1 ELSE 0 END) AS BIGINT) AS observable_{n}d, "
        f"CAST(SUM(CASE WHEN last_play_date >= subscription_date + {n} THEN 1 ELSE 0 END) AS BIGINT) AS retained_{n}d"
        for n in days)
    rates = ", ".join(f"{round_ratio_sql(f'retained_{n}d', f'observable_{n}d', 3)} AS retention_{n}d" for n in days)
    return f"""
WITH subs AS (SELECT DISTINCT user_id, subscription_date, lower(trim(platform)) AS platform FROM subscriptions),
last_play AS (SELECT user_id, max(CAST(created_at AS DATE)) AS last_play_date FROM activity_events
              WHERE user_id IS NOT NULL GROUP BY user_id),
bound AS (SELECT max(CAST(created_at AS DATE)) AS log_end FROM activity_events),
joined AS (SELECT s.*, l.last_play_date, b.log_end FROM subs s LEFT JOIN last_play l ON s.user_id = l.user_id, bound b),
counted AS (
SELECT CAST(date_trunc('month', subscription_date) AS DATE) AS subscription_month, platform,
       CAST(COUNT(*) AS BIGINT) AS subscribers,
       {counts}
FROM joined GROUP BY 1, 2)
SELECT *, {rates} FROM counted ORDER BY subscription_month ASC NULLS LAST, platform ASC NULLS LAST
"""


SUBSCRIPTION_RETENTION_SQL = _subscription_retention_sql()
