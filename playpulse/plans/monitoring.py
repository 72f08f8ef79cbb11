"""Reports that watch reach, arrivals and lost events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.operators.reshape import date_spine
from playpulse.plans.mart import ENRICHED_EVENTS_SQL, enriched_from_raw
from playpulse.sources.landing import is_json_object, kept_lines
from playpulse.sources.tables import read_table

BUCKETS = ["raw-events", "raw-users", "raw-activities"]


def active_accounts_daily(enriched: DataFrame) -> DataFrame:
    """Per day and subscription status: distinct accounts with a play, and plays.

    Events without an account count as plays only. An account counts once under
    each status it had that day.
    """
    per_account = enriched.groupBy("date", "subscription_status", "user_id").agg(F.count(F.lit(1)).alias("plays"))
    return per_account.groupBy("date", "subscription_status").agg(
        F.count("user_id").alias("active_accounts"), F.sum("plays").cast("long").alias("activities_played"))


def landing_arrivals_hourly(landing: DataFrame) -> DataFrame:
    """Per bucket and hour: objects that landed and the records they hold, zero in silent hours.

    All buckets share one calendar, from the first arrival's hour to the last one's.
    """
    hour = F.date_trunc("hour", "last_modified").cast("timestamp_ntz").alias("date_hour")
    # As text, so that the time zone of this machine plays no part.
    after_last = F.timestamp_add("HOUR", F.lit(1), F.max(hour))
    first, last = landing.agg(F.min(hour).cast("string"), after_last.cast("string")).first()
    hours = date_spine(landing.sparkSession, "hour", first or "2000-01-01", last or "2000-01-01")
    objects = landing.groupBy("bucket", hour).agg(F.count(F.lit(1)).alias("objects"))
    records = kept_lines(landing).groupBy("bucket", hour).agg(F.count(F.lit(1)).alias("records"))
    # Every bucket needs each hour: a few buckets, each given the whole calendar.
    calendar = landing.select("bucket").distinct().join(F.broadcast(hours.agg(F.collect_list("date_hour").alias("hours")))).select(
        "bucket", F.explode("hours").alias("date_hour"))
    keys = ["bucket", "date_hour"]
    return (calendar.join(objects, keys, "left").join(records, keys, "left")
            .select(*keys, F.coalesce("objects", F.lit(0)).alias("objects"), F.coalesce("records", F.lit(0)).alias("records"))
            .orderBy(*keys))


def source_freshness(landing: DataFrame, as_of: str, warn_after: int = 1, error_after: int = 3) -> DataFrame:
    """Per landing bucket: the day data last arrived, its age in days, and 'pass', 'warn' or 'error'.

    Times of day don't count. A bucket that never received data is an error.
    """
    spark = landing.sparkSession
    arrived = (landing.where(is_json_object()).groupBy("bucket")
               .agg(F.to_date(F.max("last_modified")).alias("most_recent")))
    age = F.date_diff(F.to_date(F.lit(as_of).cast("timestamp_ntz")), F.col("most_recent"))
    status = (F.when(age.isNull() | (age > error_after), "error").when(age > warn_after, "warn").otherwise("pass"))
    return (spark.createDataFrame([(b,) for b in BUCKETS], "bucket string").join(arrived, "bucket", "left")
            .select("bucket", "most_recent", age.alias("age_days"), status.alias("status")))


def unfinished_plays(play_log: DataFrame) -> DataFrame:
    """Per activity: starts and exits, starts that no exit followed, and exits that no start preceded.

    Plays are followed per account and activity in time order, a start before an exit
    of the same time. Repeated events count once.
    """
    rows = (play_log.where(F.col("event_type").isin("activity_enter", "activity_exit")).dropDuplicates(["event_id"])
            .withColumn("is_exit", F.col("event_type") == "activity_exit"))
    in_order = Window.partitionBy("user_id", "activity_id").orderBy("created_at", "is_exit")
    rows = (rows.withColumn("exit_next", F.coalesce(F.lead("is_exit").over(in_order), F.lit(False)))
            .withColumn("enter_before", F.coalesce(~F.lag("is_exit").over(in_order), F.lit(False))))
    is_exit = F.col("is_exit")
    return rows.groupBy("activity_id").agg(
        F.count_if(~is_exit).alias("enters"), F.count_if(is_exit).alias("exits"),
        F.count_if(~is_exit & ~F.col("exit_next")).alias("unfinished_enters"),
        F.count_if(is_exit & ~F.col("enter_before")).alias("unmatched_exits"))


def active_accounts_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_accounts_daily(enriched_from_raw(*[read_table(spark, tables_dir, t) for t in ("app_events", "app_users", "activities")]))


def landing_arrivals_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_arrivals_hourly(read_table(spark, tables_dir, "landing_files"))


def source_freshness_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-04-01 12:00:00") -> DataFrame:
    return source_freshness(read_table(spark, tables_dir, "landing_files"), as_of)


def unfinished_plays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unfinished_plays(read_table(spark, tables_dir, "activity_events"))


# Reference SQL (DuckDB dialect) over the input tables.
ACTIVE_ACCOUNTS_DAILY_SQL = f"""
SELECT date, subscription_status, COUNT(DISTINCT user_id) AS active_accounts, COUNT(*) AS activities_played
FROM ({ENRICHED_EVENTS_SQL}) GROUP BY 1, 2
"""
LANDING_ARRIVALS_HOURLY_SQL = f"""
WITH f AS (SELECT * REPLACE (CAST(last_modified AS TIMESTAMP) AS last_modified) FROM landing_files),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(last_modified)), max(last_modified), INTERVAL 1 HOUR)) AS date_hour FROM f),
lines AS (SELECT f.bucket, date_trunc('hour', last_modified) AS h,
                 len(list_filter(string_split(regexp_replace(body, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g'), chr(10)),
                                 lambda x: regexp_matches(x, '[^\\s\\x1c-\\x1f]'))) AS n
          FROM f WHERE suffix(object_key, '.json'))
SELECT b.bucket, date_hour,
       (SELECT COUNT(*) FROM f WHERE f.bucket = b.bucket AND date_trunc('hour', f.last_modified) = date_hour) AS objects,
       CAST(coalesce((SELECT SUM(n) FROM lines WHERE lines.bucket = b.bucket AND h = date_hour), 0) AS BIGINT) AS records
FROM (SELECT DISTINCT bucket FROM f) b, hours ORDER BY 1, 2
"""
SOURCE_FRESHNESS_SQL = """
WITH b AS (SELECT unnest(['raw-events', 'raw-users', 'raw-activities']) AS bucket),
m AS (SELECT bucket, CAST(max(last_modified) AS DATE) AS most_recent FROM landing_files WHERE suffix(object_key, '.json') GROUP BY 1),
a AS (SELECT b.bucket, most_recent, CAST(DATE '2024-04-01' - most_recent AS INT) AS age_days FROM b LEFT JOIN m ON b.bucket = m.bucket)
SELECT *, CASE WHEN age_days IS NULL OR age_days > 3 THEN 'error' WHEN age_days > 1 THEN 'warn' ELSE 'pass' END AS status FROM a
"""
UNFINISHED_PLAYS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, activity_id, created_at, event_type = 'activity_exit' AS x
           FROM activity_events WHERE event_type IN ('activity_enter', 'activity_exit')),
o AS (SELECT *, lead(x) OVER w AS nxt, lag(x) OVER w AS prv FROM e WINDOW w AS (PARTITION BY user_id, activity_id ORDER BY created_at, x))
SELECT activity_id, COUNT(*) FILTER (NOT x) AS enters, COUNT(*) FILTER (x) AS exits,
       COUNT(*) FILTER (NOT x AND NOT coalesce(nxt, false)) AS unfinished_enters,
       COUNT(*) FILTER (x AND coalesce(prv, true)) AS unmatched_exits
FROM o GROUP BY 1
"""
