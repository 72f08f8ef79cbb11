"""The project's data checks as jobs over the input tables, and its default
suite of 25 checks on staged, enriched, mart and analysis outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.operators import quality as q
from playpulse.operators.staging import stage_activities, stage_events, stage_users
from playpulse.plans import analyses
from playpulse.plans.mart import (ENGAGEMENT_MART_SQL, ENRICHED_EVENTS_SQL, STAGED_ACTIVITIES_SQL,
                                  STAGED_EVENTS_SQL, STAGED_USERS_SQL, daily_engagement, enriched_from_raw)
from playpulse.schemas import MART_KEYS
from playpulse.session import new_run_root
from playpulse.sources.tables import read_table


def _t(spark, d, name):
    return read_table(spark, d, name)


def _events(spark, d):
    return stage_events(_t(spark, d, "app_events"))


def _users(spark, d):
    return stage_users(_t(spark, d, "app_users"))


def _activities(spark, d):
    return stage_activities(_t(spark, d, "activities"))


def _enriched(spark, d):
    return enriched_from_raw(_t(spark, d, "app_events"), _t(spark, d, "app_users"), _t(spark, d, "activities"))


def user_lifecycle_windows(users: DataFrame) -> DataFrame:
    """Each staged user's trial and paid windows as (user_id, lower_bound, upper_bound),
    one per window that has a start."""
    trial = users.where(F.col("trial_start_at").isNotNull()).select(
        "user_id", F.col("trial_start_at").alias("lower_bound"), F.col("trial_end_at").alias("upper_bound"))
    paid = users.where(F.col("subscription_start_at").isNotNull()).select(
        "user_id", F.col("subscription_start_at").alias("lower_bound"),
        F.col("subscription_expire_at").alias("upper_bound"))
    return trial.unionByName(paid)


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.not_null(_users(spark, tables_dir), "country_code")


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unique(_users(spark, tables_dir), "user_id")


def check_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.accepted_values(_events(spark, tables_dir), "os_name", ["iOS", "Android"])


def check_accepted_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.accepted_range(_events(spark, tables_dir), "duration_seconds", 0, 21600,
                            select=["event_id", "duration_seconds"])


def check_unique_combination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unique_combination_of_columns(_activities(spark, tables_dir), ["activity_id", "activity_type"])


def check_expression_true_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.expression_is_true(_users(spark, tables_dir), "trial_end_at >= trial_start_at",
                                select=["user_id", "trial_start_at", "trial_end_at"])


def check_not_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.not_accepted_values(_events(spark, tables_dir), "source", ["deep_link", "playlist"])


def check_not_empty_string_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.not_empty_string(_t(spark, tables_dir, "app_events"), F.col("data.duration"),
                              select=["event_id", F.col("data.duration").alias("duration")])


def check_at_least_one_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.at_least_one(_events(spark, tables_dir), "collection_id", groups=["activity_id"])


def check_not_constant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.not_constant(_events(spark, tables_dir), "os_name", groups=["device_name"])


def check_not_null_proportion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.not_null_proportion(_events(spark, tables_dir), "collection_id", 0.85, 1.0, groups=["source"])


def check_recency_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-04-05 00:00:00") -> DataFrame:
    return q.recency(_enriched(spark, tables_dir), "occurred_at", "day", 1, as_of=as_of)


def check_equal_rowcount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    day = F.to_date("occurred_at").alias("date")
    return q.equal_rowcount(_events(spark, tables_dir).select(day), _enriched(spark, tables_dir).select(day),
                            ["date"])


def check_fewer_rows_than_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = _enriched(spark, tables_dir)
    return q.fewer_rows_than(daily_engagement(enriched), enriched, ["date"])


def check_cardinality_equality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.cardinality_equality(_events(spark, tables_dir), "activity_id",
                                  _activities(spark, tables_dir), "activity_id")


def check_relationships_where_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.relationships_where(_events(spark, tables_dir), "user_id", _users(spark, tables_dir), "user_id")


def check_sequential_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = daily_engagement(_enriched(spark, tables_dir)).select("country_code", "date").distinct()
    return q.sequential_values(pairs, "date", 1, "day", groups=["country_code"])


def check_mutually_exclusive_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.mutually_exclusive_ranges(user_lifecycle_windows(_users(spark, tables_dir)),
                                       "lower_bound", "upper_bound", partition_by=["user_id"])


def default_checks() -> list[q.Check]:
    """The project's 25 default checks."""
    nn = [("stage_events", "event_id"), ("stage_events", "user_id"), ("stage_events", "occurred_at"),
          ("stage_users", "user_id"), ("stage_activities", "activity_id"),
          ("enrich_events", "event_id"), ("enrich_events", "user_id"),
          ("build_engagement_mart", "date"), ("build_engagement_mart", "country_code"),
          ("build_engagement_mart", "activities_played"), ("build_engagement_mart", "total_time_spent"),
          ("build_engagement_mart", "completion_rate"),
          ("completion_rate_by_theme", "theme"), ("completion_rate_by_theme", "completion_rate_pct"),
          ("price_tier_engagement", "price_tier"), ("price_tier_engagement", "session_count"),
          ("price_tier_engagement", "avg_duration_seconds"), ("subscription_impact", "platform")]
    checks = [q.not_null_check(m, c) for m, c in nn]
    for m, c in [("stage_events", "event_id"), ("stage_users", "user_id"), ("stage_activities", "activity_id"),
                 ("enrich_events", "event_id")]:
        checks.append(q.Check(m, "unique", c, (lambda col: lambda df: q.unique(df, col))(c)))
    checks.append(q.accepted_range_check("build_engagement_mart", "completion_rate", 0, 1))
    checks.append(q.accepted_range_check("completion_rate_by_theme", "completion_rate_pct", 0, 100))
    checks.append(q.Check("build_engagement_mart", "unique_combination_of_columns", ",".join(MART_KEYS),
                          lambda df: q.unique_combination_of_columns(df, MART_KEYS)))
    return checks


def default_models(spark: SparkSession, tables_dir: str, root: str, month: str = "2024-01") -> dict[str, DataFrame]:
    """The outputs the default suite checks.

    Enriched events and the mart, which several checks read, are computed once and
    stored under `root`; the others are lazy plans that read only the columns a check needs.
    """
    def kept(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    enriched = kept("enrich_events", _enriched(spark, tables_dir))
    return {
        "stage_events": _events(spark, tables_dir),
        "stage_users": _users(spark, tables_dir),
        "stage_activities": _activities(spark, tables_dir),
        "enrich_events": enriched,
        "build_engagement_mart": kept("build_engagement_mart", daily_engagement(enriched)),
        **analysis_models(spark, tables_dir, month),
    }


def analysis_models(spark: SparkSession, tables_dir: str, month: str = "2024-01") -> dict[str, DataFrame]:
    """The play-log analyses the default suite checks."""
    return {
        "completion_rate_by_theme": analyses.completion_rate_by_theme_job(spark, tables_dir),
        "price_tier_engagement": analyses.price_tier_engagement_job(spark, tables_dir),
        "subscription_impact": analyses.subscription_impact_job(spark, tables_dir, month),
    }


ANALYSIS_MODELS = ("completion_rate_by_theme", "price_tier_engagement", "subscription_impact")


def analysis_checks() -> list[q.Check]:
    """The default checks on the play-log analyses."""
    return [c for c in default_checks() if c.model in ANALYSIS_MODELS]


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the 25 default checks, store failing rows under a run folder, return the report."""
    root = new_run_root(spark, "quality_report")
    return q.store_quality_report(default_models(spark, tables_dir, f"{root}/models"), default_checks(), root)


# Reference SQL (DuckDB dialect) over the input tables.
CHECK_NOT_NULL_SQL = f"SELECT * FROM ({STAGED_USERS_SQL}) WHERE country_code IS NULL"
CHECK_UNIQUE_SQL = (f"SELECT user_id, COUNT(*) AS n_records FROM ({STAGED_USERS_SQL}) WHERE user_id IS NOT NULL "
                    "GROUP BY 1 HAVING COUNT(*) > 1")
CHECK_ACCEPTED_VALUES_SQL = (f"SELECT os_name AS value, COUNT(*) AS n_records FROM ({STAGED_EVENTS_SQL}) "
                             "WHERE os_name IS NOT NULL AND os_name NOT IN ('iOS', 'Android') GROUP BY 1")
CHECK_ACCEPTED_RANGE_SQL = (f"SELECT event_id, duration_seconds FROM ({STAGED_EVENTS_SQL}) "
                            "WHERE duration_seconds < 0 OR duration_seconds > 21600")
CHECK_UNIQUE_COMBINATION_SQL = (f"SELECT activity_id, activity_type, COUNT(*) AS n_records "
                                f"FROM ({STAGED_ACTIVITIES_SQL}) GROUP BY 1, 2 HAVING COUNT(*) > 1")
CHECK_EXPRESSION_TRUE_SQL = (f"SELECT user_id, trial_start_at, trial_end_at FROM ({STAGED_USERS_SQL}) "
                             "WHERE NOT (trial_end_at >= trial_start_at)")
CHECK_NOT_ACCEPTED_VALUES_SQL = (f"SELECT DISTINCT source AS value FROM ({STAGED_EVENTS_SQL}) "
                                 "WHERE source IN ('deep_link', 'playlist')")
CHECK_NOT_EMPTY_STRING_SQL = ("SELECT event_id, data.duration AS duration FROM app_events "
                              "WHERE trim(data.duration) = ''")
CHECK_AT_LEAST_ONE_SQL = (f"SELECT activity_id FROM ({STAGED_EVENTS_SQL}) GROUP BY activity_id "
                          "HAVING COUNT(collection_id) = 0")
CHECK_NOT_CONSTANT_SQL = (f"SELECT device_name FROM ({STAGED_EVENTS_SQL}) GROUP BY device_name "
                          "HAVING COUNT(DISTINCT os_name) = 1")
CHECK_NOT_NULL_PROPORTION_SQL = (
    f"SELECT source, COUNT(collection_id) / COUNT(*) AS not_null_proportion FROM ({STAGED_EVENTS_SQL}) "
    "GROUP BY source HAVING COUNT(collection_id) / COUNT(*) < 0.85 OR COUNT(collection_id) / COUNT(*) > 1")
CHECK_RECENCY_SQL = (
    "SELECT most_recent, threshold FROM (SELECT max(occurred_at) AS most_recent, "
    "TIMESTAMP '2024-04-05 00:00:00' - INTERVAL 1 DAY AS threshold "
    f"FROM ({ENRICHED_EVENTS_SQL})) WHERE most_recent < threshold")
CHECK_EQUAL_ROWCOUNT_SQL = f"""
WITH a AS (SELECT CAST(occurred_at AS DATE) AS date, COUNT(*) AS n FROM ({STAGED_EVENTS_SQL}) GROUP BY 1),
b AS (SELECT CAST(occurred_at AS DATE) AS date, COUNT(*) AS n FROM ({ENRICHED_EVENTS_SQL}) GROUP BY 1)
SELECT coalesce(a.date, b.date) AS date, CAST(coalesce(a.n, 0) AS BIGINT) AS count_model,
       CAST(coalesce(b.n, 0) AS BIGINT) AS count_compare, CAST(abs(coalesce(a.n, 0) - coalesce(b.n, 0)) AS BIGINT) AS diff
FROM a FULL JOIN b ON a.date IS NOT DISTINCT FROM b.date WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""
CHECK_FEWER_ROWS_THAN_SQL = f"""
WITH a AS (SELECT date, COUNT(*) AS n FROM ({ENGAGEMENT_MART_SQL}) GROUP BY 1),
b AS (SELECT date, COUNT(*) AS n FROM ({ENRICHED_EVENTS_SQL}) GROUP BY 1)
SELECT coalesce(a.date, b.date) AS date, CAST(coalesce(a.n, 0) AS BIGINT) AS count_model,
       CAST(coalesce(b.n, 0) AS BIGINT) AS count_compare,
       CAST(CASE WHEN coalesce(a.n, 0) = coalesce(b.n, 0) THEN 1 ELSE coalesce(a.n, 0) - coalesce(b.n, 0) END
            AS BIGINT) AS excess
FROM a FULL JOIN b ON a.date IS NOT DISTINCT FROM b.date WHERE coalesce(a.n, 0) >= coalesce(b.n, 0)
"""
CHECK_CARDINALITY_EQUALITY_SQL = f"""
WITH a AS (SELECT activity_id AS value, COUNT(*) AS num_rows FROM ({STAGED_EVENTS_SQL}) GROUP BY 1),
b AS (SELECT activity_id AS value, COUNT(*) AS num_rows FROM ({STAGED_ACTIVITIES_SQL}) GROUP BY 1)
SELECT 'model' AS side, value, num_rows FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'compare' AS side, value, num_rows FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""
CHECK_RELATIONSHIPS_WHERE_SQL = (
    f"SELECT e.user_id FROM ({STAGED_EVENTS_SQL}) e WHERE e.user_id IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM ({STAGED_USERS_SQL}) u WHERE u.user_id = e.user_id)")
CHECK_SEQUENTIAL_VALUES_SQL = f"""
WITH p AS (SELECT DISTINCT country_code, date FROM ({ENGAGEMENT_MART_SQL})),
w AS (SELECT country_code, date, lag(date) OVER (PARTITION BY country_code ORDER BY date) AS previous_date FROM p)
SELECT country_code, date, previous_date FROM w
WHERE previous_date IS NOT NULL AND date <> previous_date + INTERVAL 1 DAY
"""
CHECK_MUTUALLY_EXCLUSIVE_RANGES_SQL = f"""
WITH u AS ({STAGED_USERS_SQL}),
r AS (SELECT user_id, trial_start_at AS lower_bound, trial_end_at AS upper_bound FROM u
      WHERE trial_start_at IS NOT NULL
      UNION ALL SELECT user_id, subscription_start_at, subscription_expire_at FROM u
      WHERE subscription_start_at IS NOT NULL),
w AS (SELECT *, lead(lower_bound) OVER (PARTITION BY user_id ORDER BY lower_bound NULLS LAST,
                                        upper_bound NULLS LAST) AS next_lower,
             lead(1) OVER (PARTITION BY user_id ORDER BY lower_bound NULLS LAST, upper_bound NULLS LAST) AS has_next
      FROM r)
SELECT user_id, lower_bound, upper_bound FROM w
WHERE lower_bound IS NULL OR upper_bound IS NULL OR lower_bound >= upper_bound
   OR (has_next IS NOT NULL AND coalesce(upper_bound > next_lower, FALSE))
"""
