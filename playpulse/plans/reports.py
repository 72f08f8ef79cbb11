"""Reports over the daily mart: plays, hours and completion rates by period and
segment, top-k rankings and trailing-window slices.

Every report is one preset of `report()`: an optional trailing-days filter on
the partition column (pruned at the scan when the mart is stored), a hash
aggregate over a handful of keys, and a sort. Top-k presets end in a limit,
which Spark plans as a per-task top-k followed by a single small merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.functions.expressions import SECONDS_DECIMAL, ratio_half_up, seconds_sum, seconds_to_hours
from playpulse.functions.sqltext import round_ratio_sql
from playpulse.operators.staging import stage_events
from playpulse.plans.mart import ENGAGEMENT_MART_SQL, STAGED_EVENTS_SQL, mart_from_tables
from playpulse.sources.tables import read_table
from playpulse.schemas import MART_KEYS

# Periods a report can roll dates up to; the key column is named after it.
PERIODS = {"day": "date", "week": "week", "month": "month", "year": "year"}


def period_column(period: str) -> Column:
    """The period a mart date falls in, as a date: the day, the Monday starting
    its week, the first of its month or January 1 of its year."""
    if period == "day":
        return F.col("date")
    if period in ("week", "month", "year"):
        return F.trunc(F.col("date"), period)
    raise ValueError(f"unknown period {period!r}")


def plays() -> Column:
    """Sum of plays."""
    return F.sum("activities_played").cast("long")


def hours() -> Column:
    """Sum of seconds as hours, half-up to 2 places; null when all are null."""
    return seconds_to_hours(seconds_sum(F.col("total_time_spent")))


def weighted_rate() -> Column:
    """Completion rate weighted by plays, from the mart's rounded rates, half-up to 3 places."""
    weighted = F.sum(F.col("activities_played").cast("decimal(20,0)") * F.col("completion_rate").cast("decimal(20,6)"))
    return ratio_half_up(weighted, F.sum("activities_played"), 3)


def minutes_per_play() -> Column:
    """Seconds per play in minutes, half-up to 2 places; null with no plays or no times."""
    return ratio_half_up(F.sum(F.col("total_time_spent").cast(SECONDS_DECIMAL)),
                         F.sum("activities_played") * F.lit(60), 2)


MEASURES = {
    "total_activities": plays, "total_plays": plays, "total_hours": hours,
    "weighted_completion_rate": weighted_rate, "completion_rate": weighted_rate,
    "avg_minutes_per_activity": minutes_per_play,
}


def trailing(mart: DataFrame, days: int, as_of: str | dt.date | None = None) -> DataFrame:
    """Mart rows dated on or after as_of minus `days` (no upper bound), so
    `days` + 1 dates up to as_of and any later ones. as_of defaults to today."""
    start = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return mart.where(F.col("date") >= F.date_sub(start, days))


def report(mart: DataFrame, measures: list[str], dims: tuple[str, ...] = (), period: str | None = None,
           last_days: int | None = None, as_of: str | dt.date | None = None,
           order_by: list[Column] | None = None, limit: int | None = None) -> DataFrame:
    """Roll the mart up to a period and/or segment dimensions.

    measures: names from MEASURES; dims: mart columns to group by (nulls form
    their own group); period: 'day', 'week', 'month' or 'year'; last_days:
    keep only the trailing window ending at as_of; order_by and limit give
    the sort and an optional top-k.
    """
    if last_days is not None:
        mart = trailing(mart, last_days, as_of)
    keys: list[Column] = []
    if period is not None:
        keys.append(period_column(period).alias(PERIODS[period]))
    keys += [F.col(d) for d in dims]
    out = mart.groupBy(*keys).agg(*[MEASURES[m]().alias(m) for m in measures])
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out


def _newest_first(period: str) -> list[Column]:
    return [F.col(PERIODS[period]).desc()]


def _type_collection_order(measure: str) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), F.col("activity_type").asc_nulls_last(),
            F.col("collection_id").asc_nulls_last()]


def plays_by_period(mart: DataFrame, period: str) -> DataFrame:
    """Plays per day, week, month or year, newest first."""
    return report(mart, ["total_activities"], period=period, order_by=_newest_first(period))


def hours_by_period(mart: DataFrame, period: str) -> DataFrame:
    """Hours played per day, week or month, newest first."""
    return report(mart, ["total_hours"], period=period, order_by=_newest_first(period))


def minutes_per_play_monthly(mart: DataFrame) -> DataFrame:
    """Average minutes per play per month, newest first."""
    return report(mart, ["avg_minutes_per_activity"], period="month", order_by=_newest_first("month"))


def top_by_plays(mart: DataFrame, k: int = 20) -> DataFrame:
    """The k most played (activity_type, collection_id) pairs."""
    return report(mart, ["total_plays"], dims=("activity_type", "collection_id"),
                  order_by=_type_collection_order("total_plays"), limit=k)


def top_by_hours(mart: DataFrame, k: int = 20) -> DataFrame:
    """The k (activity_type, collection_id) pairs with most hours, ranked on rounded hours."""
    return report(mart, ["total_hours"], dims=("activity_type", "collection_id"),
                  order_by=_type_collection_order("total_hours"), limit=k)


def top_recent(mart: DataFrame, as_of: str | dt.date | None = None, days: int = 30, k: int = 20) -> DataFrame:
    """The k most played pairs over the trailing window, with their hours."""
    return report(mart, ["total_plays", "total_hours"], dims=("activity_type", "collection_id"),
                  last_days=days, as_of=as_of, order_by=_type_collection_order("total_plays"), limit=k)


def completion_by(mart: DataFrame, dim: str) -> DataFrame:
    """Play-weighted completion rate and plays per value of `dim`, highest rate first."""
    return report(mart, ["weighted_completion_rate", "total_plays"], dims=(dim,),
                  order_by=[F.col("weighted_completion_rate").desc_nulls_last()])


def completion_monthly(mart: DataFrame) -> DataFrame:
    """Play-weighted completion rate per month, newest first."""
    return report(mart, ["weighted_completion_rate"], period="month", order_by=_newest_first("month"))


def slice_country_status(mart: DataFrame, as_of: str | dt.date | None = None, days: int = 30) -> DataFrame:
    """Plays, hours and completion by country and status over the trailing window."""
    return report(mart, ["total_plays", "total_hours", "completion_rate"],
                  dims=("country_code", "subscription_status"), last_days=days, as_of=as_of,
                  order_by=[F.col("total_plays").desc()])


def slice_os(mart: DataFrame, as_of: str | dt.date | None = None, days: int = 7) -> DataFrame:
    """Plays and hours by OS name and version over the trailing window."""
    return report(mart, ["total_plays", "total_hours"], dims=("os_name", "os_version"),
                  last_days=days, as_of=as_of, order_by=[F.col("total_plays").desc()])


def slice_app_type(mart: DataFrame, as_of: str | dt.date | None = None, days: int = 30) -> DataFrame:
    """Plays and completion by app version and activity type over the trailing window."""
    return report(mart, ["total_plays", "completion_rate"], dims=("app_version", "activity_type"),
                  last_days=days, as_of=as_of, order_by=[F.col("total_plays").desc()])


def top_combinations(mart: DataFrame, as_of: str | dt.date | None = None, days: int = 7, k: int = 50) -> DataFrame:
    """The k busiest single mart rows over the trailing window, not regrouped."""
    recent = trailing(mart, days, as_of)
    return (recent.select(*MART_KEYS, "activities_played",
                          ratio_half_up(F.col("total_time_spent").cast(SECONDS_DECIMAL), F.lit(60), 2)
                          .alias("time_spent_minutes"),
                          "completion_rate")
            .orderBy(F.col("activities_played").desc(), *[F.col(c).asc_nulls_last() for c in MART_KEYS])
            .limit(k))


def daily_plays_gap_filled(mart: DataFrame) -> DataFrame:
    """Plays per day on a complete calendar from the first to the last mart
    date, zero on days without plays. The mart is read once: each day with
    plays also fills the days up to the next one. The window sorts one row per
    calendar day, however large the mart is."""
    daily = (mart.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("first_day"))
             .agg(plays().alias("n")))
    following = F.lead("first_day").over(Window.orderBy("first_day"))
    days = F.sequence("first_day", F.coalesce(F.date_sub(following, 1), F.col("first_day")))
    return (daily.withColumn("days", days).select("n", F.posexplode("days").alias("after", "date_day"))
            .select("date_day", F.when(F.col("after") == 0, F.col("n")).otherwise(F.lit(0).cast("long"))
                    .alias("total_activities"))
            .orderBy("date_day"))


def hot_account_share(staged_events: DataFrame) -> DataFrame:
    """Per day: plays, distinct accounts, the account with the most plays and
    its share of the day's plays, half-up to 3 places.

    Plays are staged exit events (repeats count each time, as in the mart);
    events without an account count towards the day's plays but never as the
    busiest account. Ties go to the smallest account id. This watches the
    shared-account skew that the build's joins must absorb. Plays per
    (day, account) reduce inside each task before the shuffle, so the busiest
    account itself never gathers in one place, and each day then keeps one
    running best.
    """
    e = staged_events.select("user_id", F.to_date("occurred_at").alias("date"))
    per_account = (e.groupBy("date", "user_id").agg(F.count(F.lit(1)).alias("n")))
    ranked = F.struct((-F.col("n")).alias("neg_n"), F.col("user_id"))
    known = F.col("user_id").isNotNull()
    return (per_account.groupBy("date")
            .agg(F.sum("n").alias("plays"),
                 F.count(F.when(known, F.lit(1))).alias("accounts"),
                 F.min_by(F.when(known, F.struct("user_id", "n")), F.when(known, ranked)).alias("top"))
            .select("date", "plays", "accounts", F.col("top.user_id").alias("busiest_user_id"),
                    F.col("top.n").alias("busiest_plays"),
                    ratio_half_up(F.col("top.n"), F.col("plays"), 3).alias("busiest_share"))
            .orderBy("date"))


# Jobs over the input tables. Trailing windows end at `as_of`.
def hot_account_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_account_share(stage_events(read_table(spark, tables_dir, "app_events")))


def plays_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_by_period(mart_from_tables(spark, tables_dir), "day")


def plays_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_by_period(mart_from_tables(spark, tables_dir), "week")


def plays_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_by_period(mart_from_tables(spark, tables_dir), "month")


def plays_yearly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_by_period(mart_from_tables(spark, tables_dir), "year")


def hours_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours_by_period(mart_from_tables(spark, tables_dir), "day")


def hours_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours_by_period(mart_from_tables(spark, tables_dir), "week")


def hours_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours_by_period(mart_from_tables(spark, tables_dir), "month")


def minutes_per_play_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minutes_per_play_monthly(mart_from_tables(spark, tables_dir))


def top_by_plays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_by_plays(mart_from_tables(spark, tables_dir))


def top_by_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_by_hours(mart_from_tables(spark, tables_dir))


def top_recent_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-31") -> DataFrame:
    return top_recent(mart_from_tables(spark, tables_dir), as_of=as_of)


def completion_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_by(mart_from_tables(spark, tables_dir), "activity_type")


def completion_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_monthly(mart_from_tables(spark, tables_dir))


def completion_by_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_by(mart_from_tables(spark, tables_dir), "subscription_status")


def slice_country_status_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-31") -> DataFrame:
    return slice_country_status(mart_from_tables(spark, tables_dir), as_of=as_of)


def slice_os_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-31") -> DataFrame:
    return slice_os(mart_from_tables(spark, tables_dir), as_of=as_of)


def slice_app_type_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-31") -> DataFrame:
    return slice_app_type(mart_from_tables(spark, tables_dir), as_of=as_of)


def top_combinations_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-31") -> DataFrame:
    return top_combinations(mart_from_tables(spark, tables_dir), as_of=as_of)


def daily_plays_gap_filled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_plays_gap_filled(mart_from_tables(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the reports, over the input tables.
_MART = f"WITH mart AS ({ENGAGEMENT_MART_SQL})\n"
_SECONDS = "SUM(CAST(total_time_spent AS DECIMAL(38,6)))"
_HOURS = round_ratio_sql(_SECONDS, "3600", 2, num_scale=6)
_PLAYS = "CAST(SUM(activities_played) AS BIGINT)"
_RATE = round_ratio_sql("SUM(activities_played * CAST(completion_rate AS DECIMAL(20,6)))",
                        "SUM(activities_played)", 3, num_scale=6)


def _period_sql(period: str) -> str:
    return "date" if period == "day" else f"CAST(date_trunc('{period}', date) AS DATE)"


def _by_period_sql(period: str, measure: str, name: str) -> str:
    key = PERIODS[period]
    return f"{_MART}SELECT {_period_sql(period)} AS {key}, {measure} AS {name} FROM mart GROUP BY 1 ORDER BY 1 DESC"


PLAYS_DAILY_SQL = _by_period_sql("day", _PLAYS, "total_activities")
PLAYS_WEEKLY_SQL = _by_period_sql("week", _PLAYS, "total_activities")
PLAYS_MONTHLY_SQL = _by_period_sql("month", _PLAYS, "total_activities")
PLAYS_YEARLY_SQL = _by_period_sql("year", _PLAYS, "total_activities")
HOURS_DAILY_SQL = _by_period_sql("day", _HOURS, "total_hours")
HOURS_WEEKLY_SQL = _by_period_sql("week", _HOURS, "total_hours")
HOURS_MONTHLY_SQL = _by_period_sql("month", _HOURS, "total_hours")
MINUTES_PER_PLAY_MONTHLY_SQL = _by_period_sql(
    "month", round_ratio_sql(_SECONDS, "SUM(activities_played) * 60", 2, num_scale=6), "avg_minutes_per_activity")
COMPLETION_MONTHLY_SQL = _by_period_sql("month", _RATE, "weighted_completion_rate")

TOP_BY_PLAYS_SQL = (f"{_MART}SELECT activity_type, collection_id, {_PLAYS} AS total_plays FROM mart GROUP BY 1, 2 "
                    "ORDER BY total_plays DESC NULLS LAST, activity_type ASC NULLS LAST, collection_id ASC NULLS LAST "
                    "LIMIT 20")
TOP_BY_HOURS_SQL = (f"{_MART}SELECT activity_type, collection_id, {_HOURS} AS total_hours FROM mart GROUP BY 1, 2 "
                    "ORDER BY total_hours DESC NULLS LAST, activity_type ASC NULLS LAST, collection_id ASC NULLS LAST "
                    "LIMIT 20")
_RECENT30 = "WHERE date >= DATE '2024-03-31' - INTERVAL 30 DAY"
_RECENT7 = "WHERE date >= DATE '2024-03-31' - INTERVAL 7 DAY"
TOP_RECENT_SQL = (f"{_MART}SELECT activity_type, collection_id, {_PLAYS} AS total_plays, {_HOURS} AS total_hours "
                  f"FROM mart {_RECENT30} GROUP BY 1, 2 "
                  "ORDER BY total_plays DESC NULLS LAST, activity_type ASC NULLS LAST, collection_id ASC NULLS LAST "
                  "LIMIT 20")
COMPLETION_BY_TYPE_SQL = (f"{_MART}SELECT activity_type, {_RATE} AS weighted_completion_rate, {_PLAYS} AS total_plays "
                          "FROM mart GROUP BY 1 ORDER BY 2 DESC NULLS LAST")
COMPLETION_BY_STATUS_SQL = (f"{_MART}SELECT subscription_status, {_RATE} AS weighted_completion_rate, "
                            f"{_PLAYS} AS total_plays FROM mart GROUP BY 1 ORDER BY 2 DESC NULLS LAST")
SLICE_COUNTRY_STATUS_SQL = (f"{_MART}SELECT country_code, subscription_status, {_PLAYS} AS total_plays, "
                            f"{_HOURS} AS total_hours, {_RATE} AS completion_rate FROM mart {_RECENT30} "
                            "GROUP BY 1, 2 ORDER BY total_plays DESC")
SLICE_OS_SQL = (f"{_MART}SELECT os_name, os_version, {_PLAYS} AS total_plays, {_HOURS} AS total_hours "
                f"FROM mart {_RECENT7} GROUP BY 1, 2 ORDER BY total_plays DESC")
SLICE_APP_TYPE_SQL = (f"{_MART}SELECT app_version, activity_type, {_PLAYS} AS total_plays, {_RATE} AS completion_rate "
                      f"FROM mart {_RECENT30} GROUP BY 1, 2 ORDER BY total_plays DESC")
TOP_COMBINATIONS_SQL = (
    f"{_MART}SELECT date, country_code, os_name, os_version, app_version, subscription_status, activity_type, "
    "collection_id, activities_played, "
    f"{round_ratio_sql('CAST(total_time_spent AS DECIMAL(38,6))', '60', 2, num_scale=6)} AS time_spent_minutes, "
    f"completion_rate FROM mart {_RECENT7} ORDER BY activities_played DESC, "
    + ", ".join(f"{k} ASC NULLS LAST" for k in MART_KEYS) + " LIMIT 50")
DAILY_PLAYS_GAP_FILLED_SQL = (
    f"{_MART}, daily AS (SELECT date, {_PLAYS} AS n FROM mart GROUP BY 1), "
    "spine AS (SELECT CAST(d AS DATE) AS date_day FROM (SELECT min(date) AS lo, max(date) AS hi FROM mart), "
    "generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)) "
    "SELECT date_day, CAST(coalesce(n, 0) AS BIGINT) AS total_activities FROM spine "
    "LEFT JOIN daily ON daily.date = spine.date_day ORDER BY date_day")

HOT_ACCOUNT_SHARE_SQL = f"""
WITH e AS (SELECT user_id, CAST(occurred_at AS DATE) AS date FROM ({STAGED_EVENTS_SQL})),
per AS (SELECT date, user_id, COUNT(*) AS n FROM e GROUP BY 1, 2),
day AS (SELECT date, CAST(SUM(n) AS BIGINT) AS plays, CAST(COUNT(user_id) AS BIGINT) AS accounts FROM per GROUP BY 1),
top AS (SELECT date, user_id, n FROM per WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY date ORDER BY n DESC, user_id) = 1)
SELECT day.date, day.plays, day.accounts, top.user_id AS busiest_user_id, CAST(top.n AS BIGINT) AS busiest_plays,
       {round_ratio_sql('top.n', 'day.plays', 3)} AS busiest_share
FROM day LEFT JOIN top ON day.date = top.date ORDER BY day.date
"""
