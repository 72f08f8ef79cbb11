import datetime as dt

import pytest

from playpulse.plans import analyses, mart, reports
from tests.oracle import assert_same

REPORTS = [
    ("plays_daily", reports.plays_daily_job, reports.PLAYS_DAILY_SQL, True),
    ("plays_weekly", reports.plays_weekly_job, reports.PLAYS_WEEKLY_SQL, True),
    ("plays_monthly", reports.plays_monthly_job, reports.PLAYS_MONTHLY_SQL, True),
    ("plays_yearly", reports.plays_yearly_job, reports.PLAYS_YEARLY_SQL, True),
    ("hours_daily", reports.hours_daily_job, reports.HOURS_DAILY_SQL, True),
    ("hours_weekly", reports.hours_weekly_job, reports.HOURS_WEEKLY_SQL, True),
    ("hours_monthly", reports.hours_monthly_job, reports.HOURS_MONTHLY_SQL, True),
    ("minutes_per_play_monthly", reports.minutes_per_play_monthly_job, reports.MINUTES_PER_PLAY_MONTHLY_SQL, True),
    ("top_by_plays", reports.top_by_plays_job, reports.TOP_BY_PLAYS_SQL, True),
    ("top_by_hours", reports.top_by_hours_job, reports.TOP_BY_HOURS_SQL, True),
    ("top_recent", reports.top_recent_job, reports.TOP_RECENT_SQL, True),
    ("completion_by_type", reports.completion_by_type_job, reports.COMPLETION_BY_TYPE_SQL, False),
    ("completion_monthly", reports.completion_monthly_job, reports.COMPLETION_MONTHLY_SQL, True),
    ("completion_by_status", reports.completion_by_status_job, reports.COMPLETION_BY_STATUS_SQL, False),
    ("slice_country_status", reports.slice_country_status_job, reports.SLICE_COUNTRY_STATUS_SQL, False),
    ("slice_os", reports.slice_os_job, reports.SLICE_OS_SQL, False),
    ("slice_app_type", reports.slice_app_type_job, reports.SLICE_APP_TYPE_SQL, False),
    ("top_combinations", reports.top_combinations_job, reports.TOP_COMBINATIONS_SQL, True),
    ("daily_plays_gap_filled", reports.daily_plays_gap_filled_job, reports.DAILY_PLAYS_GAP_FILLED_SQL, True),
    ("hot_account_share", reports.hot_account_share_job, reports.HOT_ACCOUNT_SHARE_SQL, True),
    ("stage_events", mart.stage_events_job, mart.STAGED_EVENTS_SQL, False),
    ("stage_users", mart.stage_users_job, mart.STAGED_USERS_SQL, False),
    ("stage_activities", mart.stage_activities_job, mart.STAGED_ACTIVITIES_SQL, False),
    ("enrich_events", mart.enrich_events_job, mart.ENRICHED_EVENTS_SQL, False),
    ("build_engagement_mart", mart.build_engagement_mart_job, mart.ENGAGEMENT_MART_SQL, False),
    ("attempts_with_catalog", analyses.attempts_with_catalog_job, analyses.ATTEMPTS_WITH_CATALOG_SQL, False),
    ("completion_rate_by_theme", analyses.completion_rate_by_theme_job, analyses.COMPLETION_RATE_BY_THEME_SQL, True),
    ("price_tier_engagement", analyses.price_tier_engagement_job, analyses.PRICE_TIER_ENGAGEMENT_SQL, True),
    ("user_daily_completions", analyses.user_daily_completions_job, analyses.USER_DAILY_COMPLETIONS_SQL, False),
    ("align_to_subscription", analyses.align_to_subscription_job, analyses.ALIGN_TO_SUBSCRIPTION_SQL, False),
    ("subscription_impact", analyses.subscription_impact_job, analyses.SUBSCRIPTION_IMPACT_SQL, True),
    ("subscription_impact_per_user", analyses.subscription_impact_per_user_job,
     analyses.SUBSCRIPTION_IMPACT_PER_USER_SQL, True),
    ("subscription_retention", analyses.subscription_retention_job, analyses.SUBSCRIPTION_RETENTION_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql, ordered):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_mart_laws_on_odd_rows(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    m = mart.mart_from_tables(spark, tables)
    enriched = mart.enriched_from_raw(*(spark.read.parquet(f"{tables}/{t}.parquet")
                                        for t in ("app_events", "app_users", "activities")))
    total = m.agg({"activities_played": "sum"}).first()[0] or 0
    assert total == enriched.count()
    assert m.where("completion_rate < 0 or completion_rate > 1").count() == 0
    assert_same(m, tables, mart.ENGAGEMENT_MART_SQL)


def test_subscription_retention_counts_observable_subscriptions(spark):
    D, TS = dt.date, dt.datetime
    subs = spark.createDataFrame([
        (1, D(2024, 1, 1), "apple", None), (1, D(2024, 1, 1), " Apple ", None),  # same purchase twice
        (2, D(2024, 1, 10), "google", None),                                     # never plays
        (3, D(2024, 1, 20), None, None),                                         # platform unknown
        (4, D(2024, 3, 25), "apple", None),                                      # too recent for 7 days
    ], "user_id long, subscription_date date, platform string, price_usd decimal(10,2)")
    log = spark.createDataFrame([
        (1, TS(2024, 1, 8, 9)), (1, TS(2024, 1, 20, 9)), (3, TS(2024, 1, 26, 9)), (4, TS(2024, 3, 26, 9)),
        (None, TS(2024, 3, 30, 9)),
    ], "user_id long, created_at timestamp_ntz")
    rows = {(r.subscription_month, r.platform): r
            for r in analyses.subscription_retention(subs, log).collect()}
    jan_apple = rows[(D(2024, 1, 1), "apple")]
    assert (jan_apple.subscribers, jan_apple.retained_7d, jan_apple.retained_14d, jan_apple.retained_30d) == (1, 1, 1, 0)
    assert jan_apple.retention_7d == 1.0 and jan_apple.retention_30d == 0.0
    assert rows[(D(2024, 1, 1), "google")].retained_7d == 0
    unknown = rows[(D(2024, 1, 1), None)]
    assert (unknown.retained_7d, unknown.retained_14d) == (0, 0)
    march = rows[(D(2024, 3, 1), "apple")]
    assert (march.observable_7d, march.retained_7d, march.retention_7d) == (0, 0, None)


def test_hot_account_share_ties_and_anonymous_plays(spark):
    TS = dt.datetime
    events = spark.createDataFrame([
        ("b", TS(2024, 1, 1, 8)), ("a", TS(2024, 1, 1, 9)), ("b", TS(2024, 1, 1, 10)), ("a", TS(2024, 1, 1, 11)),
        (None, TS(2024, 1, 1, 12)), (None, TS(2024, 1, 1, 13)), (None, TS(2024, 1, 1, 14)),
        (None, TS(2024, 1, 2, 8)),
    ], "user_id string, occurred_at timestamp_ntz")
    got = [tuple(r) for r in reports.hot_account_share(events).collect()]
    assert got == [(dt.date(2024, 1, 1), 7, 2, "a", 2, 0.286), (dt.date(2024, 1, 2), 1, 0, None, None, None)]


def test_plays_sum_to_enriched_rows_at_every_grain(spark, data_root):
    tables = f"{data_root}/odd"
    # Enrichment repeats an event for a repeated user or activity row, so the
    # enriched rows, not the staged exits, are what every grain must add up to.
    enriched = mart.enriched_from_raw(*(spark.read.parquet(f"{tables}/{t}.parquet")
                                        for t in ("app_events", "app_users", "activities"))).count()
    m = mart.mart_from_tables(spark, tables).cache()
    for period in ("day", "week", "month", "year"):
        assert reports.plays_by_period(m, period).agg({"total_activities": "sum"}).first()[0] == enriched, period
    m.unpersist()


def test_calendar_fills_days_without_plays(spark):
    day = dt.date
    mart = spark.createDataFrame([(day(2024, 2, 28), 2), (day(2024, 2, 28), 1), (day(2024, 3, 2), 5), (None, 7)],
                                 "date date, activities_played long")
    out = reports.daily_plays_gap_filled(mart)
    assert [tuple(r) for r in out.collect()] == [
        (day(2024, 2, 28), 3), (day(2024, 2, 29), 0), (day(2024, 3, 1), 0), (day(2024, 3, 2), 5)]
    assert reports.daily_plays_gap_filled(mart.where("false")).count() == 0
