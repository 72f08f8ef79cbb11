"""Monitoring reports against their SQL, and on small made-up inputs with results worked out by hand."""

import datetime as dt

import pytest

from playpulse.operators.reshape import date_spine
from playpulse.plans import monitoring
from tests.oracle import assert_same

REPORTS = [
    (monitoring.active_accounts_daily_job, monitoring.ACTIVE_ACCOUNTS_DAILY_SQL),
    (monitoring.landing_arrivals_hourly_job, monitoring.LANDING_ARRIVALS_HOURLY_SQL),
    (monitoring.source_freshness_job, monitoring.SOURCE_FRESHNESS_SQL),
    (monitoring.unfinished_plays_job, monitoring.UNFINISHED_PLAYS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def test_active_accounts_by_hand(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, "free", "a"), (day, "free", "a"), (day, "free", None), (day, "trial", "a"), (day, "trial", "b")]
    found = monitoring.active_accounts_daily(spark.createDataFrame(rows, "date date, subscription_status string, user_id string"))
    assert {(r[1], r[2], r[3]) for r in found.collect()} == {("free", 1, 3), ("trial", 2, 2)}


def test_arrivals_and_freshness_by_hand(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, 30)
    landing = spark.createDataFrame([
        ("raw-events", "a.json", at(1, 9), '{"x":1}\n\n{"x":2}'), ("raw-events", "b.tmp", at(1, 11), "skipped"),
        ("raw-users", "c.json", at(3, 0), "{}")], "bucket string, object_key string, last_modified timestamp, body string")
    found = monitoring.landing_arrivals_hourly(landing.where("last_modified < '2024-01-02'")).collect()
    assert [(r["date_hour"].hour, r["objects"], r["records"]) for r in found] == [(9, 1, 2), (10, 0, 0), (11, 1, 0)]
    fresh = {r[0]: tuple(r)[1:] for r in monitoring.source_freshness(landing, "2024-01-05 23:00:00").collect()}
    assert fresh == {"raw-events": (dt.date(2024, 1, 1), 4, "error"), "raw-users": (dt.date(2024, 1, 3), 2, "warn"),
                     "raw-activities": (None, None, "error")}


def test_unfinished_plays_by_hand(spark):
    t = lambda m: dt.datetime(2024, 1, 1, 0, m)
    rows = [("1", 1, "x", "activity_enter", t(0)), ("2", 1, "x", "activity_exit", t(0)), ("2", 1, "x", "activity_exit", t(0)),
            ("3", 1, "x", "activity_exit", t(2)), ("4", 1, "x", "activity_enter", t(3)), ("5", 2, "x", "activity_enter", t(4))]
    log = spark.createDataFrame(rows, "event_id string, user_id long, activity_id string, event_type string, created_at timestamp_ntz")
    assert [tuple(r) for r in monitoring.unfinished_plays(log).collect()] == [("x", 3, 2, 2, 1)]


def test_hour_and_minute_spines(spark):
    hours = [r[0] for r in date_spine(spark, "hour", "2024-01-01 22:00:00", "2024-01-02 01:00:00").collect()]
    assert hours == [dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2)]
    assert date_spine(spark, "minute", "2024-01-01", "2024-01-02").count() == 1440
