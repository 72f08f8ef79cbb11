"""Account reports and the field inventory against reference SQL, and on rows made up for the tests."""

import datetime as dt
import json
import re

import pytest

from playpulse.plans import audience, field_inventory
from tests.oracle import assert_same

CASES = [(audience.engagement_summary_job, audience.ENGAGEMENT_SUMMARY_SQL),
         (audience.registration_retention_weekly_job, audience.REGISTRATION_RETENTION_WEEKLY_SQL),
         (audience.related_activities_job, audience.RELATED_ACTIVITIES_SQL),
         (field_inventory.landing_field_inventory_job, field_inventory.LANDING_FIELD_INVENTORY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_summary_counts_an_account_once_a_period_and_keeps_null_segments(spark):
    day = lambda month, n: dt.date(2024, month, n)
    rows = [("u", day(1, 1), "ES", 10.0, True), ("u", day(1, 2), None, None, None), ("v", day(1, 8), "ES", 5.5, False), (None, day(2, 1), "ES", None, True)]
    events = spark.createDataFrame(rows, "user_id string, date date, country_code string, duration_seconds double, completed_flag boolean")
    for name in ("os_name", "os_version", "app_version", "subscription_status", "activity_type", "collection_id"):
        events = events.selectExpr("*", f"'x' AS {name}")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in audience.engagement_summary(events).collect()}
    assert found["week", day(1, 1), "all", None] == (2, 10.0, 0.5, 1)
    assert found["year", day(1, 1), "all", None] == (4, 15.5, 0.5, 2)
    assert found["month", day(1, 1), "country_code", None] == (1, None, 0.0, 1)
    assert found["month", day(2, 1), "country_code", "ES"] == (1, None, 1.0, 0)


def test_summary_moves_events_once_whatever_the_number_of_periods(spark):
    columns = ["user_id", "country_code", "os_name", "os_version", "app_version", "subscription_status", "activity_type", "collection_id"]
    events = spark.createDataFrame([], ", ".join(f"{c} string" for c in columns) + ", date date, duration_seconds double, completed_flag boolean")
    plan = audience.engagement_summary(events)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*user_id", plan)) == 1


def test_summary_counts_accounts_across_year_ends_and_without_a_date(spark):
    rows = [("u", dt.date(2024, 12, 30)), ("u", dt.date(2025, 1, 2)), ("v", dt.date(2025, 1, 2)), ("u", None), ("u", None), (None, None)]
    events = spark.createDataFrame(rows, "user_id string, date date").selectExpr("*", "1.0D AS duration_seconds", "true AS completed_flag", *(
        f"'x' AS {c}" for c in ("country_code", "os_name", "os_version", "app_version", "subscription_status", "activity_type", "collection_id")))
    found = {tuple(r)[:2]: r["active_accounts"] for r in audience.engagement_summary(events).where("dimension = 'all'").collect()}
    assert found["week", dt.date(2024, 12, 30)] == 2 and found["year", dt.date(2024, 1, 1)] == 1 and found["year", dt.date(2025, 1, 1)] == 2
    assert {found[g, None] for g in audience.GRAINS} == {1}


def test_cohorts_have_every_week_up_to_the_last_event(spark):
    at = lambda month, n: dt.datetime(2024, month, n, 12)
    users = spark.createDataFrame([("a", at(1, 3)), ("a", at(1, 20)), ("b", at(1, 7)), ("c", at(1, 22)), ("d", at(2, 20))],
                                  "user_id string, registration_at timestamp_ntz")
    events = spark.createDataFrame([("a", at(1, 1)), ("a", at(1, 2)), ("b", at(1, 15)), ("x", at(1, 23)), ("c", at(1, 8))],
                                   "user_id string, occurred_at timestamp_ntz")
    found = {tuple(r) for r in audience.registration_retention_weekly(users, events).collect()}
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 22)
    assert found == {(first, 0, 2, 1, 0.5), (first, 1, 2, 0, 0.0), (first, 2, 2, 1, 0.5), (first, 3, 2, 0, 0.0), (last, 0, 1, 0, 0.0)}


def test_related_activities_share_accounts_not_plays(spark):
    plays = [(u, a) for u, played in {"u": "xxxyz", "v": "xy", "w": "x", "s": "q"}.items() for a in played] + [(None, "z"), ("u", "unknown"), ("u", None)]
    events = spark.createDataFrame(plays, "user_id string, activity_id string")
    catalog = spark.createDataFrame([(a,) for a in ["x", "y", "z", "q", "x", None]], "activity_id string")
    found = {tuple(r) for r in audience.related_activities(events, catalog).collect()}
    assert found == {("x", 1, "y", 2, 2 / 3), ("x", 2, "z", 1, 1 / 3), ("y", 1, "x", 2, 2 / 3), ("y", 2, "z", 1, 1 / 2),
                     ("z", 1, "y", 1, 1 / 2), ("z", 2, "x", 1, 1 / 3)}
    assert audience.related_activities(events, catalog, top=1).count() == 3


def test_inventory_lists_nested_repeated_and_undeclared_fields(spark):
    # Records made up for the test: a repeated key, a key with a dot, a broken pair of surrogates, a huge number.
    lines = ['{"name": "n", "a": {"b": [1, {"c": 2}], "d": null}, "a.d": "12"}', '{"a": 1, "a": "x", "name": 7}',
             '{"\\ud800": true, "big": ' + "9" * 5000 + "}", "[1]", "{} {}", "not json", json.dumps({"name": "n", "a": {}})]
    time = dt.datetime(2024, 1, 1)
    objects = [("raw-events", "1.json", time, "\n".join(lines)), ("raw-users", "2.json", time, '{"name": "Ana"}'), ("raw-users", "3.txt", time, '{"no": 1}')]
    landing = spark.createDataFrame(objects, "bucket string, object_key string, last_modified timestamp_ntz, body string")
    found = {tuple(r)[:5] for r in field_inventory.landing_field_inventory(landing).collect()}
    assert found == {("raw-events", "n", "name", "string", 2), ("raw-events", "n", "a", "object", 2), ("raw-events", "n", "a.b", "array", 1),
                     ("raw-events", "n", "a.d", "null", 1), ("raw-events", "n", "a.d", "string", 1), ("raw-events", None, "a", "number", 1),
                     ("raw-events", None, "a", "string", 1), ("raw-events", None, "name", "number", 1), ("raw-events", None, "?", "boolean", 1),
                     ("raw-events", None, "big", "number", 1), ("raw-users", None, "name", "string", 1)}
