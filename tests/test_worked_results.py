"""Small made-up tables whose results were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playpulse.operators import quality as q
from playpulse.operators.derive import bucket_histogram, null_safe_measures
from playpulse.operators.enrich import subscription_status
from playpulse.operators.reshape import blank_strings_to_null
from playpulse.operators.staging import stage_activities, stage_events, stage_users
from playpulse.plans import analyses, reports

D, TS = dt.date, dt.datetime
AS_OF = "2024-03-31"


def rows(df):
    return [tuple(r) for r in df.collect()]


def in_any_order(df):
    return sorted(rows(df), key=repr)


@pytest.fixture(scope="module")
def mart(spark):
    """Days at the edges of weeks, months, years and trailing windows; one row without times, one without a country."""
    return spark.createDataFrame([
        (D(2023, 12, 31), "ES", "ios", "17", "1.0", "free", "game", "c1", 4, 7200.0, 0.5),
        (D(2024, 1, 1), "ES", "ios", "17", "1.0", "free", "game", "c1", 2, 600.0, 1.0),
        (D(2024, 2, 29), "US", "ios", "16", "2.0", "subscribed", "video", None, 10, None, 0.1),
        (D(2024, 3, 1), "US", "ios", "17", "2.0", "subscribed", "video", None, 3, 5400.0, 0.333),
        (D(2024, 3, 23), None, "ios", "17", "2.0", "free", "song", "c3", 1, 3600.0, 1.0),
        (D(2024, 3, 24), "US", "android", "14", "2.0", "trial", "game", "c2", 5, 90.0, 0.8),
        (D(2024, 3, 31), "US", "android", "14", "2.0", "subscribed", "game", "c2", 5, 18.0, 0.0),
    ], "date date, country_code string, os_name string, os_version string, app_version string, subscription_status string, "
       "activity_type string, collection_id string, activities_played long, total_time_spent double, completion_rate double")


@pytest.mark.parametrize("period,expected", [
    ("day", [(D(2024, 3, 31), 5), (D(2024, 3, 24), 5), (D(2024, 3, 23), 1), (D(2024, 3, 1), 3), (D(2024, 2, 29), 10),
             (D(2024, 1, 1), 2), (D(2023, 12, 31), 4)]),
    ("week", [(D(2024, 3, 25), 5), (D(2024, 3, 18), 6), (D(2024, 2, 26), 13), (D(2024, 1, 1), 2), (D(2023, 12, 25), 4)]),
    ("month", [(D(2024, 3, 1), 14), (D(2024, 2, 1), 10), (D(2024, 1, 1), 2), (D(2023, 12, 1), 4)]),
    ("year", [(D(2024, 1, 1), 26), (D(2023, 1, 1), 4)]),
])
def test_plays_per_period(mart, period, expected):
    assert rows(reports.plays_by_period(mart, period)) == expected


@pytest.mark.parametrize("period,expected", [
    # 18 and 90 seconds are 0.005 and 0.025 hours, which round up.
    ("day", [0.01, 0.03, 1.0, 1.5, None, 0.17, 2.0]),
    ("week", [0.01, 1.03, 1.5, 0.17, 2.0]),
    ("month", [2.53, None, 0.17, 2.0]),
])
def test_hours_per_period(mart, period, expected):
    assert [hours for _, hours in rows(reports.hours_by_period(mart, period))] == expected


def test_monthly_averages(mart):
    months = [D(2024, 3, 1), D(2024, 2, 1), D(2024, 1, 1), D(2023, 12, 1)]
    assert rows(reports.minutes_per_play_monthly(mart)) == list(zip(months, [10.84, None, 5.0, 30.0]))
    # March is 5.999 of 14 plays: 0.4285 exactly, which rounds up.
    assert rows(reports.completion_monthly(mart)) == list(zip(months, [0.429, 0.1, 1.0, 0.5]))


def test_top_pairs(mart):
    assert rows(reports.top_by_plays(mart)) == [("video", None, 13), ("game", "c2", 10), ("game", "c1", 6), ("song", "c3", 1)]
    assert rows(reports.top_by_hours(mart, k=3)) == [("game", "c1", 2.17), ("video", None, 1.5), ("song", "c3", 1.0)]
    assert rows(reports.top_recent(mart, as_of=AS_OF)) == [("game", "c2", 10, 0.03), ("video", None, 3, 1.5), ("song", "c3", 1, 1.0)]


def test_completion_weighted_by_plays(mart):
    assert rows(reports.completion_by(mart, "activity_type")) == [("song", 1.0, 1), ("game", 0.5, 16), ("video", 0.154, 13)]
    assert rows(reports.completion_by(mart, "subscription_status")) == [("trial", 0.8, 5), ("free", 0.714, 7), ("subscribed", 0.111, 18)]


def test_slices_of_trailing_windows(mart):
    assert rows(reports.slice_country_status(mart, as_of=AS_OF)) == [
        ("US", "subscribed", 8, 1.51, 0.125), ("US", "trial", 5, 0.03, 0.8), (None, "free", 1, 1.0, 1.0)]
    assert rows(reports.slice_os(mart, as_of=AS_OF)) == [("android", "14", 10, 0.03)]
    assert rows(reports.slice_app_type(mart, as_of=AS_OF)) == [("2.0", "game", 10, 0.4), ("2.0", "video", 3, 0.333), ("2.0", "song", 1, 1.0)]
    assert [(r[0], *r[8:]) for r in rows(reports.top_combinations(mart, as_of=AS_OF))] == [
        (D(2024, 3, 24), 5, 1.5, 0.8), (D(2024, 3, 31), 5, 0.3, 0.0)]


@pytest.fixture(scope="module")
def play_log(spark):
    return spark.createDataFrame([
        ("e1", 1, "a1", "activity_exit", TS(2024, 1, 5, 10), 60, True),
        ("e2", 1, "a1", "activity_exit", TS(2024, 1, 5, 23, 59, 59), 30, True),
        ("e3", 1, "a2", "activity_exit", TS(2024, 1, 12), None, True),
        ("e4", 2, "a1", "activity_exit", TS(2024, 1, 11), 31, False),
        ("e5", 2, "no such activity", "activity_exit", TS(2024, 1, 9), 10, True),
        ("e6", 2, "a2", "activity_enter", TS(2024, 1, 11), None, None),
        ("e7", 3, "a3", "activity_exit", TS(2024, 1, 10), 5, None),
    ], "event_id string, user_id long, activity_id string, event_type string, created_at timestamp_ntz, duration_seconds int, completed boolean")


@pytest.fixture(scope="module")
def subscriptions(spark):
    return spark.createDataFrame([
        (1, D(2024, 1, 10), "apple", None), (2, D(2024, 1, 10), "apple", None), (3, D(2024, 1, 10), "google", None),
        (4, D(2024, 1, 31), "google", None), (1, D(2024, 2, 1), "apple", None),
    ], "user_id long, subscription_date date, platform string, price_usd decimal(10,2)")


def test_attempts_by_theme_and_price(spark, play_log):
    catalog = spark.createDataFrame([("a1", "animals", "free"), ("a2", "space", "premium"), ("a3", None, None)],
                                    "activity_id string, theme string, price_tier string")
    attempts = analyses.attempts_with_catalog(play_log, catalog)
    assert [r[0] for r in in_any_order(attempts)] == ["e1", "e2", "e3", "e4", "e7"]
    assert rows(analyses.completion_rate_by_theme(attempts)) == [("space", 100.0), ("animals", 66.67), (None, 0.0)]
    assert rows(analyses.price_tier_engagement(attempts)) == [("free", 3, 40.33), ("premium", 1, None), (None, 1, 5.0)]


def test_completions_around_subscribing(play_log, subscriptions):
    assert in_any_order(analyses.user_daily_completions(play_log)) == sorted([
        (1, D(2024, 1, 5), 2), (1, D(2024, 1, 12), 1), (2, D(2024, 1, 9), 1), (2, D(2024, 1, 11), 0), (3, D(2024, 1, 10), 0)], key=repr)
    aligned = analyses.align_to_subscription(subscriptions, play_log, "2024-01")
    tenth = D(2024, 1, 10)
    assert in_any_order(aligned) == sorted([
        ("apple", 1, tenth, D(2024, 1, 5), 2, 5), ("apple", 1, tenth, D(2024, 1, 12), 1, -2),
        ("apple", 2, tenth, D(2024, 1, 9), 1, 1), ("apple", 2, tenth, D(2024, 1, 11), 0, -1),
        ("google", 3, tenth, tenth, 0, 0), ("google", 4, D(2024, 1, 31), None, None, None)], key=repr)
    # The established report names its windows the other way round.
    assert rows(analyses.subscription_impact(aligned)) == [("apple", 0.5, 1.5), ("google", None, None)]
    assert rows(analyses.subscription_impact_per_user(subscriptions, play_log, "2024-01")) == [("apple", 1.5, 0.5), ("google", 0.0, 0.0)]


def test_subscription_status_at_the_edges(spark):
    trial, bought = (TS(2024, 2, 1), TS(2024, 2, 8)), (TS(2024, 2, 8), TS(2024, 3, 8))
    never = (None, None)
    cases = [
        (TS(2024, 1, 31, 23, 59, 59), *trial, *bought, "free"),
        (TS(2024, 2, 1), *trial, *bought, "trial"),
        (TS(2024, 2, 8), *trial, *never, "trial"),
        (TS(2024, 2, 8), *trial, *bought, "subscribed"),
        (TS(2024, 3, 8), *trial, *bought, "subscribed"),
        (TS(2024, 3, 8, 0, 0, 1), *trial, *bought, "lapsed"),
        (TS(2024, 2, 10), *trial, bought[0], None, "lapsed"),
        (TS(2024, 2, 10), *never, *bought, "subscribed"),
        (TS(2024, 4, 1), *never, *bought, "free"),
        (TS(2024, 4, 1), *never, *never, "free"),
    ]
    times = ["at", "trial_start", "trial_end", "start", "expire"]
    df = spark.createDataFrame(cases, ", ".join(f"{t} timestamp_ntz" for t in times) + ", expected string")
    for r in df.withColumn("status", subscription_status(*[F.col(t) for t in times])).collect():
        assert r["status"] == r["expected"], r


def test_staging(spark):
    raw = spark.createDataFrame([
        ("e1", "activity_exit", "u1", TS(2024, 1, 1, 10), ("a1", "home", "12.5", "true", "c1", "abc"), (("Acme",), ("ios", "17"), ("1.0",))),
        ("e2", "activity_enter", "u1", TS(2024, 1, 1, 9), None, None),
        ("e3", "activity_exit", None, TS(2024, 1, 2), None, None),
    ], "event_id string, name string, user_id string, occurred_at timestamp_ntz, data struct<activity_id: string, source: string, duration: string, "
       "completed: string, collection_id: string, loading_time: string>, "
       "context struct<device: struct<brand: string>, os: struct<name: string, version: string>, app: struct<version: string>>")
    assert in_any_order(stage_events(raw)) == [
        ("e1", "u1", TS(2024, 1, 1, 10), "a1", "home", 12.5, True, "c1", None, "Acme", "ios", "17", "1.0", "activity_exit"),
        ("e3", None, TS(2024, 1, 2), *[None] * 10, "activity_exit")]
    users = spark.createDataFrame([("u1", " es ", "2024-01-01 10:00:00", None, None, None, None, "child")],
                                  "user_id string, country_code string, registration_at string, trial_start_at string, trial_end_at string, "
                                  "subscription_start_at string, subscription_expire_at string, children string")
    assert rows(stage_users(users)) == [("u1", " es ", TS(2024, 1, 1, 10), None, None, None, None)]
    activities = spark.createDataFrame([("a1", "Count", "game", None)], "activity_id string, name string, type string, subtype string")
    assert stage_activities(activities).columns == ["activity_id", "activity_name", "activity_type", "activity_subtype"]
    assert rows(stage_activities(activities)) == [("a1", "Count", "game", None)]


@pytest.fixture(scope="module")
def model(spark):
    return spark.createDataFrame([("a", 1, "x"), ("a", 1, " "), ("b", 5, ""), ("b", None, None), (None, 9, "y"), (None, 9, "x")],
                                 "k string, v int, s string")


def test_checks_of_values(model):
    assert in_any_order(q.unique(model, "k")) == [("a", 2), ("b", 2)]
    assert rows(q.accepted_values(model, "k", ["a"])) == [("b", 2)]
    assert rows(q.not_accepted_values(model, "s", ["x", "z"])) == [("x",)]
    assert rows(q.accepted_range(model, "v", 1, 5, select=["v"])) == [(9,), (9,)]
    assert in_any_order(q.accepted_range(model, "v", 1, 5, inclusive=False, select=["v"])) == [(1,), (1,), (5,), (9,), (9,)]
    assert in_any_order(q.expression_is_true(model, "v < 9", select=["v"])) == [(9,), (9,)]
    assert in_any_order(q.expression_is_true(model, ">= 5", column="v", select=["v"])) == [(1,), (1,)]
    assert in_any_order(q.not_empty_string(model, "s", select=["s"])) == [(" ",), ("",)]
    assert rows(q.not_empty_string(model, "s", trim_whitespace=False, select=["s"])) == [("",)]


def test_checks_of_groups_and_tables(spark, model):
    assert in_any_order(q.unique_combination_of_columns(model, ["k", "v"])) == [("a", 1, 2), (None, 9, 2)]
    assert rows(q.not_null_proportion(model, "v", 0.6, groups=["k"])) == [("b", 0.5)]
    assert in_any_order(q.not_null_proportion(model, "v", 0.0, 0.9, groups=["k"])) == [("a", 1.0), (None, 1.0)]
    other = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "p string")
    assert in_any_order(q.cardinality_equality(model, "k", other, "p")) == [("compare", "b", 1), ("model", "b", 2)]
    parents = other.where("p = 'a' OR p IS NULL")
    assert rows(q.relationships_where(model, "k", parents, "p")) == [("b",), ("b",)]
    assert rows(q.relationships_where(model, "k", parents, "p", from_condition="v = 5")) == [("b",)]
    assert in_any_order(q.relationships_where(model, "k", other, "p", to_condition="p <> 'a'")) == [("a",), ("a",)]


def test_derived_measures(spark, model):
    pairs = spark.createDataFrame([("r", 1, 2), ("s", None, 2), ("t", 4, 0)], "k string, v int, w int")
    out = null_safe_measures(pairs, ["k"], sums={"sum": ["v", "w"]}, differences={"less": ["v", "w"]}, ratios={"share": ("v", "w")})
    assert in_any_order(out) == [("r", 3, -1, 0.5), ("s", 2, -2, None), ("t", 4, 4, None)]
    values = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 1.99, 2.0, 9.99, 10.0, None]], "v double")
    assert dict(rows(bucket_histogram(values, "v", 0, 10, 5))) == {0: 1, 1: 2, 2: 1, 5: 1, 6: 1, None: 1}
    assert in_any_order(blank_strings_to_null(model.select("k", "s"))) == sorted(
        [("a", "x"), ("a", " "), ("b", None), ("b", None), (None, "y"), (None, "x")], key=repr)
