"""Content reports against reference SQL, and on rows made up for the tests."""

import datetime as dt

import pytest

from playpulse.plans import content
from tests.oracle import assert_same

CASES = [(content.themes_before_subscribing_job, content.THEMES_BEFORE_SUBSCRIBING_SQL),
         (content.loading_times_by_release_job, content.LOADING_TIMES_BY_RELEASE_SQL),
         (content.activities_by_last_play_job, content.ACTIVITIES_BY_LAST_PLAY_SQL),
         (content.trial_conversion_job, content.TRIAL_CONVERSION_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_themes_count_purchases_once_and_only_the_week_before(spark):
    day = lambda n: dt.datetime(2024, 1, n, 23, 59)
    attempts = spark.createDataFrame([(1, day(1), "Math"), (1, day(8), "Math"), (1, day(8), "Math"), (1, day(9), "Art"), (2, day(8), None)],
                                     "user_id long, created_at timestamp_ntz, theme string")
    bought = spark.createDataFrame([(1, dt.date(2024, 1, 9)), (1, dt.date(2024, 1, 9)), (2, dt.date(2024, 1, 15)), (3, dt.date(2024, 1, 15)),
                                    (1, dt.date(2024, 1, 10))], "user_id long, subscription_date date")
    found = content.themes_before_subscribing(attempts, bought).collect()
    assert [tuple(r) for r in found] == [("Math", 2, 0.5, 4), (None, 1, 0.25, 1), ("Art", 1, 0.25, 1)]


def test_percentiles_are_values_of_the_group(spark):
    rows = [("iOS", "6.1", float(s)) for s in range(1, 21)] + [("iOS", "6.10", 3.0), (None, None, 1.0), (None, None, 2.0), ("iOS", "6.1", None)]
    found = content.loading_times_by_release(spark.createDataFrame(rows, "os_name string, app_version string, loading_time_seconds double"))
    assert {tuple(r) for r in found.collect()} == {("iOS", "6.1", 20, 10.0, 19.0), ("iOS", "6.10", 1, 3.0, 3.0), (None, None, 2, 1.0, 2.0)}
