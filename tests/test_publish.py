"""Models published by name, and times on machines in other time zones."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from playpulse.plans import incremental, monitoring, publish
from playpulse.schemas import ENRICHED
from tests.oracle import duckdb_rows


def test_other_sessions_read_all_models_by_name(spark, data_root):
    tables = f"{data_root}/sf0.001"
    first = sorted(map(tuple, publish.publish_models(spark, tables).collect()))
    assert sorted(map(tuple, publish.publish_models(spark, tables).collect())) == first and len(first) == 8
    other = spark.newSession()
    assert [other.table(name).count() for name, _, _ in first] == [n for _, _, n in first]
    assert dict((name, n) for name, _, n in first)["stg_users"] == duckdb_rows(tables, "SELECT COUNT(*) FROM app_users")[1][0][0]
    mart = other.sql("SELECT date, sum(activities_played) AS n FROM activity_engagement_metrics GROUP BY date")
    assert mart.agg({"n": "sum"}).first()[0] == other.table("intermediate_activity_events_enriched").count()


def test_tables_with_files_of_their_own_are_not_replaced(spark, scratch_dir):
    spark.range(3).write.saveAsTable("kept_as_it_is")
    with pytest.raises(ValueError):
        publish.publish(spark.range(1), "kept_as_it_is", f"{scratch_dir}/t")
    assert spark.table("kept_as_it_is").count() == 3


@pytest.fixture(params=["America/New_York", "Asia/Tokyo"])
def far_away(request, monkeypatch):
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_high_water_marks_keep_their_time_everywhere(spark, scratch_dir, far_away):
    row = lambda name, hour: (name, None, "act", f"2024-01-01 {hour:02}:00:00", 1.0, True, *["x"] * 9, dt.date(2024, 1, 1))
    as_text = ENRICHED.simpleString().replace("occurred_at:timestamp_ntz", "occurred_at:string")
    rows = lambda *r: spark.createDataFrame(list(r), as_text).withColumn("occurred_at", F.col("occurred_at").cast("timestamp_ntz"))
    path = f"{scratch_dir}/events"
    incremental.load_after_high_water(spark, path, rows(row("a", 10)))
    batch = rows(row("b", 9), row("c", 11), row("d", 12))
    skipped = incremental.skipped_by_high_water(batch, incremental.stored_max(spark, path, "occurred_at"))
    assert [r["event_id"] for r in skipped.collect()] == ["b"]
    found = incremental.load_after_high_water(spark, path, batch)
    assert sorted(r["event_id"] for r in found.collect()) == ["a", "c", "d"]


def test_arrivals_are_counted_in_their_own_hour_everywhere(spark, far_away):
    for kind in ("timestamp", "timestamp_ntz"):
        landing = spark.sql(f"SELECT 'b' AS bucket, 'k.json' AS object_key, CAST(t AS {kind}) AS last_modified, '{{}}' AS body "
                            "FROM VALUES ('2024-01-01 10:30:00'), ('2024-01-01 12:00:00') AS v(t)")
        found = monitoring.landing_arrivals_hourly(landing).selectExpr("string(date_hour)", "objects", "records").collect()
        assert [tuple(r) for r in found] == [("2024-01-01 10:00:00", 1, 1), ("2024-01-01 11:00:00", 0, 0), ("2024-01-01 12:00:00", 1, 1)]
