"""Lines that are not exactly one JSON object, made up for the test, are set aside with their object and reason."""

import datetime as dt

from playpulse.functions.expressions import lenient_double
from playpulse.plans.incremental import stored_max, upsert_by_key
from playpulse.plans.pipeline import run_engagement_build

GOOD = '{"event_id": "e1", "name": "activity_exit", "occurred_at": "2024-01-01 10:00:00", "data": {"duration": "12d", "completed": true}}'
BAD = [GOOD + " trailing", GOOD + GOOD, GOOD.replace('"', "'"), "[1]", GOOD[:-1], "7"]


def test_bad_lines_reach_the_quarantine_with_their_object(spark, scratch_dir):
    rows = [("raw-events", f"o{i}.json", dt.datetime(2024, 1, 2), line) for i, line in enumerate([GOOD, *BAD])]
    landing = spark.createDataFrame(rows, "bucket string, object_key string, last_modified timestamp, body string")
    mart = run_engagement_build(landing, f"{scratch_dir}/build").collect()
    assert [(r["activities_played"], r["total_time_spent"]) for r in mart] == [(1, None)]
    bad = spark.read.parquet(f"{scratch_dir}/build/parsed/raw-events").where("status = 'bad'").collect()
    assert {(r["object_key"], r["reason"]) for r in bad} == {(f"o{i}.json", "malformed_json") for i in range(1, 1 + len(BAD))}


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12", " 1.5 ", "-2e3", ".5", "12d", "1f", "NaN", "Infinity", "", "0x1", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(lenient_double(df["t"])).collect()] == [12.0, 1.5, -2000.0, 0.5] + [None] * 7


def test_high_water_follows_the_stored_rows(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    row = lambda key, day: spark.createDataFrame([(key, dt.datetime(2024, 1, day), dt.date(2024, 1, day))],
                                                 "event_id string, occurred_at timestamp_ntz, date date")
    upsert_by_key(spark, path, row("a", 20), ["event_id"])
    assert stored_max(spark, path, "occurred_at") == dt.datetime(2024, 1, 20)
    upsert_by_key(spark, path, row("a", 5), ["event_id"])  # the newest event moves earlier
    assert stored_max(spark, path, "occurred_at") == dt.datetime(2024, 1, 5)
    row("a", 5).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(path)
    assert stored_max(spark, path, "occurred_at") is None
