"""The streaming build on landing objects made up for this test."""

import datetime as dt
import glob
import json
import random

import pytest

from playpulse import schemas
from playpulse.operators.staging import stage_activities, stage_users
from playpulse.plans import incremental
from playpulse.streaming import refresh

T = dt.datetime


def _event(eid, ts, duration, completed=True, user="u1"):
    return json.dumps({"event_id": eid, "name": "activity_exit", "occurred_at": ts, "user_id": user,
                       "data": {"activity_id": "a1", "duration": duration, "completed": completed},
                       "context": {"os": {"name": "iOS", "version": "17.10"}, "app": {"version": "6.1"}}})


def _objects(spark, rows):
    return spark.createDataFrame(rows, refresh.LANDING_SCHEMA)


def test_stream_waves_restarts_and_late_copies(spark, scratch_dir):
    users = stage_users(spark.createDataFrame(
        [("u1", None, "us", "2023-01-01 00:00:00.000000", None, None, None, None)],
        "user_id string, children_ids array<string>, country_code string, registration_at string, "
        "trial_start_at string, trial_end_at string, subscription_start_at string, subscription_expire_at string"))
    acts = stage_activities(spark.createDataFrame([("a1", "Song", "song", None)],
                                                  "activity_id string, name string, type string, subtype string"))
    source, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    wave1 = [("raw-events", "o1.json", T(2024, 1, 2), "\n".join([
        _event("e1", "2024-01-01 10:00:00.000", 10), _event("e2", "2024-01-01 11:00:00.000", 20, False),
        '{"event_id": "bad", "occurred_at": "2024-01-01 1', "  "]))]
    _objects(spark, wave1).write.mode("append").parquet(f"{source}/w=1")
    refresh.stream_engagement_refresh(refresh.read_landing_stream(spark, source, 1), users, acts, out, ckpt
                                      ).awaitTermination()
    first = {r.date: (r.activities_played, r.total_time_spent) for r in refresh.stored_mart(spark, out).collect()}
    assert first == {dt.date(2024, 1, 1): (2, 30.0)}
    # Wave 2: a newer copy of e1 moved to another day, an older copy of e2 (must lose), a new event.
    wave2 = [("raw-events", "o2.json", T(2024, 1, 5), _event("e1", "2024-01-03 09:00:00.000", 50)),
             ("raw-events", "o0.json", T(2024, 1, 1), _event("e2", "2024-01-01 11:00:00.000", 999)),
             ("raw-events", "o3.json", T(2024, 1, 6), _event("e3", "2023-12-01 09:00:00.000", 5))]
    _objects(spark, wave2).write.mode("append").parquet(f"{source}/w=2")
    refresh.stream_engagement_refresh(refresh.read_landing_stream(spark, source, 1), users, acts, out, ckpt
                                      ).awaitTermination()
    final = {r.date: (r.activities_played, r.total_time_spent) for r in refresh.stored_mart(spark, out).collect()}
    assert final == {dt.date(2024, 1, 1): (1, 20.0), dt.date(2024, 1, 3): (1, 50.0),
                     dt.date(2023, 12, 1): (1, 5.0)}
    assert [r.reason for r in refresh.quarantine(spark, out).collect()] == ["malformed_json"]
    # A restart with nothing new changes nothing.
    refresh.stream_engagement_refresh(refresh.read_landing_stream(spark, source, 1), users, acts, out, ckpt
                                      ).awaitTermination()
    again = {r.date: (r.activities_played, r.total_time_spent) for r in refresh.stored_mart(spark, out).collect()}
    assert again == final


@pytest.mark.parametrize("stop", ["after state", "before old date is cleared", "before mart"])
def test_replay_after_a_stop_equals_an_uninterrupted_run(spark, scratch_dir, monkeypatch, stop):
    users = stage_users(spark.createDataFrame([], schemas.APP_USERS))
    acts = stage_activities(spark.createDataFrame([], schemas.ACTIVITIES))
    first = _objects(spark, [("raw-events", "o1.json", T(2024, 1, 2), _event("e1", "2024-01-01 10:00:00.000", 10))])
    second = _objects(spark, [("raw-events", "o2.json", T(2024, 1, 5), "\n".join([
        _event("e1", "2024-01-03 09:00:00.000", 50), _event("e2", "2024-01-04 09:00:00.000", 7)]))])

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    def upsert_then_stop(*args, **kwargs):
        incremental.upsert_by_key(*args, **kwargs)
        stopped()

    out = f"{scratch_dir}/out"
    refresh.process_objects(first, users, acts, out, 0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        if stop == "after state":
            patch.setattr(refresh, "upsert_by_key", upsert_then_stop)
        elif stop == "before mart":
            patch.setattr(refresh, "replace_date_set", stopped)
        else:
            patch.setattr(incremental, "clear_partitions", stopped)
        refresh.process_objects(second, users, acts, out, 1)
    refresh.process_objects(second, users, acts, out, 1)
    mart = {r.date: (r.activities_played, r.total_time_spent) for r in refresh.stored_mart(spark, out).collect()}
    assert mart == {dt.date(2024, 1, 3): (1, 50.0), dt.date(2024, 1, 4): (1, 7.0)}
    assert spark.read.parquet(f"{out}/enriched_state").count() == 2


def test_a_batch_in_one_file_is_read_by_many_tasks(spark, scratch_dir):
    # Unreadable lines, made up for the test.
    body = lambda: "\n".join(f"{random.getrandbits(4000):x}" for _ in range(1000))
    objects = _objects(spark, [("raw-events", f"{i}.json", T(2024, 1, 2), body()) for i in range(12)]).coalesce(1)
    refresh.process_objects(objects, stage_users(spark.createDataFrame([], schemas.APP_USERS)),
                            stage_activities(spark.createDataFrame([], schemas.ACTIVITIES)), scratch_dir, 0)
    assert refresh.quarantine(spark, scratch_dir).count() == 12_000
    assert len(glob.glob(f"{scratch_dir}/parsed/batch_id=0/status=bad/*.parquet")) > 1
