"""Builds from new objects, on landing objects made up for the tests, stopped at each step."""

import datetime as dt
import glob
import random
import tempfile

import pytest

from playpulse.plans import object_ledger
from playpulse.plans.dated_table import DatedTable
from playpulse.plans.mart import daily_engagement
from playpulse.schemas import ENRICHED, MART
from playpulse.sources.landing import kept_lines


def event(name, user, day, seconds):
    return (f'{{"event_id": "{name}", "name": "activity_exit", "occurred_at": "2024-03-{day:02} 10:00:00", "user_id": "{user}", '
            f'"data": {{"activity_id": "a1", "duration": {seconds}, "completed": true}}}}')


@pytest.fixture(scope="module")
def landing(spark):
    at = lambda day: dt.datetime(2024, 3, day)
    rows = [("raw-users", "u1.json", at(1), '{"user_id": "u", "country_code": "es", "registration_at": "2024-01-01 00:00:00"}\n{"user_id": "x"'),
            ("raw-activities", "a1.json", at(1), '{"activity_id": "a1", "name": "Game", "type": "game"}'),
            ("raw-events", "e1.json", at(2), event("e1", "u", 1, 10) + "\n" + event("e2", "u", 2, 5) + "\nbroken"),
            ("raw-events", "e1.tmp", at(2), "ignored"), ("raw-events", "empty.json", at(2), " \n "),
            # A resend moves e1 to another day.
            ("raw-events", "e2.json", at(9), event("e1", "u", 8, 30) + "\n" + event("e3", "v", 9, 1))]
    return spark.createDataFrame(rows, "bucket string, object_key string, last_modified timestamp_ntz, body string")


def run_twice(landing, root):
    object_ledger.process_new_objects(landing.where("last_modified < '2024-03-05'"), root, dt.date(2024, 3, 1))
    return object_ledger.process_new_objects(landing, root, dt.date(2024, 4, 1))


def contents(spark, root):
    events = DatedTable(spark, f"{root}/enriched_events", ENRICHED).read()
    mart = DatedTable(spark, f"{root}/engagement_mart", MART).read()
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(mart) == rows(daily_engagement(events))
    return (rows(object_ledger.read_ledger(spark, root)), rows(events), rows(object_ledger.bronze_lines(spark, root).read()),
            rows(DatedTable(spark, f"{root}/quarantine", object_ledger.QUARANTINE).read()))


def test_each_object_is_read_once(spark, landing, scratch_dir):
    ledger = run_twice(landing, scratch_dir)
    assert sorted((r["object_key"], r["run_month"].month, r["records"], r["quarantined"]) for r in ledger.collect()) == [
        ("a1.json", 3, 1, 0), ("e1.json", 3, 3, 1), ("e2.json", 4, 2, 0), ("empty.json", 3, 0, 0), ("u1.json", 3, 2, 1)]
    found = DatedTable(spark, f"{scratch_dir}/enriched_events", ENRICHED).read()
    assert sorted((r["event_id"], r["date"].day, r["duration_seconds"], r["country_code"]) for r in found.collect()) == [
        ("e1", 8, 30.0, "es"), ("e2", 2, 5.0, "es"), ("e3", 9, 1.0, None)]
    key = ["bucket", "line"]
    lines = object_ledger.bronze_lines(spark, scratch_dir).read()
    assert sorted(map(tuple, lines.select(*key).collect())) == sorted(map(tuple, kept_lines(landing).select(*key).collect()))
    before = contents(spark, scratch_dir)
    object_ledger.process_new_objects(landing, scratch_dir, dt.date(2024, 5, 1))
    assert contents(spark, scratch_dir) == before


@pytest.fixture(scope="module")
def whole(spark, landing):
    root = tempfile.mkdtemp(prefix="playpulse-case-")
    run_twice(landing, root)
    return contents(spark, root)


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_a_stopped_run_is_completed_by_the_next(spark, landing, scratch_dir, monkeypatch, whole, writes):
    """The second run stops before its n-th further change to a stored table."""
    root, left = f"{scratch_dir}/stopped", [writes]
    object_ledger.process_new_objects(landing.where("last_modified < '2024-03-05'"), root, dt.date(2024, 3, 1))
    add = DatedTable._add_version

    def stop(table, *args, **kwargs):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        return add(table, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DatedTable, "_add_version", stop)
        with pytest.raises(RuntimeError):
            object_ledger.process_new_objects(landing, root, dt.date(2024, 4, 1))
        assert object_ledger.read_ledger(spark, root).where("run_month = '2024-04-01'").isEmpty()
    object_ledger.process_new_objects(landing, root, dt.date(2024, 4, 1))
    assert contents(spark, root) == whole


def test_new_objects_that_stand_in_one_file_are_read_by_many_tasks(spark, scratch_dir):
    # Unreadable lines, made up for the test.
    line = lambda: f"{random.getrandbits(4000):x}"
    rows = [("raw-events", f"{i}.json", dt.datetime(2024, 3, 1), "\n".join(line() for _ in range(1000))) for i in range(12)]
    landing = spark.createDataFrame(rows, "bucket string, object_key string, last_modified timestamp_ntz, body string").coalesce(1)
    ledger = object_ledger.process_new_objects(landing, scratch_dir, dt.date(2024, 3, 1))
    assert {(r["records"], r["quarantined"]) for r in ledger.collect()} == {(1000, 1000)}
    assert len(glob.glob(f"{scratch_dir}/work/*/objects/*.parquet")) > 1
