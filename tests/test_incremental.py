"""Laws of the incremental layer on small rows made up for these tests."""

import datetime as dt
import pathlib
from unittest import mock

import pytest
from pyspark.sql import functions as F

from playpulse.plans import incremental as inc
from playpulse.plans.mart import daily_engagement
from playpulse.plans.storage import clear_partitions, read_by_date, write_by_date
from playpulse.schemas import ENRICHED, MART

D = dt.date


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k string, v int, date date")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_upsert_replay_moves_and_null_keys(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    inc.upsert_by_key(spark, path, _rows(spark, [("a", 1, D(2024, 1, 1)), ("b", 2, D(2024, 1, 1)),
                                                 (None, 3, D(2024, 1, 2)), ("c", 4, D(2024, 1, 3))]),
                      ["k"])
    batch = _rows(spark, [("a", 10, D(2024, 1, 5)), ("a", 11, D(2024, 1, 5)), (None, 30, D(2024, 1, 2))])
    once = _sorted(inc.upsert_by_key(spark, path, batch, ["k"]))
    twice = _sorted(inc.upsert_by_key(spark, path, batch, ["k"]))
    assert once == twice
    assert once == _sorted(_rows(spark, [("a", 10, D(2024, 1, 5)), ("a", 11, D(2024, 1, 5)),
                                         ("b", 2, D(2024, 1, 1)), (None, 30, D(2024, 1, 2)),
                                         ("c", 4, D(2024, 1, 3))]))


def test_upsert_clears_a_date_that_ends_up_empty(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    inc.upsert_by_key(spark, path, _rows(spark, [("a", 1, D(2024, 1, 1)), ("b", 2, D(2024, 1, 2))]), ["k"])
    out = inc.upsert_by_key(spark, path, _rows(spark, [("a", 5, D(2024, 1, 2))]), ["k"])
    assert _sorted(out) == [("a", 5, D(2024, 1, 2)), ("b", 2, D(2024, 1, 2))]
    assert spark.read.parquet(path).where("date = '2024-01-01'").count() == 0


def test_upsert_follows_batch_schema(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    inc.upsert_by_key(spark, path, spark.createDataFrame([("a", 1, True, D(2024, 1, 1))],
                                                         "k string, v int, flag boolean, date date"), ["k"])
    batch = spark.createDataFrame([("b", 2.5, "x", D(2024, 1, 2))], "k string, v double, tag string, date date")
    out = inc.upsert_by_key(spark, path, batch, ["k"])
    assert out.columns == ["k", "v", "tag", "date"]
    assert dict(out.dtypes)["v"] == "double"
    assert _sorted(out) == [("a", 1.0, None, D(2024, 1, 1)), ("b", 2.5, "x", D(2024, 1, 2))]


def _enriched(spark, rows):
    """Enriched rows: (event_id, occurred_at, seconds, completed)."""
    data = [(e, None, "act", ts, s, c, "iOS", "17", "1.0", None, "n", "game", None, "us", "free", ts.date())
            for e, ts, s, c in rows]
    return spark.createDataFrame(data, ENRICHED)


T = dt.datetime


def test_high_water_load_skips_late_rows_unless_lookback(spark, scratch_dir):
    path = f"{scratch_dir}/enriched"
    first = _enriched(spark, [("e1", T(2024, 1, 1, 10), 5.0, True), ("e2", T(2024, 1, 2, 10), 6.0, False)])
    inc.load_after_high_water(spark, path, first)
    late = _enriched(spark, [("e3", T(2024, 1, 1, 12), 7.0, True), ("e4", T(2024, 1, 3, 9), 8.0, True)])
    strict = inc.load_after_high_water(spark, path, late)
    assert sorted(r.event_id for r in strict.collect()) == ["e1", "e2", "e4"]
    assert inc.stored_max(spark, path, "occurred_at") == T(2024, 1, 3, 9)
    again = inc.load_after_high_water(spark, path, late)
    assert sorted(r.event_id for r in again.collect()) == ["e1", "e2", "e4"]
    other = f"{scratch_dir}/enriched2"
    inc.load_after_high_water(spark, other, first)
    loose = inc.load_after_high_water(spark, other, late, lookback_days=2)
    assert sorted(r.event_id for r in loose.collect()) == ["e1", "e2", "e3", "e4"]


def test_refresh_recent_days_and_backfill(spark, scratch_dir):
    epath, mpath = f"{scratch_dir}/enriched", f"{scratch_dir}/mart"
    rows = [(f"e{i}", T(2024, 1, d, 8), float(i), i % 2 == 0) for i, d in enumerate([1, 2, 3, 4, 5, 6, 7, 8])]
    write_by_date(_enriched(spark, rows), epath, replace="all")
    first = inc.refresh_recent_days(spark, epath, mpath)
    assert first.count() == 8
    # A correction lands on day 2 (outside the window) and day 7 (inside it).
    fix = _enriched(spark, [("e1", T(2024, 1, 2, 8), 100.0, True), ("e6", T(2024, 1, 7, 8), 200.0, True)])
    inc.upsert_by_key(spark, epath, fix, ["event_id"])
    refreshed = {r.date: r.total_time_spent for r in inc.refresh_recent_days(spark, epath, mpath).collect()}
    assert refreshed[D(2024, 1, 2)] == 1.0 and refreshed[D(2024, 1, 7)] == 200.0
    back = inc.backfill_mart_dates(spark, read_by_date(spark, epath, ENRICHED), mpath, "2024-01-01", "2024-01-03")
    assert {r.date: r.total_time_spent for r in back.collect()}[D(2024, 1, 2)] == 100.0
    full = daily_engagement(read_by_date(spark, epath, ENRICHED))
    stored = read_by_date(spark, mpath, MART)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def test_backfill_removes_vanished_groups(spark, scratch_dir):
    epath, mpath = f"{scratch_dir}/enriched", f"{scratch_dir}/mart"
    write_by_date(_enriched(spark, [("e1", T(2024, 1, 1, 8), 1.0, True), ("e2", T(2024, 1, 2, 8), 2.0, True)]),
                  epath, replace="all")
    inc.refresh_recent_days(spark, epath, mpath)
    only_day_two = read_by_date(spark, epath, ENRICHED).where(F.col("date") == D(2024, 1, 2))
    inc.backfill_mart_dates(spark, only_day_two, mpath, "2024-01-01", "2024-01-02")
    assert [r.date for r in read_by_date(spark, mpath, MART).collect()] == [D(2024, 1, 2)]


def test_in_order_monthly_loads_equal_a_full_build(spark, data_root, scratch_dir):
    from playpulse.plans.mart import enriched_from_raw
    tables = f"{data_root}/sf0.001"
    full = enriched_from_raw(*(spark.read.parquet(f"{tables}/{t}.parquet")
                               for t in ("app_events", "app_users", "activities")))
    month = F.date_format("occurred_at", "yyyy-MM")
    # A later copy of an id replaces the earlier one in an upsert while a full
    # build keeps both, so the law holds for ids whose copies share one month.
    one_month = full.groupBy("event_id").agg(F.countDistinct(month).alias("m")).where("m = 1").select("event_id")
    events = full.join(one_month, "event_id", "left_semi").withColumn("__month", month).cache()
    epath, mpath = f"{scratch_dir}/enriched", f"{scratch_dir}/mart"
    for (m,) in sorted(events.select("__month").distinct().collect()):
        inc.load_after_high_water(spark, epath, events.where(F.col("__month") == m).drop("__month"))
        inc.refresh_recent_days(spark, epath, mpath, days=3)
    expected = events.drop("__month").select(*ENRICHED.fieldNames())
    assert _sorted(read_by_date(spark, epath, ENRICHED)) == _sorted(expected)
    assert _sorted(read_by_date(spark, mpath, MART)) == _sorted(daily_engagement(expected))
    events.unpersist()


def _data_files(path, folder):
    import os
    return sorted(f for f in os.listdir(f"{path}/{folder}") if f.endswith(".parquet"))


def test_emptied_date_is_cleared_without_rewriting_other_dates(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    inc.upsert_by_key(spark, path, _rows(spark, [("a", 1, D(2024, 1, 1)), ("b", 2, D(2024, 1, 2)),
                                                 ("c", 3, D(2024, 1, 3))]), ["k"])
    untouched = _data_files(path, "date=2024-01-03")
    out = inc.upsert_by_key(spark, path, _rows(spark, [("a", 5, D(2024, 1, 2))]), ["k"])
    assert _sorted(out) == [("a", 5, D(2024, 1, 2)), ("b", 2, D(2024, 1, 2)), ("c", 3, D(2024, 1, 3))]
    assert _data_files(path, "date=2024-01-03") == untouched
    # A null partition value has no plain folder, so that case rewrites the table and stays correct.
    nulls = f"{scratch_dir}/n"
    inc.upsert_by_key(spark, nulls, _rows(spark, [("a", 1, None), ("b", 2, D(2024, 1, 2))]), ["k"])
    moved = inc.upsert_by_key(spark, nulls, _rows(spark, [("a", 7, D(2024, 1, 2))]), ["k"])
    assert _sorted(moved) == [("a", 7, D(2024, 1, 2)), ("b", 2, D(2024, 1, 2))]


def test_mart_dates_that_vanish_are_cleared_alone(spark, scratch_dir):
    mpath = f"{scratch_dir}/mart"
    first = _enriched(spark, [("e1", T(2024, 1, 1, 8), 1.0, True), ("e2", T(2024, 1, 2, 8), 2.0, True),
                              ("e3", T(2024, 1, 3, 8), 3.0, False)])
    inc.replace_dates(spark, mpath, daily_engagement(first), None)
    untouched = _data_files(mpath, "date=2024-01-01")
    later = _enriched(spark, [("e3", T(2024, 1, 3, 9), 4.0, True)])
    inc.replace_dates(spark, mpath, daily_engagement(later), D(2024, 1, 2))
    stored = read_by_date(spark, mpath, MART)
    assert sorted(r.date for r in stored.collect()) == [D(2024, 1, 1), D(2024, 1, 3)]
    assert stored.where("date = '2024-01-03'").first().total_time_spent == 4.0
    assert _data_files(mpath, "date=2024-01-01") == untouched


def test_upsert_without_stored_match_only_appends(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    before = set(inc.upsert_by_key(spark, path, _rows(spark, [("a", 1, D(2024, 1, 1))]), ["k"]).inputFiles())
    batch = _rows(spark, [("b", 2, D(2024, 1, 1)), ("c", 3, D(2024, 1, 2))])
    added = inc.upsert_by_key(spark, path, batch, ["k"])
    assert before < set(added.inputFiles())
    whole = [("a", 1, D(2024, 1, 1)), ("b", 2, D(2024, 1, 1)), ("c", 3, D(2024, 1, 2))]
    assert _sorted(added) == whole
    assert _sorted(inc.upsert_by_key(spark, path, batch, ["k"])) == whole  # a replay adds nothing


def test_a_stored_batch_is_loaded_without_a_second_copy(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(inc, "_checkpointed", lambda df: pytest.fail("the batch was written again"))
    batches = [[("a", dt.datetime(2024, 1, 2, 10), 5.0, True)],
               [("late", dt.datetime(2024, 1, 1, 9), 5.0, True), ("b", dt.datetime(2024, 1, 2, 12), 7.0, None)],
               [("late", dt.datetime(2024, 1, 1, 9), 5.0, True)]]
    for i, rows in enumerate(batches):
        _enriched(spark, rows).write.parquet(f"{scratch_dir}/batch-{i}")
        batch = spark.read.schema(ENRICHED).parquet(f"{scratch_dir}/batch-{i}")
        loaded = inc.load_after_high_water(spark, f"{scratch_dir}/events", batch, batch_is_stored=True)
    assert sorted(r["event_id"] for r in loaded.collect()) == ["a", "b"]


def test_stored_max_reads_only_the_newest_date_with_rows(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    assert inc.stored_max(spark, path, "v") is None
    write_by_date(_rows(spark, [("a", 9, D(2024, 1, 1)), ("b", 5, D(2024, 1, 2)), ("c", 7, D(2024, 1, 2)), ("d", 8, None)]), path, replace="all")
    # A file that can't be read shows that an older date is left alone.
    older = next(pathlib.Path(path, "date=2024-01-01").glob("part-*"))
    content = older.read_bytes()
    older.write_bytes(b"made up for this test, no Parquet")
    pathlib.Path(older.parent, f".{older.name}.crc").unlink(missing_ok=True)
    stored = spark.read.schema("k string, v int, date date")
    with mock.patch.object(type(spark.read), "parquet", lambda reader, *paths, read=type(spark.read).parquet: read(stored, *paths)):
        assert inc.stored_max(spark, path, "v") == 7
        assert inc.stored_max(spark, path, "date") == D(2024, 1, 2)
    older.write_bytes(content)
    clear_partitions(spark, path, "date", ["2024-01-02"], spark.createDataFrame([], "k string, v int").schema)
    assert inc.stored_max(spark, path, "v") == 9 and inc.stored_max(spark, path, "date") == D(2024, 1, 1)
