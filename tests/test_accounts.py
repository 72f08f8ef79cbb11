"""Account histories, corrections, erasure and status counts against reference SQL and on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from playpulse.plans import accounts, dated_table
from playpulse.plans.dated_table import DatedTable
from playpulse.plans.mart import daily_engagement
from playpulse.schemas import ENRICHED, MART
from tests.oracle import assert_same

CASES = [(accounts.user_record_history_job, accounts.USER_RECORD_HISTORY_SQL),
         (accounts.restate_changed_accounts_job, accounts.RESTATE_CHANGED_ACCOUNTS_SQL),
         (accounts.accounts_by_status_daily_job, accounts.ACCOUNTS_BY_STATUS_DAILY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def export(spark, *objects):
    """Landing objects of made-up account records: (day in March, key, [(user, country), ...])."""
    rows = [("raw-users", key, dt.datetime(2024, 3, day), "\n".join(
        f'{{"user_id": "{u}", "country_code": "{c}", "registration_at": "2024-01-01 10:00:00"}}' for u, c in users)) for day, key, users in objects]
    return spark.createDataFrame(rows, "bucket string, object_key string, last_modified timestamp_ntz, body string")


def short(history):
    return sorted((r["user_id"], r["country_code"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in history.collect())


def test_history_grows_by_exports_in_any_order(spark, scratch_dir):
    first = export(spark, (1, "a.json", [("u1", "es"), ("u2", "fr")]))
    assert short(accounts.extend_user_history(first, scratch_dir)) == [("u1", "es", 1, None), ("u2", "fr", 1, None)]
    unchanged = export(spark, (5, "b.json", [("u1", "es"), ("u2", "de")]))
    expected = [("u1", "es", 1, None), ("u2", "de", 5, None), ("u2", "fr", 1, 5)]
    assert short(accounts.extend_user_history(unchanged, scratch_dir)) == expected
    assert short(accounts.extend_user_history(unchanged, scratch_dir)) == expected
    late = export(spark, (3, "c.json", [("u1", "pt"), ("u1", "it")]))
    assert short(accounts.extend_user_history(late, scratch_dir)) == sorted(
        [("u1", "es", 1, 3), ("u1", "it", 3, 5), ("u1", "es", 5, None), *expected[1:]])


def stored(spark, root, rows):
    """Made-up enriched events (event_id, user_id, day in March) and their mart."""
    data = [(e, u, "act", dt.datetime(2024, 3, day, 12), 10.0, True, "iOS", "17", "1.0", None, "n", "game", None, "es", "free", dt.date(2024, 3, day))
            for e, u, day in rows]
    events, mart = DatedTable(spark, f"{root}/events", ENRICHED), DatedTable(spark, f"{root}/mart", MART)
    events.replace(spark.createDataFrame(data, ENRICHED))
    mart.replace(daily_engagement(events.read()))
    return events, mart


def files(table, day):
    return sorted(f for f in table.read().inputFiles() if f"2024-03-{day:02}" in f)


def test_erasing_accounts_rewrites_only_their_dates(spark, scratch_dir):
    events, mart = stored(spark, scratch_dir, [("e1", "a", 1), ("e2", "b", 1), ("e3", "b", 2), ("e4", "a", 3), ("e5", None, 3)])
    untouched = files(events, 2), files(mart, 2)
    listed = spark.createDataFrame([("a",), ("a",), ("nobody",), (None,)], "user_id string")
    for _ in range(2):
        left = accounts.erase_accounts(listed, events, mart, {}, f"{scratch_dir}/audit")
        assert sorted((r["date"].day, r["activities_played"]) for r in left.collect()) == [(1, 1), (2, 1), (3, 1)]
    assert (files(events, 2), files(mart, 2)) == untouched
    assert events.read().where("user_id = 'a'").count() == 0 and events.read().count() == 3
    audit = spark.read.parquet(f"{scratch_dir}/audit")
    assert sorted(r["rows_erased"] for r in audit.collect()) == [0, 2] and "user_id" not in audit.columns


def test_erasing_works_out_its_list_once(spark, scratch_dir):
    events, mart = stored(spark, scratch_dir, [("e1", "a", 1), ("e2", "b", 1), ("e3", "c", 2), ("e4", None, 2)])
    others = {"accounts": DatedTable(spark, f"{scratch_dir}/accounts", spark.createDataFrame([], "user_id string, date date").schema)}
    others["accounts"].replace(events.read().select("user_id", "date"))
    seen = spark.sparkContext.accumulator(0)
    due = F.udf(lambda user: seen.add(1) or True, "boolean")
    listed = spark.createDataFrame([("a",), ("a",), ("c",), (None,), ("nobody",)], "user_id string").where(due("user_id"))
    left = accounts.erase_accounts(listed, events, mart, others, f"{scratch_dir}/audit")
    assert 0 < seen.value <= 5
    assert sorted((r["date"].day, r["activities_played"]) for r in left.collect()) == [(1, 1), (2, 1)]
    assert sorted(r["user_id"] or "" for r in others["accounts"].read().collect()) == ["", "b"]


def test_erasing_writes_stored_dates_without_a_shuffle(spark, scratch_dir, monkeypatch):
    events, mart = stored(spark, scratch_dir, [("e1", "a", 1), ("e2", "b", 1), ("e3", "b", 2), ("e4", "a", 2)])
    plans, write = [], DataFrameWriter.partitionBy

    def noted(writer, *columns):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, *columns)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "partitionBy", noted)
        accounts.erase_accounts(spark.createDataFrame([("a",)], "user_id string"), events, mart, {}, f"{scratch_dir}/audit")
    assert len(plans) == 2 and "REBALANCE" not in plans[1] and "Exchange hashpartitioning(date" not in plans[1]
    assert sorted(r["event_id"] for r in events.read().collect()) == ["e2", "e3"]


def test_corrections_survive_a_stop_between_mart_and_events(spark, scratch_dir, monkeypatch):
    events, mart = stored(spark, scratch_dir, [("e1", "a", 1), ("e2", "b", 1), ("e3", "b", 2)])
    record = spark.createDataFrame([("a", "fr")], "user_id string, country_code string").select(
        "*", *[F.lit(None).cast("timestamp_ntz").alias(c) for c in accounts.USER_TIME_COLUMNS])
    with monkeypatch.context() as m:
        m.setattr(events, "replace", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            accounts.restate_changed_accounts(events, mart, record, f"{scratch_dir}/c1")
    changes = accounts.restate_changed_accounts(events, mart, record, f"{scratch_dir}/c2")
    assert [tuple(r)[0:5] for r in changes.collect()] == [("e1", "a", dt.date(2024, 3, 1), "es", "fr")]
    assert sorted((r["date"].day, r["country_code"]) for r in mart.read().collect()) == [(1, "es"), (1, "fr"), (2, "es")]
    assert accounts.restate_changed_accounts(events, mart, record, f"{scratch_dir}/c3").count() == 0


def test_replacing_dates_does_not_read_the_written_rows(spark, scratch_dir, monkeypatch):
    table = DatedTable(spark, f"{scratch_dir}/t", spark.createDataFrame([], "k string, date date").schema)
    monkeypatch.setattr(dated_table, "date_names", lambda rows: pytest.fail("the rows were read for their dates"))
    table.replace(spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 1)), ("n", None)], "k string, date date"))
    assert sorted(r["k"] for r in table.read(dates={"2024-01-01"}).collect()) == ["a", "b"]
    table.replace(table.read().where("k = 'b'"), {"2024-01-01"}, by_date=True)
    assert sorted(r["k"] for r in table.read().collect()) == ["b", "n"]


def test_a_stopped_write_leaves_the_last_version_and_versions_can_be_restored(spark, scratch_dir, monkeypatch):
    table = DatedTable(spark, f"{scratch_dir}/t", spark.createDataFrame([], "k string, date date").schema)
    rows = lambda *r: spark.createDataFrame([(k, d and dt.date(2024, 1, d)) for k, d in r], "k string, date date")
    read = lambda v=None: sorted((r["k"], r["date"] and r["date"].day) for r in table.read(v).collect())
    assert read() == []
    table.replace(rows(("a", 1), ("b", 2), ("n", None)))
    with monkeypatch.context() as m:
        m.setattr(table, "_add_version", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.replace(rows(("x", 1)))
    assert read() == [("a", 1), ("b", 2), ("n", None)]
    table.upsert(rows(("a", 5), ("n", None)), ["k"])
    assert read() == [("a", 5), ("b", 2), ("n", None)] and read(1) == [("a", 1), ("b", 2), ("n", None)]
    assert table.restore(1) == 3 and read() == read(1)
    table.replace(rows(), None)
    assert read() == [] and table.versions() == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        table.read(9)
