import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from playpulse.operators import derive, reshape
from playpulse.plans import ingest, pipeline, transforms
from playpulse.sources.tables import materialize
from tests.oracle import assert_same

CASES = [
    ("select_star_except", transforms.select_star_except_job, transforms.SELECT_STAR_EXCEPT_SQL, False),
    ("blank_strings_to_null", transforms.blank_strings_to_null_job, transforms.BLANK_STRINGS_TO_NULL_SQL, False),
    ("column_value_frequencies", transforms.column_value_frequencies_job,
     transforms.COLUMN_VALUE_FREQUENCIES_SQL, True),
    ("pivot_status_counts", transforms.pivot_status_counts_job, transforms.PIVOT_STATUS_COUNTS_SQL, False),
    ("union_relations", transforms.union_relations_job, transforms.UNION_RELATIONS_SQL, False),
    ("unpivot_columns", transforms.unpivot_columns_job, transforms.UNPIVOT_COLUMNS_SQL, False),
    ("surrogate_keys", transforms.surrogate_keys_job, transforms.SURROGATE_KEYS_SQL, False),
    ("null_safe_measures", transforms.null_safe_measures_job, transforms.NULL_SAFE_MEASURES_SQL, False),
    ("duration_histogram", transforms.duration_histogram_job, transforms.DURATION_HISTOGRAM_SQL, False),
    ("url_breakdown", transforms.url_breakdown_job, transforms.URL_BREAKDOWN_SQL, False),
    ("compact_landing_objects", ingest.compact_landing_objects_job, ingest.COMPACT_LANDING_OBJECTS_SQL, False),
    ("compaction_stats", ingest.compaction_stats_job, ingest.COMPACTION_STATS_SQL, False),
    ("parse_landing_events", ingest.parse_landing_events_job, ingest.PARSE_LANDING_EVENTS_SQL, False),
    ("quarantine_summary", ingest.quarantine_summary_job, ingest.QUARANTINE_SUMMARY_SQL, True),
    ("run_engagement_build", pipeline.run_engagement_build_job, pipeline.RUN_ENGAGEMENT_BUILD_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql, ordered):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql, ordered=ordered)


def test_deduplicate_events_keeps_latest_resend(spark, data_root):
    tables = f"{data_root}/odd"
    raw = spark.read.parquet(f"{tables}/app_events.parquet")
    out = transforms.deduplicate_events_job(spark, tables)
    assert out.columns == raw.columns
    assert out.count() == raw.select("event_id").distinct().count()
    latest = {r.event_id: r.m for r in raw.groupBy("event_id").agg({"occurred_at": "max"})
              .withColumnRenamed("max(occurred_at)", "m").collect()}
    for r in out.select("event_id", "occurred_at").collect():
        assert r.occurred_at == latest[r.event_id]


def test_deduplicate_mixed_directions_and_nulls(spark):
    df = spark.createDataFrame([(1, "a", 3, None), (1, "b", 3, 9), (1, "c", 2, 1), (2, None, None, None)],
                               "k int, s string, v int, w int")
    top = {r.k: r.s for r in reshape.deduplicate(df, ["k"], [("v", "desc")]).collect()}
    assert top[1] in ("a", "b") and top[2] is None
    mixed = {r.k: r.s for r in reshape.deduplicate(df, ["k"], [("v", "desc"), ("w", "asc")]).collect()}
    assert mixed == {1: "a", 2: None}


def test_deduplicate_mixed_directions_match_a_sort(spark):
    import random
    rng = random.Random(3)
    days = [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = [(rng.randint(0, 5), rng.choice([None, 1, 2, 3]), rng.choice([None, 0.5, 1.5, float("nan")]),
             rng.choice([None, True, False]), rng.choice(days), rng.choice([None, "x", "y"]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, a int, f double, b boolean, d date, s string, id int")
    order = [("a", "desc"), ("s", "asc"), ("f", "desc"), ("b", "desc"), ("d", "desc"), ("id", "asc")]

    def sort_key(value, direction):
        is_nan = isinstance(value, float) and math.isnan(value)
        if direction == "asc":
            return (0, 0) if value is None else (2, 0) if is_nan else (1, value)
        if value is None:
            return (2, 0)
        if is_nan:
            return (0, 0)
        number = value.toordinal() if isinstance(value, dt.date) else int(value) if isinstance(value, bool) else value
        return (1, -number)

    expected = {}
    for r in sorted(rows, key=lambda r: tuple(sort_key(r[df.columns.index(c)], d) for c, d in order)):
        expected.setdefault(r[0], r[-1])
    got = {r.k: r.id for r in reshape.deduplicate(df, ["k"], order).collect()}
    assert got == expected


def test_star_pivot_unpivot_small(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("S", "blue's"), ("M", "red")], "size string, color string")
    p = reshape.pivot(df, ["size"], "color", ["red", "blue's"])
    assert p.columns == ["size", "red", "blue_s"]
    assert {r.size: (r.red, r.blue_s) for r in p.collect()} == {"S": (1, 1), "M": (1, 0)}
    s = reshape.star(df, except_=["SIZE"], prefix="p_", suffix="_x")
    assert s.columns == ["p_color_x"]
    w = spark.createDataFrame([(1, True, None)], "id int, flag boolean, note string")
    u = reshape.unpivot(w, exclude=["id"])
    assert sorted(tuple(r) for r in u.collect()) == [(1, "flag", "true"), (1, "note", None)]


def test_generated_series_and_spine(spark):
    assert [r.generated_number for r in reshape.generate_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        reshape.generate_series(spark, 0)
    days = [r.date_day for r in reshape.date_spine(spark, "day", "2024-01-01", "2024-01-10").collect()]
    assert days[0] == dt.date(2024, 1, 1) and days[-1] == dt.date(2024, 1, 9) and len(days) == 9
    months = [r.date_month for r in reshape.date_spine(spark, "month", "2024-01-01", "2024-04-01").collect()]
    assert months == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]


def test_union_relations_types_and_labels(spark):
    a = spark.createDataFrame([(1, "x", 7)], "id int, name string, favorite_number int")
    b = spark.createDataFrame([(2, "blue", "8")], "ID int, favorite_color string, favorite_number string")
    u = reshape.union_relations([a, b], ["a", "b"])
    assert u.columns == ["id", "name", "favorite_number", "favorite_color", "source_relation"]
    assert dict(u.dtypes)["favorite_number"] == "int"
    assert sorted(tuple(r) for r in u.collect()) == [(1, "x", 7, None, "a"), (2, None, 8, "blue", "b")]
    with pytest.raises(ValueError):
        reshape.union_relations([a, b], ["a", "b"], include=["id"], exclude=["name"])


def test_union_by_pattern_from_catalog(spark):
    spark.createDataFrame([(1,)], "v int").createOrReplaceTempView("shard_x_1")
    spark.createDataFrame([(2,)], "v int").createOrReplaceTempView("SHARD_X_2")
    spark.createDataFrame([("n",)], "note string").createOrReplaceTempView("other_notes")
    u = reshape.union_by_pattern(spark, "Shard_x_%")
    assert sorted(r.v for r in u.collect()) == [1, 2]


def test_surrogate_key_nulls_and_collisions(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), (None, None)], "x string, y string")
    keys = [r.surrogate_key for r in derive.assign_surrogate_keys(df, ["x", "y"]).collect()]
    assert keys[0] == keys[1]
    import hashlib
    null_text = derive.SURROGATE_KEY_NULL
    assert keys[2] == hashlib.md5(f"{null_text}-{null_text}".encode()).hexdigest()


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0)], "a double, b double, c double, d double")
    mi = [r.distance_mi for r in derive.haversine_distances(df, "a", "b", "c", "d").collect()]
    assert abs(mi[0] - 3961.0 * math.radians(1.0)) < 1e-9 and mi[1] == 0.0
    km = derive.haversine_distances(df, "a", "b", "c", "d", unit="km").first().distance_km
    assert abs(km - mi[0] * 1.60934) < 1e-9
    with pytest.raises(ValueError):
        derive.haversine(df.a, df.b, df.c, df.d, unit="ft")


def test_haversine_job_covers_every_download(spark, data_root):
    tables = f"{data_root}/odd"
    out = transforms.haversine_distances_job(spark, tables)
    assert out.count() == spark.read.parquet(f"{tables}/content_downloads.parquet").count()
    assert out.where("distance_mi < 0 or distance_mi > 3.15 * 3961").count() == 0
    assert out.where("(distance_mi is null) <> (device_latitude + device_longitude + hub_latitude + hub_longitude is null)").count() == 0


def test_url_parts_edge_cases(spark):
    df = spark.createDataFrame([("https://Ex.com:8080/a/b?my_page=1&page=2#page=9",), ("ex.com",),
                                ("ex.com?page=&utm_source=x",), (None,)], "url string")
    rows = derive.url_breakdown(df, "url", ["page", "utm_source"]).collect()
    assert tuple(rows[0]) == ("Ex.com:8080", "a/b", "2", None)
    assert tuple(rows[1]) == ("ex.com", "", None, None)
    assert tuple(rows[2]) == ("ex.com", "", "", "x")
    assert tuple(rows[3]) == (None, None, None, None)


def test_broadcast_only_under_row_and_byte_limits(spark):
    from playpulse.operators.joins import broadcast_if_small
    dim = spark.createDataFrame([(i, "x" * 100, [1, 2]) for i in range(50)], "k int, s string, a array<int>")

    def broadcasts(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()
    assert broadcasts(broadcast_if_small(dim))
    assert not broadcasts(broadcast_if_small(dim, max_rows=49))
    assert not broadcasts(broadcast_if_small(dim, max_bytes=50 * 100))
    assert broadcasts(broadcast_if_small(dim, max_bytes=50 * (4 + 100 + 5)))


def test_quarantine_summary_counts_each_reason(spark):
    from playpulse.streaming.refresh import LANDING_SCHEMA
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    good_event = '{"event_id": "e1", "name": "app_open", "occurred_at": "2024-01-01 10:00:00.000"}'
    # Made-up landing objects: one good line and one line for each way a line can be rejected.
    objects = [
        ("raw-events", "a.json", at, good_event + "\n" + '{"event_id": "e2", "occurred_at": "soon"}\n{"event_id": "e3'),
        ("raw-events", "b.json", at, '{"event_id": "e4", "occurred_at": "2024-01-01 10:00:00", '
                                     '"data": {"completed": "maybe"}}\n[1, 2]'),
        ("raw-events", "c.txt", at, '{"not": "read"'),
        ("raw-users", "u.json", at, '{"country_code": "es"}\n{"user_id": "u1", "trial_start_at": "someday"}'),
        ("raw-activities", "x.json", at, '{"name": "no id"}\n{"activity_id": "a1", "name": "ok"}'),
        ("raw-other", "o.json", at, "{broken"),
    ]
    got = [tuple(r) for r in ingest.quarantine_summary(spark.createDataFrame(objects, LANDING_SCHEMA)).collect()]
    assert got == [("raw-activities", "missing_activity_id", 1, 1),
                   ("raw-events", "bad_completed", 1, 1), ("raw-events", "bad_occurred_at", 1, 1),
                   ("raw-events", "malformed_json", 2, 2),
                   ("raw-users", "bad_timestamp", 1, 1), ("raw-users", "missing_user_id", 1, 1)]


def test_materialize_view_and_stored_table(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1)), (2, None, dt.date(2024, 1, 2))],
                               "id int, s string, date date")
    materialize(df, "materialized_view_case")
    assert spark.sql("SELECT count(*) FROM materialized_view_case").first()[0] == 2
    stored = materialize(df, "materialized_table_case", kind="table", path=f"{scratch_dir}/t", partition_by=["date"])
    assert stored.columns == df.columns
    rows = sorted(tuple(r) for r in spark.sql("SELECT * FROM materialized_table_case").collect())
    assert rows == sorted(tuple(r) for r in df.collect())
    assert "FileScan parquet" in stored._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError):
        materialize(df, "x", kind="table")


def test_catalog_table_is_visible_to_other_sessions(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    for rows in (df, df.selectExpr("k", "v + 1 AS v")):
        stored = materialize(rows, "catalog_table_case", kind="catalog")
    assert stored.collect() == spark.newSession().sql("SELECT * FROM catalog_table_case").collect() == [("a", 2)]


def test_column_values_in_a_chosen_order(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 9), ("c", 5)], "k string, v int")
    out = reshape.column_value_frequencies(df, "k", order_by=[F.max("v").desc()], max_records=2)
    assert [tuple(r) for r in out.collect()] == [("b", 1), ("c", 1)]
    assert reshape.column_value_frequencies(None, "k", default=["x"]).first()["value"] == "x"


def test_union_across_schemas_takes_matching_tables_only(spark):
    tag = uuid.uuid4().hex[:8]
    for schema, table, value in [("y1", "Sales_a", 1), ("y1", "sales_backup", 2), ("y2", "sales_b", 3), ("other", "sales_a", 4), ("y2", "costs", 5)]:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS t{tag}_{schema}")
        spark.range(value, value + 1).write.saveAsTable(f"t{tag}_{schema}.{table}")
    found = reshape.union_across_schemas(spark, f"T{tag}_Y%", "SALES%", exclude="%Backup")
    assert {tuple(r) for r in found.collect()} == {(1, f"t{tag}_y1", "sales_a"), (3, f"t{tag}_y2", "sales_b")}
    with pytest.raises(ValueError):
        reshape.union_across_schemas(spark, f"t{tag}_none%", "%")
