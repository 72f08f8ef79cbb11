import datetime as dt

import pytest
from pyspark.sql import Row

from playpulse.operators import quality as q
from playpulse.plans import checks
from tests.oracle import assert_same

CASES = [
    ("check_not_null", checks.check_not_null_job, checks.CHECK_NOT_NULL_SQL),
    ("check_unique", checks.check_unique_job, checks.CHECK_UNIQUE_SQL),
    ("check_accepted_values", checks.check_accepted_values_job, checks.CHECK_ACCEPTED_VALUES_SQL),
    ("check_accepted_range", checks.check_accepted_range_job, checks.CHECK_ACCEPTED_RANGE_SQL),
    ("check_unique_combination", checks.check_unique_combination_job, checks.CHECK_UNIQUE_COMBINATION_SQL),
    ("check_expression_true", checks.check_expression_true_job, checks.CHECK_EXPRESSION_TRUE_SQL),
    ("check_not_accepted_values", checks.check_not_accepted_values_job, checks.CHECK_NOT_ACCEPTED_VALUES_SQL),
    ("check_not_empty_string", checks.check_not_empty_string_job, checks.CHECK_NOT_EMPTY_STRING_SQL),
    ("check_at_least_one", checks.check_at_least_one_job, checks.CHECK_AT_LEAST_ONE_SQL),
    ("check_not_constant", checks.check_not_constant_job, checks.CHECK_NOT_CONSTANT_SQL),
    ("check_not_null_proportion", checks.check_not_null_proportion_job, checks.CHECK_NOT_NULL_PROPORTION_SQL),
    ("check_recency", checks.check_recency_job, checks.CHECK_RECENCY_SQL),
    ("check_equal_rowcount", checks.check_equal_rowcount_job, checks.CHECK_EQUAL_ROWCOUNT_SQL),
    ("check_fewer_rows_than", checks.check_fewer_rows_than_job, checks.CHECK_FEWER_ROWS_THAN_SQL),
    ("check_cardinality_equality", checks.check_cardinality_equality_job, checks.CHECK_CARDINALITY_EQUALITY_SQL),
    ("check_relationships_where", checks.check_relationships_where_job, checks.CHECK_RELATIONSHIPS_WHERE_SQL),
    ("check_sequential_values", checks.check_sequential_values_job, checks.CHECK_SEQUENTIAL_VALUES_SQL),
    ("check_mutually_exclusive_ranges", checks.check_mutually_exclusive_ranges_job,
     checks.CHECK_MUTUALLY_EXCLUSIVE_RANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_matches_reference_sql(spark, data_root, folder, name, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def test_quality_report_has_25_rows(spark, sf001):
    rep = checks.quality_report_job(spark, sf001).collect()
    assert len(rep) == 25
    assert {r.status for r in rep} <= {"pass", "fail"}
    for r in rep:
        assert (r.failures == 0) == (r.status == "pass")
    by = {(r.model, r.check_name, r.column_name): r.failures for r in rep}
    # Staged exit events carry resent copies, so event_id is not unique there.
    assert by[("stage_events", "unique", "event_id")] > 0


def test_sequential_values_spans_buckets(spark):
    # Dates 1..40 with a gap after 20; tiny buckets force edges between buckets.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40) if i != 20]
    df = spark.createDataFrame([Row(g="a", d=x) for x in days] + [Row(g=None, d=days[0]), Row(g=None, d=days[2])])
    out = q.sequential_values(df, "d", 1, "day", groups=["g"], n_buckets=7).collect()
    got = sorted(((r.g or "", r.d, r.previous_d) for r in out))
    assert got == [("", days[2], days[0]), ("a", dt.date(2024, 1, 22), dt.date(2024, 1, 20))]


def test_sequential_values_ungrouped_numbers(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 5, 6, 9, None]], "v int")
    out = sorted((r.v, r.previous_v) for r in q.sequential_values(df, "v", n_buckets=3).collect())
    assert out == [(5, 3), (9, 6)]


def test_one_far_off_value_leaves_the_ranges_balanced(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(400)] + [dt.date(9999, 12, 31), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    sizes = {r["__bucket"]: r["count"] for r in q._range_buckets(df, "d", 8).groupBy("__bucket").count().collect()}
    assert sizes.pop(None) == 1
    assert len(sizes) == 8 and max(sizes.values()) <= 60
    out = q.sequential_values(df, "d", 1, "day", n_buckets=8).collect()
    assert [tuple(r) for r in out] == [(dt.date(9999, 12, 31), days[399])]


def test_recency_by_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 4, 8),)], "t timestamp_ntz")
    assert q.recency(df, "t", "day", 1, as_of="2024-04-05 12:00:00").count() == 1
    assert q.recency(df, "t", "day", 1, as_of="2024-04-05 12:00:00", ignore_time_component=True).count() == 0
    late = q.recency(df, "t", "day", 1, as_of="2024-04-06 00:00:00", ignore_time_component=True).collect()
    assert [tuple(r) for r in late] == [(dt.date(2024, 4, 4), dt.date(2024, 4, 5))]


def test_mutually_exclusive_ranges_gap_modes(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 3, 5), ("a", 6, 6), ("b", 1, None), ("c", 2, 4), ("c", 1, 3)],
                               "k string, lo int, hi int")
    allowed = sorted(tuple(r) for r in q.mutually_exclusive_ranges(df, "lo", "hi", ["k"]).collect())
    assert allowed == [("a", 6, 6), ("b", 1, None), ("c", 1, 3)]
    required = sorted(tuple(r) for r in q.mutually_exclusive_ranges(df, "lo", "hi", ["k"], gaps="required").collect())
    assert ("a", 1, 3) in required


def _ranges_brute_force(rows, gaps):
    """Failing ranges found by sorting each partition in Python."""
    out = []
    for k in sorted({r[0] for r in rows}, key=repr):
        part = sorted((r for r in rows if r[0] == k),
                      key=lambda r: (r[1] is None, r[1] or 0, r[2] is None, r[2] or 0))
        for i, (_, lo, hi) in enumerate(part):
            nxt = part[i + 1][1] if i + 1 < len(part) else None
            bad = lo is None or hi is None or lo >= hi
            if not bad and nxt is not None:
                bad = {"allowed": hi > nxt, "not_allowed": hi != nxt, "required": hi >= nxt}[gaps]
            if bad:
                out.append((k, lo, hi))
    return sorted(out, key=repr)


@pytest.mark.parametrize("gaps", ["allowed", "not_allowed", "required"])
@pytest.mark.parametrize("n_buckets", [1, 2, 5])
def test_mutually_exclusive_ranges_matches_brute_force(spark, gaps, n_buckets):
    import random
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        lo = rng.choice([None] + list(range(40)))
        hi = rng.choice([None] + list(range(45)))
        rows.append((rng.choice(["a", "b", None]), lo, hi))
    rows += [("a", 10, 12), ("a", 10, 12), ("a", 12, 14)]
    df = spark.createDataFrame(rows, "k string, lo int, hi int")
    got = sorted((tuple(r) for r in q.mutually_exclusive_ranges(df, "lo", "hi", ["k"], gaps=gaps,
                                                                n_buckets=n_buckets).collect()), key=repr)
    assert got == _ranges_brute_force(rows, gaps)
    whole = sorted((tuple(r) for r in q.mutually_exclusive_ranges(df.drop("k"), "lo", "hi", gaps=gaps,
                                                                  n_buckets=n_buckets).collect()), key=repr)
    assert whole == [r[1:] for r in _ranges_brute_force([(0, lo, hi) for _, lo, hi in rows], gaps)]


def test_equality_and_failures(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "i int, s string")
    b = spark.createDataFrame([(1, "x"), (3, "y")], "i int, s string")
    diff = q.equality(a, b)
    got = sorted(tuple(r) for r in diff.collect())
    assert got == [("a_minus_b", 2, None), ("b_minus_a", 3, "y")]
    assert q.equality_failures(a, b, diff).first().failures == 3


def test_equality_needs_no_join(spark):
    columns, nan = "i int, d double, s string", float("nan")
    a = spark.createDataFrame([(1, 0.0, None), (1, -0.0, None), (2, nan, "x"), (2, nan, "x"), (3, 1.0, "y"), (3, 1.0, "y")], columns)
    b = spark.createDataFrame([(1, 0.0, None), (2, nan, "x"), (None, None, None), (None, None, None)], columns)
    diff = q.equality(a, b)
    assert sorted(tuple(r) for r in diff.collect()) == [("a_minus_b", 3, 1.0, "y"), ("b_minus_a", None, None, None)]
    assert "Join" not in diff._jdf.queryExecution().executedPlan().toString()
    assert q.equality(a, a).isEmpty() and q.equality(a.limit(0), a.limit(0)).isEmpty()


def test_row_count_checks_with_missing_groups(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,)], "g string")
    b = spark.createDataFrame([("x",), ("y",)], "g string")
    eq = sorted([tuple(r) for r in q.equal_rowcount(a, b, ["g"]).collect()],
                key=lambda t: (t[0] is None, str(t[0])))
    assert eq == [("x", 2, 1, 1), ("y", 0, 1, 1), (None, 1, 0, 1)]
    few = {r.g: r.excess for r in q.fewer_rows_than(a, b, ["g"]).collect()}
    assert few == {"x": 1, None: 1}
    tie = spark.createDataFrame([("y",)], "g string")
    assert q.fewer_rows_than(tie, b, ["g"]).where("g = 'y'").first().excess == 1


def test_at_least_one_and_not_constant(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("c", 2), ("c", 2), ("d", 1), ("d", 2)],
                               "g string, v int")
    assert [r.g for r in q.at_least_one(df, "v", ["g"]).collect()] == ["a"]
    assert sorted(r.g for r in q.not_constant(df, "v", ["g"]).collect()) == ["b", "c"]
    empty = spark.createDataFrame([], "v int")
    assert q.at_least_one(empty, "v").count() == 1


def test_quality_report_thresholds_and_store(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (None,), (None,)], "v int")
    rep = q.store_quality_report({"t": df}, [
        q.Check("t", "not_null", "v", lambda m: q.not_null(m, "v"), warn_above=0, error_above=5),
        q.Check("t", "not_null", "v_filtered", lambda m: q.not_null(m, "v"), where="v is not null"),
    ], scratch_dir)
    rows = {r.column_name: (r.failures, r.status) for r in rep.collect()}
    assert rows == {"v": (2, "warn"), "v_filtered": (0, "pass")}
    assert spark.read.parquet(f"{scratch_dir}/failures/t__not_null__v").count() == 2
