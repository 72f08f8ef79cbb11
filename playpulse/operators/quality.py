"""Data-quality checks. Each check returns the rows that violate it; an empty
result passes. The failure count is the row count unless a check says
otherwise (`failure_count`).

Every check is a filter, an aggregate or a join, so it runs distributed. The
two order-based checks (sequential values, exclusive ranges) never sort a
whole table or a whole hot group in one task: values are first split into
range buckets, ordered inside each bucket, and the buckets' edges are joined
up from a small per-bucket summary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def not_null(model: DataFrame, column: str) -> DataFrame:
    """Rows where `column` is null, with all their columns."""
    return model.where(_c(column).isNull())


def unique(model: DataFrame, column: str) -> DataFrame:
    """Non-null values held by more than one row, with their row counts."""
    return (model.where(_c(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def accepted_values(model: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-null values outside the allow-list, with row counts; exact comparison."""
    return (model.where(_c(column).isNotNull() & ~_c(column).isin(values))
            .groupBy(_c(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records")))


def accepted_range(model: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True,
                   select: list[str] | None = None) -> DataFrame:
    """Rows whose value lies outside the range; nulls pass. Bounds may be
    literals or SQL expressions given as Columns."""
    c = _c(column)
    outside = F.lit(False)
    if min_value is not None:
        lo = min_value if isinstance(min_value, Column) else F.lit(min_value)
        outside = outside | ((c < lo) if inclusive else (c <= lo))
    if max_value is not None:
        hi = max_value if isinstance(max_value, Column) else F.lit(max_value)
        outside = outside | ((c > hi) if inclusive else (c >= hi))
    out = model.where(outside)
    return out.select(*select) if select else out


def unique_combination_of_columns(model: DataFrame, columns: list[str]) -> DataFrame:
    """Key combinations held by more than one row; nulls group together."""
    return (model.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def expression_is_true(model: DataFrame, expression: str, column: str | None = None,
                       select: list[str] | None = None) -> DataFrame:
    """Rows where the predicate is false; a null result passes. A given column
    is put in front of the expression ("col >= 0")."""
    pred = F.expr(f"{column} {expression}" if column else expression)
    out = model.where(~pred)
    return out.select(*select) if select else out


def not_accepted_values(model: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct denied values present in the column."""
    return model.where(_c(column).isin(values)).select(_c(column).alias("value")).distinct()


def not_empty_string(model: DataFrame, column: str | Column, trim_whitespace: bool = True,
                     select: list[Column | str] | None = None) -> DataFrame:
    """Rows whose value is '' (after removing leading and trailing spaces when asked); nulls pass."""
    c = _c(column)
    out = model.where((F.trim(c) if trim_whitespace else c) == F.lit(""))
    return out.select(*select) if select else out


def at_least_one(model: DataFrame, column: str, groups: list[str] | None = None) -> DataFrame:
    """Groups whose column has no non-null value. Without groups, one row when
    the whole table has none (an empty table fails)."""
    if groups:
        return (model.groupBy(*groups).agg(F.count(column).alias("n_non_null"))
                .where(F.col("n_non_null") == 0).select(*groups))
    return model.agg(F.count(column).alias("n_non_null")).where(F.col("n_non_null") == 0)


def not_constant(model: DataFrame, column: str, groups: list[str] | None = None) -> DataFrame:
    """Groups whose column holds exactly one distinct non-null value. All-null passes.

    min = max over the non-null values says the same as one distinct value and
    aggregates partially inside each task, unlike a distinct count.
    """
    c = _c(column)
    aggs = [F.count(c).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi")]
    grouped = model.groupBy(*groups).agg(*aggs) if groups else model.agg(*aggs)
    out = grouped.where((F.col("n") > 0) & (F.col("lo") == F.col("hi")))
    return out.select(*groups) if groups else out.select(F.col("lo").alias("value"))


def not_null_proportion(model: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        groups: list[str] | None = None) -> DataFrame:
    """Groups whose share of non-null values lies outside [at_least, at_most]."""
    share = (F.count(column) / F.count(F.lit(1))).alias("not_null_proportion")
    grouped = model.groupBy(*groups).agg(share) if groups else model.agg(share)
    return grouped.where((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most))


def recency(model: DataFrame, field: str, datepart: str, interval: int, as_of=None,
            groups: list[str] | None = None, ignore_time_component: bool = False) -> DataFrame:
    """(most_recent, threshold) when the newest value is older than as_of minus
    the interval; an empty table passes. as_of defaults to the current time.
    With ignore_time_component both are compared as dates."""
    now = F.localtimestamp() if as_of is None else F.lit(str(as_of)).cast("timestamp_ntz")
    threshold = F.timestamp_add(datepart.upper(), F.lit(-int(interval)), now)
    newest = F.max(field)
    if ignore_time_component:
        threshold, newest = threshold.cast("date"), newest.cast("date")
    aggs = [newest.alias("most_recent")]
    grouped = model.groupBy(*groups).agg(*aggs) if groups else model.agg(*aggs)
    return (grouped.withColumn("threshold", threshold)
            .where(F.col("most_recent") < F.col("threshold")))


def _counts(model: DataFrame, compare: DataFrame, groups: list[str | Column]):
    """Row counts of both tables per group, joined null-safely; a missing side is 0."""
    keys = [(_c(g).alias(g) if isinstance(g, str) else _c(g).alias(f"g{i}")) for i, g in enumerate(groups)]
    key_names = [g if isinstance(g, str) else f"g{i}" for i, g in enumerate(groups)]
    if not keys:
        keys, key_names = [F.lit(1).alias("__all")], ["__all"]
    a = model.groupBy(*keys).agg(F.count(F.lit(1)).alias("count_model")).alias("a")
    b = compare.groupBy(*keys).agg(F.count(F.lit(1)).alias("count_compare")).alias("b")
    cond = reduce(lambda x, y: x & y, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key_names])
    cols = [F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in key_names if k != "__all"]
    return a.join(b, cond, "full").select(
        *cols, F.coalesce(F.col("count_model"), F.lit(0)).cast("long").alias("count_model"),
        F.coalesce(F.col("count_compare"), F.lit(0)).cast("long").alias("count_compare"))


def equal_rowcount(model: DataFrame, compare: DataFrame, groups: list[str | Column] | None = None) -> DataFrame:
    """Per group present on either side, both row counts where they differ; a
    missing side counts 0 rows. Failure count: the sum of `diff`."""
    c = _counts(model, compare, groups or [])
    return (c.withColumn("diff", F.abs(F.col("count_model") - F.col("count_compare")))
            .where(F.col("diff") != 0))


def fewer_rows_than(model: DataFrame, compare: DataFrame, groups: list[str | Column] | None = None) -> DataFrame:
    """Groups where the model does not have fewer rows than the comparison;
    excess is the difference, or 1 for a tie. Failure count: the sum of `excess`."""
    c = _counts(model, compare, groups or [])
    return (c.where(F.col("count_model") >= F.col("count_compare"))
            .withColumn("excess", F.when(F.col("count_model") == F.col("count_compare"), F.lit(1).cast("long"))
                        .otherwise(F.col("count_model") - F.col("count_compare"))))


def equality(model: DataFrame, compare: DataFrame, compare_columns: list[str] | None = None,
             exclude_columns: list[str] | None = None, precision: int | None = None) -> DataFrame:
    """Distinct rows found on one side only, tagged a_minus_b or b_minus_a.
    Rows match when every compared column is equal, null equal to null;
    numbers are rounded to `precision` places first when given (0 included)."""
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        excl = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in model.columns if c.lower() not in excl]
        other = [c for c in compare.columns if c.lower() not in excl]
        if sorted(c.lower() for c in cols) != sorted(c.lower() for c in other):
            raise ValueError("the two tables have different columns; pass compare_columns")

    def prep(df):
        out = []
        for c in cols:
            dtype = df.schema[c].dataType
            if precision is not None and isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
                out.append(F.round(F.col(c), precision).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    # Equal rows meet in one group, which shows by its sides whether both tables have them.
    both = prep(model).withColumn("__compare", F.lit(False)).union(prep(compare).withColumn("__compare", F.lit(True)))
    sides = both.groupBy(*cols).agg(F.min("__compare").alias("__first"), F.max("__compare").alias("__last"))
    return (sides.where(F.col("__first") == F.col("__last"))
            .select(F.when(F.col("__first"), "b_minus_a").otherwise("a_minus_b").alias("which_diff"), *cols))


def equality_failures(model: DataFrame, compare: DataFrame, diff: DataFrame) -> DataFrame:
    """One-row failure count for `equality`: differing rows plus the gap in row counts."""
    tagged = (model.select(F.lit(1).alias("n"), F.lit(0).alias("m"), F.lit(0).alias("d"))
              .unionByName(compare.select(F.lit(0).alias("n"), F.lit(1).alias("m"), F.lit(0).alias("d")))
              .unionByName(diff.select(F.lit(0).alias("n"), F.lit(0).alias("m"), F.lit(1).alias("d"))))
    return tagged.agg((F.sum("d") + F.abs(F.sum("n") - F.sum("m"))).cast("long").alias("failures"))


def cardinality_equality(model: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs found on one side only, tagged 'model' or 'compare'."""
    a = model.groupBy(_c(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    b = to.groupBy(_c(field).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return (a.subtract(b).select(F.lit("model").alias("side"), "value", "num_rows")
            .unionByName(b.subtract(a).select(F.lit("compare").alias("side"), "value", "num_rows")))


def relationships_where(model: DataFrame, column: str, to: DataFrame, field: str,
                        from_condition: str | None = None, to_condition: str | None = None) -> DataFrame:
    """Each child row whose non-null key has no parent, after the optional filters."""
    child = model.where(from_condition) if from_condition else model
    parent = to.where(to_condition) if to_condition else to
    keys = parent.select(_c(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return (child.where(_c(column).isNotNull())
            .join(keys, _c(column) == F.col("__parent_key"), "left_anti").select(column))


ROWS_PER_BUCKET = 1_000_000  # sorted by one task
MAX_BUCKETS = 10_000  # with more rows than these hold, buckets grow and their sorts spill


def _ordinal(c: Column, dtype: T.DataType) -> Column:
    """A number that orders like the column: days for dates, microseconds for times."""
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def _range_buckets(df: DataFrame, value: str, n_buckets: int | None) -> DataFrame:
    """`df` with `__bucket`: ranges of `value`, numbered in its order and null where it is null.

    The edges are approximate percentiles, so ranges hold similar numbers of rows
    however the values are spread; equal values share a range. Without `n_buckets`
    there is one for every ROWS_PER_BUCKET rows.
    """
    ordinal = _ordinal(F.col(value), df.schema[value].dataType)
    if n_buckets is None:
        n_buckets = min(df.agg(F.count(value)).first()[0] // ROWS_PER_BUCKET + 1, MAX_BUCKETS)
    edges = []
    if n_buckets > 1:
        shares = [i / n_buckets for i in range(1, n_buckets)]
        edges = df.agg(F.percentile_approx(ordinal, shares, max(10_000, 10 * n_buckets))).first()[0] or []
    edges = sorted({e for e in edges if math.isfinite(e)})
    if not edges:
        return df.withColumn("__bucket", F.when(F.col(value).isNotNull(), F.lit(0)))
    split = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="__ordinal", outputCol="__range", handleInvalid="keep")
    return (split.transform(df.withColumn("__ordinal", ordinal))
            .withColumn("__bucket", F.when(F.col(value).isNotNull(), F.col("__range").cast("int")))
            .drop("__ordinal", "__range"))


def _previous_in_order(df: DataFrame, value: str, groups: list[str], n_buckets: int | None) -> DataFrame:
    """`df` with `__prev`: the previous row's value in (groups, value) order.

    Rows are split into range buckets of the value, each ordered on its own;
    a bucket's first row takes the largest value of the nearest earlier
    non-empty bucket, found from a per-bucket summary (at most one row per
    bucket and group).
    """
    b = _range_buckets(df, value, n_buckets)
    keys = groups + ["__bucket"]
    order = [F.col(value).asc_nulls_last()]
    inner = F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))
    first_in_bucket = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    summary = (b.where(F.col("__bucket").isNotNull()).groupBy(*keys).agg(F.max(value).alias("__bucket_max"))
               .withColumn("__prev_bucket_max",
                           F.lag("__bucket_max").over(Window.partitionBy(*groups).orderBy("__bucket")))
               .drop("__bucket_max"))
    s = summary.alias("s")
    cond = reduce(lambda x, y: x & y,
                  [F.col(f"o.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])
    ordered = b.withColumn("__inner", inner).withColumn("__first", first_in_bucket).alias("o")
    joined = ordered.join(s, cond, "left").select("o.*", F.col("s.__prev_bucket_max"))
    return (joined.withColumn("__prev", F.when(F.col("__first"), F.col("__prev_bucket_max"))
                              .otherwise(F.col("__inner")))
            .drop("__inner", "__first", "__prev_bucket_max", "__bucket"))


def sequential_values(model: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                      groups: list[str] | None = None, n_buckets: int | None = None) -> DataFrame:
    """Rows whose value is not the previous value (in group order) plus the
    step; the first row of a group passes. Output: groups, the value and
    `previous_<column>`."""
    groups = groups or []
    with_prev = _previous_in_order(model.select(*groups, column), column, groups, n_buckets)
    prev, cur = F.col("__prev"), F.col(column)
    if datepart:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev)
        if isinstance(model.schema[column].dataType, T.DateType):
            expected = F.date_add(prev, interval) if datepart.lower() == "day" else expected.cast("date")
    else:
        expected = prev + F.lit(interval)
    return (with_prev.where(prev.isNotNull() & ~(cur == expected))
            .select(*groups, column, prev.alias(f"previous_{column}")))


def mutually_exclusive_ranges(model: DataFrame, lower_bound: str, upper_bound: str,
                              partition_by: list[str] | None = None, gaps: str = "allowed",
                              zero_length_range_allowed: bool = False, n_buckets: int | None = None) -> DataFrame:
    """Ranges that are open (a null bound), inverted, empty when not allowed, or
    that do not meet the next range of the same partition as `gaps` demands:
    'allowed' needs upper <= next lower, 'not_allowed' upper = next lower,
    'required' upper < next lower. Ranges are ordered by (lower, upper).

    The next range is found without sorting a whole partition in one task:
    ranges are split into buckets of their lower bound, each
    sorted on its own, and a bucket's last range takes the smallest lower
    bound of the partition's next non-empty bucket from a per-bucket summary.
    So neither an unpartitioned check nor one very busy partition gathers in
    a single task. Ranges with a null lower bound sort last; their next lower
    bound is null, which is no overlap.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    parts = partition_by or []
    lo, hi = F.col(lower_bound), F.col(upper_bound)
    ranges = model.select(*parts, lower_bound, upper_bound)
    b = _range_buckets(ranges, lower_bound, n_buckets)
    keys = parts + ["__bucket"]
    w = Window.partitionBy(*keys).orderBy(lo.asc_nulls_last(), hi.asc_nulls_last())
    summary = (b.where(F.col("__bucket").isNotNull()).groupBy(*keys)
               .agg(F.min(lower_bound).alias("__bucket_min"))
               .withColumn("__next_bucket_min",
                           F.lead("__bucket_min").over(Window.partitionBy(*parts).orderBy("__bucket")))
               .drop("__bucket_min").alias("s"))
    inner = (b.withColumn("__inner_next", F.lead(lower_bound).over(w))
             .withColumn("__last_in_bucket", F.lead(F.lit(1)).over(w).isNull()).alias("o"))
    cond = reduce(lambda x, y: x & y, [F.col(f"o.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])
    joined = inner.join(summary, cond, "left").select("o.*", F.col("s.__next_bucket_min"))
    nxt = F.when(F.col("__last_in_bucket"), F.col("__next_bucket_min")).otherwise(F.col("__inner_next"))
    bad_self = lo.isNull() | hi.isNull() | ((lo >= hi) if not zero_length_range_allowed else (lo > hi))
    if gaps == "allowed":
        bad_next = hi > nxt
    elif gaps == "not_allowed":
        bad_next = hi != nxt
    else:
        bad_next = hi >= nxt
    # A range with no next range has a null next lower bound, so it only fails on its own bounds.
    return (joined.where(bad_self | F.coalesce(bad_next, F.lit(False)))
            .select(*parts, lower_bound, upper_bound))


def failure_count(violations: DataFrame, measure: str | None = None) -> Column:
    """The failure count of a violations DataFrame as an aggregate column."""
    return (F.coalesce(F.sum(measure), F.lit(0)) if measure else F.count(F.lit(1))).cast("long")


@dataclass
class Check:
    """One check of a suite: which model, which check and how to find violations.

    run: a function from the (filtered) model to its violations.
    row_violation: for a check that judges each row on its own, the predicate
        that marks a violating row; such checks on one model are counted
        together in a single pass over it.
    where: optional SQL filter applied to the model first.
    measure: column to sum for the failure count (row count when None).
    warn_above / error_above: failures above these are 'warn' / 'fail'.
    """
    model: str
    check_name: str
    column_name: str
    run: Callable[[DataFrame], DataFrame]
    where: str | None = None
    measure: str | None = None
    warn_above: int | None = None
    error_above: int = 0
    row_violation: Callable[[], Column] | None = None


def not_null_check(model: str, column: str, **kw) -> Check:
    """A not_null check counted in the model's shared pass."""
    return Check(model, "not_null", column, lambda df: not_null(df, column),
                 row_violation=lambda: F.col(column).isNull(), **kw)


def accepted_range_check(model: str, column: str, min_value=None, max_value=None, inclusive: bool = True,
                         **kw) -> Check:
    """An accepted_range check counted in the model's shared pass."""
    def violation():
        c, bad = F.col(column), F.lit(False)
        if min_value is not None:
            bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
        if max_value is not None:
            bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
        return F.coalesce(bad, F.lit(False))
    return Check(model, "accepted_range", column,
                 lambda df: accepted_range(df, column, min_value, max_value, inclusive), row_violation=violation, **kw)


def _counts_row(ch: Check, failures: Column) -> list[Column]:
    return [F.lit(ch.model).alias("model"), F.lit(ch.check_name).alias("check_name"),
            F.lit(ch.column_name).alias("column_name"), failures.cast("long").alias("failures"),
            F.lit(ch.error_above).cast("long").alias("__error_above"),
            F.lit(ch.warn_above).cast("long").alias("__warn_above")]


def quality_report(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Run `checks` over `models`: one row per check with its failure count and
    status ('pass', 'warn' or 'fail').

    Row-level checks on the same model (and filter) are counted together in
    one aggregate pass; the other checks each aggregate their violations. All
    counts are computed in one job.
    """
    rows: list[DataFrame] = []
    fused: dict[tuple[str, str | None], list[tuple[int, Check]]] = {}
    for i, ch in enumerate(checks):
        if ch.row_violation is not None and ch.measure is None:
            fused.setdefault((ch.model, ch.where), []).append((i, ch))
            continue
        model = models[ch.model].where(ch.where) if ch.where else models[ch.model]
        v = ch.run(model)
        rows.append(v.agg(failure_count(v, ch.measure).alias("failures"))
                    .select(F.lit(i).alias("__i"), *_counts_row(ch, F.col("failures"))))
    for (name, where), group in fused.items():
        model = models[name].where(where) if where else models[name]
        counts = model.agg(*[F.count_if(ch.row_violation()).alias(f"n{i}") for i, ch in group])
        per_check = F.explode(F.array(*[F.struct(F.lit(i).alias("__i"), *_counts_row(ch, F.col(f"n{i}")))
                                        for i, ch in group])).alias("r")
        rows.append(counts.select(per_check).select("r.*"))
    report = reduce(DataFrame.unionByName, rows)
    status = (F.when(F.col("failures") > F.col("__error_above"), F.lit("fail"))
              .when(F.col("__warn_above").isNotNull() & (F.col("failures") > F.col("__warn_above")), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return (report.withColumn("status", status).orderBy("__i")
            .drop("__error_above", "__warn_above", "__i"))


def store_quality_report(models: dict[str, DataFrame], checks: list[Check], root: str) -> DataFrame:
    """Run `checks` once and keep what they say: the report under `root/report`, and the
    violating rows of each failing check under `root/failures`. Returns the stored report."""
    report = quality_report(models, checks)
    report.write.mode("overwrite").parquet(f"{root}/report")
    report = report.sparkSession.read.schema(report.schema).parquet(f"{root}/report")
    failing = {(r["model"], r["check_name"], r["column_name"]) for r in report.where("failures > 0").collect()}
    for ch in checks:
        if (ch.model, ch.check_name, ch.column_name) in failing:
            model = models[ch.model].where(ch.where) if ch.where else models[ch.model]
            name = f"{ch.model}__{ch.check_name}__{ch.column_name.replace(',', '_')}"
            ch.run(model).write.mode("overwrite").parquet(f"{root}/failures/{name}")
    return report
