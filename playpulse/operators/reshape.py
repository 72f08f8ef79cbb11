"""Table reshaping: column selection, blank-to-null, value frequencies,
pivot, unpivot, first-row-per-key, unions by name and generated series."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def star(df: DataFrame, except_: list[str] | None = None, prefix: str = "", suffix: str = "",
         relation_alias: str | None = None) -> DataFrame:
    """Every column except a case-insensitive exclusion list, in order, renamed
    prefix + name + suffix. Names in the list that match nothing are ignored."""
    excl = {c.lower() for c in (except_ or [])}
    src = df.alias(relation_alias) if relation_alias else df
    cols = [c for c in df.columns if c.lower() not in excl]
    ref = (lambda c: F.col(f"{relation_alias}.`{c}`")) if relation_alias else (lambda c: F.col(f"`{c}`"))
    return src.select(*[ref(c).alias(f"{prefix}{c}{suffix}") for c in cols])


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Every top-level text value that is exactly '' becomes null; white space stays."""
    return df.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def column_value_frequencies(df: DataFrame | None, column: str, where: str | None = None,
                             max_records: int | None = None, default: list | None = None,
                             spark: SparkSession | None = None,
                             order_by: list[Column] | None = None) -> DataFrame:
    """Distinct values of `column` (null included) with row counts, most
    frequent first, then value ascending with null last; `order_by` puts orders of
    aggregates, such as `F.max("date").desc()`, before that. With max_records only
    the first k are returned. A missing or empty table gives `default` values
    (with null counts) instead."""
    if df is not None:
        src = df.where(where) if where else df
        out = (src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
               .orderBy(*(order_by or []), F.col("n_records").desc(), F.col("value").asc_nulls_last()))
        if max_records is not None:
            out = out.limit(max_records)
        if default is None or out.limit(1).count() > 0:
            return out
        spark = df.sparkSession
    if default is None:
        raise ValueError("the table is missing and no default was given")
    spark = spark or SparkSession.active()
    return spark.createDataFrame([(str(v), None) for v in default], "value string, n_records bigint")


_NAME_CHARS = re.compile(r"[^a-z0-9_]+")


def _column_name(value) -> str:
    return _NAME_CHARS.sub("_", str(value).lower())


def pivot(df: DataFrame, group_by: list[str], column: str, values: list, agg: str = "sum",
          cmp: str = "=", prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          quote_identifiers: bool = False, distinct: bool = False, alias: bool = True) -> DataFrame:
    """One conditional aggregate per value: agg(case when column <cmp> value then
    then_value else else_value end), grouped by `group_by`. Output names are
    prefix + value + suffix, reduced to lower-case letters, digits and
    underscores unless quote_identifiers. Empty cells are else_value, not null."""
    aggs = []
    for v in values:
        cond = F.expr(f"`{column}` {cmp} {_sql_literal(v)}")
        expr = F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value))
        fn = getattr(F, f"{agg}_distinct" if distinct and agg in ("sum", "count") else agg)
        name = f"{prefix}{v}{suffix}" if quote_identifiers else _column_name(f"{prefix}{v}{suffix}")
        aggs.append(fn(expr).alias(name) if alias else fn(expr))
    return df.groupBy(*group_by).agg(*aggs)


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def unpivot(df: DataFrame, exclude: list[str] | None = None, remove: list[str] | None = None,
            field_name: str = "field_name", value_name: str = "value", cast_to: str = "string") -> DataFrame:
    """Wide to long: `exclude` columns stay as identifiers, `remove` columns are
    dropped, every other column gives one (field_name, value) row per input
    row, its value cast to `cast_to` (booleans as 'true'/'false'; nulls stay)."""
    ids = list(exclude or [])
    drop = {c.lower() for c in (remove or [])} | {c.lower() for c in ids}
    fields = [f for f in df.columns if f.lower() not in drop]
    if not fields:
        raise ValueError("no columns left to unpivot")
    cast = df.select(*ids, *[F.col(f"`{f}`").cast(cast_to).alias(f) for f in fields])
    return cast.unpivot(ids, fields, field_name, value_name)


def _ascending_form(key: Column, dtype: T.DataType) -> Column | None:
    """A value that sorts ascending (nulls first) the way `key` sorts descending
    with nulls last, or None when the type has no such form here (text)."""
    if isinstance(dtype, T.BooleanType):
        flipped = ~key
    elif isinstance(dtype, T.DateType):
        flipped = -F.unix_date(key)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        flipped = -F.unix_micros(key.cast("timestamp"))
    elif isinstance(dtype, T.NumericType):
        flipped = -key
    else:
        return None
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # NaN sorts above every number, so descending puts it first.
        return F.struct(key.isNull().alias("is_null"), (~F.isnan(key)).alias("is_number"), flipped.alias("value"))
    return F.struct(key.isNull().alias("is_null"), flipped.alias("value"))


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list) -> DataFrame:
    """The first row per key under `order_by`; a chosen row with nulls is kept.

    order_by items are a column name or Column (ascending) or a pair
    (column, 'asc' | 'desc'). Ascending puts nulls first, descending last.
    The winner is found with min_by on a struct of the ordering values: an
    aggregate that reduces inside each task before the shuffle, so a key with
    very many rows never gathers in one place. Descending numbers, dates,
    times and flags join that struct in a flipped form; only a descending
    text key mixed with ascending ones falls back to a ranking window.
    """
    keys, dirs = [], []
    for item in order_by:
        col, direction = (item if isinstance(item, tuple) else (item, "asc"))
        keys.append(F.col(col) if isinstance(col, str) else col)
        dirs.append(direction.lower())
    payload = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    if set(dirs) == {"desc"}:
        pick = F.max_by(payload, F.struct(*keys))
        return df.groupBy(*partition_by).agg(pick.alias("__row")).select("__row.*")
    types = df.select(*keys).schema.fields
    forms = [k if d == "asc" else _ascending_form(k, f.dataType) for k, d, f in zip(keys, dirs, types)]
    if all(f is not None for f in forms):
        pick = F.min_by(payload, F.struct(*[f.alias(f"k{i}") for i, f in enumerate(forms)]))
        return df.groupBy(*partition_by).agg(pick.alias("__row")).select("__row.*")
    ordering = [k.desc_nulls_last() if d == "desc" else k.asc_nulls_first() for k, d in zip(keys, dirs)]
    w = Window.partitionBy(*partition_by).orderBy(*ordering)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def union_relations(relations: list[DataFrame], names: list[str], column_override: dict[str, str] | None = None,
                    include: list[str] | None = None, exclude: list[str] | None = None,
                    source_column_name: str | None = "source_relation", where: str | None = None) -> DataFrame:
    """UNION ALL by name over the union of the inputs' columns (compared ignoring
    case, first-seen order). A missing column is null; a column keeps the
    first input's type unless `column_override` names another. Each row is
    labelled with its input's name unless source_column_name is None."""
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for df in relations:
        for f in df.schema.fields:
            key = f.name.lower()
            if key not in types:
                order.append(f.name)
                types[key] = f.dataType
    if include:
        inc = {c.lower() for c in include}
        order = [c for c in order if c.lower() in inc]
    if exclude:
        exc = {c.lower() for c in exclude}
        order = [c for c in order if c.lower() not in exc]
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    parts = []
    for df, name in zip(relations, names):
        have = {c.lower(): c for c in df.columns}
        cols = []
        for c in order:
            dtype = override.get(c.lower(), types[c.lower()])
            src = F.col(f"`{have[c.lower()]}`") if c.lower() in have else F.lit(None)
            cols.append(src.cast(dtype).alias(c))
        if source_column_name:
            cols.append(F.lit(name).alias(source_column_name))
        part = df.where(where) if where else df
        parts.append(part.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def like_to_regex(pattern: str) -> str:
    """A SQL LIKE pattern as an anchored regular expression."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def union_by_pattern(spark: SparkSession, table_pattern: str, exclude: str | None = None,
                     database: str | None = None, source_column_name: str = "source_relation") -> DataFrame:
    """Union every catalog table or view whose name matches a case-insensitive
    LIKE pattern (minus an exclusion pattern), labelled by table name.

    With `database`, only that database's own tables are taken; without it, those
    of the current one and the session's temporary views."""
    rx = re.compile(like_to_regex(table_pattern), re.IGNORECASE)
    ex = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    found = sorted(((t.name, t.isTemporary) for t in spark.catalog.listTables(database)
                    if rx.match(t.name) and not (ex and ex.match(t.name)) and not (database and t.isTemporary)))
    names = [name for name, _ in found]
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    home = database or spark.catalog.currentDatabase()
    tables = [spark.table(f"`{name}`" if temporary else f"{home}.`{name}`") for name, temporary in found]
    return union_relations(tables, names, source_column_name=source_column_name)


def union_across_schemas(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str | None = None) -> DataFrame:
    """Union the tables of every catalog schema that matches, labelled by source_schema and source_table.

    All three patterns are LIKE patterns that ignore case; `exclude` leaves out tables. Both labels are
    in lower case. Temporary views belong to no schema and are never taken."""
    schema_rx, table_rx = (re.compile(like_to_regex(p), re.IGNORECASE) for p in (schema_pattern, table_pattern))
    ex = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    schemas = sorted(d.name for d in spark.catalog.listDatabases() if schema_rx.match(d.name))
    found = [(schema, t.name) for schema in schemas for t in sorted(spark.catalog.listTables(schema), key=lambda t: t.name)
             if not t.isTemporary and table_rx.match(t.name) and not (ex and ex.match(t.name))]
    if not found:
        raise ValueError(f"no table matches {schema_pattern!r} and {table_pattern!r}")
    tables = [spark.table(f"`{schema}`.`{name}`").select("*", F.lit(schema.lower()).alias("source_schema"), F.lit(name.lower()).alias("source_table"))
              for schema, name in found]
    return union_relations(tables, [name for _, name in found], source_column_name=None)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """generated_number from 1 to upper_bound."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, datepart: str, start_date: str | dt.date, end_date: str | dt.date) -> DataFrame:
    """One `date_<datepart>` row per period from start_date (included) to
    end_date (excluded). Hours and minutes are timestamps; longer periods are dates.
    Generated by Spark from a range, not on the driver."""
    unit = datepart.lower()
    if unit in ("hour", "minute"):
        seconds = {"hour": 3600, "minute": 60}[unit]
        first, last = (F.lit(str(x)).cast("timestamp_ntz") for x in (start_date, end_date))
        n = F.ceil(F.timestamp_diff("SECOND", first, last) / seconds)
        count = spark.range(1).select(n.cast("long").alias("n")).first()["n"]
        return spark.range(max(count or 0, 0)).select(
            F.timestamp_add("SECOND", F.col("id") * seconds, first).alias(f"date_{unit}"))
    start = F.lit(str(start_date)).cast("date")
    end = F.lit(str(end_date)).cast("date")
    if unit == "day":
        n = F.datediff(end, start)
        step = lambda i: F.date_add(start, i.cast("int"))
    elif unit == "week":
        n = F.ceil(F.datediff(end, start) / 7)
        step = lambda i: F.date_add(start, (i * 7).cast("int"))
    elif unit in ("month", "quarter", "year"):
        months = {"month": 1, "quarter": 3, "year": 12}[unit]
        n = F.ceil(F.months_between(end, start) / months)
        step = lambda i: F.add_months(start, (i * months).cast("int"))
    else:
        raise ValueError(f"unknown datepart {datepart!r}")
    count = spark.range(1).select(n.cast("long").alias("n")).first()["n"]
    out = spark.range(max(count or 0, 0)).select(step(F.col("id")).alias(f"date_{unit}"))
    return out.where(F.col(f"date_{unit}") < end)
