"""Keeping stored tables current without rebuilding them.

Tables are Parquet folders partitioned by a date column. An upsert appends a
batch that replaces nothing, and otherwise rewrites only the partitions its
keys touch: the new content of those partitions is
computed, written once under the checkpoint folder, and then swapped
in with dynamic partition overwrite, so a failure before that leaves the table as it
was and a replayed batch changes nothing. Tables that must stay readable even when the
last step stops are kept in versions (`playpulse.plans.dated_table`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions.expressions import stored_value
from playpulse.plans.mart import build_engagement_mart, daily_engagement
from playpulse.plans.storage import (NO_DATE, clear_partitions, partition_folders, read_by_date, stored_dates,
                                     table_exists, write_partitioned)
from playpulse.schemas import ENRICHED, MART
from playpulse.session import checkpoint_root, new_run_root
from playpulse.sources.tables import read_table


def sync_columns(target: DataFrame, batch_schema: T.StructType) -> DataFrame:
    """`target` reshaped to the batch's columns and types, in the batch's order:
    new columns are typed nulls, dropped columns disappear, changed types are cast."""
    have = {f.name.lower(): f.name for f in target.schema.fields}
    cols = []
    for f in batch_schema.fields:
        src = have.get(f.name.lower())
        cols.append((F.col(src) if src is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def _null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def without_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key tuple (null equal to null) is in no batch row."""
    b = batch.select(*keys).distinct().alias("b")
    t = target.alias("t")
    return t.join(b, _null_safe_match(t, b, keys), "left_anti").select(*[F.col(f"t.{c}") for c in target.columns])


def _in_values(col: F.Column, values: set) -> F.Column:
    """`col` is one of `values`, a null value matching a null."""
    present = [v for v in values if v is not None]
    cond = col.isin(present) if present else F.lit(False)
    return cond | col.isNull() if None in values else cond


def _checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and written as Parquet under the session's checkpoint
    folder, then read back: later steps read the written rows, not the lineage."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/playpulse-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _write(df: DataFrame, path: str, partition_by: str, dynamic: bool) -> None:
    write_partitioned(df, path, partition_by, "dates" if dynamic else "all")


def upsert_by_key(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                  partition_by: str = "date") -> DataFrame:
    """Delete-and-insert `batch` into the table at `path`, matching `keys` null-safely.

    Target rows whose key is in the batch are removed wherever they are
    stored (also when the key moves to another date) and all batch rows are
    added; the batch is not deduplicated. A batch with no stored match is only
    appended; otherwise the partitions that hold a removed row or receive a batch
    row are rewritten. When the batch's schema differs
    from the table's, the table follows it (`sync_columns`) and is rewritten
    whole, as it is when a rewritten partition would end up empty. A missing
    or empty table is simply created. Returns the stored table.
    """
    if not table_exists(spark, path):
        _write(batch, path, partition_by, dynamic=False)
        return spark.read.parquet(path).select(*batch.columns)
    target = spark.read.parquet(path)
    data_schema = target.drop(partition_by).schema
    same_shape = ([(f.name, f.dataType) for f in target.select(*batch.columns).schema.fields]
                  == [(f.name, f.dataType) for f in batch.schema.fields]
                  if set(target.columns) == set(batch.columns) else False)
    if not same_shape:
        kept = without_keys(sync_columns(target, batch.schema), batch, keys)
        _write(_checkpointed(kept.unionByName(batch)), path, partition_by, dynamic=False)
        return spark.read.parquet(path).select(*batch.columns)
    target = target.select(*batch.columns)
    b = batch.select(*keys).distinct().alias("b")
    t = target.alias("t")
    old_parts = (t.join(b, _null_safe_match(t, b, keys), "left_semi").select(partition_by).distinct())
    # The touched partition values are at most the table's partition folders
    # plus the batch's, so they are collected: the target's keys are scanned
    # once, and the rewrite reads only those partitions (static pruning).
    matched = {r[0] for r in old_parts.collect()}
    if not matched:
        write_partitioned(batch, path, partition_by, replace="none")
        return spark.read.parquet(path).select(*batch.columns)
    touched = matched | {r[0] for r in batch.select(partition_by).distinct().collect()}
    in_touched = target.where(_in_values(F.col(partition_by), touched))
    content = _checkpointed(without_keys(in_touched, batch, keys).unionByName(batch))
    kept = {r[0] for r in content.select(partition_by).distinct().collect()}
    emptied = partition_folders(touched - kept)
    if emptied is None:
        # A partition value without a plain folder name (such as null) cannot be
        # cleared on its own; the table is rewritten whole instead.
        rest = without_keys(target, batch, keys)
        _write(_checkpointed(rest.unionByName(batch)), path, partition_by, dynamic=False)
    else:
        if kept:
            _write(content, path, partition_by, dynamic=True)
        clear_partitions(spark, path, partition_by, emptied, data_schema)
    return spark.read.parquet(path).select(*batch.columns)


# The stored mart's data columns: everything but the date it is partitioned by.
MART_DATA = T.StructType([f for f in MART.fields if f.name != "date"])


def stored_max(spark: SparkSession, path: str, column: str, partition_column: str = "date"):
    """The largest value of `column` in the stored table, or None when it is missing or empty.

    Always taken from the stored rows, so it stays right whatever emptied, moved or
    backfilled them. Only the newest `partition_column` value that holds rows is
    scanned. For a date, the folders' names tell which that is, unless its rows are gone.
    """
    if not table_exists(spark, path):
        return None
    table = spark.read.parquet(path)
    if partition_column in table.columns and table.schema[partition_column].dataType == T.DateType():
        days = [dt.date.fromisoformat(name) for name in stored_dates(table, partition_column) - {NO_DATE}]
        if days:
            newest_day = table.where(F.col(partition_column) == F.lit(max(days)))
            rows, largest = newest_day.agg(F.count(F.lit(1)), F.max(column)).first()
            if rows:
                return largest
    if column == partition_column or partition_column not in table.columns:
        return table.agg(F.max(column)).first()[0]
    newest = table.agg(F.max(partition_column)).first()[0]
    if newest is None:
        return None
    return table.where(F.col(partition_column) == stored_value(newest, table.schema[partition_column].dataType)).agg(F.max(column)).first()[0]


def select_after_high_water(batch: DataFrame, high_water, column: str = "occurred_at",
                            lookback_days: int | None = None) -> DataFrame:
    """Rows of `batch` newer than the stored maximum (all rows when there is none).

    The default strict comparison skips late rows at or before the maximum;
    with `lookback_days` rows at or after (maximum - lookback) are taken again
    and upserted, so late arrivals within the lookback are not lost.
    """
    if high_water is None:
        return batch
    mark = stored_value(high_water, batch.schema[column].dataType)
    if lookback_days is None:
        return batch.where(F.col(column) > mark)
    return batch.where(F.col(column) >= mark - F.expr(f"INTERVAL {int(lookback_days)} DAYS"))


def load_after_high_water(spark: SparkSession, path: str, batch_enriched: DataFrame,
                          lookback_days: int | None = None, key: str = "event_id",
                          column: str = "occurred_at", batch_is_stored: bool = False) -> DataFrame:
    """One incremental load of enriched events: select by high water, upsert by key.

    The selected rows are written once first, so the enrichment that produced
    them is not recomputed by each step of the upsert. With `batch_is_stored`
    the batch is read from files already, and no second copy is written.
    """
    high = stored_max(spark, path, column)
    selected = select_after_high_water(batch_enriched, high, column, lookback_days)
    if not batch_is_stored:
        selected = _checkpointed(selected)
    if high is not None and selected.isEmpty():
        return spark.read.parquet(path).select(*selected.columns)
    return upsert_by_key(spark, path, selected, [key], partition_by="date")


def _date_range(first: dt.date | None, last: dt.date | None):
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("date") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("date") <= F.lit(last))
    return cond


def replace_dates(spark: SparkSession, mart_path: str, fresh: DataFrame, first: dt.date | None,
                  last: dt.date | None = None) -> None:
    """Replace every stored mart row dated in [first, last] with `fresh`'s rows for
    those dates, removing groups that no longer occur. Dates outside stay.
    A None bound leaves that side open."""
    in_range = _date_range(first, last)
    new_rows = fresh.where(in_range).select(*MART.fieldNames())
    if not table_exists(spark, mart_path):
        _write(new_rows, mart_path, "date", dynamic=False)
        return
    stored = read_by_date(spark, mart_path, MART)
    content = _checkpointed(new_rows)
    fresh_dates = {r[0] for r in content.select("date").distinct().collect()}
    vanished = {r[0] for r in stored.where(in_range).select("date").distinct().collect()} - fresh_dates
    folders = partition_folders(vanished)
    if folders is None:
        outside = stored.where(~in_range)
        _write(_checkpointed(outside.unionByName(content)), mart_path, "date", dynamic=False)
        return
    if fresh_dates:
        _write(content, mart_path, "date", dynamic=True)
    clear_partitions(spark, mart_path, "date", folders, MART_DATA)


def refresh_recent_days(spark: SparkSession, enriched_path: str, mart_path: str, days: int = 3) -> DataFrame:
    """Recompute the stored mart from its latest date minus `days` onward.

    A first run, or an empty mart, builds every date. Older dates stay as they
    are, so `days` must cover the lateness the loads accept.
    """
    enriched = read_by_date(spark, enriched_path, ENRICHED)
    latest = stored_max(spark, mart_path, "date")
    if latest is None:
        replace_dates(spark, mart_path, daily_engagement(enriched), None)
    else:
        start = latest - dt.timedelta(days=days)
        replace_dates(spark, mart_path, daily_engagement(enriched.where(F.col("date") >= F.lit(start))), start)
    return read_by_date(spark, mart_path, MART)


def backfill_mart_dates(spark: SparkSession, enriched: DataFrame, mart_path: str,
                        from_date: str | dt.date, to_date: str | dt.date) -> DataFrame:
    """Recompute the stored mart for [from_date, to_date] from enriched events,
    replacing exactly those dates. Returns the stored rows of the range."""
    lo, hi = dt.date.fromisoformat(str(from_date)), dt.date.fromisoformat(str(to_date))
    ranged = enriched.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    replace_dates(spark, mart_path, daily_engagement(ranged), lo, hi)
    return read_by_date(spark, mart_path, MART).where(F.col("date").between(F.lit(lo), F.lit(hi)))


def skipped_by_high_water(batch_enriched: DataFrame, high_water, column: str = "occurred_at") -> DataFrame:
    """Rows of a batch that the default strict high-water load does not take:
    those at or before the stored maximum (none on a first run)."""
    if high_water is None:
        return batch_enriched.where(F.lit(False))
    return batch_enriched.where(F.col(column) <= stored_value(high_water, batch_enriched.schema[column].dataType))


def backfill_mart_dates_job(spark: SparkSession, tables_dir: str, from_date: str = "2023-12-20",
                            to_date: str = "2024-01-05") -> DataFrame:
    """Build the stored mart, then recompute the given dates from the enriched events."""
    root = new_run_root(spark, "backfill_mart_dates")
    raw = [read_table(spark, tables_dir, t) for t in ("app_events", "app_users", "activities")]
    build_engagement_mart(*raw, root, publish_as=None)
    enriched = read_by_date(spark, f"{root}/enriched_events", ENRICHED)
    return backfill_mart_dates(spark, enriched, f"{root}/engagement_mart", from_date, to_date)
