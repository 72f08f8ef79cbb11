"""Streaming build: landing event objects are processed as they arrive.

Each micro-batch parses its objects' lines (bad lines to the quarantine),
keeps the exit events, enriches them against static users and activities,
and upserts them into the stored enriched state by event_id. A stored copy is
never replaced by an older one, ordered by (last_modified, object_key,
line_no), so the final state does not depend on how arrivals were grouped
into micro-batches. Every mart date the batch touches (new dates and the old
dates of replaced copies) is saved under the batch's number before the state
changes, and then recomputed from the state. A batch replayed after a stop
finds these dates again, so a stop at any point loses nothing. Lateness of any size reaches the
mart, with no watermark, because the state lives in the stored tables and
progress in the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playpulse.operators.enrich import enrich_events
from playpulse.operators.joins import broadcast_if_small
from playpulse.operators.staging import stage_parsed_events
from playpulse.plans.incremental import MART_DATA, _checkpointed, _write, upsert_by_key
from playpulse.plans.mart import daily_engagement
from playpulse.plans.storage import clear_partitions, partition_folders, read_by_date, table_exists
from playpulse.schemas import ENRICHED, MART
from playpulse.sources import jsonlines
from playpulse.sources.landing import kept_lines

VERSION = ["last_modified", "object_key", "line_no"]
EVENTS_BUCKET = "raw-events"
LANDING_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()), T.StructField("object_key", T.StringType()),
    T.StructField("last_modified", T.TimestampType()), T.StructField("body", T.StringType()),
])


def _version(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in VERSION])


def latest_copies(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the greatest (last_modified, object_key, line_no)."""
    payload = F.struct(*[F.col(c) for c in events.columns])
    return events.groupBy("event_id").agg(F.max_by(payload, _version()).alias("r")).select("r.*")


def replace_date_set(spark: SparkSession, mart_path: str, fresh: DataFrame, dates: DataFrame) -> None:
    """Replace the stored mart rows of exactly `dates` with `fresh`'s rows for them."""
    new_rows = _checkpointed(fresh.join(dates, "date", "left_semi").select(*MART.fieldNames()))
    if not table_exists(spark, mart_path):
        _write(new_rows, mart_path, "date", dynamic=False)
        return
    stored = read_by_date(spark, mart_path, MART)
    fresh_dates = {r[0] for r in new_rows.select("date").distinct().collect()}
    held_dates = {r[0] for r in stored.join(dates, "date", "left_semi").select("date").distinct().collect()}
    folders = partition_folders(held_dates - fresh_dates)
    if folders is None:
        outside = stored.join(dates, "date", "left_anti")
        _write(_checkpointed(outside.unionByName(new_rows)), mart_path, "date", dynamic=False)
        return
    if fresh_dates:
        _write(new_rows, mart_path, "date", dynamic=True)
    clear_partitions(spark, mart_path, "date", folders, MART_DATA)


def process_objects(objects: DataFrame, users: DataFrame, activities: DataFrame, root: str,
                    batch_id: int) -> None:
    """Apply one micro-batch of landing objects to the stored state and mart."""
    spark = objects.sparkSession
    state_path, mart_path = f"{root}/enriched_state", f"{root}/engagement_mart"
    events = objects.where(F.col("bucket") == EVENTS_BUCKET)
    if events.limit(1).count() == 0:
        return
    # A batch is a few files, so its objects are dealt out for all tasks to share in reading their lines.
    lines = kept_lines(events.hint("rebalance"))
    # The batch's parsed lines are written once, keyed by batch id: a replay
    # after a restart overwrites the same partition, the bad lines form the
    # quarantine, and the rest of the batch reads from storage, not the source.
    parsed_path = f"{root}/parsed"
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    parsed = (jsonlines.parse_event_lines(lines).withColumn("batch_id", F.lit(batch_id).cast("long"))
              .withColumn("status", status))
    (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "status").parquet(parsed_path))
    parsed = spark.read.schema(parsed.schema).parquet(parsed_path).where(F.col("batch_id") == batch_id)
    good = parsed.where(F.col("status") == "good")
    latest = latest_copies(good.where(F.col("name") == "activity_exit")
                           .select(*jsonlines.PARSED_EVENT_COLUMNS, "last_modified", "line_no"))
    staged = _checkpointed(stage_parsed_events(latest, carry=tuple(VERSION)))
    # A micro-batch names few accounts: the users table is first cut to them by
    # a semi join against the batch's size-checked id set, so the enrichment
    # join never shuffles the whole users table for one batch.
    batch_users = broadcast_if_small(staged.where(F.col("user_id").isNotNull()).select("user_id").distinct())
    enriched = _checkpointed(enrich_events(staged, users.join(batch_users, "user_id", "left_semi"), activities,
                                           carry=tuple(VERSION)))
    if table_exists(spark, state_path):
        # Only the stored copies of this batch's ids matter. A semi join against
        # the batch's size-checked id set reads the state's key columns without
        # shuffling them; the few copies it finds are written once and give both
        # the newest stored version per id and the dates a replaced copy leaves.
        ids = broadcast_if_small(enriched.select("event_id").distinct())
        held = _checkpointed(spark.read.parquet(state_path).select("event_id", "date", _version().alias("v"))
                             .join(ids, "event_id", "left_semi"))
        newest = held.groupBy("event_id").agg(F.max("v").alias("v")).alias("s")
        incoming = enriched.alias("i")
        winners = (incoming.join(newest, F.col("i.event_id") == F.col("s.event_id"), "left")
                   # An equal copy comes from a stopped run of this batch; storing it again mends what that left.
                   .where(F.col("s.v").isNull() | (_version("i.") >= F.col("s.v"))).select("i.*"))
        old_dates = held.join(winners.select("event_id").distinct(), "event_id", "left_semi").select("date")
    else:
        winners, old_dates = enriched, None
    winners = _checkpointed(winners.select(*ENRICHED.fieldNames(), *VERSION))
    touched = winners.select("date")
    touched = (touched.unionByName(old_dates) if old_dates is not None else touched).distinct()
    touched_path = f"{root}/touched_dates/{batch_id}"
    touched.write.mode("append").parquet(touched_path)  # beside those of a stopped run
    touched = spark.read.schema(touched.schema).parquet(touched_path).distinct()
    if touched.isEmpty():
        return
    if not winners.isEmpty():
        upsert_by_key(spark, state_path, winners, ["event_id"], partition_by="date")
    state = read_by_date(spark, state_path, ENRICHED)
    replace_date_set(spark, mart_path, daily_engagement(state.join(touched, "date", "left_semi")), touched)


def stream_engagement_refresh(objects: DataFrame, users: DataFrame, activities: DataFrame, root: str,
                              checkpoint: str, available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming build over a streaming DataFrame of landing objects
    (bucket, object_key, last_modified, body). Users and activities are the
    static staged tables. Returns the running query; with available_now it
    stops by itself once every object present at start is processed."""
    writer = (objects.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_objects(df, users, activities, root, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing objects arriving as Parquet files under `path`, as a stream."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable event lines of every micro-batch, with their object and reason."""
    parsed = spark.read.parquet(f"{root}/parsed")
    return (parsed.where(F.col("status") == "bad")
            .select("batch_id", "object_key", "line_no", "line", "reason"))


def stored_mart(spark: SparkSession, root: str) -> DataFrame:
    """The stream's stored mart."""
    return read_by_date(spark, f"{root}/engagement_mart", MART)
