"""Builds that read each landing object once, with a ledger of what was read when.

A run stores the new objects' lines, quarantines what it cannot read, updates the
enriched events and the mart dates they touch, and only then enters the objects in
the ledger. Every step replaces what an earlier try left, so a run that stopped
anywhere is completed by the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.operators.enrich import enrich_events
from playpulse.operators.joins import broadcast_if_small
from playpulse.operators.staging import stage_parsed_events
from playpulse.plans.accounts import add_user_lines, latest_activities
from playpulse.plans.dated_table import DatedTable
from playpulse.plans.ingest import ACTIVITIES_BUCKET, EVENTS_BUCKET, USERS_BUCKET
from playpulse.plans.mart import daily_engagement
from playpulse.plans.storage import table_exists
from playpulse.schemas import ENRICHED, MART, S
from playpulse.session import ensure_adaptive
from playpulse.sources import jsonlines
from playpulse.sources.landing import is_json_object, kept_lines

LEDGER = "bucket string, object_key string, run_month date, records long, quarantined long"
_LINE = [T.StructField("bucket", S), T.StructField("object_key", S), T.StructField("last_modified", T.TimestampNTZType()),
         T.StructField("line_no", T.IntegerType()), T.StructField("line", S)]
BRONZE = T.StructType([*_LINE, T.StructField("date", T.DateType())])
QUARANTINE = T.StructType([*_LINE, T.StructField("reason", S), T.StructField("date", T.DateType())])


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """(bucket, object_key, run_month, records, quarantined) of every object processed so far."""
    if not table_exists(spark, f"{root}/ledger"):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(f"{root}/ledger")


def bronze_lines(spark: SparkSession, root: str) -> DatedTable:
    """The stored lines of all processed objects, by the date their object landed."""
    return DatedTable(spark, f"{root}/bronze", BRONZE)


def process_new_objects(landing: DataFrame, root: str, run_month: dt.date) -> DataFrame:
    """One run over the '.json' objects in `landing` that no earlier run has processed; returns the ledger.

    Under `root`: bronze lines, quarantine, account history, enriched_events, engagement_mart
    and the ledger. An event counts in the version of the latest run that brought it.
    Without new objects nothing changes.
    """
    spark = landing.sparkSession
    ensure_adaptive(spark)
    name = ["bucket", "object_key"]
    new = landing.where(is_json_object()).join(broadcast_if_small(read_ledger(spark, root).select(*name)), name, "left_anti")
    # Written once, so that the objects' bodies are read once, and dealt out, as new objects often stand
    # together in few files and all tasks should share in reading their lines.
    work = f"{root}/work/{uuid.uuid4().hex}"
    new.select(*name, F.col("last_modified").cast("timestamp_ntz").alias("last_modified"), "body").hint("rebalance").write.parquet(f"{work}/objects")
    objects = spark.read.parquet(f"{work}/objects")
    if objects.isEmpty():
        return read_ledger(spark, root)
    kept_lines(objects).withColumn("date", F.to_date("last_modified")).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    bronze = bronze_lines(spark, root)
    bronze.upsert(lines, name, same_date=True)

    of = lambda bucket: lines.where(F.col("bucket") == bucket)
    jsonlines.parse_event_lines(of(EVENTS_BUCKET)).write.parquet(f"{work}/events")
    events = spark.read.parquet(f"{work}/events")
    unread = (events.where("reason IS NOT NULL").select(F.lit(EVENTS_BUCKET).alias("bucket"), "object_key", "last_modified", "line_no", "line", "reason")
              .unionByName(lines.where((F.col("bucket") != EVENTS_BUCKET) & ~jsonlines.is_one_object(F.col("line")))
                           .select(*name, "last_modified", "line_no", "line", F.lit("malformed_json").alias("reason"))))
    unread.withColumn("date", F.to_date("last_modified")).write.parquet(f"{work}/unread")
    unread = spark.read.parquet(f"{work}/unread")
    DatedTable(spark, f"{root}/quarantine", QUARANTINE).upsert(unread, name, same_date=True)

    users = add_user_lines(of(USERS_BUCKET), root).where("valid_to IS NULL")
    activities = latest_activities(bronze.read().where(F.col("bucket") == ACTIVITIES_BUCKET))
    enrich_events(stage_parsed_events(events.where("reason IS NULL")), users, activities).write.parquet(f"{work}/enriched")
    enriched, mart = DatedTable(spark, f"{root}/enriched_events", ENRICHED), DatedTable(spark, f"{root}/engagement_mart", MART)
    rows, touched = enriched.merged(spark.read.parquet(f"{work}/enriched"), ["event_id"])
    if touched:
        # The mart first: if the run stops in between, the next one finds the same dates.
        mart.replace(daily_engagement(rows), touched)
        enriched.replace(rows, touched)

    count = lambda rows, column: rows.groupBy(*name).agg(F.count(F.lit(1)).alias(column))
    (objects.select(*name).distinct().join(count(lines, "records"), name, "left").join(count(unread, "quarantined"), name, "left")
     .select(*name, F.lit(run_month).alias("run_month"), F.coalesce("records", F.lit(0)).alias("records"),
             F.coalesce("quarantined", F.lit(0)).alias("quarantined"))
     .coalesce(1).write.mode("append").parquet(f"{root}/ledger"))
    return read_ledger(spark, root)
