"""Landing objects: raw JSON-lines exports as they arrive in the buckets.

A landing table has one row per object: bucket, object_key, last_modified and
the whole body. Compaction turns many small objects into a few bronze files
per bucket; its statistics say how much was read and written.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.expressions import ratio_half_up
from playpulse.operators.joins import broadcast_if_small
from playpulse.session import open_partitions

# White space as Python's str.isspace() defines it: Unicode white space plus
# the four ASCII separators 0x1C-0x1F.
_WS = r"[\s\x{1C}-\x{1F}]"
EDGE_WHITESPACE = rf"(?U)^{_WS}+|{_WS}+$"
HAS_NON_WHITESPACE = rf"(?U)[^\s\x{{1C}}-\x{{1F}}]"

JSON_SUFFIX = ".json"


def is_json_object(key_col: str = "object_key") -> F.Column:
    """Objects whose key ends in '.json' (case-sensitive); others are skipped."""
    return F.col(key_col).endswith(JSON_SUFFIX)


def kept_lines(landing: DataFrame) -> DataFrame:
    """One row per kept line of each '.json' object.

    The body is stripped of white space at both ends, split at line feeds, and
    every piece with a non-white-space character is kept unchanged (a
    carriage return inside stays). Columns: bucket, object_key, last_modified,
    line_no (0-based position in the object) and line. Runs per object, so it
    scales with the number of objects and never gathers a bucket in one task.
    """
    body = F.regexp_replace(F.col("body"), EDGE_WHITESPACE, "")
    return (landing.where(is_json_object())
            .select("bucket", "object_key", "last_modified",
                    F.posexplode(F.split(body, "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(HAS_NON_WHITESPACE)))


def compaction_stats(landing: DataFrame) -> DataFrame:
    """Per bucket: objects, kept lines, bytes in and out, and the byte reduction.

    source_files counts every object, skipped ones included; source_bytes
    counts '.json' bodies only; output_bytes is the kept lines joined by single
    line feeds. compression_ratio = 100 * (1 - out / in), half-up to 1 place,
    null when nothing was read.
    """
    objects = (landing.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("source_files"),
                    F.coalesce(F.sum(F.when(is_json_object(), F.octet_length("body"))), F.lit(0))
                    .cast("long").alias("source_bytes")))
    lines = (kept_lines(landing).groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("line")).alias("line_bytes")))
    joined = objects.join(lines, "bucket", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    out_bytes = (F.coalesce(F.col("line_bytes"), F.lit(0))
                 + F.greatest(records - F.lit(1), F.lit(0))).cast("long")
    return (joined.select(
        "bucket", F.col("source_files").cast("long").alias("source_files"), records.alias("records"),
        "source_bytes", out_bytes.alias("output_bytes"))
        .withColumn("compression_ratio",
                    ratio_half_up((F.col("source_bytes") - F.col("output_bytes")) * F.lit(100),
                                  F.col("source_bytes"), 1)))


def compact_landing_objects(landing: DataFrame, dest: str, mirror: str | None = None) -> DataFrame:
    """Write each bucket's kept lines as bronze text under `dest/bucket=<name>`.

    The landing data is read once: adaptive execution splits a large bucket over
    several files and merges small pieces, by the size it measures while shuffling
    (`spark.sql.adaptive.advisoryPartitionSizeInBytes`). Only buckets with at least
    one kept line are replaced (dynamic partition overwrite), so a bucket whose
    objects are all empty keeps its earlier bronze output. When `mirror` is given
    the written bronze is copied there the same way. Returns the bronze as read
    back: (bucket, line).
    """
    spark = landing.sparkSession
    _write_bronze(kept_lines(landing), dest)
    bronze = read_bronze(spark, dest)
    if mirror is not None:
        _write_bronze(bronze, mirror)
    return bronze


def _write_bronze(lines: DataFrame, path: str) -> None:
    with open_partitions(lines.sparkSession):
        (lines.select("line", "bucket").hint("rebalance", F.col("bucket")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
         .partitionBy("bucket").text(path))


def read_bronze(spark, path: str) -> DataFrame:
    """Bronze lines as (bucket, line); only line feeds end a line."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("bucket").cast("string").alias("bucket"), F.col("value").alias("line")))


def _object_key(path: F.Column, root: str) -> F.Column:
    """The part of an object's path below the folder that was read."""
    tail = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", root).lstrip("/")
    return F.regexp_replace(path, r"^.*?\Q" + tail + r"\E/", "")


def scan_landing_objects(spark, prefix: str, bucket: str | None = None) -> DataFrame:
    """Raw objects under a landing prefix (searched recursively) in the landing
    table's shape: bucket, object_key (path below the prefix), last_modified
    and body (UTF-8). Every file is read whole as one row; the suffix rule of
    `kept_lines` then decides which count. Spark's file listing skips empty
    files and names starting with '_' or '.', so those are never seen (an
    empty object would add nothing but its count in `compaction_stats`)."""
    root = prefix.rstrip("/")
    objects = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select("path", F.col("modificationTime").alias("last_modified"),
                       F.decode(F.col("content"), "UTF-8").alias("body")))
    name = F.lit(bucket) if bucket is not None else F.lit(root.rsplit("/", 1)[-1])
    return objects.select(name.alias("bucket"), _object_key(F.col("path"), root).alias("object_key"), "last_modified", "body")


def scan_json_lines(spark, prefix: str) -> DataFrame:
    """Every kept line of every '*.json' object under a prefix, recursively,
    unparsed: (object_key, line_no, line), as `kept_lines` gives them.

    Objects are read line by line and not whole, so one of many gigabytes is split over many
    tasks. Lines are numbered without moving them: a first pass counts those of each split, which
    gives a small table, and the second adds what stands before. A byte order mark at an object's
    start is no part of its first line."""
    root = prefix.rstrip("/")
    splits = ["path", "start"]
    # Ids rise by one from line to line within a split.
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{JSON_SUFFIX}").text(root)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")))
    kept = F.col("line").rlike(HAS_NON_WHITESPACE)
    counted = lines.groupBy(*splits).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"),
                                         F.min(F.when(kept, F.col("id"))).alias("first_kept"), F.max(F.when(kept, F.col("id"))).alias("last_kept"))
    whole = Window.partitionBy("path")
    before = F.sum("n").over(whole.orderBy("start")) - F.col("n")
    # What to add to an id for the line's place in its object.
    placed = counted.withColumn("shift", before - F.col("first_id"))
    bounds = placed.select(*splits, "shift", F.min(F.col("first_kept") + F.col("shift")).over(whole).alias("top"),
                           F.max(F.col("last_kept") + F.col("shift")).over(whole).alias("bottom"))
    place = F.col("id") + F.col("shift")
    line = F.when(place == F.col("top"), F.regexp_replace("line", rf"(?U)^{_WS}+", "")).otherwise(F.col("line"))
    line = F.when(place == F.col("bottom"), F.regexp_replace(line, rf"(?U){_WS}+$", "")).otherwise(line)
    # File paths come with escapes, in which a plus sign is itself.
    path = F.url_decode(F.regexp_replace("path", r"\+", "%2B"))
    return (lines.where(kept).join(broadcast_if_small(bounds), splits)
            .select(_object_key(path, root).alias("object_key"), (place - F.col("top")).cast("int").alias("line_no"), line.alias("line")))
