"""Ingestion: landing objects to bronze lines to parsed, validated rows.

Bad lines never fail a run: each parse writes its rows once, partitioned by
status, so good rows and the quarantine are two pruned reads of one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse import schemas
from playpulse.session import new_run_root, open_partitions
from playpulse.sources import jsonlines
from playpulse.sources.files import land_raw_json, load_csv_seed, read_json_lines
from playpulse.sources.landing import compact_landing_objects, compaction_stats, kept_lines
from playpulse.sources.tables import read_table

EVENTS_BUCKET, USERS_BUCKET, ACTIVITIES_BUCKET = "raw-events", "raw-users", "raw-activities"


def store_parsed(parsed: DataFrame, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write parsed rows once under `path`, partitioned by status ('good'/'bad').

    Returns (all rows, good rows, quarantine rows) read back from storage, and
    the quarantine keeps where each bad line came from and why.
    """
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    with open_partitions(parsed.sparkSession):
        parsed.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)
    schema = T.StructType(parsed.schema.fields + [T.StructField("status", T.StringType())])
    stored = parsed.sparkSession.read.schema(schema).parquet(path)
    return (stored, stored.where(F.col("status") == "good").drop("status"),
            stored.where(F.col("status") == "bad").drop("status"))


def parse_counts(stored: DataFrame) -> DataFrame:
    """Counts of good and bad lines of one parse."""
    return stored.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def parse_landing_events(landing: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse the raw-events bucket's kept lines with the declared event shape.

    Returns (good rows in the parsed-event columns, quarantine, counts); the
    quarantine holds object_key, line and reason of every bad line.
    """
    lines = kept_lines(landing.where(F.col("bucket") == EVENTS_BUCKET))
    stored, good, quarantine = store_parsed(jsonlines.parse_event_lines(lines), f"{out_root}/parsed_events")
    return (good.select(*jsonlines.PARSED_EVENT_COLUMNS),
            jsonlines.bad(quarantine), parse_counts(stored))


LINE_PARSERS = {EVENTS_BUCKET: jsonlines.parse_event_lines, USERS_BUCKET: jsonlines.parse_user_lines,
                ACTIVITIES_BUCKET: jsonlines.parse_activity_lines}


def quarantine_summary(landing: DataFrame) -> DataFrame:
    """Per bucket and reason: how many landing lines parsing set aside, and
    from how many objects.

    Each bucket's kept lines are parsed with that bucket's declared shape, as
    the build parses them; only the rejected lines are counted, by a grouped
    count that reduces inside each task before the shuffle. Buckets without a
    parser, and buckets with no bad line, give no rows.
    """
    rejected = [jsonlines.bad(parse(kept_lines(landing.where(F.col("bucket") == F.lit(bucket)))))
                .select(F.lit(bucket).alias("bucket"), "object_key", "reason")
                for bucket, parse in LINE_PARSERS.items()]
    union = rejected[0]
    for part in rejected[1:]:
        union = union.unionByName(part)
    return (union.groupBy("bucket", "reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("object_key").alias("objects"))
            .orderBy("bucket", "reason"))


def compact_landing_objects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_root(spark, "compact_landing_objects")
    return compact_landing_objects(read_table(spark, tables_dir, "landing_files"),
                                   f"{root}/bronze", f"{root}/bronze_mirror")


def compaction_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compaction_stats(read_table(spark, tables_dir, "landing_files"))


def parse_landing_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _, _ = parse_landing_events(read_table(spark, tables_dir, "landing_files"),
                                      new_run_root(spark, "parse_landing_events"))
    return good


def quarantine_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_summary(read_table(spark, tables_dir, "landing_files"))


def land_raw_json_job(spark: SparkSession, tables_dir: str, files: int = 8) -> DataFrame:
    """Export app_users as raw JSON lines and read the export back."""
    path = f"{new_run_root(spark, 'land_raw_json')}/landing/{USERS_BUCKET}"
    land_raw_json(read_table(spark, tables_dir, "app_users"), path, files)
    return read_json_lines(spark, path, schemas.APP_USERS)


def load_seeds(spark: SparkSession, subscriptions_path: str, catalog_path: str) -> tuple[DataFrame, DataFrame]:
    """The subscriptions and content catalog seeds, with declared types."""
    return (load_csv_seed(spark, subscriptions_path, schemas.SUBSCRIPTIONS),
            load_csv_seed(spark, catalog_path, schemas.CONTENT_CATALOG))


# Reference SQL (DuckDB dialect) over the input tables.
_KEPT_LINES = r"""
WITH objs AS (SELECT bucket, object_key, regexp_replace(body, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS b
              FROM landing_files WHERE suffix(object_key, '.json')),
pieces AS (SELECT bucket, object_key, unnest(string_split(b, chr(10))) AS line FROM objs)
SELECT bucket, object_key, line FROM pieces WHERE regexp_matches(line, '[^\s\x1c-\x1f]')
"""
COMPACT_LANDING_OBJECTS_SQL = f"SELECT bucket, line FROM ({_KEPT_LINES})"
COMPACTION_STATS_SQL = f"""
WITH o AS (SELECT bucket, COUNT(*) AS source_files,
                  coalesce(SUM(CASE WHEN suffix(object_key, '.json') THEN octet_length(encode(body)) END), 0)
                    AS source_bytes
           FROM landing_files GROUP BY 1),
l AS (SELECT bucket, COUNT(*) AS records, SUM(octet_length(encode(line))) AS line_bytes
      FROM ({_KEPT_LINES}) GROUP BY 1),
j AS (SELECT o.bucket, o.source_files, coalesce(l.records, 0) AS records, o.source_bytes,
             coalesce(l.line_bytes, 0) + greatest(coalesce(l.records, 0) - 1, 0) AS output_bytes
      FROM o LEFT JOIN l ON o.bucket = l.bucket)
SELECT bucket, CAST(source_files AS BIGINT) AS source_files, CAST(records AS BIGINT) AS records,
       CAST(source_bytes AS BIGINT) AS source_bytes, CAST(output_bytes AS BIGINT) AS output_bytes,
       CASE WHEN source_bytes = 0 THEN NULL
            ELSE CAST((((source_bytes - output_bytes) * 100) * 20 + source_bytes) // (2 * source_bytes) AS DOUBLE) / 10
       END AS compression_ratio
FROM j
"""

_LANDING_LINES = r"""
WITH objs AS (SELECT bucket, object_key, last_modified,
                     string_split(regexp_replace(body, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g'), chr(10)) AS arr
              FROM landing_files WHERE suffix(object_key, '.json')),
pieces AS (SELECT bucket, object_key, last_modified, unnest(arr) AS line,
                  generate_subscripts(arr, 1) - 1 AS line_no FROM objs)
SELECT * FROM pieces WHERE regexp_matches(line, '[^\s\x1c-\x1f]')
"""


def landing_lines_sql(bucket: str) -> str:
    """Reference SQL: kept lines of one landing bucket with their object and position."""
    return f"SELECT * FROM ({_LANDING_LINES}) WHERE bucket = '{bucket}'"


def _j(path: str) -> str:
    return f"json_extract_string(line, '$.{path}')"


PARSED_EVENTS_ALL_SQL = rf"""
WITH l AS ({landing_lines_sql(EVENTS_BUCKET)}),
v AS (SELECT *, json_valid(line) AND json_type(line) = 'OBJECT' AS is_obj FROM l),
f AS (SELECT *, CASE WHEN is_obj THEN {_j("occurred_at")} END AS occ,
             CASE WHEN is_obj THEN lower({_j("data.completed")}) END AS comp FROM v)
SELECT {_j("event_id")} AS event_id, {_j("name")} AS name, TRY_CAST(occ AS TIMESTAMP) AS occurred_at,
       {_j("user_id")} AS user_id, {_j("child_id")} AS child_id, {_j("data.activity_id")} AS activity_id,
       {_j("data.source")} AS source, TRY_CAST({_j("data.duration")} AS DOUBLE) AS duration_seconds,
       CASE comp WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS completed_flag,
       {_j("data.collection_id")} AS collection_id,
       TRY_CAST({_j("data.loading_time")} AS DOUBLE) AS loading_time_seconds,
       {_j("context.device.brand")} AS device_brand, {_j("context.os.name")} AS os_name,
       {_j("context.os.version")} AS os_version, {_j("context.app.version")} AS app_version,
       {_j("context.app.build")} AS app_build, object_key, last_modified, line_no,
       is_obj AND occ IS NOT NULL AND regexp_full_match(occ, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?')
         AND TRY_CAST(occ AS TIMESTAMP) IS NOT NULL AND (comp IS NULL OR comp IN ('true', 'false')) AS is_good
FROM f
"""
PARSE_LANDING_EVENTS_SQL = (
    "SELECT event_id, name, occurred_at, user_id, child_id, activity_id, source, duration_seconds, completed_flag, "
    "collection_id, loading_time_seconds, device_brand, os_name, os_version, app_version, app_build, object_key "
    f"FROM ({PARSED_EVENTS_ALL_SQL}) WHERE is_good")
LANDING_USERS_SQL = f"""
WITH l AS ({landing_lines_sql(USERS_BUCKET)}),
v AS (SELECT * FROM l WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT {_j("user_id")} AS user_id, {_j("country_code")} AS country_code,
       CAST({_j("registration_at")} AS TIMESTAMP) AS registration_at,
       CAST({_j("trial_start_at")} AS TIMESTAMP) AS trial_start_at,
       CAST({_j("trial_end_at")} AS TIMESTAMP) AS trial_end_at,
       CAST({_j("subscription_start_at")} AS TIMESTAMP) AS subscription_start_at,
       CAST({_j("subscription_expire_at")} AS TIMESTAMP) AS subscription_expire_at
FROM v WHERE {_j("user_id")} IS NOT NULL
"""
LANDING_ACTIVITIES_SQL = f"""
WITH l AS ({landing_lines_sql(ACTIVITIES_BUCKET)}),
v AS (SELECT * FROM l WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT {_j("activity_id")} AS activity_id, {_j("name")} AS activity_name, {_j("type")} AS activity_type,
       {_j("subtype")} AS activity_subtype
FROM v WHERE {_j("activity_id")} IS NOT NULL
"""

_USER_TIMES = ("registration_at", "trial_start_at", "trial_end_at", "subscription_start_at", "subscription_expire_at")
QUARANTINE_SUMMARY_SQL = rf"""
WITH ev_v AS MATERIALIZED (SELECT object_key, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
                           FROM ({landing_lines_sql(EVENTS_BUCKET)})),
ev_f AS MATERIALIZED (SELECT object_key, is_obj, CASE WHEN is_obj THEN {_j("occurred_at")} END AS occ,
                             CASE WHEN is_obj THEN lower({_j("data.completed")}) END AS comp FROM ev_v),
ev AS (
  SELECT 'raw-events' AS bucket, object_key,
         CASE WHEN NOT is_obj THEN 'malformed_json'
              WHEN occ IS NULL OR NOT regexp_full_match(occ, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?')
                   OR TRY_CAST(occ AS TIMESTAMP) IS NULL THEN 'bad_occurred_at'
              WHEN comp IS NOT NULL AND comp NOT IN ('true', 'false') THEN 'bad_completed' END AS reason
  FROM ev_f),
us_v AS MATERIALIZED (SELECT object_key, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
                      FROM ({landing_lines_sql(USERS_BUCKET)})),
us_f AS MATERIALIZED (SELECT object_key, is_obj, CASE WHEN is_obj THEN {_j("user_id")} END AS uid,
                             {", ".join(f"CASE WHEN is_obj THEN {_j(t)} END AS {t}" for t in _USER_TIMES)}
                      FROM us_v),
us AS (
  SELECT 'raw-users' AS bucket, object_key,
         CASE WHEN NOT is_obj THEN 'malformed_json'
              WHEN uid IS NULL THEN 'missing_user_id'
              WHEN {" OR ".join(f"({t} IS NOT NULL AND TRY_CAST({t} AS TIMESTAMP) IS NULL)" for t in _USER_TIMES)}
                THEN 'bad_timestamp' END AS reason
  FROM us_f),
ac_v AS MATERIALIZED (SELECT object_key, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
                      FROM ({landing_lines_sql(ACTIVITIES_BUCKET)})),
ac_f AS MATERIALIZED (SELECT object_key, is_obj, CASE WHEN is_obj THEN {_j("activity_id")} END AS aid FROM ac_v),
ac AS (
  SELECT 'raw-activities' AS bucket, object_key,
         CASE WHEN NOT is_obj THEN 'malformed_json' WHEN aid IS NULL THEN 'missing_activity_id' END AS reason
  FROM ac_f),
bad AS (SELECT * FROM ev UNION ALL SELECT * FROM us UNION ALL SELECT * FROM ac)
SELECT bucket, reason, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT object_key) AS BIGINT) AS objects
FROM bad WHERE reason IS NOT NULL GROUP BY bucket, reason ORDER BY bucket, reason
"""
