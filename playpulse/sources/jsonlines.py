"""Reading JSON lines with a declared schema, quarantining what cannot be read.

Each line is parsed once with `from_json` against the declared shape, so the
read never needs a schema-inference pass, and a bad line becomes a row with a
reason instead of failing the job. Callers split good rows from bad ones on
the `reason` column (null means good).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse import schemas
from playpulse.functions.expressions import lenient_double

CORRUPT = "_corrupt_record"
# A device time: date, space, time, optional fraction of a second.
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

PARSED_EVENT_COLUMNS = ["event_id", "name", "occurred_at", "user_id", "child_id", "activity_id", "source",
                        "duration_seconds", "completed_flag", "collection_id", "loading_time_seconds",
                        "device_brand", "os_name", "os_version", "app_version", "app_build", "object_key"]


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def is_one_object(line: Column) -> Column:
    """Whether a line is exactly one JSON object; the parser alone would take its first object and ignore what follows."""
    return F.coalesce(line.rlike(r"^\s*\{") & line.rlike(r"\}\s*$") & (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1), F.lit(False))


def parse_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Add a struct column `j` holding the line parsed with `schema`, null when the
    line is not exactly one JSON object; one that the schema can't hold leaves
    `j._corrupt_record` set."""
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
    line = F.col(line_col)
    return lines.withColumn("j", F.when(is_one_object(line), F.from_json(line, _with_corrupt(schema), opts)))


def _time_ok(text: Column) -> Column:
    return text.rlike(TIME_TEXT) & text.try_cast("timestamp_ntz").isNotNull()


def _flag(text: Column) -> Column:
    return F.when(F.lower(text) == "true", F.lit(True)).when(F.lower(text) == "false", F.lit(False))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Event lines to typed rows plus `reason` (null for a good line) and the raw `line`.

    Good: one JSON object, occurred_at a valid 'yyyy-MM-dd HH:mm:ss[.fraction]'
    time, data.completed true, false, null or absent. Durations and loading
    times that are not numbers become null. Text keeps its exact characters.
    """
    p = parse_lines(lines, schemas.APP_EVENTS)
    occurred, completed = F.col("j.occurred_at"), F.col("j.data.completed")
    reason = (F.when(F.col(f"j.{CORRUPT}").isNotNull() | F.col("j").isNull(), F.lit("malformed_json"))
              .when(occurred.isNull() | ~_time_ok(occurred), F.lit("bad_occurred_at"))
              .when(completed.isNotNull() & _flag(completed).isNull(), F.lit("bad_completed")))
    return p.select(
        F.col("j.event_id").alias("event_id"), F.col("j.name").alias("name"),
        F.when(reason.isNull(), occurred.try_cast("timestamp_ntz")).alias("occurred_at"),
        F.col("j.user_id").alias("user_id"), F.col("j.child_id").alias("child_id"),
        F.col("j.data.activity_id").alias("activity_id"), F.col("j.data.source").alias("source"),
        lenient_double(F.col("j.data.duration")).alias("duration_seconds"),
        _flag(completed).alias("completed_flag"),
        F.col("j.data.collection_id").alias("collection_id"),
        lenient_double(F.col("j.data.loading_time")).alias("loading_time_seconds"),
        F.col("j.context.device.brand").alias("device_brand"), F.col("j.context.os.name").alias("os_name"),
        F.col("j.context.os.version").alias("os_version"), F.col("j.context.app.version").alias("app_version"),
        F.col("j.context.app.build").alias("app_build"),
        *[c for c in ("object_key", "last_modified", "line_no") if c in lines.columns],
        "line", reason.alias("reason"))


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """User lines in the app_users shape plus `reason`; lifecycle times that do
    not parse make the line bad, so staging never fails on them."""
    p = parse_lines(lines, schemas.APP_USERS)
    times = ["registration_at", "trial_start_at", "trial_end_at", "subscription_start_at", "subscription_expire_at"]
    bad_time = F.lit(False)
    for t in times:
        c = F.col(f"j.{t}")
        bad_time = bad_time | (c.isNotNull() & c.try_cast("timestamp_ntz").isNull())
    reason = (F.when(F.col(f"j.{CORRUPT}").isNotNull() | F.col("j").isNull(), F.lit("malformed_json"))
              .when(F.col("j.user_id").isNull(), F.lit("missing_user_id"))
              .when(bad_time, F.lit("bad_timestamp")))
    return p.select(*[F.col(f"j.{f}").alias(f) for f in schemas.APP_USERS.fieldNames()],
                    *[c for c in ("object_key", "last_modified", "line_no") if c in lines.columns], "line", reason.alias("reason"))


def parse_activity_lines(lines: DataFrame) -> DataFrame:
    """Activity lines in the activities shape plus `reason`."""
    p = parse_lines(lines, schemas.ACTIVITIES)
    reason = (F.when(F.col(f"j.{CORRUPT}").isNotNull() | F.col("j").isNull(), F.lit("malformed_json"))
              .when(F.col("j.activity_id").isNull(), F.lit("missing_activity_id")))
    return p.select(*[F.col(f"j.{f}").alias(f) for f in schemas.ACTIVITIES.fieldNames()],
                    *[c for c in ("object_key", "last_modified", "line_no") if c in lines.columns], "line", reason.alias("reason"))


def good(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that parsed, restricted to `columns`."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def bad(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: where the line came from, the line and why it was rejected."""
    keep = [c for c in ("object_key", "line_no") if c in parsed.columns]
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
