"""Account records over time: their history, corrections that follow from it, erasure and daily status counts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.operators.enrich import enrich_events, subscription_status
from playpulse.operators.joins import broadcast_if_small
from playpulse.operators.reshape import date_spine
from playpulse.operators.staging import USER_TIME_COLUMNS, stage_activities, stage_parsed_events, stage_users
from playpulse.plans.dated_table import DatedTable, date_names
from playpulse.plans.ingest import (ACTIVITIES_BUCKET, EVENTS_BUCKET, PARSED_EVENTS_ALL_SQL, USERS_BUCKET, landing_lines_sql,
                                    store_parsed)
from playpulse.plans.mart import STAGED_USERS_SQL, daily_engagement
from playpulse.schemas import APP_USERS, ENRICHED, MART, S
from playpulse.session import ensure_adaptive, new_run_root
from playpulse.sources import jsonlines
from playpulse.sources.landing import kept_lines
from playpulse.sources.tables import read_table

RECORD = ["country_code", *USER_TIME_COLUMNS]
_NTZ = T.TimestampNTZType()
#: One exported account record: its content, when its object landed, and where it stands in which object.
EXPORTED = T.StructType([T.StructField("user_id", S), T.StructField("country_code", S), *[T.StructField(c, _NTZ) for c in USER_TIME_COLUMNS],
                         T.StructField("last_modified", _NTZ), T.StructField("object_key", S), T.StructField("line_no", T.IntegerType()),
                         T.StructField("date", T.DateType())])
STATUSES = ["free", "trial", "subscribed", "lapsed"]


def record_versions(records: DataFrame) -> DataFrame:
    """(user_id, record, valid_from, valid_to): one row per version of each account's record.

    Of an account's records that landed at the same moment the last one counts (by object key,
    then line). A version starts where a record differs from the one before, null equal to null.
    """
    last = F.max_by(F.struct(*RECORD), F.struct("object_key", "line_no")).alias("record")
    exported = records.where("user_id IS NOT NULL").groupBy("user_id", F.col("last_modified").alias("valid_from")).agg(last)
    in_order = Window.partitionBy("user_id").orderBy("valid_from")
    before = F.lag("record").over(in_order)
    return (exported.withColumn("same", before.isNotNull() & before.eqNullSafe(F.col("record"))).where(~F.col("same"))
            .withColumn("valid_to", F.lead("valid_from").over(in_order))
            .select("user_id", "record.*", "valid_from", "valid_to"))


def extend_user_history(landing: DataFrame, root: str) -> DataFrame:
    """Add the account exports in `landing` to the history stored under `root`, and return the whole history; see `add_user_lines`."""
    return add_user_lines(kept_lines(landing.where(F.col("bucket") == USERS_BUCKET)), root)


def add_user_lines(exported: DataFrame, root: str) -> DataFrame:
    """Add exported account records, as lines of landing objects, to the history stored under `root`.

    Records are stored once per object, so an object that is processed again replaces its own
    and changes nothing, and exports may arrive in any order. Lines that are no account record,
    or hold a time in another form, go to the quarantine with their object's key.
    """
    spark = exported.sparkSession
    lines = jsonlines.parse_user_lines(exported)
    odd_time = F.exists(F.array(*USER_TIME_COLUMNS), lambda t: t.isNotNull() & ~t.rlike(jsonlines.TIME_TEXT))
    lines = lines.withColumn("reason", F.coalesce("reason", F.when(odd_time, F.lit("bad_timestamp"))))
    # Each batch has a folder of its own, so the quarantine of earlier ones stays.
    _, good, _ = store_parsed(lines, f"{root}/user_exports/{uuid.uuid4().hex}")
    staged = stage_users(good.select(*APP_USERS.fieldNames(), "last_modified", "object_key", "line_no"), carry=("last_modified", "object_key", "line_no"))
    records = DatedTable(spark, f"{root}/user_records", EXPORTED)
    records.upsert(staged.withColumn("last_modified", F.col("last_modified").cast("timestamp_ntz")).withColumn("date", F.to_date("last_modified")),
                   ["object_key"], same_date=True)
    history = record_versions(records.read())
    stored = DatedTable(spark, f"{root}/user_history", T.StructType([*history.schema.fields, T.StructField("date", T.DateType())]))
    stored.replace(history.withColumn("date", F.to_date("valid_from")))
    return stored.read().drop("date")


def restate_changed_accounts(enriched: DatedTable, mart: DatedTable, users: DataFrame, changes_path: str) -> DataFrame:
    """Correct stored events whose country or subscription status no longer follows from the account's record.

    `users` holds one current record per account; events of other accounts stay as they are.
    Only dates with a changed event are rewritten, in the events and in the mart. The changes
    are written to `changes_path` and returned: event_id, user_id, date, and both values
    before and after.
    """
    spark = users.sparkSession
    ensure_adaptive(spark)
    now = users.select(F.col("user_id").alias("__user"), F.col("country_code").alias("country_after"),
                       *[F.col(c).alias(f"__{c}") for c in USER_TIME_COLUMNS[1:]])
    status = subscription_status(F.col("occurred_at"), *[F.col(f"__{c}") for c in USER_TIME_COLUMNS[1:]])
    changed = ~F.col("country_code").eqNullSafe(F.col("country_after")) | (F.col("subscription_status") != F.col("status_after"))

    def restated(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(now, F.col("user_id") == F.col("__user"), how).withColumn("status_after", status)

    (restated(enriched.read(), "inner").where(changed)
     .select("event_id", "user_id", "date", F.col("country_code").alias("country_before"), "country_after",
             F.col("subscription_status").alias("status_before"), "status_after").write.parquet(changes_path))
    changes = spark.read.parquet(changes_path)
    dates = date_names(changes)
    if dates:
        known = F.col("__user").isNotNull()
        corrected = (restated(enriched.read(dates=dates), "left")
                     .withColumn("country_code", F.when(known, F.col("country_after")).otherwise(F.col("country_code")))
                     .withColumn("subscription_status", F.when(known, F.col("status_after")).otherwise(F.col("subscription_status"))))
        # The mart first: a run that stops in between finds the same changes again.
        mart.replace(daily_engagement(corrected), dates)
        enriched.replace(corrected, dates)
    return changes


def latest_activities(lines: DataFrame) -> DataFrame:
    """Staged activities from exported lines, the last record of each."""
    content = jsonlines.parse_activity_lines(lines).where("reason IS NULL")
    latest = F.max_by(F.struct("name", "type", "subtype"), F.struct("last_modified", "object_key", "line_no"))
    return stage_activities(content.groupBy("activity_id").agg(latest.alias("a")).select("activity_id", "a.*"))


def events_as_landed(landing: DataFrame, history: DataFrame) -> DataFrame:
    """Enriched exit events with the country and status that followed from the account's record when each event landed."""
    lines = kept_lines(landing.where(F.col("bucket") == EVENTS_BUCKET))
    events = stage_parsed_events(jsonlines.parse_event_lines(lines).where("reason IS NULL"), carry=("last_modified",))
    activities = latest_activities(kept_lines(landing.where(F.col("bucket") == ACTIVITIES_BUCKET)))
    # An account has few versions, so they travel as one list and a busy account's events are never multiplied.
    versions = history.groupBy("user_id").agg(F.collect_list(F.struct("valid_from", "valid_to", *RECORD)).alias("versions"))
    landed = F.col("last_modified").cast("timestamp_ntz")
    valid = F.filter("versions", lambda v: (v["valid_from"] <= landed) & (v["valid_to"].isNull() | (v["valid_to"] > landed)))
    enriched = enrich_events(events, _no_records(history), activities, carry=("last_modified",))
    found = enriched.join(versions.withColumnRenamed("user_id", "__user"), F.col("user_id") == F.col("__user"), "left").withColumn("v", F.get(valid, F.lit(0)))
    return (found.withColumn("country_code", F.col("v.country_code"))
            .withColumn("subscription_status", subscription_status(F.col("occurred_at"), *[F.col(f"v.{c}") for c in USER_TIME_COLUMNS[1:]]))
            .select(*ENRICHED.fieldNames()))


def _no_records(history: DataFrame) -> DataFrame:
    return history.select("user_id", *RECORD).limit(0)


def erase_accounts(accounts: DataFrame, events: DatedTable, mart: DatedTable, others: dict[str, DatedTable], audit_path: str) -> DataFrame:
    """Remove the listed accounts from the stored enriched events, the mart and other stored tables; returns the mart.

    Only dates on which a listed account has a row are rewritten; ids are compared as exact
    text. How many rows each table lost is added at `audit_path`, without account ids. A run
    that stopped is completed by running it again. Earlier versions of the tables still hold
    the erased rows until their files are removed.
    """
    spark = accounts.sparkSession
    # Each table is searched and rewritten with the list, so it is worked out once. It waits on disk, where it takes no memory from the joins.
    ids = accounts.where("user_id IS NOT NULL").select(F.col("user_id").alias("__user")).distinct().persist(StorageLevel.DISK_ONLY)
    try:
        listed = broadcast_if_small(ids)
        erased = F.col("user_id") == F.col("__user")
        lost = []
        # The enriched events last, as the mart's dates are found through them.
        for name, table in [*others.items(), ("enriched_events", events)]:
            per_date = table.read().join(listed, erased, "left_semi").groupBy("date").agg(F.count(F.lit(1)).alias("n"))
            found = per_date.select(F.col("date"), "n").collect()  # one row a stored date
            dates = date_names(spark.createDataFrame(found, per_date.schema)) if found else set()
            lost.append((name, sum(r["n"] for r in found)))
            if dates:
                kept = table.read(dates=dates).join(listed, erased, "left_anti")
                if table is events:
                    mart.replace(daily_engagement(kept), dates)
                table.replace(kept, dates, by_date=True)
    finally:
        ids.unpersist()
    (spark.createDataFrame(lost, "table_name string, rows_erased long").withColumn("erased_at", F.localtimestamp())
     .coalesce(1).write.mode("append").parquet(audit_path))
    return mart.read()


def accounts_by_status_daily(users: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """(date, subscription_status, accounts): registered accounts under each status at the end of each day.

    `users` are staged users. An account whose repeated records give different statuses counts
    once under each. Statuses change on few days of an account's life, so each gives a handful
    of changes, which are summed per day: no account is repeated for every day.
    """
    spark = users.sparkSession
    day_end = lambda day: F.timestamp_add("MICROSECOND", F.lit(-1), F.date_add(day, 1).cast("timestamp_ntz"))
    first, after = F.lit(from_date).cast("date"), F.date_add(F.lit(to_date).cast("date"), 1)
    # Days from which a comparison with the end of the day turns out differently.
    starts = [F.to_date(c) for c in ("registration_at", "trial_start_at", "subscription_start_at")]
    ends = [F.when(F.col(c) < day_end(F.to_date(c)), F.to_date(c)).otherwise(F.date_add(F.to_date(c), 1)) for c in ("trial_end_at", "subscription_expire_at")]
    turns = F.array_sort(F.array_distinct(F.filter(F.array(first, *starts, *ends), lambda d: (d >= first) & (d < after))))
    spans = F.transform(turns, lambda d, i: F.struct(d.alias("start"), F.coalesce(F.get(turns, i + 1), after).alias("end")))
    rows = (users.where(F.col("user_id").isNotNull()).distinct().select("*", F.explode(spans).alias("span")).select("*", "span.*")
            .where(F.col("registration_at") <= day_end(F.col("start"))))
    rows = rows.select("user_id", "start", "end", subscription_status(day_end(F.col("start")), *[F.col(c) for c in USER_TIME_COLUMNS[1:]])
                       .alias("subscription_status"))
    # Spans of repeated records that overlap count once.
    own = Window.partitionBy("user_id", "subscription_status").orderBy("start", "end")
    reached = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("start", F.greatest("start", F.coalesce(reached, F.col("start")))).where("start < end")
    changes = rows.select("subscription_status", F.explode(F.array(F.struct(F.col("start").alias("date"), F.lit(1).alias("n")),
                                                                   F.struct(F.col("end").alias("date"), F.lit(-1).alias("n")))).alias("c"))
    daily = changes.groupBy("subscription_status", "c.date").agg(F.sum("c.n").alias("n"))
    calendar = (date_spine(spark, "day", from_date, spark.range(1).select(after.cast("string")).first()[0])
                .select(F.col("date_day").alias("date"), F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("subscription_status")))
    so_far = Window.partitionBy("subscription_status").orderBy("date")
    return (calendar.join(daily, ["date", "subscription_status"], "left")
            .select("date", "subscription_status", F.sum(F.coalesce("n", F.lit(0))).over(so_far).cast("long").alias("accounts")))


def user_record_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extend_user_history(read_table(spark, tables_dir, "landing_files"), new_run_root(spark, "user_record_history"))


def restate_changed_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all landed events as they were classified on arrival, then correct them by the current account records."""
    landing, root = read_table(spark, tables_dir, "landing_files"), new_run_root(spark, "restate_changed_accounts")
    history = extend_user_history(landing, root)
    enriched, mart = DatedTable(spark, f"{root}/enriched_events", ENRICHED), DatedTable(spark, f"{root}/engagement_mart", MART)
    enriched.replace(events_as_landed(landing, history))
    mart.replace(daily_engagement(enriched.read()))
    return restate_changed_accounts(enriched, mart, history.where("valid_to IS NULL"), f"{root}/restated_events")


def accounts_by_status_daily_job(spark: SparkSession, tables_dir: str, from_date: str = "2023-10-01", to_date: str = "2024-03-31") -> DataFrame:
    return accounts_by_status_daily(stage_users(read_table(spark, tables_dir, "app_users")), from_date, to_date)


# Reference SQL (DuckDB dialect) over the input tables.
_STATUS_SQL = """CASE WHEN {t} BETWEEN {v}subscription_start_at AND {v}subscription_expire_at THEN 'subscribed'
  WHEN {t} BETWEEN {v}trial_start_at AND {v}trial_end_at THEN 'trial'
  WHEN {t} < {v}trial_start_at OR {v}trial_start_at IS NULL THEN 'free' ELSE 'lapsed' END"""
_TIME_SQL = r"regexp_full_match({0}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?')"
_READ_RECORD = "CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_extract_string(line, '$.{0}') END AS {0}"
USER_RECORD_HISTORY_SQL = f"""
WITH r AS MATERIALIZED (SELECT last_modified AS landed, object_key, line_no, {", ".join(_READ_RECORD.format(c) for c in ("user_id", *RECORD))}
           FROM ({landing_lines_sql(USERS_BUCKET)})),
ok AS (SELECT * FROM r WHERE user_id IS NOT NULL AND {" AND ".join(f"({c} IS NULL OR {_TIME_SQL.format(c)})" for c in USER_TIME_COLUMNS)}),
last AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY user_id, landed ORDER BY object_key DESC, line_no DESC) = 1),
typed AS (SELECT user_id, landed, country_code, {", ".join(f"CAST({c} AS TIMESTAMP) AS {c}" for c in USER_TIME_COLUMNS)} FROM last),
new AS (SELECT * FROM typed WINDOW w AS (PARTITION BY user_id ORDER BY landed)
        QUALIFY lag(landed) OVER w IS NULL OR {" OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in RECORD)})
SELECT user_id, {", ".join(RECORD)}, landed AS valid_from, lead(landed) OVER (PARTITION BY user_id ORDER BY landed) AS valid_to FROM new
"""
RESTATE_CHANGED_ACCOUNTS_SQL = f"""
WITH h AS MATERIALIZED ({USER_RECORD_HISTORY_SQL}),
e AS (SELECT event_id, user_id, occurred_at, last_modified AS landed FROM ({PARSED_EVENTS_ALL_SQL}) WHERE is_good AND name = 'activity_exit'),
c AS (SELECT e.event_id, e.user_id, CAST(e.occurred_at AS DATE) AS date, b.country_code AS country_before, n.country_code AS country_after,
             {_STATUS_SQL.format(t="e.occurred_at", v="b.")} AS status_before, {_STATUS_SQL.format(t="e.occurred_at", v="n.")} AS status_after
      FROM e JOIN h n ON n.user_id = e.user_id AND n.valid_to IS NULL
      LEFT JOIN h b ON b.user_id = e.user_id AND b.valid_from <= e.landed AND (b.valid_to IS NULL OR b.valid_to > e.landed))
SELECT * FROM c WHERE country_before IS DISTINCT FROM country_after OR status_before <> status_after
"""
ACCOUNTS_BY_STATUS_DAILY_SQL = f"""
WITH u AS ({STAGED_USERS_SQL}), d AS (SELECT CAST(unnest(generate_series(DATE '2023-10-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS date),
s AS (SELECT d.date, u.user_id, {_STATUS_SQL.format(t="date + INTERVAL '1 day' - INTERVAL '1 microsecond'", v="u.")} AS status
      FROM d JOIN u ON u.registration_at <= date + INTERVAL '1 day' - INTERVAL '1 microsecond')
SELECT d.date, k.status AS subscription_status, COUNT(DISTINCT s.user_id) AS accounts
FROM d CROSS JOIN (SELECT unnest({STATUSES}) AS status) k LEFT JOIN s ON s.date = d.date AND s.status = k.status GROUP BY 1, 2
"""
