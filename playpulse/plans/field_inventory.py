"""Lists the fields that raw JSON records really carry, declared or not."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.plans.ingest import EVENTS_BUCKET, _LANDING_LINES
from playpulse.sources.landing import kept_lines
from playpulse.sources.tables import read_table

FIELDS = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in ("event_name", "path", "json_type")]))


class _Members(list):
    """The (key, value) pairs of one JSON object; unlike a dict it keeps a repeated key."""


def _json_type(value) -> str:
    if value is None:
        return "null"
    for kind, name in ((bool, "boolean"), (str, "string"), (_Members, "object"), (list, "array")):
        if isinstance(value, kind):
            return name
    return "number"


def _stored(text: str) -> str:
    """Text as UTF-8 can hold it: half of a surrogate pair becomes a question mark."""
    return text.encode("utf-8", "replace").decode("utf-8")


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def fields_of(line: str) -> list[dict]:
    """Distinct (event_name, path, json_type) of one record; none if the line can't be read."""
    try:
        # Numbers stay unread: only their kind counts, whatever their length.
        record = json.loads(line, object_pairs_hook=_Members, parse_int=float, parse_float=float, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return []
    if not isinstance(record, _Members):
        return []
    name = next((value for key, value in reversed(record) if key == "name"), None)
    name = _stored(name) if isinstance(name, str) else None
    found, open_objects = set(), [("", record)]
    while open_objects:
        prefix, members = open_objects.pop()
        for key, value in members:
            found.add((_stored(prefix + key), _json_type(value)))
            if isinstance(value, _Members):
                open_objects.append((f"{prefix}{key}.", value))
    return [{"event_name": name, "path": path, "json_type": kind} for path, kind in found]


@F.pandas_udf(FIELDS)
def _fields(lines: pd.Series) -> pd.Series:
    return lines.map(fields_of)


def landing_field_inventory(landing: DataFrame, events_bucket: str = EVENTS_BUCKET) -> DataFrame:
    """(bucket, event_name, path, json_type, records, first_seen, last_seen) of the kept landing lines.

    `path` joins the keys from the outside in by '.'; arrays aren't entered. A field that comes with
    several types has a row for each. event_name is the record's own name in the events bucket and
    null elsewhere. Lines that aren't one JSON object, and records nested too deeply for Python's
    parser (thousands of levels), are left out. No declared schema takes part, so new fields show.
    """
    lines = kept_lines(landing)
    # Marked as not repeatable, so that no filter makes Spark parse each line twice.
    found = lines.select("bucket", "last_modified", _fields.asNondeterministic()("line").alias("fields"))
    event = F.when(F.col("bucket") == events_bucket, F.col("event_name")).alias("event_name")
    return (found.select("bucket", "last_modified", F.inline("fields")).groupBy("bucket", event, "path", "json_type")
            .agg(F.count(F.lit(1)).alias("records"), F.min("last_modified").alias("first_seen"), F.max("last_modified").alias("last_seen")))


def landing_field_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_field_inventory(read_table(spark, tables_dir, "landing_files"))


# Reference SQL (DuckDB dialect) over the input tables.
LANDING_FIELD_INVENTORY_SQL = f"""
WITH RECURSIVE l AS (SELECT row_number() OVER () AS line_id, * FROM ({_LANDING_LINES}) WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
f AS (SELECT line_id, j.key AS path, j.value AS value, j.type AS kind FROM l, json_each(l.line) j
      UNION ALL SELECT line_id, f.path || '.' || j.key, j.value, j.type FROM f, json_each(f.value) j WHERE f.kind = 'OBJECT'),
d AS (SELECT DISTINCT line_id, path, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
                                     ELSE lower(kind) END AS json_type FROM f)
SELECT bucket, CASE WHEN bucket = '{EVENTS_BUCKET}' AND json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS event_name,
       path, d.json_type, COUNT(*) AS records, min(last_modified) AS first_seen, max(last_modified) AS last_seen
FROM d JOIN l USING (line_id) GROUP BY ALL
"""
