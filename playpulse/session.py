"""Session settings and storage locations.

Everything that writes takes its target path as an argument. The helpers here
only derive default locations from the session's own settings, so on a cluster
they land in the shared warehouse and checkpoint folders the cluster names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are tuned for. All of them are session-scoped
# and can be set on an existing session.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "playpulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               # One machine lists a few thousand folders faster than a listing job starts.
               .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096"))
    for key, value in {**RECOMMENDED_SQL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)


ADAPTIVE_KEYS = [k for k in RECOMMENDED_SQL_CONF if k.startswith("spark.sql.adaptive.")]


def ensure_adaptive(spark: SparkSession) -> None:
    """Turn on adaptive execution and its skew-join splitting for this session.

    The build joins events to users on the account id, and one shared account
    can hold a large share of all events: adaptive execution measures the
    shuffle and splits that account's partition over several tasks.
    """
    for key in ADAPTIVE_KEYS:
        spark.conf.set(key, RECOMMENDED_SQL_CONF[key])


@contextmanager
def open_partitions(spark: SparkSession, files: int = 64) -> Iterator[None]:
    """While this lasts, a task that writes a partitioned table keeps up to `files` partitions open at once.

    By default a task first sorts all its rows by partition, and holds them for that. Rows that
    repeat shrink so well in a shuffle that a task may get many gigabytes of them.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(files))
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, shared storage on a cluster."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder the cluster names; set under the warehouse only when unset.

    The folder comes from the context's checkpoint directory or, failing that,
    from the session's `spark.checkpoint.dir` setting.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    fallback = f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the warehouse."""
    return f"{warehouse_root(spark)}/playpulse_runs/{job}/{uuid.uuid4().hex}"
