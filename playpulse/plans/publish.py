"""Publishes the models in the catalog, so that any session on it can query them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playpulse.plans import analyses, mart
from playpulse.session import new_run_root
from playpulse.sources.tables import read_table

CATALOGUED = "relation_name string, kind string, row_count long"


def publish(df: DataFrame, name: str, path: str, kind: str = "view", partition_by: str | None = None) -> DataFrame:
    """Store `df` at `path`, a folder of this run, and let the catalog's relation `name` show it.

    kind='table' makes it a table over the stored files, kind='view' a view on them. An earlier
    view or table of that name is replaced; files of earlier runs stay where they are. A table
    whose files the catalog itself owns is not replaced, since that would delete them.
    """
    spark = df.sparkSession
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    old = spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None
    if old == "MANAGED":
        raise ValueError(f"{name} is a table whose files the catalog owns; drop or rename it first")
    if old is not None and (kind == "table" or old != "VIEW"):
        spark.sql(f"DROP {'VIEW' if old == 'VIEW' else 'TABLE'} `{name}`")
    if kind == "table":
        spark.catalog.createTable(name, path=path, source="parquet")
        if partition_by:
            spark.catalog.recoverPartitions(name)
    else:
        columns = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM parquet.`{path}`")
    return spark.table(name)


def publish_models(spark: SparkSession, tables_dir: str, month: str = "2024-01") -> DataFrame:
    """Build all eight models and publish each; returns (relation_name, kind, row_count)."""
    root = new_run_root(spark, "publish_models")
    raw = [read_table(spark, tables_dir, t) for t in ("app_events", "app_users", "activities")]
    metrics = mart.build_engagement_mart(*raw, f"{root}/build", publish_as=None)
    enriched = spark.read.schema(mart.ENRICHED).parquet(f"{root}/build/enriched_events").select(*mart.ENRICHED.fieldNames())
    models = {
        "stg_events": ("view", mart.stage_events(raw[0])),
        "stg_users": ("view", mart.stage_users(raw[1])),
        "stg_activities": ("view", mart.stage_activities(raw[2])),
        "q1_completion_rate": ("view", analyses.completion_rate_by_theme_job(spark, tables_dir)),
        "q2_price_tier_engagement": ("view", analyses.price_tier_engagement_job(spark, tables_dir)),
        "q3_subscription_impact": ("view", analyses.subscription_impact_job(spark, tables_dir, month)),
        "intermediate_activity_events_enriched": ("table", enriched),
        "activity_engagement_metrics": ("table", metrics),
    }
    rows = []
    for name, (kind, df) in models.items():
        shown = publish(df, name, f"{root}/models/{name}", kind, "date" if kind == "table" else None)
        rows.append((name, kind, shown.count()))
    return spark.createDataFrame(rows, CATALOGUED)
