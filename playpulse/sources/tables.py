"""Reading the input tables and publishing results for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as Parquet at `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Publish a result under a name that SQL can query.

    kind='view' registers a temporary view over the plan (lazy); kind='table'
    writes the result to `path` as Parquet, replacing what was there, and
    registers a view over the stored files, so readers never recompute it;
    kind='catalog' stores it as the catalog's table `name`, replacing its rows, so
    that every session on the same catalog can query it.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind not in ("table", "catalog"):
        raise ValueError(f"unknown kind {kind!r}; use 'view', 'table' or 'catalog'")
    if kind == "table" and path is None:
        raise ValueError("kind='table' needs a path")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if kind == "catalog":
        (writer.option("path", path) if path else writer).format("parquet").saveAsTable(name)
        return df.sparkSession.table(name).select(*df.columns)
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path).select(*df.columns)
    stored.createOrReplaceTempView(name)
    return stored
