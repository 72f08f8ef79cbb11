"""Intermediate tables in the folder that the cluster shares for checkpoints."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playpulse.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path for one run's files in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a table in the shared checkpoint folder.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_package(spark: SparkSession) -> None:
    """Let workers on this machine import the package from where it was imported here.

    A cluster gets it installed or with `--py-files`; a path it lacks does no harm.
    """
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in paths.split(":"):
        spark.sparkContext.environment["PYTHONPATH"] = f"{paths}:{root}".strip(":")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    find_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
