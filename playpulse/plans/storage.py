"""Date-partitioned Parquet tables: the stored enriched events and daily mart.

Writes replace whole dates (dynamic partition overwrite), so a rerun of the
same input leaves a table unchanged, and a lost executor only recomputes its
own tasks. Readers get columns back in the declared order.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.session import open_partitions

NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null partition value


def write_partitioned(df: DataFrame, path: str, column: str = "date", replace: str = "dates") -> None:
    """Write `df` as Parquet partitioned by `column`.

    replace='dates' overwrites only the partition values present in `df`
    (dynamic partition overwrite); replace='all' replaces the whole table;
    replace='none' adds the rows to what is stored.
    Rows are shuffled by `column` with a rebalance hint: adaptive execution
    splits a large partition value (a busy day holds hundreds of gigabytes at
    full scale) over as many writer tasks as its measured size needs and
    merges small ones, so neither one task writes a whole day nor a small
    day leaves a trail of tiny files.
    """
    if replace not in ("dates", "all", "none"):
        raise ValueError("replace must be 'dates', 'all' or 'none'")
    with open_partitions(df.sparkSession):
        (df.hint("rebalance", F.col(column)).write.mode("append" if replace == "none" else "overwrite")
         .option("partitionOverwriteMode", "dynamic" if replace == "dates" else "static")
         .partitionBy(column).parquet(path))


def write_by_date(df: DataFrame, path: str, replace: str = "dates") -> None:
    """Write `df` partitioned by its `date` column (see `write_partitioned`)."""
    write_partitioned(df, path, "date", replace)


_PLAIN_FOLDER_VALUE = re.compile(r"^[A-Za-z0-9_.-]+$")


def partition_folders(values) -> list[str] | None:
    """Folder names of partition values that Spark stores without escaping
    (dates, whole numbers, plain text), or None when any value needs escaping
    or is null."""
    folders = []
    for v in values:
        if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
            folders.append(v.isoformat())
        elif isinstance(v, int) and not isinstance(v, bool):
            folders.append(str(v))
        elif isinstance(v, str) and _PLAIN_FOLDER_VALUE.match(v):
            folders.append(v)
        else:
            return None
    return sorted(folders)


def clear_partitions(spark: SparkSession, path: str, column: str, folders: list[str],
                     data_schema: T.StructType) -> None:
    """Leave each listed partition of the table at `path` holding no rows.

    Each partition folder is overwritten with a zero-row file of the table's
    data columns: the same replacement a dynamic partition overwrite makes for
    a partition that receives rows, for one that receives none. Only the
    listed partitions change, so emptying a day never rewrites the table.
    """
    empty = spark.createDataFrame([], data_schema)
    for folder in folders:
        empty.write.mode("overwrite").parquet(f"{path}/{column}={folder}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table has at least one data file at `path`."""
    try:
        return len(spark.read.parquet(path).inputFiles()) > 0
    except AnalysisException:
        return False


def stored_dates(table: DataFrame, column: str = "date") -> set[str]:
    """The dates by which a table's files are stored, as their folders are named. No file is opened, so a date may have been left without rows."""
    folders = (file.rsplit("/", 2)[-2] for file in table.inputFiles())
    return {folder.removeprefix(f"{column}=") for folder in folders if folder.startswith(f"{column}=")}


def read_by_date(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A date-partitioned table read with a declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
