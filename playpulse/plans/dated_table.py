"""Tables stored by date in versions, behind a log whose last entry counts.

A change writes the dates it touches into a folder of its own and then adds one
small file to the log: which folder holds which date from now on. Readers follow
the log's last entry, so a run that stops before that file is complete leaves the
table as it was, dates that a change doesn't touch keep their files, and any
earlier version can be read or made the current one again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.operators.joins import broadcast_if_small
from playpulse.plans.storage import NO_DATE, stored_dates, table_exists
from playpulse.session import open_partitions

LOG = "version long, restores long, date string, folder string"


class DatedTable:
    """A table with a `date` column under one path. It has one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _log(self) -> DataFrame:
        if not table_exists(self.spark, f"{self.path}/log"):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log")

    def versions(self) -> list[int]:
        """Numbers of all complete versions, oldest first."""
        return sorted(r[0] for r in self._log().select("version").distinct().collect())

    def _folders(self, version: int | None = None) -> dict[str, str]:
        """The folder that holds each date; there is one entry a stored date."""
        log = self._log()
        if version is None:
            version = log.agg(F.max("version")).first()[0]
        elif version not in self.versions():
            raise ValueError(f"{self.path} has no version {version}")
        return {r["date"]: r["folder"] for r in log.where((F.col("version") == F.lit(version)) & F.col("date").isNotNull()).collect()}

    def read(self, version: int | None = None, dates: set[str] | None = None) -> DataFrame:
        """All rows, or those of some dates, of the current or an earlier version."""
        paths = [f"{self.path}/data/folder={folder}/date={date}" for date, folder in sorted(self._folders(version).items())
                 if dates is None or date in dates]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        with_folder = T.StructType([*self.schema.fields, T.StructField("folder", T.StringType())])
        return (self.spark.read.schema(with_folder).option("basePath", f"{self.path}/data").parquet(*paths)
                .select(*self.schema.fieldNames()))

    def _add_version(self, folders: dict[str, str], restores: int | None = None) -> int:
        version = max(self.versions(), default=0) + 1
        rows = [(version, restores, None, None), *[(version, restores, date, folder) for date, folder in folders.items()]]
        # One file, which appears when it is complete.
        self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return version

    def replace(self, rows: DataFrame, dates: set[str] | None = None, by_date: bool = False) -> int:
        """Store `rows` in the place of all rows, or of those of `dates`, and return the new version's number.

        Dates of `rows` are always replaced; a listed date without rows is gone afterwards. A
        large date is written by several tasks. With `by_date`, `rows` are filtered or changed rows
        of this table, whose files hold one date each: they are written where they are read, without a shuffle.
        """
        folder = uuid.uuid4().hex
        target = f"{self.path}/data/folder={folder}"
        with open_partitions(self.spark):
            rows = rows.select(*self.schema.fieldNames())
            (rows if by_date else rows.hint("rebalance", F.col("date"))).write.partitionBy("date").parquet(target)
        written = stored_dates(self.spark.read.schema(self.schema).parquet(target))
        kept = {} if dates is None else {d: f for d, f in self._folders().items() if d not in dates}
        return self._add_version(kept | {date: folder for date in written})

    def restore(self, version: int) -> int:
        """Make an earlier version the current one again; nothing is copied and no version is lost."""
        return self._add_version(self._folders(version), restores=version)

    def merged(self, batch: DataFrame, keys: list[str], same_date: bool = False) -> tuple[DataFrame, set[str]]:
        """(rows, dates) after `batch` has taken the place of all stored rows with the same keys, null equal to null.

        Only dates that change are in it. With `same_date`, rows of equal keys always have the same date, and
        no other date is searched. `batch` is read more than once, so it should be stored.
        """
        own = date_names(batch)
        names = broadcast_if_small(batch.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct())
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
        touched = own if same_date else own | date_names(self.read().join(names, same, "left_semi"))
        return self.read(dates=touched).join(names, same, "left_anti").unionByName(batch.select(*self.schema.fieldNames())), touched

    def upsert(self, batch: DataFrame, keys: list[str], same_date: bool = False) -> set[str]:
        """Store what `merged` gives, and return the dates that changed."""
        rows, touched = self.merged(batch, keys, same_date)
        if touched:
            self.replace(rows, touched)
        return touched


def date_names(rows: DataFrame) -> set[str]:
    """The dates of these rows, as their folders are named."""
    return {r[0] or NO_DATE for r in rows.select(F.col("date").cast("string")).distinct().collect()}
