"""What a rebuild of the daily mart changed, group by group.

With the mart in a versioned table (`playpulse.plans.dated_table`), a faulty load is found by
comparing two versions and undone by restoring the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.schemas import MART_COLUMNS, MART_KEYS

MEASURES = MART_COLUMNS[len(MART_KEYS):]


def mart_version_changes(earlier: DataFrame, later: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Groups that only one version has, or whose measures differ, with the measures of both.

    `change` is 'added', 'removed' or 'changed'. Nulls compare equal, and times spent are
    equal within a relative `tolerance`. Both versions are grouped together, so nothing is joined.
    """
    both = (earlier.withColumn("is_later", F.lit(False)).unionByName(later.withColumn("is_later", F.lit(True)))
            .groupBy(*MART_KEYS).agg(F.max(F.when(~F.col("is_later"), F.struct(*MEASURES))).alias("before"),
                                     F.max(F.when(F.col("is_later"), F.struct(*MEASURES))).alias("after")))
    old, new = F.col("before.total_time_spent"), F.col("after.total_time_spent")
    same_time = old.eqNullSafe(new) | F.coalesce(F.abs(old - new) <= tolerance * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
    same = (F.col("before").isNotNull() & F.col("after").isNotNull() & same_time
            & F.col("before.activities_played").eqNullSafe(F.col("after.activities_played"))
            & F.col("before.completion_rate").eqNullSafe(F.col("after.completion_rate")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    sides = [F.col(f"{side}.{m}").alias(f"{m}_{side}") for m in MEASURES for side in ("before", "after")]
    return both.where(~same).select(*MART_KEYS, change.alias("change"), *sides)
