"""Join helpers that keep broadcasts bounded.

A side is broadcast only after its size has been measured and found under a
limit on both rows and bytes; otherwise the join is left to the planner,
where adaptive execution re-plans it from measured shuffle sizes and splits
skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension ever shipped whole to every task: rows and bytes of its values.
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000
DEFAULT_BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def _fixed_width(dtype: T.DataType) -> int:
    """Bytes Spark keeps for one fixed-width value."""
    if isinstance(dtype, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dtype, T.ShortType):
        return 2
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, T.DecimalType) and dtype.precision > 18:
        return 16
    return 8


def _value_bytes(df: DataFrame) -> Column:
    """Bytes of one row's values: text and nested values by their encoded
    length, fixed-width values by their width."""
    sizes = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            sizes.append(F.lit(_fixed_width(f.dataType)))
    return sum(sizes[1:], sizes[0]).cast("long") if sizes else F.lit(0).cast("long")


def broadcast_if_small(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT,
                       max_bytes: int = DEFAULT_BROADCAST_BYTE_LIMIT) -> DataFrame:
    """`dim` marked for broadcast when it has at most `max_rows` rows holding at
    most `max_bytes` bytes of values, else unchanged.

    The measure is one aggregate over at most `max_rows + 1` rows of the
    dimension; it is what makes the broadcast safe when a catalog that is
    small today grows.
    """
    probe = (dim.limit(max_rows + 1)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(_value_bytes(dim)).alias("bytes")).first())
    small = probe["n"] <= max_rows and (probe["bytes"] or 0) <= max_bytes
    return F.broadcast(dim) if small else dim
