"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact decimal type used to sum seconds: order-independent, unlike double sums.
SECONDS_DECIMAL = "decimal(38,6)"


def ratio_half_up(numerator: Column, denominator: Column, digits: int) -> Column:
    """numerator / denominator rounded half away from zero, as a double.

    The division keeps 18 decimal places before the final rounding, so a value
    just below a rounding tie is never pushed onto it. Null when the
    denominator is 0 or either side is null.
    """
    q = F.try_divide(numerator.cast("decimal(38,18)"), denominator.cast("decimal(38,0)"))
    return F.round(q, digits).cast("double")


def seconds_sum(col: Column) -> Column:
    """Exact sum of seconds; null when every input is null."""
    return F.sum(col.cast(SECONDS_DECIMAL))


def seconds_to_hours(total_seconds: Column) -> Column:
    """Seconds as hours to 2 places, half-up."""
    return ratio_half_up(total_seconds, F.lit(3600), 2)


def count_true(flag: Column) -> Column:
    """Number of rows whose flag is true; false and null count nothing."""
    return F.sum(F.when(flag, F.lit(1)).otherwise(F.lit(0))).cast("long")


def strict_parse(text: Column, parsed: Column, what: str) -> Column:
    """`parsed`, but fail the job when non-null text did not parse.

    Independent of the session's ANSI setting: the failure is explicit.
    """
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot read {what}: "), text))).otherwise(parsed)


def strict_timestamp(text: Column, what: str) -> Column:
    """Text such as 'yyyy-MM-dd HH:mm:ss[.fraction]' as TIMESTAMP_NTZ, failing on bad input."""
    return strict_parse(text, text.try_cast("timestamp_ntz"), what)


def strict_boolean(text: Column, what: str) -> Column:
    """'true'/'false' text as boolean, failing on anything else that is not null."""
    parsed = F.when(F.lower(text) == "true", F.lit(True)).when(F.lower(text) == "false", F.lit(False))
    return strict_parse(text, parsed, what)


def stored_value(value, kind: T.DataType) -> Column:
    """A value that was read from a column of this type, as a column again.

    A time without zone goes through its text: as a Python time it would be moved by the
    time zone of the machine that reads it.
    """
    return F.lit(value) if isinstance(kind, T.TimestampType) else F.lit(None if value is None else str(value)).cast(kind)


# A decimal number, with an exponent or without; not 12d, NaN or Infinity, which a cast would read.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def lenient_double(text: Column) -> Column:
    """Text as a double, null when it is not a number."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
