"""Whole-table jobs that derive columns with built-in expressions: surrogate
keys, null-safe measures, equal-width histograms, great-circle distances and
URL parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that stands for a null field inside a surrogate key, so that keys made
# by earlier loads of the same tables stay valid.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"
# Mean Earth radius used for distances, in miles, and miles per kilometre factor.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def surrogate_key(fields: list[str | Column], separator: str = "-", null_text: str = SURROGATE_KEY_NULL) -> Column:
    """Lower-case hex MD5 of the fields cast to text and joined by `separator`,
    a null field replaced by `null_text`."""
    parts = [F.coalesce((F.col(f) if isinstance(f, str) else f).cast("string"), F.lit(null_text)) for f in fields]
    return F.md5(F.concat_ws(separator, *parts))


def assign_surrogate_keys(df: DataFrame, fields: list[str], name: str = "surrogate_key",
                          keep: list[str] | None = None) -> DataFrame:
    """`keep` (default: the key fields) plus a surrogate key over `fields`."""
    return df.select(*(keep if keep is not None else fields), surrogate_key(fields).alias(name))


def null_safe_measures(df: DataFrame, keep: list[str], sums: dict[str, list[str]] | None = None,
                       differences: dict[str, list[str]] | None = None,
                       ratios: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Derive measures: a sum or difference treats null as 0; a ratio is null
    for a zero divisor or a null side."""
    cols = [F.col(c) for c in keep]
    for name, fields in (sums or {}).items():
        terms = [F.coalesce(F.col(f), F.lit(0)) for f in fields]
        acc = terms[0]
        for t in terms[1:]:
            acc = acc + t
        cols.append(acc.alias(name))
    for name, fields in (differences or {}).items():
        terms = [F.coalesce(F.col(f), F.lit(0)) for f in fields]
        acc = terms[0]
        for t in terms[1:]:
            acc = acc - t
        cols.append(acc.alias(name))
    for name, (num, den) in (ratios or {}).items():
        cols.append(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")).alias(name))
    return df.select(*cols)


def bucket_histogram(df: DataFrame, expr: str | Column, min_value: float, max_value: float,
                     num_buckets: int) -> DataFrame:
    """Row counts per equal-width bucket: 0 below min_value, num_buckets + 1 at
    or above max_value, else 1 + floor((v - min) / width); nulls in a null bucket."""
    v = F.col(expr) if isinstance(expr, str) else expr
    bucket = F.width_bucket(v, F.lit(float(min_value)), F.lit(float(max_value)), F.lit(num_buckets))
    return (df.groupBy(bucket.cast("long").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_events")))


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in 'mi' or 'km'; null when a coordinate is."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    r1, r2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = r2 - r1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(r1) * F.cos(r2) * F.pow(F.sin(dlon / 2), 2)
    half_chord = F.when(a > 1, F.lit(1.0)).otherwise(F.sqrt(a))  # rounding can take it just past 1
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(half_chord)
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def haversine_distances(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, unit: str = "mi",
                        name: str | None = None) -> DataFrame:
    """`df` with the distance between its two points added."""
    return df.withColumn(name or f"distance_{unit}",
                         haversine(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2), unit))


_SCHEME = r"(?:[^:/?#]+://)?"


def url_host(url: Column) -> Column:
    """Text after an optional 'scheme://' up to the first '/', '?' or '#'; port and case kept."""
    return F.regexp_extract(url, rf"^{_SCHEME}([^/?#]*)", 1)


def url_path(url: Column) -> Column:
    """Text after the host's '/' up to '?' or '#', without the leading slash; '' when none."""
    return F.regexp_extract(url, rf"^{_SCHEME}[^/?#]*(?:/([^?#]*))?", 1)


def url_parameter(url: Column, name: str) -> Column:
    """Value of the first query parameter named exactly `name`, up to '&' or '#',
    not decoded; null when absent."""
    pattern = r"^[^?#]*\?(?:[^&#]*&)*?\Q" + name + r"\E=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def url_breakdown(df: DataFrame, url: str, params: list[str], keep: list[str] | None = None) -> DataFrame:
    """Split a URL column into host, path and the named parameters."""
    u = F.col(url)
    return df.select(*(keep or []), url_host(u).alias("host"), url_path(u).alias("path"),
                     *[url_parameter(u, p).alias(p) for p in params])

