"""Small builders for the reference SQL kept beside each query.

The reference SQL is plain SQL over the input tables; these helpers spell the
exact half-up rounding used by the Spark code in integer arithmetic, so both
sides round the same value the same way.
"""


def round_ratio_sql(num: str, den: str, digits: int, num_scale: int = 0) -> str:
    """SQL for num / den rounded half away from zero to `digits`, as DOUBLE.

    `num_scale` is the number of decimal places `num` may carry; it is scaled
    to an integer before dividing. NULL when den is 0 or either side is NULL.
    """
    scale = 10 ** num_scale
    n = f"CAST(({num}) * {scale} AS HUGEINT)"
    d = f"(CAST(({den}) AS HUGEINT) * {scale})"
    unit = 10 ** digits
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE CAST(sign({n}) * ((abs({n}) * {2 * unit} + {d}) // (2 * {d})) AS DOUBLE) / {unit} END)")
