"""Exact half-up rounding of ratios.

Spark's decimal division keeps only six fractional digits once precision runs out,
which can round a ratio the wrong way near a half. These helpers round with integer
arithmetic on decimals instead, half away from zero as SQL's ROUND does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(num: Column | str, den: Column | str, scale: int = 2,
                  precision: int = 20) -> Column:
    """round(num / den, scale) half away from zero, as decimal(precision, scale).

    `num` may be any exact number (integer or decimal); `den` is a positive integer.
    Null when either side is null or `den` is 0.
    """
    n = _col(num).cast("decimal(38,6)")
    d = _col(den).cast("decimal(38,0)")
    scaled = F.abs(n) * F.lit(10**scale)
    # floor((2 * scaled + den) / (2 * den)) on exact decimals
    twice = scaled * F.lit(2) + d
    q = F.floor(twice / (d * F.lit(2)))
    exact_q = F.when(
        (q * d * F.lit(2)) > twice, q - F.lit(1)
    ).otherwise(q)
    signed = F.when(n < 0, -exact_q).otherwise(exact_q)
    value = (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half up to 2 places, as decimal(10,2); null when whole is 0."""
    return half_up_ratio(_col(part) * F.lit(100), whole, 2, 10)


def half_up_mean_days(total_hours: Column | str, visits: Column | str) -> Column:
    """Mean of whole hours as days, rounded half up to 2 places, as a double."""
    return half_up_ratio(total_hours, _col(visits) * F.lit(24), 2, 20).cast("double")


def half_up_days(hours: Column | str) -> Column:
    """An exact number of hours (possibly a half) as days, rounded half up to 2 places."""
    return half_up_ratio(_col(hours), F.lit(24), 2, 20).cast("double")
