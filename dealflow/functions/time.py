"""Time expressions computed from epoch microseconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour that holds a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from start to end, truncated toward zero; null if either is null."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return trunc_div(diff, MICROS_PER_HOUR)


def trunc_div(num: Column, den: int) -> Column:
    """Long division truncating toward zero, exact for any long numerator."""
    magnitude = F.abs(num)
    whole = ((magnitude - F.pmod(magnitude, F.lit(den))) / F.lit(den)).cast("long")
    return F.when(num < 0, -whole).otherwise(whole)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    day = _col(d)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def utc_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, then '.' and the fraction without trailing zeros
    when it is nonzero; null for a null timestamp."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    tod = micros - days * F.lit(MICROS_PER_DAY)
    secs = F.floor(tod / F.lit(MICROS_PER_SECOND))
    frac = tod - secs * F.lit(MICROS_PER_SECOND)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two(F.floor(secs / 3600)),
        two(F.pmod(F.floor(secs / 60), F.lit(60))),
        two(F.pmod(secs, F.lit(60))),
    )
    fraction = F.when(
        frac != 0,
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")),
    ).otherwise(F.lit(""))
    text = F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"), F.lit(" "), clock, fraction
    )
    return F.when(micros.isNotNull(), text)


def iso_text_at_offset(ts: Column | str, offset_hours: int = 8) -> Column:
    """ISO 8601 text of a timestamp at a fixed UTC offset, e.g. '2026-08-08T21:12:37.5+08:00'."""
    shifted = F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(offset_hours * MICROS_PER_HOUR))
    sign = "+" if offset_hours >= 0 else "-"
    zone = f"{sign}{abs(offset_hours):02d}:00"
    return F.when(
        _col(ts).isNotNull(),
        F.concat(F.regexp_replace(utc_text(shifted), " ", "T"), F.lit(zone)),
    )
