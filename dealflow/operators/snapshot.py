"""Daily end-of-day snapshot of the deal history.

A version covers day d when date(valid_from) <= d < date(valid_to), or from its start
on if it is still open, up to `as_of`. Instead of joining a calendar to the history (a
range join that Spark plans as a nested loop), each version expands its own days, so
the cost follows the output size and no shuffle is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.time import utc_date
from dealflow.model import SNAPSHOT_COLUMNS


def _date(as_of: Column | dt.date | str) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


def date_spine(history: DataFrame, as_of: Column | dt.date | str) -> DataFrame:
    """Every date from the earliest UTC date of valid_from up to as_of, inclusive."""
    end = _date(as_of)
    start = history.agg(F.min(utc_date("valid_from")).alias("start"))
    return start.where(F.col("start") <= end).select(
        F.explode(F.sequence(F.col("start"), end, F.expr("interval 1 day"))).alias("snapshot_date")
    )


def covered_days(history: DataFrame, as_of: Column | dt.date | str,
                 start: Column | dt.date | str | None = None) -> DataFrame:
    """History rows with the UTC days each covers, `snapshot_date`, within
    [start, as_of] (start defaults to the version's own first day)."""
    end = _date(as_of)
    first = utc_date("valid_from")
    if start is not None:
        first = F.greatest(first, _date(start))
    last = F.least(F.coalesce(F.date_sub(utc_date("valid_to"), 1), end), end)
    # Empty ranges are filtered first: a reversed sequence would count down.
    return (
        history.where(F.col("valid_from").isNotNull())
        .withColumn("_first", first)
        .withColumn("_last", last)
        .where(F.col("_first") <= F.col("_last"))
        .withColumn(
            "snapshot_date",
            F.explode(F.sequence("_first", "_last", F.expr("interval 1 day"))),
        )
        .drop("_first", "_last")
    )


def daily_snapshot(history: DataFrame, as_of: Column | dt.date | str,
                   start: Column | dt.date | str | None = None) -> DataFrame:
    """One row per covering (version, day): the deal's end-of-day state.

    Lost and Invoiced versions keep covering days until replaced; a version replaced on
    the day it starts covers nothing; repeated or overlapping versions give repeated
    rows. With `start`, only days from `start` on are produced, which extends a stored
    snapshot without rebuilding it.
    """
    return covered_days(history, as_of, start).select(*SNAPSHOT_COLUMNS)


# --- reference SQL (DuckDB) ------------------------------------------------------------
# The snapshot as the range join it is defined by (a calendar joined to the versions),
# used by the tests to check the per-version expansion; run with the time zone UTC.

def daily_snapshot_sql(as_of: str = "2026-10-15") -> str:
    return f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(
    (SELECT min(CAST(valid_from AS DATE)) FROM deal_versions), DATE '{as_of}', INTERVAL 1 DAY)) AS DATE) AS d
)
SELECT d AS snapshot_date, v.deal_id, v.deal_owner, v.deal_name, v.deal_value, v.deal_stage, v.deal_vertical
FROM deal_versions v JOIN days ON CAST(v.valid_from AS DATE) <= d
  AND (v.valid_to IS NULL OR d < CAST(v.valid_to AS DATE))
"""


DAILY_SNAPSHOT_SQL = daily_snapshot_sql()

STAGE_VALUE_BY_DAY_SQL = f"""
SELECT snapshot_date, deal_stage, CAST(count(DISTINCT deal_id) AS BIGINT) AS deals,
  CAST(sum(deal_value) AS DECIMAL(20,2)) AS total_value
FROM ({DAILY_SNAPSHOT_SQL}) GROUP BY snapshot_date, deal_stage
"""

OWNER_OPEN_VALUE_BY_DAY_SQL = f"""
SELECT snapshot_date, deal_owner, CAST(count(DISTINCT deal_id) AS BIGINT) AS open_deals,
  CAST(sum(deal_value) AS DECIMAL(20,2)) AS open_value,
  CAST(round(sum(deal_value * CASE deal_stage WHEN 'Enquiry' THEN 0.1 ELSE 0.3 END), 2) AS DECIMAL(20,2))
    AS weighted_value
FROM ({DAILY_SNAPSHOT_SQL}) WHERE deal_stage IN ('Enquiry', 'Quoted') GROUP BY snapshot_date, deal_owner
"""
