"""Deal history (type 2 versions) and the stage-transition fact, from staged events.

Both follow each deal's events in order: event time (nulls first), then partition and
offset, which makes ties of event time resolve to delivery order. Per-deal order is
computed with `with_neighbors`, which splits very large deals over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dealflow.functions.time import utc_text, whole_hours
from dealflow.model import (
    DEFAULT_MODEL,
    EVENT_ORDER,
    HISTORY_COLUMNS,
    TRANSITION_COLUMNS,
    StageModel,
)
from dealflow.operators.sequence import chunk_bounds, split_keys, with_neighbors

# Attributes whose change starts a new version, in staged column names.
TRACKED: tuple[str, ...] = ("new_stage", "deal_value", "deal_name", "deal_owner", "deal_vertical")


def _differs(a: Column, b: Column) -> Column:
    # A comparison involving a null is no difference.
    return F.coalesce(a != b, F.lit(False))


def detect_changes(staged: DataFrame, tracked: Sequence[str] = TRACKED,
                   key: str = "deal_id", order: Sequence[str] = EVENT_ORDER,
                   bounds: Sequence[Row] | None = None, keep_chunks: bool = False) -> DataFrame:
    """Mark `_new_version` on events that start a version: no previous event, a null
    previous stage, or a change of any tracked attribute from the previous event."""
    stage = tracked[0]
    seq = with_neighbors(staged, key, order, prev=list(tracked), bounds=bounds, keep_chunks=keep_chunks)
    starts = F.col(f"prev_{stage}").isNull()
    for c in tracked:
        starts = starts | _differs(F.col(c), F.col(f"prev_{c}"))
    return seq.withColumn("_new_version", starts).drop(*[f"prev_{c}" for c in tracked])


def surrogate_key(deal_id: Column, valid_from: Column, version: Column) -> Column:
    """MD5 hex of deal id, '-', valid_from as UTC text and the version number; null if
    any part is null."""
    return F.md5(F.concat(deal_id, F.lit("-"), utc_text(valid_from), version.cast("string")))


def deal_history(staged: DataFrame, tracked: Sequence[str] = TRACKED,
                 key: str = "deal_id", order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """One row per deal version, valid over [valid_from, valid_to).

    `valid_to` is the next version's start and `is_current` marks the versions without
    one. Versions that start at the same instant as the next one have zero length and
    are kept.
    """
    # Versions are a subset of the events in the same order, so one set of chunk
    # boundaries serves both passes, and the second pass reuses the first one's
    # (key, chunk) partitioning: the events are shuffled once.
    bounds = chunk_bounds(staged, [key, *order])
    versions = detect_changes(staged, tracked, key, order, bounds, keep_chunks=True).where("_new_version")
    # The second pass's chunk-edge summary only concerns the split keys; their versions
    # are computed apart from their own events (filtered at the scan), so the summary
    # does not recompute the first pass over every event.
    split = staged.where(split_keys(key, bounds, staged.schema[key].dataType))
    split_versions = detect_changes(split, tracked, key, order, bounds, keep_chunks=True).where("_new_version")
    seq = with_neighbors(versions, key, order, following=["event_timestamp"], position="_version",
                         bounds=bounds, summary_source=split_versions)
    return seq.select(
        surrogate_key(F.col(key), F.col("event_timestamp"), F.col("_version")).alias(
            "deal_surrogate_key"
        ),
        F.col(key).alias("deal_id"),
        "deal_owner",
        "deal_name",
        "deal_value",
        F.col("new_stage").alias("deal_stage"),
        "deal_vertical",
        F.col("event_timestamp").alias("valid_from"),
        F.col("next_event_timestamp").alias("valid_to"),
        F.col("next_event_timestamp").isNull().alias("is_current"),
    ).select(*HISTORY_COLUMNS)


def boundary_events(staged: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Events that open, move or close a deal."""
    return staged.where(F.col("event_type").isin(*model.boundary_events))


def stage_transitions(staged: DataFrame, model: StageModel = DEFAULT_MODEL,
                      key: str = "deal_id", order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """One row per stage exit with the whole hours spent in the stage left.

    Hours run from the deal's previous boundary event, so value updates and owner
    changes never reset the clock. Creation rows are dropped only after the hours are
    computed; backward moves and repeated events stay.
    """
    seq = with_neighbors(boundary_events(staged, model), key, order, prev=["event_timestamp"])
    return seq.where(F.col("event_type") != model.created_event).select(
        F.col(key).alias("deal_id"),
        "deal_owner",
        "deal_name",
        "deal_value",
        "deal_vertical",
        F.col("old_stage").alias("from_stage"),
        F.col("new_stage").alias("to_stage"),
        F.col("event_timestamp").alias("transitioned_at"),
        whole_hours(F.col("prev_event_timestamp"), F.col("event_timestamp")).alias(
            "hours_in_stage"
        ),
    ).select(*TRANSITION_COLUMNS)


def current_versions(history: DataFrame) -> DataFrame:
    """History rows flagged current; a deal with two current rows appears twice."""
    return history.where(F.col("is_current"))


def in_force_at(history: DataFrame, at: Column) -> DataFrame:
    """History rows in force at an instant: valid_from <= at < valid_to (or open)."""
    return history.where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    )


def deal_state_as_of(history: DataFrame, at: Column) -> DataFrame:
    """The version of every deal in force at `at`, with its attributes and start."""
    return in_force_at(history, at).select(
        "deal_id", "deal_owner", "deal_name", "deal_value", "deal_stage", "deal_vertical",
        "valid_from",
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Independent statements over `deal_log` and `deal_versions`, used by the tests; run
# with the session time zone set to UTC.

EVENT_ORDER_SQL = "event_timestamp ASC NULLS FIRST, _kafka_partition, _kafka_offset"

# valid_from as UTC text with the fraction, trailing zeros dropped, when nonzero
_UTC_TEXT_SQL = (
    "strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(event_timestamp) % 1000000 = 0 "
    "THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(event_timestamp) % 1000000 AS VARCHAR), 6, '0'), '0') END"
)

DEAL_HISTORY_SQL = f"""
WITH e AS (
  SELECT *,
    lag(new_stage) OVER w AS p_stage, lag(deal_value_rm) OVER w AS p_value, lag(deal_name) OVER w AS p_name,
    lag(owner) OVER w AS p_owner, lag(metadata_vertical) OVER w AS p_vertical
  FROM deal_log WINDOW w AS (PARTITION BY deal_id ORDER BY {EVENT_ORDER_SQL})
), v AS (
  SELECT * FROM e WHERE p_stage IS NULL OR COALESCE(new_stage <> p_stage, false)
    OR COALESCE(deal_value_rm <> p_value, false) OR COALESCE(deal_name <> p_name, false)
    OR COALESCE(owner <> p_owner, false) OR COALESCE(metadata_vertical <> p_vertical, false)
), b AS (
  SELECT *, lead(event_timestamp) OVER w AS valid_to, row_number() OVER w AS version
  FROM v WINDOW w AS (PARTITION BY deal_id ORDER BY {EVENT_ORDER_SQL})
)
SELECT md5(deal_id || '-' || ({_UTC_TEXT_SQL}) || CAST(version AS VARCHAR)) AS deal_surrogate_key,
  deal_id, owner AS deal_owner, deal_name, deal_value_rm AS deal_value, new_stage AS deal_stage,
  metadata_vertical AS deal_vertical, event_timestamp AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM b
"""

_HOURS_SQL = (
    "CASE WHEN d IS NULL THEN NULL WHEN d >= 0 THEN d // 3600000000 ELSE -((-d) // 3600000000) END"
)

STAGE_TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT *, epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER (
      PARTITION BY deal_id ORDER BY {EVENT_ORDER_SQL})) AS d
  FROM deal_log WHERE event_type IN ('deal_created', 'stage_changed', 'deal_lost')
)
SELECT deal_id, owner AS deal_owner, deal_name, deal_value_rm AS deal_value, metadata_vertical AS deal_vertical,
  old_stage AS from_stage, new_stage AS to_stage, event_timestamp AS transitioned_at,
  CAST({_HOURS_SQL} AS BIGINT) AS hours_in_stage
FROM s WHERE event_type <> 'deal_created'
"""

STAGED_EVENTS_SQL = """
SELECT event_id, deal_id, event_type, owner AS deal_owner, deal_name, deal_value_rm AS deal_value,
  old_stage, new_stage, event_timestamp, metadata_source, metadata_vertical AS deal_vertical,
  _kafka_partition, _kafka_offset, _kafka_timestamp, _ingested_at
FROM deal_log
"""

CURRENT_VERSIONS_SQL = "SELECT * FROM deal_versions WHERE is_current"

DEAL_STATE_AS_OF_SQL = """
SELECT deal_id, deal_owner, deal_name, deal_value, deal_stage, deal_vertical, valid_from FROM deal_versions
WHERE valid_from <= TIMESTAMPTZ '2026-08-15 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2026-08-15 00:00:00+00' < valid_to)
"""
