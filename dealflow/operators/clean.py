"""From delivered messages to the clean event log.

The raw log keeps every delivery with its payload unparsed. The clean log parses each
payload against the fixed event schema, keeps the first delivery of every event id,
types the amount and the event time, and attaches quality flags without removing any
row: bad input stays visible and flagged instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.payload import event_fields, parse_variants, text_timestamp
from dealflow.model import CLEAN_COLUMNS, DEFAULT_MODEL, RAW_COLUMNS, StageModel


def _now(now: Column | None) -> Column:
    return now if now is not None else F.current_timestamp()


ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def decode_envelope(messages: DataFrame, now: Column | None = None, keep_extra: bool = False) -> DataFrame:
    """Topic messages to raw log rows: key and value as UTF-8 text, the envelope kept,
    and the load time stamped. Works the same on a batch or a streaming DataFrame.

    With `keep_extra`, envelope columns beyond the six known ones (such as headers a
    topic starts to send) are kept as `_kafka_<name>`, so the raw log grows with them.
    """
    extra = [c for c in messages.columns if c not in ENVELOPE_COLUMNS] if keep_extra else []
    return messages.select(
        F.col("key").cast("string").alias("deal_id"),
        F.col("value").cast("string").alias("raw_payload"),
        F.col("topic"),
        F.col("partition").alias("_kafka_partition"),
        F.col("offset").alias("_kafka_offset"),
        F.col("timestamp").alias("_kafka_timestamp"),
        _now(now).alias("_ingested_at"),
        *[F.col(c).alias(f"_kafka_{c}") for c in extra],
    )


def parse_payload(raw: DataFrame) -> DataFrame:
    """Add `parsed`: the payload parsed against the fixed event schema, one VARIANT per
    field. Unparseable or non-object text gives null fields; the row stays."""
    return raw.select("*", parse_variants(F.col("raw_payload")).alias("parsed"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A few rows for inspection, in no set order."""
    return df.limit(n)


def flatten_events(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Parse each raw payload into typed, flat event columns.

    `deal_id` comes from the payload, not the message key. Fields of the wrong JSON type
    are null, amounts are rounded half up to cents (null from 10^8 up), and event times
    must be ISO 8601; a time without zone is UTC. `_blank` marks null, empty or blank
    payloads for the quality flags.
    """
    # Parse once into its own projection; every field below reads the parsed struct,
    # and the time text is taken out once before it is validated and cast.
    parsed = raw.select("*", parse_variants(F.col("raw_payload")).alias("_parsed"))
    fields = event_fields(F.col("_parsed"))
    parsed = parsed.select("*", fields["timestamp_text"].alias("_ts_text"))
    fields["event_timestamp"] = text_timestamp(F.col("_ts_text"))
    return parsed.select(
        *[fields[c].alias(c) for c in CLEAN_COLUMNS[:11]],
        F.col("_kafka_partition"),
        F.col("_kafka_offset"),
        F.col("_kafka_timestamp"),
        _now(now).alias("_ingested_at"),
        (F.col("raw_payload").isNull() | F.col("raw_payload").rlike(r"^\s*$")).alias("_blank"),
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each event id by (broker time, partition, offset).

    Rows without an event id are keyed by their own partition and offset, so they all
    stay. Written as a `min_by` aggregate: partial aggregation collapses repeated
    deliveries on the map side, so one event sent many times costs one row per task.
    """
    no_id = F.col("event_id").isNull()
    key = F.struct(
        F.col("event_id"),
        F.when(no_id, F.col("_kafka_partition")).alias("p"),
        F.when(no_id, F.col("_kafka_offset")).alias("o"),
    )
    cols = events.columns
    arrival = F.struct("_kafka_timestamp", "_kafka_partition", "_kafka_offset")
    return (
        events.groupBy(key.alias("_dedup_key"))
        .agg(F.min_by(F.struct(*cols), arrival).alias("_row"))
        .select(*[F.col("_row").getField(c).alias(c) for c in cols])
    )


def quality_flags(model: StageModel = DEFAULT_MODEL) -> Column:
    """The ordered array of quality flags of a flattened event; empty when clean."""
    blank = F.col("_blank")
    return F.array_compact(
        F.array(
            F.when(blank, F.lit("malformed_json")),
            F.when(~blank & F.col("event_id").isNull(), F.lit("missing_event_id")),
            F.when(F.col("deal_value_rm").isNull(), F.lit("missing_deal_value")),
            F.when(F.col("new_stage").isNull(), F.lit("missing_stage")),
            F.when(F.col("event_timestamp").isNull(), F.lit("missing_timestamp")),
            F.when(
                (F.col("event_type") == model.stage_changed_event)
                & (F.col("old_stage") == F.col("new_stage")),
                F.lit("stage_unchanged"),
            ),
        )
    )


def flag_quality(events: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Attach `_quality_flags`; no row is removed."""
    return events.withColumn("_quality_flags", quality_flags(model)).select(*CLEAN_COLUMNS)


def rebuild_clean(raw: DataFrame, now: Column | None = None,
                  model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The whole clean log from the whole raw log: parse, deduplicate, type and flag.

    Parsing comes first so the shuffle carries typed columns instead of raw text.
    Recomputing over all of the raw log handles late and repeated deliveries.
    """
    return flag_quality(dedupe_events(flatten_events(raw, now)), model)


def raw_from_messages(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """The raw log a drain of `messages` produces, as a batch DataFrame."""
    return decode_envelope(messages, now).select(*RAW_COLUMNS)


STAGED_NAMES = {"owner": "deal_owner", "deal_value_rm": "deal_value", "metadata_vertical": "deal_vertical"}


def stage_events(clean: DataFrame) -> DataFrame:
    """The staging view of the clean log: owner, amount and vertical renamed, nothing
    filtered; every other column keeps its name and place."""
    return clean.withColumnsRenamed(STAGED_NAMES)


def accepted_events(clean: DataFrame) -> DataFrame:
    """Clean events without any quality flag."""
    return clean.where(F.size("_quality_flags") == 0)


def quarantined_events(clean: DataFrame) -> DataFrame:
    """Clean events with at least one quality flag, unchanged."""
    return clean.where(F.size("_quality_flags") > 0)


def flag_counts(clean: DataFrame) -> DataFrame:
    """Rows per quality flag (a row counts under each of its flags) and 'none' for rows
    without flags."""
    per_flag = clean.select(F.explode("_quality_flags").alias("flag"))
    clean_rows = clean.where(F.size("_quality_flags") == 0).select(F.lit("none").alias("flag"))
    return (
        per_flag.unionByName(clean_rows)
        .groupBy("flag")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------
# An independent statement of the clean log over `deal_messages`, used by the tests
# (run with the time zone UTC); `_ingested_at` is the load time and differs by engine.

def _json_string(path: str) -> str:
    return f"CASE WHEN json_type(obj, '{path}') = 'VARCHAR' THEN json_extract_string(obj, '{path}') END"


_TS_TEXT = _json_string("$.timestamp")
_AMOUNT = (
    "CASE WHEN json_type(obj, '$.deal_value_rm') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN "
    "COALESCE(TRY_CAST(json_extract_string(obj, '$.deal_value_rm') AS DECIMAL(10,2)), "
    "TRY_CAST(TRY_CAST(json_extract_string(obj, '$.deal_value_rm') AS DOUBLE) AS DECIMAL(10,2))) END"
)

PARSED_MESSAGES_SQL = f"""
WITH m AS (
  SELECT *, decode(value) AS txt FROM deal_messages
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj,
    txt IS NULL OR regexp_matches(txt, '^\\s*$') AS blank
  FROM m
)
SELECT
  {_json_string('$.event_id')} AS event_id,
  {_json_string('$.deal_id')} AS deal_id,
  {_json_string('$.event_type')} AS event_type,
  {_json_string('$.owner')} AS owner,
  {_json_string('$.deal_name')} AS deal_name,
  {_AMOUNT} AS deal_value_rm,
  {_json_string('$.old_stage')} AS old_stage,
  {_json_string('$.new_stage')} AS new_stage,
  CASE WHEN regexp_matches({_TS_TEXT}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?$')
    THEN TRY_CAST(CASE WHEN regexp_matches({_TS_TEXT}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {_TS_TEXT}
                       ELSE {_TS_TEXT} || 'Z' END AS TIMESTAMPTZ) END AS event_timestamp,
  CASE WHEN json_type(obj, '$.metadata') = 'OBJECT' THEN {_json_string('$.metadata.source')} END AS metadata_source,
  CASE WHEN json_type(obj, '$.metadata') = 'OBJECT' THEN {_json_string('$.metadata.vertical')} END AS metadata_vertical,
  "partition" AS _kafka_partition, "offset" AS _kafka_offset, "timestamp" AS _kafka_timestamp, blank, key
FROM j
"""

CLEAN_LOG_SQL = f"""
WITH p AS ({PARSED_MESSAGES_SQL}), d AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id, CASE WHEN event_id IS NULL THEN _kafka_partition END,
                 CASE WHEN event_id IS NULL THEN _kafka_offset END
    ORDER BY _kafka_timestamp, _kafka_partition, _kafka_offset) AS rn
  FROM p
)
SELECT event_id, deal_id, event_type, owner, deal_name, deal_value_rm, old_stage, new_stage, event_timestamp,
  metadata_source, metadata_vertical, _kafka_partition, _kafka_offset, _kafka_timestamp,
  list_filter([
    CASE WHEN blank THEN 'malformed_json' END,
    CASE WHEN NOT blank AND event_id IS NULL THEN 'missing_event_id' END,
    CASE WHEN deal_value_rm IS NULL THEN 'missing_deal_value' END,
    CASE WHEN new_stage IS NULL THEN 'missing_stage' END,
    CASE WHEN event_timestamp IS NULL THEN 'missing_timestamp' END,
    CASE WHEN event_type = 'stage_changed' AND old_stage = new_stage THEN 'stage_unchanged' END
  ], lambda x: x IS NOT NULL) AS _quality_flags
FROM d WHERE rn = 1
"""

LAYER_COUNTS_SQL = f"""
SELECT CAST((SELECT count(*) FROM deal_messages) AS BIGINT) AS raw_rows,
  CAST((SELECT count(*) FROM ({CLEAN_LOG_SQL})) AS BIGINT) AS clean_rows,
  CAST((SELECT count(*) FROM deal_messages) - (SELECT count(*) FROM ({CLEAN_LOG_SQL})) AS BIGINT)
    AS duplicates_removed
"""

QUALITY_FLAG_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_LOG_SQL})
SELECT flag, CAST(count(*) AS BIGINT) AS rows FROM (SELECT unnest(_quality_flags) AS flag FROM c) GROUP BY flag
UNION ALL
SELECT 'none', CAST(count(*) AS BIGINT) FROM c WHERE len(_quality_flags) = 0 HAVING count(*) > 0
"""

CLEAN_GATE_SQL = f"""
WITH c AS ({CLEAN_LOG_SQL}),
n AS (SELECT (SELECT count(*) FROM c) AS clean_rows, (SELECT count(*) FROM deal_messages) AS raw_rows,
        (SELECT count(*) FROM (SELECT event_id FROM c WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
          AS repeated)
SELECT 'empty' AS "check", clean_rows = 0 AS failed, CAST(clean_rows AS BIGINT) AS offenders FROM n
UNION ALL SELECT 'larger_than_raw', clean_rows > raw_rows, CAST(greatest(clean_rows - raw_rows, 0) AS BIGINT) FROM n
UNION ALL SELECT 'repeated_event_id', repeated > 0, CAST(repeated AS BIGINT) FROM n
"""
