"""Continuously maintained counts: deals by latest stage, and topic traffic per hour.

Both keep their state in Spark's state store (per deal, or per hour and key) and write
each micro-batch's updates with `write_batches`; the reported figures are one small
aggregate over the current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.model import EVENT_ORDER
from dealflow.streaming.upserts import KEY, read_latest, run_to_end, write_batches


def latest_stage_per_deal(events: DataFrame) -> DataFrame:
    """Streaming aggregate: each deal's latest stage by (event time nulls first,
    partition, offset); a late event only wins if it sorts later."""
    order = F.struct(*EVENT_ORDER)
    return (
        events.where(F.col("deal_id").isNotNull())
        .groupBy(F.col("deal_id").alias(KEY))
        .agg(F.max_by(F.col("new_stage"), order).alias("stage"))
    )


def stage_counts(current: DataFrame) -> DataFrame:
    """Deals per latest stage (a null stage is one row)."""
    return current.groupBy("stage").agg(F.count(F.lit(1)).alias("deals"))


def stream_stage_counts(events: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Consume the available event stream and return the deal counts by latest stage."""
    run_to_end(write_batches(latest_stage_per_deal(events), table_path, checkpoint))
    return read_stage_counts(events.sparkSession, table_path)


def read_stage_counts(spark: SparkSession, table_path: str) -> DataFrame:
    current = read_latest(spark, table_path, f"{KEY} string, stage string, _batch long")
    return stage_counts(current)


def hourly_key_traffic(messages: DataFrame) -> DataFrame:
    """Streaming aggregate per UTC hour of broker time and key: messages and bytes.

    No watermark is set, so no message is dropped as late."""
    window = F.window("timestamp", "1 hour")
    return (
        messages.groupBy(window.alias("w"), F.col("key"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("payload_bytes"),
        )
        .select(
            F.struct(F.col("w.start").alias("start"), F.col("key")).alias(KEY),
            F.col("w.start").alias("window_start"),
            "key",
            "messages",
            "payload_bytes",
        )
    )


def hourly_volume(current: DataFrame) -> DataFrame:
    """Messages, distinct non-null keys and payload bytes per hour."""
    return current.groupBy("window_start").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.count("key").cast("long").alias("distinct_keys"),
        F.sum("payload_bytes").cast("long").alias("payload_bytes"),
    )


def stream_message_volume(messages: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Consume the available messages and return the hourly traffic report."""
    run_to_end(write_batches(hourly_key_traffic(messages), table_path, checkpoint))
    return read_message_volume(messages.sparkSession, table_path)


def read_message_volume(spark: SparkSession, table_path: str) -> DataFrame:
    schema = (
        f"{KEY} struct<start:timestamp,key:binary>, window_start timestamp, key binary, "
        "messages bigint, payload_bytes bigint, _batch long"
    )
    return hourly_volume(read_latest(spark, table_path, schema))


# --- reference SQL (DuckDB) ------------------------------------------------------------
# The final counts of `stream_stage_counts` over `deal_log`, used by the tests.

STAGE_COUNTS_SQL = """
WITH r AS (SELECT deal_id, new_stage, row_number() OVER (PARTITION BY deal_id
             ORDER BY event_timestamp DESC NULLS LAST, _kafka_partition DESC, _kafka_offset DESC) AS rn
           FROM deal_log WHERE deal_id IS NOT NULL)
SELECT new_stage AS stage, CAST(count(*) AS BIGINT) AS deals FROM r WHERE rn = 1 GROUP BY new_stage
"""
