"""Keep the clean event log current from the raw message stream.

Every message is parsed as it arrives. Deduplication state is the earliest delivery
of each event id by (broker time, partition, offset), held in the state store, so a
redelivery that is read before the original still loses to it and lateness has no
limit. Flags are attached to each micro-batch's winners as they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.model import CLEAN_COLUMNS, DEFAULT_MODEL, StageModel
from dealflow.operators.clean import decode_envelope, flag_quality, flatten_events
from dealflow.streaming.upserts import KEY, read_latest, run_to_end, write_batches

CLEAN_SCHEMA = (
    "event_id string, deal_id string, event_type string, owner string, deal_name string, "
    "deal_value_rm decimal(10,2), old_stage string, new_stage string, event_timestamp timestamp, "
    "metadata_source string, metadata_vertical string, _kafka_partition int, _kafka_offset bigint, "
    "_kafka_timestamp timestamp, _ingested_at timestamp, _quality_flags array<string>"
)


def dedup_key() -> F.Column:
    """The event id, or for events without one their own partition and offset."""
    no_id = F.col("event_id").isNull()
    return F.struct(
        F.col("event_id"),
        F.when(no_id, F.col("_kafka_partition")).alias("p"),
        F.when(no_id, F.col("_kafka_offset")).alias("o"),
    )


def earliest_deliveries(messages: DataFrame) -> DataFrame:
    """Streaming aggregate: the earliest delivery of each event so far."""
    events = flatten_events(decode_envelope(messages))
    cols = [c for c in events.columns if c != "_ingested_at"]
    arrival = F.struct("_kafka_timestamp", "_kafka_partition", "_kafka_offset")
    return (
        events.groupBy(dedup_key().alias(KEY))
        .agg(F.min_by(F.struct(*cols), arrival).alias("_row"))
        .select(KEY, *[F.col("_row").getField(c).alias(c) for c in cols])
    )


def stream_clean_events(messages: DataFrame, table_path: str, checkpoint: str,
                        model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Consume every available message into the clean table, then return the table.

    Restarting from `checkpoint` neither loses nor repeats rows."""

    def finish(batch: DataFrame) -> DataFrame:
        return flag_quality(batch.withColumn("_ingested_at", F.current_timestamp()), model).withColumn(
            KEY, dedup_key()
        )

    run_to_end(write_batches(earliest_deliveries(messages), table_path, checkpoint, finish))
    return read_clean_table(messages.sparkSession, table_path)


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current clean log kept by `stream_clean_events`."""
    return read_latest(spark, table_path, CLEAN_SCHEMA + ", _key struct<event_id:string,p:int,o:bigint>").select(
        *CLEAN_COLUMNS
    )
