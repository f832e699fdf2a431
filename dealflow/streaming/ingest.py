"""Drain the topic into the raw log and stop: the scheduled ingest step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.model import RAW_COLUMNS
from dealflow.operators.clean import decode_envelope
from dealflow.sources.stream import append_raw
from dealflow.sources.tables import has_data


def ingest_available(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append everything that arrived since the last checkpoint to the raw log, then
    stop.

    One writer per checkpoint; a rerun with no new messages appends nothing. Envelope
    columns the source adds later are appended too; `read_raw` merges the schemas.
    """
    raw = decode_envelope(stream, keep_extra=True)
    query = append_raw(raw, table_path, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_raw(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw log as a batch DataFrame, with envelope columns added over time."""
    return spark.read.option("mergeSchema", "true").parquet(table_path)


def raw_log_or_empty(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw log, or an empty frame of its columns before the first drain."""
    if has_data(spark, table_path):
        return read_raw(spark, table_path)
    schema = "deal_id string, raw_payload string, topic string, _kafka_partition int, " \
             "_kafka_offset bigint, _kafka_timestamp timestamp, _ingested_at timestamp"
    return spark.createDataFrame([], schema).select(*[F.col(c) for c in RAW_COLUMNS])
