"""Encode clean events as keyed JSON messages and publish them to a topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.time import iso_text_at_offset
from dealflow.model import EVENT_ORDER
from dealflow.operators.clean import flatten_events
from dealflow.operators.sequence import with_neighbors
from dealflow.sources.stream import read_event_stream
from dealflow.streaming.ingest import ingest_available, read_raw


def encode_events(events: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Clean events to messages: key = deal id bytes (null stays null), value = the
    JSON event with every field present (nulls written as null), the amount as a
    number and the event time in ISO 8601 at a fixed offset."""
    payload = F.struct(
        "event_id", "deal_id", "event_type", "owner", "deal_name", "deal_value_rm",
        "old_stage", "new_stage",
        iso_text_at_offset("event_timestamp", offset_hours).alias("timestamp"),
        F.struct(F.col("metadata_source").alias("source"), F.col("metadata_vertical").alias("vertical")).alias(
            "metadata"
        ),
    )
    return events.select(
        F.col("deal_id").cast("binary").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        *EVENT_ORDER,
    )


def order_for_publish(encoded: DataFrame, partitions: int | None = None) -> DataFrame:
    """All messages of a key in one partition, in event order, ready to send in order.

    Per-key order needs one writer per key; different keys, and messages without one, spread over
    partitions."""
    spread = ["key", F.when(F.col("key").isNull(), F.xxhash64(*EVENT_ORDER))]
    dealt = encoded.repartition(partitions, *spread) if partitions else encoded.repartition(*spread)
    return dealt.sortWithinPartitions("key", *[F.col(c).asc_nulls_first() for c in EVENT_ORDER])


def publish_events(encoded: DataFrame, format: str = "kafka", options: Mapping[str, str] | None = None,
                   path: str | None = None, topic: str | None = None) -> None:
    """Send ordered messages to a topic with acknowledgement from all replicas.

    A failed delivery fails the write, and so the job. With a file format, the messages
    are added to `path` instead (for offline use). Given a `topic` name too, they are stored with
    the topic, partition, offset and time that a broker would add, so that `path` can be read as a
    topic; offsets start afresh with every call."""
    ordered = order_for_publish(encoded).select("key", "value")
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("kafka.acks", "all")
        opts.setdefault("kafka.enable.idempotence", "true")
        ordered.write.format("kafka").options(**opts).save()
    else:
        if topic is not None:
            place = F.monotonically_increasing_id()
            ordered = ordered.select(
                "key", "value", F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
                place.bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"), F.current_timestamp().alias("timestamp"),
            )
        ordered.write.mode("append").format(format).options(**opts).save(path)


def replay_events(log: DataFrame, folder: str, **sink: object) -> DataFrame:
    """Refill an empty topic from the clean event log and return what a consumer then reads.

    One row per message: the event's fields, and its 1-based `position` among the messages of its
    deal in the order read (null without a deal). The topic is read back as a stream from its
    start. `sink` holds the arguments of `publish_events`; without any, a topic of files in
    `folder` is used. For Kafka, `source` holds the options to read the topic back.
    """
    spark = log.sparkSession
    source = sink.pop("source", None)
    if not sink:
        sink = {"format": "parquet", "path": f"{folder}/topic", "topic": "deal-events"}
    publish_events(encode_events(log), **sink)
    stream = read_event_stream(spark, sink.get("format", "kafka"), sink.get("path"), source)
    ingest_available(stream, f"{folder}/raw_log", f"{folder}/checkpoint")
    events = flatten_events(read_raw(spark, f"{folder}/raw_log"))
    fields = events.columns[: events.columns.index("_kafka_partition")]
    read = with_neighbors(events, "deal_id", ["_kafka_partition", "_kafka_offset"], position="position")
    return read.select(*fields, F.when(F.col("deal_id").isNotNull(), F.col("position")).alias("position"))
