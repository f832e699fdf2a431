"""The deal-event topic as a streaming source, and the append-only raw log sink."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealflow.model import ENVELOPE_SCHEMA
from dealflow.sources.tables import is_folder, table_path


def read_event_stream(spark: SparkSession, format: str = "parquet", path: str | None = None,
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to the deal-event topic as a stream of message envelopes
    (key, value, topic, partition, offset, timestamp).

    With `format="kafka"`, pass the broker, topic and security settings in `options`
    (e.g. `kafka.bootstrap.servers`, `subscribe`, `startingOffsets=earliest`). With a
    file format, `path` is a folder of envelope files and new files are new messages;
    `options` may hold e.g. `pathGlobFilter` or `maxFilesPerTrigger`.
    """
    reader = spark.readStream.format(format)
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("startingOffsets", "earliest")
    else:
        reader = reader.schema(ENVELOPE_SCHEMA)
    reader = reader.options(**opts)
    return reader.load(path) if path is not None else reader.load()


def table_files(spark: SparkSession, name: str, root: str) -> dict[str, str]:
    """Options that make a file stream read the table `name` under a folder of tables.

    A table is one file or a folder of files. A stream can only watch folders, so a single file is
    picked by its name from the folder it lies in.
    """
    path = table_path(root, name)
    return {"path": path} if is_folder(spark, path) else {"path": root, "pathGlobFilter": f"{name}.parquet"}


def append_raw(stream: DataFrame, table_path: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet raw-log table, tracking progress in `checkpoint`.

    The file sink commits each micro-batch once, so a restart from the checkpoint
    neither loses nor repeats rows. Read the table with `mergeSchema` to see envelope
    columns added later.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
