"""Keyed streaming results kept current across micro-batches and restarts.

A stateful streaming aggregation (state in Spark's checkpointed state store) emits, in
update mode, the new value of every key a micro-batch touched. Each micro-batch's
updates are written to their own folder `_batch=<id>`, replaced whole when a batch is
replayed after a failure, so the sink is idempotent. Readers take the row of the
latest batch for each key (a `max_by` aggregate), which is the current value.

So that readers need not go through every update ever written, the stream merges ten finished
batches into one folder `_batches=<first>-<last>`, ten of those into a larger one, and so on. A row
is rewritten once per level, and a reader opens about ten folders per level. A merge counts once it
is complete, and changes or removes nothing: readers that have started and restarts of the stream
are not disturbed. `replaced_folders` names what may be deleted when no reader needs it any more.
"""

from __future__ import annotations

from collections.abc import Callable
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealflow.sources.tables import folder_names, has_data

KEY = "_key"
BATCH = "_batch"
#: So many folders of one level are merged into one of the next.
MERGED = 10


def write_batches(updates: DataFrame, table_path: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  output_mode: str = "update", available_now: bool = True) -> StreamingQuery:
    """Start a stream writing each micro-batch's keyed updates to `table_path`.

    `updates` must carry a `_key` column. `transform` is applied to each micro-batch
    (a batch DataFrame) before it is written.
    """
    base = table_path.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batches(batch.sparkSession, base, batch_id)
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{base}/{BATCH}={batch_id}")

    writer = (
        updates.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stored_folders(spark: SparkSession, table_path: str) -> dict[str, tuple[int, int]]:
    """The first and last batch of every single and every completely merged folder."""
    found = {}
    for name in folder_names(spark, table_path):
        kind, _, batches = name.partition("=")
        if kind == BATCH or kind == f"{BATCH}es" and "_SUCCESS" in folder_names(spark, f"{table_path}/{name}"):
            first, _, last = batches.partition("-")
            found[name] = int(first), int(last or first)
    return found


def current_folders(spark: SparkSession, table_path: str, until: float = inf) -> list[str]:
    """The fewest folders that together hold every batch up to `until` once, latest first."""
    folders = _stored_folders(spark, table_path)
    chosen = []
    for name, (first, last) in sorted(folders.items(), key=lambda f: (-f[1][1], f[1][0])):
        if last <= until:
            chosen.append(name)
            until = first - 1
    return chosen


def replaced_folders(spark: SparkSession, table_path: str) -> list[str]:
    """Folders whose batches have been merged into others."""
    return sorted(set(_stored_folders(spark, table_path)) - set(current_folders(spark, table_path)))


def merge_batches(spark: SparkSession, table_path: str, next_batch: int) -> None:
    """Merge the finished batches before `next_batch` if they complete a level."""
    span = 1
    while next_batch and next_batch % (span * MERGED) == 0:
        span *= MERGED
    first, last = next_batch - span, next_batch - 1
    name = f"{BATCH}es={first}-{last}"
    stored = _stored_folders(spark, table_path) if span > 1 else {}
    if span == 1 or name in stored:
        return
    parts = [f for f in current_folders(spark, table_path, last) if stored[f][0] >= first]
    if parts:
        # What an interrupted merge left behind are some of the same rows, so appending is safe.
        _latest_rows(spark, table_path, parts).write.mode("append").parquet(f"{table_path}/{name}")


def _latest_rows(spark: SparkSession, table_path: str, folders: list[str]) -> DataFrame:
    """The key and the latest row of every key in some of a table's folders."""
    stored = spark.read.parquet(*[f"{table_path}/{name}" for name in folders])
    last_batch = F.regexp_extract("_metadata.file_path", rf"/{BATCH}(?:es)?=(?:\d+-)?(\d+)/[^/]*$", 1).cast("long")
    cols = [c for c in stored.columns if c != KEY]
    return (
        stored.groupBy(KEY)
        .agg(F.max_by(F.struct(*cols), last_batch).alias("_row"))
        .select(KEY, *[F.col("_row").getField(c).alias(c) for c in cols])
    )


def read_latest(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """The current row of every key: the one written by the latest micro-batch."""
    if schema is not None and not has_data(spark, table_path):
        return spark.createDataFrame([], schema)
    base = table_path.rstrip("/")
    return _latest_rows(spark, base, current_folders(spark, base)).drop(KEY)
