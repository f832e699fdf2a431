"""Incremental maintenance of stored tables instead of full rebuilds.

Tables are Parquet folders partitioned so that a batch touches few partitions: the
clean log by arrival day, the history by a hash bucket of the deal id, the snapshot by
day. A batch rewrites only the partitions it touches, with dynamic partition overwrite;
rows are first checkpointed to the session's checkpoint folder, because a job must not
overwrite files it is still reading. Replaying a batch writes the same rows again or
nothing, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.model import CLEAN_COLUMNS, HISTORY_COLUMNS
from dealflow.operators.clean import dedupe_events, flag_quality, flatten_events
from dealflow.operators.history import deal_history
from dealflow.operators.snapshot import daily_snapshot
from dealflow.sources.tables import has_data
from dealflow.workspace import shared_dir

BUCKET = "_bucket"


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def by_partition(df: DataFrame, partition: str) -> DataFrame:
    """Rows grouped by the output partition before a partitioned write, so each task
    writes few partitions (not every task a file in every partition); adaptive execution
    splits a heavy partition over several tasks and merges light ones."""
    return df.hint("rebalance", partition)


def _replace_partitions(df: DataFrame, path: str, partition: str, touched: DataFrame) -> None:
    """Replace the `touched` partitions (one small row each) by the rows of `df`. A dynamic
    overwrite leaves partitions without new rows alone, so those are emptied after it."""
    # Cut the lineage first: the partitions being replaced may be among the inputs.
    shared_dir(df.sparkSession)
    stable = df.checkpoint(eager=True)
    (
        by_partition(stable, partition).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    emptied = touched.join(stable.select(partition).distinct(), partition, "left_anti").distinct().collect()
    for (value,) in emptied:
        stable.limit(0).drop(partition).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}={value}")


# --- clean log -------------------------------------------------------------------------

ARRIVAL_DATE = "_arrival_date"


def _event_key() -> Column:
    # The event id, or for rows without one their own partition and offset.
    return F.when(
        F.col("event_id").isNotNull(), F.concat(F.lit("e:"), F.col("event_id"))
    ).otherwise(F.concat_ws(":", F.lit("n"), F.col("_kafka_partition"), F.col("_kafka_offset")))


def _arrival() -> Column:
    return F.struct("_kafka_timestamp", "_kafka_partition", "_kafka_offset")


def merge_clean(raw_batch: DataFrame, clean_path: str) -> DataFrame:
    """Upsert a batch of raw messages into the clean log stored at `clean_path`.

    The log is partitioned by the UTC date of each kept delivery's broker time. A new
    event lands in its day's partition; a stored row is replaced only by an earlier
    delivery of the same event, which rewrites the stored row's partition too. A
    redelivery that loses to the stored row, or a replayed batch, writes nothing. Only
    the key and arrival columns of the stored log are read to find collisions.
    """
    from dealflow.functions.time import utc_date

    spark = raw_batch.sparkSession
    new = dedupe_events(flatten_events(raw_batch)).withColumn("_k", _event_key())
    new = new.withColumn(ARRIVAL_DATE, utc_date("_kafka_timestamp"))
    if not has_data(spark, clean_path):
        first = flag_quality(new).withColumn(ARRIVAL_DATE, utc_date("_kafka_timestamp"))
        by_partition(first, ARRIVAL_DATE).write.mode("overwrite").partitionBy(ARRIVAL_DATE).parquet(clean_path)
        return read_clean(spark, clean_path)
    stored = spark.read.parquet(clean_path)
    known = stored.select(
        _event_key().alias("_k"), _arrival().alias("_old_arrival"), F.col(ARRIVAL_DATE).alias("_old_date")
    )
    # The batch's winners, materialized once: new events, and earlier deliveries of
    # stored ones (whose stored rows they beat).
    winners = (
        new.join(known.join(new.select("_k"), "_k", "left_semi"), "_k", "left")
        .where(F.col("_old_arrival").isNull() | (_arrival() < F.col("_old_arrival")))
        .checkpoint(eager=True)
    )
    beaten = winners.where(F.col("_old_arrival").isNotNull()).select("_k", F.col("_old_date").alias(ARRIVAL_DATE))
    stable = winners.drop("_old_arrival", "_old_date")
    days = stable.select(ARRIVAL_DATE).union(beaten.select(ARRIVAL_DATE)).distinct()
    if days.isEmpty():
        return read_clean(spark, clean_path)
    kept = (
        stored.join(F.broadcast(days), ARRIVAL_DATE, "left_semi")
        .withColumn("_k", _event_key())
        .join(beaten.select("_k"), "_k", "left_anti")
        .withColumn("_blank", F.array_contains("_quality_flags", "malformed_json"))
    )
    cols = [c for c in CLEAN_COLUMNS if c != "_quality_flags"] + ["_blank"]
    rows = flag_quality(kept.select(*cols).unionByName(stable.select(*cols)))
    rows = rows.withColumn(ARRIVAL_DATE, utc_date("_kafka_timestamp"))
    _replace_partitions(rows, clean_path, ARRIVAL_DATE, days)
    return read_clean(spark, clean_path)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


# --- deal history ----------------------------------------------------------------------

def merge_history(staged_batch: DataFrame, events_path: str, history_path: str, batch_id: str,
                  buckets: int = 64) -> DataFrame:
    """Apply one load batch of staged events to the stored history.

    The batch is stored under its own id (replaying it replaces it), then the history
    of every deal bucket the batch touches is rebuilt from all stored events of those
    buckets, so a late event rewrites the versions, keys and validity of its deal.
    """
    spark = staged_batch.sparkSession
    batch = staged_batch.withColumn(BUCKET, _bucket(F.col("deal_id"), buckets))
    by_partition(batch, BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(
        f"{events_path.rstrip('/')}/_load={batch_id}"
    )
    touched = batch.select(BUCKET).distinct()
    events = spark.read.parquet(events_path).join(F.broadcast(touched), BUCKET, "left_semi")
    rebuilt = deal_history(events.drop(BUCKET, "_load")).withColumn(BUCKET, _bucket(F.col("deal_id"), buckets))
    _replace_partitions(rebuilt, history_path, BUCKET, touched)
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)


def load_batches(events: DataFrame, column: str = "_ingested_at") -> list:
    """The distinct load-batch stamps, in order (one small row per batch)."""
    return [r[0] for r in events.select(column).distinct().orderBy(column).collect()]


# --- daily snapshot --------------------------------------------------------------------

def extend_snapshot(history: DataFrame, snapshot_path: str, days: Sequence[dt.date]) -> DataFrame:
    """Add (or replace) the snapshot rows of each given day, one day at a time."""
    spark = history.sparkSession
    for day in days:
        rows = daily_snapshot(history, day, start=day).drop("snapshot_date")
        rows.write.mode("overwrite").parquet(f"{snapshot_path.rstrip('/')}/snapshot_date={day}")
    return read_snapshot(spark, snapshot_path)


def read_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    from dealflow.model import SNAPSHOT_COLUMNS

    return spark.read.parquet(snapshot_path).select(*SNAPSHOT_COLUMNS)
