"""Approximate and sampled views for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.time import utc_date


def approx_daily_active_deals(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct deals with activity per UTC day (HyperLogLog++, relative
    standard deviation `rsd`)."""
    return (
        events.where(F.col("deal_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(utc_date("event_timestamp").alias("day"))
        .agg(F.approx_count_distinct("deal_id", rsd).cast("double").alias("active_deals"))
    )


def approx_stage_hour_percentiles(transitions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of hours per stage left; the rank
    error is at most 1 / `accuracy` of the group's rows."""
    hours = F.col("hours_in_stage")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return (
        transitions.where(hours.isNotNull())
        .groupBy(F.col("from_stage").alias("stage"))
        .agg(F.count(hours).alias("hours"), q.alias("_q"))
        .select("stage", "hours", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def sample_events(events: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each row kept with probability `fraction`, by a hash of the seed and the message's
    partition and offset: the same seed on the same rows returns the same sample, however
    the rows are stored or split."""
    place = F.xxhash64(F.lit(seed), F.col("_kafka_partition"), F.col("_kafka_offset"))
    return events.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30)))
