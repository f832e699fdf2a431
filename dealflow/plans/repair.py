"""Audit a stored deal history against a rebuild from the event log, and repair it.

Each repair writes a new version of the table beside the old ones; a small table names the current
version, so readers see the whole repair or none of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.checks import CheckFailed
from dealflow.operators.clean import stage_events
from dealflow.operators.history import deal_history
from dealflow.sources.tables import overwrite_table


def table_difference(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows that `stored` lacks ('missing') and rows it has too many ('stale').

    Whole rows are compared, nulls as equal; a row that occurs more often on one side is listed
    once for each surplus copy. Equal rows are counted before they are shuffled.
    """
    both = wanted.withColumn("_n", F.lit(1)).unionByName(stored.withColumn("_n", F.lit(-1)))
    surplus = both.groupBy(*wanted.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return surplus.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n")))).select(
        F.when(F.col("_n") > 0, "missing").otherwise("stale").alias("change"), *wanted.columns
    )


def repaired(stored: DataFrame, difference: DataFrame) -> DataFrame:
    """`stored` without the stale rows of a difference and with its missing ones."""
    missing, stale = (difference.where(F.col("change") == c).drop("change") for c in ("missing", "stale"))
    return stored.exceptAll(stale).unionByName(missing)


def repair_history(log: DataFrame, folder: str) -> DataFrame:
    """Bring the history stored in `folder` in line with a rebuild from the event log.

    Returns the differences found before the repair. The repaired table is written aside and
    audited again before it becomes the one that `read_stored_history` returns; if a difference
    remains, the job fails and the earlier table stays.
    """
    spark = log.sparkSession
    wanted = overwrite_table(deal_history(stage_events(log)), f"{folder}/rebuilt/{uuid.uuid4().hex[:12]}")
    stored = read_stored_history(spark, folder)
    number = stored_versions(spark, folder)[-1] + 1
    found = overwrite_table(table_difference(stored, wanted), f"{folder}/differences/version={number}")
    if not found.isEmpty():
        table = overwrite_table(repaired(stored, found), f"{folder}/deal_history/version={number}")
        left = table_difference(table, wanted).count()
        if left:
            raise CheckFailed(f"{left} rows of the history still differ after the repair")
        publish_history(spark, folder, number)
    return found


def publish_history(spark: SparkSession, folder: str, number: int) -> None:
    """Make a written version of the stored history the current one."""
    spark.range(1).select(F.lit(number).alias("version")).coalesce(1).write.mode("append").parquet(f"{folder}/current")


def stored_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the versions that were current so far, in order: one for each repair."""
    return [row.version for row in spark.read.parquet(f"{folder}/current").orderBy("version").collect()]


def read_stored_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/deal_history/version={stored_versions(spark, folder)[-1]}")


def store_history(history: DataFrame, folder: str) -> None:
    """Store a deal history in a new folder, as its first version."""
    overwrite_table(history, f"{folder}/deal_history/version=0")
    publish_history(history.sparkSession, folder, 0)
