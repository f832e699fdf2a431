"""The hourly refresh at the cost of what arrived.

Every table is a folder of runs. A run adds the new messages and events, and writes the history,
transitions and snapshot days of the deals that the new events touch; a deal's rows in the latest
run that touched it replace those of earlier runs. Files that were stored before are never
changed, so readers are not disturbed, and a run counts only once its report is stored, which
comes last: all tables move on together. A run that was stopped is repeated from the stream's
checkpoint with the same messages under the same number, and replaces what it left.

Few new events were delivered before, and few deals were touched by an earlier run. Their hashes
are sent to all tasks, so that only the rows they concern are shuffled and compared.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.time import utc_date
from dealflow.model import DEFAULT_MODEL, EVENT_ORDER, StageModel
from dealflow.operators import marts
from dealflow.operators.checks import CheckFailed, check_unique
from dealflow.operators.clean import decode_envelope, dedupe_events, flag_quality, flatten_events, stage_events
from dealflow.operators.history import deal_history, stage_transitions
from dealflow.operators.snapshot import daily_snapshot
from dealflow.plans.incremental import by_partition
from dealflow.plans.refresh import RunLock
from dealflow.sources.tables import has_data, overwrite_table
from dealflow.streaming.upserts import run_to_end
from dealflow.workspace import shared_dir

#: Events are stored in so many groups of deals; a run reads only the groups of its deals.
BUCKETS = 64
#: Up to so many hashes (8 bytes each) are sent to every task; beyond, all rows are shuffled.
LISTED_KEYS = 1 << 22
#: Messages repeat most of their text, which this codec stores in less space than the default one.
COMPRESSION = "zstd"
#: What the history and the transitions need of an event.
DEAL_EVENT_COLUMNS = (
    "deal_id", "event_type", "owner", "deal_name", "deal_value_rm", "old_stage", "new_stage", "metadata_vertical",
    *EVENT_ORDER,
)
#: Tables whose rows belong to a deal, and tables that each run writes in full.
DEAL_TABLES = ("deal_history", "stage_transitions", "daily_snapshot")
MARTS = ("conversion_funnel", "stage_velocity", "rep_performance", "revenue_forecast")
REPORT_COLUMNS = (
    "month", "new_messages", "new_events", "deals_touched", "clean_rows", "history_rows", "transition_rows",
    "weighted_value",
)


def _bucket(deal_id: str) -> Column:
    return F.pmod(F.xxhash64(deal_id), F.lit(BUCKETS)).cast("int").alias("_bucket")


def _delivery(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}{c}") for c in ("_kafka_partition", "_kafka_offset")]


def run_reports(spark: SparkSession, folder: str) -> DataFrame | None:
    """One row per finished run, or None before the first."""
    path = f"{folder}/runs"
    return spark.read.parquet(path) if has_data(spark, path) else None


def last_run(spark: SparkSession, folder: str) -> Row | None:
    """The report of the latest finished run."""
    reports = run_reports(spark, folder)
    return reports.orderBy(F.desc("run")).first() if reports is not None else None


def _runs(spark: SparkSession, folder: str, name: str, until: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}").where(F.col("run") <= until)


def read_events(spark: SparkSession, folder: str, until: int) -> DataFrame:
    """The clean log as of run `until`, with each row's bucket and run."""
    replaced = _runs(spark, folder, "replaced_events", until).select(*_delivery())
    return _runs(spark, folder, "clean_log", until).join(replaced, ["_kafka_partition", "_kafka_offset"], "left_anti")


def split_rows(rows: DataFrame, key: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose `key` may be among the distinct `hashes` (one column, `_hash`), and rows whose key is not."""
    if hashes.count() > LISTED_KEYS:
        return rows, rows.where(F.lit(False))
    hashed = rows.withColumn("_hash", key)
    return tuple(hashed.join(F.broadcast(hashes), "_hash", how).drop("_hash") for how in ("left_semi", "left_anti"))


def revisited_deals(spark: SparkSession, folder: str, until: int) -> DataFrame:
    """Deals that several runs up to `until` touched, with the latest of these runs."""
    touched = _runs(spark, folder, "touched_deals", until).groupBy(F.col("deal_id").alias("_deal"))
    return touched.agg(F.max("run").alias("_latest"), F.count("*").alias("_times")).where("_times > 1").drop("_times")


def _deal_hashes(revisited: DataFrame) -> DataFrame:
    return revisited.select(F.xxhash64("_deal").alias("_hash")).distinct()


def read_deal_rows(spark: SparkSession, folder: str, name: str, until: int,
                   revisited: DataFrame | None = None) -> DataFrame:
    """A table of `DEAL_TABLES` as of run `until`: each deal's rows from its latest run on.

    `revisited` may give the stored result of `revisited_deals`."""
    latest = revisited_deals(spark, folder, until) if revisited is None else revisited
    again, once = split_rows(_runs(spark, folder, name, until), F.xxhash64("deal_id"), _deal_hashes(latest))
    current = again.join(latest, F.col("deal_id").eqNullSafe(F.col("_deal")), "left").where(
        F.col("_latest").isNull() | (F.col("run") >= F.col("_latest"))
    )
    return once.unionByName(current.drop("_deal", "_latest")).drop("run")


def read_refreshed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table as the latest finished run left it: `raw_log`, `clean_log`, or one of
    `DEAL_TABLES` or `MARTS`."""
    run = last_run(spark, folder)
    if run is None:
        raise ValueError(f"no finished run in {folder}")
    if name == "clean_log":
        return read_events(spark, folder, run["run"]).drop("_bucket", "run")
    if name in DEAL_TABLES:
        return read_deal_rows(spark, folder, name, run["run"])
    if name in MARTS:
        return spark.read.parquet(f"{folder}/{name}/run={run['run']}")
    return spark.read.option("mergeSchema", "true").parquet(f"{folder}/raw_log").where(F.col("run") <= run["run"]).drop("run")


def _event_hash() -> Column:
    """Equal for deliveries of one event; rows without an event id are told apart by their place."""
    places = [F.when(F.col("event_id").isNull(), c) for c in _delivery()]
    return F.xxhash64("event_id", *places).alias("_hash")


def new_events(events: DataFrame, before: Row | None, folder: str, number: int) -> DataFrame:
    """The first deliveries among `events` that change the clean log: unknown events, and earlier
    deliveries of known ones.

    The latter carry the stored row's place and deal in `_old`. Of the stored log only the event
    ids and the columns of their delivery are read.
    """
    spark = events.sparkSession
    place = F.struct("_kafka_timestamp", *_delivery(), "deal_id")
    unknown = F.lit(None).cast(events.select(place).schema[0].dataType).alias("_old")
    stored = None if before is None else read_events(spark, folder, before["run"]).where("event_id is not null")
    hashes = events.select(_event_hash())
    if stored is not None:
        hashes = hashes.union(stored.select(_event_hash()))
    repeated = overwrite_table(
        hashes.groupBy("_hash").count().where("count > 1").select("_hash"), f"{folder}/repeated_events/run={number}"
    )
    again, once = split_rows(events, _event_hash(), repeated)
    known = dedupe_events(again)
    if stored is None:
        return once.select("*", unknown).union(known.select("*", unknown))
    stored = split_rows(stored, _event_hash(), repeated)[0].select(F.col("event_id").alias("_id"), place.alias("_old"))
    known = known.join(stored, F.col("event_id") == F.col("_id"), "left").drop("_id")
    earlier = F.struct("_kafka_timestamp", *_delivery()) < F.struct(
        "_old._kafka_timestamp", "_old._kafka_partition", "_old._kafka_offset"
    )
    return once.select("*", unknown).union(known.where(F.col("_old").isNull() | earlier))


def gate(events: DataFrame, raw_rows: int, clean_rows: int) -> None:
    """Raise one error listing what is wrong with the clean log that `events` would make."""
    repeated = check_unique(events, "event_id").count()
    causes = [
        cause for cause, failed in (
            ("it is empty", not clean_rows),
            (f"it has {clean_rows} rows and the raw log {raw_rows}", clean_rows > raw_rows),
            (f"{repeated} event ids repeat", repeated),
        ) if failed
    ]
    if causes:
        raise CheckFailed("clean log gate failed: " + "; ".join(causes))


def apply_messages(messages: DataFrame, number: int, folder: str, as_of: dt.date, lock: RunLock,
                   model: StageModel = DEFAULT_MODEL) -> None:
    """Run `number`: bring all tables in `folder` up to date with a batch of new messages."""
    spark = messages.sparkSession
    before = last_run(spark, folder)
    if before is not None and number <= before["run"]:
        return

    def write(df: DataFrame, name: str) -> DataFrame:
        return overwrite_table(df, f"{folder}/{name}/run={number}", compression=COMPRESSION)

    raw = write(decode_envelope(messages, keep_extra=True), "raw_log")
    new_messages, first = raw.agg(F.count("*"), F.min(utc_date("_kafka_timestamp"))).first()
    shared_dir(spark)
    parsed = flatten_events(raw).persist()
    events = new_events(parsed, before, folder, number).checkpoint()
    parsed.unpersist()
    added = events.where("_old is null")
    new_rows, deals = added.agg(F.count("*"), F.count_distinct("deal_id")).first()
    raw_rows, clean_rows = (
        count + (before[name] if before else 0) for count, name in ((new_messages, "raw_rows"), (new_rows, "clean_rows"))
    )
    gate(events, raw_rows, clean_rows)

    bucketed = flag_quality(events, model).withColumn("_bucket", _bucket("deal_id"))
    # A deal's events lie together, so that files and later shuffles store what they share only once.
    bucketed = by_partition(bucketed, "_bucket").sortWithinPartitions("_bucket", "deal_id", *EVENT_ORDER)
    overwrite_table(bucketed, f"{folder}/clean_log/run={number}", ["_bucket"], compression=COMPRESSION)
    write(events.where("_old is not null").select("_old.*"), "replaced_events")
    touched = write(events.select("deal_id").union(events.where("_old is not null").select("_old.deal_id")).distinct(), "touched_deals")

    # New events all belong to touched deals; earlier ones are needed of the deals that had some.
    # The buckets prune the scan of those; at most BUCKETS rows are broadcast.
    revisited = write(revisited_deals(spark, folder, number), "revisited_deals").drop("run")
    wanted = revisited.where(F.col("_latest") == number).select("_deal")
    buckets = F.broadcast(wanted.select(_bucket("_deal")).distinct())
    stored = read_events(spark, folder, number)
    earlier = stored.where(F.col("run") < number).join(buckets, "_bucket").select(*DEAL_EVENT_COLUMNS)
    earlier = split_rows(earlier, F.xxhash64("deal_id"), _deal_hashes(wanted))[0].join(
        wanted, F.col("deal_id").eqNullSafe(F.col("_deal")), "left_semi"
    )
    added = stored.where(F.col("run") == number).select(*DEAL_EVENT_COLUMNS)
    staged = stage_events(added.union(earlier).checkpoint())
    history = write(deal_history(staged), "deal_history")
    write(stage_transitions(staged, model), "stage_transitions")
    days = daily_snapshot(history, as_of)
    if before is not None and before["as_of"] < as_of:
        others = read_deal_rows(spark, folder, "deal_history", number, revisited).join(
            touched.select(F.col("deal_id").alias("_deal")), F.col("deal_id").eqNullSafe(F.col("_deal")), "left_anti"
        )
        days = days.union(daily_snapshot(others, as_of, start=before["as_of"] + dt.timedelta(days=1)))
    write(days, "daily_snapshot")

    history, transitions = (read_deal_rows(spark, folder, t, number, revisited) for t in DEAL_TABLES[:2])
    write(marts.conversion_funnel(history, transitions, model), "conversion_funnel")
    write(marts.stage_velocity(transitions, model), "stage_velocity")
    write(marts.rep_performance(history, model), "rep_performance")
    forecast = write(marts.revenue_forecast(history, model), "revenue_forecast")
    weighted = forecast.agg(F.coalesce(F.sum("weighted_value"), F.lit(0)).cast("decimal(20,2)")).first()[0]
    report = spark.createDataFrame(
        [(first.replace(day=1), new_messages, new_rows, deals, raw_rows, clean_rows, history.count(),
          transitions.count(), weighted, as_of)],
        "month date, new_messages long, new_events long, deals_touched long, raw_rows long, clean_rows long, "
        "history_rows long, transition_rows long, weighted_value decimal(20,2), as_of date",
    )
    lock.check()
    write(report.coalesce(1), "runs")


def refresh_new_messages(stream: DataFrame, folder: str, as_of: dt.date, model: StageModel = DEFAULT_MODEL) -> None:
    """Bring the tables in `folder` up to date with what `stream` delivered since the last call.

    Without new messages nothing changes. A failed gate, an unreadable stored table or a second
    run at the same time raises and leaves all tables as they were.
    """
    with RunLock(stream.sparkSession, f"{folder}/_run.lock") as lock:
        apply = partial(apply_messages, folder=folder, as_of=as_of, lock=lock, model=model)
        query = (
            stream.writeStream.foreachBatch(lambda batch, number: apply(batch, number))
            .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start()
        )
        run_to_end(query)
