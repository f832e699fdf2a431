"""Runnable jobs: each takes a Spark session and the folder holding the input tables
(`<root>/<table>.parquet`) and returns its result as a DataFrame.

Inputs: `deal_messages` (topic messages), `deal_log` (clean event log),
`deal_versions` (stored deal history) and `stage_moves` (stored transition fact).
Jobs that keep state (streams, incremental merges, the refresh) write under a fresh
folder inside the session's checkpoint folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.time import utc_date
from dealflow.model import DEFAULT_MODEL, EVENT_ORDER, RAW_COLUMNS
from dealflow.operators import activity, checks, markov, marts, messages, outcomes, sampling, scoring
from dealflow.operators.clean import (
    STAGED_NAMES,
    flag_counts,
    preview,
    raw_from_messages,
    rebuild_clean,
    stage_events,
)
from dealflow.operators.history import (
    current_versions,
    deal_history,
    deal_state_as_of,
    in_force_at,
    stage_transitions,
)
from dealflow.operators.snapshot import daily_snapshot
from dealflow.plans import hourly, incremental, refresh, repair, tested
from dealflow.sources.publish import encode_events, order_for_publish, publish_events, replay_events
from dealflow.sources.stream import read_event_stream, table_files
from dealflow.sources.tables import export_marts, publish_view, read_table, table_path
from dealflow.streaming import clean_stream, monitors
from dealflow.streaming.ingest import ingest_available, raw_log_or_empty
from dealflow.workspace import new_run_dir, shared_dir

# Default parameters of the reports.
AS_OF_DATE = dt.date(2026, 10, 15)
AS_OF = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)
POINT_IN_TIME = dt.datetime(2026, 8, 15, tzinfo=dt.timezone.utc)
MERGE_CUTOFF = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
SNAPSHOT_STORED_UNTIL = dt.date(2026, 9, 30)


def _ts(value: dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, "deal_messages", root)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, "deal_log", root)


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, "deal_versions", root)


def _moves(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, "stage_moves", root)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_clean(raw_from_messages(_messages(spark, root)))


def _stored_clean(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Columns of the clean log written once to the checkpoint folder, for jobs that read it more
    than once (recomputing it would parse and shuffle every message again)."""
    shared_dir(spark)
    return _clean(spark, root).select(*columns or "*").checkpoint(eager=True)


def _message_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_event_stream(spark, "parquet", options=table_files(spark, "deal_messages", root))


# --- marts -----------------------------------------------------------------------------

def build_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct deals that reached each ordered stage, the next stage's count and the
    conversion rate between them."""
    return marts.conversion_funnel(_versions(spark, root), _moves(spark, root))


def build_stage_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Days spent per stage left (mean, exact median, min, max), deals, bottleneck."""
    return marts.stage_velocity(_moves(spark, root))


def build_rep_performance(spark: SparkSession, root: str) -> DataFrame:
    """Deals, wins, win rate and won / lost / open value per current owner."""
    return marts.rep_performance(_versions(spark, root))


def build_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Deals, value and probability-weighted value per current stage."""
    return marts.revenue_forecast(_versions(spark, root))


def weighted_current_deals(spark: SparkSession, root: str) -> DataFrame:
    """Current, not-lost deal versions with their stage win probability."""
    return marts.weight_deals(_versions(spark, root)).select(
        "deal_id", "deal_stage", "deal_value", "win_probability"
    )


def open_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The forecast of the open stages only."""
    return marts.open_forecast(build_revenue_forecast(spark, root))


def forecast_for_display(spark: SparkSession, root: str) -> DataFrame:
    """The forecast with doubles and stages ranked in business order."""
    return marts.forecast_for_display(build_revenue_forecast(spark, root))


def forecast_by_owner(spark: SparkSession, root: str) -> DataFrame:
    """The weighted forecast per current owner and stage."""
    return marts.forecast_by(_versions(spark, root), ["deal_owner"])


def rep_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Owners ranked by won value with the seven manager-facing columns."""
    return marts.leaderboard(build_rep_performance(spark, root))


def rep_performance_as_of(spark: SparkSession, root: str, at: dt.datetime = POINT_IN_TIME) -> DataFrame:
    """Owner performance over the versions in force at a past instant."""
    return marts.owner_performance(in_force_at(_versions(spark, root), _ts(at)))


def forecast_accuracy(spark: SparkSession, root: str, at: dt.datetime = POINT_IN_TIME) -> DataFrame:
    """The forecast as it stood at a past instant against the deals won since."""
    return marts.forecast_accuracy(_versions(spark, root), _ts(at))


def funnel_by_vertical(spark: SparkSession, root: str) -> DataFrame:
    """The conversion funnel within each business vertical."""
    return marts.funnel_by(_versions(spark, root), _moves(spark, root), ["deal_vertical"])


def velocity_by_vertical(spark: SparkSession, root: str) -> DataFrame:
    """Stage velocity within each vertical, bottlenecks judged per vertical."""
    return marts.velocity_by(_moves(spark, root), ["deal_vertical"])


def velocity_by_owner(spark: SparkSession, root: str) -> DataFrame:
    """Stage velocity per owner recorded on the moves, bottlenecks judged per owner:
    which reps' deals sit longest in which stage."""
    return marts.velocity_by(_moves(spark, root), ["deal_owner"])


def forecast_by_vertical(spark: SparkSession, root: str) -> DataFrame:
    """The weighted forecast per business vertical and current stage."""
    return marts.forecast_by(_versions(spark, root), ["deal_vertical"])


def win_rate_by_vertical(spark: SparkSession, root: str) -> DataFrame:
    """Won, lost and open deal counts and win rates per vertical over current deals."""
    from dealflow.functions.numeric import rounded_percent

    stage = F.col("deal_stage")
    model = DEFAULT_MODEL
    agg = current_versions(_versions(spark, root)).groupBy("deal_vertical").agg(
        F.count_distinct("deal_id").cast("long").alias("total_deals"),
        F.count_distinct(F.when(stage.isin(*model.won), F.col("deal_id"))).cast("long").alias("won_deals"),
        F.count_distinct(F.when(stage.isin(*model.lost), F.col("deal_id"))).cast("long").alias("lost_deals"),
        F.count_distinct(F.when(stage.isin(*model.open), F.col("deal_id"))).cast("long").alias("open_deals"),
    )
    return agg.select(
        "*",
        rounded_percent("won_deals", "total_deals").alias("win_rate"),
        rounded_percent("won_deals", F.col("won_deals") + F.col("lost_deals")).alias("closed_win_rate"),
    )


def headline_figures(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's one-row headline from the four marts."""
    versions, moves = _versions(spark, root), _moves(spark, root)
    return marts.headline_kpis(
        marts.rep_performance(versions), marts.revenue_forecast(versions),
        marts.stage_velocity(moves), marts.conversion_funnel(versions, moves),
    )


def export_marts_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Freeze the four marts to Parquet folders and report their row counts."""
    versions, moves = _versions(spark, root), _moves(spark, root)
    target = path or new_run_dir(spark, "mart-export")
    return export_marts(
        {
            "conversion_funnel": marts.conversion_funnel(versions, moves),
            "stage_velocity": marts.stage_velocity(moves),
            "rep_performance": marts.rep_performance(versions),
            "revenue_forecast": marts.revenue_forecast(versions),
        },
        target,
    )


# --- history, transitions and snapshot ------------------------------------------------

def build_deal_history(spark: SparkSession, root: str) -> DataFrame:
    """The type 2 deal history rebuilt from the clean event log."""
    return deal_history(stage_events(_log(spark, root)))


def build_stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    """The stage-transition fact rebuilt from the clean event log."""
    return stage_transitions(stage_events(_log(spark, root)))


def staged_events_view(spark: SparkSession, root: str) -> DataFrame:
    """The clean event log published to SQL as `staged_deal_events`."""
    return publish_view(spark, "staged_deal_events", table_path(root, "deal_log"), STAGED_NAMES)


def current_deal_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every history row flagged current."""
    return current_versions(_versions(spark, root))


def deal_state_as_of_job(spark: SparkSession, root: str, at: dt.datetime = POINT_IN_TIME) -> DataFrame:
    """The version of every deal in force at an instant."""
    return deal_state_as_of(_versions(spark, root), _ts(at))


def build_daily_snapshot(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """One end-of-day row per deal version and covered day up to `as_of`."""
    return daily_snapshot(_versions(spark, root), as_of)


def stage_value_by_day(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Deals and value per stage at the end of every day."""
    snap = daily_snapshot(_versions(spark, root), as_of)
    return snap.groupBy("snapshot_date", "deal_stage").agg(
        F.count_distinct("deal_id").cast("long").alias("deals"),
        F.sum("deal_value").cast("decimal(20,2)").alias("total_value"),
    )


def owner_open_value_by_day(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Per owner and day, open deals held with full and weighted value."""
    from dealflow.functions.stages import win_probability

    snap = daily_snapshot(_versions(spark, root), as_of).where(F.col("deal_stage").isin(*DEFAULT_MODEL.open))
    return snap.groupBy("snapshot_date", "deal_owner").agg(
        F.count_distinct("deal_id").cast("long").alias("open_deals"),
        F.sum("deal_value").cast("decimal(20,2)").alias("open_value"),
        F.round(F.sum(F.col("deal_value") * win_probability("deal_stage")), 2).cast("decimal(20,2)").alias(
            "weighted_value"
        ),
    )


def incremental_daily_snapshot(spark: SparkSession, root: str, stored_until: dt.date = SNAPSHOT_STORED_UNTIL,
                               as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Build the snapshot up to `stored_until`, then extend it one day at a time."""
    history = _versions(spark, root)
    path = new_run_dir(spark, "daily-snapshot")
    first = incremental.by_partition(daily_snapshot(history, stored_until), "snapshot_date")
    first.write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
    days = [stored_until + dt.timedelta(days=i) for i in range(1, (as_of - stored_until).days + 1)]
    return incremental.extend_snapshot(history, path, days)


def incremental_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Apply each load batch of the clean log to a stored history in turn."""
    staged = stage_events(_log(spark, root))
    run = new_run_dir(spark, "history-merge")
    out = None
    for i, stamp in enumerate(incremental.load_batches(staged)):
        batch = staged.where(F.col("_ingested_at") == F.lit(stamp))
        out = incremental.merge_history(batch, f"{run}/events", f"{run}/history", str(i))
    if out is None:
        return deal_history(staged)
    return out


# --- clean log -------------------------------------------------------------------------

def rebuild_clean_log(spark: SparkSession, root: str) -> DataFrame:
    """Every raw message parsed, deduplicated, typed and flagged."""
    return _clean(spark, root)


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, clean rows and deliveries removed by deduplication."""
    raw = raw_from_messages(_messages(spark, root))
    return checks.layer_counts(raw, rebuild_clean(raw))


def clean_gate(spark: SparkSession, root: str) -> DataFrame:
    """The three gate checks of the clean log against the raw log."""
    return checks.clean_gate(raw_from_messages(_messages(spark, root)), _stored_clean(spark, root, "event_id"))


def quality_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows per quality flag."""
    return flag_counts(_clean(spark, root))


def quarantine_flagged_events(spark: SparkSession, root: str) -> DataFrame:
    """Write accepted and flagged events to two tables; return the accepted ones."""
    run = new_run_dir(spark, "quarantine")
    clean = _clean(spark, root).withColumn("_flagged", F.size("_quality_flags") > 0)
    clean.write.mode("overwrite").partitionBy("_flagged").parquet(run)
    return spark.read.schema(clean.schema).parquet(run).where("not _flagged").drop("_flagged")


def incremental_clean_merge(spark: SparkSession, root: str, cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Build the clean log from messages before `cutoff`, then merge in the rest."""
    raw = raw_from_messages(_messages(spark, root))
    path = f"{new_run_dir(spark, 'clean-merge')}/clean_log"
    before = F.col("_kafka_timestamp") < _ts(cutoff)
    incremental.merge_clean(raw.where(before), path)
    return incremental.merge_clean(raw.where(~before), path)


def preview_raw_log(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A few raw log rows for inspection, in no set order."""
    return preview(raw_from_messages(_messages(spark, root)), n)


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: messages, keyless, without event id, and redeliveries."""
    return messages.redelivery_report(_messages(spark, root))


def key_payload_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose key disagrees with the payload's deal id."""
    return messages.key_payload_mismatch(_messages(spark, root))


def unknown_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Payload fields outside the event schema and how many messages carry them."""
    return messages.unknown_payload_fields(_messages(spark, root))


def hot_deal_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys that dominate the topic, with their message counts."""
    return messages.hot_keys(_messages(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered after a newer event of the same deal had arrived."""
    return activity.late_events(_stored_clean(spark, root, "event_id", "deal_id", *EVENT_ORDER, "_kafka_timestamp"))


# --- streams ---------------------------------------------------------------------------
# Given a `folder`, a stream job keeps its table and progress there, and the next call with the
# same folder reads only messages that arrived since; without one every call starts afresh.

def ingest_deal_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Drain the topic into an append-only raw log and return the raw log."""
    run = folder or new_run_dir(spark, "ingest")
    ingest_available(_message_stream(spark, root), f"{run}/raw_log", f"{run}/checkpoint")
    return raw_log_or_empty(spark, f"{run}/raw_log").select(*RAW_COLUMNS)


def stream_clean_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Keep a clean table current from the message stream; return it when drained."""
    run = folder or new_run_dir(spark, "clean-stream")
    return clean_stream.stream_clean_events(_message_stream(spark, root), f"{run}/clean", f"{run}/checkpoint")


def stream_stage_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Deals by latest stage, maintained from the event log read as a stream."""
    run = folder or new_run_dir(spark, "stage-counts")
    schema = _log(spark, root).schema
    events = spark.readStream.schema(schema).format("parquet").options(**table_files(spark, "deal_log", root)).load()
    return monitors.stream_stage_counts(events, f"{run}/state", f"{run}/checkpoint")


def message_volume_by_hour(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Messages, distinct keys and payload bytes per hour, from the message stream."""
    run = folder or new_run_dir(spark, "message-volume")
    return monitors.stream_message_volume(_message_stream(spark, root), f"{run}/state", f"{run}/checkpoint")


def publish_deal_events(spark: SparkSession, root: str, sink: dict | None = None) -> DataFrame:
    """Clean events encoded as keyed JSON messages, each key's messages in event order.

    They are sent to `sink`, the arguments of `publish_events` such as format and options;
    without one they are only returned."""
    encoded = encode_events(_log(spark, root))
    if sink is not None:
        publish_events(encoded, **sink)
    return order_for_publish(encoded).select("key", "value")


def refresh_marts(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """The whole batch refresh from the raw log, with the gate and all checks."""
    raw = raw_from_messages(_messages(spark, root))
    return refresh.refresh_marts(raw, new_run_dir(spark, "refresh"), as_of)


def hourly_deal_refresh(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE,
                        folder: str | None = None) -> DataFrame:
    """Drain new messages into the raw log, then run the whole refresh from it."""
    run = folder or new_run_dir(spark, "hourly")
    return refresh.hourly_deal_refresh(
        _message_stream(spark, root), f"{run}/raw_log", f"{run}/ingest-checkpoint", f"{run}/tables", as_of
    )


def incremental_refresh(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE,
                        folder: str | None = None) -> DataFrame:
    """Refresh all tables month by month of arrival, each time only from the new messages.

    One row per run: what it added, how many deals it touched, and the tables' sizes after it.
    """
    run = folder or new_run_dir(spark, "incremental")
    month = F.trunc(utc_date("timestamp"), "month")
    arrived = _messages(spark, root)
    for (first,) in arrived.select(month.alias("month")).distinct().orderBy("month").collect():
        part = arrived.where(month == F.lit(first))
        part.write.mode("append").parquet(f"{run}/topic", compression=hourly.COMPRESSION)
        hourly.refresh_new_messages(read_event_stream(spark, path=f"{run}/topic"), f"{run}/tables", as_of)
    return hourly.run_reports(spark, f"{run}/tables").select(*hourly.REPORT_COLUMNS)


def tested_mart_build(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE, folder: str | None = None,
                      fail: bool = False) -> DataFrame:
    """Build and test the history, facts and marts; publish those that pass and rest on such.

    Scheduled runs set `fail`, to end as failed with every failed test named."""
    report = tested.build_tested(_log(spark, root), folder or new_run_dir(spark, "tested-marts"), as_of)
    if fail:
        tested.raise_on_failed_builds(report)
    return report.select("name", "status", "rows", "failed_tests")


def repair_stored_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rows in which a stored history differs from a rebuild from the event log; they are repaired.

    Without a `folder` that holds a stored history, one is built that lacks the last load."""
    log = _log(spark, root)
    if folder is None:
        folder = new_run_dir(spark, "repair-history")
        last = log.agg(F.max("_ingested_at").alias("_last"))
        earlier = log.join(F.broadcast(last), F.col("_ingested_at") < F.col("_last")).drop("_last")
        repair.store_history(deal_history(stage_events(earlier)), folder)
    return repair.repair_history(log, folder)


def replay_deal_events(spark: SparkSession, root: str, **sink: object) -> DataFrame:
    """Refill a topic from the event log and return what a consumer then reads from it."""
    return replay_events(_log(spark, root), new_run_dir(spark, "replay"), **sink)


def value_revision_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Win rates of closed deals by how their value was revised before closing."""
    return outcomes.value_revision_outcomes(_log(spark, root))


def open_value_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in open deal value, from opening to closing value."""
    return outcomes.open_value_bridge(_log(spark, root))


def stage_survival_curve(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Share of deals still in a stage after each number of days."""
    return outcomes.stage_survival(_log(spark, root), _ts(as_of))


def dashboard_panels(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the four dashboard panels, in display order."""
    return marts.dashboard_panels(
        build_conversion_funnel(spark, root), build_stage_velocity(spark, root),
        build_rep_performance(spark, root), build_revenue_forecast(spark, root),
    )


# --- checks ----------------------------------------------------------------------------

def history_column_tests(spark: SparkSession, root: str) -> DataFrame:
    """The eight declared column tests of the stored history, with failure counts."""
    return checks.history_column_tests(_versions(spark, root))


def transition_column_tests(spark: SparkSession, root: str) -> DataFrame:
    """The seven declared tests of the stored transition fact, including its link to the history."""
    return checks.transition_column_tests(_moves(spark, root), _versions(spark, root))


def mart_column_tests(spark: SparkSession, root: str) -> DataFrame:
    """The key tests of the four marts built from the stored history and transitions."""
    versions, moves = _versions(spark, root), _moves(spark, root)
    return checks.mart_column_tests(
        marts.conversion_funnel(versions, moves), marts.stage_velocity(moves),
        marts.rep_performance(versions), marts.revenue_forecast(versions),
    )


def check_one_current(spark: SparkSession, root: str) -> DataFrame:
    """Deals without exactly one current version."""
    return checks.check_one_current(_versions(spark, root))


def check_funnel_monotone(spark: SparkSession, root: str) -> DataFrame:
    """Funnel stages whose next stage holds more deals."""
    return checks.check_funnel_monotone(build_conversion_funnel(spark, root))


def check_value_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Owners whose won, lost and open values do not add up to their total."""
    return checks.check_value_buckets(build_rep_performance(spark, root))


def lost_without_transition(spark: SparkSession, root: str) -> DataFrame:
    """Current lost deals with no recorded move into Lost."""
    return checks.lost_without_transition(_versions(spark, root), _moves(spark, root))


def current_flag_check(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose current flag disagrees with an open validity end."""
    return checks.current_flag_check(_versions(spark, root))


def history_tiling_check(spark: SparkSession, root: str) -> DataFrame:
    """Versions that leave a gap or overlap before the deal's next version."""
    return checks.history_tiling_check(_versions(spark, root))


def illegal_moves(spark: SparkSession, root: str) -> DataFrame:
    """Recorded moves the stage model does not allow."""
    return checks.illegal_moves(_moves(spark, root))


def unknown_mart_stages(spark: SparkSession, root: str) -> DataFrame:
    """Stages in the velocity and forecast marts outside the ordered stages."""
    return checks.unknown_mart_stages(_moves(spark, root), _versions(spark, root))


# --- activity and dynamics -------------------------------------------------------------

def value_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a deal's value between consecutive events."""
    return activity.value_change_log(_log(spark, root))


def owner_handoffs(spark: SparkSession, root: str) -> DataFrame:
    """Every hand-over of a deal between two owners on consecutive events."""
    return activity.owner_handoffs(_log(spark, root))


def duplicate_content_events(spark: SparkSession, root: str) -> DataFrame:
    """Events repeating another event's content under another id."""
    return activity.duplicate_content_events(_log(spark, root))


def deal_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One activity summary row per deal."""
    return activity.deal_activity_summary(_log(spark, root))


def open_deal_aging(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open deals with the hours since they entered their current stage."""
    return activity.open_deal_aging(_log(spark, root), _ts(as_of))


def stage_aging_distribution(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per open stage, deciles and quartiles of the hours open deals have sat there."""
    return activity.stage_aging_distribution(activity.open_deal_aging(_log(spark, root), _ts(as_of)))


def owner_reassignment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Won, lost and open deals and the closed win rate, for deals that changed owner
    against deals that never did."""
    return activity.reassignment_outcomes(_log(spark, root))


def quote_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Hours from creation to the first quote, with quartiles per vertical."""
    return activity.quote_response_time(_log(spark, root))


def stalled_deals(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, idle_days: int = 14) -> DataFrame:
    """Open deals without any activity for more than `idle_days`."""
    return activity.stalled_deals(_log(spark, root), _ts(as_of), idle_days)


def deal_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    """Hours from creation to the first win or loss, per closed deal."""
    return activity.deal_cycle_time(_log(spark, root))


def monthly_cohort_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Deals by creation month: how many were quoted, won and lost."""
    return activity.monthly_cohort_conversion(_log(spark, root))


def stage_backflow(spark: SparkSession, root: str) -> DataFrame:
    """Backward moves per owner and vertical, and what became of those deals."""
    return activity.stage_backflow(_moves(spark, root), _versions(spark, root))


def stage_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Moves per stage pair with their share of exits from the stage."""
    return activity.stage_transition_matrix(_moves(spark, root))


def stage_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """The distinct stage journeys and how many deals took each."""
    return activity.stage_path_counts(_moves(spark, root))


def weekly_stage_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries into each stage per week."""
    return activity.weekly_stage_entries(_moves(spark, root))


def stage_win_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Empirical chance of eventually winning from each stage."""
    return markov.stage_win_probabilities(_moves(spark, root))


def expected_hours_to_close(spark: SparkSession, root: str) -> DataFrame:
    """Expected hours until an open deal is won or lost."""
    return markov.expected_hours_to_close(_moves(spark, root))


def empirical_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The forecast weighted by learned stage win probabilities."""
    return markov.empirical_revenue_forecast(_versions(spark, root), _moves(spark, root))


def learned_win_probability(spark: SparkSession, root: str) -> DataFrame:
    """Each open deal's win chance from a model trained on closed deals."""
    return scoring.learned_win_probability(_versions(spark, root), _moves(spark, root))


def approx_daily_active_deals(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active deals per day."""
    return sampling.approx_daily_active_deals(_log(spark, root))


def approx_stage_hour_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of hours per stage left."""
    return sampling.approx_stage_hour_percentiles(_moves(spark, root))


def sampled_event_audit(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of the event log."""
    return sampling.sample_events(_log(spark, root), fraction, seed)

