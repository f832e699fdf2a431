"""Incremental merges end equal to full rebuilds, and replaying a batch changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from dealflow import jobs
from dealflow.model import CLEAN_COLUMNS
from dealflow.operators import checks
from dealflow.operators.clean import raw_from_messages, rebuild_clean, stage_events
from dealflow.operators.history import deal_history
from dealflow.operators.snapshot import daily_snapshot
from dealflow.plans import incremental, refresh
from tests.conftest import assert_same_rows, spark_rows, table_dir

WITHOUT_LOAD_TIME = [c for c in CLEAN_COLUMNS if c != "_ingested_at"]


@pytest.fixture(scope="module")
def root():
    return table_dir("sf0.001")


def test_clean_merge_equals_rebuild_and_replay_is_noop(spark, root):
    raw = raw_from_messages(spark.read.parquet(os.path.join(root, "deal_messages.parquet")))
    path = os.path.join(tempfile.mkdtemp(), "clean")
    cut = F.lit(jobs.MERGE_CUTOFF).cast("timestamp")
    incremental.merge_clean(raw.where(F.col("_kafka_timestamp") < cut), path)
    merged = spark_rows(incremental.merge_clean(raw.where(F.col("_kafka_timestamp") >= cut), path)
                        .select(WITHOUT_LOAD_TIME))
    want = spark_rows(rebuild_clean(raw).select(WITHOUT_LOAD_TIME))
    assert_same_rows(merged, want)
    replayed = incremental.merge_clean(raw.where(F.col("_kafka_timestamp") >= cut), path)
    assert_same_rows(spark_rows(replayed.select(WITHOUT_LOAD_TIME)), want)


def test_clean_merge_earlier_delivery_replaces_stored_row(spark, root):
    raw = raw_from_messages(spark.read.parquet(os.path.join(root, "deal_messages.parquet")))
    path = os.path.join(tempfile.mkdtemp(), "clean")
    cut = F.lit(jobs.MERGE_CUTOFF).cast("timestamp")
    # the later half arrives first, so its redeliveries are stored before the originals
    incremental.merge_clean(raw.where(F.col("_kafka_timestamp") >= cut), path)
    merged = incremental.merge_clean(raw.where(F.col("_kafka_timestamp") < cut), path)
    want = spark_rows(rebuild_clean(raw).select(WITHOUT_LOAD_TIME))
    assert_same_rows(spark_rows(merged.select(WITHOUT_LOAD_TIME)), want)


def test_history_merge_equals_rebuild(spark, root):
    got = jobs.incremental_history_merge(spark, root)
    want = deal_history(stage_events(spark.read.parquet(os.path.join(root, "deal_log.parquet"))))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_snapshot_extension_equals_rebuild_and_rerun_replaces_day(spark, root):
    history = spark.read.parquet(os.path.join(root, "deal_versions.parquet"))
    path = os.path.join(tempfile.mkdtemp(), "snap")
    daily_snapshot(history, dt.date(2026, 9, 30)).write.partitionBy("snapshot_date").parquet(path)
    days = [dt.date(2026, 10, d) for d in range(1, 16)]
    incremental.extend_snapshot(history, path, days)
    got = incremental.extend_snapshot(history, path, days[-2:])
    want = daily_snapshot(history, dt.date(2026, 10, 15))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_refresh_report(spark, root):
    report = {(r.kind, r.name): r["count"] for r in jobs.refresh_marts(spark, root).collect()}
    tables = [n for k, n in report if k == "table"]
    assert sorted(tables) == sorted(refresh.TABLES)
    assert sum(1 for k, _ in report if k == "check") == 29
    raw = raw_from_messages(spark.read.parquet(os.path.join(root, "deal_messages.parquet")))
    assert report[("table", "clean_log")] == rebuild_clean(raw).count()


def test_failed_gate_writes_nothing(spark, root):
    raw = raw_from_messages(spark.read.parquet(os.path.join(root, "deal_messages.parquet"))).limit(0)
    out = tempfile.mkdtemp()
    with pytest.raises(checks.CheckFailed, match="empty"):
        refresh.refresh_marts(raw, out, dt.date(2026, 10, 15))
    assert os.listdir(out) == []


def test_gate_lists_every_cause(spark, root):
    raw = raw_from_messages(spark.read.parquet(os.path.join(root, "deal_messages.parquet")))
    clean = rebuild_clean(raw)
    doubled = clean.unionByName(clean).unionByName(clean)
    with pytest.raises(checks.CheckFailed) as e:
        checks.assert_clean_gate(checks.clean_gate(raw, doubled))
    assert "larger_than_raw" in str(e.value) and "repeated_event_id" in str(e.value)


def test_hourly_rerun_gives_same_report_and_lock_blocks_overlap(spark, root):
    from dealflow.sources.stream import read_event_stream

    run = tempfile.mkdtemp()
    def once():
        stream = read_event_stream(spark, "parquet", root, {"pathGlobFilter": "deal_messages.parquet"})
        out = refresh.hourly_deal_refresh(stream, f"{run}/raw", f"{run}/cp", f"{run}/tables", dt.date(2026, 10, 15))
        return sorted((r.kind, r.name, r["count"]) for r in out.collect())

    first = once()
    assert ("table", "raw_log", spark.read.parquet(os.path.join(root, "deal_messages.parquet")).count()) in first
    from tests.conftest import duck

    want = sorted(tuple(r) for r in duck(root).execute(refresh.HOURLY_REPORT_SQL).fetchall())
    assert first == want
    assert once() == first
    with refresh.RunLock(spark, f"{run}/tables/_run.lock"):
        with pytest.raises(RuntimeError, match="another run"):
            once()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_report_matches_reference_sql(spark, folder):
    from tests.conftest import duck, duck_rows

    root = table_dir(folder)
    got = spark_rows(jobs.refresh_marts(spark, root))
    assert_same_rows(got, duck_rows(duck(root), refresh.REFRESH_REPORT_SQL))


def test_stale_lock_is_taken_over(spark):
    path = os.path.join(tempfile.mkdtemp(), "_run.lock")
    open(path, "w").close()
    old = os.path.getmtime(path) - 3 * 3600
    os.utime(path, (old, old))
    with refresh.RunLock(spark, path):
        assert os.path.exists(path)
    assert not os.path.exists(path)
    open(path, "w").close()
    with pytest.raises(RuntimeError, match="another run"):
        with refresh.RunLock(spark, path):
            pass


def test_history_after_each_batch_equals_rebuild_of_batches_so_far(spark, root):
    staged = stage_events(spark.read.parquet(os.path.join(root, "deal_log.parquet")))
    run = tempfile.mkdtemp()
    stamps = incremental.load_batches(staged)
    for i, stamp in enumerate(stamps):
        batch = staged.where(F.col("_ingested_at") == F.lit(stamp))
        got = incremental.merge_history(batch, f"{run}/events", f"{run}/history", str(i), buckets=8)
        so_far = staged.where(F.col("_ingested_at") <= F.lit(stamp))
        assert_same_rows(spark_rows(got), spark_rows(deal_history(so_far)))


def one_event_per_day(spark, rows):
    """Made-up raw messages: (event id, broker day, offset)."""
    payload = '{"event_id": "%s", "deal_id": "d", "event_type": "deal_created", "new_stage": "Enquiry"}'
    messages = [("d", payload % e, "t", 0, offset, dt.datetime(2026, 6, day, 12)) for e, day, offset in rows]
    return raw_from_messages(spark.createDataFrame(
        messages, "key string, value string, topic string, partition int, offset long, timestamp timestamp"))


def test_a_day_left_without_events_is_emptied(spark):
    path = os.path.join(tempfile.mkdtemp(), "clean")
    incremental.merge_clean(one_event_per_day(spark, [("a", 5, 50), ("b", 6, 60)]), path)
    merged = incremental.merge_clean(one_event_per_day(spark, [("a", 2, 20)]), path)
    assert sorted((r.event_id, r._kafka_offset) for r in merged.collect()) == [("a", 20), ("b", 60)]


def test_an_unreadable_log_stops_the_merge_and_stays(spark):
    path = os.path.join(tempfile.mkdtemp(), "clean")
    incremental.merge_clean(one_event_per_day(spark, [("a", 5, 50), ("b", 6, 60), ("c", 7, 70)]), path)
    files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    for damaged in files:
        os.unlink(os.path.join(os.path.dirname(damaged), f".{os.path.basename(damaged)}.crc"))
        with open(damaged, "r+b") as file:
            file.truncate(20)
    with pytest.raises(Exception):
        incremental.merge_clean(one_event_per_day(spark, [("z", 8, 80)]), path)
    assert all(os.path.getsize(f) == 20 for f in files)


def test_a_snapshot_day_without_rows_replaces_the_old_one(spark, root):
    history = spark.read.parquet(os.path.join(root, "deal_versions.parquet"))
    path = os.path.join(tempfile.mkdtemp(), "snap")
    day = dt.date(2026, 9, 1)
    assert incremental.extend_snapshot(history, path, [day]).count() > 0
    assert incremental.extend_snapshot(history.limit(0), path, [day]).count() == 0


def test_a_live_lock_is_renewed(spark):
    path = os.path.join(tempfile.mkdtemp(), "_run.lock")
    with refresh.RunLock(spark, path, stale_after=2, renew_after=0.2):
        time.sleep(3)
        with pytest.raises(RuntimeError, match="another run"):
            with refresh.RunLock(spark, path, stale_after=2):
                pass
