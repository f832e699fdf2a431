"""The incremental hourly refresh against full rebuilds, with a stopped run in between."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dealflow import jobs
from dealflow.operators.checks import CheckFailed
from dealflow.operators.clean import raw_from_messages
from dealflow.plans import hourly, refresh
from dealflow.sources.stream import read_event_stream
from dealflow.workspace import new_run_dir
from tests.conftest import assert_same_rows, spark_rows, table_dir

AS_OF = dt.date(2026, 10, 15)


def stored_files(folder: str) -> dict[str, float]:
    """Every data file of the tables with the time it was written."""
    return {
        path: os.path.getmtime(path)
        for top, _, names in os.walk(folder) if "_checkpoint" not in top
        for path in (os.path.join(top, n) for n in names) if path.endswith(".parquet")
    }


def assert_equals_rebuild(spark, folder: str, messages) -> None:
    rebuilt = new_run_dir(spark, "rebuilt")
    refresh.refresh_marts(raw_from_messages(messages), rebuilt, AS_OF)
    for name in refresh.TABLES:
        got, want = hourly.read_refreshed(spark, folder, name), spark.read.parquet(f"{rebuilt}/{name}")
        columns = [c for c in want.columns if c != "_ingested_at"]
        assert set(got.columns) == set(want.columns), name
        assert_same_rows(spark_rows(got.select(columns)), spark_rows(want.select(columns)))


def test_runs_equal_full_rebuild(spark, monkeypatch):
    messages = spark.read.parquet(os.path.join(table_dir("sf0.001"), "deal_messages.parquet"))
    run = new_run_dir(spark, "hourly-test").removeprefix("file:")
    topic, tables = f"{run}/topic", f"{run}/tables"
    late = (F.col("timestamp") >= "2026-08-10") | (F.col("offset") % 7 == 0)

    def refresh_once(as_of: dt.date = AS_OF) -> None:
        hourly.refresh_new_messages(read_event_stream(spark, path=topic), tables, as_of)

    # The later part also holds messages that arrived early: earlier deliveries of known events.
    messages.where(~late).write.parquet(topic)
    refresh_once(dt.date(2026, 9, 1))
    first = stored_files(tables)
    refresh_once()
    assert stored_files(tables) == first

    messages.where(late).write.mode("append").parquet(topic)
    with monkeypatch.context() as broken:
        broken.setattr(hourly.marts, "rep_performance", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivision"):
            refresh_once()
    assert hourly.read_refreshed(spark, tables, "raw_log").count() == messages.where(~late).count()
    refresh_once()
    assert_equals_rebuild(spark, tables, messages)

    # One event of one deal: no stored file changes, and only that deal is written.
    deal = messages.where("key is not null").first()
    value = (
        '{"event_id": "%s", "deal_id": "%s", "event_type": "value_updated", "owner": "Ali", "deal_value_rm": 5, '
        '"old_stage": "Quoted", "new_stage": "Quoted", "timestamp": "2026-10-10T10:00:00+08:00"}'
    ) % (uuid.UUID(int=7), deal.key.decode())  # made up for the test
    one = spark.createDataFrame(
        [(deal.key, value.encode(), deal.topic, 0, 10**9, dt.datetime(2026, 10, 11))], messages.schema
    )
    before = stored_files(tables)
    one.write.mode("append").parquet(topic)
    refresh_once()
    after = stored_files(tables)
    assert {path: after[path] for path in before} == before
    number = hourly.last_run(spark, tables)["run"]
    written = spark.read.parquet(f"{tables}/deal_history/run={number}")
    assert [r.deal_id for r in written.select("deal_id").distinct().collect()] == [deal.key.decode()]
    assert_equals_rebuild(spark, tables, messages.union(one))


def test_rows_of_deals_with_one_run_are_not_shuffled(spark, monkeypatch):
    folder = new_run_dir(spark, "revisited-test")
    for run, deals in enumerate((["a", "b", None], ["b", "c"], ["c", None])):
        rows = spark.createDataFrame([(d, run) for d in deals], "deal_id string, written long")
        rows.select("deal_id").write.parquet(f"{folder}/touched_deals/run={run}")
        rows.write.parquet(f"{folder}/deal_history/run={run}")
    current = {("a", 0), ("b", 1), ("c", 2), (None, 2)}

    revisited = hourly.revisited_deals(spark, folder, 2)
    assert {tuple(r) for r in revisited.collect()} == {("b", 1), ("c", 2), (None, 2)}
    found = hourly.read_deal_rows(spark, folder, "deal_history", 2)
    assert "BroadcastHashJoin [_hash" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert "LeftAnti" in plan
    assert sorted(map(tuple, found.collect()), key=str) == sorted(current, key=str)
    monkeypatch.setattr(hourly, "LISTED_KEYS", 0)
    found = hourly.read_deal_rows(spark, folder, "deal_history", 2)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(current, key=str)


def test_gate_names_every_cause(spark):
    events = spark.createDataFrame([("a",), ("a",), (None,)], "event_id string")
    with pytest.raises(CheckFailed, match="3 rows and the raw log 2; 1 event ids repeat"):
        hourly.gate(events, 2, 3)
    with pytest.raises(CheckFailed, match="it is empty"):
        hourly.gate(events.limit(0), 2, 0)


def test_monthly_runs_add_up(spark):
    report = jobs.incremental_refresh(spark, table_dir("sf0.001")).orderBy("month").collect()
    assert [r.month for r in report] == [dt.date(2026, m, 1) for m in range(6, 6 + len(report))]
    assert sum(r.new_events for r in report) == report[-1].clean_rows
    total = spark.read.parquet(os.path.join(table_dir("sf0.001"), "deal_messages.parquet")).count()
    assert sum(r.new_messages for r in report) == total
