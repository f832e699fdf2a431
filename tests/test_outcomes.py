"""Outcome reports, dashboard panels, tested builds, repairs and replays on the stored tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dealflow import jobs
from dealflow.operators import checks, outcomes
from dealflow.operators.clean import rebuild_clean
from dealflow.operators.history import deal_history
from dealflow.operators.marts import DASHBOARD_PANELS_SQL
from dealflow.operators.sequence import with_neighbors, with_positions
from dealflow.plans import repair, tested
from dealflow.workspace import new_run_dir
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows, table_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (jobs.value_revision_outcomes, outcomes.VALUE_REVISION_OUTCOMES_SQL),
    (jobs.open_value_bridge, outcomes.OPEN_VALUE_BRIDGE_SQL),
    (jobs.stage_survival_curve, outcomes.STAGE_SURVIVAL_SQL),
    (jobs.dashboard_panels, DASHBOARD_PANELS_SQL),
])
def test_report_equals_sql(spark, folder, job, sql):
    root = table_dir(folder)
    columns = job(spark, root).columns
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), f"SELECT {', '.join(columns)} FROM ({sql})"))


def test_last_known_values_cross_chunks(spark):
    rows = [("hot", i, i if i % 37 == 0 else None) for i in range(3000)] + [(f"d{i}", 1, i) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, at int, value int").repartition(5)
    got = with_neighbors(df, "key", ["at"], prior_last=["value"], chunks=12).where("key = 'hot'").collect()
    assert len(got) == 3000
    assert all(r.prior_last_value == ((r["at"] - 1) // 37 * 37 if r["at"] else None) for r in got)


def test_positions_over_many_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("n")).repartition(6)
    got = with_positions(df, [F.desc("n")]).collect()
    assert {(r.n, r.position) for r in got} == {(n, 5000 - n) for n in range(5000)}


def event(number: int, deal: str, kind: str, stage: str | None, value: int | None, day: int, old: str | None = None):
    at = dt.datetime(2026, 7, day)
    return (f"e{number}", deal, kind, "Ali", "Site", value, old, stage, at, "crm", "cctv", 0, number, at, at)


def test_failed_tables_keep_their_earlier_version(spark):
    schema = spark.read.parquet(os.path.join(table_dir("sf0.001"), "deal_log.parquet")).schema
    good = [event(1, "a", "deal_created", "Enquiry", 10, 1), event(2, "a", "stage_changed", "Quoted", 10, 2, "Enquiry"),
            event(3, "b", "deal_created", None, 10, 3)]
    # A loss without a known stage before fails a test of the transitions.
    bad = [*good, event(4, "a", "deal_lost", "Lost", 10, 4)]
    folder = new_run_dir(spark, "tested-test")

    def build(rows: list):
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema).replace("decimal(10,2)", "int")
        log = spark.createDataFrame([], schema).union(spark.createDataFrame(rows, types))
        return tested.build_tested(log, folder, dt.date(2026, 7, 10), layer="tested_marts")

    report = build(good)
    assert {r.status for r in report.collect()} == {"published"}
    tested.raise_on_failed_builds(report)
    transitions = spark_rows(tested.read_published(spark, folder, "stage_transitions"))
    assert spark.table("tested_marts.deal_history").count() == 2
    report = build(bad)
    status = {r.name: (r.status, r.failed_tests) for r in report.collect()}
    assert status["deal_history"] == ("published", 0) and status["stage_transitions"] == ("failed", 1)
    assert status["stage_velocity"] == status["conversion_funnel"] == ("skipped", None)
    with pytest.raises(checks.CheckFailed, match="stage_transitions.not_null:from_stage: 1"):
        tested.raise_on_failed_builds(report)
    assert spark_rows(tested.read_published(spark, folder, "stage_transitions")) == transitions
    assert tested.read_published(spark, folder, "deal_history").count() == 3
    assert spark.table("tested_marts.deal_history").count() == 3


def test_tested_build_of_the_log(spark):
    report = jobs.tested_mart_build(spark, table_dir("sf0.001")).collect()
    assert [r.name for r in sorted(report, key=lambda r: list(tested.NEEDS).index(r.name))] == list(tested.NEEDS)
    assert all((r.status == "published") == (r.failed_tests == 0) for r in report)


def test_repair_finds_and_mends_every_difference(spark):
    root = table_dir("sf0.001")
    log = spark.read.parquet(os.path.join(root, "deal_log.parquet"))
    true = deal_history(log.withColumnsRenamed({"owner": "deal_owner", "deal_value_rm": "deal_value", "metadata_vertical": "deal_vertical"}))
    folder = new_run_dir(spark, "repair-test")
    # Lost, repeated and changed rows.
    stored = true.where(F.xxhash64("deal_surrogate_key") % 5 != 0)
    stored = stored.union(stored.limit(7)).union(stored.limit(1)).union(stored.limit(3).withColumn("deal_name", F.lit("x")))
    repair.store_history(stored, folder)
    before = spark_rows(repair.read_stored_history(spark, folder))
    found = jobs.repair_stored_history(spark, root, folder)
    missing, stale = (spark_rows(found.where(F.col("change") == c).drop("change")) for c in ("missing", "stale"))
    assert before - stale + missing == spark_rows(true) and sum(stale.values()) >= 11
    assert_same_rows(spark_rows(repair.read_stored_history(spark, folder)), spark_rows(true))
    assert jobs.repair_stored_history(spark, root, folder).count() == 0
    assert jobs.repair_stored_history(spark, root).where("change = 'missing'").count() > 0


def test_replay_returns_every_event_in_order(spark):
    root = table_dir("odd")
    read = jobs.replay_deal_events(spark, root)
    fields = [c for c in read.columns if c != "position"]
    log = spark.read.parquet(os.path.join(root, "deal_log.parquet"))
    want = with_neighbors(log, "deal_id", ["event_timestamp", "_kafka_partition", "_kafka_offset"], position="position")
    want = want.select(*fields, F.when(F.col("deal_id").isNotNull(), F.col("position")).alias("position"))
    assert_same_rows(spark_rows(read), spark_rows(want))


def test_payloads_that_are_no_single_object(spark):
    texts = [  # made up for the test
        '{"event_id":"b"}] junk', '{"event_id":"b"}],[', '{"event_id":"b","deal_value_rm":NaN}',
        '{"event_id":"b","deal_value_rm":Infinity}', '{"event_id":"b"},{"event_id":"c"}', '{"event_id":"b"},{"event_id":"c"}]',
        '{"event_id":"b"}],"v":[{"event_id":"c"}', "{'event_id':'b'}", '{"event_id":"b"} x', "[]", "", " ", "null", "4",
    ]
    rows = [(None, t, "t", 0, i, dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 1)) for i, t in enumerate([*texts, ' {"event_id":"ok"}\n'])]
    raw = spark.createDataFrame(rows, "deal_id string, raw_payload string, topic string, _kafka_partition int, "
                                      "_kafka_offset long, _kafka_timestamp timestamp, _ingested_at timestamp")
    assert {r._kafka_offset: r.event_id for r in rebuild_clean(raw).collect()} == {
        **dict.fromkeys(range(len(texts))), len(texts): "ok"
    }
