"""Queries without an exact SQL statement: Markov estimates against value iteration,
approximate reports against their error bounds, the sample, the publish round trip, the
mart export, the learned model on held-out deals, and the shape of the plans."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dealflow import jobs
from dealflow.model import CLEAN_COLUMNS, EVENT_ORDER
from dealflow.operators import markov, scoring
from dealflow.operators.clean import raw_from_messages, rebuild_clean
from dealflow.operators.history import deal_history, stage_transitions
from dealflow.operators.clean import stage_events
from dealflow.sources.publish import encode_events, order_for_publish
from tests.conftest import table_dir

STAGES = ["Enquiry", "Quoted", "Won", "Invoiced", "Lost"]


@pytest.fixture(scope="module")
def root():
    return table_dir("sf0.01")


def _moves(spark, root):
    return spark.read.parquet(os.path.join(root, "stage_moves.parquet"))


def _chain(spark, root):
    counts = defaultdict(Counter)
    hours = defaultdict(list)
    for r in _moves(spark, root).collect():
        if r.from_stage in STAGES and r.to_stage in STAGES:
            counts[r.from_stage][r.to_stage] += 1
            if r.hours_in_stage is not None:
                hours[r.from_stage].append(r.hours_in_stage)
    return counts, hours


def test_win_probabilities_match_value_iteration(spark, root):
    counts, _ = _chain(spark, root)
    w = {s: 0.0 for s in STAGES}
    w["Won"] = w["Invoiced"] = 1.0
    for _ in range(20_000):
        for s in ("Enquiry", "Quoted"):
            total = sum(counts[s].values())
            w[s] = sum(n * w[b] for b, n in counts[s].items()) / total if total else 0.0
    got = dict(jobs.stage_win_probabilities(spark, root).collect())
    for s in STAGES:
        assert math.isclose(got[s], w[s], rel_tol=1e-6, abs_tol=1e-12)


def test_expected_hours_match_value_iteration(spark, root):
    counts, hours = _chain(spark, root)
    h = {s: 0.0 for s in STAGES}
    for _ in range(50_000):
        for s in ("Enquiry", "Quoted"):
            total = sum(counts[s].values())
            h[s] = sum(hours[s]) / len(hours[s]) + sum(n * h[b] for b, n in counts[s].items()) / total
    got = dict(jobs.expected_hours_to_close(spark, root).collect())
    for s in ("Enquiry", "Quoted"):
        assert math.isclose(got[s], h[s], rel_tol=1e-6)


def test_closed_loop_has_no_finite_expectation(spark):
    # made-up moves that never leave the open stages
    rows = [("d1", "Enquiry", "Quoted", 5), ("d1", "Quoted", "Enquiry", 7)]
    moves = spark.createDataFrame(rows, "deal_id string, from_stage string, to_stage string, hours_in_stage long")
    got = dict(markov.expected_hours_to_close(moves).collect())
    assert got == {"Enquiry": None, "Quoted": None}
    wins = dict(markov.stage_win_probabilities(moves).collect())
    assert wins["Enquiry"] == 0.0 and wins["Quoted"] == 0.0 and wins["Won"] == 1.0


def test_approx_daily_active_within_five_percent(spark, root):
    got = dict(jobs.approx_daily_active_deals(spark, root).collect())
    log = spark.read.parquet(os.path.join(root, "deal_log.parquet")).where(
        "deal_id is not null and event_timestamp is not null")
    exact = dict(log.groupBy(F.to_date("event_timestamp")).agg(F.count_distinct("deal_id")).collect())
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_percentiles_respect_rank_bounds(spark, root):
    rows = jobs.approx_stage_hour_percentiles(spark, root).collect()
    values = defaultdict(list)
    for r in _moves(spark, root).where("hours_in_stage is not null").collect():
        values[r.from_stage].append(r.hours_in_stage)
    assert {r.stage for r in rows} == set(values)
    for r in rows:
        v = values[r.stage]
        assert r.hours == len(v)
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < p for x in v) / len(v)
            at_or_below = sum(x <= p for x in v) / len(v)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_sample_is_reproducible_and_sized(spark, root):
    a = jobs.sampled_event_audit(spark, root).collect()
    b = jobs.sampled_event_audit(spark, root).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    n = spark.read.parquet(os.path.join(root, "deal_log.parquet")).count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_publish_round_trip(spark, root):
    log = spark.read.parquet(os.path.join(root, "deal_log.parquet"))
    repeated = log.groupBy("event_id").count().where("count > 1 and event_id is not null")
    log = log.join(repeated, "event_id", "left_anti")
    enc = encode_events(log).select(
        "key", "value", F.lit("t").alias("topic"), F.col("_kafka_partition").alias("partition"),
        F.col("_kafka_offset").alias("offset"), F.lit("2026-11-01 00:00:00").cast("timestamp").alias("timestamp"))
    back = rebuild_clean(raw_from_messages(enc))
    fields = [c for c in CLEAN_COLUMNS[:11]]
    def key(r):
        return (r._kafka_partition, r._kafka_offset)
    want = {key(r): tuple(r[c] for c in fields) for r in log.collect()}
    got = {key(r): tuple(r[c] for c in fields) for r in back.collect()}
    assert got == want
    assert all(r.key is None for r in enc.where("key is null").collect())


def test_publish_orders_each_key(spark, root):
    log = spark.read.parquet(os.path.join(root, "deal_log.parquet"))
    keyless = log.limit(200).withColumn("deal_id", F.lit(None).cast("string"))
    sent = order_for_publish(encode_events(log.union(keyless)), 8).select(
        F.col("key").cast("string").alias("deal_id"), *EVENT_ORDER,
        F.spark_partition_id().alias("p"), F.monotonically_increasing_id().alias("i"),
    ).collect()
    by_deal: dict = {}
    for row in sorted(sent, key=lambda r: r.i):
        by_deal.setdefault(row.deal_id, []).append(row)
    assert len({r.p for r in by_deal.pop(None)}) > 1
    for rows in by_deal.values():
        assert len({r.p for r in rows}) == 1
        order = [(r.event_timestamp is not None, r.event_timestamp, r._kafka_partition, r._kafka_offset) for r in rows]
        assert order == sorted(order)


def test_export_round_trip(spark, root):
    path = tempfile.mkdtemp()
    report = dict(jobs.export_marts_job(spark, root, path).collect())
    assert set(report) == {"conversion_funnel", "stage_velocity", "rep_performance", "revenue_forecast"}
    live = jobs.build_conversion_funnel(spark, root)
    frozen = spark.read.parquet(f"{path}/conversion_funnel")
    assert frozen.exceptAll(live).count() == 0 and live.exceptAll(frozen).count() == 0
    assert report["conversion_funnel"] == live.count()
    from dealflow.sources.tables import EXPORT_MARTS_SQL
    from tests.conftest import duck

    assert report == dict(duck(root).execute(EXPORT_MARTS_SQL).fetchall())


def test_learned_model_beats_majority_on_held_out_deals(spark, root):
    history = spark.read.parquet(os.path.join(root, "deal_versions.parquet"))
    features = scoring.deal_features(history, _moves(spark, root)).where("label is not null")
    train, test = features.randomSplit([0.7, 0.3], seed=11)
    model = scoring.fit_win_model(train)
    scored = scoring.score_deals(model, test).select("label", "win_probability").collect()
    accuracy = sum((r.win_probability >= 0.5) == (r.label == 1.0) for r in scored) / len(scored)
    majority = max(sum(r.label for r in scored), sum(1 - r.label for r in scored)) / len(scored)
    assert accuracy >= majority - 0.02
    # Won deals score above lost ones more often than by chance, which no constant guess does.
    won, lost = ([r.win_probability for r in scored if r.label == label] for label in (1.0, 0.0))
    above = sum((w > x) + (w == x) / 2 for w in won for x in lost) / (len(won) * len(lost))
    assert above > 0.55
    assert all(0.0 <= r.win_probability <= 1.0 for r in scored)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark, root):
    log = stage_events(spark.read.parquet(os.path.join(root, "deal_log.parquet")))
    for df in (deal_history(log), stage_transitions(log), jobs.rebuild_clean_log(spark, root),
               jobs.build_daily_snapshot(spark, root), jobs.headline_figures(spark, root)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns(spark, root):
    plan = _plan(jobs.build_revenue_forecast(spark, root))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line)
    assert "deal_stage" in scan and "deal_name" not in scan and "deal_surrogate_key" not in scan


def test_empirical_forecast_uses_learned_probabilities(spark, root):
    probs = dict(jobs.stage_win_probabilities(spark, root).collect())
    fixed = {r.deal_stage: r for r in jobs.build_revenue_forecast(spark, root).collect()}
    for r in jobs.empirical_revenue_forecast(spark, root).collect():
        p = probs.get(r.deal_stage, 0.0)
        assert math.isclose(r.win_probability, p, rel_tol=1e-9, abs_tol=1e-12)
        assert r.deal_count == fixed[r.deal_stage].deal_count
        assert r.total_value == fixed[r.deal_stage].total_value
        assert math.isclose(r.weighted_value, float(r.total_value) * p, rel_tol=1e-6, abs_tol=1e-9)


def test_quarantine_splits_the_clean_log(spark, root):
    from dealflow.operators.clean import accepted_events, quarantined_events

    clean = rebuild_clean(raw_from_messages(spark.read.parquet(os.path.join(root, "deal_messages.parquet"))))
    cols = [c for c in CLEAN_COLUMNS if c != "_ingested_at"]
    accepted, held = accepted_events(clean).select(cols), quarantined_events(clean).select(cols)
    assert accepted.where(F.size("_quality_flags") > 0).count() == 0
    assert held.where(F.size("_quality_flags") == 0).count() == 0
    union = accepted.unionByName(held)
    assert union.exceptAll(clean.select(cols)).count() == 0 and clean.select(cols).exceptAll(union).count() == 0
    assert jobs.quarantine_flagged_events(spark, root).count() == accepted.count()


def test_preview_rows_are_distinct_raw_rows(spark, root):
    rows = jobs.preview_raw_log(spark, root, 7).drop("_ingested_at").collect()
    raw = raw_from_messages(spark.read.parquet(os.path.join(root, "deal_messages.parquet"))).drop("_ingested_at")
    assert len(rows) == 7 and len({(r._kafka_partition, r._kafka_offset) for r in rows}) == 7
    keys = spark.createDataFrame(rows, raw.schema)
    assert keys.exceptAll(raw).count() == 0


def test_load_mart_from_export_names_its_columns(spark, root):
    from dealflow.sources.tables import MART_COLUMNS, load_mart

    path = tempfile.mkdtemp()
    jobs.export_marts_job(spark, root, path)
    for name, cols in MART_COLUMNS.items():
        assert tuple(load_mart(spark, name, snapshot_dir=path).columns) == cols


def test_publish_to_files_keeps_every_message(spark, root):
    from dealflow.sources.publish import publish_events

    log = spark.read.parquet(os.path.join(root, "deal_log.parquet"))
    out = os.path.join(tempfile.mkdtemp(), "topic")
    publish_events(encode_events(log), format="parquet", path=out)
    sent = spark.read.parquet(out)
    assert sent.columns == ["key", "value"]
    want = encode_events(log).select("key", "value")
    assert sent.exceptAll(want).count() == 0 and want.exceptAll(sent).count() == 0


def test_publish_job_adds_its_messages_to_the_sink(spark, root):
    out = os.path.join(tempfile.mkdtemp(), "topic")
    for _ in range(2):
        messages = jobs.publish_deal_events(spark, root, {"format": "parquet", "path": out})
    sent, want = spark.read.parquet(out), messages.union(messages)
    assert sent.exceptAll(want).count() == 0 and want.exceptAll(sent).count() == 0
