"""A hand-worked deal log pushed through every layer: messages to clean log, history,
transitions, snapshot, the four marts and the headline figures.

The events are made up for the test: four deals, with a value update that ties with a
stage change, a reassignment that must not reset the stage clock, a backward move, a
deal that is lost after returning to Enquiry, and one redelivered message.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealflow.operators import checks, marts
from dealflow.operators.clean import raw_from_messages, rebuild_clean, stage_events
from dealflow.operators.history import deal_history, stage_transitions
from dealflow.operators.snapshot import daily_snapshot

# offset, event id, deal, type, owner, value, old stage, new stage, UTC time (2024)
EVENTS = [
    (0, "e01", "d1", "deal_created", "ana", 1000, None, "Enquiry", "03-01 09:00"),
    (1, "e02", "d1", "value_updated", "ana", 1200, "Enquiry", "Enquiry", "03-02 09:30"),
    (2, "e03", "d1", "stage_changed", "ana", 1200, "Enquiry", "Quoted", "03-02 09:30"),
    (3, "e04", "d1", "owner_reassigned", "ben", 1200, "Quoted", "Quoted", "03-03 12:00"),
    (4, "e05", "d1", "stage_changed", "ben", 1200, "Quoted", "Won", "03-05 09:30"),
    (5, "e06", "d1", "stage_changed", "ben", 1200, "Won", "Invoiced", "03-05 21:30"),
    (6, "e07", "d2", "deal_created", "ana", 2000, None, "Enquiry", "03-01 10:00"),
    (7, "e08", "d2", "stage_changed", "ana", 2000, "Enquiry", "Quoted", "03-01 22:00"),
    (8, "e09", "d2", "stage_changed", "ana", 2000, "Quoted", "Enquiry", "03-03 22:00"),
    (9, "e10", "d2", "deal_lost", "ana", 2000, "Enquiry", "Lost", "03-04 04:00"),
    (10, "e11", "d3", "deal_created", "ana", 500, None, "Enquiry", "03-03 08:00"),
    (11, "e12", "d3", "value_updated", "ana", 500, "Enquiry", "Enquiry", "03-04 08:00"),
    (12, "e13", "d4", "deal_created", "cy", 3000, None, "Enquiry", "03-04 00:00"),
    (13, "e14", "d4", "stage_changed", "cy", 3000, "Enquiry", "Quoted", "03-05 12:00"),
    (14, "e03", "d1", "stage_changed", "ana", 1200, "Enquiry", "Quoted", "03-02 09:30"),
]
AS_OF = dt.date(2024, 3, 6)


def _message(row):
    offset, event_id, deal, kind, owner, value, old, new, when = row
    payload = {
        "event_id": event_id, "deal_id": deal, "event_type": kind, "owner": owner,
        "deal_name": f"name {deal}", "deal_value_rm": value, "old_stage": old, "new_stage": new,
        "timestamp": f"2024-{when.replace(' ', 'T')}:00Z",
        "metadata": {"source": "test", "vertical": "cctv"},
    }
    broker = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=offset)
    return (deal.encode(), json.dumps(payload).encode(), "deals", 0, offset, broker)


@pytest.fixture(scope="module")
def layers(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages = spark.createDataFrame([_message(r) for r in EVENTS], schema)
    raw = raw_from_messages(messages)
    clean = rebuild_clean(raw)
    staged = stage_events(clean)
    history = deal_history(staged)
    transitions = stage_transitions(staged)
    return {
        "raw": raw, "clean": clean, "history": history, "transitions": transitions,
        "snapshot": daily_snapshot(history, AS_OF),
        "funnel": marts.conversion_funnel(history, transitions),
        "velocity": marts.stage_velocity(transitions),
        "reps": marts.rep_performance(history),
        "forecast": marts.revenue_forecast(history),
    }


def test_row_counts(layers):
    counts = {k: layers[k].count() for k in ("raw", "clean", "history", "transitions", "snapshot")}
    assert counts == {"raw": 15, "clean": 14, "history": 13, "transitions": 7, "snapshot": 19}
    per_deal = dict(layers["history"].groupBy("deal_id").count().collect())
    assert per_deal == {"d1": 6, "d2": 4, "d3": 1, "d4": 2}


def test_hours_in_stage(layers):
    rows = layers["transitions"].orderBy("deal_id", "transitioned_at").collect()
    hours = {}
    for r in rows:
        hours.setdefault(r.deal_id, []).append(r.hours_in_stage)
    assert hours == {"d1": [24, 72, 12], "d2": [12, 48, 6], "d4": [36]}


def test_snapshot_stages(layers):
    rows = layers["snapshot"].orderBy("deal_id", "snapshot_date").collect()
    stages = {}
    for r in rows:
        stages.setdefault(r.deal_id, []).append(r.deal_stage)
    assert stages == {
        "d1": ["Enquiry", "Quoted", "Quoted", "Quoted", "Invoiced", "Invoiced"],
        "d2": ["Quoted", "Quoted", "Enquiry", "Lost", "Lost", "Lost"],
        "d3": ["Enquiry"] * 4,
        "d4": ["Enquiry", "Quoted", "Quoted"],
    }


def test_funnel(layers):
    rows = [tuple(r) for r in layers["funnel"].collect()]
    assert sorted(rows) == sorted([
        ("Enquiry", 4, 3, Decimal("75.00")),
        ("Quoted", 3, 1, Decimal("33.33")),
        ("Won", 1, 1, Decimal("100.00")),
        ("Invoiced", 1, None, None),
    ])


def test_velocity(layers):
    rows = [tuple(r) for r in layers["velocity"].collect()]
    assert sorted(rows) == sorted([
        ("Enquiry", 3, 0.81, 0.75, 0.25, 1.5, False),
        ("Quoted", 2, 2.5, 2.5, 2.0, 3.0, True),
        ("Won", 1, 0.5, 0.5, 0.5, 0.5, False),
    ])


def test_reps(layers):
    rows = [tuple(r) for r in layers["reps"].collect()]
    d = Decimal
    assert sorted(rows) == sorted([
        ("ben", 1, 1, d("100"), d("1200"), d("1200"), d("0"), d("0"), d("1200")),
        ("ana", 2, 0, d("0"), d("2500"), d("0"), d("2000"), d("500"), d("0")),
        ("cy", 1, 0, d("0"), d("3000"), d("0"), d("0"), d("3000"), d("0")),
    ])


def test_forecast(layers):
    rows = [tuple(r) for r in layers["forecast"].collect()]
    d = Decimal
    assert sorted(rows) == sorted([
        ("Enquiry", 1, d("500"), d("0.1"), d("50")),
        ("Quoted", 1, d("3000"), d("0.3"), d("900")),
        ("Invoiced", 1, d("1200"), d("1.0"), d("1200")),
    ])


def test_headline(layers):
    row = marts.headline_kpis(layers["reps"], layers["forecast"], layers["velocity"], layers["funnel"]).first()
    assert (row.total_deals, row.won_deals, row.win_rate) == (4, 1, 25.0)
    assert (row.total_weighted_value, row.open_weighted_value, row.open_value) == (
        Decimal("2150"), Decimal("950"), Decimal("3500"))
    assert (row.bottleneck_stages, row.forecast_deals, row.biggest_dropoff_stage) == (1, 3, "Quoted")


def test_checks_pass(layers):
    h, t = layers["history"], layers["transitions"]
    assert checks.check_one_current(h).count() == 0
    assert checks.check_funnel_monotone(layers["funnel"]).count() == 0
    assert checks.check_value_buckets(layers["reps"]).count() == 0
    assert checks.lost_without_transition(h, t).count() == 0
    assert checks.history_tiling_check(h).count() == 0
    reports = [
        checks.history_column_tests(h),
        checks.transition_column_tests(t, h),
        checks.mart_column_tests(layers["funnel"], layers["velocity"], layers["reps"], layers["forecast"]),
    ]
    for report in reports:
        assert report.where(F.col("failures") > 0).count() == 0
    gate = {r.check: r.failed for r in checks.clean_gate(layers["raw"], layers["clean"]).collect()}
    assert gate == {"empty": False, "larger_than_raw": False, "repeated_event_id": False}
