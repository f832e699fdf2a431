"""Quality flags of dirty payloads, deduplication, and the staging rename.

Every payload below is made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from dealflow.operators.clean import raw_from_messages, rebuild_clean, stage_events

BASE = {
    "event_id": "e1", "deal_id": "d1", "event_type": "value_updated", "owner": "ana",
    "deal_name": "n", "deal_value_rm": 100, "old_stage": "Enquiry", "new_stage": "Enquiry",
    "timestamp": "2026-07-01T08:00:00+08:00", "metadata": {"source": "s", "vertical": "cctv"},
}
THREE = ["missing_deal_value", "missing_stage", "missing_timestamp"]


def _with(**changes):
    p = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            p.pop(k)
        else:
            p[k] = v
    return json.dumps(p)


_DROP = object()

CASES = [
    (None, ["malformed_json", *THREE]),
    ("", ["malformed_json", *THREE]),
    ("  \t\n", ["malformed_json", *THREE]),
    ("{bad", ["missing_event_id", *THREE]),
    ("[1]", ["missing_event_id", *THREE]),
    ("42", ["missing_event_id", *THREE]),
    ("null", ["missing_event_id", *THREE]),
    ("{}", ["missing_event_id", *THREE]),
    ("<html>502</html>", ["missing_event_id", *THREE]),
    (_with(deal_value_rm=_DROP), ["missing_deal_value"]),
    (_with(deal_value_rm="abc"), ["missing_deal_value"]),
    (_with(deal_value_rm="12.5"), ["missing_deal_value"]),
    (_with(deal_value_rm=100000000), ["missing_deal_value"]),
    (_with(deal_value_rm=None), ["missing_deal_value"]),
    (_with(new_stage=_DROP), ["missing_stage"]),
    (_with(timestamp=_DROP), ["missing_timestamp"]),
    (_with(timestamp="nope"), ["missing_timestamp"]),
    (_with(timestamp="31/07/2026 10:00"), ["missing_timestamp"]),
    (_with(timestamp="2026-13-45T99:00:00+08:00"), ["missing_timestamp"]),
    (_with(event_type="stage_changed", old_stage="Quoted", new_stage="Quoted"), ["stage_unchanged"]),
    (_with(currency="MYR", notes="x" * 10_000, metadata={"source": "s", "vertical": "cctv", "region": "r"}), []),
]


@pytest.fixture(scope="module")
def flagged(spark):
    broker = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i, (payload, _) in enumerate(CASES):
        value = None if payload is None else payload.encode()
        # each payload gets its own event id so deduplication keeps all of them
        if payload is not None and payload.startswith('{"event_id": "e1"'):
            value = payload.replace('"e1"', f'"e{i}"').encode()
        rows.append((b"d1", value, "t", 0, i, broker))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    clean = rebuild_clean(raw_from_messages(spark.createDataFrame(rows, schema)))
    return {r._kafka_offset: r for r in clean.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_flags(flagged, i):
    assert flagged[i]._quality_flags == CASES[i][1]


def test_types_and_values(flagged):
    clean_row = flagged[len(CASES) - 1]
    assert clean_row.deal_value_rm == Decimal("100.00")
    assert clean_row.event_timestamp == dt.datetime(2026, 7, 1, 0, 0)
    assert clean_row.metadata_vertical == "cctv"


def test_amount_rounding_and_zones(spark):
    rows = [
        (b"d", _with(event_id="a", deal_value_rm=2.675).encode(), "t", 0, 0, dt.datetime(2026, 1, 1)),
        (b"d", _with(event_id="b", deal_value_rm=-3.005, timestamp="2026-07-01T08:00:00Z").encode(), "t", 0, 1,
         dt.datetime(2026, 1, 1)),
        (b"d", _with(event_id="c", deal_value_rm=99999999.994, timestamp="2026-07-01T08:00:00.5").encode(), "t", 0,
         2, dt.datetime(2026, 1, 1)),
        (b"d", _with(event_id="d", owner=7, deal_name={"x": 1}).encode(), "t", 0, 3, dt.datetime(2026, 1, 1)),
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    got = {r.event_id: r for r in rebuild_clean(raw_from_messages(spark.createDataFrame(rows, schema))).collect()}
    assert got["a"].deal_value_rm == Decimal("2.68")
    assert got["b"].deal_value_rm == Decimal("-3.01")
    assert got["b"].event_timestamp == dt.datetime(2026, 7, 1, 8, 0)
    assert got["c"].deal_value_rm == Decimal("99999999.99")
    assert got["c"].event_timestamp == dt.datetime(2026, 7, 1, 8, 0, 0, 500000)
    assert got["d"].owner is None and got["d"].deal_name is None


def test_dedup_keeps_earliest_delivery_and_all_rows_without_id(spark):
    one = _with(event_id="x").encode()
    no_id = _with(event_id=_DROP).encode()
    t = dt.datetime(2026, 1, 1)
    rows = [
        (b"d", one, "t", 1, 5, t + dt.timedelta(hours=2)),
        (b"d", one, "t", 0, 9, t + dt.timedelta(hours=1)),
        (b"d", one, "t", 2, 1, t + dt.timedelta(hours=1)),
        (b"d", no_id, "t", 0, 1, t),
        (b"d", no_id, "t", 0, 2, t),
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    clean = rebuild_clean(raw_from_messages(spark.createDataFrame(rows, schema))).collect()
    kept = sorted((r.event_id or "", r._kafka_partition, r._kafka_offset) for r in clean)
    assert kept == [("", 0, 1), ("", 0, 2), ("x", 0, 9)]


def test_staging_renames_only(spark):
    rows = [(b"d", _with().encode(), "t", 0, 0, dt.datetime(2026, 1, 1))]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    clean = rebuild_clean(raw_from_messages(spark.createDataFrame(rows, schema)))
    staged = stage_events(clean)
    assert staged.columns == [
        {"owner": "deal_owner", "deal_value_rm": "deal_value", "metadata_vertical": "deal_vertical"}.get(c, c)
        for c in clean.columns
    ]
