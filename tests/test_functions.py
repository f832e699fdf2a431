"""Column helpers against plain-Python computations: exact half-up rounding, whole
hours, UTC dates and text, week starts and stage expressions."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from dealflow.functions.numeric import half_up_ratio, rounded_percent
from dealflow.functions.stages import bucket_of, stage_rank, win_probability
from dealflow.functions.time import utc_date, utc_hour_start, utc_text, week_start, whole_hours
from dealflow.operators.sampling import sample_events
from dealflow.sources.tables import publish_view
from dealflow.workspace import new_run_dir

UTC = dt.timezone.utc


def test_half_up_ratio_matches_decimal(spark):
    rng = random.Random(5)
    rows = [(Decimal(rng.randint(-10**9, 10**9)) / 100, rng.randint(1, 10**6)) for _ in range(3000)]
    rows += [(Decimal("0.125"), 1), (Decimal("-0.125"), 1), (Decimal("2.675"), 1), (Decimal(1), 3), (Decimal(5), 0)]
    df = spark.createDataFrame(rows, "n decimal(20,2), d long")
    got = df.select("n", "d", half_up_ratio("n", "d", 2).alias("r")).collect()
    for r in got:
        want = None
        if r.d != 0:
            with localcontext() as ctx:
                ctx.prec = 60
                want = (r.n / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.r == want, (r.n, r.d, r.r, want)


def test_rounded_percent(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 0), (5, 5)], "a long, b long")
    got = [r[0] for r in df.select(rounded_percent("a", "b")).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("12.50"), None, Decimal("100.00")]


def test_time_helpers(spark):
    rng = random.Random(9)
    base = dt.datetime(1960, 1, 1, tzinfo=UTC)
    stamps = [base + dt.timedelta(microseconds=rng.randint(0, 80 * 365 * 86400 * 10**6)) for _ in range(2000)]
    stamps += [dt.datetime(2026, 7, 1, 0, 0, tzinfo=UTC), dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)]
    pairs = [(a, stamps[(i * 7) % len(stamps)]) for i, a in enumerate(stamps)]
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    got = df.select(
        "a", "b", whole_hours("a", "b").alias("h"), utc_date("a").alias("d"), utc_text("a").alias("t"),
        utc_hour_start("a").alias("hs"), week_start(utc_date("a")).alias("w"),
    ).collect()
    for r in got:
        a = r.a.replace(tzinfo=UTC) if r.a.tzinfo is None else r.a
        b = r.b.replace(tzinfo=UTC) if r.b.tzinfo is None else r.b
        micros = (b - a) // dt.timedelta(microseconds=1)
        assert r.h == (abs(micros) // 3_600_000_000) * (1 if micros >= 0 else -1)
        ua = a.astimezone(UTC)
        assert r.d == ua.date()
        text = ua.strftime("%Y-%m-%d %H:%M:%S") + (f".{ua.microsecond:06d}".rstrip("0") if ua.microsecond else "")
        assert r.t == text
        assert r.hs.replace(tzinfo=UTC) == ua.replace(minute=0, second=0, microsecond=0)
        assert r.w == ua.date() - dt.timedelta(days=ua.weekday())


def test_stage_expressions(spark):
    df = spark.createDataFrame([("Enquiry",), ("Quoted",), ("Won",), ("Invoiced",), ("Lost",), ("quoted",), (None,)],
                               "s string")
    got = df.select(stage_rank("s"), win_probability("s"), bucket_of("s")).collect()
    assert [tuple(r) for r in got] == [
        (1, Decimal("0.1"), "open"), (2, Decimal("0.3"), "open"), (3, Decimal("0.7"), "won"),
        (4, Decimal("1.0"), "won"), (5, Decimal("0.0"), "lost"), (5, Decimal("0.0"), None), (5, Decimal("0.0"), None),
    ]


def test_a_view_sees_rows_added_later(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.range(10).write.parquet(path)
    assert publish_view(spark, "added_later", path, {"id": "deal"}).columns == ["deal"]
    spark.range(10).write.mode("append").parquet(path)
    assert spark.sql("SELECT deal FROM added_later").count() == 20


def test_a_sample_does_not_depend_on_the_layout(spark):
    rows = spark.range(20_000).select((F.col("id") % 12).alias("_kafka_partition"), F.col("id").alias("_kafka_offset"))
    first, second = (sorted(sample_events(r, 0.05).collect()) for r in (rows, rows.repartition(7)))
    assert first == second and 800 < len(first) < 1200


def test_run_folders_are_full_addresses(spark):
    first, second = (new_run_dir(spark, "job") for _ in range(2))
    assert first != second and first.startswith("file:/")
    assert os.path.isdir(first.removeprefix("file:"))
