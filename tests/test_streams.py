"""Streaming jobs over envelope files: drain and rerun, restart from the checkpoint,
late redeliveries read before the original, and equality with the batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealflow import jobs
from dealflow.model import CLEAN_COLUMNS
from dealflow.operators.clean import raw_from_messages, rebuild_clean
from dealflow.sources.stream import read_event_stream
from dealflow.streaming import clean_stream, monitors, upserts
from dealflow.streaming.ingest import ingest_available, read_raw
from tests.conftest import assert_same_rows, spark_rows, table_dir

WITHOUT_LOAD_TIME = [c for c in CLEAN_COLUMNS if c != "_ingested_at"]


@pytest.fixture(scope="module")
def messages(spark):
    return spark.read.parquet(os.path.join(table_dir("sf0.001"), "deal_messages.parquet"))


def _split(messages, folder):
    """Later deliveries first: the second half by broker time goes to the first file."""
    cut = messages.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    late = messages.where(F.col("timestamp") >= F.lit(cut))
    early = messages.where(F.col("timestamp") < F.lit(cut))
    late.coalesce(1).write.parquet(os.path.join(folder, "part=1"))
    return early


def _stream(spark, folder):
    return read_event_stream(spark, "parquet", folder, {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"})


def test_ingest_drains_and_resumes(spark, messages):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    early = _split(messages, src)
    n_late = spark.read.parquet(os.path.join(src, "part=1")).count()
    raw, cp = os.path.join(out, "raw"), os.path.join(out, "cp")
    ingest_available(_stream(spark, src), raw, cp)
    assert read_raw(spark, raw).count() == n_late
    ingest_available(_stream(spark, src), raw, cp)
    assert read_raw(spark, raw).count() == n_late
    early.coalesce(1).write.parquet(os.path.join(src, "part=2"))
    ingest_available(_stream(spark, src), raw, cp)
    assert read_raw(spark, raw).count() == messages.count()
    log = read_raw(spark, raw)
    assert log.select("topic", "_kafka_partition", "_kafka_offset").distinct().count() == messages.count()
    want = raw_from_messages(messages).drop("_ingested_at")
    assert_same_rows(spark_rows(log.drop("_ingested_at")), spark_rows(want))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_stream_equals_rebuild_across_restart(spark, folder):
    messages = spark.read.parquet(os.path.join(table_dir(folder), "deal_messages.parquet"))
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    early = _split(messages, src)
    table, cp = os.path.join(out, "clean"), os.path.join(out, "cp")
    clean_stream.stream_clean_events(_stream(spark, src), table, cp)
    early.coalesce(1).write.parquet(os.path.join(src, "part=2"))
    got = clean_stream.stream_clean_events(_stream(spark, src), table, cp)
    want = rebuild_clean(raw_from_messages(messages))
    assert_same_rows(spark_rows(got.select(WITHOUT_LOAD_TIME)), spark_rows(want.select(WITHOUT_LOAD_TIME)))
    again = clean_stream.stream_clean_events(_stream(spark, src), table, cp)
    assert again.count() == want.count()


def test_stage_counts_stream_equals_batch(spark):
    log = spark.read.parquet(os.path.join(table_dir("sf0.001"), "deal_log.parquet"))
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    cut = log.agg(F.percentile_approx("_kafka_offset", 0.5)).first()[0]
    log.where(F.col("_kafka_offset") >= cut).coalesce(1).write.parquet(os.path.join(src, "part=1"))
    log.where(F.col("_kafka_offset") < cut).coalesce(1).write.parquet(os.path.join(src, "part=2"))
    events = (spark.readStream.schema(log.schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(src))
    got = monitors.stream_stage_counts(events, os.path.join(out, "s"), os.path.join(out, "cp"))
    last = log.where("deal_id is not null").groupBy("deal_id").agg(
        F.max_by("new_stage", F.struct("event_timestamp", "_kafka_partition", "_kafka_offset")).alias("stage"))
    want = last.groupBy("stage").agg(F.count(F.lit(1)).alias("deals"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_raw_log_accepts_added_envelope_columns(spark, messages):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    raw, cp = os.path.join(out, "raw"), os.path.join(out, "cp")
    messages.limit(10).coalesce(1).write.parquet(os.path.join(src, "a"))
    ingest_available(_stream(spark, src), raw, cp)
    # the topic starts sending a header column (made up for the test)
    with_headers = messages.limit(5).withColumn("headers", F.lit("h=1"))
    with_headers.coalesce(1).write.parquet(os.path.join(src, "b"))
    schema = messages.schema.add("headers", "string")
    stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src))
    ingest_available(stream, raw, cp)
    assert read_raw(spark, raw).count() == 15
    log = read_raw(spark, raw)
    assert "_kafka_headers" in log.columns
    assert log.where("_kafka_headers = 'h=1'").count() >= 5


def test_jobs_resume_in_a_lasting_folder(spark, messages):
    root, folder = tempfile.mkdtemp(), tempfile.mkdtemp()

    def arrive(rows, day):
        os.makedirs(os.path.join(root, f"day={day}"))
        pq.write_table(rows.toArrow(), os.path.join(root, f"day={day}", "deal_messages.parquet"))

    arrive(messages.where("partition < 6"), 1)
    first = jobs.ingest_deal_stream(spark, root, folder)
    assert first.count() == messages.where("partition < 6").count()
    loaded = first.agg(F.max("_ingested_at")).first()[0]
    arrive(messages.where("partition >= 6"), 2)
    both = jobs.ingest_deal_stream(spark, root, folder)
    assert both.count() == messages.count()
    assert both.where(F.col("_ingested_at") > F.lit(loaded)).count() == messages.where("partition >= 6").count()
    assert jobs.ingest_deal_stream(spark, root, folder).count() == messages.count()


def test_merged_batches_keep_the_rows_before_and_after_a_restart(spark, messages, monkeypatch):
    monkeypatch.setattr(upserts, "MERGED", 2)
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    table, cp = os.path.join(out, "clean"), os.path.join(out, "cp")

    def run(parts):
        for part in parts:
            # Later deliveries first, so that events change in later batches.
            rows = messages.where(F.pmod(F.hash("partition", F.date_trunc("week", "timestamp")), F.lit(7)) == part)
            rows.coalesce(1).write.parquet(os.path.join(src, f"part={part}"))
        got = clean_stream.stream_clean_events(_stream(spark, src), table, cp)
        want = rebuild_clean(raw_from_messages(spark.read.option("recursiveFileLookup", "true").parquet(src)))
        assert_same_rows(spark_rows(got.select(WITHOUT_LOAD_TIME)), spark_rows(want.select(WITHOUT_LOAD_TIME)))

    run([6, 5, 4])
    assert upserts.current_folders(spark, table) == ["_batch=2", "_batches=0-1"]
    # A merge that was interrupted left some rows but no mark of success (made up for the test).
    spark.read.parquet(f"{table}/_batches=0-1").limit(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/_batches=0-3")
    assert upserts.current_folders(spark, table) == ["_batch=2", "_batches=0-1"]
    run([3, 2, 1, 0])
    assert upserts.current_folders(spark, table) == ["_batch=6", "_batches=4-5", "_batches=0-3"]
    assert upserts.replaced_folders(spark, table) == [*(f"_batch={i}" for i in range(6)), "_batches=0-1"]


def test_streams_read_tables_stored_as_folders(spark, messages):
    root = tempfile.mkdtemp()
    messages.repartition(3).write.parquet(os.path.join(root, "deal_messages.parquet"))
    log = spark.read.parquet(os.path.join(table_dir("sf0.001"), "deal_log.parquet"))
    log.repartition(3).write.parquet(os.path.join(root, "deal_log.parquet"))
    report = {(r.kind, r.name): r["count"] for r in jobs.hourly_deal_refresh(spark, root).collect()}
    assert report["table", "raw_log"] == messages.count()
    want = jobs.stream_stage_counts(spark, table_dir("sf0.001"))
    assert_same_rows(spark_rows(jobs.stream_stage_counts(spark, root)), spark_rows(want))
