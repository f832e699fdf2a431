"""The chunked neighbour operator against a plain per-key window, on a key that holds
most of the rows, with null keys and null order values, split over many chunks."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dealflow.operators.sequence import chunk_bounds, latest_per_key, with_neighbors
from tests.conftest import assert_same_rows, spark_rows


def _skewed(spark, n=4000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        key = "hot" if r < 0.6 else (None if r < 0.65 else f"k{rng.randint(0, 40)}")
        t = None if rng.random() < 0.03 else rng.randint(0, 5000)
        rows.append((key, t, i, rng.choice([None, 1.5, 2.5, 7.0])))
    return spark.createDataFrame(rows, "k string, t long, o long, v double")


def test_matches_plain_window(spark):
    df = _skewed(spark)
    got = with_neighbors(df, "k", ["t", "o"], prev=["v", "t"], following=["t", "v"], position="pos",
                         prior_max=["v"], chunks=16)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "o")
    want = df.select(
        "*",
        F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"),
        F.lead("t").over(w).alias("next_t"), F.lead("v").over(w).alias("next_v"),
        F.row_number().over(w).cast("long").alias("pos"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max_v"),
    )
    cols = sorted(want.columns)
    assert_same_rows(spark_rows(got.select(cols)), spark_rows(want.select(cols)))


def test_hot_key_is_split(spark):
    df = _skewed(spark)
    bounds = chunk_bounds(df, ["k", "t", "o"], 16)
    hot = [b for b in bounds if b[0] == "hot"]
    assert len(hot) >= 4


def test_latest_per_key(spark):
    df = _skewed(spark)
    got = latest_per_key(df.where("k is not null"), "k", ["t", "o"], ["v", "o"])
    w = Window.partitionBy("k").orderBy(F.col("t").desc_nulls_last(), F.col("o").desc())
    want = (
        df.where("k is not null").withColumn("rn", F.row_number().over(w)).where("rn = 1")
        .select("k", F.col("v").alias("last_v"), F.col("o").alias("last_o"))
    )
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_history_with_many_chunks_matches_reference_sql(spark):
    from dealflow import jobs
    from dealflow.operators import history
    from tests.conftest import duck, duck_rows, table_dir

    root = table_dir("sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        con = duck(root)
        for job, sql in ((jobs.build_deal_history, history.DEAL_HISTORY_SQL),
                         (jobs.build_stage_transitions, history.STAGE_TRANSITIONS_SQL)):
            assert_same_rows(spark_rows(job(spark, root)), duck_rows(con, sql))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_paths_of_a_split_deal(spark):
    from dealflow.operators.activity import stage_path_counts

    # made-up moves: one deal with many moves, so it is split over chunks
    stages = ["Enquiry", "Quoted", None, "Won"]
    rows = [("big", stages[i % 4], stages[(i + 1) % 4], i, 1) for i in range(600)]
    rows += [(f"d{i}", "Enquiry", "Quoted", 1, 1) for i in range(40)]
    moves = spark.createDataFrame(rows, "deal_id string, from_stage string, to_stage string, t long, h long") \
        .withColumn("transitioned_at", F.timestamp_seconds("t"))
    assert len(chunk_bounds(moves, ["deal_id", "transitioned_at", "to_stage", "from_stage"], 8)) >= 3
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        got = dict(stage_path_counts(moves).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    big = ">".join(["Enquiry"] + [(stages[(i + 1) % 4] or "?") for i in range(600)])
    assert got == {big: 1, "Enquiry>Quoted": 40}


def test_no_group_much_larger_than_a_chunk(spark):
    from dealflow.operators.sequence import chunk_of

    # made-up events: one deal holds a third of 30,000 rows
    rows = [("hot" if i % 3 == 0 else f"d{i % 997}", i, i % 12) for i in range(30_000)]
    df = spark.createDataFrame(rows, "k string, t long, p int")
    cols = ["k", "t", "p"]
    chunks = 32
    bounds = chunk_bounds(df, cols, chunks)
    sizes = df.groupBy("k", chunk_of(df, cols, bounds).alias("c")).count().collect()
    largest = max(r["count"] for r in sizes)
    assert largest <= 3 * 30_000 / chunks
    assert sum(1 for r in sizes if r.k == "hot") >= chunks // 4
