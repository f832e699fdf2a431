"""The batch refresh, from raw log to gated clean log, history, transitions, snapshot,
marts and their checks; and the scheduled hourly run that drains the topic first.

Only the clean-log gate stops a run, and it runs before anything is written. Every
table is written in full under one output folder, so a rerun on unchanged input
rewrites the same rows. The checks then run on the written tables.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.model import DEFAULT_MODEL, StageModel
from dealflow.operators import checks, marts
from dealflow.operators.clean import rebuild_clean, stage_events
from dealflow.operators.history import deal_history, stage_transitions
from dealflow.operators.snapshot import daily_snapshot
from dealflow.sources.tables import overwrite_table
from dealflow.streaming.ingest import ingest_available, raw_log_or_empty
from dealflow.workspace import shared_dir

TABLES = (
    "clean_log", "deal_history", "stage_transitions", "daily_snapshot", "conversion_funnel",
    "stage_velocity", "rep_performance", "revenue_forecast",
)


def _count_rows(name: str, df: DataFrame, kind: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(kind).alias("kind"), F.lit(name).alias("name"), "count"
    )


def gated_clean_log(raw: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The clean log, checkpointed once so the gate and the write read the same rows;
    raises `CheckFailed` listing every failed gate check before anything is written."""
    shared_dir(raw.sparkSession)
    clean = rebuild_clean(raw, model=model).checkpoint(eager=True)
    checks.assert_clean_gate(checks.clean_gate(raw, clean))
    return clean


def check_report(history: DataFrame, transitions: DataFrame, funnel: DataFrame, velocity: DataFrame,
                 reps: DataFrame, forecast: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The 29 checks as (kind='check', name, count) rows: 25 column tests (count =
    failures) and four invariants (count = violating rows)."""
    # History and transition tests share names (both test deal_id), so each report's
    # tests are prefixed with its table; the mart tests carry their mart already.
    tests = (
        checks.history_column_tests(history, model)
        .withColumn("test", F.concat(F.lit("history:"), "test"))
        .unionByName(
            checks.transition_column_tests(transitions, history, model)
            .withColumn("test", F.concat(F.lit("transitions:"), "test"))
        )
        .unionByName(checks.mart_column_tests(funnel, velocity, reps, forecast, model))
        .select(F.lit("check").alias("kind"), F.col("test").alias("name"), F.col("failures").alias("count"))
    )
    invariants = [
        _count_rows("one_current", checks.check_one_current(history), "check"),
        _count_rows("funnel_monotone", checks.check_funnel_monotone(funnel), "check"),
        _count_rows("value_buckets", checks.check_value_buckets(reps), "check"),
        _count_rows("lost_transition", checks.lost_without_transition(history, transitions, model), "check"),
    ]
    out = tests
    for i in invariants:
        out = out.unionByName(i)
    return out


def refresh_marts(raw: DataFrame, out_dir: str, as_of: dt.date | str,
                  model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Rebuild every layer from the whole raw log into `out_dir` and report
    (kind, name, count): one 'table' row per table written and one 'check' row per
    check. A failed gate raises and writes nothing."""
    spark = raw.sparkSession
    base = out_dir.rstrip("/")
    clean = overwrite_table(gated_clean_log(raw, model), f"{base}/clean_log")
    staged = stage_events(clean)
    history = overwrite_table(deal_history(staged), f"{base}/deal_history")
    transitions = overwrite_table(stage_transitions(staged, model), f"{base}/stage_transitions")
    snapshot = overwrite_table(daily_snapshot(history, as_of), f"{base}/daily_snapshot")
    funnel = overwrite_table(marts.conversion_funnel(history, transitions, model), f"{base}/conversion_funnel")
    velocity = overwrite_table(marts.stage_velocity(transitions, model), f"{base}/stage_velocity")
    reps = overwrite_table(marts.rep_performance(history, model), f"{base}/rep_performance")
    forecast = overwrite_table(marts.revenue_forecast(history, model), f"{base}/revenue_forecast")
    written = dict(zip(TABLES, (clean, history, transitions, snapshot, funnel, velocity, reps, forecast)))
    report = None
    for name, df in written.items():
        row = _count_rows(name, df, "table")
        report = row if report is None else report.unionByName(row)
    report = report.unionByName(check_report(history, transitions, funnel, velocity, reps, forecast, model))
    # The report is small (one row per table and check); store it so the run's result
    # does not depend on recomputation.
    return overwrite_table(report, f"{base}/refresh_report").select("kind", "name", F.col("count").cast("long"))


class RunLock:
    """An exclusive marker file on the cluster file system: one run at a time.

    The marker holds its owner's id, and the owner rewrites it every `renew_after` seconds. One
    that has not been renewed for `stale_after` seconds is left by a run that was stopped, and is
    taken over. Of several runs that take it over at once, the one that wrote last keeps it: each
    reads the marker again after `settle` seconds. `check` raises once the lock is lost.
    """

    def __init__(self, spark: SparkSession, path: str, stale_after: float = 300, renew_after: float = 30,
                 settle: float = 2) -> None:
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(conf)
        self._stale_after, self._renew_after, self._settle = stale_after, renew_after, settle
        self._owner = uuid.uuid4().hex
        self._released = threading.Event()
        self._renewed = 0.0

    def _write(self, overwrite: bool) -> None:
        renewed = time.monotonic()
        out = self._fs.create(self._path, overwrite)
        out.writeUTF(self._owner)
        out.close()
        self._renewed = renewed

    def _is_mine(self) -> bool:
        marker = self._fs.open(self._path)
        try:
            return marker.readUTF() == self._owner
        finally:
            marker.close()

    def _renew(self) -> None:
        while not self._released.wait(self._renew_after):
            try:
                if not self._is_mine():
                    self._renewed = float("-inf")
                    return
                self._write(overwrite=True)
            except Exception:
                # Tried again next time; `check` fails if that goes on for too long.
                continue

    def check(self) -> None:
        """Raise if another run may have taken the lock over."""
        if time.monotonic() - self._renewed > self._stale_after or not self._is_mine():
            raise RuntimeError(f"the lock {self._path} was lost to another run")

    def __enter__(self) -> RunLock:
        try:
            self._write(overwrite=False)
        except Exception:
            modified = self._fs.getFileStatus(self._path).getModificationTime()
            if self._jvm.java.lang.System.currentTimeMillis() - modified < self._stale_after * 1000:
                raise RuntimeError(f"another run holds {self._path}") from None
            self._write(overwrite=True)
            time.sleep(self._settle)
            if not self._is_mine():
                raise RuntimeError(f"another run holds {self._path}") from None
        self._renewal = threading.Thread(target=self._renew, daemon=True)
        self._renewal.start()
        return self

    def __exit__(self, *exc: object) -> None:
        self._released.set()
        self._renewal.join()
        if self._fs.exists(self._path) and self._is_mine():
            self._fs.delete(self._path, False)


def hourly_deal_refresh(stream: DataFrame, raw_path: str, checkpoint: str, out_dir: str,
                        as_of: dt.date | str, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Drain new topic messages into the raw log, then refresh everything from it.

    The report of `refresh_marts` gains a 'table' row for the raw log. A stopped run
    restarts from the ingest checkpoint and rewrites the same tables.
    """
    spark = stream.sparkSession
    with RunLock(spark, f"{out_dir.rstrip('/')}/_run.lock") as lock:
        ingest_available(stream, raw_path, checkpoint)
        raw = raw_log_or_empty(spark, raw_path)
        lock.check()
        report = refresh_marts(raw, out_dir, as_of, model)
        raw_row = _count_rows("raw_log", raw, "table")
        return overwrite_table(raw_row.unionByName(report), f"{out_dir.rstrip('/')}/hourly_report")


# --- reference SQL (DuckDB) ------------------------------------------------------------
# The refresh report over `deal_messages`: each layer is stated by the operators' own
# reference statements, chained by naming each layer after the table the next reads.

def refresh_report_sql() -> str:
    from dealflow.operators import checks as c
    from dealflow.operators import clean, history, marts, snapshot

    tables = [
        ("clean_log", "deal_log"), ("deal_history", "deal_versions"), ("stage_transitions", "stage_moves"),
        ("daily_snapshot", "daily_snapshot"), ("conversion_funnel", "conversion_funnel"),
        ("stage_velocity", "stage_velocity"), ("rep_performance", "rep_performance"),
        ("revenue_forecast", "revenue_forecast"),
    ]
    counts = " UNION ALL ".join(
        f"SELECT 'table' AS kind, '{name}' AS name, CAST(count(*) AS BIGINT) AS count FROM {cte}"
        for name, cte in tables
    )
    invariants = [
        ("one_current", c.CHECK_ONE_CURRENT_SQL), ("funnel_monotone", c.CHECK_FUNNEL_MONOTONE_SQL),
        ("value_buckets", c.CHECK_VALUE_BUCKETS_SQL), ("lost_transition", c.LOST_WITHOUT_TRANSITION_SQL),
    ]
    checks_sql = " UNION ALL ".join(
        [f"SELECT 'check', 'history:' || test, CAST(failures AS BIGINT) FROM ({c.HISTORY_COLUMN_TESTS_SQL})",
         f"SELECT 'check', 'transitions:' || test, CAST(failures AS BIGINT) FROM ({c.TRANSITION_COLUMN_TESTS_SQL})",
         f"SELECT 'check', test, CAST(failures AS BIGINT) FROM ({c.MART_COLUMN_TESTS_SQL})"]
        + [f"SELECT 'check', '{n}', CAST(count(*) AS BIGINT) FROM ({q})" for n, q in invariants]
    )
    return f"""
WITH deal_log AS ({clean.CLEAN_LOG_SQL}),
deal_versions AS ({history.DEAL_HISTORY_SQL}),
stage_moves AS ({history.STAGE_TRANSITIONS_SQL}),
daily_snapshot AS ({snapshot.DAILY_SNAPSHOT_SQL}),
conversion_funnel AS ({marts.CONVERSION_FUNNEL_SQL}),
stage_velocity AS ({marts.STAGE_VELOCITY_SQL}),
rep_performance AS ({marts.REP_PERFORMANCE_SQL}),
revenue_forecast AS ({marts.REVENUE_FORECAST_SQL})
SELECT * FROM ({counts} UNION ALL {checks_sql})
"""


REFRESH_REPORT_SQL = refresh_report_sql()

HOURLY_REPORT_SQL = f"""
SELECT 'table' AS kind, 'raw_log' AS name, CAST(count(*) AS BIGINT) AS count FROM deal_messages
UNION ALL SELECT * FROM ({REFRESH_REPORT_SQL})
"""
