"""Build the history, facts and marts in order, test each, and publish only what passes.

Every build writes its tables aside, into folders of its own. Its report, stored last, says which
of them are published; readers take each table from the latest build that published it, so a table
that fails a test, or rests on one that failed, keeps its earlier version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.model import DEFAULT_MODEL, StageModel
from dealflow.operators import checks, marts
from dealflow.operators.clean import stage_events
from dealflow.operators.history import deal_history, stage_transitions
from dealflow.operators.snapshot import daily_snapshot
from dealflow.sources.tables import ensure_layers, has_data, overwrite_table, publish_view

#: Tables in the order they are built, each with the ones that must be published for it.
NEEDS: Mapping[str, tuple[str, ...]] = {
    "deal_history": (),
    "stage_transitions": (),
    "daily_snapshot": ("deal_history",),
    "conversion_funnel": ("deal_history", "stage_transitions"),
    "stage_velocity": ("stage_transitions",),
    "rep_performance": ("deal_history",),
    "revenue_forecast": ("deal_history",),
}


def usable(model: StageModel = DEFAULT_MODEL) -> Column:
    """True for events that a mart can be built from; never null."""
    return F.coalesce(
        F.col("deal_id").isNotNull() & F.col("event_timestamp").isNotNull()
        & F.col("new_stage").isin(*model.all_stages) & (F.col("deal_value_rm") > 0),
        F.lit(False),
    )


def _violations(name: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count("*").alias("failures")).select(F.lit(name).alias("test"), "failures")


def table_tests(name: str, built: Mapping[str, DataFrame], model: StageModel = DEFAULT_MODEL) -> DataFrame | None:
    """(test, failures) of a table's declared tests, run on the tables of this build."""
    table = built[name]
    if name == "deal_history":
        return checks.history_column_tests(table, model).union(_violations("one_current", checks.check_one_current(table)))
    if name == "stage_transitions":
        history = built["deal_history"]
        return checks.transition_column_tests(table, history, model).union(
            _violations("lost_transition", checks.lost_without_transition(history, table, model))
        )
    if name == "daily_snapshot":
        return None
    tests = checks.mart_tests(name, table, model)
    if name == "conversion_funnel":
        return tests.union(_violations("funnel_monotone", checks.check_funnel_monotone(table)))
    if name == "rep_performance":
        return tests.union(_violations("value_buckets", checks.check_value_buckets(table)))
    return tests


def build_tested(log: DataFrame, folder: str, as_of: dt.date, layer: str = "deal_marts",
                 model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Build, test and publish all tables from the clean event log into `folder`.

    One row per table: name, status (published, failed or skipped), rows, failed_tests and
    `failures`, which names each failed test. Events that can't be used go to the table
    `quarantine`. Published tables are also views in the schema `layer`, created if missing.
    """
    spark, build = log.sparkSession, uuid.uuid4().hex[:12]

    def write(df: DataFrame, name: str) -> DataFrame:
        return overwrite_table(df, f"{folder}/{name}/build={build}")

    write(log.where(~usable(model)), "quarantine")
    staged = stage_events(log.where(usable(model)))
    built: dict[str, DataFrame] = {}
    build_table: dict[str, Callable[[], DataFrame]] = {
        "deal_history": lambda: deal_history(staged),
        "stage_transitions": lambda: stage_transitions(staged, model),
        "daily_snapshot": lambda: daily_snapshot(built["deal_history"], as_of),
        "conversion_funnel": lambda: marts.conversion_funnel(built["deal_history"], built["stage_transitions"], model),
        "stage_velocity": lambda: marts.stage_velocity(built["stage_transitions"], model),
        "rep_performance": lambda: marts.rep_performance(built["deal_history"], model),
        "revenue_forecast": lambda: marts.revenue_forecast(built["deal_history"], model),
    }
    status: dict[str, str] = {}
    report = []
    for name, needs in NEEDS.items():
        if any(status[table] != "published" for table in needs):
            status[name] = "skipped"
            report.append((name, "skipped", None, None, []))
            continue
        built[name] = write(build_table[name](), name)
        tests = table_tests(name, built, model)
        failed = tests.where("failures > 0").collect() if tests is not None else []
        status[name] = "failed" if failed else "published"
        report.append((name, status[name], built[name].count(), len(failed), [f"{t}: {n}" for t, n in failed]))
    schema = "name string, status string, rows long, failed_tests long, failures array<string>"
    done = spark.createDataFrame(report, schema).withColumn("built_at", F.current_timestamp()).coalesce(1)
    done = overwrite_table(done, f"{folder}/builds/build={build}").drop("built_at")
    ensure_layers(spark, [layer])
    for name in (name for name, state in status.items() if state == "published"):
        publish_view(spark, name, f"{folder}/{name}/build={build}", {}, layer)
    return done


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A table as the latest build that published it left it; None if none did."""
    if not has_data(spark, f"{folder}/builds"):
        return None
    builds = spark.read.parquet(f"{folder}/builds").where((F.col("name") == name) & (F.col("status") == "published"))
    latest = builds.orderBy(F.desc("built_at")).select("build").first()
    return spark.read.parquet(f"{folder}/{name}/build={latest[0]}") if latest else None


def raise_on_failed_builds(report: DataFrame) -> None:
    """Fail the run if a table was not published, naming every failed test."""
    failed = [f"{row.name}.{test}" for row in report.where("status = 'failed'").collect() for test in row.failures]
    if failed:
        raise checks.CheckFailed("not published: " + "; ".join(failed))
