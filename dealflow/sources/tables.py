"""Batch tables of the layers: read, overwrite, expose to SQL, export and load marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the summary marts as consumers read them.
MART_COLUMNS: dict[str, tuple[str, ...]] = {
    "conversion_funnel": ("stage", "deal_entered", "next_stage_entered", "conversion_rate"),
    "stage_velocity": ("stage", "deal_count", "avg_days", "median_days", "min_days", "max_days",
                       "is_bottleneck"),
    "rep_performance": ("deal_owner", "total_deals", "won_deals", "win_rate", "total_value",
                        "won_value", "lost_value", "open_value", "avg_deal_value"),
    "revenue_forecast": ("deal_stage", "deal_count", "total_value", "win_probability",
                         "weighted_value"),
}


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table `name` under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Batch scan of a layer: a catalog table by name, or `<root>/<name>.parquet`."""
    if root is None:
        return spark.read.table(name)
    return spark.read.parquet(table_path(root, name))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in `path`; none if it is missing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder; False if it is a file or missing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(folder) and files.getFileStatus(folder).isDirectory()


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at `path`. False only if the folder is missing or holds no
    data files; a table that can't be read is an error for its reader, never an empty table."""
    return any(not name.startswith(".") and (name[0] != "_" or "=" in name) for name in folder_names(spark, path))


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str) -> DataFrame:
    """Replace a Parquet table in full and return a fresh scan of it; a rerun leaves
    the same rows. Never point `path` at a table `df` reads from. `options` go to the writer."""
    writer = df.write.mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_view(spark: SparkSession, name: str, path: str, columns: Mapping[str, str],
                 layer: str | None = None) -> DataFrame:
    """Expose the Parquet table at `path` to SQL under `name`, some columns renamed: for this
    session, or for good in the schema `layer`.

    The view is SQL text, so every query of it lists the table's files anew and sees rows
    that were added since.
    """
    selected = ", ".join(
        f"`{c}` AS `{columns.get(c, c)}`" for c in spark.read.parquet(path).columns
    )
    kind, full_name = ("VIEW", f"`{layer}`.`{name}`") if layer else ("TEMPORARY VIEW", f"`{name}`")
    spark.sql(f"CREATE OR REPLACE {kind} {full_name} AS SELECT {selected} FROM parquet.`{path}`")
    return spark.table(full_name)


def ensure_layers(spark: SparkSession, names: Sequence[str]) -> None:
    """Create the layer namespaces (schemas) if they are missing."""
    for name in names:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")


def export_marts(marts: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Freeze summary marts to one Parquet folder each under `path`, replacing earlier
    exports, and report the rows each holds (read back from the export)."""
    spark = next(iter(marts.values())).sparkSession
    counts = []
    for name, df in marts.items():
        out = f"{path.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(out)
        counts.append(spark.read.parquet(out).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("mart"), "rows"))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report


def load_mart(spark: SparkSession, name: str, snapshot_dir: str | None = None,
              table: str | None = None) -> DataFrame:
    """Read a mart from its export folder or live from a table, naming its columns so
    that schema drift fails here rather than in a consumer."""
    columns = MART_COLUMNS[name]
    if snapshot_dir is not None:
        df = spark.read.parquet(f"{snapshot_dir.rstrip('/')}/{name}")
    else:
        df = spark.read.table(table or name)
    return df.select(*columns)


def _export_sql() -> str:
    from dealflow.operators import marts

    parts = [
        ("conversion_funnel", marts.CONVERSION_FUNNEL_SQL), ("stage_velocity", marts.STAGE_VELOCITY_SQL),
        ("rep_performance", marts.REP_PERFORMANCE_SQL), ("revenue_forecast", marts.REVENUE_FORECAST_SQL),
    ]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS mart, CAST(count(*) AS BIGINT) AS rows FROM ({sql})" for name, sql in parts
    )


# Reference SQL (DuckDB): the row counts `export_marts` reports for the four marts.
EXPORT_MARTS_SQL = _export_sql()
