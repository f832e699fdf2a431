"""Summary marts: conversion funnel, stage velocity, owner performance, revenue forecast,
and the figures a dashboard shows from them.

Every mart is an aggregate with partial (map-side) aggregation, so a dominant stage or
owner costs one buffered row per task before the shuffle. Windows run only after the
aggregation, over at most one row per stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.numeric import half_up_days, half_up_mean_days, half_up_ratio, rounded_percent
from dealflow.functions.stages import stage_rank, win_probability
from dealflow.model import DEFAULT_MODEL, MONEY_SUM, PROBABILITY, StageModel
from dealflow.operators.history import current_versions
from dealflow.operators.sequence import with_positions


# --- conversion funnel -----------------------------------------------------------------

def stage_reach(history: DataFrame, transitions: DataFrame, model: StageModel = DEFAULT_MODEL,
                by: Sequence[str] = ()) -> DataFrame:
    """Distinct deals that ever entered each ordered stage.

    The first stage counts every current deal (its row always exists per group); later
    stages count deals with a transition into them, so a deal that re-enters a stage
    counts once. A later stage without any transition has no row.
    """
    by = list(by)
    current = current_versions(history)
    if by:
        first = current.groupBy(*by).agg(F.count_distinct("deal_id").alias("deal_entered"))
    else:
        first = current.agg(F.count_distinct("deal_id").alias("deal_entered"))
    first = first.withColumn("stage", F.lit(model.first_stage))
    later = (
        transitions.where(F.col("to_stage").isin(*model.ordered[1:]))
        .groupBy(*by, F.col("to_stage").alias("stage"))
        .agg(F.count_distinct("deal_id").alias("deal_entered"))
    )
    return first.select(*by, "stage", "deal_entered").unionByName(later)


def with_next_stage(reach: DataFrame, model: StageModel = DEFAULT_MODEL,
                    by: Sequence[str] = ()) -> DataFrame:
    """Add the count of the next present stage and the conversion rate to it."""
    w = Window.partitionBy(*by).orderBy(stage_rank("stage", model))
    nxt = F.lead("deal_entered").over(w)
    return reach.select(
        *by,
        "stage",
        F.col("deal_entered").cast("long").alias("deal_entered"),
        nxt.cast("long").alias("next_stage_entered"),
    ).withColumn("conversion_rate", rounded_percent("next_stage_entered", "deal_entered"))


def conversion_funnel(history: DataFrame, transitions: DataFrame,
                      model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Funnel mart: stage, deal_entered, next_stage_entered, conversion_rate."""
    return with_next_stage(stage_reach(history, transitions, model), model)


def funnel_by(history: DataFrame, transitions: DataFrame, by: Sequence[str],
              model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The funnel computed separately within each value of the `by` columns."""
    return with_next_stage(stage_reach(history, transitions, model, by), model, by)


# --- stage velocity --------------------------------------------------------------------

def stage_stats(transitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per stage left: distinct deals and time in stage over visits, in days."""
    hours = F.col("hours_in_stage")
    grouped = transitions.groupBy(*by, F.col("from_stage").alias("stage")).agg(
        F.count_distinct("deal_id").alias("deal_count"),
        F.sum(hours).alias("_hours"),
        F.count(hours).alias("_visits"),
        F.median(hours).alias("_median_hours"),
        F.min(hours).alias("_min_hours"),
        F.max(hours).alias("_max_hours"),
    )
    return grouped.select(
        *by,
        "stage",
        F.col("deal_count").cast("long").alias("deal_count"),
        half_up_mean_days("_hours", "_visits").alias("avg_days"),
        half_up_days("_median_hours").alias("median_days"),
        half_up_days("_min_hours").alias("min_days"),
        half_up_days("_max_hours").alias("max_days"),
        "_median_hours",
    )


def flag_bottlenecks(stats: DataFrame, model: StageModel = DEFAULT_MODEL,
                     by: Sequence[str] = ()) -> DataFrame:
    """True when a stage's unrounded median exceeds the factor times the plain mean of
    all stage medians in its group (its own included); compared exactly."""
    w = Window.partitionBy(*by)
    m = F.col("_median_hours").cast("decimal(38,6)")
    total = F.sum(m).over(w)
    known = F.count(m).over(w)
    factor = F.lit(model.bottleneck_factor).cast("decimal(10,4)")
    flag = F.when(m.isNotNull(), m * known > factor * total)
    return stats.withColumn("is_bottleneck", flag).drop("_median_hours")


def stage_velocity(transitions: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Velocity mart: per stage left, deals, mean / median / min / max days, bottleneck."""
    return flag_bottlenecks(stage_stats(transitions), model)


def velocity_by(transitions: DataFrame, by: Sequence[str],
                model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Velocity per group, with bottlenecks judged within the group."""
    return flag_bottlenecks(stage_stats(transitions, by), model, by)


# --- owner performance -----------------------------------------------------------------

def _bucket_sum(in_bucket: Column) -> Column:
    # deal_value in the bucket, else 0; null only when every term is null.
    return F.sum(F.when(in_bucket, F.col("deal_value")).otherwise(F.lit(0))).cast(MONEY_SUM)


def owner_performance(rows: DataFrame, model: StageModel = DEFAULT_MODEL,
                      by: Sequence[str] = ("deal_owner",)) -> DataFrame:
    """Deals, wins, win rate and value split into won, lost and open per group of rows."""
    stage = F.col("deal_stage")
    won, lost, opened = stage.isin(*model.won), stage.isin(*model.lost), stage.isin(*model.open)
    agg = rows.groupBy(*by).agg(
        F.count_distinct("deal_id").alias("total_deals"),
        F.count_distinct(F.when(won, F.col("deal_id"))).alias("won_deals"),
        F.sum("deal_value").cast(MONEY_SUM).alias("total_value"),
        _bucket_sum(won).alias("won_value"),
        _bucket_sum(lost).alias("lost_value"),
        _bucket_sum(opened).alias("open_value"),
        F.sum(F.when(won, F.col("deal_value"))).alias("_won_sum"),
        F.count(F.when(won, F.col("deal_value"))).alias("_won_n"),
    )
    return agg.select(
        *by,
        F.col("total_deals").cast("long").alias("total_deals"),
        F.col("won_deals").cast("long").alias("won_deals"),
        rounded_percent("won_deals", "total_deals").alias("win_rate"),
        "total_value",
        "won_value",
        "lost_value",
        "open_value",
        F.coalesce(half_up_ratio("_won_sum", "_won_n", 2, 20), F.lit(0).cast(MONEY_SUM)).alias(
            "avg_deal_value"
        ),
    )


def rep_performance(history: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Owner mart over current versions: all credit goes to the current owner."""
    return owner_performance(current_versions(history), model)


def owner_order() -> list[Column]:
    """Owners by won value, descending (nulls last), ties broken by owner."""
    return [F.col("won_value").desc_nulls_last(), F.col("deal_owner").asc_nulls_last()]


def leaderboard(reps: DataFrame) -> DataFrame:
    """The seven columns shown to sales managers, with a 1-based position."""
    return with_positions(reps, owner_order()).select(
        F.col("position").cast("int").alias("position"),
        "deal_owner", "total_deals", "won_deals", "win_rate", "won_value", "open_value",
        "avg_deal_value",
    )


# --- revenue forecast ------------------------------------------------------------------

def weight_deals(history: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Current deals not in the exit stage, each with its stage win probability."""
    return (
        current_versions(history)
        .where(F.col("deal_stage").isNotNull() & (F.col("deal_stage") != model.exit_stage))
        .withColumn("win_probability", win_probability("deal_stage", model))
    )


def forecast_by(history: DataFrame, by: Sequence[str], model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Deals, total value and probability-weighted value per group and stage."""
    weighted = weight_deals(history, model)
    agg = weighted.groupBy(*by, "deal_stage").agg(
        F.count_distinct("deal_id").alias("deal_count"),
        F.sum("deal_value").cast(MONEY_SUM).alias("total_value"),
        F.sum(F.col("deal_value") * F.col("win_probability")).alias("_weighted"),
    )
    return agg.select(
        *by,
        "deal_stage",
        F.col("deal_count").cast("long").alias("deal_count"),
        "total_value",
        win_probability("deal_stage", model).cast(PROBABILITY).alias("win_probability"),
        F.round("_weighted", 2).cast(MONEY_SUM).alias("weighted_value"),
    )


def revenue_forecast(history: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Forecast mart: per current stage, deals, total value and weighted value."""
    return forecast_by(history, (), model)


def open_forecast(forecast: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Forecast rows of the open stages."""
    return forecast.where(F.col("deal_stage").isin(*model.open))


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Every decimal column converted to double, for consumers without decimals."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name)
            if f.dataType.typeName() == "decimal"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def forecast_for_display(forecast: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The forecast with doubles and a business-order rank (unknown stages last)."""
    plain = decimals_to_double(forecast)
    return plain.select(
        "deal_stage",
        stage_rank("deal_stage", model).alias("stage_rank"),
        "deal_count", "total_value", "win_probability", "weighted_value",
    )


def stage_order(column: str, model: StageModel = DEFAULT_MODEL) -> list[Column]:
    """Business order of a stage column: the ordered stages, then others by name, null last."""
    return [stage_rank(column, model), F.col(column).asc_nulls_last()]


def forecast_accuracy(history: DataFrame, at: Column, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The forecast as it stood at `at` against what those deals did afterwards.

    Per stage at `at` (versions in force, exit stage excluded): deals, the weighted
    value then, and how many of those deals are now won (their current version is in a
    won stage) with their value at `at`; `won_rate` is the share won in percent. The
    outcome table has one row per deal, so the join on the deal is one-to-one.
    """
    from dealflow.operators.history import in_force_at

    then = in_force_at(history, at).where(
        F.col("deal_stage").isNotNull() & (F.col("deal_stage") != model.exit_stage) & F.col("deal_id").isNotNull()
    )
    outcome = current_versions(history).groupBy("deal_id").agg(
        F.max(F.col("deal_stage").isin(*model.won)).alias("_won_now")
    )
    joined = then.join(outcome, "deal_id", "left").withColumn(
        "_won_now", F.coalesce(F.col("_won_now"), F.lit(False))
    )
    agg = joined.groupBy("deal_stage").agg(
        F.count_distinct("deal_id").cast("long").alias("deals"),
        F.round(F.sum(F.col("deal_value") * win_probability("deal_stage", model)), 2).cast(MONEY_SUM).alias(
            "forecast_value"
        ),
        F.count_distinct(F.when(F.col("_won_now"), F.col("deal_id"))).cast("long").alias("won_deals"),
        F.sum(F.when(F.col("_won_now"), F.col("deal_value"))).cast(MONEY_SUM).alias("won_value"),
    )
    return agg.withColumn("won_rate", rounded_percent("won_deals", "deals"))


# --- dashboard figures -----------------------------------------------------------------

def dashboard_panels(funnel: DataFrame, velocity: DataFrame, reps: DataFrame, forecast: DataFrame,
                     model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Every figure of the four dashboard panels: (panel, position, label, measure, value).

    `position` is the row's place in its panel: stages in business order, owners by won value.
    """
    first = funnel.where(F.col("stage") == model.first_stage).agg(F.max("deal_entered").alias("_first"))
    share = funnel.join(F.broadcast(first)).withColumn(
        "percent_initial", F.try_divide(F.lit(100.0) * F.col("deal_entered"), F.col("_first"))
    )
    panels = [
        ("funnel", share, "stage", ("deal_entered", "percent_initial")),
        ("velocity", velocity, "stage", ("median_days", "avg_days", "is_bottleneck")),
        ("forecast", forecast, "deal_stage", ("total_value", "weighted_value")),
        ("reps", reps, "deal_owner",
         ("total_deals", "won_deals", "win_rate", "won_value", "open_value", "avg_deal_value")),
    ]
    out = None
    for panel, mart, label, measures in panels:
        order = owner_order() if panel == "reps" else stage_order(label, model)
        figures = F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
        ])
        rows = with_positions(mart, order).select(
            F.lit(panel).alias("panel"), "position", F.col(label).alias("label"), F.inline(figures)
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def combine_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    The frames are stacked with their own columns (others null) and folded by one more
    aggregate, which keeps every column's type and needs no join.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def headline_kpis(reps: DataFrame, forecast: DataFrame, velocity: DataFrame, funnel: DataFrame,
                  model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The one-row headline: deals, wins, overall win rate, weighted and open values,
    bottleneck count, deals in the forecast and the biggest drop-off stage."""
    zero = F.lit(0).cast(MONEY_SUM)
    rep_totals = reps.agg(
        F.coalesce(F.sum("total_deals"), F.lit(0)).cast("long").alias("total_deals"),
        F.coalesce(F.sum("won_deals"), F.lit(0)).cast("long").alias("won_deals"),
        F.coalesce(F.sum("open_value"), zero).cast(MONEY_SUM).alias("open_value"),
    )
    fc_totals = forecast.agg(
        F.coalesce(F.sum("weighted_value"), zero).cast(MONEY_SUM).alias("total_weighted_value"),
        F.coalesce(
            F.sum(F.when(F.col("deal_stage").isin(*model.open), F.col("weighted_value"))), zero
        ).cast(MONEY_SUM).alias("open_weighted_value"),
        F.coalesce(F.sum("deal_count"), F.lit(0)).cast("long").alias("forecast_deals"),
    )
    bottlenecks = velocity.agg(F.count_if(F.col("is_bottleneck")).cast("long").alias("bottleneck_stages"))
    rank = stage_rank("stage", model)
    drop = funnel.agg(
        F.min_by(
            F.col("stage"),
            F.when(F.col("conversion_rate").isNotNull(), F.struct(F.col("conversion_rate"), rank)),
        ).alias("biggest_dropoff_stage")
    )
    win_rate = F.when(
        F.col("total_deals") > 0, F.col("won_deals") * F.lit(100.0) / F.col("total_deals")
    ).otherwise(F.lit(0.0))
    return (
        combine_rows([rep_totals, fc_totals, bottlenecks, drop])
        .select(
            "total_deals", "won_deals", win_rate.cast("double").alias("win_rate"),
            "total_weighted_value", "open_weighted_value", "open_value", "bottleneck_stages",
            "forecast_deals", "biggest_dropoff_stage",
        )
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Independent statements of the marts over the tables `deal_versions` and
# `stage_moves`, used by the tests; run with the session time zone set to UTC. Ratios
# are rounded half up with integer arithmetic so both engines round the same way.

def _pct_sql(part: str, whole: str) -> str:
    # 100 * part / whole rounded half up to 2 places, for non-negative integers
    return (
        f"CASE WHEN ({whole}) = 0 OR ({part}) IS NULL THEN NULL ELSE "
        f"CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DECIMAL(18,0)) * 0.01 END"
    )


def _days_sql(hours: str, count: str) -> str:
    # hours / (24 * count) rounded half up (away from zero) to 2 places, as a double
    return (
        f"CASE WHEN ({count}) = 0 OR ({hours}) IS NULL THEN NULL ELSE "
        f"sign({hours}) * ((200 * abs({hours}) + 24 * ({count})) // (48 * ({count}))) / 100.0 END"
    )


STAGE_RANK_SQL = (
    "CASE {c} WHEN 'Enquiry' THEN 1 WHEN 'Quoted' THEN 2 WHEN 'Won' THEN 3 "
    "WHEN 'Invoiced' THEN 4 ELSE 5 END"
)
PROBABILITY_SQL = (
    "CAST(CASE {c} WHEN 'Enquiry' THEN 0.1 WHEN 'Quoted' THEN 0.3 WHEN 'Won' THEN 0.7 "
    "WHEN 'Invoiced' THEN 1.0 ELSE 0 END AS DECIMAL(2,1))"
)


def _funnel_sql(by: str = "") -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    part = f"PARTITION BY {by}" if by else ""
    return f"""
WITH reach AS (
  SELECT {sel}'Enquiry' AS stage, count(DISTINCT deal_id) AS deal_entered
  FROM deal_versions WHERE is_current {grp}
  UNION ALL
  SELECT {sel}to_stage AS stage, count(DISTINCT deal_id) AS deal_entered
  FROM stage_moves WHERE to_stage IN ('Quoted', 'Won', 'Invoiced') GROUP BY {sel}to_stage
), ordered AS (
  SELECT *, lead(deal_entered) OVER ({part} ORDER BY {STAGE_RANK_SQL.format(c='stage')}) AS next_stage_entered
  FROM reach
)
SELECT {sel}stage, CAST(deal_entered AS BIGINT) AS deal_entered,
  CAST(next_stage_entered AS BIGINT) AS next_stage_entered,
  CAST({_pct_sql('next_stage_entered', 'deal_entered')} AS DECIMAL(10,2)) AS conversion_rate
FROM ordered
"""


CONVERSION_FUNNEL_SQL = _funnel_sql()
FUNNEL_BY_VERTICAL_SQL = _funnel_sql("deal_vertical")


def _velocity_sql(by: str = "") -> str:
    sel = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    return f"""
WITH g AS (
  SELECT {sel}from_stage AS stage, count(DISTINCT deal_id) AS deal_count,
    sum(hours_in_stage) AS s, count(hours_in_stage) AS c, median(hours_in_stage) AS med,
    min(hours_in_stage) AS mn, max(hours_in_stage) AS mx
  FROM stage_moves GROUP BY {sel}from_stage
), r AS (
  SELECT *, sum(med) OVER ({part}) AS sum_med, count(med) OVER ({part}) AS n_med FROM g
)
SELECT {sel}stage, CAST(deal_count AS BIGINT) AS deal_count,
  {_days_sql('s', 'c')} AS avg_days,
  {_days_sql('CAST(round(2 * med) AS BIGINT)', '2')} AS median_days,
  {_days_sql('mn', '1')} AS min_days,
  {_days_sql('mx', '1')} AS max_days,
  CASE WHEN med IS NULL THEN NULL ELSE med * n_med > 1.5 * sum_med END AS is_bottleneck
FROM r
"""


STAGE_VELOCITY_SQL = _velocity_sql()
VELOCITY_BY_VERTICAL_SQL = _velocity_sql("deal_vertical")
VELOCITY_BY_OWNER_SQL = _velocity_sql("deal_owner")


def _owner_sql(rows: str) -> str:
    won = "deal_stage IN ('Won', 'Invoiced')"
    lost = "deal_stage = 'Lost'"
    opn = "deal_stage IN ('Enquiry', 'Quoted')"
    won_cents = f"CAST(sum(CASE WHEN {won} THEN deal_value END) * 100 AS HUGEINT)"
    won_n = f"count(CASE WHEN {won} THEN deal_value END)"
    return f"""
SELECT deal_owner,
  CAST(count(DISTINCT deal_id) AS BIGINT) AS total_deals,
  CAST(count(DISTINCT CASE WHEN {won} THEN deal_id END) AS BIGINT) AS won_deals,
  CAST({_pct_sql(f"count(DISTINCT CASE WHEN {won} THEN deal_id END)", "count(DISTINCT deal_id)")} AS DECIMAL(10,2)) AS win_rate,
  CAST(sum(deal_value) AS DECIMAL(20,2)) AS total_value,
  CAST(sum(CASE WHEN {won} THEN deal_value ELSE 0 END) AS DECIMAL(20,2)) AS won_value,
  CAST(sum(CASE WHEN {lost} THEN deal_value ELSE 0 END) AS DECIMAL(20,2)) AS lost_value,
  CAST(sum(CASE WHEN {opn} THEN deal_value ELSE 0 END) AS DECIMAL(20,2)) AS open_value,
  CAST(COALESCE(CASE WHEN {won_n} = 0 THEN NULL ELSE
    CAST(sign({won_cents}) * ((2 * abs({won_cents}) + {won_n}) // (2 * {won_n})) AS DECIMAL(38,0)) * 0.01 END, 0)
    AS DECIMAL(20,2)) AS avg_deal_value
FROM ({rows}) GROUP BY deal_owner
"""


REP_PERFORMANCE_SQL = _owner_sql("SELECT * FROM deal_versions WHERE is_current")
IN_FORCE_SQL = (
    "SELECT * FROM deal_versions WHERE valid_from <= TIMESTAMPTZ '{at}' "
    "AND (valid_to IS NULL OR TIMESTAMPTZ '{at}' < valid_to)"
)
REP_PERFORMANCE_AS_OF_SQL = _owner_sql(IN_FORCE_SQL.format(at="2026-08-15 00:00:00+00"))

REP_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY won_value DESC NULLS LAST, deal_owner ASC NULLS LAST) AS INTEGER) AS position,
  deal_owner, total_deals, won_deals, win_rate, won_value, open_value, avg_deal_value
FROM ({REP_PERFORMANCE_SQL})
"""

WEIGHTED_CURRENT_DEALS_SQL = f"""
SELECT deal_id, deal_stage, deal_value, {PROBABILITY_SQL.format(c='deal_stage')} AS win_probability
FROM deal_versions WHERE is_current AND deal_stage IS NOT NULL AND deal_stage <> 'Lost'
"""


def _forecast_sql(by: str = "") -> str:
    sel = f"{by}, " if by else ""
    p = PROBABILITY_SQL.format(c="deal_stage")
    return f"""
SELECT {sel}deal_stage, CAST(count(DISTINCT deal_id) AS BIGINT) AS deal_count,
  CAST(sum(deal_value) AS DECIMAL(20,2)) AS total_value,
  {p} AS win_probability,
  CAST(round(sum(deal_value * {p}), 2) AS DECIMAL(20,2)) AS weighted_value
FROM deal_versions WHERE is_current AND deal_stage IS NOT NULL AND deal_stage <> 'Lost'
GROUP BY {sel}deal_stage
"""


REVENUE_FORECAST_SQL = _forecast_sql()
FORECAST_BY_OWNER_SQL = _forecast_sql("deal_owner")
FORECAST_BY_VERTICAL_SQL = _forecast_sql("deal_vertical")
OPEN_FORECAST_SQL = f"SELECT * FROM ({REVENUE_FORECAST_SQL}) WHERE deal_stage IN ('Enquiry', 'Quoted')"
FORECAST_FOR_DISPLAY_SQL = f"""
SELECT deal_stage, CAST({STAGE_RANK_SQL.format(c='deal_stage')} AS INTEGER) AS stage_rank, deal_count,
  CAST(total_value AS DOUBLE) AS total_value, CAST(win_probability AS DOUBLE) AS win_probability,
  CAST(weighted_value AS DOUBLE) AS weighted_value
FROM ({REVENUE_FORECAST_SQL})
"""

WIN_RATE_BY_VERTICAL_SQL = f"""
WITH v AS (
  SELECT deal_vertical,
    count(DISTINCT deal_id) AS total_deals,
    count(DISTINCT CASE WHEN deal_stage IN ('Won', 'Invoiced') THEN deal_id END) AS won_deals,
    count(DISTINCT CASE WHEN deal_stage = 'Lost' THEN deal_id END) AS lost_deals,
    count(DISTINCT CASE WHEN deal_stage IN ('Enquiry', 'Quoted') THEN deal_id END) AS open_deals
  FROM deal_versions WHERE is_current GROUP BY deal_vertical
)
SELECT deal_vertical, CAST(total_deals AS BIGINT) AS total_deals, CAST(won_deals AS BIGINT) AS won_deals,
  CAST(lost_deals AS BIGINT) AS lost_deals, CAST(open_deals AS BIGINT) AS open_deals,
  CAST({_pct_sql('won_deals', 'total_deals')} AS DECIMAL(10,2)) AS win_rate,
  CAST({_pct_sql('won_deals', 'won_deals + lost_deals')} AS DECIMAL(10,2)) AS closed_win_rate
FROM v
"""

HEADLINE_FIGURES_SQL = f"""
WITH reps AS ({REP_PERFORMANCE_SQL}), fc AS ({REVENUE_FORECAST_SQL}),
vel AS ({STAGE_VELOCITY_SQL}), fun AS ({CONVERSION_FUNNEL_SQL}),
t AS (SELECT COALESCE(sum(total_deals), 0) AS total_deals, COALESCE(sum(won_deals), 0) AS won_deals,
        COALESCE(sum(open_value), 0) AS open_value FROM reps)
SELECT CAST(t.total_deals AS BIGINT) AS total_deals, CAST(t.won_deals AS BIGINT) AS won_deals,
  CASE WHEN t.total_deals > 0 THEN t.won_deals * 100.0 / t.total_deals ELSE 0.0 END AS win_rate,
  CAST((SELECT COALESCE(sum(weighted_value), 0) FROM fc) AS DECIMAL(20,2)) AS total_weighted_value,
  CAST((SELECT COALESCE(sum(weighted_value), 0) FROM fc WHERE deal_stage IN ('Enquiry', 'Quoted')) AS DECIMAL(20,2))
    AS open_weighted_value,
  CAST(t.open_value AS DECIMAL(20,2)) AS open_value,
  CAST((SELECT count(*) FROM vel WHERE is_bottleneck) AS BIGINT) AS bottleneck_stages,
  CAST((SELECT COALESCE(sum(deal_count), 0) FROM fc) AS BIGINT) AS forecast_deals,
  (SELECT stage FROM fun WHERE conversion_rate IS NOT NULL
     ORDER BY conversion_rate, {STAGE_RANK_SQL.format(c='stage')} LIMIT 1) AS biggest_dropoff_stage
FROM t
"""

FORECAST_ACCURACY_SQL = f"""
WITH t AS (SELECT * FROM ({IN_FORCE_SQL.format(at="2026-08-15 00:00:00+00")})
           WHERE deal_stage IS NOT NULL AND deal_stage <> 'Lost' AND deal_id IS NOT NULL),
o AS (SELECT deal_id, bool_or(deal_stage IN ('Won', 'Invoiced')) AS won_now FROM deal_versions
      WHERE is_current GROUP BY deal_id),
j AS (SELECT t.*, COALESCE(o.won_now, false) AS won_now FROM t LEFT JOIN o ON t.deal_id = o.deal_id),
g AS (SELECT deal_stage, count(DISTINCT deal_id) AS deals,
        CAST(round(sum(deal_value * {PROBABILITY_SQL.format(c='deal_stage')}), 2) AS DECIMAL(20,2)) AS forecast_value,
        count(DISTINCT CASE WHEN won_now THEN deal_id END) AS won_deals,
        CAST(sum(CASE WHEN won_now THEN deal_value END) AS DECIMAL(20,2)) AS won_value
      FROM j GROUP BY deal_stage)
SELECT deal_stage, CAST(deals AS BIGINT) AS deals, forecast_value, CAST(won_deals AS BIGINT) AS won_deals, won_value,
  CAST({_pct_sql('won_deals', 'deals')} AS DECIMAL(10,2)) AS won_rate
FROM g
"""


def _panel_sql(panel: str, mart: str, label: str, measures: dict[str, str], order: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{panel}' AS panel, row_number() OVER (ORDER BY {order}) AS position, {label} AS label, "
        f"'{measure}' AS measure, CAST({figure} AS DOUBLE) AS value FROM ({mart})"
        for measure, figure in measures.items()
    )


def _stage_order_sql(c: str) -> str:
    return f"coalesce(list_position(['Enquiry', 'Quoted', 'Won', 'Invoiced'], {c}), 5), {c} NULLS LAST"


DASHBOARD_PANELS_SQL = " UNION ALL ".join([
    _panel_sql("funnel", CONVERSION_FUNNEL_SQL, "stage", {
        "deal_entered": "deal_entered",
        "percent_initial": "100.0 * deal_entered / nullif(max(deal_entered) FILTER (stage = 'Enquiry') OVER (), 0)",
    }, _stage_order_sql("stage")),
    _panel_sql("velocity", STAGE_VELOCITY_SQL, "stage",
               {m: m for m in ("median_days", "avg_days", "is_bottleneck")}, _stage_order_sql("stage")),
    _panel_sql("forecast", REVENUE_FORECAST_SQL, "deal_stage",
               {m: m for m in ("total_value", "weighted_value")}, _stage_order_sql("deal_stage")),
    _panel_sql("reps", REP_PERFORMANCE_SQL, "deal_owner",
               {m: m for m in ("total_deals", "won_deals", "win_rate", "won_value", "open_value", "avg_deal_value")},
               "won_value DESC NULLS LAST, deal_owner NULLS LAST"),
])
