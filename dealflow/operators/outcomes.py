"""What became of deals: outcomes after value changes, open value by month, and how long deals
stay in a stage.

A deal's events are followed with `with_neighbors`, which splits a very large deal over tasks;
what is joined or grouped per deal afterwards holds only its changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.numeric import rounded_percent
from dealflow.functions.time import MICROS_PER_DAY, trunc_div, utc_date
from dealflow.model import DEFAULT_MODEL, EVENT_ORDER, MONEY_SUM, StageModel
from dealflow.operators.sequence import with_neighbors


def _dated(log: DataFrame) -> DataFrame:
    return log.where("deal_id is not null and event_timestamp is not null")


def value_revision_outcomes(log: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Closed deals, wins and losses by how their value was revised up to their first close.

    `revision` compares a deal's last with its first value: up, down, even (revisions cancelled
    out), or none without any.
    """
    won, lost = F.col("new_stage").isin(*model.won), F.col("new_stage") == model.exit_stage
    closes = F.coalesce(won | lost, F.lit(False))
    rows = _dated(log).where(closes | F.col("deal_value_rm").isNotNull()).withColumn("_closes", closes)
    # Repeats of the row before change neither the first close nor any value before it.
    rows = with_neighbors(rows, "deal_id", EVENT_ORDER, prev=["deal_value_rm", "_closes"]).where(
        ~F.col("deal_value_rm").eqNullSafe(F.col("prev_deal_value_rm"))
        | ~F.col("_closes").eqNullSafe(F.col("prev__closes"))
    ).select("deal_id", "deal_value_rm", "_closes", won.alias("_won"), F.struct(*EVENT_ORDER).alias("_at"))
    close = rows.where("_closes").groupBy("deal_id").agg(
        F.min("_at").alias("_close"), F.min_by("_won", "_at").alias("_is_won")
    )
    valued = F.when(F.col("deal_value_rm").isNotNull(), F.col("_at"))
    deals = rows.join(close, "deal_id").where(F.col("_at") <= F.col("_close")).groupBy("deal_id").agg(
        F.first("_is_won").alias("_is_won"),
        F.min_by("deal_value_rm", valued).alias("_first"), F.max_by("deal_value_rm", valued).alias("_last"),
        (F.min("deal_value_rm") < F.max("deal_value_rm")).alias("_revised"),
    )
    revision = (
        F.when(~F.coalesce(F.col("_revised"), F.lit(False)), "none")
        .when(F.col("_last") > F.col("_first"), "up").when(F.col("_last") < F.col("_first"), "down").otherwise("even")
    )
    return deals.groupBy(revision.alias("revision")).agg(
        F.count("*").alias("deals"), F.count_if("_is_won").alias("won_deals"),
        F.count_if(~F.col("_is_won")).alias("lost_deals"),
    ).withColumn("win_rate", rounded_percent("won_deals", "deals"))


BRIDGE_PARTS = ("new", "reopened", "revalued", "won", "lost", "other")


def open_value_bridge(log: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Each month's change in the value of open deals, from opening to closing value.

    An event without a stage or value keeps the deal's last known one.
    """
    seq = with_neighbors(_dated(log), "deal_id", EVENT_ORDER, position="_place",
                         prior_last=["new_stage", "deal_value_rm"])
    zero = F.lit(0).cast(MONEY_SUM)
    stage_before, value_before = F.col("prior_last_new_stage"), F.coalesce("prior_last_deal_value_rm", zero)
    stage, value = F.coalesce(F.col("new_stage"), stage_before), F.coalesce(F.col("deal_value_rm"), value_before)

    def is_open(name: Column) -> Column:
        return F.coalesce(name.isin(*model.open), F.lit(False))

    opens, leaves = is_open(stage) & ~is_open(stage_before), is_open(stage_before) & ~is_open(stage)
    won, lost = stage.isin(*model.won), stage == model.exit_stage
    amounts = {
        "new": F.when(opens & (F.col("_place") == 1), value),
        "reopened": F.when(opens & (F.col("_place") > 1), value),
        "revalued": F.when(is_open(stage) & is_open(stage_before), value - value_before),
        "won": F.when(leaves & won, value_before),
        "lost": F.when(leaves & lost, value_before),
        "other": F.when(leaves & ~won & ~lost, value_before),
    }
    month = F.trunc(utc_date("event_timestamp"), "month")
    changes = seq.groupBy(month.alias("month")).agg(
        *[F.coalesce(F.sum(amount), zero).cast(MONEY_SUM).alias(f"{part}_value") for part, amount in amounts.items()]
    )
    months = changes.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    )
    gained = F.expr("new_value + reopened_value + revalued_value - won_value - lost_value - other_value")
    running = F.sum(gained).over(Window.orderBy("month"))
    names = [f"{part}_value" for part in BRIDGE_PARTS]
    return (
        months.join(changes, "month", "left").fillna(0, names)
        .withColumn("closing_value", running.cast(MONEY_SUM))
        .select("month", (F.col("closing_value") - gained).cast(MONEY_SUM).alias("opening_value"), *names, "closing_value")
    )


def stage_survival(log: DataFrame, as_of: Column, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Share of deals still in a stage after each number of whole days.

    The product-limit estimate: visits that had not ended by `as_of` count as at risk for as long
    as they lasted. One row per stage and length of a finished visit.
    """
    moves = _dated(log).where(
        F.col("event_type").isin(*model.boundary_events) & F.col("new_stage").isNotNull() & (F.col("event_timestamp") <= as_of)
    )
    starts = with_neighbors(moves, "deal_id", EVENT_ORDER, prev=["new_stage"]).where(
        ~F.col("new_stage").eqNullSafe(F.col("prev_new_stage"))
    ).drop("prev_new_stage")
    visits = with_neighbors(starts, "deal_id", EVENT_ORDER, following=["event_timestamp"])
    end = F.coalesce("next_event_timestamp", as_of)
    lengths = visits.where(F.col("new_stage").isin(*model.ordered[:-1])).groupBy(
        F.col("new_stage").alias("stage"),
        trunc_div(F.unix_micros(end) - F.unix_micros("event_timestamp"), MICROS_PER_DAY).alias("day"),
    ).agg(F.count("*").alias("visits"), F.count("next_event_timestamp").alias("exits"))
    # From here on there is one row per stage and length in days.
    by_stage = Window.partitionBy("stage")
    at_risk = F.sum("visits").over(by_stage.orderBy(F.desc("day")))
    stayed = F.collect_list(1 - F.col("exits") / F.col("at_risk")).over(by_stage.orderBy("day"))
    return lengths.withColumn("at_risk", at_risk).where("exits > 0").select(
        "stage", "day", "at_risk", "exits",
        F.aggregate(stayed, F.lit(1.0), lambda share, left: share * left).alias("still_share"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Independent statements over `deal_log`, used by the tests; run with the time zone UTC.

_EVENTS_SQL = """
SELECT *, row_number() OVER w AS n FROM deal_log WHERE deal_id IS NOT NULL AND event_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY deal_id ORDER BY event_timestamp, _kafka_partition, _kafka_offset)
"""

VALUE_REVISION_OUTCOMES_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
c AS (SELECT deal_id, min(n) AS n FROM e WHERE new_stage IN ('Won', 'Invoiced', 'Lost') GROUP BY deal_id),
d AS (
  SELECT deal_id, arg_min(deal_value_rm, e.n) FILTER (deal_value_rm IS NOT NULL) AS a,
    arg_max(deal_value_rm, e.n) FILTER (deal_value_rm IS NOT NULL) AS b, count(DISTINCT deal_value_rm) AS k,
    bool_or(e.n = c.n AND new_stage <> 'Lost') AS won
  FROM e JOIN c USING (deal_id) WHERE e.n <= c.n GROUP BY deal_id
)
SELECT CASE WHEN k < 2 THEN 'none' WHEN b > a THEN 'up' WHEN b < a THEN 'down' ELSE 'even' END AS revision,
  count(*) AS deals, count(*) FILTER (won) AS won_deals, count(*) FILTER (NOT won) AS lost_deals,
  CAST(((20000 * count(*) FILTER (won) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(10, 2)) AS win_rate
FROM d GROUP BY 1
"""

OPEN_VALUE_BRIDGE_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
f AS (
  SELECT *, last_value(new_stage IGNORE NULLS) OVER w AS s, coalesce(last_value(deal_value_rm IGNORE NULLS) OVER w, 0) AS v
  FROM e WINDOW w AS (PARTITION BY deal_id ORDER BY n ROWS UNBOUNDED PRECEDING)
), g AS (
  SELECT *, coalesce(s IN ('Enquiry', 'Quoted'), false) AS o,
    coalesce(lag(s) OVER w IN ('Enquiry', 'Quoted'), false) AS po, lag(v, 1, 0) OVER w AS pv
  FROM f WINDOW w AS (PARTITION BY deal_id ORDER BY n)
), m AS (
  SELECT date_trunc('month', CAST(event_timestamp AS DATE)) AS month,
    sum(CASE WHEN o AND NOT po AND n = 1 THEN v ELSE 0 END) AS new_value,
    sum(CASE WHEN o AND NOT po AND n > 1 THEN v ELSE 0 END) AS reopened_value,
    sum(CASE WHEN o AND po THEN v - pv ELSE 0 END) AS revalued_value,
    sum(CASE WHEN po AND s IN ('Won', 'Invoiced') THEN pv ELSE 0 END) AS won_value,
    sum(CASE WHEN po AND s = 'Lost' THEN pv ELSE 0 END) AS lost_value,
    sum(CASE WHEN po AND NOT o AND s NOT IN ('Won', 'Invoiced', 'Lost') THEN pv ELSE 0 END) AS other_value
  FROM g GROUP BY 1
), x AS (
  SELECT CAST(month AS DATE) AS month, new_value, reopened_value, revalued_value, won_value, lost_value, other_value,
    new_value + reopened_value + revalued_value - won_value - lost_value - other_value AS gained
  FROM m
)
SELECT month, sum(gained) OVER (ORDER BY month) - gained AS opening_value, new_value, reopened_value, revalued_value,
  won_value, lost_value, other_value, sum(gained) OVER (ORDER BY month) AS closing_value
FROM x
"""

STAGE_SURVIVAL_SQL = """
WITH e AS (
  SELECT deal_id, new_stage, event_timestamp AS t, _kafka_partition AS p, _kafka_offset AS o,
    lag(new_stage) OVER (PARTITION BY deal_id ORDER BY event_timestamp, _kafka_partition, _kafka_offset) AS before
  FROM deal_log WHERE event_type IN ('deal_created', 'stage_changed', 'deal_lost') AND deal_id IS NOT NULL
    AND new_stage IS NOT NULL AND event_timestamp <= TIMESTAMPTZ '2026-10-15 00:00:00+00'
), v AS (
  SELECT new_stage AS stage, t, lead(t) OVER (PARTITION BY deal_id ORDER BY t, p, o) AS ended
  FROM e WHERE before IS DISTINCT FROM new_stage
), l AS (
  SELECT stage, ended IS NOT NULL AS finished,
    (epoch_us(coalesce(ended, TIMESTAMPTZ '2026-10-15 00:00:00+00')) - epoch_us(t)) // 86400000000 AS day
  FROM v WHERE stage IN ('Enquiry', 'Quoted', 'Won')
), r AS (
  SELECT a.stage, a.day, (SELECT count(*) FROM l b WHERE b.stage = a.stage AND b.day >= a.day) AS at_risk, count(*) AS exits
  FROM l a WHERE a.finished GROUP BY a.stage, a.day
)
SELECT stage, day, at_risk, exits,
  product(1 - exits / at_risk) OVER (PARTITION BY stage ORDER BY day) AS still_share
FROM r
"""
