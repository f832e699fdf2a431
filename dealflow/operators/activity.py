"""Per-deal activity reports over the clean event log and the transition fact.

Per-deal "last row" questions are `max_by` aggregates (combined on the map side), and
questions about consecutive events use `with_neighbors`, so a deal with a very large
share of the events never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.numeric import rounded_percent
from dealflow.functions.time import MICROS_PER_HOUR, utc_date, week_start, whole_hours
from dealflow.model import DEFAULT_MODEL, EVENT_ORDER, MONEY_SUM, StageModel
from dealflow.operators.sequence import chunk_bounds, chunk_of, latest_per_key, with_neighbors


def _ts(at: Column | dt.datetime | str) -> Column:
    return at if isinstance(at, Column) else F.lit(at).cast("timestamp")


def value_change_log(events: DataFrame) -> DataFrame:
    """Every change of a deal's value between consecutive events (both values known)."""
    seq = with_neighbors(events, "deal_id", EVENT_ORDER, prev=["deal_value_rm"])
    old, new = F.col("prev_deal_value_rm"), F.col("deal_value_rm")
    return seq.where(old.isNotNull() & new.isNotNull() & (old != new)).select(
        "deal_id", "event_id", "event_timestamp",
        old.alias("old_value"), new.alias("new_value"),
        (new - old).cast("decimal(11,2)").alias("change"),
        "_kafka_partition", "_kafka_offset",
    )


def owner_handoffs(events: DataFrame) -> DataFrame:
    """Every hand-over of a deal between two known owners on consecutive events."""
    seq = with_neighbors(events, "deal_id", EVENT_ORDER, prev=["owner"])
    old, new = F.col("prev_owner"), F.col("owner")
    return seq.where(old.isNotNull() & new.isNotNull() & (old != new)).select(
        "deal_id", old.alias("from_owner"), new.alias("to_owner"),
        F.col("event_timestamp").alias("handed_at"), F.col("new_stage").alias("stage"),
        "_kafka_partition", "_kafka_offset",
    )


CONTENT_COLUMNS = (
    "deal_id", "event_type", "owner", "deal_name", "deal_value_rm", "old_stage", "new_stage",
    "event_timestamp",
)


def duplicate_content_events(events: DataFrame) -> DataFrame:
    """Groups of events with identical content (nulls equal), as producer retries make,
    with the number of copies and of distinct event ids."""
    return (
        events.where(F.col("deal_id").isNotNull())
        .groupBy(*CONTENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("event_id").cast("long").alias("event_ids"),
        )
        .where(F.col("copies") >= 2)
    )


def deal_activity_summary(events: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """One row per deal: events, stage changes, first and last event time, and the
    stage and owner of its last event."""
    last = F.max_by(F.struct("new_stage", "owner"), F.struct(*EVENT_ORDER))
    return (
        events.where(F.col("deal_id").isNotNull())
        .groupBy("deal_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == model.stage_changed_event).cast("long").alias("stage_changes"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
            last.alias("_last"),
        )
        .select(
            "deal_id", "events", "stage_changes", "first_event_at", "last_event_at",
            F.col("_last.new_stage").alias("last_stage"), F.col("_last.owner").alias("last_owner"),
        )
    )


def _last_timed_event(events: DataFrame, columns: list[str]) -> DataFrame:
    timed = events.where(F.col("deal_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return latest_per_key(timed, "deal_id", EVENT_ORDER, columns)


def open_deal_aging(events: DataFrame, as_of: Column | dt.datetime | str,
                    model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Open deals with the time since they entered their current stage.

    Only boundary events (creation, stage change, loss) move the stage clock."""
    boundary = events.where(F.col("event_type").isin(*model.boundary_events))
    last = _last_timed_event(boundary, ["new_stage", "event_timestamp"])
    return last.where(F.col("last_new_stage").isin(*model.open)).select(
        "deal_id",
        F.col("last_new_stage").alias("stage"),
        F.col("last_event_timestamp").alias("entered_at"),
        whole_hours(F.col("last_event_timestamp"), _ts(as_of)).alias("age_hours"),
    )


def stalled_deals(events: DataFrame, as_of: Column | dt.datetime | str, idle_days: int = 14,
                  model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Open deals whose last activity of any kind is more than `idle_days` before as_of."""
    last = _last_timed_event(events, ["new_stage", "owner", "event_timestamp"])
    at = _ts(as_of)
    idle = F.unix_micros(at) - F.unix_micros(F.col("last_event_timestamp"))
    return last.where(
        F.col("last_new_stage").isin(*model.open) & (idle > F.lit(idle_days * 24 * MICROS_PER_HOUR))
    ).select(
        "deal_id",
        F.col("last_new_stage").alias("stage"),
        F.col("last_owner").alias("owner"),
        F.col("last_event_timestamp").alias("last_event_at"),
        whole_hours(F.col("last_event_timestamp"), at).alias("idle_hours"),
    )


def _created_at(events: DataFrame, model: StageModel) -> Column:
    return F.min(F.when(F.col("event_type") == model.created_event, F.col("event_timestamp")))


def deal_cycle_time(events: DataFrame, model: StageModel = DEFAULT_MODEL,
                    won_stage: str = "Won") -> DataFrame:
    """Creation to the first win or loss at or after creation, per closed deal.

    Deals' creation times and closing candidates are each reduced per deal (closing
    candidates first to distinct (deal, time, outcome)), then joined on the deal.
    """
    keyed = events.where(F.col("deal_id").isNotNull())
    created = keyed.groupBy("deal_id").agg(_created_at(keyed, model).alias("created_at")).where(
        F.col("created_at").isNotNull()
    )
    closing = (
        keyed.where(F.col("new_stage").isin(won_stage, model.exit_stage) & F.col("event_timestamp").isNotNull())
        .select("deal_id", "event_timestamp", (F.col("new_stage") != won_stage).alias("_lost"))
        .distinct()
    )
    first_close = (
        closing.join(created, "deal_id")
        .where(F.col("event_timestamp") >= F.col("created_at"))
        .groupBy("deal_id", "created_at")
        .agg(F.min(F.struct("event_timestamp", "_lost")).alias("_close"))
    )
    return first_close.select(
        "deal_id",
        F.when(F.col("_close._lost"), F.lit(model.exit_stage)).otherwise(F.lit(won_stage)).alias("outcome"),
        "created_at",
        F.col("_close.event_timestamp").alias("closed_at"),
        whole_hours(F.col("created_at"), F.col("_close.event_timestamp")).alias("cycle_hours"),
    )


def monthly_cohort_conversion(events: DataFrame, model: StageModel = DEFAULT_MODEL,
                              quoted_stage: str = "Quoted") -> DataFrame:
    """Deals by UTC creation month: how many were ever quoted, won and lost."""
    stage = F.col("new_stage")
    per_deal = (
        events.where(F.col("deal_id").isNotNull())
        .groupBy("deal_id")
        .agg(
            _created_at(events, model).alias("created_at"),
            F.max(stage == quoted_stage).alias("quoted"),
            F.max(stage.isin(*model.won)).alias("won"),
            F.max(stage.isin(*model.lost)).alias("lost"),
        )
        .where(F.col("created_at").isNotNull())
    )
    cohorts = per_deal.groupBy(F.trunc(utc_date("created_at"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(F.coalesce(F.col("quoted"), F.lit(False))).cast("long").alias("quoted"),
        F.count_if(F.coalesce(F.col("won"), F.lit(False))).cast("long").alias("won"),
        F.count_if(F.coalesce(F.col("lost"), F.lit(False))).cast("long").alias("lost"),
    )
    return cohorts.withColumn("win_rate", rounded_percent("won", "deals"))


def late_events(clean: DataFrame) -> DataFrame:
    """Events that arrived after a newer event of the same deal had already arrived,
    with the whole hours between event time and broker time."""
    timed = clean.where(F.col("deal_id").isNotNull() & F.col("event_timestamp").isNotNull())
    seq = with_neighbors(timed, "deal_id", ["_kafka_timestamp", "_kafka_partition", "_kafka_offset"],
                         prior_max=["event_timestamp"])
    return seq.where(F.col("prior_max_event_timestamp") > F.col("event_timestamp")).select(
        "event_id", "deal_id", "event_timestamp", "_kafka_timestamp",
        whole_hours(F.col("event_timestamp"), F.col("_kafka_timestamp")).alias("delay_hours"),
        "_kafka_partition", "_kafka_offset",
    )


# --- transition-fact reports -----------------------------------------------------------

def stage_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Moves per (from, to) pair, distinct deals, and the pair's share of exits from
    the from-stage (shares of one from-stage sum to 1)."""
    from pyspark.sql import Window

    pairs = transitions.groupBy("from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("deal_id").cast("long").alias("deals"),
    )
    exits = F.sum("moves").over(Window.partitionBy("from_stage"))
    return pairs.withColumn("share", F.col("moves") / exits)


def weekly_stage_entries(transitions: DataFrame) -> DataFrame:
    """Entries into each stage per UTC week (Monday start)."""
    return (
        transitions.where(F.col("transitioned_at").isNotNull())
        .groupBy(week_start(utc_date("transitioned_at")).alias("week_start"), "to_stage")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("deal_id").cast("long").alias("deals"),
            F.sum("deal_value").cast(MONEY_SUM).alias("value"),
        )
    )


def stage_path_counts(transitions: DataFrame, separator: str = ">", unknown: str = "?") -> DataFrame:
    """The distinct stage journeys of deals and how many deals took each.

    A journey is the first move's from-stage followed by every move's to-stage, ordered
    by time, then to-stage and from-stage (nulls first). A deal with very many moves is
    cut into chunks (see `with_neighbors`): each chunk's piece of the path is built
    separately and the pieces are joined in chunk order.
    """
    order = ["deal_id", "transitioned_at", "to_stage", "from_stage"]
    keyed = transitions.where(F.col("deal_id").isNotNull()).select(*order)
    bounds = chunk_bounds(keyed, order)
    steps = F.struct(
        F.col("transitioned_at").alias("t"),
        F.col("to_stage").alias("to"),
        F.col("from_stage").alias("fr"),
    )

    def name(c: Column) -> Column:
        return F.coalesce(c, F.lit(unknown))

    pieces = (
        keyed.withColumn("_chunk", chunk_of(keyed, order, bounds))
        .groupBy("deal_id", "_chunk")
        .agg(F.array_sort(F.collect_list(steps)).alias("_steps"))
        .select(
            "deal_id",
            F.struct(
                F.col("_chunk").alias("chunk"),
                name(F.col("_steps")[0]["fr"]).alias("first_from"),
                F.array_join(F.transform("_steps", lambda st: name(st["to"])), separator).alias("part"),
            ).alias("_piece"),
        )
    )
    per_deal = pieces.groupBy("deal_id").agg(F.array_sort(F.collect_list("_piece")).alias("_pieces"))
    path = F.concat_ws(
        separator,
        F.col("_pieces")[0]["first_from"],
        F.array_join(F.transform("_pieces", lambda pc: pc["part"]), separator),
    )
    return per_deal.groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("deals"))


def stage_aging_distribution(aging: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Per open stage: deals and exact percentiles (linear interpolation) of the hours
    they have sat there, from `open_deal_aging` rows."""
    q = F.percentile(F.col("age_hours"), list(quantiles))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return aging.groupBy("stage").agg(F.count(F.lit(1)).alias("deals"), q.alias("_q")).select(
        "stage", "deals", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def reassignment_outcomes(events: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Outcomes of deals that changed owner at least once against those that never did:
    deals won, lost and still open by their latest stage, and the win rate among closed.

    A deal changed owner if its events name different owners, whatever lies between them.
    Both inputs are one row per deal, so the join on the deal is one-to-one."""
    moved = (
        events.where(F.col("deal_id").isNotNull()).groupBy("deal_id")
        .agg((F.min("owner") != F.max("owner")).alias("_moved"))
    )
    last = _last_timed_event(events, ["new_stage"]).select("deal_id", F.col("last_new_stage").alias("stage"))
    stage = F.col("stage")
    per = last.join(moved, "deal_id", "left").groupBy(F.coalesce("_moved", F.lit(False)).alias("reassigned")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(stage.isin(*model.won)).cast("long").alias("won_deals"),
        F.count_if(stage.isin(*model.lost)).cast("long").alias("lost_deals"),
        F.count_if(stage.isin(*model.open)).cast("long").alias("open_deals"),
    )
    return per.withColumn(
        "closed_win_rate", rounded_percent("won_deals", F.col("won_deals") + F.col("lost_deals"))
    )


def quote_response_time(events: DataFrame, model: StageModel = DEFAULT_MODEL,
                        quoted_stage: str = "Quoted") -> DataFrame:
    """Hours from each deal's creation to its first move into the quoted stage, with
    exact quartiles per vertical (the vertical on the deal's first creation event).

    Creation and the first quote at or after it are reduced per deal (quote candidates
    first to distinct (deal, time)) and joined on the deal.
    """
    created_rows = events.where(
        F.col("deal_id").isNotNull() & (F.col("event_type") == model.created_event)
        & F.col("event_timestamp").isNotNull()
    )
    created = created_rows.groupBy("deal_id").agg(
        F.min_by(F.struct("event_timestamp", "metadata_vertical"), F.struct(*EVENT_ORDER)).alias("_c")
    ).select("deal_id", F.col("_c.event_timestamp").alias("created_at"), F.col("_c.metadata_vertical").alias("deal_vertical"))
    quotes = (
        events.where(F.col("deal_id").isNotNull() & (F.col("new_stage") == quoted_stage)
                     & F.col("event_timestamp").isNotNull())
        .select("deal_id", "event_timestamp")
        .distinct()
    )
    first = (
        quotes.join(created, "deal_id")
        .where(F.col("event_timestamp") >= F.col("created_at"))
        .groupBy("deal_id")
        .agg(F.min("event_timestamp").alias("quoted_at"))
    )
    per_deal = created.join(first, "deal_id", "left").withColumn(
        "hours", whole_hours(F.col("created_at"), F.col("quoted_at"))
    )
    q = F.percentile(F.col("hours"), [0.25, 0.5, 0.75])
    return per_deal.groupBy("deal_vertical").agg(
        F.count(F.lit(1)).alias("deals"), F.count("hours").alias("quoted"), q.alias("_q")
    ).select("deal_vertical", "deals", "quoted", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
             F.col("_q")[2].alias("p75"))


def stage_backflow(transitions: DataFrame, history: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Backward moves (to an earlier ordered stage) per owner and vertical on the move,
    with the deals involved and what became of them by their current version: won, lost
    or still open. The outcome table has one row per deal, so the join is one-to-one."""
    from dealflow.functions.stages import stage_rank

    ordered = F.col("from_stage").isin(*model.ordered) & F.col("to_stage").isin(*model.ordered)
    back = transitions.where(
        F.col("deal_id").isNotNull() & ordered & (stage_rank("to_stage", model) < stage_rank("from_stage", model))
    )
    stage = F.col("deal_stage")
    from dealflow.operators.history import current_versions

    outcome = current_versions(history).where(F.col("deal_id").isNotNull()).groupBy("deal_id").agg(
        F.max(stage.isin(*model.won)).alias("_won"),
        F.max(stage.isin(*model.lost)).alias("_lost"),
        F.max(stage.isin(*model.open)).alias("_open"),
    )
    joined = back.join(outcome, "deal_id", "left")

    def deals_where(flag: str) -> Column:
        return F.count_distinct(F.when(F.coalesce(F.col(flag), F.lit(False)), F.col("deal_id"))).cast("long")

    return joined.groupBy("deal_owner", "deal_vertical").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("deal_id").cast("long").alias("deals"),
        deals_where("_won").alias("won_deals"),
        deals_where("_lost").alias("lost_deals"),
        deals_where("_open").alias("open_deals"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Independent statements over `deal_log` and `stage_moves`, used by the tests; run with
# the session time zone set to UTC.

_ORDER = "event_timestamp ASC NULLS FIRST, _kafka_partition, _kafka_offset"
_LAST_FIRST = "event_timestamp DESC NULLS LAST, _kafka_partition DESC, _kafka_offset DESC"


def _hours_between_sql(a: str, b: str) -> str:
    d = f"(epoch_us({b}) - epoch_us({a}))"
    return f"CAST(CASE WHEN {d} >= 0 THEN {d} // 3600000000 ELSE -((-{d}) // 3600000000) END AS BIGINT)"


VALUE_CHANGE_LOG_SQL = f"""
WITH s AS (SELECT *, lag(deal_value_rm) OVER (PARTITION BY deal_id ORDER BY {_ORDER}) AS old_value FROM deal_log)
SELECT deal_id, event_id, event_timestamp, old_value, deal_value_rm AS new_value,
  CAST(deal_value_rm - old_value AS DECIMAL(11,2)) AS change, _kafka_partition, _kafka_offset
FROM s WHERE old_value IS NOT NULL AND deal_value_rm IS NOT NULL AND old_value <> deal_value_rm
"""

OWNER_HANDOFFS_SQL = f"""
WITH s AS (SELECT *, lag(owner) OVER (PARTITION BY deal_id ORDER BY {_ORDER}) AS from_owner FROM deal_log)
SELECT deal_id, from_owner, owner AS to_owner, event_timestamp AS handed_at, new_stage AS stage,
  _kafka_partition, _kafka_offset
FROM s WHERE from_owner IS NOT NULL AND owner IS NOT NULL AND from_owner <> owner
"""

DUPLICATE_CONTENT_EVENTS_SQL = """
SELECT deal_id, event_type, owner, deal_name, deal_value_rm, old_stage, new_stage, event_timestamp,
  CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT event_id) AS BIGINT) AS event_ids
FROM deal_log WHERE deal_id IS NOT NULL
GROUP BY deal_id, event_type, owner, deal_name, deal_value_rm, old_stage, new_stage, event_timestamp
HAVING count(*) >= 2
"""

DEAL_ACTIVITY_SUMMARY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY {_LAST_FIRST}) AS rn
           FROM deal_log WHERE deal_id IS NOT NULL)
SELECT deal_id, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event_type = 'stage_changed') AS BIGINT) AS stage_changes,
  min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
  max(CASE WHEN rn = 1 THEN new_stage END) AS last_stage, max(CASE WHEN rn = 1 THEN owner END) AS last_owner
FROM r GROUP BY deal_id
"""

OPEN_DEAL_AGING_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY {_LAST_FIRST}) AS rn FROM deal_log
           WHERE deal_id IS NOT NULL AND event_timestamp IS NOT NULL
             AND event_type IN ('deal_created', 'stage_changed', 'deal_lost'))
SELECT deal_id, new_stage AS stage, event_timestamp AS entered_at,
  {_hours_between_sql('event_timestamp', "TIMESTAMPTZ '2026-10-15 00:00:00+00'")} AS age_hours
FROM r WHERE rn = 1 AND new_stage IN ('Enquiry', 'Quoted')
"""

STALLED_DEALS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY {_LAST_FIRST}) AS rn FROM deal_log
           WHERE deal_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT deal_id, new_stage AS stage, owner, event_timestamp AS last_event_at,
  {_hours_between_sql('event_timestamp', "TIMESTAMPTZ '2026-10-15 00:00:00+00'")} AS idle_hours
FROM r WHERE rn = 1 AND new_stage IN ('Enquiry', 'Quoted')
  AND epoch_us(TIMESTAMPTZ '2026-10-15 00:00:00+00') - epoch_us(event_timestamp) > 14 * 24 * 3600000000
"""

DEAL_CYCLE_TIME_SQL = f"""
WITH c AS (SELECT deal_id, min(event_timestamp) AS created_at FROM deal_log
           WHERE deal_id IS NOT NULL AND event_type = 'deal_created' AND event_timestamp IS NOT NULL
           GROUP BY deal_id),
x AS (SELECT l.deal_id, c.created_at, l.event_timestamp AS closed_at, l.new_stage,
        row_number() OVER (PARTITION BY l.deal_id ORDER BY l.event_timestamp, l.new_stage = 'Lost') AS rn
      FROM deal_log l JOIN c ON l.deal_id = c.deal_id
      WHERE l.new_stage IN ('Won', 'Lost') AND l.event_timestamp >= c.created_at)
SELECT deal_id, new_stage AS outcome, created_at, closed_at,
  {_hours_between_sql('created_at', 'closed_at')} AS cycle_hours
FROM x WHERE rn = 1
"""

MONTHLY_COHORT_CONVERSION_SQL = """
WITH d AS (
  SELECT deal_id, min(CASE WHEN event_type = 'deal_created' THEN event_timestamp END) AS created_at,
    bool_or(new_stage = 'Quoted') AS quoted, bool_or(new_stage IN ('Won', 'Invoiced')) AS won,
    bool_or(new_stage = 'Lost') AS lost
  FROM deal_log WHERE deal_id IS NOT NULL GROUP BY deal_id
), c AS (
  SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS cohort_month, count(*) AS deals,
    count(*) FILTER (WHERE quoted) AS quoted, count(*) FILTER (WHERE won) AS won,
    count(*) FILTER (WHERE lost) AS lost
  FROM d WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT cohort_month, CAST(deals AS BIGINT) AS deals, CAST(quoted AS BIGINT) AS quoted, CAST(won AS BIGINT) AS won,
  CAST(lost AS BIGINT) AS lost,
  CAST(CAST((20000 * won + deals) // (2 * deals) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS win_rate
FROM c
"""

STAGE_TRANSITION_MATRIX_SQL = """
SELECT from_stage, to_stage, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT deal_id) AS BIGINT) AS deals,
  count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share
FROM stage_moves GROUP BY from_stage, to_stage
"""

STAGE_PATH_COUNTS_SQL = """
WITH o AS (
  SELECT deal_id, from_stage, to_stage,
    row_number() OVER (PARTITION BY deal_id ORDER BY transitioned_at NULLS FIRST, to_stage NULLS FIRST,
                       from_stage NULLS FIRST) AS rn
  FROM stage_moves WHERE deal_id IS NOT NULL
), p AS (
  SELECT deal_id,
    max(CASE WHEN rn = 1 THEN COALESCE(from_stage, '?') END) || '>' ||
      string_agg(COALESCE(to_stage, '?'), '>' ORDER BY rn) AS path
  FROM o GROUP BY deal_id
)
SELECT path, CAST(count(*) AS BIGINT) AS deals FROM p GROUP BY path
"""

WEEKLY_STAGE_ENTRIES_SQL = """
SELECT CAST(date_trunc('week', CAST(transitioned_at AS DATE)) AS DATE) AS week_start, to_stage,
  CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT deal_id) AS BIGINT) AS deals,
  CAST(sum(deal_value) AS DECIMAL(20,2)) AS value
FROM stage_moves WHERE transitioned_at IS NOT NULL GROUP BY 1, 2
"""


def late_event_report_sql() -> str:
    from dealflow.operators.clean import CLEAN_LOG_SQL

    return f"""
WITH c AS (SELECT * FROM ({CLEAN_LOG_SQL}) WHERE deal_id IS NOT NULL AND event_timestamp IS NOT NULL),
r AS (SELECT *, max(event_timestamp) OVER (PARTITION BY deal_id ORDER BY _kafka_timestamp, _kafka_partition,
        _kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM c)
SELECT event_id, deal_id, event_timestamp, _kafka_timestamp,
  {_hours_between_sql('event_timestamp', '_kafka_timestamp')} AS delay_hours, _kafka_partition, _kafka_offset
FROM r WHERE newest_before > event_timestamp
"""


LATE_EVENT_REPORT_SQL = late_event_report_sql()


STAGE_AGING_DISTRIBUTION_SQL = f"""
WITH a AS ({OPEN_DEAL_AGING_SQL})
SELECT stage, CAST(count(*) AS BIGINT) AS deals,
  quantile_cont(age_hours, 0.1) AS p10, quantile_cont(age_hours, 0.25) AS p25, quantile_cont(age_hours, 0.5) AS p50,
  quantile_cont(age_hours, 0.75) AS p75, quantile_cont(age_hours, 0.9) AS p90
FROM a GROUP BY stage
"""

REASSIGNMENT_OUTCOMES_SQL = f"""
WITH moved AS (SELECT deal_id FROM deal_log WHERE deal_id IS NOT NULL GROUP BY deal_id
               HAVING count(DISTINCT owner) > 1),
r AS (SELECT deal_id, new_stage, row_number() OVER (PARTITION BY deal_id ORDER BY {_LAST_FIRST}) AS rn
      FROM deal_log WHERE deal_id IS NOT NULL AND event_timestamp IS NOT NULL),
g AS (SELECT r.deal_id IN (SELECT deal_id FROM moved) AS reassigned, count(*) AS deals,
        count(*) FILTER (WHERE new_stage IN ('Won', 'Invoiced')) AS won_deals,
        count(*) FILTER (WHERE new_stage = 'Lost') AS lost_deals,
        count(*) FILTER (WHERE new_stage IN ('Enquiry', 'Quoted')) AS open_deals
      FROM r WHERE rn = 1 GROUP BY 1)
SELECT reassigned, CAST(deals AS BIGINT) AS deals, CAST(won_deals AS BIGINT) AS won_deals,
  CAST(lost_deals AS BIGINT) AS lost_deals, CAST(open_deals AS BIGINT) AS open_deals,
  CAST(CASE WHEN won_deals + lost_deals = 0 THEN NULL ELSE
    CAST((20000 * won_deals + won_deals + lost_deals) // (2 * (won_deals + lost_deals)) AS DECIMAL(18,0)) * 0.01 END
    AS DECIMAL(10,2)) AS closed_win_rate
FROM g
"""


QUOTE_RESPONSE_TIME_SQL = f"""
WITH c AS (
  SELECT deal_id, event_timestamp AS created_at, metadata_vertical AS deal_vertical FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY {_ORDER}) AS rn FROM deal_log
    WHERE deal_id IS NOT NULL AND event_type = 'deal_created' AND event_timestamp IS NOT NULL) WHERE rn = 1
), f AS (
  SELECT l.deal_id, min(l.event_timestamp) AS quoted_at FROM deal_log l JOIN c ON l.deal_id = c.deal_id
  WHERE l.new_stage = 'Quoted' AND l.event_timestamp IS NOT NULL AND l.event_timestamp >= c.created_at
  GROUP BY l.deal_id
), d AS (
  SELECT c.deal_vertical, CASE WHEN f.quoted_at IS NULL THEN NULL ELSE
    {_hours_between_sql('c.created_at', 'f.quoted_at')} END AS hours
  FROM c LEFT JOIN f ON c.deal_id = f.deal_id
)
SELECT deal_vertical, CAST(count(*) AS BIGINT) AS deals, CAST(count(hours) AS BIGINT) AS quoted,
  quantile_cont(hours, 0.25) AS p25, quantile_cont(hours, 0.5) AS p50, quantile_cont(hours, 0.75) AS p75
FROM d GROUP BY deal_vertical
"""


STAGE_BACKFLOW_SQL = """
WITH r AS (SELECT * FROM stage_moves WHERE deal_id IS NOT NULL
             AND from_stage IN ('Enquiry', 'Quoted', 'Won', 'Invoiced') AND to_stage IN ('Enquiry', 'Quoted', 'Won', 'Invoiced')
             AND CASE to_stage WHEN 'Enquiry' THEN 1 WHEN 'Quoted' THEN 2 WHEN 'Won' THEN 3 ELSE 4 END
               < CASE from_stage WHEN 'Enquiry' THEN 1 WHEN 'Quoted' THEN 2 WHEN 'Won' THEN 3 ELSE 4 END),
o AS (SELECT deal_id, bool_or(deal_stage IN ('Won', 'Invoiced')) AS won, bool_or(deal_stage = 'Lost') AS lost,
        bool_or(deal_stage IN ('Enquiry', 'Quoted')) AS open
      FROM deal_versions WHERE is_current AND deal_id IS NOT NULL GROUP BY deal_id)
SELECT r.deal_owner, r.deal_vertical, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT r.deal_id) AS BIGINT) AS deals,
  CAST(count(DISTINCT CASE WHEN o.won THEN r.deal_id END) AS BIGINT) AS won_deals,
  CAST(count(DISTINCT CASE WHEN o.lost THEN r.deal_id END) AS BIGINT) AS lost_deals,
  CAST(count(DISTINCT CASE WHEN o.open THEN r.deal_id END) AS BIGINT) AS open_deals
FROM r LEFT JOIN o ON r.deal_id = o.deal_id GROUP BY r.deal_owner, r.deal_vertical
"""
