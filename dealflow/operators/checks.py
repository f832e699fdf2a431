"""Data-quality checks between the steps.

Row checks return the violating rows (an empty result passes); column-test reports
return one row per declared test with its failure count. Each report is computed by
aggregates over the table, never by collecting it; only
`assert_clean_gate` brings a handful of report rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.model import DEFAULT_MODEL, StageModel
from dealflow.operators.history import current_versions
from dealflow.operators.sequence import with_neighbors


class CheckFailed(RuntimeError):
    """Raised when a gate or a declared test fails; the message lists every cause."""


# --- generic column checks -------------------------------------------------------------

def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of `column` found on more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key is missing from the parent (an anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys.distinct(), F.col(column) == F.col("_parent_key"), "left_anti"
    )


# --- reports of declared tests ---------------------------------------------------------

def _test_counts(counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of failure counts into (test, failures) rows, in column order."""
    names = counts.columns
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("test"), F.col(f"`{n}`").cast("long").alias("failures")) for n in names])
    )
    return counts.select(stacked.alias("t")).select("t.test", "t.failures")


def _null_count(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def _duplicated_values(df: DataFrame, column: str, name: str) -> DataFrame:
    return check_unique(df, column).agg(F.count(F.lit(1)).alias(name))


def column_tests(df: DataFrame, not_null: Sequence[str] = (), unique: Sequence[str] = (),
                 accepted: Sequence[tuple[str, Sequence[str]]] = (),
                 above_zero: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """Failure counts of declared column tests, one (test, failures) row per test.

    Not-null, accepted-values and above-zero counts come from one aggregate pass; each
    uniqueness test is one more grouped count. Nulls pass every test but not_null.
    """
    from dealflow.operators.marts import combine_rows

    counts: list[Column] = [_null_count(c).alias(f"{prefix}not_null:{c}") for c in not_null]
    for c, values in accepted:
        counts.append(
            F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(f"{prefix}accepted_values:{c}")
        )
    for c in above_zero:
        counts.append(F.count_if(F.col(c) <= 0).alias(f"{prefix}above_zero:{c}"))
    frames = [df.agg(*counts)] if counts else []
    frames += [_duplicated_values(df, c, f"{prefix}unique:{c}") for c in unique]
    return _test_counts(combine_rows(frames))


def history_column_tests(history: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The eight declared tests of the deal history."""
    report = column_tests(
        history,
        not_null=("deal_surrogate_key", "deal_id", "is_current", "deal_stage", "deal_value"),
        unique=("deal_surrogate_key",),
        accepted=(("deal_stage", model.all_stages),),
        above_zero=("deal_value",),
    )
    return report


def transition_column_tests(transitions: DataFrame, history: DataFrame,
                            model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The seven declared tests of the stage-transition fact, including its relationship
    to the history."""
    from dealflow.operators.marts import combine_rows

    base = transitions.agg(
        _null_count("deal_id").alias("not_null:deal_id"),
        _null_count("from_stage").alias("not_null:from_stage"),
        _null_count("to_stage").alias("not_null:to_stage"),
        _null_count("hours_in_stage").alias("not_null:hours_in_stage"),
        F.count_if(F.col("from_stage").isNotNull() & ~F.col("from_stage").isin(*model.from_stages)).alias(
            "accepted_values:from_stage"
        ),
        F.count_if(F.col("to_stage").isNotNull() & ~F.col("to_stage").isin(*model.all_stages)).alias(
            "accepted_values:to_stage"
        ),
    )
    orphans = check_relationship(transitions, "deal_id", history, "deal_id").agg(
        F.count(F.lit(1)).alias("relationship:deal_id")
    )
    order = [
        "not_null:deal_id", "relationship:deal_id", "not_null:from_stage",
        "accepted_values:from_stage", "not_null:to_stage", "accepted_values:to_stage",
        "not_null:hours_in_stage",
    ]
    return _test_counts(combine_rows([base, orphans]).select(*[F.col(f"`{c}`") for c in order]))


def mart_tests(mart: str, table: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The key tests of one summary mart."""
    prefix, key, accepted = {
        "conversion_funnel": ("funnel:", "stage", (("stage", model.ordered),)),
        "stage_velocity": ("velocity:", "stage", (("stage", model.ordered),)),
        "rep_performance": ("reps:", "deal_owner", ()),
        "revenue_forecast": ("forecast:", "deal_stage", ()),
    }[mart]
    return column_tests(table, not_null=(key,), unique=(key,), accepted=accepted, prefix=prefix)


def mart_column_tests(funnel: DataFrame, velocity: DataFrame, reps: DataFrame, forecast: DataFrame,
                      model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The key tests of the four summary marts."""
    return (
        mart_tests("conversion_funnel", funnel, model)
        .unionByName(mart_tests("stage_velocity", velocity, model))
        .unionByName(mart_tests("rep_performance", reps, model))
        .unionByName(mart_tests("revenue_forecast", forecast, model))
    )


# --- invariants ------------------------------------------------------------------------

def check_one_current(history: DataFrame) -> DataFrame:
    """Deals whose number of current rows is not exactly one."""
    return (
        history.groupBy("deal_id")
        .agg(F.count_if(F.col("is_current")).cast("long").alias("current_rows"))
        .where(F.col("current_rows") != 1)
    )


def check_funnel_monotone(funnel: DataFrame) -> DataFrame:
    """Funnel stages whose next stage holds more deals than the stage itself."""
    return funnel.where(F.col("next_stage_entered") > F.col("deal_entered")).select(
        "stage", "deal_entered", "next_stage_entered"
    )


def check_value_buckets(reps: DataFrame) -> DataFrame:
    """Owners whose won, lost and open values do not add up to their total value."""
    parts = F.col("won_value") + F.col("lost_value") + F.col("open_value")
    return reps.select("deal_owner", "total_value", parts.cast("decimal(22,2)").alias("parts_value")).where(
        F.col("parts_value") != F.col("total_value")
    )


def lost_without_transition(history: DataFrame, transitions: DataFrame,
                            model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Current lost deals that have no transition into the exit stage."""
    lost_now = current_versions(history).where(F.col("deal_stage") == model.exit_stage)
    moved = transitions.where(F.col("to_stage") == model.exit_stage).select("deal_id").distinct()
    return lost_now.join(moved, "deal_id", "left_anti").select("deal_id")


def current_flag_check(history: DataFrame) -> DataFrame:
    """Rows whose current flag disagrees with an open validity end."""
    bad = (F.col("is_current") & F.col("valid_to").isNotNull()) | (
        ~F.col("is_current") & F.col("valid_to").isNull()
    )
    return history.where(bad).select("deal_surrogate_key", "deal_id", "valid_from", "valid_to", "is_current")


def history_tiling_check(history: DataFrame) -> DataFrame:
    """Versions that leave a gap or an overlap before the deal's next version.

    Exact repeated rows count once. Versions are ordered by valid_from, then valid_to
    with open ends last; a zero-length version is allowed.
    """
    rows = (
        history.where(F.col("deal_id").isNotNull() & F.col("valid_from").isNotNull())
        .distinct()
        .withColumn("_open_end", F.col("valid_to").isNull())
    )
    seq = with_neighbors(rows, "deal_id", ["valid_from", "_open_end", "valid_to", "deal_surrogate_key"],
                         following=["valid_from"])
    nxt = F.col("next_valid_from")
    return seq.where(
        nxt.isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") != nxt))
    ).select("deal_id", "valid_from", "valid_to", nxt.alias("next_valid_from"))


def illegal_moves(transitions: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Transitions the stage model does not allow, or with a null stage on either side."""
    allowed = F.lit(False)
    for a, b in model.allowed_moves:
        allowed = allowed | ((F.col("from_stage") == a) & (F.col("to_stage") == b))
    return transitions.where(~F.coalesce(allowed, F.lit(False))).select(
        "deal_id", "from_stage", "to_stage", "transitioned_at"
    )


def unknown_stages(df: DataFrame, column: str, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Distinct non-null stage values outside the ordered stages."""
    return (
        df.select(F.col(column).alias("stage"))
        .where(F.col("stage").isNotNull() & ~F.col("stage").isin(*model.ordered))
        .distinct()
    )


def unknown_mart_stages(transitions: DataFrame, history: DataFrame,
                        model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Stage values of the velocity and forecast marts that are not ordered stages."""
    velocity = unknown_stages(transitions, "from_stage", model).select(
        F.lit("stage_velocity").alias("mart"), "stage"
    )
    current = current_versions(history).where(F.col("deal_stage") != model.exit_stage)
    forecast = unknown_stages(current, "deal_stage", model).select(
        F.lit("revenue_forecast").alias("mart"), "stage"
    )
    return velocity.unionByName(forecast)


# --- clean-log gate --------------------------------------------------------------------

def layer_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw rows, clean rows, and how many deliveries deduplication removed."""
    from dealflow.operators.marts import combine_rows

    both = combine_rows([
        raw.agg(F.count(F.lit(1)).alias("raw_rows")),
        clean.agg(F.count(F.lit(1)).alias("clean_rows")),
    ])
    return both.select(
        "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("duplicates_removed")
    )


def clean_gate(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Three gate checks of the clean log against the raw log, as (check, failed,
    offenders): not empty, not larger than raw, no repeated event id."""
    from dealflow.operators.marts import combine_rows

    counts = layer_counts(raw, clean)
    repeats = check_unique(clean, "event_id").agg(F.count(F.lit(1)).alias("repeated"))
    row = combine_rows([counts, repeats])
    checks = F.array(
        F.struct(F.lit("empty").alias("check"), (F.col("clean_rows") == 0).alias("failed"),
                 F.col("clean_rows").alias("offenders")),
        F.struct(F.lit("larger_than_raw").alias("check"), (F.col("clean_rows") > F.col("raw_rows")).alias("failed"),
                 F.greatest(F.col("clean_rows") - F.col("raw_rows"), F.lit(0)).alias("offenders")),
        F.struct(F.lit("repeated_event_id").alias("check"), (F.col("repeated") > 0).alias("failed"),
                 F.col("repeated").alias("offenders")),
    )
    return row.select(F.explode(checks).alias("c")).select(
        "c.check", "c.failed", F.col("c.offenders").cast("long").alias("offenders")
    )


def assert_clean_gate(report: DataFrame) -> None:
    """Raise one error listing every failed gate check of a `clean_gate` report."""
    failed = [(r["check"], r["offenders"]) for r in report.where("failed").collect()]
    if failed:
        raise CheckFailed("clean log gate failed: " + "; ".join(f"{c} ({n})" for c, n in failed))


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Independent statements of the checks over `deal_versions` and `stage_moves`, used by
# the tests.

HISTORY_COLUMN_TESTS_SQL = """
SELECT * FROM (VALUES
  ('not_null:deal_surrogate_key', (SELECT count(*) FROM deal_versions WHERE deal_surrogate_key IS NULL)),
  ('not_null:deal_id', (SELECT count(*) FROM deal_versions WHERE deal_id IS NULL)),
  ('not_null:is_current', (SELECT count(*) FROM deal_versions WHERE is_current IS NULL)),
  ('not_null:deal_stage', (SELECT count(*) FROM deal_versions WHERE deal_stage IS NULL)),
  ('not_null:deal_value', (SELECT count(*) FROM deal_versions WHERE deal_value IS NULL)),
  ('unique:deal_surrogate_key', (SELECT count(*) FROM (SELECT deal_surrogate_key FROM deal_versions
      WHERE deal_surrogate_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('accepted_values:deal_stage', (SELECT count(*) FROM deal_versions WHERE deal_stage IS NOT NULL
      AND deal_stage NOT IN ('Enquiry', 'Quoted', 'Won', 'Invoiced', 'Lost'))),
  ('above_zero:deal_value', (SELECT count(*) FROM deal_versions WHERE deal_value <= 0))
) AS t(test, failures)
"""

TRANSITION_COLUMN_TESTS_SQL = """
SELECT * FROM (VALUES
  ('not_null:deal_id', (SELECT count(*) FROM stage_moves WHERE deal_id IS NULL)),
  ('relationship:deal_id', (SELECT count(*) FROM stage_moves m WHERE deal_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM deal_versions v WHERE v.deal_id = m.deal_id))),
  ('not_null:from_stage', (SELECT count(*) FROM stage_moves WHERE from_stage IS NULL)),
  ('accepted_values:from_stage', (SELECT count(*) FROM stage_moves WHERE from_stage IS NOT NULL
      AND from_stage NOT IN ('Enquiry', 'Quoted', 'Won'))),
  ('not_null:to_stage', (SELECT count(*) FROM stage_moves WHERE to_stage IS NULL)),
  ('accepted_values:to_stage', (SELECT count(*) FROM stage_moves WHERE to_stage IS NOT NULL
      AND to_stage NOT IN ('Enquiry', 'Quoted', 'Won', 'Invoiced', 'Lost'))),
  ('not_null:hours_in_stage', (SELECT count(*) FROM stage_moves WHERE hours_in_stage IS NULL))
) AS t(test, failures)
"""

CHECK_ONE_CURRENT_SQL = """
SELECT deal_id, CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_rows
FROM deal_versions GROUP BY deal_id HAVING count(*) FILTER (WHERE is_current) <> 1
"""

LOST_WITHOUT_TRANSITION_SQL = """
SELECT v.deal_id FROM deal_versions v
WHERE v.is_current AND v.deal_stage = 'Lost'
  AND NOT EXISTS (SELECT 1 FROM stage_moves m WHERE m.to_stage = 'Lost' AND m.deal_id = v.deal_id)
"""

CURRENT_FLAG_CHECK_SQL = """
SELECT deal_surrogate_key, deal_id, valid_from, valid_to, is_current FROM deal_versions
WHERE (is_current AND valid_to IS NOT NULL) OR (NOT is_current AND valid_to IS NULL)
"""

HISTORY_TILING_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM deal_versions WHERE deal_id IS NOT NULL AND valid_from IS NOT NULL),
n AS (SELECT deal_id, valid_from, valid_to,
        lead(valid_from) OVER (PARTITION BY deal_id ORDER BY valid_from, valid_to NULLS LAST,
                               deal_surrogate_key NULLS FIRST) AS next_valid_from
      FROM d)
SELECT deal_id, valid_from, valid_to, next_valid_from FROM n
WHERE next_valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to <> next_valid_from)
"""

ILLEGAL_MOVES_SQL = """
SELECT deal_id, from_stage, to_stage, transitioned_at FROM stage_moves
WHERE from_stage IS NULL OR to_stage IS NULL OR (from_stage, to_stage) NOT IN (
  ('Enquiry', 'Quoted'), ('Quoted', 'Won'), ('Won', 'Invoiced'), ('Quoted', 'Enquiry'),
  ('Won', 'Quoted'), ('Enquiry', 'Lost'), ('Quoted', 'Lost'))
"""

UNKNOWN_MART_STAGES_SQL = """
SELECT DISTINCT 'stage_velocity' AS mart, from_stage AS stage FROM stage_moves
WHERE from_stage IS NOT NULL AND from_stage NOT IN ('Enquiry', 'Quoted', 'Won', 'Invoiced')
UNION ALL
SELECT DISTINCT 'revenue_forecast', deal_stage FROM deal_versions
WHERE is_current AND deal_stage IS NOT NULL AND deal_stage <> 'Lost'
  AND deal_stage NOT IN ('Enquiry', 'Quoted', 'Won', 'Invoiced')
"""


def _mart_sql():
    from dealflow.operators import marts

    return marts


CHECK_FUNNEL_MONOTONE_SQL = f"""
SELECT stage, deal_entered, next_stage_entered FROM ({_mart_sql().CONVERSION_FUNNEL_SQL})
WHERE next_stage_entered > deal_entered
"""

CHECK_VALUE_BUCKETS_SQL = f"""
SELECT deal_owner, total_value, CAST(won_value + lost_value + open_value AS DECIMAL(22,2)) AS parts_value
FROM ({_mart_sql().REP_PERFORMANCE_SQL}) WHERE won_value + lost_value + open_value <> total_value
"""


def _key_tests_sql(prefix: str, sql: str, column: str, accepted: bool) -> str:
    rows = [
        f"SELECT '{prefix}:not_null:{column}' AS test, count(*) FILTER (WHERE {column} IS NULL) AS failures FROM m",
        f"SELECT '{prefix}:unique:{column}', (SELECT count(*) FROM (SELECT {column} FROM m WHERE {column} IS NOT NULL "
        f"GROUP BY 1 HAVING count(*) > 1))",
    ]
    if accepted:
        rows.append(
            f"SELECT '{prefix}:accepted_values:{column}', count(*) FILTER (WHERE {column} IS NOT NULL AND {column} "
            f"NOT IN ('Enquiry', 'Quoted', 'Won', 'Invoiced')) FROM m"
        )
    body = " UNION ALL ".join(rows)
    return f"SELECT test, CAST(failures AS BIGINT) AS failures FROM (WITH m AS ({sql}) {body})"


MART_COLUMN_TESTS_SQL = " UNION ALL ".join([
    _key_tests_sql("funnel", _mart_sql().CONVERSION_FUNNEL_SQL, "stage", True),
    _key_tests_sql("velocity", _mart_sql().STAGE_VELOCITY_SQL, "stage", True),
    _key_tests_sql("reps", _mart_sql().REP_PERFORMANCE_SQL, "deal_owner", False),
    _key_tests_sql("forecast", _mart_sql().REVENUE_FORECAST_SQL, "deal_stage", False),
])
