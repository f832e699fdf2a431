"""Empirical stage dynamics: stage moves read as an absorbing Markov chain.

The move counts are aggregated by Spark over the whole transition fact; what is left
is a matrix of at most (stages x stages) cells. That matrix is solved in one task
with numpy (`applyInPandas` over a single constant group whose size is bounded by the
number of stages squared, not by the data).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.model import DEFAULT_MODEL, MONEY_SUM, StageModel
from dealflow.operators.marts import weight_deals

# The solvers run in Python workers, which need not have this package installed: ship
# this module's functions by value. They take only plain lists of stage names.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def move_counts(transitions: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Moves and total recorded hours per (from, to) pair between known stages.

    One zero-count row per stage is added so that the solver always sees every stage,
    even over an empty transition fact.
    """
    stages = list(model.all_stages)
    known = transitions.where(F.col("from_stage").isin(*stages) & F.col("to_stage").isin(*stages))
    counts = known.groupBy("from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("moves"),
        F.sum("hours_in_stage").cast("double").alias("hours"),
        F.count("hours_in_stage").alias("timed"),
    )
    seeds = transitions.sparkSession.createDataFrame(
        [(s, s, 0, None, 0) for s in stages],
        "from_stage string, to_stage string, moves bigint, hours double, timed bigint",
    )
    return counts.unionByName(seeds)


def _matrix(pdf: pd.DataFrame, stages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    idx = {s: i for i, s in enumerate(stages)}
    n = len(stages)
    counts = np.zeros((n, n))
    hours = np.zeros(n)
    timed = np.zeros(n)
    for row in pdf.itertuples(index=False):
        i, j = idx[row.from_stage], idx[row.to_stage]
        counts[i, j] += row.moves
        hours[i] += 0.0 if pd.isna(row.hours) else row.hours
        timed[i] += row.timed
    return counts, hours, timed


def _least_absorption(p: np.ndarray, open_idx: list[int], target: np.ndarray) -> np.ndarray:
    """Least non-negative solution of x = P_oo x + b over the open states.

    States that cannot reach a positive-b state get 0; the rest form a transient set,
    whose system is non-singular.
    """
    b = p[np.ix_(open_idx, range(p.shape[0]))] @ target
    a = p[np.ix_(open_idx, open_idx)]
    k = len(open_idx)
    reach = b > 0
    changed = True
    while changed:
        changed = False
        for i in range(k):
            if not reach[i] and np.any((a[i] > 0) & reach):
                reach[i] = True
                changed = True
    x = np.zeros(k)
    r = np.flatnonzero(reach)
    if r.size:
        x[r] = np.linalg.solve(np.eye(r.size) - a[np.ix_(r, r)], b[r])
    return x


def _open_indexes(stages: list[str], won: list[str], lost: list[str]) -> list[int]:
    return [i for i, s in enumerate(stages) if s not in won and s not in lost]


def _win_solver(stages: list[str], won_stages: list[str], lost_stages: list[str]):
    won = [stages.index(s) for s in won_stages]
    open_idx = _open_indexes(stages, won_stages, lost_stages)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        counts, _, _ = _matrix(pdf, stages)
        leaving = counts.sum(axis=1, keepdims=True)
        p = np.divide(counts, leaving, out=np.zeros_like(counts), where=leaving > 0)
        target = np.zeros(len(stages))
        target[won] = 1.0
        w = target.copy()
        w[open_idx] = _least_absorption(p, open_idx, target)
        return pd.DataFrame({"stage": stages, "win_probability": w})

    return solve


def stage_win_probabilities(transitions: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Chance that a deal in each stage eventually reaches a won stage.

    p(a, b) = moves a->b / moves out of a; won stages count 1, the exit stage 0, and
    moves out of won stages are ignored. Open stages take the least solution of
    w(s) = sum_b p(s, b) w(b); a stage without leaving moves has 0.
    """
    counts = move_counts(transitions, model)
    solve = _win_solver(list(model.all_stages), list(model.won), list(model.lost))
    return counts.groupBy(F.lit(1).alias("_all")).applyInPandas(
        solve, "stage string, win_probability double"
    )


def _hours_solver(stages: list[str], won_stages: list[str], lost_stages: list[str]):
    open_idx = _open_indexes(stages, won_stages, lost_stages)
    open_names = [stages[i] for i in open_idx]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        counts, hours, timed = _matrix(pdf, stages)
        leaving = counts.sum(axis=1)
        p = np.divide(counts, leaving[:, None], out=np.zeros_like(counts), where=leaving[:, None] > 0)
        mean = np.divide(hours, timed, out=np.full_like(hours, np.nan), where=timed > 0)
        k = len(open_idx)
        a = p[np.ix_(open_idx, open_idx)]
        m = mean[open_idx]
        # A state is unknown when it has no leaving moves or no timed move.
        bad = (leaving[open_idx] == 0) | np.isnan(m)
        # Probability of being absorbed in a closed stage; below 1 means an infinite mean.
        closed = np.ones(len(stages))
        closed[open_idx] = 0.0
        absorbed = _least_absorption(p, open_idx, closed)
        bad |= absorbed < 1 - 1e-9
        changed = True
        while changed:
            changed = False
            for i in range(k):
                if not bad[i] and np.any((a[i] > 0) & bad):
                    bad[i] = True
                    changed = True
        h = np.full(k, np.nan)
        ok = np.flatnonzero(~bad)
        if ok.size:
            h[ok] = np.linalg.solve(np.eye(ok.size) - a[np.ix_(ok, ok)], m[ok])
        return pd.DataFrame({"stage": open_names, "expected_hours": h})

    return solve


def expected_hours_to_close(transitions: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Expected remaining hours until a deal in an open stage is won or lost.

    h(s) = m(s) + sum_b p(s, b) h(b) with h = 0 for closed stages, where m(s) is the
    mean recorded time in s. Null when s has no leaving moves, no timed move, or the
    chain from s is not absorbed with certainty (no finite solution).
    """
    counts = move_counts(transitions, model)
    solve = _hours_solver(list(model.all_stages), list(model.won), list(model.lost))
    return counts.groupBy(F.lit(1).alias("_all")).applyInPandas(
        solve, "stage string, expected_hours double"
    )


def empirical_revenue_forecast(history: DataFrame, transitions: DataFrame,
                               model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """The revenue forecast weighted by win probabilities learned from stage moves.

    The probability table has one row per known stage, so it is broadcast.
    """
    probs = stage_win_probabilities(transitions, model).withColumnRenamed("stage", "deal_stage")
    grouped = weight_deals(history, model).groupBy("deal_stage").agg(
        F.count_distinct("deal_id").cast("long").alias("deal_count"),
        F.sum("deal_value").cast(MONEY_SUM).alias("total_value"),
    )
    joined = grouped.join(F.broadcast(probs), "deal_stage", "left")
    p = F.coalesce(F.col("win_probability"), F.lit(0.0))
    return joined.select(
        "deal_stage", "deal_count", "total_value", p.alias("win_probability"),
        (F.col("total_value").cast("double") * p).alias("weighted_value"),
    )
