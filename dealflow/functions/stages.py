"""Stage expressions driven by a StageModel: business order, probabilities, buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.model import DEFAULT_MODEL, PROBABILITY, StageModel


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stage_rank(stage: Column | str, model: StageModel = DEFAULT_MODEL) -> Column:
    """1-based position of a stage in the business order; unknown stages sort last."""
    s = _col(stage)
    expr = F.lit(len(model.ordered) + 1)
    for i, name in reversed(list(enumerate(model.ordered, start=1))):
        expr = F.when(s == name, F.lit(i)).otherwise(expr)
    return expr.cast("int")


def win_probability(stage: Column | str, model: StageModel = DEFAULT_MODEL) -> Column:
    """The fixed win probability of a stage as decimal(2,1); 0 for any other stage."""
    s = _col(stage)
    expr = F.lit(0).cast(PROBABILITY)
    for name, p in reversed(model.probabilities):
        expr = F.when(s == name, F.lit(p).cast(PROBABILITY)).otherwise(expr)
    return expr


def bucket_of(stage: Column | str, model: StageModel = DEFAULT_MODEL) -> Column:
    """'won', 'lost' or 'open' for a stage, null for stages in no bucket."""
    s = _col(stage)
    return (
        F.when(s.isin(*model.won), F.lit("won"))
        .when(s.isin(*model.lost), F.lit("lost"))
        .when(s.isin(*model.open), F.lit("open"))
    )
