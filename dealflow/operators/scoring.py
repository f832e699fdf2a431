"""Learned win probability: a logistic model trained on closed deals.

Features per deal come from the current version (value, vertical, owner) and from the
deal's recorded moves among the open stages (how many, how many backward, whether it
was quoted, hours spent in open stages). Only moves between open stages count, so a
closed deal's features do not contain its outcome. Training and scoring run in Spark
ML (JVM-side); feature building is aggregates and one join on the deal.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.model import DEFAULT_MODEL, StageModel
from dealflow.operators.history import current_versions

NUMERIC = ("log_value", "open_moves", "backward_moves", "was_quoted", "open_hours")


def deal_features(history: DataFrame, transitions: DataFrame, model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """One row per current deal version with its features and, for closed deals, the
    label (1 won, 0 lost)."""
    rank = {s: i for i, s in enumerate(model.ordered)}
    open_moves = transitions.where(
        F.col("deal_id").isNotNull() & F.col("from_stage").isin(*model.open) & F.col("to_stage").isin(*model.open)
    )
    backward = F.lit(False)
    for a in model.open:
        for b in model.open:
            if rank[b] < rank[a]:
                backward = backward | ((F.col("from_stage") == a) & (F.col("to_stage") == b))
    moves = open_moves.groupBy("deal_id").agg(
        F.count(F.lit(1)).cast("double").alias("open_moves"),
        F.count_if(backward).cast("double").alias("backward_moves"),
        F.max((F.col("to_stage") == model.open[-1]).cast("double")).alias("was_quoted"),
        F.coalesce(F.sum(F.greatest(F.col("hours_in_stage"), F.lit(0))), F.lit(0)).cast("double").alias(
            "open_hours"
        ),
    )
    stage = F.col("deal_stage")
    current = current_versions(history).where(F.col("deal_id").isNotNull())
    return (
        current.join(moves, "deal_id", "left")
        .select(
            "deal_id", "deal_stage", "deal_value",
            F.coalesce(F.col("deal_vertical"), F.lit("unknown")).alias("vertical"),
            F.coalesce(F.col("deal_owner"), F.lit("unknown")).alias("owner"),
            F.log1p(F.greatest(F.coalesce(F.col("deal_value").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
                "log_value"
            ),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in NUMERIC[1:]],
            F.when(stage.isin(*model.won), F.lit(1.0)).when(stage.isin(*model.lost), F.lit(0.0)).alias("label"),
        )
    )


def fit_win_model(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the logistic model on the labelled (closed) deals."""
    stages = [
        StringIndexer(inputCols=["vertical", "owner"], outputCols=["vertical_ix", "owner_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["vertical_ix", "owner_ix"], outputCols=["vertical_vec", "owner_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, "vertical_vec", "owner_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(features.where(F.col("label").isNotNull()))


def score_deals(model: PipelineModel, features: DataFrame) -> DataFrame:
    """The model's win probability for each row."""
    scored = model.transform(features)
    return scored.withColumn("win_probability", vector_to_array("probability")[1])


def learned_win_probability(history: DataFrame, transitions: DataFrame,
                            model: StageModel = DEFAULT_MODEL) -> DataFrame:
    """Each open deal with its learned chance of winning."""
    features = deal_features(history, transitions, model)
    fitted = fit_win_model(features)
    open_deals = features.where(F.col("deal_stage").isin(*model.open))
    return score_deals(fitted, open_deals).select("deal_id", "deal_stage", "deal_value", "win_probability")
