"""Text quality from a document classifier and its site, by hierarchical empirical Bayes.

A logistic model over hashed words and the look of a text gives each document's own evidence.
Toxicity has a model and a threshold of its own, since a well-written text can be toxic.
Grouped sums of this evidence give every site, and every section of a site, a rate of good
documents, shrunk towards the level above: sections to their site, sites to the whole corpus.
How much is estimated from how far the rates differ beyond chance. A document's odds are then
its own, times what its section adds to the corpus' odds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import attach, materialize

TRAINING_ROWS = 10_000
WORD_FEATURES = 1 << 18
BINS = 20
ROUNDS = 500
# A feature is learned from if it is in so many texts and its share of positive labels is so many
# standard deviations from that of all texts. Without this, rare words drown the telling ones.
LEAST_TEXTS = 10
LEAST_DEVIATION = 5.0
MOST_TOXICITY = 0.3
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1e6
WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None, known: dict[str, int]) -> np.ndarray:
    """Numbers of the features a text has: its hashed words, and one bin each for the shares of
    upper case, symbols and different words, and for the mean word length."""
    text = text or ""
    lower = text.lower()
    words = WORD.findall(lower)
    distinct = set(words)
    for word in distinct:
        if word not in known:
            known[word] = xxhash.xxh32_intdigest(word) % WORD_FEATURES
    size, letters = max(len(text), 1), sum(map(len, words))
    upper = 0.0
    if len(lower) == len(text):
        upper = np.mean(np.frombuffer(text.encode("utf-32-le"), "<u4") != np.frombuffer(lower.encode("utf-32-le"), "<u4")) if text else 0.0
    spaces = len(text) - len("".join(text.split()))
    style = (upper, (len(text) - letters - spaces) / size, len(distinct) / max(len(words), 1), letters / max(len(words), 1) / BINS)
    bins = [WORD_FEATURES + i * BINS + min(int(value * BINS), BINS - 1) for i, value in enumerate(style)]
    return np.array(sorted({known[w] for w in distinct}) + bins, np.int32)


@dataclass(frozen=True)
class Classifier:
    """Logistic model over the features of a text."""

    weights: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features].sum() + self.bias, -30, 30))))


def training_texts(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Labelled texts for `fit_classifiers`, without moving those of other documents.

    Ids and text hashes are joined with `labels` (one row per id) to choose about `training_rows`
    different texts by their hash. Only the chosen ids are sent to the tasks that read the texts.
    """
    names = [c for c in labels.columns if c != doc_id]
    hashed = docs.where(F.col(text).isNotNull()).select(doc_id, F.xxhash64(text).alias("_hash")).join(labels, doc_id)
    count = hashed.select("_hash").distinct().count()
    chosen = hashed.where(F.pmod("_hash", F.lit(1 << 20)) * F.lit(count) < training_rows << 20)
    chosen = chosen.groupBy("_hash", *names).agg(F.min(doc_id).alias(doc_id)).drop("_hash")
    return docs.select(doc_id, text).join(F.broadcast(chosen), doc_id)


def fit_classifiers(
    labelled: DataFrame, text: str, labels: list[str], training_rows: int = TRAINING_ROWS
) -> list[Classifier]:
    """Learn to predict each of the true-or-false columns `labels` from about `training_rows`
    different texts.

    They are chosen by a hash; only their feature numbers come to the driver. Rows without text
    are left out, and for each label those without it; without any row every text gets one half.
    """
    rows = labelled.select(F.col(text).alias("text"), *(F.col(c).cast("double").alias(c) for c in labels)).dropna(
        subset=["text"]
    ).dropna("all", subset=labels)
    count = rows.select(F.xxhash64("text")).distinct().count()
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.lit(count) < training_rows << 20).distinct()

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        known: dict[str, int] = {}
        return pa.array([text_features(t.as_py(), known).tobytes() for t in texts], pa.binary())

    sample = chosen.select(features("text").alias("features"), *labels).toArrow()
    parts = [np.frombuffer(f, np.int32) for f in sample["features"].to_pylist()]
    models = []
    for label in labels:
        values = sample[label].to_numpy().astype(float)
        known = np.flatnonzero(~np.isnan(values))
        models.append(_fit([parts[i] for i in known], values[known]))
    return models


def fit_classifier(labelled: DataFrame, text: str, good: str, training_rows: int = TRAINING_ROWS) -> Classifier:
    """Learn to tell good texts from others; see `fit_classifiers`."""
    return fit_classifiers(labelled, text, [good], training_rows)[0]


def _fit(parts: list[np.ndarray], labels: np.ndarray) -> Classifier:
    """Logistic regression on the features that tell the labels apart beyond chance."""
    size = WORD_FEATURES + 4 * BINS
    weights, bias = np.zeros(size), 0.0
    if not parts:
        return Classifier(weights, bias)
    columns = np.concatenate(parts)
    owners = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    texts, positive, rate = np.bincount(columns, minlength=size), np.bincount(columns, labels[owners], size), labels.mean()
    chance = texts * rate * (1 - rate) * (1 - texts / len(parts))
    telling = (texts >= LEAST_TEXTS) & ((positive - texts * rate) ** 2 > LEAST_DEVIATION**2 * chance)
    chosen = telling[columns]
    columns, owners = columns[chosen], owners[chosen]
    squares = np.full(size + 1, 1e-8)
    for _ in range(ROUNDS):
        odds = np.bincount(owners, weights[columns], len(parts)) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(columns, error[owners], size) + 1e-4 * weights, error.sum())
        squares += slope**2
        step = 0.1 * slope / np.sqrt(squares)
        weights, bias = weights - step[:-1], bias - step[-1]
    return Classifier(weights, bias)


def _strength(level: DataFrame, rate: float) -> float:
    """Number of documents that the rate of the level above is worth for this level's groups.

    Method of moments: the spread of the groups' rates beyond that of chance.
    """
    documents, groups, spread = level.agg(
        F.sum("n"), F.count("*"), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.lit(rate), 2))
    ).first()
    chance = rate * (1 - rate)
    if not documents or documents <= groups or not chance:
        return MOST_STRENGTH
    between = (spread - groups * chance) / documents
    return min(max(chance / between - 1, LEAST_STRENGTH), MOST_STRENGTH) if between > 0 else MOST_STRENGTH


def _log_odds(rate: Column) -> Column:
    bounded = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def score_quality(
    docs: DataFrame, model: Classifier, doc_id: str = "doc_id", text: str = "text",
    site: str = "source", section: str = "lang", toxic_model: Classifier | None = None,
) -> DataFrame:
    """Quality of every document: one row per input row.

    Columns: doc_id, evidence (the classifier's probability), site_rate and section_rate (shrunk
    rates of the others in the document's site and section), quality (all combined, 0 to 1),
    toxicity (probability by `toxic_model`, 0 without one) and keep (quality of at least one half
    and toxicity below `MOST_TOXICITY`). Null sites and sections are groups like any other;
    null and empty texts are judged by the classifier as texts without words.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        F.struct(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                 F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section")).alias("place"),
    )

    @F.arrow_udf("struct<evidence double, toxicity double>")
    def judge(texts: pa.Array) -> pa.Array:
        known: dict[str, int] = {}
        evidence, toxicity = [], []
        for text in texts:
            features = text_features(text.as_py(), known)
            evidence.append(model.probability(features))
            toxicity.append(toxic_model.probability(features) if toxic_model else 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(evidence, pa.float64()), pa.array(toxicity, pa.float64())], ["evidence", "toxicity"]
        )

    scored = rows.withColumn("judged", judge("text"))
    scored = materialize(scored.select("doc_id", "place", "judged.evidence", "judged.toxicity"), "quality-evidence")
    sections = scored.groupBy("place").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    sites = sections.groupBy("place.site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    documents, good = sites.agg(F.sum("n"), F.sum("good")).first()
    rate = good / documents if documents else 0.5
    site_strength, section_strength = _strength(sites, rate), _strength(sections, rate)
    levels = sections.select("place", F.col("place.site").alias("site"), "n", "good").join(
        sites.select("site", F.col("n").alias("site_n"), F.col("good").alias("site_good")), "site"
    ).select("place", "n", F.col("n").alias("section_n"), F.col("good").alias("section_good"), "site_n", "site_good")
    own = F.col("evidence")
    site_rate = (F.col("site_good") - own + site_strength * rate) / (F.col("site_n") - 1 + site_strength)
    section_rate = (F.col("section_good") - own + section_strength * F.col("site_rate")) / (
        F.col("section_n") - 1 + section_strength
    )
    odds = _log_odds(own) + _log_odds(F.col("section_rate")) - _log_odds(F.lit(rate))
    return (
        attach(scored, materialize(levels, "quality-levels"), "place", "n", F.col("doc_id"))
        .withColumn("site_rate", site_rate)
        .withColumn("section_rate", section_rate)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("keep", (F.col("quality") >= 0.5) & (F.col("toxicity") < MOST_TOXICITY))
        .select("doc_id", "evidence", "site_rate", "section_rate", "quality", "toxicity", "keep")
    )
