"""From raw documents to token ids: the stages of a training corpus, each stored as Parquet.

Identify the language, delete repeated lines, keep one document of each near-duplicate group,
drop documents that hold benchmark passages, and encode what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import bpe, decontaminate, language, lines, simhash
from dealflow.llm.common import materialize
from dealflow.llm.jobs import tokenizer_file
from dealflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the predicted language; documents without an identifiable one go."""
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    kept = language.with_language(docs, profiles, output="_language").where(
        F.col("_language.lang") != language.UNKNOWN
    )
    return kept.withColumn("lang", F.col("_language.lang")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occur earlier; documents of which nothing is left go."""
    shorter = lines.drop_repeated_lines(docs, removed="_removed").where(
        (F.col("_removed") == 0) | (F.trim("text") != "")
    )
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_first_of_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, "benchmark", sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    narrow = docs.select("doc_id", "lang", "source", "text")
    encoded = bpe.encode(narrow, bpe.read_ranks(docs, tokenizer_file("byte_bpe_50k.tiktoken")))
    n_tokens = (F.octet_length("tokens") / 4).cast("long")
    return encoded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "tokens")


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the last one's stored result."""
    docs = read_table(spark, "documents", sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
