"""Runnable jobs of the text operators: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import bpe, decontaminate, language, lines, quality, ranking, repeats, search, simhash, substrings, tokenfile, warc
from dealflow.sources.tables import read_table
from dealflow.workspace import new_run_dir


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, "documents", root)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labels."""
    docs = _documents(spark, root)
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    narrow = docs.select("doc_id", language.held_out().alias("held_out"), "text")
    return language.with_language(narrow, profiles).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, root))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    docs = _documents(spark, root).select("doc_id", "text")
    ranks = bpe.read_ranks(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to packaged web archives and read the records back."""
    packages = warc.write_archives(read_table(spark, "pages", root), f"{new_run_dir(spark, 'warc')}/packages")
    return warc.read_archives(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files and read them back."""
    docs = _documents(spark, root)
    tokenizer = tokenfile.read_tokenizer(docs, tokenizer_file("byte_bpe_50k.json"))
    files = tokenfile.write_token_files(docs, tokenizer, f"{new_run_dir(spark, 'token-ids')}/files")
    return tokenfile.read_token_files(files).select(
        "doc_id", "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and toxicity of every document, each learned from its own labels."""
    docs = _documents(spark, root)
    labels = read_table(spark, "labels", root).select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")
    )
    good, toxic = quality.fit_classifiers(quality.training_texts(docs, labels), "text", ["good", "toxic"])
    return quality.score_quality(docs, good, toxic_model=toxic)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without runs of lines that occur earlier in the corpus."""
    return lines.drop_repeated_lines(_documents(spark, root).select("doc_id", "text"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents share with benchmark items, however short the items are."""
    return decontaminate.find_overlaps(_documents(spark, root), read_table(spark, "benchmark", root), least_words=1)


def removed_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document repeat from earlier ones, and a digest of the rest."""
    out = substrings.drop_repeated_passages(_documents(spark, root))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unique_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages found elsewhere too, and a digest of the rest."""
    out = repeats.drop_repeats(_documents(spark, root))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that best match each benchmark item."""
    return ranking.rank_documents(_documents(spark, root), read_table(spark, "benchmark", root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best BM25 matches of every twentieth document among all documents."""
    return search.top_k(_documents(spark, root), F.col("doc_id") % 20 == 0)
