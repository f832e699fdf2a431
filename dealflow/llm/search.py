"""Exact BM25 top-k search with block-max pruning.

Documents are dealt to shards and sorted by their most frequent words, which puts similar ones next
to each other. A shard keeps an inverted index in which every term's postings are cut into blocks of
neighbouring documents with the largest score of each. For a query, the
sum of its terms' block maxima bounds the score of every document in a block; blocks are scored
from the highest bound down until no bound reaches the k-th best score. All scores use the
statistics of the whole corpus, so the best of all shards' results are the exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.llm.common import file_system, materialize, text_blocks
from dealflow.llm.decontaminate import word_hashes
from dealflow.workspace import new_run_dir

K1, B = 1.2, 0.75
BLOCK = 256
LEADING_WORDS = 4
POSTINGS_PER_SHARD = 1_000_000
FIRST_BLOCKS = 4


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in the given ranges, and the range that each comes from."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


class Shard:
    """Inverted index of some documents, given by their ids, lengths, terms and term counts."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, mean_length: float):
        self.ids = ids
        docs = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((docs, terms))
        self.docs, terms, counts = docs[order], terms[order], counts[order]
        norm = K1 * (1 - B + B * lengths / mean_length)
        self.impacts = counts * (K1 + 1) / (counts + norm[self.docs])
        blocks = self.docs // BLOCK
        self.starts = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1]))))
        self.ends = np.append(self.starts[1:], len(terms))
        self.blocks, self.maxima = blocks[self.starts], np.maximum.reduceat(self.impacts, self.starts)
        self.terms = terms[self.starts]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The `k` best (id, score) with a positive score; equal scores by ascending id."""
        entries, owner = _ranges(np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right"))
        if not len(entries):
            return []
        bounds = np.bincount(self.blocks[entries], weights[owner] * self.maxima[entries])
        ranked = np.argsort(-bounds, kind="stable")
        scores = np.zeros(len(self.ids))
        least, done = 0.0, 0
        while done < len(ranked):
            chosen = ranked[done : done + FIRST_BLOCKS] if not done else ranked[done:]
            # The margin covers rounding in the two ways of summing.
            chosen = chosen[(bounds[chosen] > 0) & (bounds[chosen] * (1 + 1e-9) >= least)]
            picked = np.zeros(len(bounds), bool)
            picked[chosen] = True
            mine = picked[self.blocks[entries]]
            postings, source = _ranges(self.starts[entries[mine]], self.ends[entries[mine]])
            scores += np.bincount(
                self.docs[postings], weights[owner[mine]][source] * self.impacts[postings], len(scores)
            )
            least = np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
            done = done + FIRST_BLOCKS if not done else len(ranked)
        found = np.flatnonzero((scores > 0) & (scores >= least))
        best = found[np.lexsort((self.ids[found], -scores[found]))][:k]
        return [(int(self.ids[i]), float(scores[i])) for i in best]


def document_terms(docs: DataFrame) -> DataFrame:
    """(doc_id, length, terms, counts, leading): hashed words of every `text`, how often each occurs,
    and the most frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for block in text_blocks(batches, "text"):
            if len(known) > 200_000:
                known.clear()
            words = [word_hashes(t, known).view(np.int64) for t in block.column("text").to_pylist()]
            terms, counts = zip(*(np.unique(w, return_counts=True) for w in words))
            leading = [t[np.argsort(-c, kind="stable")[:LEADING_WORDS]] for t, c in zip(terms, counts)]
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(map(len, words), pa.int64()),
                *(pa.array(lists, pa.list_(pa.int64())) for lists in (terms, counts, leading)),
            ], ["doc_id", "length", "terms", "counts", "leading"])

    schema = "doc_id long, length long, terms array<long>, counts array<long>, leading array<long>"
    return docs.mapInArrow(count, schema)


def top_k(docs: DataFrame, is_query: Column, k: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The `k` documents that best match each document for which `is_query` holds.

    Columns: query_id, rank (from 1), doc_id, score. The whole text is the query, a repeated
    word counting as often as it occurs; a document finds itself too. Null ids are left out,
    and texts without words neither find nor are found. Rows that repeat an id are searched as
    separate documents; as queries their words are taken together.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), is_query.alias("asks"))
    rows = rows.where("doc_id is not null")
    index = materialize(document_terms(rows.select("doc_id", "text")), "search-terms")
    documents, words, postings = index.agg(F.count("*"), F.sum("length"), F.sum(F.size("terms"))).first()
    frequencies = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    asking = index.join(rows.where("asks").select("doc_id").distinct(), "doc_id", "left_semi").select(
        F.col("doc_id").alias("query_id"), F.explode(F.arrays_zip("terms", "counts")).alias("t")
    )
    weight = F.log(1 + (F.lit(documents) - F.col("df") + 0.5) / (F.col("df") + 0.5)) * F.col("times")
    folder = f"{new_run_dir(docs.sparkSession, 'search-queries')}/rows"
    (
        asking.groupBy("query_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times"))
        .join(frequencies, "term")
        .groupBy("query_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
        .select("query_id", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights"))
        .write.parquet(folder)
    )
    mean_length = (words or 0) / max(documents, 1) or 1.0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = list(batches)
        if not stored:
            return
        table = pa.Table.from_batches(stored)
        shard = Shard(
            table["doc_id"].to_numpy(), table["length"].to_numpy(),
            np.concatenate([np.diff(c.offsets.to_numpy()) for c in table["terms"].chunks]),
            np.concatenate([c.flatten().to_numpy() for c in table["terms"].chunks]),
            np.concatenate([c.flatten().to_numpy() for c in table["counts"].chunks]), mean_length,
        )
        files, path = file_system(folder)
        for info in files.get_file_info(pyarrow.fs.FileSelector(path)):
            if info.path.endswith(".parquet"):
                with files.open_input_file(info.path) as file:
                    for queries in pq.ParquetFile(file).iter_batches(512):
                        yield _answers(shard, queries, k)

    shards = ceil((postings or 0) / POSTINGS_PER_SHARD) or 1
    found = (
        index.where("length > 0").repartition(shards).sortWithinPartitions("leading").drop("leading")
        .mapInArrow(search, "query_id long, doc_id long, score double") if words else
        docs.sparkSession.createDataFrame([], "query_id long, doc_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score"
    )


def _answers(shard: Shard, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    out = [
        (query, doc, score)
        for query, terms, weights in zip(*(queries.column(c) for c in ("query_id", "terms", "weights")))
        for doc, score in shard.search(terms.values.to_numpy(), weights.values.to_numpy(), k)
    ]
    query, doc, score = zip(*out) if out else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array([q.as_py() for q in query], pa.int64()), pa.array(doc, pa.int64()), pa.array(score, pa.float64())],
        ["query_id", "doc_id", "score"],
    )
