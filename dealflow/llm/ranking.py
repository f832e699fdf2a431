"""Exact ranked search of many items at once, by pruning pairs of groups.

Items and documents are both put into groups of groups. Each group holds, term by term, the
largest weight of its items or the largest impact of its documents. The sum of their products
bounds the score of every item and document in a pair of groups; a pair whose bound is below the
weakest k-th best score of its items is dropped as a whole. Searching a small share of the
documents first gives every item a k-th score to start from.

Scores are whole numbers, so that ties are exact and don't depend on the order of adding.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.llm.common import materialize, text_blocks, text_bytes
from dealflow.llm.words import Words

BEST = 50
#: Items are sent to the tasks in blocks of at most this much text; documents are read once for each.
ITEM_BYTES = 4 << 20
#: Items that are searched together, and documents in the smallest group.
ITEMS_AT_ONCE, GROUP = 256, 16
#: Impacts held at once, in cells of documents times terms.
CELLS = 1 << 22
#: One document in so many is searched first.
FIRST_SHARE = 64
#: Letters and digits, with A-Z in lower case; everything else that is ASCII separates terms.
TERM_BYTES = np.array([
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
], np.uint8)


def text_terms(texts: pa.Array) -> Words:
    """The terms of every text: runs of letters and digits, non-ASCII characters included."""
    data, bounds = text_bytes(texts)
    return Words(pa.Array.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(TERM_BYTES[data])]
    ))


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """(doc_id, length, terms, counts) of every text with terms: the number of all its terms, and
    which of the given `terms`, by their number, occur in it how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(terms, pa.large_binary())
        for block in text_blocks(batches, "text"):
            words = text_terms(block.column("text"))
            lengths = np.diff(words.bounds)
            encoded = words.array().dictionary_encode()
            numbers = pc.fill_null(pc.index_in(encoded.dictionary, asked), -1).to_numpy()[encoded.indices.to_numpy()]
            owner = np.repeat(np.arange(len(lengths)), lengths)[numbers >= 0]
            pairs, counts = np.unique(owner * len(terms) + numbers[numbers >= 0], return_counts=True)
            bounds = pa.array(np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(terms)), pa.int32())
            full = pa.array(lengths > 0)
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id").filter(full), pa.array(lengths).filter(full),
                pa.ListArray.from_arrays(bounds, pa.array(pairs % len(terms), pa.int32())).filter(full),
                pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())).filter(full),
            ], ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<int>")


class Items:
    """Items that are searched together, as a tree whose nodes hold the largest weight per term.

    `weights` has a row per item and a column per term; `terms` are those columns' numbers.
    """

    def __init__(self, numbers: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        # Items with the same rarest term are neighbours.
        order = np.lexsort((weights.max(axis=1), weights.argmax(axis=1)))
        self.numbers, self.terms, self.weights = numbers[order], terms, weights[order]
        self.columns = [np.flatnonzero(row) for row in self.weights]
        self.tree = self._node(0, len(numbers))

    def _node(self, start: int, end: int) -> tuple:
        weights = self.weights[start:end].max(axis=0)
        columns = np.flatnonzero(weights)
        middle = (start + end) // 2
        parts = () if end - start == 1 else (self._node(start, middle), self._node(middle, end))
        return start, end, columns, weights[columns], parts


def search(items: Items, ids: np.ndarray, impacts: np.ndarray, least: np.ndarray, best: int) -> Iterator[tuple]:
    """(item number, ids, scores) of the documents that may be among an item's `best`.

    `impacts` has a row per term and a column per document; `least` holds a score by item number
    that a result must reach, and rises as better ones are found.
    """
    width = -len(ids) % GROUP**2
    impacts = np.pad(impacts, ((0, 0), (0, width)))
    leaves = impacts.reshape(len(impacts), -1, GROUP).max(axis=2)
    roots = leaves.reshape(len(impacts), -1, GROUP).max(axis=2)

    waiting = [(items.tree, np.arange(roots.shape[1]))]
    while waiting:
        (start, end, columns, weights, parts), groups = waiting.pop()
        weakest = max(least[items.numbers[start:end]].min(), 1)
        groups = groups[weights @ roots[np.ix_(columns, groups)] >= weakest]
        if not len(groups):
            continue
        if parts:
            waiting += [(part, groups) for part in parts]
            continue
        number = items.numbers[start]
        inner = (groups[:, None] * GROUP + np.arange(GROUP)).ravel()
        bounds = weights @ leaves[np.ix_(columns, inner)]
        inner = inner[np.argsort(-bounds, kind="stable")]
        bounds = np.sort(bounds)[::-1]
        found, scores, step = [], [], max(best // GROUP, 1) * 2
        for first in range(0, len(inner), step):
            if bounds[first] < max(least[number], 1):
                break
            docs = (inner[first : first + step, None] * GROUP + np.arange(GROUP)).ravel()
            score = weights @ impacts[np.ix_(columns, docs)]
            good = score >= max(least[number], 1)
            found.append(docs[good])
            scores.append(score[good])
            together = np.concatenate(scores)
            if len(together) >= best:
                least[number] = max(least[number], np.partition(together, -best)[-best])
        if found:
            docs, score = np.concatenate(found), np.concatenate(scores)
            top = np.lexsort((ids[docs], -score))[:best]
            top = top[score[top] >= least[number]]
            yield number, ids[docs[top]], score[top]


def best_documents(
    index: DataFrame, batches_of_items: list[Items], rarity: np.ndarray, least: np.ndarray,
    totals: tuple[int, int], best: int,
) -> DataFrame:
    """(item, doc_id, score) of the documents of `index` that reach their item's `least` score.

    A task returns few more than an item's `best`. `rarity` orders the terms, rarest first;
    `totals` are the numbers of documents and of terms in the corpus.
    """
    documents, words = totals
    widest = max(len(items.terms) for items in batches_of_items)
    size = max(CELLS // max(widest, 1) // GROUP**2, 1) * GROUP**2

    def impacts_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the documents, and term, document and impact of every entry. Documents with the
        same rarest term are neighbours."""
        terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
        sizes = np.diff(terms.offsets.to_numpy())
        terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        place = np.empty(len(sizes), np.int64)
        place[np.argsort(np.minimum.reduceat(rarity[terms], np.cumsum(sizes) - sizes))] = np.arange(len(sizes))
        ids = np.empty(len(sizes), np.int64)
        ids[place] = table["doc_id"].to_numpy()
        norm = np.repeat(50 + 50 * table["length"].to_numpy() * documents // words, sizes)
        return ids, terms, np.repeat(place, sizes), 1_000_000_000 * counts // (1000 * counts + 20 * norm)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = least.copy()
        for table in tables(batches, size):
            ids, terms, owner, impact = impacts_of(table)
            found = [(0, np.zeros(0, np.int64), np.zeros(0))]
            for items in batches_of_items:
                row = np.minimum(np.searchsorted(items.terms, terms), len(items.terms) - 1)
                known = items.terms[row] == terms
                impacts = np.zeros((len(items.terms), len(ids)))
                impacts[row[known], owner[known]] = impact[known]
                found += search(items, ids, impacts, bar, best)
            numbers, docs, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(numbers, [len(d) for d in docs]).astype(np.int64)), pa.array(np.concatenate(docs)),
                pa.array(np.concatenate(scores).astype(np.int64)),
            ], ["item", "doc_id", "score"])

    return index.mapInArrow(find, "item long, doc_id long, score long")


def tables(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches, `size` at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - sum(b.num_rows for b in waiting))
            waiting.append(part)
            batch = batch.slice(part.num_rows)
            if sum(b.num_rows for b in waiting) == size:
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def rank_block(rows: DataFrame, asked: dict, best: int) -> DataFrame:
    """(item, doc_id, score, rank) for a block of items, given by the set of each one's terms."""
    terms = sorted(set().union(*asked.values()))
    number = {term: i for i, term in enumerate(terms)}
    index = materialize(count_terms(rows, terms), "ranking-index")
    documents, words = index.agg(F.count("*"), F.sum("length")).first()
    counted = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    frequency = np.zeros(len(terms), np.int64)
    for term, count in counted:
        frequency[term] = count
    weight = [floor(1000 * log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()]
    together, sets = [], list(asked.values())
    for start in range(0, len(sets), ITEMS_AT_ONCE):
        lists = [np.array(sorted(number[t] for t in s), np.int64) for s in sets[start : start + ITEMS_AT_ONCE]]
        columns = np.unique(np.concatenate(lists))
        weights = np.zeros((len(lists), len(columns)))
        for row, mine in zip(weights, lists):
            row[np.searchsorted(columns, mine)] = [weight[t] for t in mine]
        together.append(Items(np.arange(start, start + len(lists)), columns, weights))
    rarity = np.argsort(np.argsort(frequency, kind="stable"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")

    def ranked(some: DataFrame, least: np.ndarray) -> DataFrame:
        found = best_documents(some.where("size(terms) > 0"), together, rarity, least, (documents, words), best)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    least = np.zeros(len(sets))
    first = index.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0)
    for item, score in ranked(first, least).where(F.col("rank") == best).select("item", "score").collect():
        least[item] = score
    return ranked(index, least)


def rank_documents(
    docs: DataFrame, items: DataFrame, best: int = BEST, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The `best` documents for every item, by a BM25 score in whole numbers.

    Columns: item_id, rank (from 1), doc_id, score; equal scores rank by ascending doc_id, and only
    scores above 0 count. Each of an item's terms counts once. Rows that share an item's id, null
    too, are one item with the terms of all. Documents with a null id are left out; rows that
    repeat a document's id are documents of their own. Ids must be whole numbers. Null and empty
    texts have no terms: they find nothing and aren't found.
    """
    spark, wanted = docs.sparkSession, items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    wanted = wanted.dropna(subset=["text"]).distinct()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    blocks = ceil((wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        asked: dict[int | None, set[bytes]] = {}
        for item, content in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            asked.setdefault(item, set()).update(text_terms(pa.array([content])).array().to_pylist())
        asked = {item: terms for item, terms in asked.items() if terms}
        if asked:
            names = spark.createDataFrame(list(enumerate(asked)), "item long, item_id long")
            found = rank_block(rows, asked, best).join(F.broadcast(names), "item")
            out = out.union(found.select("item_id", "rank", "doc_id", "score"))
    return out
