"""Benchmark decontamination with spaced seeds.

A seed looks at fixed places of a run of words and ignores the others, so two passages that
differ only in ignored places have equal seed hashes. Documents are searched for the hashes of
all benchmark runs, and around every hit the passages are compared word by word: a run of
13 words, or of a shorter item's length, that agrees with the item in at least `agreement` of
them is an overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import WORD, text_blocks

WORDS = 13
LEAST_WORDS = 5
AGREEMENT = 0.8
GROUPS = 4
ITEM_BYTES = 8 << 20
PREFIX_BITS = 22
ASCII_WORD = re.compile(r"[^\W_]+")


def seed_masks(size: int, agreement: float = AGREEMENT) -> tuple[str, ...]:
    """Masks for runs of `size` words. Each ignores as many groups of places as words may change,
    so that for every choice of changed words there is a mask that ignores them all."""
    changes = size - ceil(agreement * size)
    groups = np.array_split(np.arange(size), max(GROUPS, changes + 2))
    return tuple(
        "".join("0" if any(place in group for group in ignored) else "1" for place in range(size))
        for ignored in combinations(groups, changes)
    )


MASKS = seed_masks(WORDS)


def word_hashes(text: str | None, known: dict[str, int]) -> np.ndarray:
    """64-bit hashes of a text's words in lower case: runs of letters and digits, and single
    characters in scripts without spaces."""
    text = (text or "").lower()
    words = (ASCII_WORD if text.isascii() else WORD).findall(text)
    for word in set(words):
        if word not in known:
            known[word] = xxhash.xxh64_intdigest(word)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of every run of the mask's length that leaves out the ignored places."""
    count = len(words) - len(mask) + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.full(count, xxhash.xxh64_intdigest(mask), np.uint64)
    for place in (i for i, kept in enumerate(mask) if kept == "1"):
        total = (total ^ words[place : place + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return total


class Benchmark:
    """Seed hashes of a block of benchmark items, sorted for lookup."""

    def __init__(self, items: list[tuple[int, str]], agreement: float, least_words: int):
        self.ids = [item_id for item_id, _ in items]
        self.agreement = agreement
        known: dict[str, int] = {}
        self.words = [word_hashes(text, known) for _, text in items]
        sizes = {min(len(words), WORDS) for words in self.words if len(words) >= max(least_words, 1)}
        masks = {size: seed_masks(size, agreement if size >= LEAST_WORDS else 1) for size in sorted(sizes)}
        self.masks = [mask for group in masks.values() for mask in group]
        hashes, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
        for owner, words in enumerate(self.words):
            for mask in masks.get(min(len(words), WORDS), ()):
                seeds = seed_hashes(words, mask)
                hashes.append(seeds)
                owners.append(np.full(len(seeds), owner))
                places.append(np.arange(len(seeds)))
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.owners, self.places = np.concatenate(owners)[order], np.concatenate(places)[order]
        # Most document runs are ruled out by the leading bits of their hash.
        self.prefixes = np.zeros(1 << PREFIX_BITS, bool)
        self.prefixes[joined >> np.uint64(64 - PREFIX_BITS)] = True

    def overlaps(self, words: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """For each item that a document's words overlap: first word, end and number of agreeing
        words of the longest overlap."""
        found: dict[int, tuple[int, int, int]] = {}
        diagonals = set()
        for mask in self.masks:
            seeds = seed_hashes(words, mask)
            likely = np.flatnonzero(self.prefixes[seeds >> np.uint64(64 - PREFIX_BITS)])
            low, high = (np.searchsorted(self.hashes, seeds[likely], side=side) for side in ("left", "right"))
            for i in np.flatnonzero(high > low):
                entries = slice(low[i], high[i])
                diagonals.update(zip(self.owners[entries].tolist(), (likely[i] - self.places[entries]).tolist()))
        for owner, shift in sorted(diagonals):
            span = self._compare(words, self.words[owner], shift)
            if span is not None and (owner not in found or span[2] > found[owner][2]):
                found[owner] = span
        return found

    def _compare(self, words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """Longest part of the shared diagonal in which every run of 13 words, or all of a
        shorter item, agrees enough."""
        size = min(WORDS, len(item))
        start, stop = max(shift, 0), min(len(words), shift + len(item))
        same = words[start:stop] == item[start - shift : stop - shift]
        agreeing = np.concatenate(([0], np.cumsum(same)))
        good = agreeing[size:] - agreeing[:-size] >= (self.agreement if size >= LEAST_WORDS else 1) * size
        if not good.any():
            return None
        edges = np.flatnonzero(np.diff(np.concatenate(([0], good.astype(np.int8), [0]))))
        first, last = max(zip(edges[::2], edges[1::2]), key=lambda e: e[1] - e[0])
        end = last + size - 1
        return int(start + first), int(start + end), int(agreeing[end] - agreeing[first])


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", agreement: float = AGREEMENT,
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Pairs of document and benchmark item that share a passage.

    Columns: doc_id, item_id, first_word and end_word (the passage in the document's words),
    agreeing_words and item_words, the item's length. Of 13 words in a row the share `agreement`
    must be equal: 11 by default. Items of 5 to 12 words must occur as a whole with the same share,
    so with one changed word at most, or two from 10 words on. The lower the share, the more seeds
    are compared. Items under 5 words are too common to point to the benchmark by themselves; with
    smaller `least_words` they are found where they occur unchanged. In scripts without spaces every character counts as a word. The benchmark is sent to the
    tasks in blocks of about 8 MB of text, and whole documents are searched once per block.
    Null and empty texts overlap nothing; a null id is returned as null; repeated rows give
    repeated pairs.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).dropna(
        subset=["text"]
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(size / ITEM_BYTES) or 1
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if not 0 < agreement <= 1:
        raise ValueError(f"agreement must be above 0 and at most 1, not {agreement}")
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id long, first_word long, end_word long, agreeing_words long, item_words long"
    found = None
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in block.collect()])

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            lookup = Benchmark(sent.value, agreement, least_words)
            known: dict[str, int] = {}
            for part in text_blocks(batches, "text"):
                if len(known) > 500_000:
                    known.clear()
                out = []
                for row in part.to_pylist():
                    for owner, span in lookup.overlaps(word_hashes(row["text"], known)).items():
                        out.append((row["doc_id"], lookup.ids[owner], *span, len(lookup.words[owner])))
                columns = list(zip(*out)) or [()] * 6
                types = [part.schema.field("doc_id").type] + [pa.int64()] * 5
                names = ["doc_id", "item_id", "first_word", "end_word", "agreeing_words", "item_words"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every document that overlaps a benchmark item; rows with a null id stay."""
    found = find_overlaps(docs, benchmark, doc_id, text).select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(found, doc_id, "left_anti").select(docs.columns)
