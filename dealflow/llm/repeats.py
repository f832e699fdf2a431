"""Removal of word passages that occur more than once in the corpus.

A window of `LENGTH` words goes if the same words occur anywhere else. The corpus is split into
shards by the smallest seed hash inside a window, so that equal windows meet in one shard, and
only text around seeds that occur at least twice travels there. Each shard builds a compressed
full-text index of its pieces of text and looks up, by backward search, how long the words from
every position on occur a second time; windows as long as that are repeated.

Text around a seed that occurs very often is compared in another exact way: equal pieces are
combined first, within each text and then among all, and the windows inside the different ones are
counted by their hash. A text that repeats one phrase over and over has few different pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import attach, materialize, text_blocks
from dealflow.llm.fmindex import DEPTH, FMIndex
from dealflow.llm.substrings import pack, runs, spread, unpack
from dealflow.llm.words import Words, mixed

LENGTH = 35
SEED = 12
#: Windows that can share the seed at one place; a piece has at most so many.
SPAN = LENGTH - SEED + 1
#: Seeds that occur more often are compared by window hash.
FREQUENT = 3000
WORDS_PER_SHARD = 600_000
PACKED_BYTES = 1 << 19
assert LENGTH + SPAN - 1 < DEPTH


def chained(hashes: np.ndarray, length: int, start: int = 0) -> np.ndarray:
    """Hash of the `length` words from every position on."""
    count = max(len(hashes) - length + 1, 0)
    total = np.full(count, start, np.uint64)
    for depth in range(length if count else 0):
        total = mixed(total ^ hashes[depth : depth + count])
    return total


def window_seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, text, smallest seed hash and place of that seed of every window."""
    counts = np.maximum(np.diff(words.bounds) - LENGTH + 1, 0)
    at, owner = spread(words.bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)
    if not len(at):
        return at, owner, np.zeros(0, np.uint64), at
    least, width = chained(words.hashes(), SEED), 1
    place = np.arange(len(least))
    while width < SPAN:
        step = min(width, SPAN - width)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    return at, owner, least[at], place[at]


def text_seeds(rows: DataFrame) -> DataFrame:
    """(row, seeds): the seed at every place where a window of the text has its smallest."""
    kind = rows.schema["row"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            at, owner, seeds, places = window_seeds(Words(block.column("text")))
            heads, _ = runs(at, owner, places)
            sizes = np.bincount(owner[heads], minlength=block.num_rows)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(seeds[heads].view(np.int64))
            )
            yield pa.RecordBatch.from_arrays([block.column("row"), lists], ["row", "seeds"])

    return rows.select("row", "text").mapInArrow(find, f"row {kind}, seeds array<long>").where("size(seeds) > 0")


def pieces(packed: DataFrame, seeds: DataFrame) -> DataFrame:
    """(row, first, seed, content) of the runs of windows under the `seeds` (row, seeds) of each
    text: the first word's number, and all words that the windows cover."""
    kind = packed.schema["row"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", PACKED_BYTES):
            words = Words(pa.array([unpack(t.as_py()) for t in block.column("text")], pa.large_binary()))
            at, owner, seeds, places = window_seeds(words)
            chosen = np.isin(seeds, block.column("seeds").flatten().to_numpy().view(np.uint64))
            at, owner, seeds, places = (x[chosen] for x in (at, owner, seeds, places))
            heads, sizes = runs(at, owner, places)
            for some in np.array_split(np.arange(len(heads)), len(heads) // 20_000 + 1):
                mine, first = owner[heads[some]], at[heads[some]]
                yield pa.RecordBatch.from_arrays([
                    block.column("row").take(pa.array(mine)), pa.array(first - words.bounds[mine]),
                    pa.array(seeds[heads[some]].view(np.int64)),
                    words.slices(first, sizes[some] + LENGTH - 1).cast(pa.string()),
                ], ["row", "first", "seed", "content"])

    return packed.join(seeds, "row").mapInArrow(cut, f"row {kind}, first long, seed long, content string")


def repeated_windows(contents: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that occur at least twice in a column of texts: the row, the first window
    and the number of windows."""
    encoded = contents.dictionary_encode()
    kind, copies = encoded.indices.to_numpy(), np.bincount(encoded.indices.to_numpy())
    words = Words(encoded.dictionary)
    owner = np.repeat(np.arange(len(copies)), np.diff(words.bounds))
    symbols = np.zeros(len(owner) + len(copies), np.int64)
    symbols[np.arange(len(owner)) + owner] = words.array().dictionary_encode().indices.to_numpy() + 1
    starts, ends = (bounds + np.arange(len(copies)) for bounds in (words.bounds[:-1], words.bounds[1:]))
    index = FMIndex(symbols, np.repeat(copies, ends - starts + 1))
    at = np.flatnonzero(index.matches(symbols, starts, ends, 2) >= LENGTH)
    text = np.searchsorted(starts, at, side="right") - 1
    heads, sizes = runs(at, text)
    text, first = text[heads], at[heads] - starts[text[heads]]
    spans = np.bincount(text, minlength=len(copies))
    each = spread((np.cumsum(spans) - spans)[kind], spans[kind])
    return np.repeat(np.arange(len(kind)), spans[kind]), first[each], sizes[each]


def search_shards(found: DataFrame, shards: int) -> DataFrame:
    """(row, bounds) of repeated passages among `found` pieces, by an index for each shard."""
    kind = found.schema["row"].dataType.simpleString()

    def search(table: pa.Table) -> pa.Table:
        row, first, count = repeated_windows(table["content"].combine_chunks())
        first = first + table["first"].to_numpy()[row]
        return pa.table({"row": table["row"].take(pa.array(row)), "bounds": first << 32 | (first + count + LENGTH - 1)})

    shard = F.pmod(F.shiftright("seed", 20), F.lit(shards)).cast("int")
    return (
        found.select(shard.alias("shard"), "row", "first", "content")
        .groupBy("shard").applyInArrow(search, f"row {kind}, bounds long")
    )


def count_windows(found: DataFrame) -> DataFrame:
    """(row, ranges) of repeated passages among `found` pieces, many of which are equal: the bounds of
    all passages of a piece, wherever it stands in the text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "content"):
            words = Words(block.column("content"))
            hashes, (at, owner, *_) = words.hashes(), window_seeds(words)
            both = [pa.array(chained(hashes, LENGTH, start)[at].view(np.int64)) for start in (1, 2)]
            yield pa.RecordBatch.from_arrays([
                *(block.column(c).take(pa.array(owner)) for c in ("piece", "texts", "copies")),
                pa.array(at - words.bounds[owner]), pa.StructArray.from_arrays(both, ["a", "b"]),
            ], ["piece", "texts", "copies", "place", "window"])

    hashed = F.struct(F.xxhash64("content").alias("a"), F.xxhash64(F.lit(1), "content").alias("b"))
    each = found.select("row", "first", hashed.alias("piece"), "content").groupBy("row", "piece").agg(
        F.collect_set("first").alias("firsts"), F.count("*").alias("copies"), F.first("content").alias("content")
    )
    stored = materialize(each, "repeats-frequent")
    different = stored.groupBy("piece").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("copies"), F.max("content").alias("content")
    )
    hashes = "struct<a:long,b:long>"
    inside = materialize(
        different.mapInArrow(windows, f"piece {hashes}, texts long, copies long, place long, window {hashes}"),
        "repeats-windows",
    )
    counted = inside.groupBy("window").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows"), F.lit(True).alias("repeated")
    )
    repeated = materialize(counted.where("copies > 1").drop("copies"), "repeats-counted")
    places = attach(inside, repeated, "window", "rows", F.col("piece")).where("repeated").groupBy("piece").agg(
        F.first("texts").alias("texts"), F.array_sort(F.collect_list("place")).alias("places")
    )
    # Neighbouring windows make one passage. A piece has at most 24 of them.
    firsts = F.filter("places", lambda place: ~F.array_contains("places", place - 1))
    lasts = F.filter("places", lambda place: ~F.array_contains("places", place + 1))
    passages = places.select("piece", "texts", F.arrays_zip(firsts.alias("first"), lasts.alias("last")).alias("passages"))
    found = attach(
        stored.select("row", "firsts", "piece"), materialize(passages, "repeats-places"), "piece", "texts", F.col("row")
    )
    return found.where("passages is not null").select("row", F.flatten(F.transform("firsts", lambda first: (
        F.transform("passages", lambda p: F.shiftleft(first + p["first"], 32) + first + p["last"] + LENGTH)
    ))).alias("ranges"))


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a window of 35 words that occurs anywhere else in the corpus too.

    All occurrences go, also those in one document; windows are judged on the input. Returns one
    row per input row: doc_id, n_words, n_removed, and kept, the other words joined by one space.
    A null text has no words. Null and repeated ids are documents like any other, and a row that
    repeats another one's id and text repeats all its windows.
    """
    row = F.struct(F.xxhash64(text, doc_id).alias("a"), F.xxhash64(F.lit(1), doc_id, text).alias("b"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), row.alias("row"), F.col(text).alias("text"))

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        return pa.array([pack((t.as_py() or "").encode()) for t in texts], pa.binary())

    seeds = materialize(text_seeds(rows), "repeats-seeds").select("row", F.explode("seeds").alias("seed"))
    counts = seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")
    counts = materialize(counts.withColumn("frequent", F.col("n") > FREQUENT), "repeats-counts")
    rare, frequent = counts.agg(F.sum(F.expr("if(frequent, 0, n)")), F.max("frequent")).first()
    mine = attach(seeds, counts, "seed", "n", F.col("row"))
    packed = rows.select("row", compress("text").alias("text"))

    def under(condition: str) -> DataFrame:
        return pieces(packed, mine.where(condition).groupBy("row").agg(F.collect_set("seed").alias("seeds")))

    found = search_shards(under("not frequent"), ceil((rare or 0) * (LENGTH + SPAN / 2) / WORDS_PER_SHARD) or 1)
    found = found.select("row", F.array("bounds").alias("ranges"))
    if frequent:
        found = found.union(count_windows(under("frequent")))

    @F.arrow_udf("struct<words long, removed long, kept string>")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(texts), 200):
            words = Words(pa.array([unpack(t.as_py()) for t in texts[start : start + 200]], pa.large_binary()))
            steps = np.zeros(len(words.ends), np.int64)
            found = ranges[start : start + 200]
            sizes = [len(r) if r.is_valid else 0 for r in found]
            bounds = found.flatten().to_numpy()
            offset = np.repeat(words.bounds[:-1], sizes)
            np.add.at(steps, offset + (bounds >> 32), 1)
            np.add.at(steps, offset + (bounds & 0xFFFFFFFF), -1)
            kept = words.only(np.cumsum(steps[:-1]) == 0)
            total, left = np.diff(words.bounds), np.diff(kept.bounds)
            out.append(pa.StructArray.from_arrays(
                [pa.array(total), pa.array(total - left), kept.joined().cast(pa.string())], ["words", "removed", "kept"]
            ))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct({"words": pa.int64(), "removed": pa.int64(), "kept": pa.string()}))

    ranges = found.groupBy("row").agg(F.flatten(F.collect_set("ranges")).alias("ranges"))
    return (
        rows.select("doc_id", "row", compress("text").alias("text")).join(ranges, "row", "left")
        .select("doc_id", remove("text", "ranges").alias("out"))
        .select("doc_id", F.col("out.words").alias("n_words"), F.col("out.removed").alias("n_removed"),
                F.col("out.kept").alias("kept"))
    )
