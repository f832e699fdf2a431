"""Exact deduplication of repeated byte passages by a depth-limited radix sort.

Sorting all suffixes of a corpus by their first `LENGTH` bytes makes equal passages neighbours.
The first digit that spreads suffixes over tasks is the smallest hash of the seeds inside a
passage: equal passages share it, and so do most neighbours in a text, which travel together as
one piece. Each task then sorts its suffixes by eight bytes at a time, most significant first,
and drops those that are alone as soon as they are; what is left after `LENGTH` bytes are
exactly the passages that repeat.

Passages under a seed that is frequent in the whole corpus are spread by a longer seed, and where
that is frequent too, by the whole passage. Of equal ones among the latter, only those of the
smallest document in a block of texts travel on, so that no task sorts all texts that share a
common passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import text_blocks, text_bytes

LENGTH = 50
SEEDS = (12, 32)
SUFFIXES_PER_GROUP = 2_000_000
FREQUENT = SUFFIXES_PER_GROUP // 4
COUNTED_SHARE = 64
BYTES_AT_ONCE = 4 << 20
PIECE = np.dtype([("doc_id", "<i8"), ("tag", "<i4"), ("start", "<i4"), ("suffixes", "<i4")])


def pack(data: bytes) -> bytes:
    """Compressed bytes, with their length in front."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 4).compress(data, asbytes=True)


def unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def pack_pieces(pieces: np.ndarray) -> bytes:
    """Pieces in text order, as differences of ids and byte planes, which compress well."""
    changed = pieces.copy()
    changed["doc_id"][1:] -= pieces["doc_id"][:-1]
    return pack(changed.view(np.uint8).reshape(-1, PIECE.itemsize).T.tobytes())


def unpack_pieces(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(unpack(packed), np.uint8).reshape(PIECE.itemsize, -1)
    pieces = planes.T.copy().view(PIECE).ravel()
    pieces["doc_id"] = np.cumsum(pieces["doc_id"])
    return pieces


def _words(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from every position of `data` on, as one integer each."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)].copy().view(order + "u8").ravel().astype(np.uint64, copy=False)


def _depths(length: int) -> list[int]:
    """Where to read eight bytes at a time to cover `length` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _hashes(digits: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per position of byte strings given as arrays of their successive digits."""
    hashes = np.uint64(0)
    for digit in digits:
        hashes = (hashes ^ digit) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of every passage that lies inside one text, and the text's number."""
    counts = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    return spread(bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def least_seeds(words: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash of the seeds of `length` bytes in the passage at every position."""
    count = len(words) - length + 1
    least = _hashes(words[depth : depth + count] for depth in _depths(length))
    width, span = 1, LENGTH - length + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def repeated_suffixes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at positions `at` through `LENGTH` bytes.

    Returns indices into `at` of those that have an equal, and their group numbers. Suffixes
    whose hash over all `LENGTH` bytes is unique have none and are left out of the sort.
    """
    words = _words(data, ">")
    hashes = _hashes(words[at + depth] for depth in _depths(LENGTH))
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    shared = np.zeros(len(at), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    chosen = np.flatnonzero(shared)
    group = np.zeros(len(chosen), np.int64)
    for depth in _depths(LENGTH):
        digit = words[at[chosen] + depth]
        order = np.lexsort((digit, group)) if depth else np.argsort(digit)
        chosen, group, digit = chosen[order], group[order], digit[order]
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])))[: len(chosen)]
        group = np.cumsum(new) - 1
        shared = np.bincount(group)[group] > 1 if len(group) else new
        chosen, group = chosen[shared], group[shared]
    return chosen, group


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All positions of runs given by their first position and their length."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


def runs(at: np.ndarray, *marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring positions with equal marks begin in `at`, and their lengths."""
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1] + 1
    for mark in marks:
        new[1:] |= mark[1:] != mark[:-1]
    heads = np.flatnonzero(new)
    return heads, np.diff(np.append(heads, len(at)))


def repeated_later(data: np.ndarray, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Ascending indices into `at` of suffixes that equal one with a smaller id."""
    chosen, group = repeated_suffixes(data, at)
    smallest = np.full(group.max() + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids[chosen])
    return np.sort(chosen[ids[chosen] > smallest[group]])


def frequent_seeds(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of seeds that stand for more than about `FREQUENT` passages of `docs`.

    Estimated from one document in 64, chosen by hash. The estimate decides only where
    passages are compared, never the result. At most two seeds per `FREQUENT` bytes of text
    come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BYTES_AT_ONCE):
            data, bounds = text_bytes(block.column("text"))
            words, (at, _) = _words(data, "<"), passages(bounds)
            for length in SEEDS if len(at) else ():
                seeds, counts = np.unique(least_seeds(words, length)[at], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(counts)], ["seed", "passages"])

    counted = docs.where(F.pmod(F.xxhash64("doc_id", "tag"), F.lit(COUNTED_SHARE)) == 0).select("text")
    found = counted.mapInArrow(count, "seed long, passages long").groupBy("seed").agg(F.sum("passages").alias("n"))
    seeds = found.where(F.col("n") * COUNTED_SHARE > FREQUENT).select("seed").toArrow()["seed"]
    return np.sort(seeds.to_numpy().astype(np.int64).view(np.uint64))


def batch(groups: list[int], pieces: list[bytes], content: list[bytes | None]) -> pa.RecordBatch:
    """Packed pieces with their bytes, or, without bytes, passages known to be later ones."""
    return pa.RecordBatch.from_arrays(
        [pa.array(groups, pa.int64()), pa.array(pieces, pa.binary()), pa.array(content, pa.binary())],
        ["group", "pieces", "content"],
    )


def later_passages(docs: DataFrame) -> DataFrame:
    """Byte ranges of `docs` (doc_id, tag, text) covered by passages of 50 bytes that also start
    in a document with a smaller id: (doc_id, tag, bounds). Ranges may overlap; `bounds` holds the
    first position in its upper 32 bits and the end in its lower ones."""
    docs = docs.where("doc_id is not null").select("doc_id", "tag", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = ceil(total / SUFFIXES_PER_GROUP) or 1
    frequent = frequent_seeds(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BYTES_AT_ONCE):
            data, bounds = text_bytes(block.column("text"))
            at, owner = passages(bounds)
            if not len(at):
                continue
            ids, tags = block.column("doc_id").to_numpy(), block.column("tag").to_numpy()

            def table(owner: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
                rows = np.empty(len(owner), PIECE)
                rows["doc_id"], rows["tag"] = ids[owner], tags[owner]
                rows["start"], rows["suffixes"] = first - bounds[owner], count
                return rows

            words = _words(data, "<")
            seeds = least_seeds(words, SEEDS[0])[at]
            common = np.flatnonzero(np.isin(seeds, frequent))
            if len(common):
                seeds[common] = least_seeds(words, SEEDS[1])[at[common]]
                common = common[np.isin(seeds[common], frequent)]
                seeds[common] = _hashes(words[at[common] + depth] for depth in _depths(LENGTH))
                later = common[repeated_later(data, at[common], ids[owner[common]])]
                heads, sizes = runs(at[later], owner[later])
                known = table(owner[later[heads]], at[later[heads]], sizes)
                if len(known):
                    yield batch([int(known["doc_id"][0]) % groups], [pack_pieces(known)], [None])
                at, owner, seeds = (np.delete(x, later) for x in (at, owner, seeds))
            heads, count = runs(at, owner, seeds)
            owner, first, least = owner[heads], at[heads], seeds[heads]
            pieces = table(owner, first, count)
            target = (least >> np.uint64(20)) % np.uint64(groups)
            order = np.argsort(target, kind="stable")
            edges = np.flatnonzero(np.diff(target[order], prepend=np.uint64(groups), append=np.uint64(groups)))
            names, tables, texts = [], [], []
            for a, b in zip(edges[:-1], edges[1:]):
                mine = order[a:b]
                names.append(int(target[mine[0]]))
                tables.append(pack_pieces(pieces[mine]))
                spans = zip(first[mine].tolist(), (first[mine] + count[mine] + LENGTH - 1).tolist())
                texts.append(pack(b"".join(data[i:j].tobytes() for i, j in spans)))
            yield batch(names, tables, texts)

    def sort(table: pa.Table) -> pa.Table:
        known = [unpack_pieces(p) for p in table.filter(pc.field("content").is_null())["pieces"].to_pylist()]
        table = table.filter(pc.field("content").is_valid())
        pieces = np.concatenate([np.empty(0, PIECE), *(unpack_pieces(p) for p in table["pieces"].to_pylist())])
        data = np.frombuffer(b"".join(map(unpack, table["content"].to_pylist())), np.uint8)
        counts = pieces["suffixes"].astype(np.int64)
        at = spread(np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1), counts)
        owner = np.repeat(np.arange(len(pieces)), counts)
        later = repeated_later(data, at, pieces["doc_id"][owner])
        heads, sizes = runs(at[later], owner[later])
        found = pieces[owner[later[heads]]]
        found["start"] += later[heads] - (np.cumsum(counts) - counts)[owner[later[heads]]]
        found["suffixes"] = sizes
        found = np.concatenate([found, *known])
        first = found["start"].astype(np.int64)
        end = first + found["suffixes"] + LENGTH - 1
        return pa.table({"doc_id": found["doc_id"], "tag": found["tag"], "bounds": first << 32 | end})

    return (
        docs.mapInArrow(cut, "group long, pieces binary, content binary")
        .groupBy("group").applyInArrow(sort, "doc_id long, tag int, bounds long")
    )


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a 50-byte string that starts in an earlier document too.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept
    (the remaining bytes). Null texts are empty; rows with a null id neither lose bytes nor
    cause others to; rows with the same id don't affect each other.
    """
    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id")).where("doc_id is not null")
    unique = ids.groupBy("doc_id").count().where("count > 1").isEmpty()
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        # Tells texts with the same id apart. Every piece carries it, so unique ids go without.
        (F.lit(0) if unique else F.hash(F.col(text))).alias("tag"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    ranges = later_passages(rows).groupBy("doc_id", "tag").agg(F.collect_list("bounds").alias("ranges"))

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        return pa.array([pack(text.as_buffer().to_pybytes()) for text in texts], pa.binary())

    @F.arrow_udf("struct<removed long, spans long, kept binary>")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        removed, spans, kept = [], [], []
        for text, found in zip(texts, ranges):
            data = unpack(text.as_py())
            if not found.is_valid:
                removed.append(0), spans.append(0), kept.append(data)
                continue
            steps = np.zeros(len(data) + 1, np.int64)
            bounds = found.values.to_numpy()
            np.add.at(steps, bounds >> 32, 1)
            np.add.at(steps, bounds & 0xFFFFFFFF, -1)
            gone = np.cumsum(steps[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["removed", "spans", "kept"],
        )

    return (
        rows.select("doc_id", "tag", F.octet_length("text").cast("long").alias("n_bytes"), compress("text").alias("text"))
        .join(ranges, ["doc_id", "tag"], "left")
        .select("doc_id", "n_bytes", remove("text", "ranges").alias("out"))
        .select("doc_id", "n_bytes", F.col("out.removed").alias("n_removed"), F.col("out.spans").alias("n_spans"),
                F.col("out.kept").alias("kept"))
    )
