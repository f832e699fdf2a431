"""Helpers shared by the text operators: stored intermediate tables, joins that keep very
frequent keys spread out, bounded blocks of text inside tasks, and linked groups."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.workspace import new_run_dir

HOT_KEYS = 256
SALTS = 64
BLOCK_BYTES = 1 << 20
# Letters and marks of scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana
# and Chinese characters.
UNSPACED = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ebd\u0ec0-\u0ece\u1000-\u1049\u1050-\u109f\u1780-\u17d3"
    "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\uff66-\uff9f"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
)
# A run of letters and digits; in scripts without spaces, every character.
WORD = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder in the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, facts: DataFrame, key: str, weight: str, spread: Column) -> DataFrame:
    """Left join `rows` to `facts`, which has one row per `key` and, in `weight`, the number
    of rows that carry it.

    Keys that hold more than 1/256 of all rows (so fewer than 256 keys, which are broadcast)
    are split over 64 join keys by `spread`, a deterministic column that varies within a key.
    """
    total = facts.agg(F.sum(weight)).first()[0] or 0
    is_hot = F.col(weight) > total // HOT_KEYS + 1
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    hot = facts.where(is_hot).select(key, F.lit(True).alias("_hot"))
    salt = F.when(F.col("_hot"), F.pmod(F.hash(spread), F.lit(SALTS))).otherwise(F.lit(0))
    return (
        rows.join(F.broadcast(hot), key, "left")
        .withColumn("_salt", salt)
        .join(facts.withColumn("_salt", F.explode(salts)).drop(weight), [key, "_salt"], "left")
        .drop("_hot", "_salt")
    )


def file_system(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or address, as tasks open it, and the path in it."""
    if "://" in address and not address.startswith("file:"):
        return pyarrow.fs.FileSystem.from_uri(address)
    return pyarrow.fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices whose texts total at most `limit` bytes; a longer single
    text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + limit, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column in one array, and each text's bounds in it
    (one more bound than texts). Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def local_groups(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest linked index of each of `size` nodes, for links given as two index arrays."""
    root = np.arange(size)
    while len(left):
        a, b = root[left], root[right]
        low, high = np.minimum(a, b), np.maximum(a, b)
        open_links = low != high
        left, right, low, high = (x[open_links] for x in (left, right, low, high))
        np.minimum.at(root, high, low)
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
    return root


def linked_groups(links: DataFrame, name: str) -> DataFrame:
    """Connected components of an undirected link table (a, b).

    Returns (node, root): the smallest node of each component that has a link. Alternates
    two rewiring steps until the links are stars around the smallest nodes: each node's
    larger neighbours move to its smallest neighbour, then its smaller ones do. Minima are
    partial aggregates and every round is stored in the shared folder.
    """
    links = materialize(_both_ways(links).where("a > b").distinct(), name)
    before, state = None, _digest(links)
    while state != before:
        large = _rewire(_both_ways(links), F.col("b") > F.col("a"))
        links = materialize(_rewire(large, F.col("b") <= F.col("a"), keep_centre=True), name)
        before, state = state, _digest(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _rewire(links: DataFrame, moved: Column, keep_centre: bool = False) -> DataFrame:
    """Link the `moved` neighbours b of every node a to the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    out = links.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if keep_centre:
        out = out.union(least.select("a", F.col("least")))
    return out.where("a <> b").distinct()
