"""Removal of repeated lines.

A line of a few words is a match by itself. Blank lines, bare punctuation and lines of one or two
words are too common for that; they match in runs, together with their neighbours. The unit of a
match is therefore the shortest run of whole lines that weighs enough. Such windows are equal if
their 128-bit hashes are, and all but the first equal one are deleted; longer repeated runs are
covered by overlapping windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import WORD, attach, materialize, text_blocks

LEAST_WORDS = 3
# Lines of fewer words match in runs that hold this many.
RUN_WORDS = 10


def line_windows(text: str, least_words: int) -> list[tuple[int, int, bytes]]:
    """(first line, last line, hash) of every shortest window.

    A window is shortest seen from its first or its last line, so that the windows inside a
    repeated run cover all of it. Lines are compared without white space at their ends.
    """
    lines = [line.strip() for line in text.split("\n")]
    weights = [
        RUN_WORDS if sum(1 for _ in islice(WORD.finditer(line), least_words)) == least_words else len(line.split())
        for line in lines
    ]
    weight = np.concatenate(([0], np.cumsum(weights)))
    starts = np.arange(len(lines))
    ends = np.searchsorted(weight, weight[:-1] + RUN_WORDS)
    forward = zip(starts[ends <= len(lines)].tolist(), (ends[ends <= len(lines)] - 1).tolist())
    firsts = np.searchsorted(weight, weight[1:] - RUN_WORDS, side="right") - 1
    backward = zip(firsts[firsts >= 0].tolist(), starts[firsts >= 0].tolist())
    return [(a, b, xxhash.xxh3_128_digest("\n".join(lines[a : b + 1]))) for a, b in sorted({*forward, *backward})]


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Windows of `docs` (doc_id, row_key, text) that occur earlier: (row_key, first, last).

    Documents are in the order of doc_id and row_key, lines in that of the text.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            for key, doc_id, text in zip(*(block.column(c) for c in ("row_key", "doc_id", "text"))):
                found = line_windows(text.as_py() or "", least_words)
                if found:
                    first, last, hashes = zip(*found)
                    high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
                    yield pa.RecordBatch.from_arrays([
                        pa.array([doc_id.as_py()] * len(found), block.schema.field("doc_id").type),
                        pa.array([key.as_py()] * len(found), pa.int64()),
                        pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                        pa.array(high), pa.array(low),
                    ], ["doc_id", "row_key", "first", "last", "high", "low"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = materialize(
        docs.select("doc_id", "row_key", "text")
        .mapInArrow(windows, f"doc_id {id_type}, row_key long, first int, last int, high long, low long")
        .select(F.struct("doc_id", "row_key", "first").alias("place"), "last",
                F.struct("high", "low").alias("window")),
        "line-windows",
    )
    shared = materialize(
        found.groupBy("window").agg(F.min("place").alias("original"), F.count("*").alias("rows")).where("rows > 1"),
        "line-repeats",
    )
    return (
        attach(found, shared, "window", "rows", F.col("place")).where("place > original")
        .select("place.row_key", "place.first", "last")
    )


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
    removed: str = "removed_lines",
) -> DataFrame:
    """Delete lines of `least_words` words or more that occur earlier in the corpus.

    In scripts without spaces every character counts as a word. Shorter lines, blank ones too,
    go where they repeat together with a longer neighbour or in a run of `RUN_WORDS` words.

    Earlier means in a document with a smaller id (null first), or further up in the same text;
    a line repeated over and over is reduced to its first occurrence.
    Returns `docs` with the new text and the number of deleted lines in `removed`. Null and
    empty texts stay as they are; rows that repeat both id and text are one document and get
    the same result.
    """
    keyed = docs.withColumn("_row_key", F.xxhash64(F.col(doc_id), F.col(text)))
    runs = repeated_runs(
        keyed.select(F.col(doc_id).alias("doc_id"), F.col("_row_key").alias("row_key"), F.col(text).alias("text")),
        least_words,
    )
    spans = runs.distinct().groupBy(F.col("row_key").alias("_row_key")).agg(
        F.collect_list(F.struct("first", "last")).alias("_runs")
    )

    @F.arrow_udf("struct<text string, removed int>")
    def delete(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out, counts = [], []
        for text, spans in zip(texts, runs):
            text, lines = text.as_py(), (text.as_py() or "").split("\n")
            gone = {i for span in spans.as_py() or () for i in range(span["first"], span["last"] + 1)}
            out.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text)
            counts.append(len(gone))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts, pa.int32())], ["text", "removed"])

    joined = keyed.join(spans, "_row_key", "left").withColumn("_kept", delete(F.col(text), F.col("_runs")))
    columns = [F.col("_kept.text").alias(text) if c == text else F.col(c) for c in docs.columns if c != removed]
    return joined.select(*columns, F.col("_kept.removed").alias(removed))
