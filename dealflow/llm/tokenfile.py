"""Token-id files with patched frame-of-reference blocks.

A corpus becomes files of token ids, documents in ascending id order, each ended by id 0.
Ids are stored in blocks of 1,024: the block's minimum is subtracted, the differences are
packed at the width that fits 90 % of them, and the high bits of the others go to an exception
list. File layout, little endian:

    blocks     per block: minimum u32, width u8, exceptions u16, packed low bits,
               exception places (u16 each), exception high bits (u32 each)
    starts     offset of every block, u64 each
    documents  doc_id i64 and number of ids i64 of every document
    footer     number of ids u64, of blocks u64, of documents u64, magic b"PFOR0001"
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from dealflow.llm.common import file_system, materialize, text_blocks

BLOCK = 1024
PERCENTILE = 0.9
END_ID = 0
MAGIC = b"PFOR0001"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("ids", "<i8")])
CACHED_LETTERS = 4 << 20
WORDS_AT_ONCE = 100
TEXT_AT_ONCE = 4 << 20
WORD_START = re.compile(r" (?=\S)")
# A space before more white space or the end, in the syntax of Arrow, whose \s is ASCII only.
SPACE_BEFORE_GAP = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)"
NULL_ID = -(2**63)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most 1,024 ids."""
    least = int(ids.min())
    rest = (ids - least).astype(np.uint32)
    width = int(np.partition(rest, k := int(PERCENTILE * (len(rest) - 1)))[k]).bit_length()
    places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((
        least.to_bytes(4, "little"), width.to_bytes(1, "little"), len(places).to_bytes(2, "little"),
        np.packbits(bits, bitorder="little").tobytes(),
        places.astype("<u2").tobytes(), (rest[places] >> np.uint32(width)).astype("<u4").tobytes(),
    ))


def unpack_block(data: bytes, count: int) -> np.ndarray:
    """The `count` ids of a block that starts at the beginning of `data`."""
    least, width, extra = int.from_bytes(data[:4], "little"), data[4], int.from_bytes(data[5:7], "little")
    end = 7 + (count * width + 7) // 8
    # The eight bytes from every byte on; an id's bits lie within those that begin at its first one.
    windows = np.ndarray(end - 6, "<u8", data[7:end] + bytes(8), strides=(1,))
    first = np.arange(count) * width
    rest = (windows[first >> 3] >> (first & 7).astype(np.uint64)).astype(np.int64) & ((1 << width) - 1)
    places = np.frombuffer(data[end : end + 2 * extra], "<u2")
    high = np.frombuffer(data[end + 2 * extra : end + 6 * extra], "<u4").astype(np.int64)
    rest[places] |= high << width
    return rest + least


class TokenFileWriter:
    """Writes documents' ids to an open binary file, block by block."""

    def __init__(self, file):
        self.file, self.place, self.count = file, 0, 0
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.starts: list[int] = []
        self.documents: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= 64 * BLOCK:
            self._write_blocks(self.held // BLOCK * BLOCK)

    def _write_blocks(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.int64)
        for start in range(0, count, BLOCK):
            packed = pack_block(ids[start : min(start + BLOCK, count)])
            self.starts.append(self.place)
            self.file.write(packed)
            self.place += len(packed)
        self.count += count
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def finish(self) -> None:
        self._write_blocks(self.held)
        self.file.write(np.array(self.starts, "<u8").tobytes())
        self.file.write(np.array(self.documents, DOCUMENT).tobytes())
        self.file.write(np.array([self.count, len(self.starts), len(self.documents)], "<u8").tobytes() + MAGIC)


class TokenFile:
    """Random access to the documents of an open token file."""

    def __init__(self, file, size: int):
        self.file = file
        footer = self._read(size - 32, 32)
        if footer[24:] != MAGIC:
            raise ValueError("not a token-id file")
        self.count, blocks, documents = np.frombuffer(footer[:24], "<u8").astype(int).tolist()
        index = self._read(size - 32 - 8 * blocks - 16 * documents, 8 * blocks + 16 * documents)
        self.end = size - 32 - len(index)
        self.starts = np.append(np.frombuffer(index[: 8 * blocks], "<u8").astype(np.int64), self.end)
        self.documents = np.frombuffer(index[8 * blocks :], DOCUMENT)
        self.bounds = np.concatenate(([0], np.cumsum(self.documents["ids"])))

    def _read(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids `start` to `stop` of the file; reads only the blocks that hold them."""
        if start >= stop:
            return np.zeros(0, np.int64)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        data = self._read(int(self.starts[first]), int(self.starts[last + 1] - self.starts[first]))
        places = self.starts[first : last + 2] - self.starts[first]
        parts = [
            unpack_block(data[places[b - first] : places[b - first + 1]], min(BLOCK, self.count - b * BLOCK))
            for b in range(first, last + 1)
        ]
        return np.concatenate(parts)[start - first * BLOCK : stop - first * BLOCK]


class WordEncoder:
    """Encodes texts with a tokenizers file, asking the library once per distinct word.

    Texts are cut before every space that is followed by something else than white space. The
    vocabulary's pattern starts a new piece there too, so joined word ids are the text's ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary writes every byte as one letter.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}
        self.letters = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's bounds in it (one more bound than
        texts). Null counts as empty."""
        texts = pc.fill_null(texts, "")
        if pc.any(pc.match_substring_regex(texts, SPACE_BEFORE_GAP)).as_py():
            words = pa.array(map(WORD_START.split, texts.to_pylist()), pa.list_(pa.string()))
        else:
            words = pc.split_pattern(texts, " ")
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        words = words.flatten()
        # A text's first word has no space before it.
        is_first = np.zeros(len(words), bool)
        is_first[offsets[:-1]] = True
        later = words.filter(pa.array(~is_first)).dictionary_encode()
        distinct = later.dictionary.to_pylist()
        first = self.tokenizer.encode_batch_fast(words.filter(pa.array(is_first)).to_pylist(), add_special_tokens=False)
        if self.letters > CACHED_LETTERS:
            self.known.clear()
            self.letters = 0
        self._learn([word for word in distinct if word not in self.known])
        coded = [self.known[word] for word in distinct] + [np.array(f.ids, "<u4").tobytes() for f in first]
        order = np.empty(len(words), np.int64)
        order[~is_first], order[is_first] = later.indices.to_numpy(), len(distinct) + np.arange(len(first))
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        starts = (np.cumsum(sizes) - sizes)[order]
        ends = np.concatenate(([0], np.cumsum(sizes[order])))
        places = np.repeat(starts - ends[:-1], sizes[order]) + np.arange(ends[-1])
        return np.frombuffer(b"".join(coded), "<u4")[places].astype(np.int64), ends[offsets]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with the space before it, some at once, and cut their ids by bytes."""
        if not words:
            return
        texts = [" " + " ".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(c.ids, "<u4") for c in coded])
        ends = np.cumsum(np.fromiter((len(word.encode()) + 1 for word in words), np.int64, len(words)))
        cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()
        packed = ids.tobytes()
        self.known.update(zip(words, (packed[a:b] for a, b in zip([0, *cuts], cuts))))
        self.letters += sum(map(len, texts))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_tokenizer(docs: DataFrame, path: str) -> Broadcast:
    """Send a tokenizers JSON file to the tasks; its size is that of the vocabulary."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def write_token_files(
    docs: DataFrame, tokenizer: Broadcast, folder: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text and write token files to `folder` (a path or address that Arrow
    can open from every task).

    Documents are range-partitioned and sorted by id, nulls first, so files in `part` order
    hold ascending ids. Null and empty texts have the end id only. Returns one row per file:
    part, path, bytes, ids, start (ids of all earlier files). A retried task writes a new file,
    and only files in the returned table count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for block in text_blocks(batches, "text", TEXT_AT_ONCE):
            if writer is None:
                part = block.column("part")[0].as_py()
                files, base = file_system(folder)
                files.create_dir(base, recursive=True)
                path = f"{base}/{part:06d}-{uuid.uuid4().hex}.tokens"
                stream = files.open_output_stream(path)
                writer = TokenFileWriter(stream)
                encoder = _encoder(tokenizer.value)
            ids, bounds = encoder.encode(block.column("text"))
            for key, start, stop in zip(block.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                writer.add(_stored_id(key), np.append(ids[start:stop], END_ID))
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict({
                "part": [part], "path": [f"{folder}/{os.path.basename(path)}"],
                "bytes": [files.get_file_info(path).size], "ids": [writer.count],
            })

    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", "text", F.spark_partition_id().cast("long").alias("part"))
    )
    files = materialize(ordered.mapInArrow(write, "part long, path string, bytes long, ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _stored_id(doc_id: int | None) -> int:
    return NULL_ID if doc_id is None else doc_id


def read_token_files(files: DataFrame) -> DataFrame:
    """Read every document back: doc_id, start (ids of all documents before it) and token_ids,
    packed as little-endian unsigned 32-bit integers with the end id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["path"])
                with system.open_input_file(path) as stream:
                    yield from _document_batches(TokenFile(stream, row["bytes"]), row["start"])

    return files.repartition(files.count() or 1).mapInArrow(read, "doc_id long, start long, token_ids binary")


def _document_batches(file: TokenFile, offset: int) -> Iterator[pa.RecordBatch]:
    first = 0
    while first < len(file.documents):
        stop = max(int(np.searchsorted(file.bounds, file.bounds[first] + 1024 * BLOCK, side="right")) - 1, first + 1)
        ids = file.ids(int(file.bounds[first]), int(file.bounds[stop])).astype("<u4")
        bounds = file.bounds[first : stop + 1] - file.bounds[first]
        keys = file.documents["doc_id"][first:stop]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(keys, mask=keys == NULL_ID),
            "start": pa.array(file.bounds[first:stop] + offset),
            "token_ids": pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
        })
        first = stop
