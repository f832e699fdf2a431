"""Byte-level BPE encoding and decoding with numpy matrices.

A text is split by the vocabulary's pattern and every piece is encoded by itself. Pieces of
similar length form one padded matrix of token ids. In every round each row merges its
leftmost pair of lowest rank, found by a hashed lookup of all pairs, and closes the gap; rows
without a known pair are done.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import text_blocks

# Contractions, then words, numbers and symbols with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
MATRIX_CELLS = 1 << 18
LONGEST_ROW = 2048
CACHED_PIECES = 100_000
TEXT_AT_ONCE = 1 << 20


class PairTable:
    """Open-addressing hash table of id pairs, at most a quarter full."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self.bits = max(int(len(keys) * 4).bit_length(), 4)
        self.keys = np.full(1 << self.bits, np.uint64(2**64 - 1))
        self.ranks = np.full(1 << self.bits, NO_RANK)
        slots, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[slots] == np.uint64(2**64 - 1)
            first = np.zeros(len(keys), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            put = free & first
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], ranks[put]
            keys, ranks = keys[~put], ranks[~put]
            slots = (slots[~put] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of every merged pair of ids, or NO_RANK; negative ids are padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint32)
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NO_RANK)
        for _ in range(self.probes - 1):
            open_cells = np.flatnonzero((found == NO_RANK) & (self.keys[slots] != np.uint64(2**64 - 1)))
            if not len(open_cells):
                break
            slots = (slots + 1) & ((1 << self.bits) - 1)
            here = slots[open_cells]
            found[open_cells] = np.where(self.keys[here] == keys[open_cells], self.ranks[here], NO_RANK)
        return np.where((left < 0) | (right < 0), NO_RANK, found)


class Vocabulary:
    """Token ranks as lookup tables: bytes to id, id to bytes, and id pair to merged id."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.encoded: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> PairTable:
        """Rank of every pair of tokens that join to a token; only encoding needs it."""
        merges = {
            (self.ids[token[:cut]] << 32) | self.ids[token[cut:]]: rank
            for token, rank in self.ids.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ids and token[cut:] in self.ids
        }
        return PairTable(np.fromiter(merges, np.uint64), np.fromiter(merges.values(), np.int32))

    def merge_matrix(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of pieces of similar length."""
        width = max(map(len, pieces))
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
        ids = self.byte_ids[padded].reshape(len(pieces), width)
        lengths = np.array([len(p) for p in pieces])
        ids[np.arange(width) >= lengths[:, None]] = -1
        done: list[np.ndarray] = [ids[:0]] * len(pieces)
        rows = np.arange(len(pieces))
        ranks = self.pairs.ranks_of(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width - 1)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            merging = best != NO_RANK
            for i in np.flatnonzero(~merging):
                done[rows[i]] = ids[i][ids[i] >= 0]
            rows, ids, ranks, at, best = (x[merging] for x in (rows, ids, ranks, at, best))
            if not len(rows):
                break
            line = np.arange(len(rows))
            ids[line, at] = best
            keep = np.arange(ids.shape[1]) != (at + 1)[:, None]
            ids = ids[keep].reshape(len(rows), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), -1)
            for place in (at - 1, at):
                inside = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
                spot = place[inside]
                ranks[inside, spot] = self.pairs.ranks_of(ids[inside, spot], ids[inside, spot + 1])
        return done

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, with the pairs kept in a heap."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.ranks_of(ids[:-1], ids[1:]).tolist()
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank != NO_RANK]
        heapq.heapify(heap)
        ranks.append(int(NO_RANK))
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank or ids[i] < 0:
                continue
            gone = after[i]
            ids[i], ids[gone] = rank, -1
            after[i] = after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j < 0:
                    continue
                ranks[j] = int(NO_RANK)
                if after[j] < len(ids):
                    token = self.ids.get(self.tokens[ids[j]] + self.tokens[ids[after[j]]])
                    if token is not None:
                        ranks[j] = token
                        heapq.heappush(heap, (token, j))
        return np.array([i for i in ids if i >= 0], np.int32)

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces not seen yet, in matrices of bounded size and similar row length."""
        raw = {p: p.encode() for p in pieces}
        waiting = []
        for piece, data in raw.items():
            if data in self.ids:
                self.encoded[piece] = self.ids[data].to_bytes(4, "little")
            elif len(data) > LONGEST_ROW:
                self.encoded[piece] = self.merge_long(data).astype("<u4").tobytes()
            else:
                waiting.append(piece)
        waiting.sort(key=lambda p: len(raw[p]))
        start = 0
        while start < len(waiting):
            width = max(len(raw[waiting[start]]) * 5 // 4, 8)
            stop = start + 1
            most = start + MATRIX_CELLS // width
            while stop < min(len(waiting), most) and len(raw[waiting[stop]]) <= width:
                stop += 1
            group = waiting[start:stop]
            for piece, ids in zip(group, self.merge_matrix([raw[p] for p in group])):
                self.encoded[piece] = ids.astype("<u4").tobytes()
            start = stop

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        start = 0
        while start < len(texts):
            size, stop = 0, start
            while stop < len(texts) and (stop == start or size < TEXT_AT_ONCE):
                size += len(texts[stop] or "")
                stop += 1
            split = [_splitter().findall(t or "") for t in texts[start:stop]]
            if len(self.encoded) > CACHED_PIECES:
                self.encoded.clear()
            self._learn({p for pieces in split for p in pieces if p not in self.encoded})
            out.extend(b"".join(map(self.encoded.__getitem__, pieces)) for pieces in split)
            start = stop
        return out

    def decode(self, ids: bytes | None) -> bytes:
        """The text's bytes, from ids as `encode` returns them."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


def read_ranks(docs: DataFrame, path: str) -> Broadcast:
    """Send a vocabulary file (one line per token: base64 text and rank) to the tasks.

    Its size is that of the vocabulary, whatever the size of the corpus.
    """
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks: Broadcast, text: str = "text", output: str = "tokens") -> DataFrame:
    """Add the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    Text that looks like a special token is ordinary text. Null and empty texts give no ids.
    """

    # The vocabulary and the pieces it remembers live as long as one partition, so that a worker
    # that Spark keeps for other work doesn't hold them.
    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(ranks.value)
        for texts in batches:
            blocks = text_blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
            parts = [pa.array(vocabulary.encode(b.column(0).to_pylist()), pa.binary()) for b in blocks]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    # Otherwise Spark would encode anew for every later column that uses the ids.
    return docs.withColumn(output, encoded.asNondeterministic()(F.col(text)))


def decode(docs: DataFrame, ranks: Broadcast, tokens: str = "tokens", output: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(ranks.value)
        for ids in batches:
            yield pa.array([vocabulary.decode(i.as_py()) for i in ids], pa.binary())

    return docs.withColumn(output, decoded(F.col(tokens)))
