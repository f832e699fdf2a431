"""Runs of words that repeat with a period, such as looping output or copied table rows.

A run is a stretch of words with smallest period q that is at least four periods (and six words)
long and can't be extended. Periods of up to three words are found by comparing every word with
the ones after it. Longer ones are found at dyadic scales: at scale t, positions are selected by
the hashes of the t words from there on, so that equal surroundings select equal positions and
every stretch of t positions has one, except inside runs of much smaller periods, which are known
by then. Two neighbouring selected positions with the same 2t words after them propose their
distance as a period, and comparing words gives the ends of the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.llm.common import text_blocks
from dealflow.llm.substrings import runs as stretches
from dealflow.llm.words import Words, mixed

PERIODS = 4
LEAST_WORDS = 6
#: Scales start here; smaller periods are found by comparing all words.
FIRST_SCALE = 4
NONE = np.uint64(2**64 - 1)
FOUND = "runs array<struct<start long, length long, period long>>, collapsed string"


def short_periods(symbols: np.ndarray) -> np.ndarray:
    """(start, end, period) of stretches of four periods or more, for periods below the first scale."""
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, FIRST_SCALE):
        same = np.flatnonzero(symbols[:-period] == symbols[period:])
        heads, sizes = stretches(same)
        long = sizes >= (PERIODS - 1) * period
        start = same[heads[long]]
        found.append(np.stack([start, start + sizes[long] + period, np.full(len(start), period)], axis=1))
    return np.concatenate(found)


def selected(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions i where one of the ends of i..i+scale has the smallest hash of all between.

    `hashes` are those of the `scale` words from every position on; positions in `periodic`,
    where these words lie in a run of a small period, are left out.
    """
    if len(hashes) <= scale:
        return np.zeros(0, np.int64)
    hashes = np.where(periodic, NONE, np.minimum(hashes, NONE - np.uint64(1)))
    least, width = hashes, 1
    while width < scale + 1:
        step = min(width, scale + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return np.flatnonzero((least != NONE) & ((least == hashes[: len(least)]) | (least == hashes[scale:])))


def extended(symbols: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The longest stretch around `start`..`end` whose words equal those `period` later."""
    size = 4 * period
    while True:
        later = symbols[end + period : end + period + size]
        same = symbols[end : end + len(later)] == later
        if len(same) < size or not same.all():
            end += len(same) if same.all() else int(same.argmin())
            break
        end += size
    while start:
        low = max(start - size, 0)
        same = (symbols[low:start] == symbols[low + period : start + period])[::-1]
        if not same.all():
            return start - int(same.argmin()), end
        start = low
    return start, end


def periodic_runs(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs in the texts that `bounds` cuts `symbols` into.

    Rows are in order of start and period. Each text must end with a symbol of its own.
    """
    if len(symbols) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    found, scale = [short_periods(symbols)], 1
    origin, lengths = np.arange(len(symbols)), np.diff(bounds)
    text_length = np.repeat(lengths, lengths)
    hashes = mixed(symbols.astype(np.uint64))
    while True:
        # The hash of 2t words joins those of two neighbouring runs of t words.
        padded = np.concatenate((hashes[scale:], np.zeros(scale, np.uint64)))[: len(hashes)]
        longer = mixed(hashes * np.uint64(3) ^ padded)
        if scale >= FIRST_SCALE:
            runs = np.concatenate(found)
            known = runs[(runs[:, 2] * PERIODS <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
            steps = np.zeros(len(symbols) + 1, np.int32)
            np.add.at(steps, known[:, 0], 1)
            np.add.at(steps, known[:, 1] - scale + 1, -1)
            at = selected(hashes, scale, np.cumsum(steps)[origin] > 0)
            order = at[np.argsort(longer[at], kind="stable")]
            gaps = np.diff(order)
            pair = np.flatnonzero((np.diff(longer[order]) == 0) & (gaps >= scale) & (gaps < 2 * scale))
            found.append(_proven(symbols, origin[order[pair]], gaps[pair], 2 * scale))
        keep = text_length > PERIODS * 2 * scale
        if not keep.any():
            break
        origin, text_length, hashes, scale = origin[keep], text_length[keep], longer[keep], 2 * scale
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(LEAST_WORDS, PERIODS * runs[:, 2])]
    # A run also repeats with multiples of its period: the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _proven(symbols: np.ndarray, at: np.ndarray, periods: np.ndarray, width: int) -> np.ndarray:
    """Runs around positions whose next `width` words recur `periods` later."""
    order = np.lexsort((at, periods))
    at, periods = at[order], periods[order]
    heads = np.flatnonzero(np.concatenate(([True], (np.diff(at) > width) | (np.diff(periods) != 0)))[: len(at)])
    lasts = np.append(heads[1:], len(at))[: len(heads)] - 1
    out = []
    for start, end, period in zip(at[heads].tolist(), (at[lasts] + width).tolist(), periods[heads].tolist()):
        start, end = extended(symbols, start, end, period)
        if end - start >= (PERIODS - 1) * period:
            out.append((start, end + period, period))
    return np.array(out, np.int64).reshape(-1, 3)


def text_runs(texts: pa.Array) -> pa.StructArray:
    """The runs of every text, and its words without the repeats."""
    words = Words(texts)
    sizes = np.diff(words.bounds) + 1
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    codes = words.array().dictionary_encode().indices.to_numpy()
    symbols = np.empty(bounds[-1], np.int64)
    symbols[bounds[1:] - 1] = -1 - np.arange(len(texts))
    symbols[np.arange(len(owner)) + owner] = codes
    runs = periodic_runs(symbols, bounds)
    start, end, period = runs.T
    text = np.searchsorted(bounds, start, side="right") - 1
    steps = np.zeros(len(words.ends), np.int32)
    np.add.at(steps, start - text + period, 1)
    np.add.at(steps, end - text, -1)
    counts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(texts)))))
    found = pa.StructArray.from_arrays(
        [pa.array(start - bounds[text]), pa.array(end - start), pa.array(period)], ["start", "length", "period"]
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), found),
         words.only(np.cumsum(steps[:-1]) == 0).joined().cast(pa.string())],
        ["runs", "collapsed"],
    )


def with_runs(docs: DataFrame, text: str = "text", column: str = "periodic") -> DataFrame:
    """`docs` with a column of the periodic runs of each text, in place of any of that name.

    Its fields are `runs` (start, length and period in words, by start and then period) and
    `collapsed`: the words, joined by one space, with only the first period of every run. Words are
    separated by ASCII white space. Null and empty texts have no runs and collapse to an empty text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            yield block.drop_columns([column] if column in block.schema.names else []).append_column(
                column, text_runs(block.column(text))
            )

    return docs.mapInArrow(find, docs.drop(column).schema.add(column, StructType.fromDDL(FOUND)))


def strongest(runs: str) -> Column:
    """The run of a `runs` column with the most periods; the first such, then the shortest period.

    Null without runs. Exact for texts of up to 60 million words.
    """
    return F.array_min(F.transform(runs, lambda run: F.struct(
        (-run["length"] / run["period"]).alias("rank"), run["start"].alias("start"),
        run["period"].alias("period"), run["length"].alias("length"),
    )))
