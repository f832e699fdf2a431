"""Passages that occur more than once, against a count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from dealflow.llm import repeats
from dealflow.llm.fmindex import FMIndex


def brute_force(rows: list[tuple]) -> list[tuple]:
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    counts = Counter(tuple(words[i : i + 35]) for words in texts for i in range(len(words) - 34))
    out = []
    for (doc_id, _), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - 34):
            if counts[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("frequent", [5, 1_000_000])
def test_removed_windows_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "WORDS_PER_SHARD", 2_000)
    rng = random.Random(5)
    words = ["a", "é", "the", "x" * 70, "abcdefgh", "\x1c", "日本"] + [f"w{i}" for i in range(200)]
    source = rng.choices(words, k=2000)
    line = " ".join(source[:35])
    rows = [(None, line), (None, None), (1, ""), (2, " \n"), (3, line), (4, " ".join(source[:34])), (5, "a " * 90),
            (6, "a b " * 18), (7, "q r s " * 40), (8, line + " " + line), (8, line), (8, line)]
    for doc_id in range(10, 70):
        text = []
        for _ in range(rng.randint(0, 4)):
            start = rng.choice([100, 110, rng.randrange(1900)])
            text += source[start : start + rng.randint(10, 90)] + rng.choices(words, k=rng.randint(0, 40))
        rows.append((doc_id, rng.choice([" ", "\n", " \t "]).join(text)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int").repartition(4)
    got = [tuple(r) for r in repeats.drop_repeats(docs).collect()]
    assert sorted(got, key=str) == brute_force(rows)
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_a_piece_that_a_text_repeats_is_joined_once(spark):
    loop = " ".join(["a b"] * 18)
    found = spark.createDataFrame(
        [(row, first, 1, loop) for row in range(3) for first in range(0, 80, 2)],
        "row int, first long, seed long, content string",
    )
    got = sorted(repeats.count_windows(found).collect())
    assert [(r.row, sorted(r.ranges)) for r in got] == [
        (row, [first << 32 | (first + 36) for first in range(0, 80, 2)]) for row in range(3)
    ]


def test_longest_second_occurrence():
    rng = np.random.default_rng(0)
    for _ in range(50):
        texts = [rng.integers(1, rng.integers(2, 6), rng.integers(1, 40)) for _ in range(rng.integers(1, 8))]
        copies = rng.integers(1, 3, len(texts))
        symbols = np.concatenate([np.append(t, 0) for t in texts])
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = ends - [len(t) for t in texts]
        got = FMIndex(symbols, np.repeat(copies, ends - starts + 1)).matches(symbols, starts, ends, 2)
        strings = ["".join(map(chr, t)) for t in texts]
        for string, start in zip(strings, starts):
            for i in range(len(string)):
                longest = max(
                    size for size in range(len(string) - i + 1)
                    if not size or sum(n * sum(s.startswith(string[i : i + size], j) for j in range(len(s)))
                                       for s, n in zip(strings, copies)) > 1
                )
                assert got[start + i] == longest
