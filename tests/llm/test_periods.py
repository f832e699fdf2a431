"""Periodic runs against trying every period at every word."""

from __future__ import annotations

import random

import pyarrow as pa

from dealflow.llm import periods


def brute_force(words: list) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words: list, runs: list[tuple]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_words(rng: random.Random) -> list[str]:
    """Words with runs of many periods, runs inside runs, and small vocabularies."""
    words: list[str] = []
    letters = "abcdefgh"[: rng.randint(1, 8)]
    for _ in range(rng.randint(0, 4)):
        unit = rng.choices(letters, k=rng.randint(1, 70))
        if rng.random() < 0.4:
            unit = unit[: len(unit) // 6 + 1] * rng.randint(1, 7) + unit[:3]
        repeats = unit * rng.randint(1, 7)
        words += repeats[: len(repeats) - rng.randint(0, len(unit))] + rng.choices(letters, k=rng.randint(0, 9))
    return words


def test_runs_equal_brute_force():
    rng = random.Random(11)
    texts = [random_words(rng) for _ in range(1500)]
    for i in range(0, len(texts), 30):
        got = periods.text_runs(pa.array([" ".join(t) for t in texts[i : i + 30]])).to_pylist()
        for words, row in zip(texts[i : i + 30], got):
            runs = brute_force(words)
            assert [tuple(r.values()) for r in row["runs"]] == runs, words
            assert row["collapsed"] == collapse(words, runs)


def test_runs_of_a_table(spark):
    long = [f"w{i}" for i in range(5000)] * 5
    rows = [(None, "a " * 6), (1, None), (1, ""), (2, "\n \t"), (3, "x"), (4, "a\tb\n" * 4), (4, "a\tb\n" * 4), (5, " ".join(long))]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, runs string")
    out = periods.with_runs(docs)
    assert out.count() == len(rows) and periods.with_runs(docs.limit(0)).count() == 0
    got = {r.text: (r.periodic.collapsed, [tuple(x) for x in r.periodic.runs], r.best) for r in
           out.withColumn("best", periods.strongest("periodic.runs")).collect()}
    assert got["a " * 6][:2] == ("a", [(0, 6, 1)])
    assert got["a\tb\n" * 4][:2] == ("a b", [(0, 8, 2)]) and got["a\tb\n" * 4][2].length == 8
    assert got[None] == ("", [], None) and got["x"][:2] == ("x", [])
    assert got[" ".join(long)][:2] == (" ".join(long[:5000]), [(0, 25000, 5000)])
