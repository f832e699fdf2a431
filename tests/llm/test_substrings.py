"""Repeated passages against a dictionary of all 50-byte strings."""

from __future__ import annotations

import random

import pytest

from dealflow.llm import substrings


def brute_force(rows: list[tuple]) -> list[tuple]:
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if doc_id is not None:
                first[data[i : i + 50]] = min(doc_id, first.get(data[i : i + 50], doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if doc_id is not None and first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("frequent", [10, 1_000_000])
def test_passages_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(substrings, "SUFFIXES_PER_GROUP", 5_000)
    monkeypatch.setattr(substrings, "FREQUENT", frequent)
    monkeypatch.setattr(substrings, "COUNTED_SHARE", 1)
    rng = random.Random(4)
    text = "".join(rng.choices("abcdé \n", k=3000))
    rows = [(None, text), (1, None), (2, ""), (3, text[:50]), (4, text[:49]), (5, "a" * 300), (6, "a" * 70), (6, "a" * 70)]
    for doc_id in range(10, 60):
        parts = [text[s : s + rng.randint(20, 200)] for s in rng.choices(range(2900), k=rng.randint(0, 4))]
        fresh = ["".join(rng.choices("abcdé \n", k=rng.randint(0, 90))) for _ in range(3)]
        rows.append((doc_id, "".join(rng.sample(parts + fresh, len(parts + fresh)))))
    rows.append((20, "another text under a used id " + text[100:400]))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, tag int").repartition(4)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in substrings.drop_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == brute_force(rows)
    assert substrings.drop_repeated_passages(docs.limit(0)).count() == 0


def test_single_passages(spark):
    """Tables whose groups hold one piece of text each, or one in all."""
    for texts in (["x" * 50], ["0123456789" * 5, "abcdefghij" * 5], ["0123456789" * 5] * 2):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: bytes(r.kept).decode() for r in substrings.drop_repeated_passages(docs).collect()}
        assert got == {i: "" if t in texts[:i] else t for i, t in enumerate(texts)}


@pytest.mark.parametrize(("ids", "tags"), [([1, 2, 3, None, None], 1), ([1, 2, 2, None, None], 5)])
def test_only_repeated_ids_need_tags(spark, monkeypatch, ids, tags):
    seen = []
    find = substrings.later_passages
    monkeypatch.setattr(substrings, "later_passages", lambda docs: seen.append(docs) or find(docs))
    rows = [(doc_id, f"{n} " + "the same words in every text " * 2) for n, doc_id in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.drop_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == brute_force(rows)
    assert seen[0].select("tag").distinct().count() == tags
