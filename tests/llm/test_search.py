"""Top-k search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from dealflow.llm import search


def brute_force(rows: list[tuple], k: int) -> dict[int, list[tuple]]:
    docs = [(i, Counter(re.findall(r"[^\W_]+", (t or "").lower()))) for i, t in rows if i is not None]
    mean = sum(c.total() for _, c in docs) / len(docs)
    df = Counter(w for _, c in docs for w in c)
    idf = {w: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    out = {}
    for query, asked in docs:
        if query % 20 == 0:
            scores = [(-sum(n * idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
                            for w, n in asked.items() if w in c), i) for i, c in docs]
            out[query] = [(i, round(-s, 6)) for s, i in sorted((round(s, 9), i) for s, i in scores) if s < 0][:k]
    return {q: found for q, found in out.items() if found}


def test_results_equal_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "POSTINGS_PER_SHARD", 2_000)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    odds = [1 / (i + 1) for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, odds, k=rng.randint(1, 60)))) for i in range(1, 400)]
    rows += [(None, "w1 w2"), (400, None), (420, "!"), (440, rows[19][1]), (441, rows[19][1])]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    got: dict[int, list] = {}
    for r in search.top_k(docs, F.col("doc_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, round(r.score, 6)))
    assert got == brute_force(rows, 5)
    assert search.top_k(docs.limit(0), F.lit(True)).count() == 0


def test_few_long_texts_leave_shards_empty(spark, monkeypatch):
    monkeypatch.setattr(search, "POSTINGS_PER_SHARD", 100)
    rows = [(20, " ".join(f"w{i}" for i in range(2_000))), (21, "w5 w6")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, round(r.score, 6)) for r in search.top_k(docs, F.col("doc_id") % 20 == 0, 5).orderBy("rank").collect()]
    assert got == brute_force(rows, 5)[20]
