"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from dealflow.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    lower = {c: c + 32 for c in range(65, 91)}
    return TERM.findall((text or "").translate(lower))


def brute_force(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    number, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for doc_id, c in counted:
            m = 100 - 50 + 50 * c.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 20 * m)) for w in wanted if w in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize(("best", "text_bytes"), [(1, 1 << 20), (7, 400), (50, 1 << 20)])
def test_ranks_equal_scoring_all(spark, monkeypatch, best, text_bytes):
    monkeypatch.setattr(ranking, "ITEM_BYTES", text_bytes)
    monkeypatch.setattr(ranking, "ITEMS_AT_ONCE", 9)
    monkeypatch.setattr(ranking, "FIRST_SHARE", 3)
    monkeypatch.setattr(ranking, "CELLS", 20_000)
    rng = random.Random(8)
    words = ["É", "é", "A1", "a1", "日本語", "x" * 90] + [f"w{i}" for i in range(300)]
    odds = [1 / (i + 3) for i in range(len(words))]
    def text(most: int) -> str:
        return rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, odds, k=rng.randint(1, most)))
    rows = [(i, text(60)) for i in range(1, 900)]
    rows += [(None, "w1 w2"), (900, None), (901, "!?"), (902, rows[5][1]), (903, rows[5][1]), (5, "w4 w9"), (904, "w1 " * 3000)]
    items = [(i, text(25)) for i in range(20)] + [(20, None), (21, ""), (None, "w7"), (3, "w8 w200"), (4, "w5"), (4, "w5"), (22, "unheard")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    got = [tuple(r) for r in ranking.rank_documents(docs, asked, best).collect()]
    assert sorted(got, key=str) == brute_force(rows, items, best)
    assert ranking.rank_documents(docs.limit(0), asked).count() == 0
    assert ranking.rank_documents(docs, asked.limit(0)).count() == 0
