"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from dealflow.llm import simhash
from dealflow.llm.common import linked_groups, local_groups


def brute_force_groups(prints: list[int], max_bits: int) -> list[int]:
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_fingerprint_of_one_shingle_is_its_hash():
    import xxhash

    assert simhash.shingle_fingerprint("A  b\tC\n", 4) == xxhash.xxh64_intdigest(b"a b c", 42)
    assert simhash.shingle_fingerprint("Ä b", 4) == xxhash.xxh64_intdigest("Ä b".encode(), 42)
    assert simhash.shingle_fingerprint(" \n", 4) == simhash.shingle_fingerprint(None, 4) == 0


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    prints = []
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            prints.append(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    index = {p: i for i, p in enumerate(signed)}
    rows = links.collect()
    root = local_groups(len(prints), np.array([index[r.a] for r in rows]), np.array([index[r.b] for r in rows]))
    assert root.tolist() == brute_force_groups(prints, 4)


def test_a_crowded_bucket_is_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_PER_GROUP", 20_000)
    prints = [(1 << a) | (1 << b) for a in range(20) for b in range(a)] + [7 << 40]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    rows = links.collect()
    index = {p: i for i, p in enumerate(prints)}
    root = local_groups(len(prints), np.array([index[r.a] for r in rows]), np.array([index[r.b] for r in rows]))
    assert root.tolist() == brute_force_groups(prints, 4)


def test_long_chain_becomes_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.root for r in linked_groups(links, "chain").collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_groups_of_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    changed = words[:200] + ["other"] + words[201:]
    rows = [
        (5, " ".join(words), "x"), (3, " ".join(words).upper(), "x"), (9, " ".join(changed), None),
        (7, None, "x"), (8, "", "x"), (8, "", "x"), (None, "alone in its group", "x"), (4, "short text", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    out = simhash.near_duplicates(docs)
    assert out.columns == ["doc_id", "fingerprint", "component_id"]
    got = sorted((r.doc_id or 0, r.component_id) for r in out.collect())
    near = 3 if (simhash.shingle_fingerprint(rows[0][1], 4) ^ simhash.shingle_fingerprint(rows[2][1], 4)).bit_count() <= 4 else 9
    assert got == [(0, None), (3, 3), (4, 4), (5, 3), (7, 7), (8, 7), (8, 7), (9, near)]
    kept = simhash.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({0, 3, 4, 7, near})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
