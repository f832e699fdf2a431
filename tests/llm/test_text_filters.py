"""Quality scores, repeated lines and benchmark overlaps on small made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

from dealflow.llm import decontaminate, lines, quality


def test_every_two_changed_words_leave_a_mask_unharmed():
    for a, b in combinations(range(decontaminate.WORDS), 2):
        assert any(mask[a] == mask[b] == "0" for mask in decontaminate.MASKS)


def test_passages_with_changed_words_are_found(spark):
    item = [f"q{i}" for i in range(20)]
    changed = item[3:16]
    changed[2] = changed[9] = "other"
    other = [f"d{i}" for i in range(60)]
    docs = spark.createDataFrame(
        [(1, " ".join(other + changed + other)), (2, " ".join(other)), (3, None), (None, " ".join(item).upper()),
         (4, " ".join(item[:12])), (5, "a, b c. d e f")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "A b c d e"), (9, "d1 d2"), (None, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.end_word, r.agreeing_words)
           for r in decontaminate.find_overlaps(docs, benchmark).collect()}
    assert got == {(1, 7, 60, 73, 11), (None, 7, 0, 20, 20), (5, 8, 0, 5, 5)}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4, None}
    assert decontaminate.find_overlaps(docs, benchmark.limit(0)).count() == 0


def test_short_items_with_changed_words_and_without_spaces_are_found(spark):
    def changed(words, *places):
        return ["other" if i in places else word for i, word in enumerate(words)]

    sizes = range(decontaminate.LEAST_WORDS, decontaminate.WORDS)
    items = {size: [f"s{size}w{i}" for i in range(size)] for size in sizes}
    rows, want = [(1000, "请问中华人民共和国的首都是哪里呢"), (1001, "今天天气很好")], {(1000, 99)}
    for size, words in items.items():
        for a, b in combinations(range(size), 2):
            rows.append((len(rows), " ".join(["x", *changed(words, a, b), "y"])))
            if size >= 10:
                want.add((rows[-1][0], size))
        for a in range(size):
            rows.append((len(rows), " ".join(["x", *changed(words, a), "y"])))
            want.add((rows[-1][0], size))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(
        [(size, " ".join(words)) for size, words in items.items()] + [(99, "中华人民共和国的首都在哪里？")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_overlaps(docs, benchmark).collect()} == want


def test_overlaps_equal_comparing_every_place(spark):
    rng = random.Random(4)
    items = {i: rng.choices("abcdefgh", k=rng.randint(1, 16)) for i in range(40)}
    texts = {i: rng.choices("abcdefgh", k=rng.randint(0, 60)) for i in range(60)}
    for i in range(0, 60, 2):
        texts[i][5:5] = [w if rng.random() < 0.7 else "x" for w in items[i % 40]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")

    def overlap(words, item, agreement):
        size = min(13, len(item))
        least = agreement * size if size >= 5 else size
        return any(
            sum(a == b for a, b in zip(words[i : i + size], item[j : j + size])) >= least
            for i in range(len(words) - size + 1) for j in range(len(item) - size + 1)
        )

    for agreement in (0.6, 0.8, 1.0):
        want = {(d, i, len(item)) for d, words in texts.items() for i, item in items.items() if overlap(words, item, agreement)}
        found = decontaminate.find_overlaps(docs, benchmark, agreement=agreement, least_words=1)
        assert {(r.doc_id, r.item_id, r.item_words) for r in found.collect()} == want


def test_later_runs_of_lines_go(spark):
    long, short = " ".join(f"l{i}" for i in range(12)), "four words are here"
    docs = spark.createDataFrame(
        [(2, f"{long}\nown\n{short}"), (1, f"first\n{long}"), (3, f"{short}\n{short}\n{short}\n{short}\n{short}\n{short}"),
         (4, short), (5, None), (6, ""), (7, f"x\n {long} \ny"), (7, f"x\n {long} \ny")], "doc_id long, text string")
    got = sorted((r.doc_id, r.text, r.removed_lines) for r in lines.drop_repeated_lines(docs).where("text is not null").collect())
    assert got == [(1, f"first\n{long}", 0), (2, f"own\n{short}", 1), (3, "", 6),
                   (4, "", 1), (6, "", 0), (7, "x\ny", 1), (7, "x\ny", 1)]
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_single_repeated_lines_go_and_trivial_ones_stay(spark):
    chinese, list_of_words = "今天天气很好", "\n".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame(
        [(1, f"one\nread it all\n\n---\n{chinese}\nnext page"), (2, f"two\nread it all\nb\n\nc\n---\nd\n{chinese}\ne\nnext page"),
         (3, list_of_words), (4, f"f\n{list_of_words}\ng")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got[2] == "two\nb\n\nc\n---\nd\ne\nnext page"
    assert got[4] == "f\ng"


def test_quality_recognises_held_out_texts_and_shrinks_small_sites(spark):
    rng = random.Random(8)
    fine, poor = [f"fine{c}" for c in "abcdefgh"], [f"poor{c}" for c in "abcdefgh"]
    rows = [(i, " ".join(rng.choices(fine if i % 3 else poor, k=12)), "big" if i > 3 else None, "x", bool(i % 3))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean")
    model = quality.fit_classifier(docs.where("doc_id < 200"), "text", "good")
    scored = quality.score_quality(docs, model).collect()
    held = [r for r in scored if r.doc_id >= 200]
    assert sum(r.keep == bool(r.doc_id % 3) for r in held) >= 0.95 * len(held)
    assert all(0 < r.section_rate < 1 and 0 <= r.quality <= 1 for r in scored)
    assert quality.score_quality(docs.limit(0), model).count() == 0
    assert quality.fit_classifier(docs.limit(0), "text", "good").bias == 0
