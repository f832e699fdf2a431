"""Language profiles: held-out accuracy, and rows without usable text."""

from __future__ import annotations

import random

from dealflow.llm import language

# Made-up words in the manner of three languages.
WORDS = {
    "en": "the and that with from this have which their would there about other".split(),
    "de": "und der die nicht für über schön große wird durch können zwischen straße".split(),
    "es": "que los una para está más también niño según donde desde hasta señor".split(),
}


def made_up_docs(spark, count: int):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(3, 40))), lang)
            for i in range(count) for lang in [rng.choice(sorted(WORDS))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_texts_are_recognised(spark):
    docs = made_up_docs(spark, 400)
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    assert list(profiles) == ["de", "en", "es"]
    rows = language.with_language(docs.where(language.held_out()), profiles).collect()
    assert len(rows) > 50
    assert all(0 < r.language.score <= 1 for r in rows)
    assert sum(r.language.lang == r.lang for r in rows) >= 0.98 * len(rows)


def test_rows_without_letters_are_undetermined(spark):
    profiles = language.learn_profiles(made_up_docs(spark, 60))
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "12 + 3!", None), (None, "the other", None), (4, "z", "x"), (4, "z", "x")],
        "doc_id long, text string, score string")
    rows = language.with_language(docs, profiles).collect()
    assert {r.doc_id for r in rows if r.language.lang == "und"} == {1, 2, 3}
    assert {r.language.score for r in rows if r.language.lang == "und"} == {0.0}


def test_no_labels_means_no_prediction(spark):
    docs = made_up_docs(spark, 5)
    profiles = language.learn_profiles(docs.limit(0))
    assert profiles == {}
    assert {r.language.lang for r in language.with_language(docs, profiles).collect()} == {"und"}


def test_repeated_texts_do_not_crowd_out_a_language(spark):
    rows = [(" ".join(words), lang) for lang, words in WORDS.items() for _ in range(2000)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert list(language.learn_profiles(docs, texts_per_language=20)) == ["de", "en", "es"]


def test_a_filter_on_the_language_predicts_once(spark):
    docs = made_up_docs(spark, 60)
    found = language.with_language(docs, language.learn_profiles(docs)).where("language.lang <> 'und'")
    plan = found.select("doc_id", "language.lang", "language.score")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
