"""Languages of held-out texts, of odd texts and of tables without labels.  The texts are made up."""

from __future__ import annotations

import random

import numpy as np

from reviewhouse.llm import language

SYLLABLES = {"aa": "the ing tion and er".split(), "bb": "der ung schen über ich".split(), "cc": "ción de los que ñar".split()}


def sentence(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 40)))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang := rng.choice(["aa", "bb", "cc"])), lang) for i in range(900)]
    train = spark.createDataFrame([*rows[:600], (-1, None, "aa"), (-2, "...", "zz"), (-3, "the", None)], "n int, text string, lang string")
    model = language.fit(train)
    assert model.languages == ["aa", "bb", "cc"]
    odd = [(1000, None, ""), (1001, "", ""), (1002, "123 ... !", ""), (1003, "the the" * 50_000, ""), (1004, "the", "")]
    test = spark.createDataFrame([*rows[600:], *odd], "n int, text string, lang_pred string")
    out = {r.n: r for r in language.predict(test, model).collect()}
    assert np.mean([out[n].lang_pred == lang for n, _, lang in rows[600:]]) > 0.98
    assert all(0 <= r.score <= 1 for r in out.values())
    assert [out[n].lang_pred for n in range(1000, 1005)] == ["und", "und", "und", "aa", "aa"]
    assert out[1000].score == 0 and out[1000].ambiguous and not out[1003].ambiguous


def test_without_labels_or_with_one_language(spark):
    df = spark.createDataFrame([("the", None), ("a b", None)], "text string, lang string")
    assert {r.lang_pred for r in language.predict(df, language.fit(df)).collect()} == {"und"}
    one = spark.createDataFrame([("the", "aa"), ("1", "aa")], "text string, lang string")
    assert sorted(r.lang_pred for r in language.predict(one, language.fit(one)).collect()) == ["aa", "und"]


def test_codewords_are_apart():
    for n in (2, 3, 4, 6, 20, 90):
        code = language.codewords(n)
        apart = (code.shape[1] - code @ code.T) / 2 + np.eye(n) * 99
        assert apart.min() >= (1 if n < 3 else 2)


def test_languages_of_one_repeated_text_are_learnt(spark):
    rows = [(0, "ett två tre fyra", "sv")] * 3000 + [(i, f"one two three {i}", "en") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df, per_language=1)
    assert model.languages == ["en", "sv"]
    long = spark.createDataFrame([("ett två tre fyra " * 200_000,), ("one two three",), ("one two three",)], "text string")
    assert [r.lang_pred for r in language.predict(long.coalesce(1), model).collect()] == ["sv", "en", "en"]
    assert language.predict(long.limit(0), model).count() == 0
