"""Language names on held-out rows of made-up languages, and on odd texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import language

SCHEMA = "doc_id bigint, text string, lang string, language string, share double"
SYLLABLES = {"aa": ["ka", "to", "mi", "re", "su"], "bb": ["ör", "schl", "ung", "to", "ein"], "cc": ["же", "ко", "ла", "на"]}


@pytest.fixture(scope="module")
def rows():
    r = random.Random(2)

    def text(lang):
        return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(r.randint(2, 40)))

    made = [(i, text(lang), lang, "x", 0.5) for i in range(900) for lang in [r.choice(["aa", "aa", "aa", "bb", "cc"])]]
    return [*made, (None, "toka", None, None, None), (7, None, "aa", "", 0.0), (5000, "12 ... 34", "bb", "", 0.0),
            (5001, "", "aa", "", 0.0), (5002, "tomikasu " * 50_000, "aa", "", 0.0), *[made[3]] * 200]


def test_held_out_documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    model = language.fit_languages(docs, F.col("doc_id") % 4 != 2, most=500)
    named = language.name_languages(docs, model)
    assert named.columns == docs.columns
    got = named.withColumn("pred", F.col("language.lang_pred")).withColumn("score", F.col("language.score")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id % 4 == 2 and r.doc_id < 5000]
    right = [r.pred == r.lang for r in held_out]
    assert np.mean(right) > 0.97 and abs(np.mean([r.score for r in held_out]) - np.mean(right)) < 0.05
    odd = {r.doc_id: (r.pred, r.score) for r in got if (r.doc_id or 0) >= 5000 or r.text is None}
    assert odd[7] == odd[5000] == odd[5001] == ("und", 0.0) and odd[5002][0] == "aa"
    again = language.fit_languages(docs.repartition(5), F.col("doc_id") % 4 != 2, most=500)
    assert (again.weights == model.weights).all() and (model.weights == 0).mean() > 0.5


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some words", None, "", 0.0), (2, None, "aa", "", 0.0)], SCHEMA)
    assert language.fit_languages(docs) is None
    assert {tuple(r.language) for r in language.name_languages(docs, None).collect()} == {("und", 0.0)}
    empty = docs.where("false")
    assert language.fit_languages(empty) is None and language.name_languages(empty, None).collect() == []


def test_long_texts_are_counted_in_pieces(monkeypatch):
    letters = language.letter_table()
    text = "Ein längerer Satz, 3 mal: " * 40
    whole = language.gram_counts(text, letters)
    monkeypatch.setattr(language, "_PIECE", 50)
    assert (language.gram_counts(text, letters) == whole).all()


def test_temperature_makes_scores_hold():
    r = np.random.default_rng(3)
    scores = r.normal(size=(4000, 3))
    labels = np.array([r.choice(3, p=p) for p in language.softmax(scores)])
    assert abs(language.best_temperature(scores * 5, labels, np.ones(4000)) - 5) < 0.5
