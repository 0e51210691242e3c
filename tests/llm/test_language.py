"""Language identification on languages made up for the test, from letters they share in part."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marginwatch.llm.language import Counter, add_words, predict_language
from marginwatch.llm import language

SYLLABLES = {"xa": ["ka", "to", "mi", "ren", "sol"], "xb": ["ko", "ta", "mu", "ner", "las"], "xc": ["жа", "по", "ри", "дом", "не"]}
SCHEMA = "doc_id long, text string, lang string, score string, words int"


def held_out():
    return F.col("doc_id") % 4 == 2


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def predicted(spark):
    rng = random.Random(11)
    rows = [(i, text(rng, lang, rng.randint(3, 60)), lang, "clash", 1) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=400))]
    rows += [(1002, None, "xa", None, 1), (1003, "", None, None, 1), (1004, "12 ½ ²! _", "xb", None, 1), (1005, "Жапо", None, None, 1), (1006, "кукукопори", None, None, 1), (None, "katomi", None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return rows, predict_language(docs.union(docs.where("doc_id = 7")), held_out()).collect()


def test_unseen_texts(predicted):
    rows, got = predicted
    lang = {r[0]: r[2] for r in rows[:400]}
    tested = [r for r in got if r["held_out"] and r["doc_id"] in lang]
    assert len(tested) > 80
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_odd_texts(predicted):
    rows, got = predicted
    assert len(got) == len(rows) + 1
    found = {r["doc_id"]: (r["lang_pred"], r["held_out"]) for r in got}
    assert [found[i][0] for i in (1002, 1003, 1004, 1005, 1006)] == ["und", "und", "und", "xc", "xc"]
    assert found[None] == ("xa", False)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "kato", None, None, 1), (2, "kato", "xa", None, 1)], SCHEMA)
    assert sorted(map(tuple, predict_language(docs, held_out()).collect())) == [(1, False, "und", 0.0), (2, True, "und", 0.0)]
    assert predict_language(docs.limit(0), held_out()).count() == 0


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(language, "STRETCH", 3)
    assert add_words(Counter(), "a bcd efghij a k") == {"a": 2, "bcd": 1, "efghij": 1, "k": 1}
