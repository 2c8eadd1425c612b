"""Toxicity by compression distance, on texts of made-up syllables with made-up marking words."""

import random

import numpy as np
import pytest

from sitescore.llm import toxicity

SYLLABLES = ["ba", "den", "fi", "gor", "hul", "ka", "lem", "mi", "nor", "pe", "ras", "tu", "vin", "zo"]
MARKING = ["qwexxish", "jyxxoff", "wyqqard"]


def _clean(rng: random.Random, n_words: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)]


def _toxic(rng: random.Random, n_words: int) -> list[str]:
    return [rng.choice(MARKING) if rng.random() < 0.08 else word for word in _clean(rng, n_words)]


@pytest.fixture(scope="module")
def learned(spark):
    """Documents 0 to 399, every fifth toxic, with their labels."""
    rng = random.Random(5)
    rows = [(i, " ".join(_toxic(rng, 120) if i % 5 == 0 else _clean(rng, rng.choice([30, 120, 3000])))) for i in range(400)]
    return rows, spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int")


def test_new_texts_and_passages_in_long_ones(spark, learned):
    rows, labels = learned
    rng = random.Random(6)
    long_text = _clean(rng, 20000)
    new = {
        1000: " ".join(_toxic(rng, 150)),
        1001: " ".join(_clean(rng, 150)),
        1002: " ".join(long_text),
        1003: " ".join(long_text[:9000] + _toxic(rng, 100) + long_text[9000:]),
        1004: None,
        1005: "",
        1006: "12 !! 34",
        1007: "ba" * 100000,
        1008: " ".join(_toxic(rng, 150)).upper(),
    }
    docs = spark.createDataFrame(rows + list(new.items()) + [(1001, new[1001])], "doc_id long, text string")
    docs = docs.selectExpr("*", "9 AS score", "'x' AS predicted", "2 AS toxic")
    scored = toxicity.score_toxicity(docs, labels).where("doc_id >= 1000").collect()
    assert len(scored) == len(new) + 1
    assert {r["doc_id"] for r in scored if r["predicted"]} == {1000, 1003, 1008}
    assert all(0 <= r["score"] <= 1 for r in scored)

    kept = toxicity.drop_toxic(docs, labels).where("doc_id >= 1000")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1001, 1001, 1002, 1004, 1005, 1006, 1007]


def test_each_dictionary_holds_what_marks_its_class(spark, learned):
    rows, _ = learned
    texts = [(text + " plainlyso" if i % 5 else text, int(i % 5 == 0)) for i, text in rows]
    ordinary, toxic = toxicity.train_dictionaries(spark.createDataFrame(texts, "text string, toxic int"))
    assert all(word.encode() in toxic and word.encode() not in ordinary for word in MARKING)
    assert b"plainlyso" in ordinary and b"plainlyso" not in toxic


def test_without_labelled_texts_nothing_is_toxic(spark, learned):
    rows, labels = learned
    docs = spark.createDataFrame(rows[:7], "doc_id long, text string")
    for known in (labels.where("toxic = 0"), labels.where("doc_id > 7"), labels.where("toxic = 0 OR doc_id > 7"), labels.limit(0)):
        assert {r["score"] for r in toxicity.score_toxicity(docs, known).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_strongest_run_equals_trying_every_run():
    rng = np.random.default_rng(7)
    for n in (1, 2, 15, 16, 17, 60):
        savings = rng.integers(-3, 6, n)
        sums = [np.maximum(savings[i : i + toxicity.RUN_WINDOWS], 0).sum() for i in range(n)]
        assert toxicity.strongest_run(savings) == max(sums)
