"""Held-out accuracy of the toxicity and quality models, on made-up texts."""

import random

import numpy as np
import pyarrow as pa

from barlytics.llm import quality_classifier as qc
from barlytics.llm import toxicity as tx
from tests.llm.texts import prose


def test_toxic_texts_score_higher():
    # Made-up insults: any words do that only toxic texts have.
    rng, insults = random.Random(2), ["grumbleface", "snotwomble", "dunderclod", "wafflehead"]
    common = prose(rng, 300)
    texts, toxic = [], np.array([k % 5 == 0 for k in range(900)], int)
    for bad in toxic:
        words = rng.choices(common, k=rng.randint(40, 300))
        for at in rng.sample(range(len(words)), len(words) // 20 if bad else 0):
            words[at] = rng.choice(insults)
        texts.append(" ".join(words))
    model = tx.trained(pa.array(texts[:600]), toxic[:600])
    total = tx.ToxicityScorer(model.ordinary, model.toxic).features(pa.array(texts[600:])) @ model.weights
    assert ((total > 0) == toxic[600:]).mean() > 0.97


def test_toxic_words_of_many_forms_are_learnt():
    # Made-up insults of a small language: one stem, and hardly a form twice.
    rng = random.Random(6)
    common = prose(rng, 300)
    texts, toxic = [], np.array([k % 11 == 0 for k in range(1_200)], int)
    for bad in toxic:
        words = rng.choices(common, k=rng.randint(40, 300))
        for at in rng.sample(range(len(words)), len(words) // 10 if bad else 0):
            words[at] = "grumblefack" + "".join(rng.choices("klmnopqrst", k=5))
        texts.append(" ".join(words))
    model = tx.trained(pa.array(texts[:800]), toxic[:800])
    total = tx.ToxicityScorer(model.ordinary, model.toxic).features(pa.array(texts[800:])) @ model.weights
    assert (total > 0)[toxic[800:] == 1].mean() > 0.95
    assert (total > 0)[toxic[800:] == 0].mean() < 0.02


def test_toxicity_of_odd_rows(spark):
    model = tx.trained(pa.array(["a b c"] * 8 + [""] * 2), np.array([0, 1] * 5))
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "x"), (3, "word " * 50_000, "x"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = tx.scored(docs, model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1
    assert tx.scored(docs.limit(0), model).collect() == []


def test_grades_keep_their_order():
    rng = random.Random(4)
    common, texts, grades = prose(rng, 200), [], np.array([k % 4 for k in range(800)])
    for grade in grades:
        words = rng.choices(common, k=rng.randint(60, 200))
        texts.append(" ".join(w + "##" if rng.random() < 0.2 * (3 - grade) else w for w in words))
    model = qc.trained(pa.array(texts[:500]), grades[:500])
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    above = model.above(pa.array(texts[500:]))
    assert (np.diff(above, axis=1) < 0).all()
    assert abs(above.sum(1) - grades[500:]).mean() < 0.5
    assert ((above[:, 0] >= 0.5) == (grades[500:] > 0)).mean() > 0.95


def test_grades_of_odd_rows(spark):
    model = qc.trained(pa.array(["good text"] * 5 + ["b@d"] * 5), np.repeat([1, 0], 5))
    rows = [(1, None, 1), (2, "", 2), (3, "good text", 3), (3, "good text", 3), (None, "good text " * 40_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept long")
    assert qc.graded(docs, model).count() == 5
    assert qc.accepted(docs, model).columns == docs.columns
    assert qc.accepted(docs.limit(0), model).collect() == []
    nothing = qc.trained(pa.array([], pa.string()), np.array([], int))
    assert qc.accepted(docs, nothing).count() == 5
