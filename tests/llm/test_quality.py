"""The quality classifier on texts made up for the test, half of them shouted or stammered."""

import random

import numpy as np
import pytest

from lodestar.llm.quality import fit_quality, learn, score_quality, weigh_terms

SCHEMA = "doc_id bigint, text string, quality_score string, label__ int"


def _texts(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 8))) for _ in range(400)]
    out = []
    for i in range(n):
        own = rng.choices(words, k=rng.randint(20, 200))
        bad = i % 4 == 0
        if bad:
            own = [w.upper() + "!!" for w in own] if i % 8 else [w for w in own for _ in range(3)]
        out.append((i, " ".join(own), int(not bad)))
    return out


@pytest.fixture(scope="module")
def model(spark):
    rows = _texts(400, 1)
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t, _ in rows], SCHEMA)
    labels = [(i, q) for i, _, q in rows] + [(0, None), (None, 1), (10_000, 0), (3, 1)]
    return fit_quality(documents, spark.createDataFrame(labels, "doc_id bigint, quality int"))


def test_new_texts_are_judged(spark, model):
    rows = _texts(400, 2)
    found = score_quality(spark.createDataFrame([(i, t, "x", 1) for i, t, _ in rows], SCHEMA), model).collect()
    right = {i: q for i, _, q in rows}
    assert np.mean([(r.quality_score >= 0.5) == right[r.doc_id] for r in found]) > 0.95


def test_odd_texts_get_a_score(spark, model):
    rows = [(1, None, "x", 1), (1, None, "x", 1), (None, "", None, None), (2, "?!", "x", 1), (3, "word " * 200_000, "x", 1)]
    found = score_quality(spark.createDataFrame(rows, SCHEMA), model)
    assert found.columns == ["doc_id", "text", "label__", "quality_score"]
    scores = [r.quality_score for r in found.collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[2]
    assert score_quality(spark.createDataFrame([], SCHEMA), model).count() == 0


@pytest.mark.parametrize("labels", [[], [1], [0, 0]])
def test_one_class_or_no_labels(spark, labels):
    rows = spark.createDataFrame([(i, "some words", "x", 1) for i in range(2)], SCHEMA)
    model = fit_quality(rows, spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "doc_id bigint, quality int"))
    expected = sum(labels) / len(labels) if labels else 0.5
    assert [r.quality_score for r in score_quality(rows, model).collect()] == pytest.approx([expected] * 2)


def test_votes_equal_plain_cosines():
    texts = [t.encode() for _, t, _ in _texts(60, 3)]
    ends = np.cumsum([0, *map(len, texts)])
    found = weigh_terms(np.frombuffer(b"".join(texts), np.uint8), ends)
    model = learn(*found, np.arange(60) % 2)
    vectors = model.embed(*found)[:5]
    cosine = vectors.astype(float) @ model.vectors.T.astype(float)
    for row, score in zip(cosine, model.vote(vectors)):
        near = sorted(range(60), key=lambda i: -row[i])[:15]
        weight = [max(row[i], 0) ** 4 for i in near]
        assert score == pytest.approx(sum(w * (i % 2) for w, i in zip(weight, near)) / sum(weight), abs=1e-4)
