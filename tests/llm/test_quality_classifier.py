import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import quality_classifier as Q
from ledgerlens.llm import words as W
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_chances_equal_a_sum_over_all_labellings():
    draw = np.random.default_rng(4)
    features = draw.normal(size=(9, 3))
    first = np.array([0, 4, 5, 9])
    model = Q.LineCrf(draw.normal(size=3), 0.3, draw.normal(size=(2, 2)))
    got, pairs = Q.label_chances(model, features, first)
    want, want_pairs = np.zeros(9), np.zeros((2, 2))
    for a, b in zip(first, first[1:]):
        weights = {}
        for y in itertools.product((0, 1), repeat=b - a):
            score = model.first * y[0] + sum(v * (features[a + i] @ model.features) for i, v in enumerate(y))
            weights[y] = math.exp(score + sum(model.pairs[p, q] for p, q in zip(y, y[1:])))
        for y, w in weights.items():
            want[a:b] += np.array(y) * w / sum(weights.values())
            for p, q in zip(y, y[1:]):
                want_pairs[p, q] += w / sum(weights.values())
    assert got == pytest.approx(want)
    assert pairs == pytest.approx(want_pairs)


def test_lines_of_each_text():
    texts = ["a\nbb\n", "", "\n", "ccc", None, "same\nsame\nx x"]
    features, size, first = Q.line_features(*W.text_bytes(pa.array(texts)))
    assert first.tolist() == [0, 3, 4, 6, 7, 8, 11]
    assert size.tolist() == [1, 2, 0, 0, 0, 0, 3, 0, 4, 4, 3]
    repeated = features[:, 1 + len(Q._KINDS) + 1]
    assert repeated.tolist() == [0] * 9 + [1, 0]


def test_unseen_documents_are_told_apart(spark):
    good = [prose(i, 60 + i) for i in range(80)]
    bad = [" ".join(w + "***" for w in prose(200 + i, 60).split()) + "\n" + prose(i, 10) for i in range(40)]
    texts = good + bad + ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(120) if i % 2] + [(1, None), (None, 1)], "doc_id bigint, quality int")
    scored = Q.with_quality(docs, Q.fit_classifier(docs, labels))
    assert scored.columns == [*docs.columns, "score"]
    score = {r.doc_id: r.score for r in scored.collect()}
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == len(texts)
    assert min(score[i] for i in range(0, 80, 2)) > 0.5 > 0.3 > max(score[i] for i in range(80, 120, 2))


def test_empty_tables(spark):
    docs = documents(spark, ["a", None])
    none = docs.select("doc_id", "n_chars").where("false").withColumnRenamed("n_chars", "quality")
    assert [r.score for r in Q.with_quality(docs, Q.fit_classifier(docs, none)).collect()] == [0.5, 0.5]
    assert Q.with_quality(documents(spark, []), Q.fit_classifier(docs, none)).count() == 0
