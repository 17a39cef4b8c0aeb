"""The jobs over a folder of tables: what they add to their operators, on made-up texts."""

import hashlib
import zlib

import pytest

from ledgerlens.llm import queries as Q
from tests.llm.rows import documents, prose, words_of


@pytest.fixture(scope="module")
def texts():
    passage = prose(1, 80)
    return [prose(i, 100 + i) for i in range(2, 40)] + [passage, "start " + passage, prose(50, 3000), "", None, "#$ | " * 60]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(bool(t) and "#" not in t), 0) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_quality_and_language_model_hold_out_their_folds(spark, folder, texts):
    got = Q.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in got)
    scored = Q.language_model_scores(spark, folder).collect()
    assert all(r.held_out == (fold(r.doc_id, 7) == 2) for r in scored)
    learned = sum(len(words_of(t)) + 1 for i, t in enumerate(texts) if fold(i, 7) != 2)
    assert {r.train_tokens for r in scored} == {learned}


def test_digests_and_limits(spark, folder, texts):
    kept = {r.doc_id: r for r in Q.passages_removed(spark, folder).collect()}
    assert kept[39].n_removed == 80 and kept[39].kept_sha256 == hashlib.sha256(b"start").hexdigest()
    assert kept[0].kept_sha256 == hashlib.sha256(" ".join(words_of(texts[0])).encode()).hexdigest()
    tokens = {r.doc_id: r for r in Q.document_tokens(spark, folder).collect()}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in tokens.values()) and tokens[40].over_limit and not tokens[41].over_limit
    stored = sorted(Q.stored_tokens(spark, folder).collect())
    assert [r.n_tokens - 1 for r in stored] == [tokens[i].n_tokens for i in range(len(texts))]
