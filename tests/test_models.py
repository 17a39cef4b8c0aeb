"""Segments, churn scores and repayment scores on the sf0.01 tables."""

import json

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import extract as X
from ledgerlens.operators import repayment as RP


def test_segments_cover_every_transacting_user(spark, sf001):
    seg = jobs.user_segments_kmeans(spark, sf001, k=5, seed=1)
    users = jobs.user_features_frame(spark, sf001).select("user_id")
    assert seg.count() == users.count() == seg.select("user_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(5))
    assert seg.where(F.col("distance") < 0).count() == 0


def test_churn_ranks_test_users(spark, sf001):
    scores = jobs.churn_prediction(spark, sf001).toPandas()
    assert scores.user_id.is_unique
    assert scores.churn_probability.between(0, 1).all()
    test = scores[scores.is_test]
    pos = test[test.label == 1].churn_probability.to_numpy()
    neg = test[test.label == 0].churn_probability.to_numpy()
    pairs = [(p > n) + 0.5 * (p == n) for p in pos for n in neg]
    assert sum(pairs) / len(pairs) >= 0.65


def test_repayment_ranks_new_credits(spark, sf001):
    scores = jobs.repayment_prediction(spark, sf001).toPandas()
    assert scores.doc_id.is_unique and scores.repay_probability.between(0, 1).all()
    test = scores[scores.is_test]
    pos, neg = (test[test.label == label].repay_probability.to_numpy() for label in (1, 0))
    assert sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg)) >= 0.75


def test_credit_examples_know_only_earlier_entries(spark):
    # Made-up ledger of one account: a credit is repaid, the next one is not.
    def entries(rows):
        data = [(doc_id, "", json.dumps({"user_id": "u", "customer_id": "c", "transaction_type": kind, "amount": amount,
                                         "creation_timestamp": {"_seconds": day * 86400}}), None) for doc_id, kind, amount, day in rows]
        return X.ledger_entries(spark.createDataFrame(data, "doc_id string, timestamp string, data string, exported_at timestamp"))

    early = [("a", "credit", 10, 0), ("b", "debit", 10, 60), ("c", "credit", 5, 64), ("d", "debit", 1, 70)]
    late = [("e", "credit", 7, 130), ("f", "debit", 4, 200), ("g", "debit", 9, 201), ("h", "credit", 1, 202)]
    got = {r.doc_id: r for r in RP.credit_examples(entries(early + late), "1970-09-01").collect()}
    assert {k: (r.label, r.is_test, r.is_known) for k, r in got.items()} == {"a": (1, False, True), "c": (0, False, False), "e": (0, True, False)}
    history = {r.doc_id: r for r in RP.credit_history(entries(early + late)).collect()}
    assert all(history[r.doc_id] == r for r in RP.credit_history(entries(early)).collect())
    scores, model, auc = RP.train_repayment(RP.credit_examples(entries([]), "1970-09-01"))
    assert (scores.count(), model, auc) == (0, None, None)
