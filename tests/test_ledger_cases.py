"""Ledger reports on small inputs with results worked out by hand."""

import json

import pytest

from ledgerlens.operators import extract as X
from ledgerlens.operators import ledger as L


@pytest.fixture(scope="module")
def ledger(spark):
    # Made-up rows: (user, amount, creation second); one is repeated, one has no amount, one no user.
    rows = [("a", 0.125, 10), ("a", 2, 30), ("b", 5.5, 20), ("b", 5.5, 20), ("c", None, 40), (None, 7, 50)]
    docs = [(str(i), "2021-01-01", json.dumps({"user_id": u, "amount": a, "creation_timestamp": {"_seconds": s}}))
            for i, (u, a, s) in enumerate(rows)]
    return X.ledger_entries(spark.createDataFrame(docs, "doc_id string, timestamp string, data string"))


def test_amounts_are_numbers_not_cents(ledger):
    assert [r.amount for r in ledger.orderBy("doc_id").collect()] == [0.125, 2.0, 5.5, 5.5, None, 7.0]


def test_orphans_are_users_missing_from_the_export(spark, ledger):
    known = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    got = {r.user_id: (r.rows, r.amount, r.first_seen.second, r.last_seen.second)
           for r in L.orphan_transactions(ledger, known).collect()}
    assert got == {"b": (2, 11.0, 20, 20), "c": (1, None, 40, 40)}


def test_city_volume_counts_each_user_once(spark, ledger):
    cities = spark.createDataFrame([("a", "Lagos"), ("b", "Lagos"), ("z", "Kano")], "user_id string, city string")
    got = {r.city: (r.users, r.rows, r.amount) for r in L.city_transaction_volume(ledger, cities).collect()}
    assert got == {"Lagos": (2, 4, 13.125), None: (1, 1, None)}
