"""The small golden ledger, in the default and the compatibility mode.

Rows are made up for the test; expected values follow from the rules.
"""

import datetime as dt
import json

import pytest

from ledgerlens.operators import extract as X
from ledgerlens.operators import features as FT

RUN_TS = dt.datetime(2022, 4, 18, 12, 0, 0)
TX = [  # user, timestamp text, type, amount
    ("u1", "2021-01-05", "credit", 100), ("u1", "2021-01-20", "debit", 40), ("u1", "2021-02-10", "credit", 50),
    ("u1", "2022-01-15", "credit", 200), ("u2", "2021-03-01", "debit", 70), ("u3", "2021-04-01", "credit", 25),
    ("u3", "2021-04-02", "credit", None), ("u3", "2021-05-01", "refund", 5), (None, "2021-06-01", "credit", 9),
]
USERS = [("u1", 1633051286, 1598745600, 4), ("u1", 1640995200, 1598745600, 5), ("u2", 1633051286, 1609459200, None),
         ("u4", 1633051286, 1609459200, 3)]
EVENTS = [(1, "u1", "en", None, "1.0", "m1"), (2, "u1", "fr", "Lyon", "1.1", "m2"), (3, "u2", "de", "Bonn", "1.0", "m3")]


def _doc(**fields):
    return json.dumps({k: v for k, v in fields.items() if v is not None or k == "amount"})


@pytest.fixture(scope="module")
def inputs(spark):
    tx = spark.createDataFrame(
        [(f"t{i}", ts, _doc(user_id=u, transaction_type=t, amount=a)) for i, (u, ts, t, a) in enumerate(TX)],
        "doc_id string, timestamp string, data string")
    users = spark.createDataFrame(
        [(f"p{i}", json.dumps({"id": u, "user_last_activity": {"_seconds": la}, "user_signup_date": {"_seconds": sd},
                               **({"rating": {"stars": r}} if r is not None else {})}))
         for i, (u, la, sd, r) in enumerate(USERS)], "doc_id string, data string")
    events = spark.createDataFrame(EVENTS, "event_id bigint, user_id string, device_language string, "
                                           "city_geoIp string, app_version string, device_model string")
    return X.extract_transactions(tx), X.extract_users(users), events


def _rows(df):
    return {r.user_id: r.asDict() for r in df.collect()}


def test_default_mode(inputs):
    got = _rows(FT.user_features(*inputs, as_of="2022-04-18", run_ts=RUN_TS))
    assert set(got) == {"u1", "u2", "u3"}
    expect = {  # credit sum, credit n, debit sum, debit n, total, n, median amount, median count, months
        "u1": (350, 3, 40, 1, 390, 4, 140, 1, 3),
        "u2": (None, 0, 70, 1, 70, 1, 70, 1, 1),
        "u3": (25, 2, None, 0, 30, 3, 5, 1, 2),
    }
    for u, e in expect.items():
        r = got[u]
        assert (r["amount_of_credits"], r["no_of_credits"], r["amount_of_debits"], r["no_of_debits"],
                r["amount_of_total_transactions"], r["no_of_transactions"],
                r["calculated_fields_median_gmv_per_month"], r["calculated_fields_median_trans_per_month"],
                r["calculated_fields_months_transacting"]) == e
        assert r["created_at"] == RUN_TS
    assert got["u1"]["rating"] == 4.5 and got["u1"]["user_last_activity"] == dt.datetime(2022, 1, 1)
    assert (got["u1"]["days_since_last_activity"], got["u1"]["days_since_signup"]) == (107, 596)
    assert (got["u1"]["language"], got["u1"]["city"], got["u1"]["app_version"], got["u1"]["phone_model"]) == \
        ("en", None, "1.0", "m1")
    assert got["u2"]["rating"] is None and got["u2"]["user_last_activity"] == dt.datetime(2021, 10, 1, 1, 21, 26)
    assert (got["u2"]["days_since_last_activity"], got["u2"]["days_since_signup"]) == (199, 472)
    assert got["u2"]["city"] == "Bonn"
    assert got["u3"]["user_last_activity"] is None and got["u3"]["language"] is None


def test_compat_mode(inputs):
    got = _rows(FT.user_features(*inputs, as_of="2022-04-18", run_ts=RUN_TS, compat=True))
    assert set(got) == {"u1", "u3", None}
    expect = {
        "u1": (350, 1, 40, 1, 390, 4, 50, 1, 2),
        "u3": (25, None, None, None, 30, 3, 5, 1, 2),
        None: (9, None, None, None, None, None, None, None, None),
    }
    for u, e in expect.items():
        r = got[u]
        assert (r["amount_of_credits"], r["no_of_credits"], r["amount_of_debits"], r["no_of_debits"],
                r["amount_of_total_transactions"], r["no_of_transactions"],
                r["calculated_fields_median_gmv_per_month"], r["calculated_fields_median_trans_per_month"],
                r["calculated_fields_months_transacting"]) == e
    assert got["u1"]["created_at"] == RUN_TS
    assert got["u3"]["created_at"] is None and got[None]["created_at"] is None
    assert all(v is None for k, v in got[None].items() if k not in ("amount_of_credits",))
