"""Streaming jobs over landing folders filled in slices, with restarts."""

import datetime as dt
import json
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators import extract as X
from ledgerlens.operators import features as FT
from ledgerlens.streaming import jobs as S
from ledgerlens.streaming import tables as T


def _tx(spark, rows):
    # Made-up ledger rows: (doc_id, exported day, user, type, amount).
    data = [(d, "2021-01-01", json.dumps({"user_id": u, "transaction_type": t, "amount": a}),
             dt.datetime(2021, 1, day)) for d, day, u, t, a in rows]
    return spark.createDataFrame(data, "doc_id string, timestamp string, data string, exported_at timestamp")


ROWS = [("a", 1, "u1", "credit", 10), ("b", 1, "u1", "debit", 4), ("c", 2, "u2", "credit", 7),
        ("a", 3, "u1", "credit", 11), ("d", 3, None, "credit", 1), ("e", 4, "u2", "refund", 2),
        ("b", 1, "u1", "debit", 4)]


def _land_in_slices(spark, df, landing, run):
    for day in sorted({r.exported_at for r in df.select("exported_at").collect()}):
        df.where(F.col("exported_at") == day).write.mode("append").parquet(landing)
        run()


def test_user_totals_survive_restarts(spark):
    base = config.fresh_work_path(spark, "t_totals")
    df = _tx(spark, ROWS)
    _land_in_slices(spark, df, f"{base}/in", lambda: S.user_totals(spark, f"{base}/in", f"{base}/out", f"{base}/ck"))
    got = {r.user_id: tuple(r)[1:] for r in T.read_latest(spark, f"{base}/out").collect()}
    assert got == {"u1": (21.0, 2, 8.0, 2, 4), "u2": (7.0, 1, None, 0, 2)}


def test_dedupe_stream_keeps_first_arrival(spark):
    base = config.fresh_work_path(spark, "t_dedupe")
    df = _tx(spark, ROWS)
    _land_in_slices(spark, df, f"{base}/in", lambda: S.dedupe_stream(spark, f"{base}/in", f"{base}/out", f"{base}/ck"))
    got = {r.doc_id: r.exported_at.day for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 3, "e": 4}


def test_alerts_once_per_rise_above_the_limit(spark):
    draw = random.Random(8)
    # Made-up entries: documents come again later, some with another account.
    rows = [(f"d{draw.randrange(400):03}", draw.choice([1, 1, 2, 3, 3, 4]), draw.choice(["a", "b", None]), draw.choice(["x", "y"]),
             draw.choice(["credit", "credit", "debit", "gift"]), draw.choice([None, "0.005", 12.345, 40, 90, -20])) for _ in range(600)]
    rows += [("huge", 1, "c", "x", "credit", 1e17), ("more", 2, "c", "x", "credit", 1)]
    data = [(d, "2021-01-01", json.dumps({"user_id": u, "customer_id": c, "transaction_type": t, "amount": a}), dt.datetime(2021, 1, day))
            for d, day, u, c, t, a in rows]
    df = spark.createDataFrame(data, S.RAW_TRANSACTIONS)
    seen, balances, want = set(), {}, {}
    for doc_id, _, text, at in sorted(data, key=lambda r: (r[3], r[0], r[2])):
        d = json.loads(text)
        if doc_id in seen or seen.add(doc_id) or not d["user_id"] or d["transaction_type"] == "gift":
            continue
        account = (d["user_id"], d["customer_id"])
        amount = Decimal(str(d["amount"] or 0)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        before = balances.get(account, 0)
        balances[account] = before + (amount if d["transaction_type"] == "credit" else -amount)
        if before <= 100 < balances[account]:
            want[doc_id] = (*account, at, balances[account] if balances[account] < 10**16 else None)
    base = config.fresh_work_path(spark, "t_alerts")

    def run():
        S.credit_alerts(spark, f"{base}/in", f"{base}/entries", f"{base}/out", f"{base}/ck", limit=100)

    _land_in_slices(spark, df, f"{base}/in", run)
    run()
    got = spark.read.parquet(f"{base}/out").collect()
    assert len(got) == len(want) > 5 and {r.doc_id: tuple(r)[1:] for r in got} == want


def test_alerts_leave_the_balance_of_every_account(spark):
    base = config.fresh_work_path(spark, "t_balances")
    data = [(f"d{i:03}", "2021-01-01", json.dumps({"user_id": "a", "customer_id": f"c{i % 7}", "transaction_type": "credit", "amount": i}),
             dt.datetime(2021, 1, 1 + i // 40)) for i in range(120)]
    _land_in_slices(spark, spark.createDataFrame(data, S.RAW_TRANSACTIONS), f"{base}/in",
                    lambda: S.credit_alerts(spark, f"{base}/in", f"{base}/entries", f"{base}/out", f"{base}/ck", limit=100))
    got = {r.customer_id: int(r.balance) for r in T.read_latest(spark, f"{base}/ck/tables/balances").collect()}
    assert got == {f"c{c}": sum(range(c, 120, 7)) for c in range(7)}


def test_feature_refresh_equals_batch(spark, sf001):
    base = config.fresh_work_path(spark, "t_refresh")
    names = ("transactions", "users", "analytics")
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in names}
    time_col = {"transactions": "exported_at", "users": "exported_at", "analytics": "event_id"}
    landings = {n: f"{base}/in/{n}" for n in names}
    for half in (0, 1):
        for n, df in tables.items():
            c = F.col(time_col[n])
            median = df.approxQuantile(time_col[n], [0.5], 0)[0] if n == "analytics" else None
            if n == "analytics":
                part = df.where(c <= median) if half == 0 else df.where(c > median)
            else:
                cut = F.lit(dt.datetime(2021, 6, 1))
                part = df.where(c < cut) if half == 0 else df.where(c >= cut)
            part.write.mode("append").parquet(landings[n])
        S.feature_refresh(spark, landings, f"{base}/state", f"{base}/out", f"{base}/ck", as_of="2022-04-18")
    got = T.read_latest(spark, f"{base}/out").drop("created_at")
    batch = FT.user_features(X.extract_transactions(tables["transactions"]), X.extract_users(tables["users"]),
                             tables["analytics"], as_of="2022-04-18").drop("created_at")
    assert sorted(got.collect()) == sorted(batch.select(*got.columns).collect())
