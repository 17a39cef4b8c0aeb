"""Settlement of credits, app releases of entries and month restatements against plain loops over small made-up ledgers."""

import datetime as dt
import json
import random
from decimal import ROUND_HALF_UP, Decimal

from ledgerlens.operators import extract as X
from ledgerlens.operators import releases as RL
from ledgerlens.operators import restatements as RS
from ledgerlens.operators import settlement as ST

RAW = "doc_id string, timestamp string, data string, exported_at timestamp"
UTC = dt.timezone.utc


def day(n, hour=0):
    return dt.datetime(2021, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=n)


def entry(doc_id, user, customer, kind, amount, second, exported=day(0), timestamp="2021-01-01"):
    data = {"user_id": user, "customer_id": customer, "transaction_type": kind, "amount": amount,
            "creation_timestamp": {"_seconds": second}, "transaction_timestamp": {"_seconds": second}}
    return doc_id, timestamp, json.dumps(data), exported


def settled(rows):
    """Pay credits with debits one by one, oldest first."""
    accounts, found = {}, {}
    for doc_id, _, data, _ in rows:
        d = json.loads(data)
        amount = Decimal(str(d["amount"] or 0)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if d["user_id"] and d["customer_id"] and d["creation_timestamp"]["_seconds"] is not None and amount > 0:
            accounts.setdefault((d["user_id"], d["customer_id"]), []).append((d["creation_timestamp"]["_seconds"], doc_id, d["transaction_type"], amount))
    for entries in accounts.values():
        entries.sort()
        debits = [[s, a] for s, _, kind, a in entries if kind == "debit"]
        for s, doc_id, kind, amount in entries:
            if kind != "credit":
                continue
            left, at = amount, None
            while left and debits:
                paid = min(left, debits[0][1])
                left -= paid
                debits[0][1] -= paid
                at = debits[0][0]
                if not debits[0][1]:
                    debits.pop(0)
            days = None if left else max(at // 86400 - s // 86400, 0)
            found[doc_id] = (amount, left, None if left else at, days)
    return found


def test_credits_are_settled_oldest_first(spark):
    draw = random.Random(4)
    rows = [entry(f"d{i:04}", draw.choice(["a", "b", None]), draw.choice(["x", "y"]), draw.choice(["credit", "debit"]),
                  draw.choice([None, -3, 0.001, 0.005, 1, 2.5, 10, "4.50", 7.125, 100]), draw.choice([None, *range(0, 10**6, 50_000)])) for i in range(600)]
    rows += [entry("huge", "c", "x", "credit", 1e15, 5), entry("early", "c", "x", "debit", 1e15, 2)]
    got = ST.credit_settlement_times(X.ledger_entries(spark.createDataFrame(rows, RAW))).collect()
    assert {r.doc_id: (r.amount, r.open_amount, None if r.settled_at is None else int(r.settled_at.timestamp()), r.days_to_settle)
            for r in got} == settled(rows)
    assert ST.credit_settlement_times(X.ledger_entries(spark.createDataFrame([], RAW))).count() == 0


def test_entries_count_for_the_release_in_use(spark):
    draw = random.Random(6)
    start = int(day(0).timestamp())
    events = [(i, None if draw.random() < 0.05 else dt.datetime.fromtimestamp(start + draw.randrange(0, 20_000, 1000), UTC),
               draw.choice(["a", "b", None]), draw.choice(["v1.1", "1.1", " 1.2", None])) for i in range(60)]
    rows = [entry(f"d{i}", draw.choice(["a", "b", "c"]), "x", draw.choice(["credit", "gift"]), draw.choice([None, -1, 5]),
                  start + draw.randrange(-3000, 25_000, 500), timestamp=draw.choice(["2021-01-01", "soon"])) for i in range(200)]
    want = {}
    for doc_id, timestamp, data, _ in rows:
        d = json.loads(data)
        before = [(t, i, v) for i, t, u, v in events if u == d["user_id"] and v and t and t.timestamp() <= d["creation_timestamp"]["_seconds"]]
        version = max(before)[2].strip().removeprefix("v") if before else None
        row = want.setdefault(version, [0, set(), 0, 0, 0, 0])
        row[1].add(d["user_id"])
        for i, hit in ((0, True), (2, d["amount"] is None), (3, (d["amount"] or 0) < 0), (4, d["transaction_type"] == "gift"), (5, timestamp == "soon")):
            row[i] += hit
    got = RL.entry_faults_by_release(spark.createDataFrame(rows, RAW), spark.createDataFrame(events, "event_id bigint, event_time timestamp, user_id string, app_version string"))
    assert {r.app_version: list(r)[1:] for r in got.collect()} == {v: [n, len(users), *faults] for v, (n, users, *faults) in want.items()}


def test_months_are_restated_by_late_and_edited_entries(spark):
    def at(month, d=10):
        return int(dt.datetime(2021, month, d, tzinfo=UTC).timestamp())

    february = dt.datetime(2021, 2, 6, tzinfo=UTC)  # January closes here
    hour = dt.timedelta(hours=1)
    rows = [
        entry("steady", "a", "x", "credit", 10, at(1), february - hour), entry("steady", "a", "x", "credit", 10, at(1), february - hour),
        entry("late", "a", "x", "credit", 5.125, at(1), february),
        entry("edited", "a", "x", "credit", 1, at(1), day(9)), entry("edited", "a", "x", "credit", 2, at(1), day(60)),
        entry("moved", "a", "x", "credit", 100, at(1), day(9)), entry("moved", "a", "x", "debit", 100, at(2), day(40)),
        entry("no amount", "a", "x", "gift", None, at(1), day(9)), entry("no day", "a", "x", "credit", 7, None, day(9)),
    ]
    got = {(r.month, r.kind): list(r)[2:] for r in RS.month_restatements(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {("2021-01", "credit"): [3, 111.0, 3, 17.125], ("2021-01", "other"): [1, 0.0, 1, 0.0], ("2021-02", "debit"): [1, 100.0, 1, 100.0]}
