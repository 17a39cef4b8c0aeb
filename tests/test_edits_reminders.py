"""Edits of entries and the effect of reminders against plain loops over made-up ledgers."""

import datetime as dt
import json
import random

from ledgerlens.operators import reminders
from ledgerlens.operators import extract as X

RAW = "doc_id string, timestamp string, data string, exported_at timestamp"
UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2021, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)


def test_repayments_are_counted_around_each_reminder(spark):
    draw = random.Random(3)
    start = int(day(0).timestamp())
    entries = [(f"d{i}", draw.choice(["u", "v", "v ", None]), draw.choice(["debit", "debit", "credit"]), draw.choice([None, 1.25, 3, -2]),
                draw.choice([None, *range(start, start + 80 * 86400, 43200)])) for i in range(300)]
    rows = [(doc_id, "", json.dumps({"user_id": user, "customer_id": "c", "transaction_type": kind, "amount": amount,
                                     "creation_timestamp": {"_seconds": second}}), day(0)) for doc_id, user, kind, amount, second in entries]
    events = [(i, draw.choice([None, *(day(n / 2) for n in range(160))]), draw.choice(["u", "v", "w", None]),
               draw.choice(["send_reminder", "send_reminder", "first_open"])) for i in range(150)]
    want = {}
    for _, sent, user, name in events:
        if not (sent and user and name == "send_reminder" and sent <= day(63)):
            continue
        total = want.setdefault(f"{sent:%Y-%m}", [0] * 6)
        sides = [[a or 0 for _, u, kind, a, s in entries if u == user and kind == "debit" and s is not None and low <= s - sent.timestamp() < low + 7 * 86400]
                 for low in (-7 * 86400, 0)]
        for i, n in enumerate([1, bool(sides[1]), len(sides[0]), len(sides[1]), sum(sides[0]), sum(sides[1])]):
            total[i] += n
    ledger = X.ledger_entries(spark.createDataFrame(rows, RAW))
    schema = "event_id bigint, event_time timestamp, user_id string, event_name string"
    got = reminders.reminder_effect(ledger, spark.createDataFrame(events, schema), as_of="2021-03-12").collect()
    assert {r.month: list(r)[1:] for r in got} == want and len(want) == 3
    assert reminders.reminder_effect(ledger, spark.createDataFrame([], schema)).count() == 0
