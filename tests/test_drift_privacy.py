"""Feature drift against shares counted one by one, and exports without personal data."""

import hashlib
import hmac
import random

import pytest

from ledgerlens import jobs
from ledgerlens.operators import drift


def expected(old, new):
    old, new = ([v for v in side if v is not None] for side in (old, new))
    if not old or not new:
        return None
    if isinstance(old[0], str):
        return sum(abs(old.count(v) / len(old) - new.count(v) / len(new)) for v in {*old, *new}) / 2
    return max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in {*old, *new})


def test_drift_matches_counted_shares(spark):
    draw = random.Random(2)
    schema = "n int, x double, city string, none string"
    sides = [[(draw.choice([None, *range(top)]), draw.gauss(top, 3), draw.choice(["a", "A", "b", None][: top // 2]), None) for _ in range(n)]
             for top, n in ((4, 90), (9, 70))]
    frames = [spark.createDataFrame(rows, schema) for rows in sides]
    for a, b in ((0, 1), (1, 0), (0, 0)):
        got = {r.feature: r for r in drift.feature_drift(frames[a], frames[b], ["n", "x", "city", "none"]).collect()}
        for i, name in enumerate(["n", "x", "city", "none"]):
            old, new = ([row[i] for row in sides[k]] for k in (a, b))
            assert list(got[name])[1:5] == [len(old), len(new), old.count(None), new.count(None)]
            assert got[name].drift == pytest.approx(expected(old, new)) and (a != b or not got[name].drift)
    empty = spark.createDataFrame([], schema)
    assert [tuple(r) for r in drift.feature_drift(empty, empty, ["n"]).collect()] == [("n", 0, 0, 0, 0, None)]


def test_shared_exports_join_and_hold_no_id_or_secret(spark, odd_dir, tmp_path, capsys):
    secret = "made up for this test"
    shared = jobs.pseudonymized_exports(spark, odd_dir, secret=secret, output=str(tmp_path / "a"))
    shared.explain(True)
    raw = jobs.extract_transactions(spark, odd_dir)
    assert shared.count() == raw.count()
    users = {r.user_id for r in raw.select("user_id").distinct().collect()}
    assert {r.user_key for r in shared.select("user_key").distinct().collect()} == \
        {u and hmac.new(secret.encode(), u.encode(), hashlib.sha256).hexdigest() for u in users}
    written = {name: spark.read.parquet(str(tmp_path / "a" / name)) for name in ("users", "transactions", "analytics")}
    assert written["transactions"].join(written["users"], "user_key").count() > 0 < written["analytics"].join(written["users"], "user_key").count()
    text = capsys.readouterr().out + "".join(str(df.collect()) for df in written.values())
    assert secret not in text and not any(u in text for u in users if u and len(u) > 8)
    other = jobs.pseudonymized_exports(spark, odd_dir, secret="another", output=str(tmp_path / "b"))
    assert shared.select("entry_key").intersect(other.select("entry_key")).count() == 0
