"""Bucketed ordered helpers against a direct computation, with a hot key."""

import random

from pyspark.sql import functions as F

from ledgerlens.operators import ordered as O


def _data(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(40)}"
        rows.append((key, rnd.randrange(0, 500_000), f"id{i:05d}", rnd.randrange(-50, 100)))
    rows += [("hot", 0, "dup1", 5), ("hot", 0, "dup0", 5)]
    return rows, spark.createDataFrame(rows, "k string, t bigint, id string, v bigint")


def test_with_previous(spark):
    rows, df = _data(spark)
    got = O.with_previous(df, ["k"], "t", (F.col("t") / 3600).cast("bigint"), "prev")
    by_key = {}
    for k, t, i, v in rows:
        by_key.setdefault(k, []).append(t)
    expect = {}
    for k, ts in by_key.items():
        ts.sort()
        expect[k] = sorted([None] + ts[:-1], key=lambda x: (x is not None, x))
    out = {}
    for r in got.collect():
        out.setdefault(r.k, []).append(r.prev)
    assert {k: sorted(v, key=lambda x: (x is not None, x)) for k, v in out.items()} == expect


def test_running_sum(spark):
    rows, df = _data(spark)
    got = {r.id: r.running for r in
           O.running_sum(df, ["k"], ["t", "id"], (F.col("t") / 3600).cast("bigint"), "v", "running").collect()}
    expect, acc = {}, {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        acc[k] = acc.get(k, 0) + v
        expect[i] = acc[k]
    assert got == expect


def test_lower_quantile_int(spark):
    rows, df = _data(spark)
    df = df.withColumn("t", F.col("t") % 100_000)
    got = {r.k: r.quantile for r in O.lower_quantile_int(df, ["k"], "t", 0.5, coarse=997).collect()}
    by_key = {}
    for k, t, i, v in rows:
        by_key.setdefault(k, []).append(t % 100_000)
    expect = {k: sorted(ts)[(len(ts) + 1) // 2 - 1] for k, ts in by_key.items()}
    assert got == expect


def test_next_value_never_reads_to_the_end_for_every_row(spark):
    rows, df = _data(spark)
    df = df.withColumn("seen", F.when(F.col("v") > 60, F.col("v")))
    found = O.nearest(df, ["k"], ["t", "id"], (F.col("t") / 3600).cast("bigint"), "seen", "next", later=True)
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    expect, after = {}, {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2]), reverse=True):
        if v > 60:
            after[k] = v
        expect[i] = after.get(k)
    assert {r.id: r.next for r in found.collect()} == expect
