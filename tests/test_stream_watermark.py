"""Daily volume stream with a two-day watermark on export time."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators import extract as X
from ledgerlens.streaming import jobs as S
from ledgerlens.streaming import tables as T


def _rows(spark, rows):
    # Made-up ledger rows: (doc_id, export time, type, amount, user).
    data = [(d, "2021-01-01", json.dumps({"transaction_type": t, "amount": a, "user_id": u}), ts)
            for d, ts, t, a, u in rows]
    return spark.createDataFrame(data, "doc_id string, timestamp string, data string, exported_at timestamp")


def _day(d, h=12):
    return dt.datetime(2021, 3, d, h)


def test_late_rows_dropped_open_windows_written(spark):
    base = config.fresh_work_path(spark, "t_watermark")
    batches = [
        [("a", _day(1), "credit", 10, "u1"), ("b", _day(1, 20), "debit", 3, "u2")],
        [("c", _day(5), "credit", 7, "u1")],          # watermark moves to 3 March 12:00
        [("d", _day(1, 13), "credit", 100, "u3"),     # older than the watermark: dropped
         ("e", _day(4), "credit", 1, "u2")],          # inside the watermark: counted
        [("f", _day(9), "debit", 2, "u1")],           # the latest day, still open
    ]
    for rows in batches:
        _rows(spark, rows).write.mode("append").parquet(f"{base}/in")
        S.daily_volume(spark, f"{base}/in", f"{base}/out", f"{base}/ck")
    got = {(str(r.day), r.kind): (r.rows, r.amount, r.users) for r in T.read_latest(spark, f"{base}/out").collect()}
    assert got == {("2021-03-01", "credit"): (1, 10.0, 1), ("2021-03-01", "debit"): (1, 3.0, 1),
                   ("2021-03-04", "credit"): (1, 1.0, 1), ("2021-03-05", "credit"): (1, 7.0, 1),
                   ("2021-03-09", "debit"): (1, 2.0, 1)}


def test_in_order_replay_equals_batch(spark, sf001):
    base = config.fresh_work_path(spark, "t_watermark_replay")
    tx = spark.read.parquet(f"{sf001}/transactions.parquet")
    days = sorted(r.d for r in tx.select(F.to_date("exported_at").alias("d")).distinct().collect())
    cuts = [days[len(days) * i // 6] for i in range(1, 6)]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = tx
        if lo is not None:
            part = part.where(F.to_date("exported_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.to_date("exported_at") < F.lit(hi))
        part.write.mode("append").parquet(f"{base}/in")
        S.daily_volume(spark, f"{base}/in", f"{base}/out", f"{base}/ck")
    got = {(r.day, r.kind): r for r in T.read_latest(spark, f"{base}/out").collect()}
    rows = X.ledger_entries(tx).withColumn("kind", X.entry_kind()).withColumn("day", F.to_date("exported_at"))
    expected = {(r.day, r.kind): r for r in rows.groupBy("day", "kind").agg(
        F.count("*").alias("rows"), F.sum(F.col("amount").cast("decimal(18,2)")).cast("double").alias("amount"),
        F.countDistinct("user_id").alias("users")).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g.rows == e.rows and (g.amount is None) == (e.amount is None)
        assert g.amount is None or abs(g.amount - e.amount) < 1e-6
        assert abs(g.users - e.users) <= 0.05 * e.users + 1


def test_state_of_days_lies_in_few_partitions(spark):
    base = config.fresh_work_path(spark, "t_daily_state")
    _rows(spark, [("a", _day(1), "credit", 1, "u1")]).write.parquet(f"{base}/in")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 20)
    try:
        S.daily_volume(spark, f"{base}/in", f"{base}/out", f"{base}/ck")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len([d for d in os.listdir(f"{base}/ck/state/0") if d.isdigit()]) <= 8
