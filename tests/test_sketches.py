"""Approximate summaries checked against exact answers within their bounds."""

import math

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import extract as X


def test_amount_quantiles_within_rank_bound(spark, sf001):
    got = {r.kind: r for r in jobs.approx_amount_quantiles(spark, sf001).collect()}
    ledger = X.ledger_entries(spark.read.parquet(f"{sf001}/transactions.parquet")).where("amount IS NOT NULL")
    ledger = ledger.withColumn("kind", X.entry_kind())
    for kind, r in got.items():
        values = sorted(x.amount for x in ledger.where(F.col("kind") == kind).select("amount").collect())
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_median_monthly_amount_approx_is_exact_for_small_groups(spark, sf001):
    approx = {r.user_id: (r.median_gmv, r.months) for r in jobs.median_monthly_amount_approx(spark, sf001).collect()}
    exact = {r.user_id: (r.calculated_fields_median_gmv_per_month, None)
             for r in jobs.user_features_frame(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs((approx[u][0] or 0) - (exact[u][0] or 0)) < 1e-6 for u in approx)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.month: r for r in jobs.approx_distinct_users_per_month(spark, sf001).collect()}
    ev = spark.read.parquet(f"{sf001}/analytics.parquet").where("user_id IS NOT NULL AND event_time IS NOT NULL")
    exact = {r.m: (r.u, r.n) for r in ev.groupBy(F.date_format("event_time", "yyyy-MM").alias("m"))
             .agg(F.countDistinct("user_id").alias("u"), F.count("*").alias("n")).collect()}
    assert set(got) == set(exact)
    for m, (u, n) in exact.items():
        assert abs(got[m].approx_users - u) <= 0.05 * u and got[m].events == n


def test_heavy_hitters_exact_top(spark, sf001):
    got = [(r.customer_id, r.est_entries) for r in jobs.heavy_hitter_customers(spark, sf001, k=10).collect()]
    ledger = X.ledger_entries(spark.read.parquet(f"{sf001}/transactions.parquet")).where("customer_id IS NOT NULL")
    exact = ledger.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(10).collect()
    assert got == [(r.customer_id, r["count"]) for r in exact]


def test_sample_size_and_seed(spark, sf001):
    a = jobs.sample_transactions_by_type(spark, sf001, fraction=0.2, seed=5)
    b = jobs.sample_transactions_by_type(spark, sf001, fraction=0.2, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {r.kind: r["count"] for r in a.groupBy("kind").count().collect()}
    ledger = X.ledger_entries(spark.read.parquet(f"{sf001}/transactions.parquet")).withColumn("kind", X.entry_kind())
    for r in ledger.groupBy("kind").count().collect():
        n, f = r["count"], 0.2
        assert abs(sizes.get(r.kind, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
