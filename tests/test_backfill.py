"""Point-in-time features, snapshots, upserts and partitioned writes."""

from ledgerlens import jobs
from ledgerlens.operators import extract as X
from ledgerlens.operators import features as FT


def _inputs(spark, d):
    return [spark.read.parquet(f"{d}/{t}.parquet") for t in ("transactions", "users", "analytics")]


def test_as_of_after_everything_equals_features_but_null_event_times(spark, sf001):
    tx, users, events = _inputs(spark, sf001)
    late = jobs.features_as_of(tx, users, events, "2030-01-01", jobs.RUN_TS)
    full = FT.user_features(X.extract_transactions(tx), X.extract_users(users),
                            events.where("event_time IS NOT NULL"), as_of="2030-01-01", run_ts=jobs.RUN_TS)
    assert sorted(late.collect()) == sorted(full.collect())


def test_upsert_keeps_old_users_and_takes_new_rows(spark, sf001):
    merged = jobs.feature_table_upsert(spark, sf001)
    tx, users, events = _inputs(spark, sf001)
    old = jobs.features_as_of(tx, users, events, "2022-01-01", jobs.RUN_TS)
    new = jobs.features_as_of(tx, users, events, "2022-04-18", jobs.RUN_TS)
    expected = new.unionByName(old.join(new.select("user_id"), "user_id", "left_anti"))
    assert merged.count() == merged.select("user_id").distinct().count()
    assert sorted(merged.collect()) == sorted(expected.collect())


def test_partitioned_write_counts(spark, sf001):
    parts = jobs.partitioned_transactions_write(spark, sf001).collect()
    total = spark.read.parquet(f"{sf001}/transactions.parquet").count()
    assert sum(r.rows for r in parts) == total
    assert all(r.month is None or len(r.month) == 7 for r in parts)
