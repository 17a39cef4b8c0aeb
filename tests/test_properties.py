"""Results do not depend on row order or on how the input is partitioned."""

from pyspark.sql import functions as F

from ledgerlens.operators import extract as X
from ledgerlens.operators import features as FT
from ledgerlens.operators import ledger as L
from ledgerlens.operators import versions as V


def _inputs(spark, d, parts=None):
    tables = [spark.read.parquet(f"{d}/{t}.parquet") for t in ("transactions", "users", "analytics")]
    if parts:
        tables = [t.repartition(parts).orderBy(F.rand(parts)) for t in tables]
    return tables


def test_features_ignore_partitioning(spark, sf001):
    results = []
    for parts, shuffle in ((None, "8"), (3, "3"), (11, "17")):
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        tx, users, events = _inputs(spark, sf001, parts)
        results.append(sorted(FT.user_features(X.extract_transactions(tx), X.extract_users(users), events,
                                               as_of="2022-04-18", run_ts="2022-04-18T00:00:00").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]


def test_running_balance_ignores_partitioning(spark, sf001):
    out = []
    for parts in (None, 5):
        tx = _inputs(spark, sf001, parts)[0]
        current = V.current_versions(tx, versions_col=None)
        out.append(sorted(L.running_balance(X.ledger_entries(current)).collect()))
    assert out[0] == out[1]
