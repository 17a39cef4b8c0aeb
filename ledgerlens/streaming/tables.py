"""Versioned Parquet tables updated from micro-batches.

A table is a folder of versions ``v=<batch id>``. A micro-batch reads the
newest version older than itself, merges its changes and writes its own
version with overwrite, so replaying a batch after a failure rewrites the
same version: the update is idempotent. Readers take the newest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import dates as D
from ledgerlens.operators import extract as X
from ledgerlens.operators import features as FT
from ledgerlens.sources import sinks


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, path: str) -> list[int]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version (older than ``before`` if given)."""
    vs = [v for v in versions(spark, path) if before is None or v < before]
    return spark.read.parquet(f"{path}/v={vs[-1]}") if vs else None


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    return read_version(spark, path)


def upsert_version(spark: SparkSession, path: str, changes: DataFrame, key: Sequence[str], batch_id: int) -> None:
    """Write version ``batch_id``: the previous version with the rows of
    ``changes`` replacing those of the same key."""
    previous = read_version(spark, path, before=batch_id)
    changes = changes.persist()  # the merge reads them twice
    merged = changes if previous is None else sinks.merge_by_key(previous, changes, key)
    merged.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
    changes.unpersist()


def _match(df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``key`` where null equals null."""
    renamed = keys_df.select(*[F.col(k).alias(f"__k_{k}") for k in key])
    cond = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in key]
    return df.join(renamed, cond, how)


def merge_partials(spark: SparkSession, path: str, partials: DataFrame, key: Sequence[str], batch_id: int,
                   merge) -> DataFrame:
    """Merge new partial aggregates into the partial table at ``path`` and
    write version ``batch_id``; returns the merged rows of the touched keys."""
    previous = read_version(spark, path, before=batch_id)
    touched = partials.select(*key).distinct()
    if previous is None:
        merge(partials).write.mode("overwrite").parquet(f"{path}/v={batch_id}")
    else:
        old_touched = _match(previous, touched, key, "left_semi")
        untouched = _match(previous, touched, key, "left_anti")
        merge(old_touched.unionByName(partials)).unionByName(untouched) \
            .write.mode("overwrite").parquet(f"{path}/v={batch_id}")
    return _match(spark.read.parquet(f"{path}/v={batch_id}"), touched, key, "left_semi")


def refresh_features(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, target: str,
                     as_of=None) -> None:
    """Apply one micro-batch of mixed input rows to the feature table."""
    tx = X.extract_transactions(batch.where(F.col("source") == "transactions")
                                .select("doc_id", "timestamp", "data", "exported_at"))
    users = X.extract_users(batch.where(F.col("source") == "users").select("doc_id", "data", "exported_at"))
    events = batch.where(F.col("source") == "analytics")

    monthly = merge_partials(spark, f"{state_dir}/monthly", FT.monthly_ledger(tx), ["user_id", "month"],
                             batch_id, FT.merge_monthly)
    profiles = merge_partials(spark, f"{state_dir}/profiles", FT.profile_partials(users), ["user_id"],
                              batch_id, FT.merge_profiles)
    attrs = merge_partials(spark, f"{state_dir}/attributes", FT.attribute_partials(events), ["user_id"],
                           batch_id, FT.merge_attributes)

    touched = monthly.select("user_id").unionByName(profiles.select("user_id")) \
        .unionByName(attrs.select("user_id")).distinct()
    all_monthly = read_version(spark, f"{state_dir}/monthly", before=batch_id + 1)
    all_profiles = read_version(spark, f"{state_dir}/profiles", before=batch_id + 1)
    all_attrs = read_version(spark, f"{state_dir}/attributes", before=batch_id + 1)
    tx_cols = FT.finish_transaction_columns(FT.summarize_months(all_monthly.join(touched, "user_id", "left_semi")))
    prof = FT.finish_profiles(all_profiles.join(touched, "user_id", "left_semi"))
    att = FT.finish_attributes(all_attrs.join(touched, "user_id", "left_semi"))
    fresh = FT.assemble(tx_cols, prof, att, as_of=as_of, run_ts=None)
    upsert_version(spark, target, fresh.withColumn("created_at", D.run_stamp(None)), ["user_id"], batch_id)
