"""Structured Streaming jobs.

Every job reads a landing folder with a file source, keeps its progress and
state in a checkpoint folder, and writes its target so that a restart after
a stop at any point neither skips nor repeats input:

* file sources remember which files were taken in the checkpoint;
* targets written from ``foreachBatch`` are keyed by batch id, so a batch
  that is replayed after a failure rewrites the same output;
* stateful operators (aggregations, de-duplication) keep their state in the
  checkpoint's state store.

``run_available`` processes everything that has landed and stops, which is
how a scheduled run or a restart after a stop consumes a backlog.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import materialize
from ledgerlens.operators import extract as X
from ledgerlens.operators import ordered as O
from ledgerlens.operators.ledger import HOUR, account_entries, exact
from ledgerlens.sources import csv_drops as C
from ledgerlens.streaming import tables as T

RAW_TRANSACTIONS = "doc_id STRING, timestamp STRING, data STRING, exported_at TIMESTAMP"
RAW_USERS = "doc_id STRING, data STRING, exported_at TIMESTAMP"
RAW_EVENTS = ("event_id BIGINT, event_time TIMESTAMP, user_id STRING, event_name STRING, device_language STRING, "
              "city_geoIp STRING, app_version STRING, device_model STRING")


def run_available(writer, checkpoint: str, timeout_s: float | None = None) -> None:
    """Start a stream over all available input, wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()


def parquet_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# ---------------------------------------------------------------- CSV autoload


def csv_autoload(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 max_files: int | None = None, max_bytes: int = 1 << 30) -> None:
    """Parse transaction CSV files as they land (named ``<drop_id>.csv``, or
    any text file in a folder that ends in the drop id) and
    append their well-formed records to ``target/records``; malformed ones go
    to ``target/quarantine``. Each micro-batch writes under its batch id and
    takes up to ``max_bytes`` of files, so many small files need few of them,
    or up to ``max_files`` files if that is given."""
    reader = spark.readStream.format("binaryFile").option("pathGlobFilter", "*.{csv,txt}").option("recursiveFileLookup", "true") \
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", max_bytes)
    files = reader.load(landing).select(
        F.regexp_extract(F.col("path"), r"([0-9]+)(?:\.csv|/[^/]*\.txt)$", 1).cast("bigint").alias("drop_id"),
        F.decode(F.col("content"), "UTF-8").alias("body"))
    parsed = files.mapInPandas(C._parse_batches, C.RECORD_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        recs = C.records(batch, ["doc_id", "timestamp", "data"])
        recs.write.mode("overwrite").parquet(os.path.join(target, "records", f"batch={batch_id}"))
        C.quarantine(batch).write.mode("overwrite").parquet(os.path.join(target, "quarantine", f"batch={batch_id}"))
        batch.unpersist()

    run_available(parsed.writeStream.foreachBatch(write), checkpoint)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch folders of a foreachBatch target, without the batch column."""
    df = spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)
    return df.select(*[f.name for f in spark.createDataFrame([], schema).schema.fields])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ---------------------------------------------------------------- per-user totals


def user_totals(spark: SparkSession, landing: str, target: str, checkpoint: str,
                max_files: int | None = None) -> None:
    """Per-user credit, debit and row totals kept by a stateful streaming
    aggregation (no watermark: late rows always count) and upserted into a
    versioned target table after every micro-batch."""
    rows = X.ledger_entries(parquet_stream(spark, landing, RAW_TRANSACTIONS, max_files))
    totals = rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum(F.when(F.col("transaction_type") == "credit", exact(F.col("amount"))))
        .alias("credit_amount"),
        F.count_if(F.col("transaction_type") == "credit").alias("credit_rows"),
        F.sum(F.when(F.col("transaction_type") == "debit", exact(F.col("amount"))))
        .alias("debit_amount"),
        F.count_if(F.col("transaction_type") == "debit").alias("debit_rows"),
        F.count(F.lit(1)).alias("total_rows"))
    shaped = totals.select("user_id", F.col("credit_amount").cast("double"), "credit_rows",
                           F.col("debit_amount").cast("double"), "debit_rows", "total_rows")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        T.upsert_version(spark, target, batch, ["user_id"], batch_id)

    run_available(shaped.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


# ---------------------------------------------------------------- de-duplication


def dedupe_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Pass each doc_id once, at its first arrival (least exported_at, then
    least data text, nulls first); later copies and versions are dropped.

    Each micro-batch keeps the least row per doc_id, which is reduced before
    the shuffle, and leaves out ids that earlier batches wrote. The target
    itself, one folder per batch id, is the record of seen ids, so restarts
    never pass one twice and a replayed batch rewrites its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        order = F.struct(F.col("exported_at").isNull().alias("undated"), "exported_at", "data", "timestamp")
        firsts = batch.groupBy("doc_id").agg(F.min(order).alias("first"))
        if _exists(spark, target):
            seen = spark.read.schema("doc_id STRING, batch BIGINT").parquet(target) \
                .where(F.col("batch") < batch_id).select(F.col("doc_id").alias("seen_id"))
            firsts = firsts.join(seen, F.col("doc_id").eqNullSafe(F.col("seen_id")), "left_anti")
        firsts.select("doc_id", "first.timestamp", "first.data", "first.exported_at") \
            .write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))

    run_available(parquet_stream(spark, landing, RAW_TRANSACTIONS, max_files).writeStream.foreachBatch(write), checkpoint)


# ---------------------------------------------------------------- credit alerts

ALERT = "doc_id STRING, user_id STRING, customer_id STRING, alerted_at TIMESTAMP, balance DECIMAL(18,2)"
ACCOUNT = ["user_id", "customer_id"]


def credit_alerts(spark: SparkSession, landing: str, entries: str, target: str, checkpoint: str,
                  limit: int = 10_000, max_files: int | None = None) -> None:
    """Append an alert to ``target`` for every entry that lifts what a customer
    owes a shopkeeper from at most ``limit`` to more.

    One stream passes each landed document once, to ``entries``. A second one
    reads these, adds running sums to the balances that earlier micro-batches
    left and writes the alerts and new balances under its batch id, below
    ``checkpoint``. A third one delivers the alerts. Each starts when the one
    before has finished, so it never reads a batch that is still to be written
    again. The file sink records which files belong to finished batches, so no
    alert is lost or repeated after a stop.
    """
    balances, risen = f"{checkpoint}/tables/balances", f"{checkpoint}/tables/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Undated entries come last.
        at = F.coalesce(F.unix_micros("exported_at"), F.lit(2**63 - 1))
        moves = materialize(account_entries(X.ledger_entries(batch)).select(
            "doc_id", *ACCOUNT, "exported_at", at.alias("at"), F.round("signed", 2).cast("decimal(38,2)").alias("signed")))
        before = T.read_version(spark, balances, before=batch_id)
        if before is None:
            before = spark.createDataFrame([], "user_id STRING, customer_id STRING, balance DECIMAL(38,2)")
        hour = F.floor(F.col("at") / F.lit(HOUR * 1_000_000))
        after = O.running_sum(moves, ACCOUNT, ["at", "doc_id"], hour, "signed", "moved").join(before, ACCOUNT, "left") \
            .withColumn("balance", F.coalesce("balance", F.lit(0)) + F.col("moved"))
        after.where((F.col("balance") > limit) & (F.col("balance") - F.col("signed") <= limit)) \
            .select("doc_id", *ACCOUNT, F.col("exported_at").alias("alerted_at"), F.col("balance").try_cast("decimal(18,2)").alias("balance")) \
            .write.mode("overwrite").parquet(f"{risen}/batch={batch_id}")
        before.unionByName(moves.select(*ACCOUNT, F.col("signed").alias("balance"))) \
            .groupBy(*ACCOUNT).agg(F.sum("balance").cast("decimal(38,2)").alias("balance")) \
            .write.mode("overwrite").parquet(f"{balances}/v={batch_id}")

    dedupe_stream(spark, landing, entries, f"{checkpoint}/entries", max_files)
    if not _exists(spark, entries):
        return
    passed = parquet_stream(spark, entries, RAW_TRANSACTIONS).select("doc_id", "timestamp", "data", "exported_at")
    run_available(passed.writeStream.foreachBatch(write), f"{checkpoint}/balances")
    if _exists(spark, risen):
        alerts = parquet_stream(spark, risen, ALERT).select("doc_id", *ACCOUNT, "alerted_at", "balance")
        run_available(alerts.writeStream.format("parquet").option("path", target), f"{checkpoint}/delivery")


# ---------------------------------------------------------------- watermarked daily volume


def daily_volume(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 watermark: str = "2 days", max_files: int | None = None, rsd: float = 0.01) -> None:
    """Rows, amount and approximate users per UTC export day and kind, in
    tumbling one-day windows on exported_at. A row later than the watermark
    (two days behind the latest export time seen) is dropped. The versioned
    target is updated after every micro-batch, so it also holds the days that
    are still open. There is one row per day and kind, however large the ledger,
    so a few partitions hold the state."""
    rows = X.ledger_entries(parquet_stream(spark, landing, RAW_TRANSACTIONS, max_files))
    rows = rows.withColumn("kind", X.entry_kind()).withWatermark("exported_at", watermark)
    agg = rows.groupBy(F.window("exported_at", "1 day"), "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(exact(F.col("amount"))).cast("double").alias("amount"),
        F.approx_count_distinct("user_id", rsd).alias("users"))
    out = agg.select(F.to_date(F.col("window.start")).alias("day"), "kind", "rows", "amount", "users")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        T.upsert_version(spark, target, batch, ["day", "kind"], batch_id)

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), 8))
    try:
        run_available(out.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


# ---------------------------------------------------------------- incremental features


def feature_refresh(spark: SparkSession, landings: dict[str, str], state_dir: str, target: str,
                    checkpoint: str, as_of=None, max_files: int | None = None) -> None:
    """Keep the feature table current from three landing folders.

    Each micro-batch reduces its new rows to mergeable partials (monthly
    ledger rollup, profile partials, first attributes), merges them into the
    partial tables kept under ``state_dir``, recomputes the features of the
    users it touched from those partials only, and upserts them into the
    versioned ``target``. Late rows simply join their user's partials.
    """
    tx = parquet_stream(spark, landings["transactions"], RAW_TRANSACTIONS, max_files)
    users = parquet_stream(spark, landings["users"], RAW_USERS, max_files)
    events = parquet_stream(spark, landings["analytics"], RAW_EVENTS, max_files)
    changes = tx.withColumn("source", F.lit("transactions")) \
        .unionByName(users.withColumn("source", F.lit("users")), allowMissingColumns=True) \
        .unionByName(events.withColumn("source", F.lit("analytics")), allowMissingColumns=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        T.refresh_features(spark, batch, batch_id, state_dir, target, as_of)

    run_available(changes.writeStream.foreachBatch(apply), checkpoint)


