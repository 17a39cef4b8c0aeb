"""Jobs: each reads the export tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, **parameters)``. The
folder holds one Parquet table per export (``users``, ``transactions``,
``analytics``, ``csv_drops``). Jobs that must write (staged tables, sinks)
write below the shared ``spark.checkpoint.dir`` folder, each run in a fresh
subfolder unless a run id is given.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import columns as COL
from ledgerlens.functions import dates as D
from ledgerlens.functions import json as J
from ledgerlens.functions import text as T
from ledgerlens.operators import app_events as A
from ledgerlens.operators import drift as DR
from ledgerlens.operators import edits as ED
from ledgerlens.operators import extract as X
from ledgerlens.operators import features as FT
from ledgerlens.operators import graph as G
from ledgerlens.operators import ledger as L
from ledgerlens.operators import ml as ML
from ledgerlens.operators import nested as N
from ledgerlens.operators import privacy as PR
from ledgerlens.operators import quality as Q
from ledgerlens.operators import received as R
from ledgerlens.operators import releases as RL
from ledgerlens.operators import reminders as RM
from ledgerlens.operators import repayment as RP
from ledgerlens.operators import restatements as RS
from ledgerlens.operators import settlement as ST
from ledgerlens.operators import sketches as S
from ledgerlens.operators import versions as V
from ledgerlens.plans import backfill as B
from ledgerlens.plans import pipeline as P
from ledgerlens.sources import csv_drops as C
from ledgerlens.sources import sinks
from ledgerlens.sources.jdbc import jdbc_append, jdbc_read
from ledgerlens.sources.tables import read_table

AS_OF = D.DEFAULT_AS_OF
RUN_TS = dt.datetime(2022, 4, 18, 0, 0, 0, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# ---------------------------------------------------------------- extract


def extract_users(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Users export typed by the user field spec, staged as Parquet."""
    (users,) = _tables(spark, data_dir, "users")
    out = X.extract_users(users)
    if write:
        return sinks.write_and_read(spark, out, config.fresh_work_path(spark, "extract_users"))
    return out


def extract_transactions(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Transactions export typed by the transaction field spec, staged as Parquet."""
    (tx,) = _tables(spark, data_dir, "transactions")
    out = X.extract_transactions(tx)
    if write:
        return sinks.write_and_read(spark, out, config.fresh_work_path(spark, "extract_transactions"))
    return out


# ---------------------------------------------------------------- features


def _feature_inputs(spark: SparkSession, data_dir: str):
    tx, users, analytics = _tables(spark, data_dir, "transactions", "users", "analytics")
    return X.extract_transactions(tx), X.extract_users(users), analytics


def user_features_frame(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS,
                        compat: bool = False) -> DataFrame:
    """The feature table as a lazy plan, without writing it."""
    tx, users, analytics = _feature_inputs(spark, data_dir)
    return FT.user_features(tx, users, analytics, as_of=as_of, run_ts=run_ts, compat=compat)


def user_features(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS,
                  output: str | None = None) -> DataFrame:
    """The per-user feature table, written as Parquet and read back."""
    out = user_features_frame(spark, data_dir, as_of, run_ts)
    return sinks.write_and_read(spark, out, output or config.fresh_work_path(spark, "user_features"))


def user_features_compat(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS,
                         output: str | None = None) -> DataFrame:
    """The feature table under the legacy rules, for comparison with old outputs."""
    out = user_features_frame(spark, data_dir, as_of, run_ts, compat=True)
    return sinks.write_and_read(spark, out, output or config.fresh_work_path(spark, "user_features_compat"))


def user_features_deduped(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS,
                          output: str | None = None) -> DataFrame:
    """Features after dropping repeated rows and superseded transaction versions."""
    tx, users, analytics = _tables(spark, data_dir, "transactions", "users", "analytics")
    current = V.current_versions(tx, versions_col=None)
    users_once = users.distinct()
    out = FT.user_features(X.extract_transactions(current), X.extract_users(users_once), analytics,
                           as_of=as_of, run_ts=run_ts)
    return sinks.write_and_read(spark, out, output or config.fresh_work_path(spark, "user_features_deduped"))


def features_as_of(tx: DataFrame, users: DataFrame, analytics: DataFrame, as_of, run_ts) -> DataFrame:
    """Features from raw exports cut to what was known before as_of 00:00 UTC."""
    cut = D.utc_midnight(as_of)
    tx = tx.where(F.col("exported_at") < cut)
    users = users.where(F.col("exported_at") < cut)
    analytics = analytics.where(F.col("event_time") < cut)
    return FT.user_features(X.extract_transactions(tx), X.extract_users(users), analytics,
                            as_of=as_of, run_ts=run_ts)


def user_features_as_of(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS) -> DataFrame:
    """Point-in-time features as they would have been on ``as_of``."""
    tx, users, analytics = _tables(spark, data_dir, "transactions", "users", "analytics")
    return features_as_of(tx, users, analytics, as_of, run_ts)


def nest_columns(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS) -> DataFrame:
    """Feature table with the three calculated columns packed in one record."""
    return FT.nest_calculated_fields(user_features_frame(spark, data_dir, as_of, run_ts))


# ---------------------------------------------------------------- JSON


def json_path_strict(spark: SparkSession, data_dir: str, path: str = "business_card.coordinates.lat") -> DataFrame:
    """A required value of every user document; the job fails naming the path
    when a document cannot reach it."""
    (users,) = _tables(spark, data_dir, "users")
    read = X.read_path(users, path, out_col="text", present_col="present")
    # The check is a filter, so every action evaluates it, counts included.
    required = F.when(F.col("present"), F.lit(True)).otherwise(
        F.raise_error(F.lit(f"required JSON path is missing: {path}")).cast("boolean"))
    return read.where(required).select("doc_id", "exported_at", J.to_double(F.col("text")).alias("value"))


def json_path_default(spark: SparkSession, data_dir: str, path: str = "rating.stars",
                      default: str | None = "none") -> DataFrame:
    """A value of every user document as text, or a default where unreachable."""
    (users,) = _tables(spark, data_dir, "users")
    read = X.read_path(users, path, out_col="text", present_col="present")
    value = F.when(F.col("present"), F.col("text")).otherwise(F.lit(default).cast("string"))
    return read.select("doc_id", "exported_at", value.alias("value"))


def json_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """User documents projected on the user spec as uncast text."""
    (users,) = _tables(spark, data_dir, "users")
    return X.project_documents(users, J.USER_SPEC).select("doc_id", "exported_at", "record")


def record_field(spark: SparkSession, data_dir: str, field: str = "note") -> DataFrame:
    """One named field of the decoded transaction records, null if absent."""
    (tx,) = _tables(spark, data_dir, "transactions")
    staged = X.project_documents(tx, J.TRANSACTION_SPEC)
    names = J.spec_columns(J.TRANSACTION_SPEC)
    return staged.select("doc_id", "exported_at", J.record_field(F.col("record"), field, names).alias("value"))


def flatten_full_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """User documents as long key/value rows keyed by the full path."""
    (users,) = _tables(spark, data_dir, "users")
    return N.flatten_full_path(users, "data", sep="_")


def flatten_parent_key(spark: SparkSession, data_dir: str, prefix: str = "_") -> DataFrame:
    """User documents as rows keyed by parent.leaf with colliding values listed."""
    (users,) = _tables(spark, data_dir, "users")
    return N.flatten_parent_key(users, "data", prefix=prefix)


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key path of users and transactions documents with kinds and row counts."""
    users, tx = _tables(spark, data_dir, "users", "transactions")
    return N.json_key_census({"users": users, "transactions": tx})


# ---------------------------------------------------------------- inspection


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20, width: int = 50) -> DataFrame:
    """First n transactions rows in a stable order, documents cut to width."""
    (tx,) = _tables(spark, data_dir, "transactions")
    order = [F.col("doc_id").asc_nulls_first(), F.col("exported_at").asc_nulls_first(),
             F.col("timestamp").asc_nulls_first(), F.col("data").asc_nulls_first()]
    top = tx.orderBy(*order).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).alias("row_no"), "doc_id", "timestamp",
        F.substring(F.col("data"), 1, width).alias("data_preview"), "exported_at",
    )


def distinct_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transaction types as written, with their row counts."""
    (tx,) = _tables(spark, data_dir, "transactions")
    t = X.read_path(tx, "transaction_type", out_col="transaction_type")
    return t.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"))


def normalize_device_attributes(spark: SparkSession, data_dir: str, fn=None) -> DataFrame:
    """Device attributes of app events cleaned into comparable values.

    ``fn`` may map each (name, column) pair to a column; by default the
    built-in normalisers of :mod:`ledgerlens.functions.text` are used.
    """
    (events,) = _tables(spark, data_dir, "analytics")
    normal = {
        "language": ("device_language", T.normalize_language),
        "app_version": ("app_version", T.normalize_version),
        "city": ("city_geoIp", T.normalize_city),
        "phone_model": ("device_model", T.normalize_model),
    }
    cols = {}
    for name, (src, default_fn) in normal.items():
        cols[name] = (fn(name, F.col(src)) if fn else default_fn(F.col(src))).alias(name)
    return events.select("event_id", "event_time", "user_id", *cols.values())


# ---------------------------------------------------------------- versions and quality


def _current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each transaction document, decoded."""
    (tx,) = _tables(spark, data_dir, "transactions")
    return X.ledger_entries(V.current_versions(tx, versions_col=None))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    (tx,) = _tables(spark, data_dir, "transactions")
    return X.ledger_entries(tx)


def validation_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Failing row counts per rule of the users and transactions exports."""
    users, tx = _tables(spark, data_dir, "users", "transactions")
    return Q.validation_report(users, tx, as_of)


def quarantine_bad_transactions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Split transactions into a clean typed table and a quarantine with
    reasons; returns the quarantine as written."""
    (tx,) = _tables(spark, data_dir, "transactions")
    clean, bad = Q.split_transactions(tx)
    base = output or config.fresh_work_path(spark, "quarantine_bad_transactions")
    sinks.parquet_sink(clean, f"{base}/clean")
    return sinks.write_and_read(spark, bad, f"{base}/quarantine")


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and multi-version documents of users and transactions."""
    users, tx = _tables(spark, data_dir, "users", "transactions")
    parts = [V.duplicate_summary(df).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                                            "repeated_rows", "multi_version_ids", "max_versions")
             for name, df in (("users", users), ("transactions", tx))]
    return parts[0].unionByName(parts[1])


def dedupe_transactions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Current version of each transaction document, written as a table."""
    (tx,) = _tables(spark, data_dir, "transactions")
    out = V.current_versions(tx).select("doc_id", "timestamp", "data", "exported_at", "versions")
    return sinks.write_and_read(spark, out, output or config.fresh_work_path(spark, "dedupe_transactions"))


def latest_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile of each user, typed by the user spec."""
    (users,) = _tables(spark, data_dir, "users")
    latest = X.extract_users(V.current_versions(users))
    return latest.select("doc_id", "id", "user_last_activity", "user_signup_date", "rating", "exported_at",
                         "versions")


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct profile version with the period it was current."""
    (users,) = _tables(spark, data_dir, "users")
    hist = X.extract_users(V.version_history(users))
    return hist.select("doc_id", F.col("version_no").cast("int"), "valid_from", "valid_to", "id",
                       "user_last_activity", "user_signup_date", "rating")


def business_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business names shared by several accounts, case and outer spaces ignored."""
    (users,) = _tables(spark, data_dir, "users")
    latest = V.current_versions(users, versions_col=None)
    named = X.read_path(latest, "business_name", out_col="raw_name") \
        .select("doc_id", T.business_name_key(F.col("raw_name")).alias("name"))
    return named.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("accounts"), F.min("doc_id").alias("first_account")) \
        .where(F.col("accounts") >= 2)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per current rating value."""
    (users,) = _tables(spark, data_dir, "users")
    latest = X.extract_users(V.current_versions(users, versions_col=None))
    return latest.groupBy("rating").agg(F.count(F.lit(1)).alias("users"))


# ---------------------------------------------------------------- ledger analyses


def monthly_ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and month: credit, debit and total amounts and counts."""
    return L.monthly_ledger_summary(_ledger(spark, data_dir))


def daily_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, amounts and users by kind of entry, current versions only."""
    return L.daily_transaction_volume(_current_ledger(spark, data_dir))


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net balance of every shopkeeper's customer over current entries."""
    return L.customer_balances(_current_ledger(spark, data_dir))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance of each account after every entry."""
    return L.running_balance(_current_ledger(spark, data_dir)).drop("customer_net_balance_after_transaction")


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose stated balance disagrees with the recomputed balance."""
    return L.balance_reconciliation(L.running_balance(_current_ledger(spark, data_dir)))


def top_users_by_volume(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top-k shopkeepers by total amount over current entries."""
    return L.top_users_by_volume(_current_ledger(spark, data_dir), k)


def transaction_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mix of transaction types as written."""
    return L.transaction_type_mix(_ledger(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of user ids missing from the users export."""
    (users,) = _tables(spark, data_dir, "users")
    known = X.extract_users(users).where(F.col("id").isNotNull())
    return L.orphan_transactions(_ledger(spark, data_dir), known)


def inactive_users(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 60) -> DataFrame:
    """Users with a profile and no entry in the last ``days`` days."""
    (users,) = _tables(spark, data_dir, "users")
    known = X.extract_users(users).where(F.col("id").isNotNull())
    return L.inactive_users(known, _ledger(spark, data_dir), as_of, days)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of signup cohorts."""
    (users,) = _tables(spark, data_dir, "users")
    return L.signup_cohort_retention(X.extract_users(users), _ledger(spark, data_dir))


def transaction_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and longest gaps between a user's consecutive entries."""
    return L.transaction_gap_stats(_current_ledger(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export day, rows exported more than two days after creation."""
    return L.late_arrivals_report(_ledger(spark, data_dir))


def timestamp_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose timestamp text and creation second name different days."""
    return L.timestamp_disagreement(_ledger(spark, data_dir))


def dormant_reactivation(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Users returning after ``days`` or more idle days."""
    return L.dormant_reactivation(_ledger(spark, data_dir), days)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with an amount extreme for their shopkeeper."""
    return L.amount_outliers(_current_ledger(spark, data_dir))


def payment_method_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by month, kind and payment method with subtotals."""
    return L.payment_method_rollup(_ledger(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Open customer balances by age bucket."""
    return L.receivables_aging(L.customer_balances(_current_ledger(spark, data_dir)), as_of)


def note_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies of the notes of current entries."""
    (tx,) = _tables(spark, data_dir, "transactions")
    return L.note_word_counts(V.current_versions(tx, versions_col=None))


def city_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger volume by the city of each user's first app event."""
    (events,) = _tables(spark, data_dir, "analytics")
    city = FT.first_attributes(events).select("user_id", "city")
    return L.city_transaction_volume(_ledger(spark, data_dir), city)


# ---------------------------------------------------------------- app events


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sight, events and users of each app release."""
    return A.app_version_adoption(*_tables(spark, data_dir, "analytics"))


def device_language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per device language of their first recorded attributes."""
    return A.device_language_distribution(*_tables(spark, data_dir, "analytics"))


def hourly_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users by weekday and hour."""
    return A.hourly_activity_heatmap(*_tables(spark, data_dir, "analytics"))


def app_event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboarding funnel: first_open, add_transaction, send_reminder."""
    return A.app_event_funnel(*_tables(spark, data_dir, "analytics"))


def app_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions of each user's app events."""
    (events,) = _tables(spark, data_dir, "analytics")
    return A.app_sessions(events, gap_minutes)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling active users per day."""
    return A.rolling_active_users(*_tables(spark, data_dir, "analytics"))


def approx_distinct_users_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per month."""
    return A.approx_distinct_users_per_month(*_tables(spark, data_dir, "analytics"))


# ---------------------------------------------------------------- sketches


def median_monthly_amount_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-user median of monthly amount sums."""
    return S.median_monthly_amount_approx(_ledger(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles per kind of entry."""
    return S.approx_amount_quantiles(_ledger(spark, data_dir))


def sample_transactions_by_type(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    """Stratified sample of ledger rows, the same fraction of each kind."""
    (tx,) = _tables(spark, data_dir, "transactions")
    decoded = X.ledger_entries(tx, keep_doc=True)
    return S.sample_by_kind(decoded, fraction, seed).select("doc_id", "timestamp", "data", "exported_at", "kind")


def heavy_hitter_customers(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Top customers by number of ledger entries."""
    return S.heavy_hitters(_ledger(spark, data_dir), "customer_id", k)


# ---------------------------------------------------------------- pipeline


def extract_tables(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Stage the three typed tables as Parquet, register them as views and
    report rows in, rows staged and bad documents per table."""
    stage_dir = stage_dir or config.fresh_work_path(spark, "extract_tables")
    paths = P.extract(spark, P.read_inputs(spark, data_dir), stage_dir)
    return P.extract_summary(spark, data_dir, paths)


def etl_run(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS, url: str | None = None,
            table: str | None = None, user: str | None = None, password: str | None = None,
            driver: str | None = None) -> DataFrame:
    """Extract, build the features and append them to a relational table;
    returns the rows this run appended. Without ``url``, which a cluster
    needs, the sink is an in-process database, and without ``table`` a new
    table is created."""
    options = P.sink_options(spark, url, table, user=user, password=password, driver=driver)
    return P.etl_run(spark, P.read_inputs(spark, data_dir), config.fresh_work_path(spark, "etl_run"), options,
                     as_of=as_of, run_ts=run_ts)


def etl_run_from_csv(spark: SparkSession, data_dir: str, csv_dir: str, as_of=AS_OF, run_ts=RUN_TS,
                     url: str | None = None, table: str | None = None, user: str | None = None,
                     password: str | None = None, driver: str | None = None) -> DataFrame:
    """The job of ``etl_run`` over the exports and the CSV files received since,
    which lie below ``csv_dir`` (see ``sources.csv_drops.read_files``)."""
    options = P.sink_options(spark, url, table, user=user, password=password, driver=driver)
    work = config.fresh_work_path(spark, "etl_run_from_csv")
    tables = P.merge_received(spark, P.read_inputs(spark, data_dir), C.read_files(spark, csv_dir), work)
    return P.etl_run(spark, tables, work, options, as_of=as_of, run_ts=run_ts)


def load_features_jdbc(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS, url: str | None = None,
                       table: str | None = None, user: str | None = None, password: str | None = None,
                       driver: str | None = None) -> DataFrame:
    """Append the staged feature table to a relational table and read it back."""
    work = config.fresh_work_path(spark, "load_features_jdbc")
    staged = sinks.write_and_read(spark, user_features_frame(spark, data_dir, as_of, run_ts), f"{work}/features")
    options = P.sink_options(spark, url, table, user=user, password=password, driver=driver)
    jdbc_append(staged, options)
    return jdbc_read(spark, options)


def resume_after_stop(spark: SparkSession, data_dir: str, run_id: str | None = None, as_of=AS_OF,
                      run_ts=RUN_TS, stop_after: str | None = None, work_dir: str | None = None) -> DataFrame:
    """The whole job keyed by ``run_id``: finished stages are reused after a
    stop, and the sink holds each user once per run id. Without a run id a
    new run starts; a restart passes the run id of the stopped run."""
    run_id = run_id or f"run-{D.as_date(as_of).isoformat()}-{uuid.uuid4().hex[:12]}"
    base = work_dir or config.work_path(spark, "resume_after_stop")
    run_dir = f"{base}/runs/{run_id}"
    return P.resumable_run(spark, data_dir, run_dir, f"{base}/sink", run_id, as_of=as_of, run_ts=run_ts,
                           stop_after=stop_after)


# ---------------------------------------------------------------- backfill and maintenance


def partitioned_transactions_write(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed transactions written partitioned by creation month; returns the
    partitions read back with row counts."""
    (tx,) = _tables(spark, data_dir, "transactions")
    typed = B.partitioned_by_month(X.extract_transactions(tx))
    path = output or config.fresh_work_path(spark, "partitioned_transactions")
    return B.write_partitioned(spark, typed, path, "month")


def feature_table_upsert(spark: SparkSession, data_dir: str, old_as_of="2022-01-01", new_as_of=AS_OF,
                         run_ts=RUN_TS, target: str | None = None) -> DataFrame:
    """Merge a new feature run into the existing feature table by user."""
    tx, users, analytics = _tables(spark, data_dir, "transactions", "users", "analytics")
    target = target or config.fresh_work_path(spark, "feature_table")
    existing = sinks.write_and_read(spark, features_as_of(tx, users, analytics, old_as_of, run_ts), f"{target}/v1")
    new_run = features_as_of(tx, users, analytics, new_as_of, run_ts)
    merged = B.upsert_features(existing, new_run)
    return sinks.write_and_read(spark, merged, f"{target}/v2")


def monthly_feature_snapshots(spark: SparkSession, data_dir: str, first="2020-07-01", last="2022-04-01",
                              run_ts=RUN_TS, output: str | None = None) -> DataFrame:
    """The feature table as of the first day of every month, written
    partitioned by snapshot_date."""
    tx, users, analytics = _tables(spark, data_dir, "transactions", "users", "analytics")
    snaps = B.feature_snapshots(X.extract_transactions(tx), X.extract_users(users), analytics, first, last, run_ts)
    path = output or config.fresh_work_path(spark, "monthly_feature_snapshots")
    snaps.write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
    back = spark.read.parquet(path)
    return back.select(F.col("snapshot_date").cast("date"), *FT.FEATURE_COLUMNS)


# ---------------------------------------------------------------- received CSV files

def _ingest(spark: SparkSession, data_dir: str, source: str, columns: list[str], output: str | None):
    (drops,) = _tables(spark, data_dir, "csv_drops")
    parsed = C.parse_drops(drops, source)
    base = output or config.fresh_work_path(spark, f"csv_ingest_{source}")
    sinks.parquet_sink(C.quarantine(parsed), f"{base}/quarantine")
    return C.records(parsed, columns), base


def csv_ingest_transactions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Records of the received transaction CSV files; malformed ones quarantined."""
    recs, base = _ingest(spark, data_dir, "transactions", R.TX_COLUMNS, output)
    return sinks.write_and_read(spark, recs, f"{base}/records")


def csv_ingest_users(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Records of the received users CSV files; malformed ones quarantined."""
    recs, base = _ingest(spark, data_dir, "users", R.USER_COLUMNS, output)
    return sinks.write_and_read(spark, recs, f"{base}/records")


def csv_ingest_analytics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed event rows of the received analytics CSV files."""
    (drops,) = _tables(spark, data_dir, "csv_drops")
    parsed = C.parse_drops(drops, "analytics")
    base = output or config.fresh_work_path(spark, "csv_ingest_analytics")
    sinks.parquet_sink(C.quarantine(parsed), f"{base}/quarantine")
    return sinks.write_and_read(spark, R.typed_events(parsed), f"{base}/records")


def csv_drop_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received file: records, malformed records, byte order mark, CRLF."""
    return C.manifest(*_tables(spark, data_dir, "csv_drops"))


def merge_transaction_drops(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Upsert received transaction records into the transactions table,
    keeping the newest version of each document."""
    tx, drops = _tables(spark, data_dir, "transactions", "csv_drops")
    parsed = C.parse_drops(drops, "transactions")
    base = output or config.fresh_work_path(spark, "merge_transaction_drops")
    sinks.parquet_sink(C.quarantine(parsed), f"{base}/quarantine")
    return sinks.write_and_read(spark, R.merge_transactions(tx, parsed, drops), f"{base}/merged")


def load_files_all_or_nothing(spark: SparkSession, data_dir: str, target: str | None = None,
                              stop_at_bad_document: bool = False) -> DataFrame:
    """Append each received transactions file to ``target`` as a whole, or not
    at all if one of its records is malformed or holds no document; returns
    the outcome of every file. ``stop_at_bad_document`` fails the job instead,
    before anything is written, if any file holds a bad document."""
    (drops,) = _tables(spark, data_dir, "csv_drops")
    files = drops.where(F.col("source") == "transactions")
    work = config.fresh_work_path(spark, "load_files_all_or_nothing")
    parsed = sinks.write_and_read(spark, C.parse_drops(files), f"{work}/records")
    verdicts = sinks.write_and_read(spark, R.judge_files(files, parsed), f"{work}/verdicts")
    if stop_at_bad_document:
        bad = verdicts.where("reason = 'bad_document'").orderBy("drop_id").first()
        if bad:
            raise ValueError(f"record {bad.first_bad_record} of {bad.file_name} holds no valid document")
    sinks.parquet_sink(R.records_of_accepted(parsed, verdicts), target or f"{work}/transactions", mode="append")
    return verdicts


# ---------------------------------------------------------------- graph and models


def shared_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked by a shared phone number or device token, grouped."""
    (users,) = _tables(spark, data_dir, "users")
    staged = X.decode_documents(users, [J.field("id", "id"), J.field("mobile", "business_card.mobile_no"),
                                        J.field("token", "fcm_token")])
    ids = staged.where(F.col("id").isNotNull())
    links = ids.select(F.col("id").alias("node"), F.concat(F.lit("m:"), F.col("mobile")).alias("link")) \
        .where(F.col("mobile").isNotNull() & (F.col("mobile") != "")) \
        .unionByName(ids.select(F.col("id").alias("node"), F.concat(F.lit("t:"), F.col("token")).alias("link"))
                     .where(F.col("token").isNotNull() & (F.col("token") != "")))
    comps = G.connected_components(links)
    return G.groups_of_at_least(comps.withColumnRenamed("node", "user_id"), "user_id", 2)


def user_segments_kmeans(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 42,
                         model_path: str | None = None) -> DataFrame:
    """Behaviour segments of transacting users from standardized features."""
    features = sinks.write_and_read(spark, user_features_frame(spark, data_dir),
                                    config.fresh_work_path(spark, "segment_features"))
    segments, model = ML.segment_users(features, k, seed)
    model.write().overwrite().save(model_path or config.fresh_work_path(spark, "segment_model"))
    return segments


def churn_prediction(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon_days: int = 60, seed: int = 42,
                     model_path: str | None = None) -> DataFrame:
    """Train on past behaviour to predict which users stop recording entries;
    saves the model and a report with the test ROC AUC next to it."""
    (tx,) = _tables(spark, data_dir, "transactions")
    examples = sinks.write_and_read(spark, ML.churn_examples(X.ledger_entries(tx), as_of, horizon_days),
                                    config.fresh_work_path(spark, "churn_examples"))
    scores, model, auc = ML.train_churn(examples, seed)
    _save_model(spark, model, auc, model_path or config.fresh_work_path(spark, "churn_model"))
    return scores


def repayment_prediction(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon_days: int = 60, seed: int = 42,
                         model_path: str | None = None) -> DataFrame:
    """Predict for every credit whether the customer repays it within the
    horizon; saves the model and a report with the test ROC AUC next to it."""
    examples = sinks.write_and_read(spark, RP.credit_examples(_current_ledger(spark, data_dir), as_of, horizon_days),
                                    config.fresh_work_path(spark, "repayment_examples"))
    scores, model, auc = RP.train_repayment(examples, seed)
    _save_model(spark, model, auc, model_path or config.fresh_work_path(spark, "repayment_model"))
    return scores


def _save_model(spark: SparkSession, model, auc: float | None, path: str) -> None:
    """Save a fitted pipeline, if there is one, and its test ROC AUC below it."""
    if model is not None:
        model.write().overwrite().save(path)
    spark.createDataFrame([(float(auc) if auc is not None else None,)], "test_roc_auc DOUBLE") \
        .write.mode("overwrite").json(f"{path}/report")


# ---------------------------------------------------------------- column-level operators


def json_decode_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with ``data`` decoded in place into a record of the
    transaction spec fields, as uncast text (null for an invalid document)."""
    (tx,) = _tables(spark, data_dir, "transactions")
    return X.project_documents(tx, J.TRANSACTION_SPEC, out_col="__record__") \
        .withColumn("data", F.col("__record__")).drop("__record__")


def json_expand_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with one typed column added per spec field; the other
    columns, the document included, stay."""
    (tx,) = _tables(spark, data_dir, "transactions")
    return X.decode_documents(tx, J.TRANSACTION_SPEC, keep_doc=True)


def filter_by_type(spark: SparkSession, data_dir: str, value: str = "credit") -> DataFrame:
    """Typed transactions whose type is exactly ``value``."""
    (tx,) = _tables(spark, data_dir, "transactions")
    return COL.filter_by_type(X.extract_transactions(tx), value)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calculated monthly fields of every transacting user, by user id."""
    features = user_features_frame(spark, data_dir)
    cols = ["user_id"] + [c for c in features.columns if c.startswith("calculated_fields_")]
    return COL.sort_by_key(features.select(*cols), "user_id")


def flatten_documents_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """User documents as one text column per key path (keys joined with '_')."""
    (users,) = _tables(spark, data_dir, "users")
    return N.flatten_documents_wide(users, "data", sep="_")


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of every shopkeeper-customer account."""
    return L.customer_statements(_current_ledger(spark, data_dir))


def activity_streaks(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Longest and current runs of consecutive active days per shopkeeper."""
    return L.activity_streaks(_current_ledger(spark, data_dir), as_of)


def credit_settlement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When customers repaid each credit, oldest first, and what is still open."""
    return ST.credit_settlement_times(_current_ledger(spark, data_dir))


def entry_faults_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty ledger entries per app version their shopkeeper used at the time."""
    tx, events = _tables(spark, data_dir, "transactions", "analytics")
    return RL.entry_faults_by_release(V.current_versions(tx, versions_col=None), events)


def entry_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of a ledger entry that changed after its first export."""
    return ED.entry_edit_log(*_tables(spark, data_dir, "transactions"))


def reminder_effect(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Repayments in the week before and the week after payment reminders."""
    (events,) = _tables(spark, data_dir, "analytics")
    return RM.reminder_effect(_current_ledger(spark, data_dir), events, as_of, days)


def month_restatements(spark: SparkSession, data_dir: str, close_days: int = 5) -> DataFrame:
    """Ledger totals of each month when it was closed and now."""
    return RS.month_restatements(*_tables(spark, data_dir, "transactions"), close_days)


def feature_drift_report(spark: SparkSession, data_dir: str, old_as_of="2022-01-01", new_as_of=AS_OF) -> DataFrame:
    """How far each user feature has shifted between two dates."""
    old, new = (user_features_as_of(spark, data_dir, as_of=day) for day in (old_as_of, new_as_of))
    features = [c for c in old.columns if c not in ("user_id", "user_last_activity", "created_at")]
    return DR.feature_drift(old, new, features)


def pseudonymized_exports(spark: SparkSession, data_dir: str, secret: str | None = None, output: str | None = None) -> DataFrame:
    """The three exports for outside analysts, with pseudonyms for ids; returns
    the shared transactions. Without ``secret`` a new one is drawn and
    forgotten, so later exports cannot be joined to this one."""
    users, tx, events = _tables(spark, data_dir, "users", "transactions", "analytics")
    output = output or config.fresh_work_path(spark, "pseudonymized_exports")
    for name, table in PR.pseudonymize(users, tx, events, secret or secrets.token_hex(32)).items():
        sinks.parquet_sink(table, f"{output}/{name}")
    return spark.read.parquet(f"{output}/transactions")
