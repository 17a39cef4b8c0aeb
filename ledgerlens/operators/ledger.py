"""Ledger analyses over decoded transaction rows.

Inputs are frames from :func:`ledgerlens.operators.extract.ledger_entries`:
the raw columns plus user_id, transaction_type, amount (DOUBLE), customer_id,
creation_timestamp and transaction_timestamp seconds, the balance the app
showed and the note. Groupings are partial aggregates; ordered work per user
or account goes through :mod:`ledgerlens.operators.ordered`, so a hot user
is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import materialize
from ledgerlens.functions import dates as D
from ledgerlens.functions import text as T
from ledgerlens.operators import ordered as O
from ledgerlens.operators.extract import entry_kind

HOUR = 3600

#: Amounts are summed to the millionth, so that the order of rows makes no difference.
EXACT = "decimal(26,6)"


def exact(amount: Column) -> Column:
    """A number as an exact decimal; null from 1e20 on, which no ledger amount reaches."""
    return amount.try_cast(EXACT)


def with_month(ledger: DataFrame) -> DataFrame:
    """Add ``month``: 'YYYY-MM' of the leading date of the timestamp text."""
    return ledger.withColumn("month", D.year_month(D.leading_date(F.col("timestamp"))))


def monthly_ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per user and month: credit, debit and total amounts and counts."""
    rows = with_month(ledger).where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id", "month").agg(
        F.sum(F.when(F.col("transaction_type") == "credit", F.col("amount"))).alias("credit_amount"),
        F.count_if(F.col("transaction_type") == "credit").alias("credit_rows"),
        F.sum(F.when(F.col("transaction_type") == "debit", F.col("amount"))).alias("debit_amount"),
        F.count_if(F.col("transaction_type") == "debit").alias("debit_rows"),
        F.sum("amount").alias("total_amount"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count("amount").alias("amount_rows"),
    )


def daily_transaction_volume(current: DataFrame) -> DataFrame:
    """Per transaction day and kind: rows, amount and distinct users."""
    rows = current.select(D.epoch_to_date(F.col("transaction_timestamp")).alias("day"),
                          entry_kind().alias("kind"), "amount", "user_id")
    return rows.groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"),
        F.count_distinct("user_id").alias("users"))


def account_entries(current: DataFrame) -> DataFrame:
    """Rows that move a customer balance: known user and customer, type
    exactly credit or debit; with the exact signed amount."""
    rows = current.where(F.col("user_id").isNotNull() & F.col("customer_id").isNotNull()
                         & F.col("transaction_type").isin("credit", "debit"))
    amount = F.coalesce(exact(F.col("amount")), F.lit(0).cast(EXACT))
    signed = F.when(F.col("transaction_type") == "debit", -amount).otherwise(amount)
    return rows.withColumn("signed", signed)


def customer_balances(current: DataFrame) -> DataFrame:
    """Net balance (credits minus debits), entry count and last entry time per
    user and customer."""
    rows = account_entries(current)
    return rows.groupBy("user_id", "customer_id").agg(
        F.sum("signed").cast("double").alias("net"),
        F.count(F.lit(1)).alias("entries"),
        D.epoch_to_timestamp(F.max("creation_timestamp")).alias("last_entry_at"),
    )


def running_balance(current: DataFrame) -> DataFrame:
    """Balance of each account after every entry, in (creation second, doc_id)
    order. Accounts are split by hour of creation, so one busy account does
    not end up in one task."""
    rows = materialize(account_entries(current).select(
        "doc_id", "user_id", "customer_id", "creation_timestamp", "signed", "customer_net_balance_after_transaction"))
    bucket = (F.col("creation_timestamp") / F.lit(HOUR)).cast("bigint")
    out = O.running_sum(rows, ["user_id", "customer_id"], ["creation_timestamp", "doc_id"], bucket,
                        "signed", "running")
    return out.select(
        "doc_id", "user_id", "customer_id",
        D.epoch_to_timestamp(F.col("creation_timestamp")).alias("created_at"),
        F.col("signed").cast("double").alias("signed_amount"),
        F.col("running").cast("double").alias("running_net"),
        "customer_net_balance_after_transaction",
    )


def balance_reconciliation(running: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Entries whose stated balance differs from the recomputed one by more
    than the tolerance."""
    rows = running.where(F.col("customer_net_balance_after_transaction").isNotNull())
    diff = exact(F.col("customer_net_balance_after_transaction")) - exact(F.col("running_net"))
    return rows.withColumn("difference", diff).where(F.abs(F.col("difference")) > F.lit(tolerance)).select(
        "doc_id", "user_id", "customer_id",
        F.col("customer_net_balance_after_transaction").alias("stated_balance"),
        "running_net", F.col("difference").cast("double").alias("difference"))


def top_users_by_volume(current: DataFrame, k: int = 100) -> DataFrame:
    """The k users with the largest total amount, ranked (ties by user id).
    The ordering is a top-k: each task keeps k rows, the final merge k times
    the task count."""
    per_user = current.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum(exact(F.col("amount"))).cast("double").alias("total_amount"),
        F.count(F.lit(1)).alias("rows"))
    ranked = per_user.where(F.col("total_amount").isNotNull()) \
        .orderBy(F.col("total_amount").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("user_id").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "user_id", "total_amount", "rows")


def transaction_type_mix(ledger: DataFrame) -> DataFrame:
    """Per month and transaction type as written: rows and share of the month."""
    counts = with_month(ledger).groupBy("month", "transaction_type").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("month")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def _per_user(ledger: DataFrame) -> DataFrame:
    """Rows, exact amount and creation range per known user id, so that joins
    on users meet one row of each, however busy the user is."""
    return ledger.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(exact(F.col("amount"))).alias("amount"),
        F.min("creation_timestamp").alias("first_s"), F.max("creation_timestamp").alias("last_s"))


def orphan_transactions(ledger: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Transactions of user ids unknown to the users export, per user id."""
    unknown = _per_user(ledger).join(known_ids.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    return unknown.select(
        "user_id", "rows", F.col("amount").cast("double").alias("amount"),
        D.epoch_to_timestamp(F.col("first_s")).alias("first_seen"),
        D.epoch_to_timestamp(F.col("last_s")).alias("last_seen"))


def inactive_users(known_ids: DataFrame, ledger: DataFrame, as_of: dt.date | str | None = None,
                   days: int = 60) -> DataFrame:
    """Users with no entry in the ``days`` before as_of (or none at all)."""
    as_of_d = D.as_date(as_of)
    cut = D.utc_midnight_seconds(as_of_d)
    users = known_ids.select(F.col("id").alias("user_id")).distinct()
    last = ledger.where(F.col("creation_timestamp") < F.lit(cut)).groupBy("user_id") \
        .agg(F.max("creation_timestamp").alias("last_s"))
    joined = users.join(last, "user_id", "left")
    limit = cut - days * 86400
    out = joined.where(F.col("last_s").isNull() | (F.col("last_s") < F.lit(limit)))
    return out.select(
        "user_id", D.epoch_to_timestamp(F.col("last_s")).alias("last_entry_at"),
        F.datediff(F.lit(as_of_d), D.epoch_to_date(F.col("last_s"))).alias("days_inactive"))


def signup_cohort_retention(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Share of each signup month's users active k months after signing up."""
    cohorts = materialize(
        users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id"))
        .agg(F.min("user_signup_date").alias("signup_s"))
        .where(F.col("signup_s").isNotNull())
        .withColumn("cohort_month", D.month_start(D.epoch_to_date(F.col("signup_s"))))
        .where(F.col("cohort_month").isNotNull()))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = ledger.where(F.col("user_id").isNotNull()) \
        .select("user_id", D.month_start(D.epoch_to_date(F.col("creation_timestamp"))).alias("active_month")) \
        .where(F.col("active_month").isNotNull()).distinct()
    joined = active.join(cohorts.select("user_id", "cohort_month"), "user_id") \
        .withColumn("month_offset", F.months_between(F.col("active_month"), F.col("cohort_month")).cast("int")) \
        .where(F.col("month_offset") >= 0)
    counts = joined.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    out = counts.join(sizes, "cohort_month")
    return out.select(D.year_month(F.col("cohort_month")).alias("cohort"), "month_offset", "cohort_size",
                      "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def transaction_gap_stats(current: DataFrame) -> DataFrame:
    """Per user: entries with a readable creation second, and the lower
    median and maximum gap in days between consecutive entries."""
    rows = materialize(current.where(F.col("user_id").isNotNull() & F.col("creation_timestamp").isNotNull())
                       .select("user_id", F.col("creation_timestamp").alias("s")))
    bucket = (F.col("s") / F.lit(HOUR)).cast("bigint")
    gaps = materialize(O.with_previous(rows, ["user_id"], "s", bucket, "prev_s")
                       .where(F.col("prev_s").isNotNull())
                       .select("user_id", (F.col("s") - F.col("prev_s")).alias("gap_s")))
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("entries"))
    gmax = gaps.groupBy("user_id").agg(F.max("gap_s").alias("max_gap_s"))
    median = O.lower_quantile_int(gaps, ["user_id"], "gap_s", 0.5, coarse=HOUR, out_col="median_gap_s")
    out = counts.join(median, "user_id", "left").join(gmax, "user_id", "left")
    return out.select("user_id", "entries",
                      (F.col("median_gap_s") / F.lit(86400.0)).alias("median_gap_days"),
                      (F.col("max_gap_s") / F.lit(86400.0)).alias("max_gap_days"))


def late_arrivals_report(ledger: DataFrame, late_days: float = 2.0) -> DataFrame:
    """Per export day: rows, rows exported more than ``late_days`` after
    creation, and the largest lag in days."""
    lag = (F.unix_micros(F.col("exported_at")) / F.lit(1e6) - F.col("creation_timestamp")) / F.lit(86400.0)
    rows = ledger.select(D.timestamp_to_utc_date(F.col("exported_at")).alias("export_day"), lag.alias("lag_days"))
    return rows.groupBy("export_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > F.lit(late_days)).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"))


def timestamp_disagreement(ledger: DataFrame) -> DataFrame:
    """Rows whose timestamp text names another day than the creation second."""
    rows = ledger.select("doc_id", "exported_at", "timestamp",
                         D.leading_date(F.col("timestamp")).alias("text_date"),
                         D.epoch_to_date(F.col("creation_timestamp")).alias("creation_date"))
    return rows.where(F.col("text_date").isNotNull() & F.col("creation_date").isNotNull()
                      & (F.col("text_date") != F.col("creation_date")))


def dormant_reactivation(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Entry dates following the user's previous entry date by ``days`` or more.
    Distinct dates per user are bounded by the calendar, so the window over
    them stays small even for a hot user."""
    dates = ledger.where(F.col("user_id").isNotNull()) \
        .select("user_id", D.epoch_to_date(F.col("creation_timestamp")).alias("d")) \
        .where(F.col("d").isNotNull()).distinct()
    w = Window.partitionBy("user_id").orderBy("d")
    out = dates.withColumn("previous_date", F.lag("d").over(w)) \
        .withColumn("gap_days", F.datediff(F.col("d"), F.col("previous_date")))
    return out.where(F.col("gap_days") >= days).select(
        "user_id", F.col("d").alias("return_date"), "previous_date", "gap_days")


def amount_outliers(current: DataFrame, min_rows: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Entries whose amount exceeds the user's mean by ``sigmas`` population
    standard deviations, among users with at least ``min_rows`` amounts."""
    rows = materialize(current.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull()
                                     & F.col("transaction_type").isin("credit", "debit"))
                       .select("doc_id", "user_id", "amount"))
    stats = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount").alias("user_mean"),
        F.stddev_pop("amount").alias("user_stddev")).where(F.col("n") >= min_rows)
    joined = rows.join(stats, "user_id")
    return joined.where(F.col("amount") > F.col("user_mean") + F.lit(sigmas) * F.col("user_stddev")) \
        .select("doc_id", "user_id", "amount", "user_mean", "user_stddev")


def payment_method_rollup(ledger: DataFrame) -> DataFrame:
    """Rows and amounts by month, kind and payment method with subtotals
    (month, kind), (month) and the grand total; level names the set."""
    rows = with_month(ledger).select("month", entry_kind().alias("kind"), F.col("type").alias("method"), "amount")
    cube = rows.rollup("month", "kind", "method").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(exact(F.col("amount"))).cast("double").alias("amount"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return cube.select(level.cast("int").alias("level"), "month", "kind", "method", "rows", "amount")


def receivables_aging(balances: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Open balances per user bucketed by days since the last entry."""
    as_of_d = F.lit(D.as_date(as_of))
    open_ = balances.where(F.col("net") != 0)
    age = F.datediff(as_of_d, D.timestamp_to_utc_date(F.col("last_entry_at")))
    bucket = (F.when(F.col("last_entry_at").isNull(), F.lit(None))
              .when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("91+"))
    return open_.withColumn("bucket", bucket).groupBy("user_id", "bucket").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(exact(F.col("net"))).cast("double").alias("net_total"))


def note_word_counts(current: DataFrame, doc_col: str = "data") -> DataFrame:
    """Occurrences of each word over the notes, and the number of notes
    holding it. Only a note that is a JSON string counts. Each word is
    flagged in its note at its first position, so one partially aggregated
    grouping by word gives both counts."""
    from ledgerlens.operators.nested import allow_duplicate_keys, document_variant

    allow_duplicate_keys(current.sparkSession)
    note_v = F.try_variant_get(document_variant(F.col(doc_col)), "$.note", "variant")
    note = F.when(F.schema_of_variant(note_v) == "STRING", F.try_variant_get(note_v, "$", "string"))
    notes = current.select(T.words(note).alias("w")).where(F.size("w") > 0)
    words = notes.select(F.posexplode("w").alias("pos", "word"), "w")
    first = F.array_position(F.col("w"), F.col("word")) == F.col("pos") + 1
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if(first).alias("notes"))


def city_transaction_volume(ledger: DataFrame, first_city: DataFrame) -> DataFrame:
    """Rows, amount and users per city of each user's first app event;
    ``first_city`` has one row per user."""
    return _per_user(ledger).join(first_city, "user_id", "left").groupBy("city").agg(
        F.count(F.lit(1)).alias("users"), F.sum("rows").alias("rows"),
        F.sum("amount").cast("double").alias("amount"))


def customer_statements(current: DataFrame) -> DataFrame:
    """Per account (user, customer) and month of creation: opening balance,
    credits, debits and closing balance. The window runs over an account's
    months, a number bounded by the calendar."""
    rows = account_entries(current).withColumn(
        "month", D.month_start(D.epoch_to_date(F.col("creation_timestamp"))))
    amount = F.coalesce(exact(F.col("amount")), F.lit(0).cast(EXACT))
    monthly = rows.groupBy("user_id", "customer_id", "month").agg(
        F.sum(F.when(F.col("transaction_type") == "credit", amount).otherwise(0)).alias("credits"),
        F.sum(F.when(F.col("transaction_type") == "debit", amount).otherwise(0)).alias("debits"),
        F.count(F.lit(1)).alias("entries"))
    w = Window.partitionBy("user_id", "customer_id").orderBy(F.col("month").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("credits") - F.col("debits")
    out = monthly.withColumn("closing", F.sum(net).over(w))
    return out.select(
        "user_id", "customer_id", D.year_month(F.col("month")).alias("month"),
        (F.col("closing") - net).cast("double").alias("opening_balance"),
        F.col("credits").cast("double").alias("credits"), F.col("debits").cast("double").alias("debits"),
        F.col("closing").cast("double").alias("closing_balance"), "entries")


def activity_streaks(ledger: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per user: the longest run of consecutive UTC days with an entry, and
    the run that ends on the day before as_of (0 if none). Days are first
    reduced to distinct (user, day), so the window is bounded by the
    calendar; runs are found as islands of day minus row number."""
    end = D.as_date(as_of) - dt.timedelta(days=1)
    days = ledger.where(F.col("user_id").isNotNull()) \
        .select("user_id", D.epoch_to_date(F.col("creation_timestamp")).alias("d")) \
        .where(F.col("d").isNotNull() & (F.col("d") <= F.lit(end))).distinct()
    w = Window.partitionBy("user_id").orderBy("d")
    islands = days.withColumn("island", F.date_sub(F.col("d"), F.row_number().over(w)))
    runs = islands.groupBy("user_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.max("d").alias("last_day"))
    return runs.groupBy("user_id").agg(
        F.max("length").cast("bigint").alias("longest_streak"),
        F.coalesce(F.max(F.when(F.col("last_day") == F.lit(end), F.col("length"))), F.lit(0))
        .cast("bigint").alias("current_streak"),
        F.max("last_day").alias("last_active_day"))
