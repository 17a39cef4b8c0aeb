"""Per-user feature table: credit and debit totals, rating, recency, device
attributes and monthly medians.

Plan shape, one scan per input and two joins::

    transactions -> group by (user, month): conditional sums and counts
                 -> group by user: totals, two medians, active months  --+
    users        -> group by id: mean rating, latest activity, signup  --+-- left joins -> day counts
    analytics    -> group by user: attributes of the least event id    --+

Sums and counts add up across months, so one monthly rollup serves every
transaction column. The first grouping is partially aggregated on the map side,
so a hot user sends at most one row per month per map task; the second sees at
most one row per month of a user, a number bounded by the calendar rather than
by the data. Both joins are on a key every side is already hash-partitioned by.

``compat=True`` applies the legacy rules, kept so that old outputs can be
compared side by side with new ones: the credit count counts debits, months
are months of the year, only users with a credit row appear, counts are null
instead of 0, and users without a profile get no stamp.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import dates as D

FEATURE_COLUMNS = [
    "user_id", "amount_of_credits", "no_of_credits", "amount_of_debits", "no_of_debits",
    "amount_of_total_transactions", "no_of_transactions", "rating", "user_last_activity",
    "days_since_last_activity", "created_at", "days_since_signup", "language", "city",
    "app_version", "phone_model", "calculated_fields_median_gmv_per_month",
    "calculated_fields_median_trans_per_month", "calculated_fields_months_transacting",
]


# Aggregate expressions over typed ledger rows: one per feature of the rollup.
def is_credit(type_col: str = "transaction_type") -> Column:
    return F.col(type_col) == "credit"


def is_debit(type_col: str = "transaction_type") -> Column:
    return F.col(type_col) == "debit"


def credit_amount(amount: str = "amount") -> Column:
    return F.sum(F.when(is_credit(), F.col(amount)))


def credit_count() -> Column:
    return F.count_if(F.coalesce(is_credit(), F.lit(False)))


def debit_amount(amount: str = "amount") -> Column:
    return F.sum(F.when(is_debit(), F.col(amount)))


def debit_count() -> Column:
    return F.count_if(F.coalesce(is_debit(), F.lit(False)))


def total_amount(amount: str = "amount") -> Column:
    return F.sum(F.col(amount))


def total_count() -> Column:
    return F.count(F.lit(1))


def lower_median(c: str) -> Column:
    """Exact lower median (element ceil(n/2) ascending) of non-null values."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)")


def monthly_ledger(ledger: DataFrame, calendar: bool = True, keep_null_user: bool = False,
                   keys: Sequence[str] = ()) -> DataFrame:
    """Per user and month bucket (and any extra ``keys``): credit, debit and
    total sums and counts and the count of non-null amounts. The month is the
    calendar month (or month of year) of the leading date of the ``timestamp``
    text, else null. Every output column is mergeable by ``sum``."""
    rows = ledger if keep_null_user else ledger.where(F.col("user_id").isNotNull())
    rows = rows.select(*keys, "user_id", "transaction_type", "amount",
                       D.month_bucket(F.col("timestamp"), calendar).alias("month"))
    return rows.groupBy(*keys, "user_id", "month").agg(*_monthly_aggs())


def _monthly_aggs() -> list[Column]:
    return [
        credit_amount().alias("credit_amount"),
        credit_count().alias("credit_rows"),
        debit_amount().alias("debit_amount"),
        debit_count().alias("debit_rows"),
        total_amount().alias("total_amount"),
        total_count().alias("total_rows"),
        F.count("amount").alias("amount_rows"),
    ]


MONTHLY_MEASURES = ["credit_amount", "credit_rows", "debit_amount", "debit_rows", "total_amount",
                    "total_rows", "amount_rows"]


def merge_monthly(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Combine monthly partials of the same (keys, user, month) by summing."""
    return partials.groupBy(*keys, "user_id", "month").agg(
        *[F.sum(c).alias(c) for c in MONTHLY_MEASURES])


def summarize_months(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, user): totals, the two lower medians and active months."""
    monthly = monthly.withColumn("month_total", F.col("total_amount").cast("double"))
    return monthly.groupBy(*keys, "user_id").agg(
        F.sum("credit_amount").cast("double").alias("amount_of_credits"),
        F.sum("credit_rows").alias("credit_rows"),
        F.sum("debit_amount").cast("double").alias("amount_of_debits"),
        F.sum("debit_rows").alias("debit_rows"),
        F.sum("total_amount").cast("double").alias("amount_of_total_transactions"),
        F.sum("total_rows").alias("no_of_transactions"),
        lower_median("month_total").cast("double").alias("calculated_fields_median_gmv_per_month"),
        lower_median("amount_rows").cast("bigint").alias("calculated_fields_median_trans_per_month"),
        F.count("month").alias("calculated_fields_months_transacting"),
    )


def finish_transaction_columns(per_user: DataFrame, compat: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """Final transaction columns from :func:`summarize_months`."""
    if not compat:
        return per_user.select(
            *keys, "user_id", "amount_of_credits", F.col("credit_rows").cast("bigint").alias("no_of_credits"),
            "amount_of_debits", F.col("debit_rows").cast("bigint").alias("no_of_debits"),
            "amount_of_total_transactions", F.col("no_of_transactions").cast("bigint"),
            "calculated_fields_median_gmv_per_month", "calculated_fields_median_trans_per_month",
            F.col("calculated_fields_months_transacting").cast("bigint"),
        )

    def null_if_zero(c: str) -> Column:
        return F.when(F.col(c) > 0, F.col(c)).cast("bigint")

    # Only users with a credit row exist in compat; the credit count counts debits.
    kept = per_user.where(F.col("credit_rows") > 0)
    null_user = F.col("user_id").isNull()

    def unless_null_user(c: Column) -> Column:
        return F.when(~null_user, c)

    return kept.select(
        *keys, "user_id", "amount_of_credits",
        unless_null_user(null_if_zero("debit_rows")).alias("no_of_credits"),
        unless_null_user(F.col("amount_of_debits")).alias("amount_of_debits"),
        unless_null_user(null_if_zero("debit_rows")).alias("no_of_debits"),
        unless_null_user(F.col("amount_of_total_transactions")).alias("amount_of_total_transactions"),
        unless_null_user(null_if_zero("no_of_transactions")).alias("no_of_transactions"),
        unless_null_user(F.col("calculated_fields_median_gmv_per_month")).alias("calculated_fields_median_gmv_per_month"),
        unless_null_user(F.col("calculated_fields_median_trans_per_month")).alias("calculated_fields_median_trans_per_month"),
        unless_null_user(F.col("calculated_fields_months_transacting").cast("bigint")).alias("calculated_fields_months_transacting"),
    )


def transaction_features(ledger: DataFrame, compat: bool = False) -> DataFrame:
    """Transaction columns of the feature table, one row per user.

    ``ledger`` holds user_id, transaction_type, amount (decimal or double) and
    the ``timestamp`` text.
    """
    monthly = monthly_ledger(ledger, calendar=not compat, keep_null_user=compat)
    return finish_transaction_columns(summarize_months(monthly), compat)


def profile_partials(users: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mergeable per-user profile partials: rating sum and count, latest
    activity second and earliest signup second."""
    return (
        users.where(F.col("id").isNotNull())
        .groupBy(*keys, F.col("id").alias("user_id"))
        .agg(
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_n"),
            F.max("user_last_activity").alias("last_activity_seconds"),
            F.min("user_signup_date").alias("signup_seconds"),
        )
    )


def merge_profiles(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return partials.groupBy(*keys, "user_id").agg(
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_n").alias("rating_n"),
        F.max("last_activity_seconds").alias("last_activity_seconds"),
        F.min("signup_seconds").alias("signup_seconds"))


def finish_profiles(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return partials.select(
        *keys, "user_id",
        F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n")).alias("rating"),
        "last_activity_seconds", "signup_seconds", F.lit(True).alias("has_profile"))


def profile_features(users: DataFrame) -> DataFrame:
    """Per user id of the typed users table: mean of non-null ratings, latest
    activity second and earliest signup second."""
    return finish_profiles(profile_partials(users))


ATTRIBUTES = ("language", "city", "app_version", "phone_model")


def attribute_partials(analytics: DataFrame, keys: Sequence[str] = (), order_col: str = "event_id") -> DataFrame:
    """Per user (and keys): the device attributes and order value of its row
    with the least ``order_col``; mergeable by :func:`merge_attributes`."""
    attrs = F.struct(
        F.col(order_col).alias("o"),
        F.col("device_language").alias("language"), F.col("city_geoIp").alias("city"),
        F.col("app_version").alias("app_version"), F.col("device_model").alias("phone_model"),
    )
    return (
        analytics.where(F.col("user_id").isNotNull())
        .groupBy(*keys, "user_id")
        .agg(F.min_by(attrs, F.col(order_col)).alias("attrs"))
    )


def merge_attributes(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return partials.groupBy(*keys, "user_id").agg(F.min_by("attrs", F.col("attrs.o")).alias("attrs"))


def finish_attributes(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return partials.select(*keys, "user_id", *[F.col("attrs").getField(c).alias(c) for c in ATTRIBUTES])


def first_attributes(analytics: DataFrame, order_col: str = "event_id") -> DataFrame:
    """Per user: language, city, app version and phone model of its analytics
    row with the least ``order_col``, nulls kept."""
    return finish_attributes(attribute_partials(analytics, order_col=order_col))


def assemble(tx: DataFrame, profiles: DataFrame, attributes: DataFrame,
             as_of: dt.date | str | Column | None = None, run_ts: dt.datetime | str | None = None,
             compat: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """Join the three per-user frames, anchored on the transaction users, and
    derive the day counts and run stamp. ``as_of`` may be a column (one date
    per key), as for snapshots."""
    on = [*keys, "user_id"]
    joined = tx.join(profiles, on, "left").join(attributes, on, "left")
    as_of_date = as_of if isinstance(as_of, Column) else F.lit(D.as_date(as_of))
    stamp = D.run_stamp(run_ts)
    if compat:
        stamp = F.when(F.col("has_profile"), stamp)
    return joined.select(
        *keys, "user_id", "amount_of_credits", "no_of_credits", "amount_of_debits", "no_of_debits",
        "amount_of_total_transactions", "no_of_transactions", "rating",
        D.epoch_to_timestamp(F.col("last_activity_seconds")).alias("user_last_activity"),
        D.days_since(F.col("last_activity_seconds"), as_of_date).alias("days_since_last_activity"),
        stamp.alias("created_at"),
        D.days_since(F.col("signup_seconds"), as_of_date).alias("days_since_signup"),
        *ATTRIBUTES,
        "calculated_fields_median_gmv_per_month", "calculated_fields_median_trans_per_month",
        "calculated_fields_months_transacting",
    )


def user_features(transactions: DataFrame, users: DataFrame, analytics: DataFrame,
                  as_of: dt.date | str | None = None, run_ts: dt.datetime | str | None = None,
                  compat: bool = False) -> DataFrame:
    """The feature table from typed inputs.

    ``transactions`` needs user_id, transaction_type, amount and timestamp;
    ``users`` needs id, rating, user_last_activity and user_signup_date;
    ``analytics`` needs event_id, user_id and the four device columns.
    """
    return assemble(
        transaction_features(transactions, compat=compat),
        profile_features(users),
        first_attributes(analytics),
        as_of=as_of, run_ts=run_ts, compat=compat,
    )


def nest_calculated_fields(features: DataFrame, name: str = "calculated_fields") -> DataFrame:
    """Pack the three flat calculated columns into one struct column."""
    prefix = name + "_"
    flat = [c for c in features.columns if c.startswith(prefix)]
    record = F.struct(*[F.col(c).alias(c[len(prefix):]) for c in flat])
    others = [c for c in features.columns if c not in flat]
    return features.select(*others, record.alias(name))
