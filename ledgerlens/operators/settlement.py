"""How customers repay their debts: credits matched with debits, oldest first.

Per account (shopkeeper and customer), credits and debits are each laid end to
end by their amounts. A credit that covers the amounts from x to y is paid by
the debits that cover the same stretch, and settled by the one that reaches y.
So matching needs running sums and, for every credit, the next debit by
running sum; no credit is paired with a debit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import materialize
from ledgerlens.functions import dates as D
from ledgerlens.operators import ordered as O
from ledgerlens.operators.ledger import HOUR, account_entries, exact

ACCOUNT = ["user_id", "customer_id"]


def dated_amounts(current: DataFrame) -> DataFrame:
    """Entries of accounts with a readable creation second and an amount above 0 after rounding to cents."""
    rows = account_entries(current).where(F.col("creation_timestamp").isNotNull())
    return rows.withColumn("cents", F.round(exact(F.col("amount")), 2)).where("cents > 0") \
        .select("doc_id", *ACCOUNT, F.col("creation_timestamp").alias("s"), F.col("cents").alias("amount"),
                (F.col("transaction_type") == "debit").alias("is_debit"))


def credit_settlement_times(current: DataFrame) -> DataFrame:
    """One row per credit: when it was paid in full, and what is still open.

    Entries count in order of creation second, then document id. What a debit
    leaves over pays later credits in advance; these take 0 days to settle.
    """
    entries = materialize(dated_amounts(current))
    bucket = (F.col("s") / F.lit(HOUR)).cast("bigint")
    reached = O.running_sum(entries, [*ACCOUNT, "is_debit"], ["s", "doc_id"], bucket, "amount", "reached")
    # A credit comes before the debit that reaches the same sum.
    order = ["reached", "is_debit", "s", "doc_id"]
    ranged = O.range_buckets(reached, [*ACCOUNT, *order]).withColumn("paid_at", F.when(F.col("is_debit"), F.col("s")))
    matched = O.nearest(ranged, ACCOUNT, order, F.col("range"), "paid_at", "settled_s", later=True).where(~F.col("is_debit"))
    repaid = entries.where("is_debit").groupBy(*ACCOUNT).agg(F.sum("amount").alias("repaid"))
    unpaid_from = F.greatest(F.col("reached") - F.col("amount"), F.coalesce("repaid", F.lit(0)))
    days = F.datediff(D.epoch_to_date(F.col("settled_s")), D.epoch_to_date(F.col("s")))
    return matched.join(repaid, ACCOUNT, "left").select(
        "doc_id", *ACCOUNT, D.epoch_to_timestamp(F.col("s")).alias("credited_at"), F.col("amount").try_cast("decimal(18,2)").alias("amount"),
        F.greatest(F.col("reached") - unpaid_from, F.lit(0)).try_cast("decimal(18,2)").alias("open_amount"),
        D.epoch_to_timestamp(F.col("settled_s")).alias("settled_at"), F.when(days.isNotNull(), F.greatest(days, F.lit(0))).alias("days_to_settle"))
