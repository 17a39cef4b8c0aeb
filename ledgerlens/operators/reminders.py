"""Do payment reminders bring in money? Repayments before and after each one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import materialize
from ledgerlens.functions import dates as D
from ledgerlens.operators import ordered as O
from ledgerlens.operators.ledger import EXACT, HOUR, account_entries

MICROS = 1_000_000


def reminder_effect(current: DataFrame, events: DataFrame, as_of: dt.date | str | None = None, days: int = 7) -> DataFrame:
    """Per month of reminders: how many were answered by a repayment within
    ``days``, and the repayments in the same time before and after them.

    No reminder is paired with a repayment. Three marks per reminder, at the
    start, middle and end of its span, read the shopkeeper's running totals of
    repayments; their differences are what fell in between. Marks come before
    repayments of the same moment, which puts these into the later part.
    """
    span = days * 86400 * MICROS
    last = D.utc_midnight_seconds(as_of) * MICROS - span
    at = F.unix_micros("event_time")
    reminders = events.where((F.col("event_name") == "send_reminder") & F.col("user_id").isNotNull() & (at <= last)) \
        .select("user_id", F.monotonically_increasing_id().alias("reminder"), at.alias("sent"))
    marks = materialize(reminders).select("*", F.posexplode(F.array(*[F.col("sent") + n * span for n in (-1, 0, 1)])).alias("mark", "at"))
    paid = account_entries(current).where((F.col("transaction_type") == "debit") & F.col("creation_timestamp").isNotNull()) \
        .select("user_id", (F.col("creation_timestamp") * MICROS).alias("at"), (-F.col("signed")).alias("amount"))
    both = marks.unionByName(paid, allowMissingColumns=True)
    is_paid = F.col("mark").isNull()
    read = O.running_sums(
        materialize(both.withColumn("is_paid", is_paid)), ["user_id"], ["at", "is_paid"],
        F.floor(F.col("at") / F.lit(HOUR * MICROS)),
        {"count": F.col("is_paid").cast("bigint"), "total": F.coalesce("amount", F.lit(0).cast(EXACT))}).where(~F.col("is_paid"))

    def between(column: str, start: int) -> Column:
        marked = [F.sum(F.when(F.col("mark") == mark, F.col(column))) for mark in (start + 1, start)]
        return marked[0] - marked[1]

    each = read.groupBy("reminder", "sent").agg(*[between(column, start).alias(f"{name}_{part}") for name, column in (("repayments", "count"), ("amount", "total"))
                                                  for part, start in (("before", 0), ("after", 1))])
    month = D.year_month(F.timestamp_micros("sent").cast("date"))
    return each.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("reminders"), F.count_if(F.col("repayments_after") > 0).alias("answered"),
        F.sum("repayments_before").alias("repayments_before"), F.sum("repayments_after").alias("repayments_after"),
        F.sum("amount_before").cast("double").alias("amount_before"), F.sum("amount_after").cast("double").alias("amount_after"))
