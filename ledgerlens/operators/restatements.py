"""Ledger months as they stood when they were closed, and as they stand now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import dates as D
from ledgerlens.operators import extract as X
from ledgerlens.operators import versions as V
from ledgerlens.operators.ledger import exact

DAY_MICROS = 86_400_000_000


def month_restatements(transactions: DataFrame, close_days: int = 5) -> DataFrame:
    """Rows and amounts per month and kind, at the month's close and now.

    A month closes ``close_days`` days after the first of the next one, at
    00:00 UTC. Every version of a document knows when the next one replaced
    it, so one pass tells whether it counted at the close of its own month. A
    document whose edit changes month or kind leaves one row for another.
    """
    versions = X.ledger_entries(V.version_history(transactions))
    day = D.epoch_to_date(F.col("transaction_timestamp"))
    close = F.unix_date(F.date_add(F.add_months(D.month_start(day), 1), close_days)).cast("bigint") * DAY_MICROS
    current = F.col("valid_to").isNull()
    at_close = (F.unix_micros("valid_from") < close) & (current | (F.unix_micros("valid_to") >= close))
    rows = versions.select(D.year_month(day).alias("month"), X.entry_kind().alias("kind"), exact(F.col("amount")).alias("amount"),
                           at_close.alias("closed"), current.alias("current")).where(F.col("month").isNotNull() & (F.col("closed") | F.col("current")))

    def total(state: str):
        return F.coalesce(F.sum(F.when(F.col(state), F.col("amount"))), F.lit(0)).cast("double").alias(f"{state}_amount")

    return rows.groupBy("month", "kind").agg(F.count_if("closed").alias("closed_rows"), total("closed"),
                                             F.count_if("current").alias("current_rows"), total("current"))
