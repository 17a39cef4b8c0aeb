"""Ledger faults by the app release that wrote the entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import materialize
from ledgerlens.functions import dates as D
from ledgerlens.functions.text import normalize_version
from ledgerlens.operators import ordered as O
from ledgerlens.operators.ledger import HOUR
from ledgerlens.operators.quality import transaction_rules

FAULTS = ("bad_amount", "negative_amount", "unknown_type", "bad_timestamp")


def entry_faults_by_release(current: DataFrame, events: DataFrame) -> DataFrame:
    """Entries, shopkeepers and entries failing each rule, per app version.

    ``current`` has the current versions of the transactions documents. An
    entry belongs to the version that the latest event of its shopkeeper named
    at the time of the entry; ties go to the greatest event id. Entries and
    events are put in one order per shopkeeper and hour, so that a busy one is
    spread over many tasks and no entry is paired with an event.
    """
    staged, rules = transaction_rules(current)
    second = F.least(F.greatest("creation_timestamp", F.lit(D.MIN_EPOCH_SECONDS)), F.lit(D.MAX_EPOCH_SECONDS))
    entries = staged.where(F.col("user_id").isNotNull() & F.col("creation_timestamp").isNotNull()) \
        .select("user_id", (second * 1_000_000).alias("at"), F.lit(True).alias("is_entry"),
                F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("string").alias("version"),
                *(F.coalesce(rules[name], F.lit(False)).alias(name) for name in FAULTS))
    named = events.where(F.col("user_id").isNotNull() & F.col("app_version").isNotNull() & F.col("event_time").isNotNull()) \
        .select("user_id", F.unix_micros("event_time").alias("at"), F.lit(False).alias("is_entry"), "event_id",
                normalize_version(F.col("app_version")).alias("version"))
    rows = materialize(entries.unionByName(named, allowMissingColumns=True))
    hour = F.floor(F.col("at") / (HOUR * 1_000_000))
    found = O.nearest(rows, ["user_id"], ["at", "is_entry", "event_id"], hour, "version", "app_version").where("is_entry")
    # Distinct users are counted from one row per version and user.
    per_user = found.groupBy("app_version", "user_id").agg(F.count(F.lit(1)).alias("entries"), *(F.count_if(F.col(n)).alias(n) for n in FAULTS))
    return per_user.groupBy("app_version").agg(F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("users"), *(F.sum(n).alias(n) for n in FAULTS))
