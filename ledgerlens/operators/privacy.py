"""Exports for people outside: ids replaced by pseudonyms, personal data left out."""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import json as J
from ledgerlens.operators import extract as X

SHARED_TRANSACTION_FIELDS = ["amount", "creation_timestamp", "customer_net_balance_after_transaction", "transaction_timestamp",
                             "transaction_type", "type"]


def pseudonyms(secret: str) -> Callable[[str], Column]:
    """A function of an id column that gives its pseudonyms: a keyed hash (HMAC-SHA256), so ids cannot be tried out
    without the secret. It is not a built-in expression, as these would show the secret in query plans and logs."""
    key = secret.encode()

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: None if i is None else hmac.digest(key, i.encode(), "sha256").hex())

    return pseudonym


def pseudonymize(users: DataFrame, transactions: DataFrame, events: DataFrame, secret: str) -> dict[str, DataFrame]:
    """The three exports by name, one row per input row. Equal ids have equal pseudonyms in all tables.

    Names, contact data, notes, images, places, device tokens and the
    documents themselves are left out.
    """
    key = pseudonyms(secret)
    entries = X.decode_documents(transactions, [*J.TRANSACTION_SPEC, J.field("customer_id", "customer_id")])
    return {
        "users": X.extract_users(users).select(key("doc_id").alias("user_key"), key("id").alias("profile_key"), "exported_at",
                                               "user_last_activity", "user_signup_date", "rating"),
        "transactions": entries.select(key("doc_id").alias("entry_key"), key("user_id").alias("user_key"), key("customer_id").alias("customer_key"),
                                       "exported_at", *SHARED_TRANSACTION_FIELDS),
        "analytics": events.select("event_id", "event_time", key("user_id").alias("user_key"), "event_name", "device_language", "app_version", "device_model"),
    }
