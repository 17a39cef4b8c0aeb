"""Validation of the raw exports and the split of unusable rows.

Each rule is a boolean column; one aggregation per table counts every rule
at once, so a validation report is one pass over each table plus one for
repeated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import dates as D
from ledgerlens.functions import json as J
from ledgerlens.operators.extract import decode_documents

_USER_CHECKS = J.USER_SPEC
_TX_CHECKS = J.TRANSACTION_SPEC


def user_rules(users: DataFrame, as_of: dt.date | str | None = None) -> tuple[DataFrame, dict[str, Column]]:
    """Users rows with raw and typed fields, and the rule columns."""
    staged = decode_documents(users, _USER_CHECKS, keep_doc=True, valid_col="valid")
    cut = D.utc_midnight_seconds(as_of)
    valid = F.col("valid")
    rules = {
        "invalid_json": ~valid,
        "missing_id": valid & F.col("id").isNull(),
        "rating_out_of_range": valid & F.col("rating").isNotNull() & ~F.col("rating").between(1, 5),
        "future_activity": valid & (F.col("user_last_activity") > F.lit(cut)),
    }
    return staged, rules


def transaction_rules(tx: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Transactions rows with typed fields, and the rule columns."""
    staged = decode_documents(tx, _TX_CHECKS, keep_doc=True, valid_col="valid")
    valid = F.col("valid")
    rules = {
        "invalid_json": ~valid,
        "missing_user_id": valid & F.col("user_id").isNull(),
        "bad_amount": valid & F.col("amount").isNull(),
        "negative_amount": valid & (F.col("amount") < 0),
        "unknown_type": valid & ~F.coalesce(F.col("transaction_type").isin("credit", "debit"), F.lit(False)),
        "bad_timestamp": valid & D.leading_date(F.col("timestamp")).isNull(),
    }
    return staged, rules


def rule_counts(name: str, staged: DataFrame, rules: dict[str, Column], copies: str = "__copies__") -> DataFrame:
    """One row per rule with failing and total rows, from distinct rows that
    carry their number of copies: repeated rows are counted by weight and
    each distinct document is parsed once."""
    weight = F.col(copies)
    counts = staged.agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("__total__"),
        F.count(F.lit(1)).alias("__distinct__"),
        *[F.coalesce(F.sum(F.when(F.coalesce(c, F.lit(False)), weight)), F.lit(0)).alias(r)
          for r, c in rules.items()],
    ).withColumn("repeated_row", F.col("__total__") - F.col("__distinct__"))
    names = [*rules, "repeated_row"]
    pairs = ", ".join(f"'{r}', `{r}`" for r in names)
    out = counts.select(F.lit(name).alias("table_name"), F.col("__total__").alias("total_rows"),
                        F.expr(f"stack({len(names)}, {pairs}) AS (rule, failing_rows)"))
    return out.select("table_name", "rule", F.col("failing_rows").cast("bigint"), F.col("total_rows").cast("bigint"))


def _with_copies(df: DataFrame, copies: str = "__copies__") -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def validation_report(users: DataFrame, tx: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    us, ur = user_rules(_with_copies(users), as_of)
    ts, tr = transaction_rules(_with_copies(tx))
    return rule_counts("users", us, ur).unionByName(rule_counts("transactions", ts, tr))


def quarantine_reason(staged: DataFrame) -> Column:
    """First failing reason of a decoded transactions row, or null if usable."""
    valid = F.col("valid")
    return (
        F.when(~valid, "invalid_json")
        .when(F.col("user_id").isNull() | (F.col("user_id") == ""), "missing_user_id")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(~F.coalesce(F.col("transaction_type").isin("credit", "debit"), F.lit(False)), "unknown_type")
    )


def split_transactions(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed rows, quarantined raw rows with a reason)."""
    staged, _ = transaction_rules(tx)
    staged = staged.withColumn("reason", quarantine_reason(staged))
    clean_cols = [c for c in tx.columns if c != "data"] + J.spec_columns(J.TRANSACTION_SPEC)
    clean = staged.where(F.col("reason").isNull()).select(*clean_cols)
    bad = staged.where(F.col("reason").isNotNull()).select("doc_id", "exported_at", "data", "reason")
    return clean, bad


def share_of_total(df: DataFrame, count_col: str, out_col: str = "share") -> DataFrame:
    """Add each row's share of the column total. Meant for small aggregated
    results (one row per category)."""
    return df.withColumn(out_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))
