"""Typed views of the raw users and transactions exports.

The exports carry one JSON document per row in a ``data`` column. These
operators replace that column by typed spec fields in a single projection, so
each document is parsed once and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import json as J
from ledgerlens.operators.nested import allow_duplicate_keys

# Fields the ledger analyses read: the transaction spec with amounts as
# numbers, not rounded to cents, and the customer.
LEDGER_SPEC: tuple[J.Field, ...] = (
    *(replace(f, kind="double") if f.kind == "decimal" else f for f in J.TRANSACTION_SPEC),
    J.field("customer_id", "customer_id"),
)


def parse_once(df: DataFrame, parse, name: str) -> DataFrame:
    """Add the parsed document as a column that is computed exactly once.

    The parse is produced by a one-element ``explode``: the optimizer pushes
    filters on decoded fields through plain projections by substituting the
    parse expression into the filter, which would parse every document again;
    it does not push them below a generator.
    """
    return df.select("*", F.explode(F.array(parse)).alias(name))


def decode_documents(df: DataFrame, spec: Sequence[J.Field], doc_col: str = "data",
                     keep_doc: bool = False, valid_col: str | None = None) -> DataFrame:
    """Add one typed column per spec field decoded from ``doc_col``.

    The parse is staged in its own projection so that every field reads the
    same parsed struct. With ``valid_col`` the validity flag of each document
    is kept under that name.
    """
    parsed = "__parsed__"
    staged = parse_once(df, J.parse_top(F.col(doc_col), [f.path for f in spec]), parsed)
    valid = J.valid_document(F.col(doc_col), F.col(parsed))
    raw = J.path_values(F.col(parsed), [f.path for f in spec])
    cols = {f.name: F.when(valid, J.coerce(raw[f.path], f.kind)) for f in spec}
    if valid_col:
        cols[valid_col] = valid
    out = staged.withColumns(cols).drop(parsed)
    if not keep_doc and doc_col not in cols:
        out = out.drop(doc_col)
    return out


def extract_users(users: DataFrame, spec: Sequence[J.Field] = J.USER_SPEC) -> DataFrame:
    """Users export with ``data`` replaced by the typed user spec fields:
    doc_id, exported_at, id, user_last_activity, user_signup_date, rating."""
    keep = [c for c in users.columns if c != "data"]
    out = decode_documents(users, spec)
    return out.select(*keep, *J.spec_columns(spec))


def extract_transactions(transactions: DataFrame, spec: Sequence[J.Field] = J.TRANSACTION_SPEC) -> DataFrame:
    """Transactions export with ``data`` replaced by the typed transaction
    spec fields; doc_id, timestamp and exported_at are copied."""
    keep = [c for c in transactions.columns if c != "data"]
    out = decode_documents(transactions, spec)
    return out.select(*keep, *J.spec_columns(spec))


def ledger_entries(transactions: DataFrame, keep_doc: bool = False) -> DataFrame:
    """Transactions with the ledger fields decoded, amounts as DOUBLE.

    Adds user_id, transaction_type, amount, customer_id, note, type,
    creation_timestamp, transaction_timestamp,
    customer_net_balance_after_transaction and ``valid_document``.
    """
    return decode_documents(transactions, LEDGER_SPEC, keep_doc=keep_doc, valid_col="valid_document")


def entry_kind(type_col: str = "transaction_type"):
    """``credit``, ``debit`` or ``other`` for a transaction type written exactly."""
    t = F.col(type_col)
    return F.when(t == "credit", "credit").when(t == "debit", "debit").otherwise("other")


def project_documents(df: DataFrame, spec: Sequence[J.Field], doc_col: str = "data",
                      out_col: str = "record") -> DataFrame:
    """Add ``out_col``: the document projected on the spec as a struct of
    uncast text, null for a null or invalid document. Parsed once."""
    parsed = "__parsed__"
    staged = parse_once(df, J.parse_top(J.quote_numbers(F.col(doc_col)), [f.path for f in spec]), parsed)
    valid = J.valid_document(F.col(doc_col), F.col(parsed))
    raw = J.path_values(F.col(parsed), [f.path for f in spec])
    record = F.when(valid, F.struct(*[J.as_written(raw[f.path]).alias(f.name) for f in spec]))
    return staged.withColumn(out_col, record).drop(parsed)


def read_path(df: DataFrame, path: str | Sequence[str], doc_col: str = "data", out_col: str = "value",
              present_col: str | None = None) -> DataFrame:
    """Add the text at a key path (null when unreachable or JSON null) and,
    with ``present_col``, whether every key on the path exists."""
    allow_duplicate_keys(df.sparkSession)
    keys = tuple(path.split(".")) if isinstance(path, str) else tuple(path)
    parsed = "__parsed__"
    staged = parse_once(df, J.parse_top(J.quote_numbers(F.col(doc_col)), [keys]), parsed)
    valid = J.valid_document(F.col(doc_col), F.col(parsed))
    cols = {out_col: F.when(valid, J.as_written(J.path_values(F.col(parsed), [keys])[keys]))}
    if present_col:
        parent = F.try_parse_json(doc_col)
        for key in keys[:-1]:
            parent = F.try_element_at(F.try_variant_get(parent, "$", "map<string,variant>"), F.lit(key))
        here = F.map_contains_key(F.try_variant_get(parent, "$", "map<string,variant>"), keys[-1])
        cols[present_col] = F.coalesce(valid & here, F.lit(False))
    return staged.withColumns(cols).drop(parsed)
