"""Column functions that read JSON documents held as text.

Documents are decoded with ``from_json`` against a schema built from the key
paths a caller needs, so only those keys are materialised and the work stays
inside the JVM. Every top-level key is read as a string leaf: a string leaf
accepts any JSON value (objects and arrays come back as compact JSON text), so a
type mismatch can never mark a good document as corrupt. Deeper levels are
parsed from that text, one small parse per shared prefix.

A document is *valid* when it is a JSON object that parses strictly: no single
quotes, no ``NaN``, not truncated. ``null``, arrays and scalars are not valid
documents. A repeated key keeps its last value, as ``from_json`` does.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BAD_DOCUMENT = "__bad_document__"

# Strict JSON: the reader rejects what a standard JSON parser rejects.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "columnNameOfCorruptRecord": BAD_DOCUMENT,
}

# A number as Spark renders a JSON number leaf, or a quoted plain decimal.
PLAIN_NUMBER = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*$"

# A code point that is no character and so stands in no text.
_MARK = "\ufdd0"
_STRING = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
# Signs of a number that readers rewrite: an exponent, a final or leading zero, many digits. Most documents have none.
_REWRITTEN = r"[:,\[\s](?:-0|[0-9.-]+[eE]|[0-9-]+\.[0-9]*0[^0-9]|-?0\.00|-?[0-9]{7,}\.|[0-9.-]{16})"
_FRAGILE_NUMBER = (r"(?<=[:,\[\s])(?=-0|[0-9-]++[.eE]|-?[0-9]{19})"
                   r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=\s*+[,\]}])")


@dataclass(frozen=True)
class Field:
    """One output column of a field spec: a name, a key path and a kind.

    kind is one of ``text`` (as written), ``integer`` (numbers or numeric
    text, fraction truncated), ``double`` (numbers or numeric text) or
    ``decimal`` (numbers or quoted plain decimals, rounded to cents).
    """

    name: str
    path: tuple[str, ...]
    kind: str = "text"


def field(name: str, path: str | Sequence[str], kind: str = "text") -> Field:
    keys = tuple(path.split(".")) if isinstance(path, str) else tuple(path)
    return Field(name, keys, kind)


# Field spec of the users export: output name, key path and kind.
USER_SPEC: tuple[Field, ...] = (
    field("id", "id"),
    field("user_last_activity", "user_last_activity._seconds", "integer"),
    field("user_signup_date", "user_signup_date._seconds", "integer"),
    field("rating", "rating.stars", "double"),
)

# Field spec of the transactions export: output name, key path and kind.
TRANSACTION_SPEC: tuple[Field, ...] = (
    field("amount", "amount", "decimal"),
    field("creation_timestamp", "creation_timestamp._seconds", "integer"),
    field("customer_net_balance_after_transaction", "customer_net_balance_after_transaction", "decimal"),
    field("note", "note"),
    field("transaction_timestamp", "transaction_timestamp._seconds", "integer"),
    field("transaction_type", "transaction_type"),
    field("type", "type"),
    field("user_id", "user_id"),
)


def _schema(paths: Iterable[Sequence[str]]) -> StructType:
    """Nested records holding a text at every path. A key above others is a record, also if it is a path itself."""
    below: dict[str, list[Sequence[str]]] = {}
    for path in paths:
        below.setdefault(path[0], []).extend([path[1:]] if len(path) > 1 else [])
    return StructType([StructField(k, _schema(rest) if rest else StringType()) for k, rest in below.items()])


def parse_top(doc: Column, paths: Iterable[Sequence[str]]) -> Column:
    """Parse a document into nested records that hold a text at every path,
    plus the corrupt-record marker. Only an object is entered: a string that
    holds JSON text, a number or an array where a record is expected gives a
    null record (and sets the marker)."""
    schema = _schema(paths).add(BAD_DOCUMENT, StringType())
    return F.from_json(doc, schema, STRICT_JSON)


def quote_numbers(doc: Column) -> Column:
    """The document with every fraction, exponent and very long number as a
    marked string, which readers pass on as written; they rewrite numbers (4.50
    as 4.5). :func:`as_written` takes the marks off again. Only complete numbers
    where a value may stand are quoted, so a broken document stays broken."""
    marked = F.regexp_replace(doc, f"(?s){_STRING}|{_FRAGILE_NUMBER}", f"$1{_MARK}$2{_MARK}")
    quoted = F.regexp_replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), f"{_MARK}([^{_MARK}]+){_MARK}", f'"{_MARK}$1"')
    return F.when(doc.rlike(_REWRITTEN) & ~doc.contains(_MARK), quoted).otherwise(doc)


def as_written(text: Column) -> Column:
    """A value read from a document of :func:`quote_numbers`, numbers inside arrays and objects included."""
    return F.regexp_replace(text, f'"?{_MARK}(-?[0-9][-+.0-9eE]*)"?', "$1")


def valid_document(doc: Column, top: Column | None = None) -> Column:
    """True when doc is a strictly valid JSON object, false otherwise (never null).

    ``top`` may be an already parsed struct from :func:`parse_top` of the same
    document. Then only documents that it marks are parsed again, to tell a
    broken document from one with another value where a record is expected.
    """
    whole = parse_top(doc, []).getField(BAD_DOCUMENT).isNull()
    if top is not None:
        whole = F.when(top.getField(BAD_DOCUMENT).isNull(), True).otherwise(whole)
    return F.coalesce(doc.isNotNull() & doc.rlike(r"^\s*\{") & whole, F.lit(False))


def path_values(top: Column, paths: Iterable[Sequence[str]]) -> dict[tuple[str, ...], Column]:
    """Text value at every path below a struct of :func:`parse_top`.

    A missing key, a JSON null or a non-object on the way gives null. Objects
    and arrays come back as compact JSON text, strings without quotes.
    """
    out = {}
    for path in map(tuple, paths):
        value = top
        for key in path:
            value = value.getField(key)
        out[path] = value
    return out


def to_integer(text: Column) -> Column:
    """Numbers or numeric text as BIGINT, a fraction truncated; else null."""
    return text.try_cast("decimal(38,9)").try_cast("bigint")


def to_double(text: Column) -> Column:
    """Numbers or numeric text as DOUBLE; else null."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def to_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Numbers or quoted plain decimals as DECIMAL rounded to the scale; other
    text (such as "1,250") gives null."""
    return F.when(text.rlike(PLAIN_NUMBER), F.trim(text).try_cast(f"decimal({precision},{scale})"))


def coerce(text: Column, kind: str) -> Column:
    if kind == "text":
        return text
    if kind == "integer":
        return to_integer(text)
    if kind == "double":
        return to_double(text)
    if kind == "decimal":
        return to_decimal(text)
    raise ValueError(f"unknown field kind {kind!r}")


def record_field(record: Column, name: str, names: Sequence[str]) -> Column:
    """Named field of a decoded record struct, or null when it has no such
    field."""
    if name in names:
        return record.getField(name)
    return F.lit(None).cast("string")


def spec_columns(spec: Sequence[Field]) -> list[str]:
    return [f.name for f in spec]
