"""Text column functions for device attributes and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_language(c: Column) -> Column:
    """Language tag trimmed, lower-cased, ``_`` replaced by ``-``: ``EN`` and
    ``en_US`` become ``en`` and ``en-us``."""
    return F.replace(F.lower(F.trim(c)), F.lit("_"), F.lit("-"))


def normalize_version(c: Column) -> Column:
    """App version trimmed, with one leading ``v`` or ``V`` removed."""
    return F.regexp_replace(F.trim(c), r"^[vV]", "")


def normalize_city(c: Column) -> Column:
    """City trimmed; empty or ``(not set)`` becomes null."""
    t = F.trim(c)
    return F.when((t != "") & (t != "(not set)"), t)


def normalize_model(c: Column) -> Column:
    """Device model trimmed."""
    return F.trim(c)


# A word: a maximal run of Unicode letters, combining marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def words(c: Column) -> Column:
    """Array of the lower-cased words of a text (Unicode letters, marks and
    digits); null text gives null."""
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0)


def business_name_key(c: Column) -> Column:
    """Business name trimmed of white space and lower-cased; empty gives null."""
    t = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(t != "", t)
