"""Small tables of documents for the tests of this folder; all texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Texts that operators must cope with.
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "nbsp and wide　spaces", "é" * 50, "a\x00b c\x1fd", "<|endoftext|> inside",
             "line\n\nline\n", "x" * 3000, "Δεν ΣΑΣ don't can't 12,345.67", "😀 emoji 👩‍👩‍👧 joined"]


def documents(spark: SparkSession, texts: list, ids: list | None = None, sources: list | None = None) -> DataFrame:
    """A table like ``documents`` holding the given texts, with ids from 0 unless given."""
    ids = range(len(texts)) if ids is None else ids
    sources = ["web"] * len(texts) if sources is None else sources
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, n_words: int, vocabulary: int = 400) -> str:
    """Words drawn from a made-up vocabulary, with a line break now and then."""
    draw = random.Random(seed)
    return "".join(f"w{int(vocabulary * draw.random() ** 2)}" + ("\n" if draw.random() < 0.05 else " ") for _ in range(n_words))


def words_of(text: str | None) -> list[str]:
    """Runs of anything but ASCII white space."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
