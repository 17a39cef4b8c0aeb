"""Exact duplicates by composable polynomial fingerprints.

A text is cut into chunks of bytes. Each chunk is hashed on its own, as a
polynomial in a fixed base modulo a prime, and two neighbours combine into the
hash of both: ``hash(ab) = hash(a) * base**len(b) + hash(b)``. Chunks can thus
be hashed side by side, however long the text is. Two primes and the length
make up the fingerprint.

Equal fingerprints only nominate duplicates. Each nominated text is then
compared with the one its group keeps, chunk by chunk, by a join that can
split a group of any size over many tasks. Texts that turn out different form
new groups among themselves and are compared again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.llm import words as W
from ledgerlens.sources import sinks

CHUNK = 1 << 16
#: Text that a task hashes at a time, which bounds its memory.
SLICE_BYTES = 1 << 20
#: The two largest primes below 2**31, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1567083221)
#: The columns of a fingerprint.
PRINT = ["print", "size"]


def chunk_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int, prime: int) -> np.ndarray:
    """The polynomial hash of each byte run; runs follow one another and are at most ``CHUNK`` long."""
    if not len(data):
        return np.zeros(len(starts), np.int64)
    powers = np.ones(CHUNK, dtype=np.int64)
    for i in range(1, CHUNK.bit_length()):  # twice as many known powers each time
        half = 1 << (i - 1)
        powers[half : 2 * half] = powers[:half] * pow(base, half, prime) % prime
    lengths = ends - starts
    exponents = np.repeat(ends, lengths) - np.arange(1, len(data) + 1)
    full = np.flatnonzero(lengths)
    hashes = np.zeros(len(starts), np.int64)
    hashes[full] = np.add.reduceat(powers[exponents] * data, starts[full]) % prime
    return hashes


def combine(left: int, right: int, right_length: int, base: int, prime: int) -> int:
    """The hash of two neighbouring runs of bytes from the hashes of both."""
    return (left * pow(base, right_length, prime) + right) % prime


def cut_chunks(offsets: np.ndarray, chunk: int = CHUNK) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of texts begin, and which chunk is the first of each text (both with one more for the end). An empty text is one chunk."""
    sizes = np.diff(offsets)
    chunks = np.maximum(-(-sizes // chunk), 1)
    starts = np.repeat(offsets[:-1], chunks) + W.ranges(np.zeros(len(sizes), np.int64), chunks) * chunk
    return np.append(starts, offsets[-1]), np.append(0, np.cumsum(chunks))


def fingerprint_texts(data: np.ndarray, bounds: np.ndarray, first: np.ndarray, primes: Sequence[int] = PRIMES) -> list[np.ndarray]:
    """One hash per text and prime, from the chunks of ``cut_chunks``."""
    prints = []
    for base, prime in zip(BASES, primes):
        hashes = chunk_hashes(data, bounds[:-1], bounds[1:], base, prime)
        whole = hashes[first[:-1]]
        for i in np.flatnonzero(np.diff(first) > 1).tolist():
            total = 0
            for c in range(first[i], first[i + 1]):
                total = combine(total, int(hashes[c]), int(bounds[c + 1] - bounds[c]), base, prime)
            whole[i] = total
        prints.append(whole)
    return prints


def _fingerprinted(docs: DataFrame, id_col: str, text_col: str, primes: Sequence[int], with_chunks: bool) -> DataFrame:
    """``(id, text_sha256, size, print[, chunks])`` for every row; null texts are empty."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch, max_bytes=SLICE_BYTES):
                data, offsets = W.text_bytes(part["text"])
                bounds, first = cut_chunks(offsets)
                low, *high = fingerprint_texts(data, bounds, first, primes)
                for h in high:
                    low = (h << 31) | low
                columns = [part["id"], part["text_sha256"], part["size"], pa.array(low)]
                if with_chunks:
                    pieces = pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
                    columns.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pieces))
                yield pa.RecordBatch.from_arrays(columns, ["id", "text_sha256", "size", "print"] + ["chunks"] * with_chunks)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    chosen = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"),
                         F.octet_length(text).alias("size"), text.alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(per_batch, f"id {kind}, text_sha256 string, size int, print bigint" + ", chunks array<binary>" * with_chunks)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     primes: Sequence[int] = PRIMES) -> DataFrame:
    """Group rows with equal texts; of each group the row with the largest id stays.

    Returns one row per input row: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``. Null texts equal
    empty ones. Null ids count as smaller than all others. Of repeated rows
    with the same id and text, exactly one can be the row that stays. Other
    columns are not read.
    """
    spark = docs.sparkSession
    folder = config.fresh_work_path(spark, "exact_duplicates")
    rows = _fingerprinted(docs, id_col, text_col, primes, with_chunks=False)
    rows = sinks.write_and_read(spark, rows, f"{folder}/prints")
    counts = rows.groupBy(*PRINT).agg(F.count(F.lit(1)).alias("n"))

    texts = _fingerprinted(docs, id_col, text_col, primes, with_chunks=True).join(counts.where("n > 1").drop("n"), PRINT) \
        .withColumn("row", F.monotonically_increasing_id())
    texts = sinks.write_and_read(spark, texts, f"{folder}/nominated")
    alone = rows.join(counts.where("n = 1"), PRINT).select(
        "id", F.col("id").alias("keep_id"), F.col("n").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return alone.unionByName(_compare(texts, folder)).withColumnRenamed("id", id_col)


def _compare(texts: DataFrame, folder: str) -> DataFrame:
    """The groups of texts with equal fingerprints.

    Each round compares the texts left with the one of the largest id in their
    fingerprint's group. A second round is needed only where a fingerprint has
    misled.
    """
    spark = texts.sparkSession
    groups, left = [], texts
    while not groups or not left.isEmpty():
        stays = left.groupBy(*PRINT).agg(F.max(F.struct("id", "row")).alias("stays"))
        model = left.join(stays.select(F.col("stays.row").alias("row")), "row")
        same = _chunks(left).join(_chunks(model).select(*PRINT, "place", F.col("chunk").alias("other")), [*PRINT, "place"]) \
            .groupBy("row").agg(F.bool_and(F.col("chunk") == F.col("other")).alias("same"))
        same = sinks.write_and_read(spark, same, f"{folder}/compared={len(groups)}")
        equal = left.select("row", "id", "text_sha256", *PRINT).join(same.where("same"), "row")
        sizes = equal.groupBy(*PRINT).agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("stays"))
        groups.append(equal.join(sizes, PRINT).select(
            "id", F.col("stays.id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256"))
        left = left.join(same.where("not same"), "row", "left_semi")
    return reduce(DataFrame.unionByName, groups)


def _chunks(texts: DataFrame) -> DataFrame:
    """One row per chunk of each text."""
    return texts.select("row", *PRINT, F.posexplode("chunks").alias("place", "chunk"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    found = exact_duplicates(docs, id_col, text_col)
    dropped = found.where("not kept").select(F.col(id_col).alias("__id"), F.col("text_sha256").alias("__sha")).distinct()
    kept = found.where("kept").select(F.col(id_col).alias("__id"), F.col("text_sha256").alias("__sha"))
    dropped = dropped.join(kept, dropped["__id"].eqNullSafe(kept["__id"]) & (dropped["__sha"] == kept["__sha"]), "left_anti")
    sha = F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)
    left = docs.join(dropped, docs[id_col].eqNullSafe(dropped["__id"]) & (sha == dropped["__sha"]), "left_anti")
    return left.withColumn("__sha", sha).dropDuplicates([id_col, "__sha"]).drop("__sha")
