"""Packing tokenized documents into sequences of a fixed length.

Documents are dealt into groups of about ``GROUP_PIECES`` pieces, and every
group packs its own sequences, so the work spreads over any number of tasks.
A group is large enough that packing all at once would save next to nothing.
Only lengths take part in packing; token ids stay where they were encoded.

Within a group, best-two-fit fills a sequence greedily: the longest piece
left, then again and again the longest that still fits. Then it looks at the
shortest piece of the sequence: if two pieces not packed yet fill its place
and the remaining gap more tightly, they replace it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.llm import words as W
from ledgerlens.llm.tokens import WordEncoder, word_encoder

GROUP_PIECES = 20_000
END_OF_DOCUMENT = 0
#: Text that a task encodes at a time, which bounds its memory.
SLICE_BYTES = 1 << 20


def cut_batch(batch: pa.RecordBatch, encoder: WordEncoder, max_tokens: int, row: int) -> Iterator[pa.RecordBatch]:
    """The pieces of a batch of ``(id, text)`` rows, as ``token_pieces`` describes them; they are numbered from ``row``."""
    for part in W.text_slices(batch, max_bytes=SLICE_BYTES):
        ids, first = encoder.encode(part["text"])
        ends = first[1:] + np.arange(1, len(first))  # with one end id after each document
        with_ends = np.insert(ids, first[1:], END_OF_DOCUMENT)
        sizes = np.diff(ends, prepend=0)
        pieces = -(-sizes // max_tokens)
        doc = np.repeat(np.arange(len(sizes)), pieces)
        piece = W.ranges(np.zeros(len(sizes), np.int64), pieces)
        start = piece * max_tokens
        length = np.minimum(sizes[doc] - start, max_tokens)
        begin = (ends - sizes)[doc] + start
        data = memoryview(with_ends.astype("<u4", copy=False).tobytes())
        crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
        yield pa.RecordBatch.from_arrays(
            [part["id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
             pa.array(crc, pa.int64()), pa.array(row + np.arange(len(doc)))],
            ["id", "piece", "start", "length", "ids_crc32", "row"])
        row += len(doc)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every document's ids followed by one end id, cut after each ``max_tokens`` ids.

    One row per piece: id, ``piece`` (from 0), ``start``, ``length``,
    ``ids_crc32`` over the little-endian 32-bit ids, and ``row``, unique.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for pieces in cut_batch(batch, encoder, max_tokens, row):
                yield pieces
                row += pieces.num_rows

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(encode, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, row bigint")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; pieces are from 1 to ``capacity`` long."""
    waiting = [[] for _ in range(capacity + 1)]
    for i in np.argsort(lengths, kind="stable")[::-1].tolist():
        waiting[lengths[i]].append(i)
    left = [n for n in range(1, capacity + 1) if waiting[n]]  # lengths that still have pieces
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(place: int) -> int:
        n = left[place]
        piece = waiting[n].pop()
        if not waiting[n]:
            del left[place]
        return piece

    number = 0
    while left:
        chosen, gap = [], capacity
        while left and left[0] <= gap:
            chosen.append(take(bisect_right(left, gap) - 1))
            gap -= lengths[chosen[-1]]
        if gap and len(chosen) > 1 and (pair := _tightest_pair(left, waiting, int(gap + lengths[chosen[-1]]))) \
                and sum(pair) > lengths[chosen[-1]]:
            shortest = chosen.pop()
            chosen += [take(bisect_right(left, n) - 1) for n in pair]
            n = int(lengths[shortest])
            if not waiting[n]:
                left.insert(bisect_right(left, n), n)
            waiting[n].append(shortest)
        at = 0
        for i in chosen:
            sequence[i], offset[i] = number, at
            at += lengths[i]
        number += 1
    return sequence, offset


def _tightest_pair(left: list[int], waiting: list[list[int]], room: int) -> tuple[int, int] | None:
    """The lengths of the two waiting pieces with the largest sum up to ``room``."""
    sizes = np.array(left[: bisect_right(left, room)])
    partner = np.searchsorted(sizes, room - sizes, side="right") - 1
    for i in np.flatnonzero(partner == np.arange(len(sizes))).tolist():  # a length twice needs two pieces
        partner[i] -= len(waiting[sizes[i]]) < 2
    total = np.where(partner >= 0, sizes + sizes[partner], 0)
    if not len(total) or not total.max():
        return None
    best = int(total.argmax())
    return int(sizes[best]), int(sizes[partner[best]])


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack all documents into sequences of at most ``max_tokens`` tokens.

    Returns one row per piece of a document: the id, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, the place in the
    sequence. Documents are cut only where they are longer than a sequence.
    Null texts count as empty and hold just the end token. Repeated rows are
    packed each for itself; ids may be null; other columns are not read.
    """
    pieces = config.materialize(token_pieces(docs, tokenizer_path, max_tokens, id_col, text_col))
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        sequence, offset = best_two_fit(group["length"].to_numpy(), max_tokens)
        return group.assign(sequence_id=(group["group"].to_numpy() << 32) + sequence, offset=offset) \
            .drop(columns=["row", "group"])

    kind = pieces.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("group") \
        .applyInPandas(pack, schema).withColumnRenamed("id", id_col)
