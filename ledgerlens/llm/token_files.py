"""Token ids of a corpus as compact binary files that many tasks can read at once.

A folder holds two Parquet tables:

* ``table``: every token id that occurs and its share, the frequency table
  that all blocks are coded with (see ``range_coder``).
* ``blocks``: blocks of up to 65,536 ids. A *part* is a stretch of documents in
  the order of their ids; ``begin`` counts the ids of the part before a block.
  Each block has its checkpoints, its coded words, a CRC-32 of its ids and
  a list of the documents that lie in it.

Documents follow one another in ascending order of their ids, and each ends
with an end token. Blocks do not depend on each other, and a document longer
than a block continues in the next one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.llm import range_coder as R
from ledgerlens.llm import words as W
from ledgerlens.llm.tokens import word_encoder
from ledgerlens.sources import sinks

#: Ids that a task codes or decodes at a time.
_AT_ONCE = 16 * R.BLOCK
_CRC_POLYNOMIAL = 0xEDB88320
_BLOCK_COLUMNS = ["part", "begin", "size", "crc32", "states", "places", "words", "docs", "starts", "sizes"]


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 0) -> None:
    """Tokenize all texts and write their ids to ``folder``, which must be new.

    Texts are encoded without added special tokens, then ``end_id`` is added.
    Null texts are empty. Null ids come first; rows with one id follow each
    other by a hash of their text. Other columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    chosen = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    kind = chosen.schema["id"].dataType.simpleString()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = chosen.repartitionByRange(partitions, "id", "tie").sortWithinPartitions("id", "tie").select("id", "text")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, begin = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        width = np.uint16 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        for batch in batches:
            for rows in W.text_slices(batch):
                ids, first = encoder.encode(rows["text"])
                ids = np.insert(ids, first[1:], end_id).astype(width)
                first = first + np.arange(len(first))
                ends = pa.py_buffer((first * ids.itemsize).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first) - 1, part, np.int32)), pa.array(begin + first[:-1]), rows["id"], pa.array(np.diff(first)),
                     pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, ends, pa.py_buffer(ids)])],
                    ["part", "start", "id", "size", "tokens"])
                begin += len(ids)

    staged = config.fresh_work_path(spark, "tokens")
    in_order.mapInArrow(tokenize, f"part int, start bigint, id {kind}, size bigint, tokens binary") \
        .write.option("compression", "zstd").parquet(staged)
    staged = spark.read.parquet(staged)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << R.SCALE, np.int64)
        for batch in batches:
            n = np.bincount(_tokens(batch))
            total[: len(n)] += n
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    counts = staged.select("size", "tokens").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    ids, shares = counts["id"].to_numpy(), R.share_out(counts["n"].to_numpy())
    spark.createDataFrame(pa.table({"id": ids, "share": shares}), "id bigint, share bigint").coalesce(1).write.parquet(f"{folder}/table")
    table = spark.sparkContext.broadcast(R.make_table(ids, shares))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens in _stretches(batches):
            begin = rows["start"][0].as_py()
            starts, sizes = (rows[c].to_numpy() for c in ("start", "size"))
            for a in range(0, len(tokens), _AT_ONCE):
                for b, block in enumerate(R.encode(tokens[a : a + _AT_ONCE], table.value)):
                    at = a + b * R.BLOCK
                    first = int(np.searchsorted(starts + sizes, begin + at, side="right"))
                    inside = rows.slice(first, int(np.searchsorted(starts, begin + at + block.size)) - first)
                    crc = zlib.crc32(tokens[at : at + block.size].astype("<u4"))
                    yield pa.RecordBatch.from_pylist([dict(zip(_BLOCK_COLUMNS, (
                        rows["part"][0].as_py(), begin + at, block.size, crc, block.states.tobytes(), block.places.tobytes(), block.words.tobytes(),
                        *(inside[c].to_pylist() for c in ("id", "start", "size")))))], schema=_arrow_schema(rows.schema.field("id").type))

    staged.mapInArrow(encode, f"part int, begin bigint, size int, crc32 bigint, states binary, places binary, words binary, "
                              f"docs array<{kind}>, starts array<bigint>, sizes array<bigint>").write.parquet(f"{folder}/blocks")


def _arrow_schema(id_type: pa.DataType) -> pa.Schema:
    types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 3, pa.list_(id_type), *[pa.list_(pa.int64())] * 2]
    return pa.schema(list(zip(_BLOCK_COLUMNS, types)))


def _tokens(batch: pa.RecordBatch) -> np.ndarray:
    """The ids of all rows of a batch, one after another."""
    column = batch["tokens"]
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1]
    size = int(batch["size"].to_numpy().sum())
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(np.uint16 if ends[-1] - ends[0] == 2 * size else np.uint32)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows that follow one another in a part, and their ids; long enough to code many blocks at once."""
    held, tokens, size, end = [], [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        part, start, sizes = (batch[c].to_numpy() for c in ("part", "start", "size"))
        ids, first = _tokens(batch), np.append(0, np.cumsum(sizes))
        follows = (np.diff(part) == 0) & (start[1:] == (start + sizes)[:-1])
        cuts = [0, *(np.flatnonzero(~follows) + 1).tolist(), batch.num_rows]
        for a, z in zip(cuts, cuts[1:]):
            if held and (size >= _AT_ONCE or end != (part[a], start[a])):
                yield pa.Table.from_batches(held).combine_chunks(), np.concatenate(tokens)
                held, tokens, size = [], [], 0
            held.append(batch.select(["part", "start", "id", "size"]).slice(a, z - a))
            tokens.append(ids[first[a] : first[z]])
            size += first[z] - first[a]
            end = (part[z - 1], start[z - 1] + sizes[z - 1])
    if held:
        yield pa.Table.from_batches(held).combine_chunks(), np.concatenate(tokens)


def advance_crc(crc: int, n_bytes: int) -> int:
    """What a CRC-32 adds to that of a text in which ``n_bytes`` more follow."""
    power, square = 1 << 31, 1 << 23  # 1 and x**8; the highest bit is the lowest power
    while n_bytes:
        if n_bytes & 1:
            power = _multiply(power, square)
        square = _multiply(square, square)
        n_bytes >>= 1
    return _multiply(power, crc)


def _multiply(a: int, b: int) -> int:
    """The product of two polynomials over bits, modulo that of CRC-32."""
    total = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            total ^= b
        b = b >> 1 ^ (_CRC_POLYNOMIAL if b & 1 else 0)
    return total


def read_pieces(spark: SparkSession, folder: str, with_tokens: bool = True) -> DataFrame:
    """The documents of a folder, decoded: one row per document and block.

    Returns ``part``, ``start`` (ids of the part before the document), ``id``,
    ``size`` (ids of the document), ``place`` (of the piece in the document),
    ``crc32``, the piece's share in the CRC-32 of the document's ids as
    little-endian 32-bit numbers (the exclusive or of all shares is the
    whole), and with ``with_tokens`` the ``tokens``. A block whose ids do not
    have its checksum stops the job.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    shares = spark.read.parquet(f"{folder}/table").toArrow().sort_by("id")  # fewer rows than the scale of the shares
    table = spark.sparkContext.broadcast(R.make_table(shares["id"].to_numpy(), shares["share"].to_numpy()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, _AT_ONCE // R.BLOCK):
                rows = batch.slice(a, _AT_ONCE // R.BLOCK)
                coded = [R.Block(n.as_py(), np.frombuffer(s.as_buffer(), np.uint64).reshape(-1, R.LANES), np.frombuffer(p.as_buffer(), np.int32),
                                 np.frombuffer(w.as_buffer(), np.uint32)) for n, s, p, w in zip(*(rows[c] for c in ("size", "states", "places", "words")))]
                for row, ids in enumerate(R.decode(coded, table.value)):
                    yield _pieces(rows.slice(row, 1), ids.astype("<u4"), with_tokens)

    kind = blocks.schema["docs"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"part int, start bigint, id {kind}, size bigint, place bigint, crc32 bigint" + ", tokens array<int>" * with_tokens)


def _pieces(block: pa.RecordBatch, ids: np.ndarray, with_tokens: bool) -> pa.RecordBatch:
    part, begin, crc = (block[c][0].as_py() for c in ("part", "begin", "crc32"))
    if zlib.crc32(ids) != crc:
        raise ValueError(f"the ids of part {part} from {begin} on do not match their checksum")
    docs, starts, sizes = (block[c].flatten() for c in ("docs", "starts", "sizes"))
    start, end = starts.to_numpy(), starts.to_numpy() + sizes.to_numpy()
    a, z = np.maximum(start, begin) - begin, np.minimum(end, begin + len(ids)) - begin
    crcs = [zlib.crc32(ids[i:j]) for i, j in zip(a.tolist(), z.tolist())]
    if end[-1] > begin + len(ids):
        crcs[-1] = advance_crc(crcs[-1], 4 * int(end[-1] - begin - len(ids)))
    columns = [pa.array(np.full(len(a), part, np.int32)), starts, docs, sizes, pa.array(a + begin - start), pa.array(crcs, pa.int64())]
    if with_tokens:
        columns.append(pa.ListArray.from_arrays(pa.array(np.append(a, z[-1]).astype(np.int32)), pa.array(ids.astype(np.int32))))
    return pa.RecordBatch.from_arrays(columns, ["part", "start", "id", "size", "place", "crc32"] + ["tokens"] * with_tokens)


def read_documents(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Where the ids of every document lie in a folder, as decoded from it.

    Returns one row per document: the id, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``.
    """
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("size").alias("in_part"))
    before = F.sum("in_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per part
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    found = read_pieces(spark, folder, with_tokens=False).groupBy("part", "start") \
        .agg(F.first("id").alias("id"), F.first("size").alias("n_tokens"), F.bit_xor("crc32").alias("ids_crc32"))
    return found.join(parts, "part").select(F.col("id").alias(id_col), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
