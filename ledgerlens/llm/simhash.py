"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has 64 bits; near copies differ in few of them. To find all
pairs within three bits without comparing everything, each fingerprint is
sent to the anchors around it and compared only with the others there:

* Of two fingerprints that differ in at most three bits, one half (32 bits)
  differs in at most one.
* The anchors of a half are the code words of the binary Hamming code of
  length 31, a perfect covering code: every 31-bit word lies within one bit
  of an anchor (covering radius 1).
* A fingerprint goes to every anchor within radius plus threshold, 1 + 1 = 2
  bits, of each of its halves. A half one bit away from it is within 2 bits
  of the same nearest anchor, so the pair meets there.

That is 1 or 16 anchors per half, and 2**26 anchors per half keep the groups
small. Copies share a fingerprint and are compared once, as one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.llm import words as W
from ledgerlens.operators import graph
from ledgerlens.sources import sinks

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Larger groups of fingerprints are split before they are compared.
MOST_COMPARED = 2048

_PAIRS_OF_PARTS = [a | b for a, b in combinations([0x3F, 0x3F << 6, 0x3F << 12, 0x7F << 18, 0x7F << 25], 2)]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def simhash_texts(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: a bit is 1 if it is set in over half of the shingle hashes.

    Shingles are runs of words of the text with A-Z in lower case, joined by
    one space and hashed with XXH64. A text with fewer words is one shingle;
    a text without words, or null, has fingerprint 0.
    """
    data, offsets = W.text_bytes(texts)
    data = _LOWER[data]
    words = W.find_words(data, offsets)
    counts = np.diff(words.first)
    # All words joined by one space: shingles are then slices of one byte string.
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, dtype=np.uint8)
    joined[W.ranges(starts, lengths)] = data[W.ranges(words.starts, lengths)]
    joined = joined.tobytes()

    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = W.ranges(words.first[:-1], shingles)
    last = np.minimum(first + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                         dtype=np.uint64, count=len(first))

    prints = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[full], axis=0, dtype=np.int64)
        over_half = 2 * set_bits > shingles[full, None]
        prints[full] = np.packbits(over_half, axis=1, bitorder="little").view("<u8")[:, 0]
    return prints


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, print)`` for every row, with the fingerprint as a signed 64-bit number."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch, "text", max_bytes=1 << 20):
                prints = simhash_texts(part["text"], shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(prints)], ["id", "print"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {chosen.schema['id'].dataType.simpleString()}, print bigint"
    return chosen.mapInArrow(per_batch, schema).withColumnRenamed("id", id_col)


def anchors_near(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every Hamming code word within two bits of each 31-bit word: (place of the word, code word).

    The syndrome of a word is the exclusive or of the positions (1 to 31) of
    its set bits; code words have syndrome 0. Flipping bits i and j changes
    it by i ^ j, so the pairs to flip are those with i ^ j equal to it.
    """
    half = half.astype(np.int64) & 0x7FFFFFFF
    syndrome = np.zeros(len(half), dtype=np.int64)
    for i in range(1, 32):
        syndrome ^= ((half >> (i - 1)) & 1) * i
    code = np.flatnonzero(syndrome == 0)
    places, found = [code], [half[code]]
    for i in range(1, 32):
        other = syndrome ^ i  # 0: flipping bit i alone gives a code word
        flip = np.flatnonzero((syndrome != 0) & ((other == 0) | (other > i)))
        partner = np.where(other[flip] == 0, 0, np.int64(1) << np.maximum(other[flip] - 1, 0))
        places.append(flip)
        found.append(half[flip] ^ (np.int64(1) << (i - 1)) ^ partner)
    return np.concatenate(places), np.concatenate(found)


def split_groups(anchors: np.ndarray, prints: np.ndarray, most: int = MOST_COMPARED) -> tuple[np.ndarray, np.ndarray]:
    """Sorted groups and their fingerprints, with groups of over ``most`` split by further bits.

    An anchor's last bit says which half it is near. Two fingerprints within
    three bits agree in two of five parts of the other half, so they meet
    again in the group of these two.
    """
    distinct, group, sizes = np.unique(anchors, return_inverse=True, return_counts=True)
    large = sizes[group] > most
    if not large.any():
        return group, prints
    other = (prints[large] >> (32 * (1 - (distinct[group[large]] & 1)))) & 0xFFFFFFFF
    parts = [((group[large] * len(_PAIRS_OF_PARTS) + i + 1) << 32) | (other & bits) for i, bits in enumerate(_PAIRS_OF_PARTS)]
    groups = np.concatenate([-1 - group[~large], *parts])
    order = np.argsort(groups, kind="stable")
    return groups[order], np.concatenate([prints[~large], *[prints[large]] * len(parts)])[order]


def link_groups(groups: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints of a group are within ``max_bits``, directly or over others.

    ``groups`` is sorted. Row i is compared with row i + 1, i + 2 and so on of
    its group. A link inside an already connected part is left out, so a group
    of n rows gives fewer than n links, not one per pair. A group that has
    become one part is left alone from then on.
    """
    bits = prints.view(np.uint64)  # a bit count of signed numbers would leave out the sign
    parent = np.arange(len(prints))
    links = []
    rows = np.arange(len(prints) - 1)
    lag = 1
    while len(rows := rows[rows < len(prints) - lag]) and len(rows := rows[groups[rows] == groups[rows + lag]]):
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + lag]) <= max_bits]
        near = near[parent[near] != parent[near + lag]]
        for i in near.tolist():
            a, b = _root(parent, i), _root(parent, i + lag)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + lag))
        if len(near):
            while (parent[parent] != parent).any():
                parent = parent[parent]
        if lag & (lag - 1) == 0 and len(rows) > 1000:  # now and then
            begins = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            apart = np.repeat(np.maximum.reduceat(parent, begins) != np.minimum.reduceat(parent, begins), np.diff(np.append(begins, len(groups))))
            rows = rows[apart[rows]]
        lag += 1
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        i = parent[i]
    return int(i)


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within three bits of each other."""

    def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for side in (0, 1):
                place, word = anchors_near(values >> (32 * side))
                yield pa.RecordBatch.from_arrays([pa.array(word * 2 + side), pa.array(values[place])], ["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            anchors = np.concatenate([anchors, batch["anchor"].to_numpy()])
            values = np.concatenate([values, batch["print"].to_numpy()])
            if len(anchors):
                done = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on in the next batch
                yield linked(anchors[:done], values[:done])
                anchors, values = anchors[done:], values[done:]
        yield linked(anchors, values)

    def linked(anchors: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = link_groups(*split_groups(anchors, values))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return prints.select("print").distinct().mapInArrow(to_anchors, "anchor bigint, print bigint") \
        .repartition(partitions, "anchor").sortWithinPartitions("anchor") \
        .mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most three differing bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lowercase
    hex digits) and ``component_id``, the smallest id in the group. Null ids
    count as larger than all others; null and empty texts have fingerprint 0.
    Repeated rows give repeated results. Other columns are not read.
    """
    printed = config.materialize(fingerprints(docs, id_col, text_col, shingle_words))
    owners = printed.groupBy("print").agg(F.min(id_col).alias("least"))
    component = graph.components_of_edges(near_links(owners), "a", "b")
    grouped = owners.join(component, owners["print"] == component["node"], "left") \
        .select("print", "least", F.coalesce("component", "print").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("print", "component_id")
    return printed.join(named, "print") \
        .select(id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` per near-duplicate group, that of the smallest id, with all its columns.

    Null ids count as larger than all others. Of several rows with the smallest id, one stays.
    """
    spark = docs.sparkSession
    # Row numbers depend on how a table is split, so they are written down before they are used twice.
    rows = sinks.write_and_read(spark, docs.withColumn("__row", F.monotonically_increasing_id()), config.fresh_work_path(spark, "numbered_rows"))
    place = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.col("__row").alias("row"))
    found = near_duplicates(rows.select(place.alias("place"), text_col), "place", text_col, shingle_words)
    dropped = found.where(F.col("place.row") != F.col("component_id.row")).select(F.col("place.row").alias("__row"))
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)
