"""Remove passages that an earlier document already has, by seed and extend.

A passage repeats if a window of 50 words of one document also starts in a
document with a smaller id. Every window contains one *anchor*: of the short
word runs inside it, the one with the smallest hash. Equal windows have equal
anchors at equal places, so repeats are found in three steps:

1. **Seed.** Consecutive windows that share an anchor make up one *stretch* of
   text around it. Only stretches, about one per 20 words, are shuffled.
   Stretches that are equal as a whole repeat in full; this covers the inside
   of copied passages, and copies collapse before the shuffle.
2. **Extend.** Where an anchor is surrounded by different stretches, at the
   ends of a copied passage or around an edit, each distinct stretch is
   extended, in the document of the smallest id that has it, word by word to both sides: its windows are compared with those
   of the other stretches at the anchor.
3. **Keep maximal repeats.** Repeating windows that overlap or touch merge
   into maximal repeats, which are then cut out of the text.

The work is linear in the number of stretches, also for a passage that very
many documents share: nothing is compared pair by pair. Stretches and windows
are told apart by the 64-bit hash of their anchor together with a 64-bit hash
of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.llm import words as W
from ledgerlens.sources import sinks

WINDOW = 50
ANCHOR_WORDS = 10

_STRETCH = "anchor bigint, stretch bigint, starts array<int>, windows int"


def find_stretches(hashes: np.ndarray, first: np.ndarray, window: int = WINDOW,
                   anchor_words: int = ANCHOR_WORDS) -> tuple[np.ndarray, ...]:
    """The stretches of texts given by their word hashes: text, anchor hash, stretch hash, first window, windows.

    Text d has the words ``first[d]`` to ``first[d + 1]``; window places count from the start of the text.
    """
    windows = np.maximum(np.diff(first) - window + 1, 0)
    start = W.ranges(first[:-1], windows)
    if not len(start):
        return (np.zeros(0, np.int64),) * 5
    text = np.repeat(np.arange(len(windows)), windows)
    runs = np.arange(len(hashes) - anchor_words + 1)
    run_hash = W.hash_sequences(hashes, runs, runs + anchor_words)
    anchor = _leftmost_least(run_hash, window - anchor_words + 1)[start]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0)]))
    ends = np.append(begins[1:], len(start)) - 1
    count = ends - begins + 1
    whole = W.hash_sequences(hashes, start[begins], start[ends] + window)
    place = anchor[begins] - start[begins]
    stretch = W.mix(whole ^ (place * (2 * window) + count).astype(np.uint64))
    return text[begins], run_hash[anchor[begins]], stretch, start[begins] - first[text[begins]], count


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each i the place of the least of ``values[i:i + width]``, the leftmost if there are several."""
    place, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = place[:-step], place[step:]
        place, size = np.where(values[right] < values[left], right, left), size + step
    return place


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts, with a key that tells rows of one id apart by their text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))


def _before(a: str | Column, b: str | Column) -> Column:
    """Whether id a counts as smaller than id b; a null id counts as larger than all others."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return a.isNotNull() & (b.isNull() | (a < b))


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return (left["key"] == right["key"]) & left["id"].eqNullSafe(right["id"])


def repeats(keyed: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """``(id, key, start, windows)``: runs of windows that also start in a document with a smaller id."""
    spark = keyed.sparkSession
    kind = keyed.schema["id"].dataType.simpleString()
    folder = config.fresh_work_path(spark, "substring_dedup")

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch):
                data, offsets = W.text_bytes(part["text"])
                words = W.find_words(data, offsets)
                text, anchor, stretch, start, count = find_stretches(W.hash_words(data, words), words.first, window, anchor_words)
                # One row for all places of a stretch in a text.
                order = np.lexsort((stretch, text))
                text, anchor, stretch, start, count = (x[order] for x in (text, anchor, stretch, start, count))
                new = np.flatnonzero(np.concatenate([[True], (np.diff(stretch) != 0) | (np.diff(text) != 0)])[: len(text)])
                starts = pa.ListArray.from_arrays(pa.array(np.append(new, len(text)).astype(np.int32)), pa.array(start.astype(np.int32)))
                rows, anchor, stretch, count = pa.array(text[new]), anchor[new], stretch[new], count[new]
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(rows), part["key"].take(rows), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)),
                     starts, pa.array(count.astype(np.int32))],
                    ["id", "key", "anchor", "stretch", "starts", "windows"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch):
                data, offsets = W.text_bytes(part["text"])
                words = W.find_words(data, offsets)
                hashes = W.hash_words(data, words)
                chosen = part["chosen"].flatten()
                row = np.repeat(np.arange(part.num_rows), part["chosen"].value_lengths().to_numpy())
                start, count = (chosen.field(n).to_numpy().astype(np.int64) for n in ("start", "windows"))
                place = W.ranges(start, count)
                of = np.repeat(np.arange(len(row)), count)
                begin = words.first[row[of]] + place
                whole = W.hash_sequences(hashes, begin, begin + window)
                rows = pa.array(row[of])
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(rows), part["key"].take(rows), chosen.field("anchor").take(pa.array(of)),
                     pa.array(whole.view(np.int64)), pa.array(place.astype(np.int32))], ["id", "key", "anchor", "whole", "start"])

    stretches = sinks.write_and_read(spark, keyed.mapInArrow(seed, f"id {kind}, key bigint, {_STRETCH}"), f"{folder}/stretches")

    # One row per distinct stretch, with the occurrence in the document of the smallest id.
    one = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "key", "starts", "windows"))
    distinct = stretches.groupBy("anchor", "stretch").agg(one.alias("one"), F.count(F.lit(1)).alias("n"))
    distinct = sinks.write_and_read(spark, distinct.select("anchor", "stretch", "n", "one.id", "one.key", "one.starts", "one.windows"),
                                    f"{folder}/distinct")
    copied = distinct.where("n > 1").select("anchor", "stretch", F.col("id").alias("first_id"), F.col("key").alias("first_key"))
    copies = stretches.join(copied, ["anchor", "stretch"]).where(_before("first_id", "id") | (F.col("key") != F.col("first_key")))
    copies = sinks.write_and_read(spark, copies, f"{folder}/copies")
    whole = copies.where(_before("first_id", "id")).select("id", "key", F.explode("starts").alias("start"), "windows")
    # Other texts under the smallest id keep the stretch as a whole, so they are extended too.
    tied = copies.where(F.col("id").eqNullSafe(F.col("first_id"))).select("anchor", "stretch", "id", "key", "starts", "windows")

    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    chosen = distinct.drop("n").unionByName(tied).join(several, "anchor").withColumn("start", F.explode("starts")).groupBy("id", "key") \
        .agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("chosen"))
    windows = keyed.join(chosen, _same_row(keyed, chosen)).select(keyed["id"], keyed["key"], "text", "chosen") \
        .mapInArrow(extend, f"id {kind}, key bigint, anchor bigint, whole bigint, start int")
    windows = sinks.write_and_read(spark, windows, f"{folder}/windows")
    first = windows.groupBy("anchor", "whole").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    partly = windows.join(first, ["anchor", "whole"]).where(_before("first_id", "id")) \
        .select("id", "key", "start", F.lit(1).alias("windows"))
    return whole.unionByName(partly)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Cut out every word covered by a window that also starts in a document with a smaller id.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and
    ``kept``, the words left, joined by one space. Words are runs of anything
    but ASCII white space, compared as they are. Windows are judged on the
    input, not on what is left of it. Null texts have no words. A null id
    counts as larger than all others; rows that share an id never remove each
    other's words. Other columns are not read.
    """
    keyed = _keyed(docs, id_col, text_col)
    kind = keyed.schema["id"].dataType.simpleString()
    found = repeats(keyed, window, anchor_words).groupBy("id", "key") \
        .agg(F.collect_list(F.struct("start", "windows")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch):
                data, offsets = W.text_bytes(part["text"])
                words = W.find_words(data, offsets)
                spans = part["found"].fill_null([])
                spans, row = spans.flatten(), np.repeat(np.arange(part.num_rows), spans.value_lengths().to_numpy())
                start = words.first[row] + spans.field("start").to_numpy()
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + spans.field("windows").to_numpy() + window - 1, -1)
                stays = np.cumsum(change[:-1]) == 0
                before = np.concatenate([[0], np.cumsum(stays)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.diff(words.first)), pa.array(np.diff(words.first) - np.diff(before)),
                     W.join_words(data, words.starts[stays], words.ends[stays], before)], ["id", "n_words", "n_removed", "kept"])

    return keyed.join(found, _same_row(keyed, found), "left").select(keyed["id"], "text", "found") \
        .mapInArrow(cut, f"id {kind}, n_words bigint, n_removed bigint, kept string").withColumnRenamed("id", id_col)
