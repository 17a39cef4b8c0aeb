"""Find stretches of words that repeat with a fixed period, and cut them to one period.

Runs are found with suffix trees of the words and of their reversal (see
``suffix_tree``). Few texts hold any, so stretches that cannot be part of a
run are set aside first: inside a run every short word sequence occurs again
one period on or back. Only where all sequences do so, a tree is built.

Every text is worked on in the task that reads it; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import suffix_tree as S
from ledgerlens.llm import words as W

LEAST_WORDS = 6
REPEATS = 4


def recurring_regions(hashes: np.ndarray, first: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of all regions that can hold runs.

    Text d has the words ``first[d]`` to ``first[d + 1]``. All sequences of a
    region occur twice or more in it.
    """
    # A run holds sequences of this length at two periods of places or more, whatever its period.
    width = min(max(least, repeats * q) - 2 * q + 1 for q in range(1, least + 1))
    places = np.maximum(np.diff(first) - width + 1, 0)
    place = W.ranges(first[:-1], places)
    region = np.repeat(np.arange(len(places)), places)
    sequence = W.hash_sequences(hashes, place, place + width)
    while len(place):
        _, which, n = np.unique(W.mix(sequence + region.astype(np.uint64)), return_inverse=True, return_counts=True)
        again = n[which] > 1
        place, region, sequence = place[again], region[again], sequence[again]
        new = np.append(True, (np.diff(place) != 1) | (np.diff(region) != 0))[: len(place)]
        region = np.cumsum(new)
        if again.all():
            break
    begins = np.flatnonzero(np.append(True, np.diff(region) != 0)[: len(place)])
    return place[begins], np.diff(np.append(begins, len(place))) + width - 1


def text_runs(data: np.ndarray, words: W.Words, least: int = LEAST_WORDS, repeats: int = REPEATS) -> tuple[np.ndarray, ...]:
    """First word, length and period of every run of a batch of texts, by first word, then period."""
    begin, size = recurring_regions(W.hash_words(data, words), words.first, least, repeats)
    if not len(begin):
        return (np.zeros(0, np.int64),) * 3
    chosen = W.ranges(begin, size)
    lengths = words.ends[chosen] - words.starts[chosen]
    letters = data[W.ranges(words.starts[chosen], lengths)]
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chosen), [None, pa.py_buffer(np.append(0, np.cumsum(lengths))), pa.py_buffer(letters)])
    marks = len(begin) + 1  # one before every region and one at the end
    text = np.empty(len(chosen) + marks, np.int64)
    ends = np.cumsum(size + 1) - size - 1
    text[np.append(ends, len(text) - 1)] = np.arange(marks)
    text[W.ranges(ends + 1, size)] = spelled.dictionary_encode().indices.to_numpy() + marks
    start, length, period = S.periodic_runs(text, marks, least, repeats)
    region = np.searchsorted(ends, start, side="right") - 1
    start = start - ends[region] - 1 + begin[region]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS,
              repeats: int = REPEATS) -> DataFrame:
    """All periodic runs of every text, and the text with each run cut to its first period.

    A run is a stretch of words with a smallest period q, of at least
    ``least`` words and ``repeats`` periods, that no neighbouring word extends
    with that period. Returns one row per input row: the id, ``n_words``,
    ``runs`` (``start``, ``length`` and ``period`` in words, by start, then
    period) and ``collapsed``, the words left, joined by one space. Words are
    runs of anything but ASCII white space, compared as they are; null texts
    have none. Ids may be null or repeated; other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch, max_bytes=1 << 20):
                data, offsets = W.text_bytes(part["text"])
                words = W.find_words(data, offsets)
                start, length, period = text_runs(data, words, least, repeats)
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                stays = np.cumsum(change[:-1]) == 0
                before = np.concatenate([[0], np.cumsum(stays)])[words.first]
                text = np.searchsorted(words.first, start, side="right") - 1
                found = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[text], length, period)], ["start", "length", "period"])
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first).astype(np.int32)), found)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.diff(words.first)), runs, W.join_words(data, words.starts[stays], words.ends[stays], before)],
                    ["id", "n_words", "runs", "collapsed"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {chosen.schema['id'].dataType.simpleString()}, n_words bigint, " \
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return chosen.mapInArrow(search, schema).withColumnRenamed("id", id_col)
