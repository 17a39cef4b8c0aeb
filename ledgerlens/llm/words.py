"""Words of many texts at once, as offsets into one byte buffer.

Python tasks of this package work on Arrow batches of texts. These helpers
view the texts of a batch as UTF-8 bytes and find all words with NumPy, so no
text is split into Python strings. A word is a maximal run of bytes other than
the ASCII white space characters (space and 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Whether each byte is ASCII white space.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Odd multiplier of the polynomial hashes of word sequences, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: A fixed random number for every byte value, the digits of the polynomial that hashes a word.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 64, size=256, dtype=np.uint64)


class Words(NamedTuple):
    """``text[starts[i]:ends[i]]`` is word i; words ``first[d]`` to ``first[d + 1]`` belong to text d."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows with at most about ``max_bytes`` of text.

    A longer text forms a run of its own. This bounds the working memory of
    per-byte arrays; every row is in exactly one run.
    """
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch[column])
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + max_bytes, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more for the end). Null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = IS_SPACE) -> Words:
    """All words of the texts given by ``text_bytes``; a word never spans two texts. ``gaps`` says which bytes are in none."""
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    stops[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of every word, equal for equal words."""
    return hash_sequences(BYTE_VALUES[data], words.starts, words.ends)


def hash_sequences(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``hashes[starts[i]:ends[i]]``, from prefix sums of a polynomial modulo 2**64."""
    n = len(hashes)
    powers, inverses = _powers(BASE, n + 1), _powers(BASE_INVERSE, n + 1)
    prefix = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[:n], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * inverses[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finalizer of a multiply-xorshift hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, 1 << max(20, n.bit_length()))[:n]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]`` to ``starts[i] + lengths[i] - 1`` for every i, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.StringArray:
    """One text per range ``first[d]`` to ``first[d + 1]`` of words, joined by single spaces."""
    lengths = ends - starts
    begins = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int((lengths + 1).sum()), 0x20, dtype=np.uint8)
    joined[ranges(begins, lengths)] = data[ranges(starts, lengths)]
    inner = np.ones(len(joined), dtype=bool)
    last = first[1:][np.diff(first) > 0] - 1
    inner[begins[last] + lengths[last]] = False  # no space after the last word of a text
    sizes = np.concatenate([[0], np.cumsum(lengths + 1)])[first]
    offsets = (sizes - np.concatenate([[0], np.cumsum(np.diff(first) > 0)])).astype(np.int32)
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets), pa.py_buffer(joined[inner]))
