"""Entropy coding of token ids with a static table (range asymmetric numeral system).

A block of ids is coded by ``LANES`` coders that take turns: id t belongs to
coder ``t % LANES``. All share one frequency table and one stream of 32-bit
words, so many lanes and blocks are coded at once with NumPy. At every
``SEGMENT`` ids a checkpoint keeps the coders' states and their place in the
stream; decoding can start at each of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANES = 64
BLOCK = 1 << 16
SEGMENT = 1 << 14
#: The shares of all ids add up to two to this power.
SCALE = 20
_LOW = np.uint64(1 << 31)  # states stay from here to 2**63
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE)
_FULL = np.uint64(63 - SCALE)


class Table(NamedTuple):
    """Distinct ids in order, their shares and the sum of the shares before each; the last entry pads blocks."""

    ids: np.ndarray
    shares: np.ndarray
    below: np.ndarray


class Block(NamedTuple):
    """Up to ``BLOCK`` coded ids: a row of states and a place in ``words`` per checkpoint."""

    size: int
    states: np.ndarray
    places: np.ndarray
    words: np.ndarray


def share_out(counts: np.ndarray) -> np.ndarray:
    """Shares of ids in proportion to their counts, at least 1 each."""
    if len(counts) >= 1 << SCALE:
        raise ValueError(f"{len(counts)} distinct ids are too many for one table")
    total = np.cumsum(counts, dtype=np.float64)
    return np.diff(np.floor(total / total[-1:] * ((1 << SCALE) - len(counts))).astype(np.int64), prepend=0) + 1


def make_table(ids: np.ndarray, shares: np.ndarray) -> Table:
    """The coding table of ids in ascending order."""
    shares = np.append(shares, 1 << SCALE).astype(np.uint64)  # coding the padding changes no state
    return Table(ids, shares, np.append(np.cumsum(shares[:-1]) - shares[:-1], 0).astype(np.uint64))


def encode(ids: np.ndarray, table: Table) -> list[Block]:
    """Code ids in blocks of ``BLOCK``; the last may be shorter. Every id must be in the table."""
    blocks, steps = -(-len(ids) // BLOCK), BLOCK // LANES
    per_segment = SEGMENT // LANES
    grid = np.full(blocks * BLOCK, len(table.ids), np.int64)
    grid[: len(ids)] = np.searchsorted(table.ids, ids)
    grid = grid.reshape(blocks, steps, LANES)
    words, written = np.empty(grid.shape, np.uint32), np.empty(grid.shape, bool)
    states = np.empty((blocks, steps // per_segment, LANES), np.uint64)
    state = np.full((blocks, LANES), _LOW)
    for step in range(steps - 1, -1, -1):  # the last id is coded first and decoded last
        share = table.shares[grid[:, step]]
        full = state >= share << _FULL
        words[:, step], written[:, step] = state.astype(np.uint32), full
        state = np.where(full, state >> _WORD, state)
        whole = state // share
        state = (whole << _BITS) + (state - whole * share) + table.below[grid[:, step]]
        if step % per_segment == 0:
            states[:, step // per_segment] = state
    found = []
    for b in range(blocks):
        size = min(BLOCK, len(ids) - b * BLOCK)
        used = -(-size // SEGMENT)
        places = np.append(0, np.cumsum(np.count_nonzero(written[b].reshape(len(states[b]), -1), axis=1)))
        found.append(Block(size, states[b, :used], places[:used].astype(np.int32), words[b][written[b]]))
    return found


def decode(blocks: list[Block], table: Table) -> list[np.ndarray]:
    """The ids of every block. All segments of all blocks are decoded side by side."""
    per_segment = SEGMENT // LANES
    slots = np.repeat(np.arange(len(table.ids), dtype=np.int32), table.shares[:-1].astype(np.int64))
    words = np.concatenate([b.words for b in blocks]).astype(np.uint64)
    begins = np.cumsum([len(b.words) for b in blocks]) - [len(b.words) for b in blocks]
    place = np.concatenate([b.places + begin for b, begin in zip(blocks, begins)])
    state = np.concatenate([b.states for b in blocks])
    found = np.empty((len(state), per_segment, LANES), np.int32)
    for step in range(per_segment):
        slot = state & np.uint64((1 << SCALE) - 1)
        which = slots[slot]
        found[:, step] = which
        state = table.shares[which] * (state >> _BITS) + slot - table.below[which]
        low = state < _LOW
        at = np.cumsum(low, axis=1) + (place - 1)[:, None]
        if len(words):
            state = np.where(low, (state << _WORD) | words.take(at, mode="clip"), state)  # padding may read on after the end
        place = at[:, -1] + 1
    ids = table.ids[found].reshape(len(state), SEGMENT)
    first = np.append(0, np.cumsum([len(b.states) for b in blocks]))
    return [ids[a:z].reshape(-1)[: b.size] for b, a, z in zip(blocks, first, first[1:])]
