"""Context-tree weighting over bytes, for counts that are spread over a cluster.

A byte is predicted bit by bit: the bits before it in the same byte lead
through a binary tree of 255 nodes. For every context of up to ``DEPTH``
preceding bytes, each node has a Krichevsky-Trofimov estimate from the bits
seen there. Context-tree weighting mixes the estimates of all context lengths:
a node gives half its weight to its own estimate and half to the product of
its longer contexts, and the posterior of that choice, given the training
data, is what predicts new text.

Every context that occurs is part of the model. Its input are *runs*, numbers
made of the ``DEPTH`` bytes before a byte, the newest highest, and the byte
itself. Runs that agree in the newest ``GROUP`` bytes of context are a group.
Three steps give the cost of every run:

1. ``summaries`` sums up whole groups, which can be in different tasks.
2. ``fit_top`` weighs the contexts shorter than a group's. There are at most
   256 to the power of ``GROUP - 1`` of the longest of them.
3. ``costs`` goes through the groups again and carries the weights on to the
   longest contexts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 6
GROUP = 3
#: Stands before the start and at the end of every text; it never occurs in UTF-8.
EDGE = 0xFF


class Nodes(NamedTuple):
    """Bit tree nodes in contexts of one length, sorted by key: the node's number, then the context, newest byte first."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    #: The log probability of all bits seen there, and how much of it is due to the node's own estimate.
    weighted: np.ndarray
    own: np.ndarray


class Top(NamedTuple):
    """For nodes in contexts of ``GROUP - 1`` bytes: the weight left for longer contexts and the chance of a 1 mixed so far."""

    keys: np.ndarray
    left: np.ndarray
    mixed: np.ndarray


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The natural logarithm of the gamma function for positive numbers (Stirling's series from x + 7)."""
    product = np.ones_like(x)
    for i in range(7):
        product *= x + i
    y = x + 7
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(product)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability of all bits seen at each node by its own estimate."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def _weigh(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> Nodes:
    """Nodes from their counts and the summed log probabilities of their longer contexts."""
    block = _estimate(zeros, ones)
    weighted = np.logaddexp(block, longer) - np.log(2)
    return Nodes(keys, zeros, ones, weighted, np.exp(block - np.log(2) - weighted))


def _pool(nodes: Nodes) -> tuple[np.ndarray, ...]:
    """Leave out the oldest byte of every context: keys, summed zeros, ones and ``weighted``, and each node's new place."""
    keys = nodes.keys >> 8
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    first = np.flatnonzero(new)
    return keys[first], *(np.add.reduceat(x, first) for x in (nodes.zeros, nodes.ones, nodes.weighted)), np.cumsum(new) - 1


def _climb(nodes: Nodes, steps: int) -> list[tuple[Nodes, np.ndarray]]:
    """Nodes of ever shorter contexts, the shortest first, each with the places of its own shorter contexts."""
    levels = []
    for _ in range(steps):
        *pooled, place = _pool(nodes)
        levels.append((nodes, place))
        nodes = _weigh(*pooled)
    return [(nodes, np.zeros(len(nodes.keys), np.int64)), *reversed(levels)]


def _descend(levels: list[tuple[Nodes, np.ndarray]], left: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix the chances of a 1 from short to long contexts."""
    for nodes, place in levels:
        reached = left[place]
        mixed = mixed[place] + reached * nodes.own * (nodes.ones + 0.5) / (nodes.zeros + nodes.ones + 1)
        left = reached * (1 - nodes.own)
    return left, mixed


def _longest(runs: np.ndarray, n: np.ndarray, bit: int) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """The nodes that predict one bit of each run's byte, the place of every run's node, and the bit."""
    byte = runs & 255
    keys, place = np.unique((((1 << bit) | (byte >> (8 - bit))) << (8 * DEPTH)) | (runs >> 8), return_inverse=True)
    one = (byte >> (7 - bit)) & 1
    zeros, ones = (np.bincount(place, n * x, len(keys)) for x in (1 - one, one))
    return Nodes(keys, zeros, ones, _estimate(zeros, ones), np.ones(len(keys))), place, one


def summaries(runs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys, zeros, ones and log probabilities that whole groups add to the nodes of ``fit_top``."""
    parts = [_pool(_climb(_longest(runs, n, bit)[0], DEPTH - GROUP)[0][0])[:4] for bit in range(8)]
    return tuple(np.concatenate(x) for x in zip(*parts))


def fit_top(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> Top:
    """Weigh the short contexts, given the sums of all ``summaries`` by key, sorted by key."""
    levels = _climb(_weigh(keys, zeros, ones, longer), GROUP - 1)
    return Top(keys, *_descend(levels, np.ones(1), np.zeros(1)))


def costs(top: Top, runs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The log10 probability of the byte of every run, given whole groups that ``top`` was fitted on."""
    total = np.zeros(len(runs))
    for bit in range(8):
        nodes, place, one = _longest(runs, n, bit)
        (shortest, _), *longer = _climb(nodes, DEPTH - GROUP)
        levels = [(shortest, np.searchsorted(top.keys, shortest.keys >> 8)), *longer]
        _, chance = _descend(levels, top.left, top.mixed)
        total += np.log10(np.where(one == 1, chance[place], 1 - chance[place]))
    return total


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The run of every byte and of the end of every text, one text after another."""
    lengths = np.diff(offsets)
    texts = np.arange(len(lengths))
    stream = np.full(8 + len(data) + DEPTH * len(lengths), EDGE, dtype=np.uint8)
    stream[np.repeat(8 + DEPTH * texts, lengths) + np.arange(len(data))] = data
    before = np.ndarray(len(stream) - 8, "<u8", stream, strides=(1,))  # the eight bytes before each, the newest highest
    runs = (before >> np.uint64(64 - 8 * DEPTH) << np.uint64(8)) | stream[8:]
    return runs.view(np.int64)[np.repeat((DEPTH - 1) * texts, lengths + 1) + np.arange(len(data) + len(lengths))]
