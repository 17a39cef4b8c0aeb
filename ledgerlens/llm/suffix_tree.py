"""Suffix trees of number sequences, and all their periodic runs.

The tree is built from left to right (Ukkonen's algorithm). A tour of it lists
the suffixes in order and, between two neighbours, the depth of their lowest
common ancestor. How far two suffixes agree is then a range minimum over that
tour, which overlapping power-of-two ranges answer in constant time.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of a sequence whose last number occurs only there.

    Inner nodes are numbered from the root, 0; a leaf is the negative number
    ``~i`` of the suffix from i on. ``child`` holds the node below
    ``node * size + number``, ``depth`` the length of the text down to a node.
    """

    def __init__(self, text: list[int]):
        self.text, self.size = text, max(text) + 1
        self.child: dict[int, int] = {}
        self.depth, link, through = [0], [0], [0]  # ``through`` is a suffix that passes each inner node
        child, depth, size = self.child, self.depth, self.size
        node = begin = 0
        for i, number in enumerate(text):
            unlinked = 0
            while begin <= i:
                below = 0
                while rest := i - begin - depth[node]:
                    below = child[node * size + text[i - rest]]
                    if below < 0 or depth[below] - depth[node] > rest:
                        break
                    node = below
                if not rest:
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                    if node * size + number in child:
                        break
                    child[node * size + number] = ~begin
                else:
                    other = text[(~below if below < 0 else through[below]) + i - begin]
                    if other == number:
                        break
                    new = len(depth)
                    depth.append(i - begin)
                    link.append(0)
                    through.append(begin)
                    child[node * size + text[i - rest]] = new
                    child[new * size + other] = below
                    child[new * size + number] = ~begin
                    if unlinked:
                        link[unlinked] = new
                    unlinked = new
                begin += 1
                node = link[node]

    def tour(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of every suffix, with numbers ordered by ``place``, and how far each agrees with the one ranked before it."""
        keys = np.fromiter(self.child.keys(), np.int64, len(self.child))
        nodes = np.fromiter(self.child.values(), np.int64, len(self.child))
        above = keys // self.size
        order = np.lexsort((-place[keys % self.size], above))  # the last on the stack is visited first
        first = np.searchsorted(above[order], np.arange(len(self.depth) + 1)).tolist()
        nodes, depth = nodes[order].tolist(), self.depth
        suffixes, shared = [], []
        stack, parts = [0], [0]
        while stack:
            node, part = stack.pop(), parts.pop()
            if node < 0:
                suffixes.append(~node)
                shared.append(part)
            else:
                below = nodes[first[node] : first[node + 1]]
                stack += below
                parts += [depth[node]] * (len(below) - 1)
                parts.append(part)
        rank = np.empty(len(suffixes), np.int64)
        rank[suffixes] = np.arange(len(suffixes))
        return rank, np.array(shared)


def common_length(rank: np.ndarray, shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How far the suffixes ``a[k]`` and ``b[k]``, two different ones, agree."""
    low, high = np.minimum(rank[a], rank[b]) + 1, np.maximum(rank[a], rank[b]) + 1
    level = np.frexp(high - low)[1] - 1
    found = np.zeros(len(a), np.int64)
    for k in range(int(level.max(initial=-1)) + 1):  # one table at a time, so that memory stays linear
        here = np.flatnonzero(level == k)
        found[here] = np.minimum(shared[low[here]], shared[high[here] - (1 << k)])
        shared = np.minimum(shared[: -(1 << k)], shared[1 << k :])
    return found


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For every suffix the next one that is smaller: the text up to it is the longest Lyndon word there."""
    rank, n = rank.tolist(), len(rank)
    after = [n] * n
    for i in range(n - 2, -1, -1):
        j = i + 1
        while j < n and rank[j] > rank[i]:
            j = after[j]
        after[i] = j
    return np.array(after)


def periodic_runs(text: np.ndarray, marks: int, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs with ``least`` numbers and ``repeats`` periods or more.

    A run is a stretch that no neighbour extends with the same period. The
    numbers below ``marks`` each occur once, among them the first and last of
    the text, and are in no run. ``repeats`` is at least 2.

    Every run holds a Lyndon word of its period, for the order of the numbers
    or the reverse one, that is the longest Lyndon word at its place. So the
    longest ones at all places, extended to both sides, give all runs.
    """
    numbers = np.arange(int(text.max()) + 1)
    tree = SuffixTree(text.tolist())
    rank, shared = tree.tour(numbers)
    other_rank, _ = tree.tour(np.where(numbers < marks, numbers, marks + numbers[-1] - numbers))
    del tree
    back_rank, back_shared = SuffixTree(text[::-1].tolist()).tour(numbers)

    words = np.flatnonzero(text >= marks)
    begin = np.concatenate([words, words])
    end = np.concatenate([next_smaller(r)[words] for r in (rank, other_rank)])
    right = common_length(rank, shared, begin, end)
    left = common_length(back_rank, back_shared, len(text) - begin, len(text) - end)
    start, length, period = begin - left, left + end - begin + right, end - begin
    kept = length >= np.maximum(least, repeats * period)
    return tuple(np.unique(np.stack([start, period, length])[:, kept], axis=1)[[0, 2, 1]])
