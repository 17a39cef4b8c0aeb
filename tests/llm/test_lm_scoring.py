import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import context_tree as T
from ledgerlens.llm import lm_scoring as L
from ledgerlens.llm import words as W
from tests.llm.rows import ODD_TEXTS, documents, prose, words_of


def padded(text, depth):
    return bytes([255] * depth) + text.encode() + b"\xff"


def block(bits):
    """Krichevsky-Trofimov probability of (zeros, ones), one bit after another."""
    p, seen = 1.0, [0, 0]
    for bit in (0,) * bits[0] + (1,) * bits[1]:
        p *= (seen[bit] + 0.5) / (sum(seen) + 1)
        seen[bit] += 1
    return p


def weighted_chance(counts, context, node, depth):
    """Chance of a 1 at a node after a context, by the recursive definition of context-tree weighting."""

    def probability(suffix):
        own = block(counts[suffix, node])
        if len(suffix) == depth:
            return own
        longer = [s for s, v in list(counts) if v == node and len(s) == len(suffix) + 1 and s.endswith(suffix)]
        return own / 2 + math.prod(probability(s) for s in longer) / 2

    before = probability(b"")
    path = [context[depth - d :] for d in range(depth + 1)]
    for s in path:
        zeros, ones = counts[s, node]
        counts[s, node] = (zeros, ones + 1)
    after = probability(b"")
    for s in path:
        zeros, ones = counts[s, node]
        counts[s, node] = (zeros, ones - 1)
    return after / before


def costs_of(runs, n):
    """Costs of runs by key, with the groups of the tree dealt over three parts."""
    part = (runs >> (8 * (T.DEPTH - T.GROUP + 1))) % 3
    keys, *sums = map(np.concatenate, zip(*(T.summaries(runs[part == p], n[part == p]) for p in range(3))))
    keys, place = np.unique(keys, return_inverse=True)
    top = T.fit_top(keys, *(np.bincount(place, x) for x in sums))
    return {r: c for p in range(3) for r, c in zip(runs[part == p].tolist(), T.costs(top, runs[part == p], n[part == p]).tolist())}


def test_costs_follow_the_definition_of_context_tree_weighting():
    depth, texts, scored = T.DEPTH, ["abab ab", "abba", "ba b"], ("abab", "bb a", "xa")
    counts = defaultdict(lambda: (0, 0))
    for text in texts:
        stream = padded(text, depth)
        for i in range(depth, len(stream)):
            for d in range(depth + 1):
                context = stream[i - d : i]
                node = 1
                for bit in map(int, f"{stream[i]:08b}"):
                    zeros, ones = counts[context, node]
                    counts[context, node] = (zeros + 1 - bit, ones + bit)
                    node = 2 * node + bit
    learned = Counter(T.byte_runs(*W.text_bytes(pa.array(texts))).tolist())
    runs = np.array(sorted({*learned, *T.byte_runs(*W.text_bytes(pa.array(scored))).tolist()}))
    cost = costs_of(runs, np.array([learned[r] for r in runs.tolist()]))
    for text in scored:
        stream, want = padded(text, depth), 0.0
        for i in range(depth, len(stream)):
            node = 1
            for bit in map(int, f"{stream[i]:08b}"):
                one = weighted_chance(counts, stream[i - depth : i], node, depth)
                want += math.log10(one if bit else 1 - one)
                node = 2 * node + bit
        got = sum(cost[r] for r in T.byte_runs(*W.text_bytes(pa.array([text]))).tolist())
        assert got == pytest.approx(want, abs=1e-4)


def test_every_context_gives_probabilities_that_sum_to_one():
    draw = np.random.default_rng(1)
    contexts = np.unique(draw.integers(97, 100, (40, T.DEPTH)) @ (1 << 8 * np.arange(T.DEPTH)))
    runs = ((contexts[:, None] << 8) | np.arange(256)).ravel()
    cost = costs_of(runs, draw.integers(0, 50, len(runs)) * (draw.random(len(runs)) < 0.1))
    assert np.allclose((10.0 ** np.array([cost[r] for r in runs.tolist()]).reshape(-1, 256)).sum(axis=1), 1, atol=1e-3)


def test_rare_contexts_of_a_large_corpus_are_part_of_the_model(spark):
    text = bytes(np.random.default_rng(2).integers(97, 123, 60_000, dtype=np.uint8)).decode()
    rows = L.score_texts(documents(spark, [text] * 12), F.col("doc_id") > 0).collect()
    assert len(rows) == 12 and all(r.bits_per_byte < 1 for r in rows)


def test_tasks_pass_on_lists_of_counts_that_add_up():
    texts = [prose(i, 300) for i in range(40)]
    rows = pa.RecordBatch.from_arrays([pa.array([i % 3 > 0 for i in range(40)]), pa.array(texts)], ["trains", "text"])
    tasks = [batch for a in range(0, 40, 10) for batch in L._count(iter([rows.slice(a, 10)]))]
    lists = pa.Table.from_batches(tasks).sort_by("part").combine_chunks()
    got = [row for batch in L._merge(iter(lists.to_batches(max_chunksize=3))) for row in zip(*(c.to_pylist() for c in batch.columns))]
    n, learned, words = Counter(), Counter(), Counter()
    for i, text in enumerate(texts):
        runs = T.byte_runs(*W.text_bytes(pa.array([text.lower()]))).tolist()
        n.update(runs)
        if i % 3:
            learned.update(runs)
            words.update(words_of(text.lower()))
    assert {key: (times, seen) for key, times, seen in got if key >= 0} == {key: (times, learned[key]) for key, times in n.items()}
    assert sorted(times for key, times, _ in got if key < 0) == sorted(words.values())
    assert len(got) == len(n) + len(words) and lists.num_rows < len(got)


def test_baseline_counts_and_held_out_score(spark):
    texts = ODD_TEXTS + [prose(i, 150) for i in range(60)]
    trains = F.col("doc_id") % 4 != 1
    counts = Counter()
    for i, text in enumerate(texts):
        if i % 4 != 1:
            counts.update([*words_of((text or "").lower() if (text or "").isascii() else text), None])
    total, distinct = sum(counts.values()), len(counts)
    results = []
    for common_runs, common_words in ((L.COMMON_RUNS, L.COMMON_WORDS), (50, 5)):
        rows = L.score_texts(documents(spark, texts), trains, common_runs=common_runs, common_words=common_words).collect()
        results.append(sorted((r.doc_id, round(r.base_score, 6), r.n_known, round(r.score, 3)) for r in rows))
        for r in rows:
            text = texts[r.doc_id] or ""
            tokens = [*words_of(text.lower() if text.isascii() else text), None]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
            assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
    assert results[0] == results[1]
    held_out = [r for r in rows if not r.trains and r.doc_id >= len(ODD_TEXTS)]
    assert sum(r.bits_per_byte for r in held_out) / len(held_out) < 3.5


def test_without_training_rows(spark):
    rows = L.score_texts(documents(spark, ["ab", None]), F.lit(False)).collect()
    assert {r.doc_id: round(r.bits_per_byte, 3) for r in rows} == {0: 8.0, 1: 8.0}
    assert all(r.n_known == r.train_tokens == 0 for r in rows)
    assert L.score_texts(documents(spark, []), F.lit(True)).count() == 0
