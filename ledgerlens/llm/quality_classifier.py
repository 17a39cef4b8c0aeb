"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is labelled good or bad. The evidence for a line is
what it looks like (shares of symbols, capitals, digits and so on, repeated
words, repetition of an earlier line) and what its neighbours look like; the
chain adds how likely good and bad lines follow each other. Forward and
backward passes give each line's chance of being good, and the mean of those,
weighted by line length, is the quality of the document.

The model is fitted on a bounded sample of labelled documents, whose lines
take the label of their document. It is a small set of weights that every task
gets; scoring reads each text once, in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import words as W

#: Labelled documents to fit on, and the most neighbouring lines taken from each.
MOST_TEXTS = 4000
MOST_LINES = 64

#: Text that a task labels at a time, which bounds its memory.
SLICE_BYTES = 1 << 20

#: Kinds of bytes whose shares describe a line. Bytes beyond ASCII are letters.
_KINDS = (" \t\v\f\r", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:'\"-()?", "!", "#*$%&", "|<>{}[]\\/=_~^@+`")
_KIND = np.zeros(256, dtype=np.int64)
for _i, _characters in enumerate(_KINDS, 1):
    _KIND[list(_characters.encode())] = _i
_N_OWN = len(_KINDS) + 5


class LineCrf(NamedTuple):
    """Weights of the line features for "good", of a good first line, and of each pair of neighbouring labels (bad 0, good 1)."""

    features: np.ndarray
    first: float
    pairs: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and where each text's lines begin (one more for the end).

    A text has one line more than line breaks, so an empty text has one, empty.
    """
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    # A break that ends a text starts the text's last line at the next text's start; both are empty there or in order.
    ends = np.append(starts[1:], len(data))
    last = first[1:] - 1
    ends[:] = np.where(np.isin(np.arange(len(starts)), last, assume_unique=True), ends, ends - 1)
    size = ends - starts
    line = np.repeat(np.arange(len(starts)), np.append(starts[1:], len(data)) - starts)
    kinds = np.bincount(line * 8 + _KIND[data], minlength=8 * len(starts)).reshape(-1, 8)[:, 1:]

    words = W.find_words(data, offsets)
    of = np.searchsorted(starts, words.starts, side="right") - 1
    hashes = W.hash_words(data, words)
    n_words = np.bincount(of, minlength=len(starts))
    again = np.bincount(of[1:], (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1]), minlength=len(starts))

    whole = W.hash_sequences(W.BYTE_VALUES[data], starts, ends) if len(data) else np.zeros(len(starts), np.uint64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((np.arange(len(starts)), whole, text))
    repeated = np.zeros(len(starts))
    same = (whole[order][1:] == whole[order][:-1]) & (text[order][1:] == text[order][:-1])
    repeated[order[1:][same]] = 1

    # Square roots set apart lines with few of a kind from those with none.
    per_byte, per_word = np.maximum(size, 1), np.maximum(n_words, 1)
    own = np.column_stack([3 * np.sqrt(kinds / per_byte[:, None]), 3 * np.sqrt(again / per_word), repeated * (size > 0), np.log1p(size) / 8,
                           np.minimum(size / per_word, 20) / 20, size == 0])
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = text[1:] == text[:-1]
    before[1:][inner], after[:-1][inner] = own[:-1][inner], own[1:][inner]
    return np.column_stack([np.ones(len(own)), own, before, after]), size, first


def label_chances(model: LineCrf, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each line's chance of being good, and the expected number of each pair of neighbouring labels.

    All texts advance together, one line per step.
    """
    good = features @ model.features
    good[first[:-1]] += model.first
    lines = np.diff(first)
    order = np.argsort(-lines, kind="stable")
    begin = first[:-1][order]
    active = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)), side="left")
    forward, backward = np.zeros((len(good), 2)), np.zeros((len(good), 2))
    evidence = np.column_stack([np.zeros(len(good)), good])
    for t, n in enumerate(active):
        now = begin[:n] + t
        forward[now] = evidence[now]
        if t:
            step = forward[now - 1][:, :, None] + model.pairs
            forward[now] += np.logaddexp(step[:, 0], step[:, 1])
    for t in range(len(active) - 1, 0, -1):
        now = begin[: active[t]] + t
        step = (evidence[now] + backward[now])[:, None, :] + model.pairs
        backward[now - 1] = np.logaddexp(step[:, :, 0], step[:, :, 1])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    linked = np.ones(len(good), dtype=bool)
    linked[first[:-1]] = False
    later = np.flatnonzero(linked)
    pair = forward[later - 1][:, :, None] + model.pairs + (evidence[later] + backward[later])[:, None, :]
    return np.exp(both[:, 1] - total), np.exp(pair - total[later][:, None, None]).sum(axis=0)


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> LineCrf:
    """Maximise the likelihood of the line labels by gradient steps with momentum and scaling (Adam)."""
    weights = np.zeros(features.shape[1] + 5)
    slope, square = np.zeros_like(weights), np.zeros_like(weights)
    starts = first[:-1]
    inner = np.ones(len(labels), dtype=bool)
    inner[starts] = False
    later = np.flatnonzero(inner)
    seen = np.bincount(2 * labels[later - 1] + labels[later], minlength=4)
    for step in range(1, steps + 1):
        model = LineCrf(weights[:-5], weights[-5], weights[-4:].reshape(2, 2))
        chance, pairs = label_chances(model, features, first)
        wrong = labels - chance
        gradient = np.concatenate([features.T @ wrong, [wrong[starts].sum()], seen - pairs.ravel()]) / len(starts) - penalty * weights
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights = weights + 0.3 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineCrf(weights[:-5], weights[-5], weights[-4:].reshape(2, 2))


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", most_texts: int = MOST_TEXTS, most_lines: int = MOST_LINES) -> LineCrf:
    """Fit on up to ``most_texts`` labelled documents, chosen by the hash of their id.

    ``labels`` has the columns ``id_col`` and ``label_col`` (1 good, 0 bad;
    others are ignored). Of a longer document, one run of ``most_lines``
    neighbouring lines is used. Without labels every document gets 0.5.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(most_texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch, max_bytes=SLICE_BYTES):
                values, _, first = line_features(*W.text_bytes(part["text"]))
                lines = np.diff(first)
                taken = np.minimum(lines, most_lines)
                start = first[:-1] + (part["pick"].to_numpy() % (lines - taken + 1))
                values = values[W.ranges(start, taken)].astype(np.float32)
                bounds = np.concatenate([[0], np.cumsum(taken)]).astype(np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["label"], pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel()))], ["id", "label", "lines"])

    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id") \
        .select(F.xxhash64("id").alias("id"), "label", F.pmod(F.xxhash64("id", F.lit("run")), F.lit(1 << 30)).alias("pick"), "text") \
        .mapInArrow(features, "id bigint, label int, lines array<float>").toArrow()
    if not sample.num_rows:
        return LineCrf(np.zeros(3 * _N_OWN + 1), 0.0, np.zeros((2, 2)))
    sample = sample.sort_by([("id", "ascending"), ("label", "ascending")]).combine_chunks()
    lines = sample["lines"].combine_chunks()
    values = lines.flatten().to_numpy().reshape(-1, 3 * _N_OWN + 1).astype(np.float64)
    counts = lines.value_lengths().to_numpy() // values.shape[1]
    return fit(values, np.concatenate([[0], np.cumsum(counts)]), np.repeat(sample["label"].to_numpy(), counts))


def with_quality(docs: DataFrame, model: LineCrf, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the quality of every text, from 0 to 1 (higher: better).

    Null texts count as empty. A text without any visible byte is scored by its
    empty lines. All other columns stay as they are, except one that already
    has the name of ``score_col``, which is replaced.
    """

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for part in W.text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), max_bytes=SLICE_BYTES):
            features, size, first = line_features(*W.text_bytes(part["text"]))
            chance, _ = label_chances(model, features, first)
            weight = size + 1e-6
            scores.append(np.add.reduceat(chance * weight, first[:-1]) / np.add.reduceat(weight, first[:-1]))
        return pa.array(np.clip(np.concatenate(scores), 0, 1))

    return docs.withColumn(score_col, quality(F.col(text_col).cast("string")))
