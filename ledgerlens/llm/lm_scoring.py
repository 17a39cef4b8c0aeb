"""Score documents with a byte-level language model and a unigram baseline.

One pass over the texts counts words and short runs of bytes, which are summed
by key across the cluster. A context-tree model of all byte contexts (see
``context_tree``) gives every run its cost. Costs of runs and word counts grow
with the corpus and stay distributed: runs and words above a fixed frequency,
whose number is bounded by it, are sent to every task, which settles most of a
text in place, and only the rarer ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.llm import context_tree as T
from ledgerlens.llm import words as W
from ledgerlens.sources import sinks

COMMON_RUNS = 1 << 23
COMMON_WORDS = 1 << 20
#: Text that a task works on at a time, which bounds its memory.
SLICE_BYTES = 1 << 20
#: Texts that a task scores at a time; their number is sorted along with a run, in its free byte.
SLICE_TEXTS = 256
#: Distinct keys that a counting task holds before it passes them on.
MOST_HELD = 1 << 20
BATCH_ROWS = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], *(np.add.reduceat(v[order], first) for v in values)


def _word_keys(data: np.ndarray, found: W.Words) -> np.ndarray:
    """Hashes of words as negative numbers; byte runs are never negative."""
    return (W.hash_words(data, found) | np.uint64(1 << 63)).view(np.int64)


def _parts(keys: np.ndarray) -> np.ndarray:
    """The part of the counts that a key belongs to: a group of the context tree or a range of words. Greater keys have no lesser part."""
    return np.where(keys < 0, keys >> 52, keys >> (8 * (T.DEPTH - T.GROUP + 1)))


def _pack(columns: tuple[np.ndarray, ...], first: np.ndarray) -> list[bytes]:
    """Each list of rows, given where it begins, as bytes: all lowest bytes of a column come first, so that small numbers compress well."""
    table = np.stack(columns).view(np.uint8).reshape(len(columns), -1, 8)
    return [table[:, a:b].transpose(0, 2, 1).tobytes() for a, b in zip(first.tolist(), [*first[1:].tolist(), table.shape[1]])]


def _unpack(lists: pa.BinaryArray, columns: int) -> np.ndarray:
    """The columns of all lists made by ``_pack``, one list after another."""
    tables = [np.frombuffer(x.as_buffer(), np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1) for x in lists]
    return np.ascontiguousarray(np.concatenate(tables, axis=1)).view(np.int64)[:, :, 0]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By part, packed lists of keys with how often each byte run or word occurs and how often in training texts."""
    held = []

    def pass_on(most: int) -> Iterator[pa.RecordBatch]:
        if sum(len(keys) for keys, *_ in held) > 2 * most:
            held[:] = [_add_up(*map(np.concatenate, zip(*held)))]
            if len(held[0][0]) > most:
                summed = held.pop()
                for a in range(0, len(summed[0]), BATCH_ROWS):
                    columns = tuple(x[a : a + BATCH_ROWS] for x in summed)
                    parts = _parts(columns[0])
                    first = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
                    yield pa.RecordBatch.from_arrays([pa.array(parts[first]), pa.array(_pack(columns, first), pa.binary())], ["part", "counts"])

    for batch in batches:
        for part in W.text_slices(batch, max_bytes=SLICE_BYTES):
            data, offsets = W.text_bytes(part["text"])
            data = _LOWER[data]
            trains = part["trains"].to_numpy(zero_copy_only=False).astype(np.int64)
            found = W.find_words(data, offsets)
            words = _word_keys(data, found)[np.repeat(trains, np.diff(found.first)) == 1]
            runs, n = np.unique((T.byte_runs(data, offsets) << 1) | np.repeat(trains, np.diff(offsets) + 1), return_counts=True)
            held.append((runs >> 1, n, n * (runs & 1)))
            words, n = np.unique(words, return_counts=True)
            held.append((words, n, n))
            yield from pass_on(MOST_HELD)
    yield from pass_on(0)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, n, learned)``: the sums of what all tasks counted, from lists sorted by part."""
    held = [np.zeros(0, np.int64)] * 3

    def rows(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for a in range(0, len(columns[0]), BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(x[a : a + BATCH_ROWS]) for x in columns], ["key", "n", "learned"])

    for batch in batches:
        if batch.num_rows:
            held = _add_up(*map(np.concatenate, zip(held, _unpack(batch["counts"], len(held)))))
            parts = _parts(held[0])
            cut = int(np.searchsorted(parts, parts[-1]))  # the last part may go on in the next batch
            yield from rows([x[:cut] for x in held])
            held = [x[cut:] for x in held]
    yield from rows(held)


def count_keys(texts: DataFrame) -> DataFrame:
    """``(key, n, learned)``: all byte runs, and the words of training texts as negative numbers, from rows ``(trains, text)``."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = texts.mapInArrow(_count, "part bigint, counts binary")
    return lists.repartition(partitions, "part").sortWithinPartitions("part").mapInArrow(_merge, "key bigint, n bigint, learned bigint")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(key, n, learned)`` of sorted runs, cut only between groups of the context tree."""
    held, last = [], -1
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch[c].to_numpy() for c in ("key", "n", "learned")]
        groups = rows[0] >> (8 * (T.DEPTH - T.GROUP + 1))
        cut = int(np.searchsorted(groups, groups[-1]))  # the last group may go on in the next batch
        if cut or (held and groups[-1] != last):
            yield tuple(map(np.concatenate, zip(*held, [x[:cut] for x in rows])))
            held = []
        held.append([x[cut:] for x in rows])
        last = groups[-1]
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def run_costs(runs: DataFrame) -> DataFrame:
    """``(key, n, cost)``: the log10 probability of the last byte of every run, from all runs ``(key, n, learned)``."""
    spark = runs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = runs.repartition(partitions, F.shiftright("key", 8 * (T.DEPTH - T.GROUP + 1))).sortWithinPartitions("key")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, learned in _whole_groups(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in T.summaries(keys, learned)], ["key", "zeros", "ones", "longer"])

    sums = grouped.mapInArrow(sum_up, "key bigint, zeros double, ones double, longer double") \
        .groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).toArrow().sort_by("key")
    top = spark.sparkContext.broadcast(T.fit_top(*(sums[c].to_numpy() for c in ("key", "zeros", "ones", "longer"))))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, learned in _whole_groups(batches):
            cost = T.costs(top.value, keys, learned).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n), pa.array(cost)], ["key", "n", "cost"])

    return grouped.mapInArrow(price, "key bigint, n bigint, cost float")


def _settle(runs: np.ndarray, lengths: np.ndarray, keys: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Per text, the summed cost of its runs that are among the sorted ``keys``, and a list of the others.

    ``lengths`` are the numbers of runs of at most ``SLICE_TEXTS`` texts. Equal runs are looked up once.
    """
    text = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    both = np.sort((runs.view(np.uint64) << np.uint64(8)) | text)
    text, runs = both.astype(np.uint8), (both >> np.uint64(8)).view(np.int64)
    first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    times = np.diff(np.append(first, len(runs)))
    place = np.minimum(np.searchsorted(keys, runs[first]), max(len(keys) - 1, 0))
    is_settled = keys[place] == runs[first] if len(keys) else np.zeros(len(first), bool)
    total = np.bincount(text, np.repeat(np.where(is_settled, cost[place] if len(keys) else 0, 0), times), len(lengths))
    is_left = np.repeat(~is_settled, times)
    text, runs = text[is_left], runs[is_left]
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(lengths)))])
    return total, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(runs[np.argsort(text, kind="stable")]))


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
                common_runs: int = COMMON_RUNS, common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every text; learn only from rows where ``trains`` is true.

    Texts are taken with A-Z in lower case. Returns one row per input row:
    the id, ``trains``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed token counts), ``score`` (log10 probability of the text and its
    end under the context tree) and ``bits_per_byte``, its code length. Null
    texts are empty. Ids may be null or repeated; other columns are not read.
    Without training rows every byte is equally likely.
    """
    spark = docs.sparkSession
    folder = config.fresh_work_path(spark, "lm_scoring")
    chosen = docs.select(F.col(id_col).alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"),
                         F.col(text_col).cast("string").alias("text"))
    counts = sinks.write_and_read(spark, count_keys(chosen.select("trains", "text")), f"{folder}/counts")
    vocabulary = counts.where("key < 0").select("key", "n")
    costs = run_costs(counts.where("key >= 0"))
    costs = sinks.write_and_read(spark, costs, f"{folder}/costs")

    texts = chosen.where("trains").count()  # as many ends
    words, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens = words + texts
    floor = float(tokens + distinct + (texts > 0) + 1)  # the end is a distinct token too
    # Fewer than common_words words can each make up more than one in common_words tokens; so with runs.
    common = vocabulary.where(F.col("n") * common_words > tokens).toArrow().sort_by("key")
    places = costs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    settled = costs.where(F.col("n") * common_runs > places).select("key", "cost").toArrow().sort_by("key")
    model = spark.sparkContext.broadcast((settled["key"].to_numpy(), settled["cost"].to_numpy(), common["key"].to_numpy(), common["n"].to_numpy()))

    def log_share(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 1) / floor)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_keys, run_cost, keys, n = model.value
        for batch in batches:
            for part in (p for a in range(0, batch.num_rows, SLICE_TEXTS) for p in W.text_slices(batch.slice(a, SLICE_TEXTS), max_bytes=SLICE_BYTES)):
                data, offsets = W.text_bytes(part["text"])
                data = _LOWER[data]
                found = W.find_words(data, offsets)
                hashes = _word_keys(data, found)
                place = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                is_common = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
                base = np.concatenate([[0], np.cumsum(np.where(is_common, log_share(n[place]) if len(keys) else 0, 0))])[found.first]
                known = np.concatenate([[0], np.cumsum(is_common)])[found.first]
                rare = pa.ListArray.from_arrays(pa.array((found.first - known).astype(np.int32)), pa.array(hashes[~is_common]))
                cost, rare_runs = _settle(T.byte_runs(data, offsets), np.diff(offsets) + 1, run_keys, run_cost)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["trains"], pa.array(np.diff(found.first) + 1), pa.array(np.diff(known) + (texts > 0)),
                     pa.array(np.diff(base) + log_share(texts)), pa.array(cost), pa.array(np.diff(offsets)), rare, rare_runs],
                    ["id", "trains", "n_tokens", "known", "base", "score", "size", "rare", "rare_runs"])

    kind = chosen.schema["id"].dataType.simpleString()
    schema = f"id {kind}, trains boolean, n_tokens bigint, known bigint, base double, score double, size bigint, " \
        "rare array<bigint>, rare_runs array<bigint>"
    scored = sinks.write_and_read(spark, chosen.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()),
                                  f"{folder}/scored")
    joined = scored.select("row", F.explode("rare").alias("key")).join(vocabulary, "key", "left") \
        .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(floor))).alias("rare_base"))
    priced = scored.select("row", F.explode("rare_runs").alias("key")).join(costs, "key") \
        .groupBy("row").agg(F.sum("cost").alias("rare_score"))
    score_all = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(joined, "row", "left").join(priced, "row", "left").select(
        F.col("id").alias(id_col), "trains", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        score_all.alias("score"), (-score_all * np.log2(10).item() / (F.col("size") + 1)).alias("bits_per_byte"))
