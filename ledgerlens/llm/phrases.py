"""Mine collocations: phrases of two and three words that occur together more than their parts would.

All counts come from one weighted graph, a de Bruijn graph per language. Its
nodes are pairs of words and its edges triples, which lead from their first
pair to their last. Only edges are counted:

* A pair occurs as often as its edges leave it, plus once for every piece of
  text that ends with it. The end of a piece is an edge of its own.
* A word occurs as often as the pairs that begin with it, plus the pieces that
  end with it.
* A pair with a single way on is as frequent as that triple. Such a path is
  kept as one row. The pair cannot be a result, as the triple replaces it.

Triples are summed up within slices of text, then shuffled once by their first
pair, so that all edges of a node meet. Very common pairs, found in a sample
of documents, are spread by their next word; that only decides where they are
summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.llm import words as W
from ledgerlens.sources import sinks

LEAST_COUNT = 10
TOP = 2000
#: A phrase gives way to a longer one that has at least this percentage of its occurrences.
COVERED_PERCENT = 50
SCORE_SCALE = 1_000_000

#: Bytes that end a piece of text, and those that end a word.
IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[[0x20, 0x09]] = True

#: Slices of this size have fewer than 2**20 words, so that three word numbers fit into 63 bits.
SLICE_BYTES = 1 << 21
_WORD_BITS = 21
_SAMPLED_DOCS = 1000
_BUSY_SHARE = 1 / 512
#: Stands between a language, in hexadecimal digits, and a phrase. Neither holds it.
_MARK = "\n"


def _lower(data: np.ndarray) -> np.ndarray:
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def count_edges(langs: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """``(edge, n)``: the edges of a batch of texts, and what they say about single words.

    An edge is a language and three words, the third empty at the end of a
    piece. Rows of one word, and of none for a whole language, have their flow.
    """
    data, offsets = W.text_bytes(texts)
    data = _lower(data)
    words = W.find_words(data, offsets, IS_GAP)
    count = len(words.starts)
    lengths = words.ends - words.starts
    letters = pa.py_buffer(data[W.ranges(words.starts, lengths)])
    spelled = pa.LargeStringArray.from_buffers(count, pa.py_buffer(np.append(0, np.cumsum(lengths))), letters).dictionary_encode()
    number, names = spelled.indices.to_numpy().astype(np.int64), spelled.dictionary.cast(pa.string())
    breaks = np.append(0, np.cumsum(IS_BREAK[data]))
    last = np.ones(count + 2, dtype=bool)
    last[: max(count - 1, 0)] = breaks[words.ends[:-1]] != breaks[words.starts[1:]]
    last[words.first[1:][np.diff(words.first) > 0] - 1] = True

    # The first word of an edge is numbered together with its language.
    langs = langs.dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(words.first))
    tagged, first = np.unique((lang << 32) | number, return_inverse=True)
    prefix = langs.dictionary
    tagged_names = pc.binary_join_element_wise(prefix.take(pa.array(tagged >> 32)), names.take(pa.array(tagged & 0xFFFFFFFF)), _MARK)

    end = len(names)
    names = pa.concat_arrays([names, pa.array([""])])
    number = np.append(number, [end, end])
    second = np.where(last[:count], end, number[1 : count + 1])
    third = np.where(last[:count] | last[1 : count + 1], end, number[2:])
    if end < 1 << _WORD_BITS:
        edges, n = np.unique((first << (2 * _WORD_BITS)) | (second << _WORD_BITS) | third, return_counts=True)
        first, second, third = edges >> (2 * _WORD_BITS), (edges >> _WORD_BITS) & ((1 << _WORD_BITS) - 1), edges & ((1 << _WORD_BITS) - 1)
    else:  # one very long text: its edges are all summed up later
        n = np.ones(count, np.int64)

    flow = np.bincount(first, n, len(tagged)).astype(np.int64)
    per_lang = np.bincount(tagged >> 32, flow, len(prefix)).astype(np.int64)
    inner = np.flatnonzero(second != end)
    spelled = pc.binary_join_element_wise(tagged_names.take(pa.array(first[inner])), names.take(pa.array(second[inner])), names.take(pa.array(third[inner])), " ")
    return pa.RecordBatch.from_arrays([pa.concat_arrays([spelled, tagged_names, pc.binary_join_element_wise(prefix, "", _MARK)]),
                                       pa.array(np.concatenate([n[inner], flow, per_lang]))], ["edge", "n"])


def _count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.text_slices(batch, max_bytes=SLICE_BYTES):
            yield count_edges(part["lang"], part["text"])


def sum_edges(rows: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """``(phrase, n, path)`` from all edges of some nodes: frequent triples, and frequent shorter phrases.

    ``path`` marks a triple that is the only way on from its first pair, which
    is then left out. Counts of busy nodes are parts of the whole and all kept.
    """
    nodes, edges = (rows[c].dictionary_encode() for c in ("node", "edge"))
    node, edge = (x.indices.to_numpy() for x in (nodes, edges))
    n = np.bincount(edge, rows["n"].to_numpy()).astype(np.int64)
    of = np.empty(len(n), np.int64)
    of[edge] = node
    flow = np.bincount(of, n).astype(np.int64)
    busy = np.zeros(len(flow), dtype=bool)
    busy[node] = rows["salt"].is_valid().to_numpy(zero_copy_only=False)
    whole = pc.or_(pc.ends_with(edges.dictionary, " "), pc.equal(edges.dictionary, nodes.dictionary.take(pa.array(of))))
    triple = np.flatnonzero((n >= least) & ~whole.to_numpy(zero_copy_only=False))
    path = (flow[of[triple]] == n[triple]) & ~busy[of[triple]]
    short = (flow >= least) | busy
    short[of[triple[path]]] = False
    short = np.flatnonzero(short)
    return pa.RecordBatch.from_arrays([pa.concat_arrays([edges.dictionary.take(pa.array(triple)), nodes.dictionary.take(pa.array(short))]),
                                       pa.array(np.concatenate([n[triple], flow[short]])), pa.array(np.append(path, np.zeros(len(short), dtype=bool)))],
                                      ["phrase", "n", "path"])


def phrase_counts(docs: DataFrame, lang_col: str, text_col: str, least: int) -> DataFrame:
    """``(phrase, n, path)``: all phrases of up to three words found ``least`` times or more, each after its language.

    A language alone, with no word, has the number of all its words. See ``sum_edges`` for ``path``.
    """
    lang = F.hex(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")))
    node_of = F.substring_index("edge", " ", 2)  # the node that an edge leaves: its language and first two words
    edges = "edge string, n bigint"
    chosen = docs.select(lang.alias("lang"), F.col(text_col).cast("string").alias("text"))
    sample = chosen.sample(min(1.0, _SAMPLED_DOCS / max(chosen.count(), 1)), seed=1).mapInArrow(_count_all, edges)
    sampled = config.materialize(sample.where(node_of != F.col("edge")).groupBy(node_of.alias("node")).agg(F.sum("n").alias("n")))
    total = sampled.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    busy = [r.node for r in sampled.where(F.col("n") > total * _BUSY_SHARE).collect()]

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.when(node_of.isin(busy), F.pmod(F.hash("edge"), F.lit(4 * partitions))) if busy else F.lit(None).cast("int")
    together = chosen.mapInArrow(_count_all, edges).repartition(partitions, node_of, salt) \
        .select("edge", "n", node_of.alias("node"), salt.alias("salt")).withColumn("place", F.xxhash64("node", "salt")).sortWithinPartitions("place")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if batch.num_rows:
                place = batch["place"].to_numpy()
                cut = int(np.searchsorted(place, place[-1]))  # the last node may go on in the next batch
                if held and (cut or held[-1]["place"][-1].as_py() != place[-1]):
                    yield sum_edges(_joined([*held, batch.slice(0, cut)]), least)
                    held = []
                elif cut:
                    yield sum_edges(batch.slice(0, cut), least)
                held.append(batch.slice(cut))
        if held:
            yield sum_edges(_joined(held), least)

    found = together.mapInArrow(add_up, "phrase string, n bigint, path boolean") \
        .groupBy("phrase").agg(F.sum("n").alias("n"), F.bool_or("path").alias("path")).where(F.col("n") >= least)
    return sinks.write_and_read(docs.sparkSession, found, config.fresh_work_path(docs.sparkSession, "phrases"))


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _words(first: int, last: int) -> Column:
    """A part of ``words``, as a phrase after its language."""
    return F.concat("lang", F.lit(_MARK), F.array_join(F.slice("words", first, last - first + 1), " "))


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT, top: int = TOP,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The best-scored phrases of two and three words of each language.

    A-Z are taken in lower case. Phrases do not cross ``. , ; : ! ?`` or line
    breaks. A phrase found ``a`` times (``least`` or more) and cut into parts
    found ``l`` and ``r`` times scores ``a * a / (l * r)`` in millionths,
    rounded down; its worst cut counts, the first of several. A pair gives way
    to a triple around it that has ``covered_percent`` of its occurrences.

    Returns up to ``top`` rows per language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``, by score,
    then ``a``, both falling, then phrase. A null language is ``und``; null
    and empty texts have no words. Other columns are not read.
    """
    counts = phrase_counts(docs, lang_col, text_col, least)
    parts = counts.select(F.substring_index("phrase", _MARK, -1).alias("spelled"), "phrase", F.col("n").alias("a"), "path") \
        .withColumn("lang", F.substring_index("phrase", _MARK, 1)).withColumn("words", F.split("spelled", " "))
    pairs, triples = parts.where("size(words) = 2"), parts.where("size(words) = 3")
    totals = parts.where("spelled = ''").select("lang", F.col("a").alias("n"))
    known = counts.select("phrase", "n").unionByName(triples.where("path").select(_words(1, 2).alias("phrase"), F.col("a").alias("n")))

    longer = triples.select(F.explode(F.array(_words(1, 2), _words(2, 3))).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    pairs = pairs.join(longer, "phrase", "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    cuts = pairs.select("lang", "spelled", "a", F.lit(1).alias("k"), _words(1, 1).alias("left"), _words(2, 2).alias("right"))
    for k in (1, 2):
        cuts = cuts.unionByName(triples.select("lang", "spelled", "a", F.lit(k).alias("k"), _words(1, k).alias("left"), _words(k + 1, 3).alias("right")))
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    scored = cuts.join(known.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left") \
        .join(known.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right") \
        .withColumn("above", a * a * SCORE_SCALE).withColumn("below", l * r).withColumn("score", F.expr("above div below"))
    worst = scored.groupBy("lang", "spelled", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst")) \
        .select("lang", F.col("spelled").alias("phrase"), "a", "worst.l", "worst.r", "worst.score")

    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # A language's best are the best of the best of its parts, so no task sorts a whole language.
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = worst.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(F.unhex("lang").cast("string").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
