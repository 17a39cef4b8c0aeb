"""Mix the sources of a corpus to target weights.

Every source is laid out as one stream of words in a pseudorandom order of its
documents and cut into blocks of a fixed number of words. The mix draws blocks:

* A source gets as many *slots* as bring it to its target; the last one takes
  only the words that are still missing, from the start of its block. Blocks
  of a source have one length, so that small sources have no tiny last block.
  Each slot picks
  its output shard at random, so the counts of the sources in a shard are a
  multinomial draw, while the totals stay at the targets.
* Slot j of a source reads block ``permutation(j mod blocks)``, with another
  pseudorandom permutation for each pass over the source. A block comes again
  only after all others of its source, so nothing is read more often than the
  passes that the target needs.
* Blocks and slots meet in a join on source and block number.

All random choices are hashes of a seed and the position, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.llm.text_columns import SPACES, text_of, words_of
from ledgerlens.operators.ordered import running_sum
from ledgerlens.sources import sinks

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
SEED = 17

_ROUNDS = 12
_SLOTS_PER_ROW = 1 << 16


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: float = MOST_PASSES) -> DataFrame:
    """``(source, number, source_size, target)`` per source of ``(source, size)`` rows.

    Sources in order of code points, null last, weigh ``weights``, repeating,
    and share the size of the whole corpus. No target is above ``most_passes``
    times its source's size; what is too much is shared by the others.
    """
    total = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = total.withColumn("number", F.row_number().over(by_name) - 1) \
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("number") % len(weights) + 1)) \
        .withColumn("most", F.col("source_size") * float(most_passes))
    # Sources that reach their limit first come first. The share per unit of weight, if exactly
    # the sources before a row were at their limit, is largest where that is really so.
    before = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    most, weight = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("most", "weight"))
    share = (F.sum("source_size").over(everything) - most) / (F.sum("weight").over(everything) - weight)
    return numbered.withColumn("share", share).withColumn("share", F.max("share").over(everything)) \
        .select("source", "number", "source_size", F.least("most", F.col("weight") * F.col("share")).alias("target"))


def permuted(place: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size - 1``, another for every key.

    A swap-or-not shuffle: each round pairs every place with one other, and a
    hash of the pair says whether the two change places.
    """

    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, r), size) - x, size)
        return F.when(F.xxhash64(*key, r, F.greatest(x, other)) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), place.cast("bigint"), swap)


def draw_mix(sized: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
             seed: int = SEED) -> DataFrame:
    """The passages that make up the mix, from ``(row, source, size)`` with unique rows.

    One result row per passage: ``shard``, ``slot`` and ``source_number`` name
    the drawn block, ``row``, ``start`` and ``length`` the words of it that are
    from one document. ``shard`` numbers the output files of the mix.
    """
    size = F.col("source_size")
    targets = targets.where("source_size > 0").withColumn("block_words", F.ceil(size / F.ceil(size / block_words)))
    numbers = targets.select(F.col("source").alias("name"), F.col("number").alias("source_number"), "block_words")
    placed = sized.where("size > 0").join(numbers, F.col("source").eqNullSafe(F.col("name"))) \
        .select("row", "source_number", "block_words", "size", F.xxhash64(F.lit(seed), "row").bitwiseAND(0xFFFFFFFF).alias("place"))
    placed = running_sum(placed, ["source_number"], ["place", "row"], F.shiftright("place", 20), "size", "end")
    begin, words = F.col("end") - F.col("size"), F.col("block_words")
    passages = placed.withColumn("block", F.explode(F.sequence(F.floor(begin / words), F.floor((F.col("end") - 1) / words)))) \
        .withColumn("from", F.greatest(begin, F.col("block") * words)) \
        .withColumn("to", F.least("end", (F.col("block") + 1) * words)) \
        .select("source_number", "block", "row", (F.col("from") - begin).alias("start"), (F.col("to") - F.col("from")).alias("length"),
                (F.col("from") - F.col("block") * words).alias("before"))

    # Whole passes over the source, then blocks for the words that are left.
    wanted = F.round("target").cast("bigint")
    drawn = targets.withColumn("blocks", F.ceil(size / words)).withColumn("rest", wanted % size) \
        .withColumn("slots", F.floor(wanted / size) * F.col("blocks") + F.ceil(F.col("rest") / words)) \
        .withColumn("last_words", F.when(F.col("rest") > 0, (F.col("rest") - 1) % words + 1).otherwise(words))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_blocks))
    chunk = F.col("chunk") * _SLOTS_PER_ROW
    slots = drawn.withColumn("shards", shards).where("slots > 0") \
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / _SLOTS_PER_ROW)))) \
        .repartition("number", "chunk") \
        .withColumn("slot", F.explode(F.sequence(chunk, F.least(chunk + _SLOTS_PER_ROW, F.col("slots")) - 1))) \
        .select(F.col("number").alias("source_number"), "slot",
                F.when(F.col("slot") == F.col("slots") - 1, F.col("last_words")).otherwise(words).alias("most"),
                F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "number", "slot"), F.col("shards")).alias("shard"),
                permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.lit(seed), F.col("number"),
                         F.floor(F.col("slot") / F.col("blocks"))).alias("block"))
    # Slots come from a row per source, so Spark takes them for few and would send them to every task.
    return slots.hint("merge").join(passages, ["source_number", "block"]).where("before < most") \
        .select("shard", "source_number", "slot", "row", "start", F.least("length", F.col("most") - F.col("before")).alias("length"))


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """How much of each document the mix takes.

    One row per input row: the id, ``size`` in words, ``source_size``,
    ``target`` of its source and ``taken``, the words that the mix takes from
    it, repeats counted. Null and empty texts have size 0 and are not taken.
    Rows with a null source form a source; ids may be null or repeated; other
    columns are not read.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                        F.size(words_of(text_of(text_col))).cast("bigint").alias("size")) \
        .withColumn("row", F.monotonically_increasing_id())
    sized = sinks.write_and_read(spark, sized, config.fresh_work_path(spark, "source_sizes"))
    targets = config.materialize(source_targets(sized, weights))
    taken = draw_mix(sized, targets).groupBy("row").agg(F.sum("length").alias("taken"))
    named = targets.withColumnRenamed("source", "name")
    return sized.join(taken, "row", "left").join(named, F.col("source").eqNullSafe(F.col("name"))) \
        .select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mix_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source",
                  weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mix itself: one row per drawn passage, with the columns of its document and the passage as text.

    A passage keeps the white space between its words. Documents without
    words are never drawn.
    """
    spark = docs.sparkSession
    rows = docs.withColumn("__row", F.monotonically_increasing_id())
    rows = sinks.write_and_read(spark, rows, config.fresh_work_path(spark, "mixed_rows"))
    sized = rows.select(F.col("__row").alias("row"), F.col(source_col).cast("string").alias("source"),
                        F.size(words_of(text_of(text_col))).cast("bigint").alias("size"))
    targets = config.materialize(source_targets(sized, weights))
    drawn = draw_mix(sized, targets).groupBy(F.col("row").alias("__drawn_row")).agg(F.collect_list(F.struct("start", "length")).alias("__drawn"))
    # Words with the white space before them; the passages of a document are cut from one split.
    words = F.regexp_extract_all(text_of(text_col), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))

    def passage(drawn: Column) -> Column:
        chosen = F.slice(F.col("__words"), drawn["start"].cast("int") + 1, drawn["length"].cast("int"))
        return F.btrim(F.array_join(chosen, ""), F.lit(SPACES))

    return rows.join(drawn, F.col("__row") == F.col("__drawn_row")).withColumn("__words", words) \
        .withColumn("__text", F.explode(F.transform("__drawn", passage))) \
        .select(*(F.col("__text").alias(c) if c == text_col else F.col(c) for c in docs.columns))
