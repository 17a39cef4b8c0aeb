"""Jobs over a folder of corpus tables: ``job(spark, data_dir)`` returns a DataFrame.

The folder holds ``documents.parquet`` and ``labels.parquet``. Tokenizer files
are looked up in ``tokenizer_dir``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.llm import exact_dedup, lm_scoring, packing, periodic_runs, phrases, quality_classifier
from ledgerlens.llm import simhash, source_mixing, substring_dedup, token_counts, token_files
from ledgerlens.sources.tables import table_path

KEEP_FROM = 0.3
MAX_TOKENS = 1024
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is in one of ``folds`` equal parts, by the CRC-32 of its id; a null id is in none."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality_classifier.LineCrf:
    """The line model, fitted on the labelled documents outside the held-out fifth."""
    labels = _table(spark, data_dir, "labels").where(~in_fold("doc_id", 5, 0)).select("doc_id", "quality")
    return quality_classifier.fit_classifier(docs, labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its lines, and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.with_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier document has, as a digest."""
    cut = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, cache_path: str | None = None) -> DataFrame:
    """Token counts of every document. Give a lasting ``cache_path`` to reuse counts between runs."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"),
                                       cache_path or config.fresh_work_path(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources at their target weights takes from every document."""
    return source_mixing.mix_report(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in training sequences of fixed length."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"), SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a byte model and a unigram baseline, both fitted on six sevenths."""
    held_out = in_fold("doc_id", 7, 2)
    scored = lm_scoring.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def run_report(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of the text without repetitions."""
    found = periodic_runs.find_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, output: str | None = None) -> DataFrame:
    """Write the token ids of all documents as coded binary files; returns where each lies in them, as read back."""
    output = output or config.fresh_work_path(spark, "token_files")
    token_files.write_tokens(_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"), output)
    return token_files.read_documents(spark, output)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"))
