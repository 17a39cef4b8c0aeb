"""Token counts of documents, kept in a cache by content and tokenizer version.

The cache is a Parquet table of ``(digest, tokenizer, n_tokens)``: the SHA-256
of a text, the SHA-256 of the tokenizer file, and the count. A run joins the
digests of its documents to the cache, encodes each distinct missing text
once, and appends those counts, so later runs over overlapping corpora only
encode what is new. A changed tokenizer file has another digest and never
meets old counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import words as W
from ledgerlens.llm.tokens import tokenizer_digest, word_encoder

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts are those of the tokenizer file without added begin or end tokens,
    truncation or padding. Null texts count as empty: 0 bytes, 0 tokens.
    Repeated rows give repeated results; ids may be null; other columns are
    not read. ``cache_path`` is a folder that all executors can reach; it is
    created if missing and only ever added to.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer_path)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    missing = docs.groupBy(digest).agg(F.first(text).alias("text")) \
        .join(_cached(spark.read.parquet(cache_path), version), "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for part in W.text_slices(batch):
                _, first = encoder.encode(part["text"])
                yield pa.RecordBatch.from_arrays([part["digest"], pa.array(np.diff(first))], ["digest", "n_tokens"])

    missing.mapInArrow(encode, "digest binary, n_tokens bigint") \
        .select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)

    sized = docs.select(id_col, digest, F.octet_length(text).cast("bigint").alias("n_bytes"))
    return sized.join(_cached(spark.read.parquet(cache_path), version), "digest").select(id_col, "n_bytes", "n_tokens")


def _cached(cache: DataFrame, version: str) -> DataFrame:
    """Counts of one tokenizer version; runs at the same time may have added a text twice."""
    return cache.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
