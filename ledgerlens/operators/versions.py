"""Document versions: repeats, current versions and profile history.

Exports hold repeated rows and several versions of the same document. Every
operator here first collapses exact repeats with a grouping over whole rows,
which Spark pre-aggregates on the map side, so even a document exported a
million times costs one row per map task before the shuffle. The winner of a
document is then chosen by ``max`` over an ordered struct, again a
partial aggregate, never by collecting a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct whole row (nulls equal), with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def current_versions(df: DataFrame, key: str = "doc_id", order: Sequence[str] = ("exported_at", "data"),
                     versions_col: str | None = "versions") -> DataFrame:
    """The current version of each key: the row greatest by ``order`` (nulls
    lowest), then by the remaining columns. ``versions`` counts distinct rows.

    Columns and their types are those of ``df``.
    """
    others = [c for c in df.columns if c != key and c not in order]
    ranked = [*order, *others]
    rows = df.distinct()  # exact repeats collapse map-side
    agg = [F.max(F.struct(*[F.col(c) for c in ranked])).alias("__winner__")]
    if versions_col:
        agg.append(F.count(F.lit(1)).alias(versions_col))
    best = rows.groupBy(key).agg(*agg)
    cols = [F.col(key)] + [F.col("__winner__").getField(c).alias(c) for c in ranked]
    if versions_col:
        cols.append(F.col(versions_col))
    out = best.select(*cols)
    return out.select(*df.columns, *([versions_col] if versions_col else []))


def version_history(df: DataFrame, key: str = "doc_id", time_col: str = "exported_at",
                    tie_col: str = "data") -> DataFrame:
    """Distinct rows of each key numbered in (time, tie) order with the period
    each was current: version_no, valid_from and valid_to (next version's
    time, null for the last).

    The window is partitioned by document; a document has few versions, so
    each window group is small even when one user is hot.
    """
    rows = df.distinct()
    w = Window.partitionBy(key).orderBy(F.col(time_col).asc(), F.col(tie_col).asc_nulls_first(),
                                        *[F.col(c).asc_nulls_first() for c in df.columns
                                          if c not in (key, time_col, tie_col)])
    return rows.withColumns({
        "version_no": F.row_number().over(w),
        "valid_from": F.col(time_col),
        "valid_to": F.lead(time_col).over(w),
    })


def duplicate_summary(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """rows, distinct_rows, repeated_rows, multi_version_ids and max_versions
    of one table, in one row."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("copies").alias("n_all"))
    return per_key.agg(
        F.coalesce(F.sum("n_all"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("n_rows") >= 2).alias("multi_version_ids"),
        F.max("n_rows").cast("bigint").alias("max_versions"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def newest_by(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by the ``order`` columns (nulls lowest).
    Uses a partial ``max`` over a struct, so repeated keys collapse map-side."""
    best = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("__w__"))
    others = [c for c in df.columns if c != key]
    return best.select(key, *[F.col("__w__").getField(c).alias(c) for c in others if c in order])
