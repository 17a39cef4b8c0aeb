"""Ordered computations per key that stay parallel when one key is hot.

A plain window ``partitionBy(user).orderBy(time)`` sends every row of a user
to one task; if one user holds a third of the ledger, that task holds a third
of the data. These helpers split each key's order range into buckets (for
example the hour of a timestamp). Windows run per (key, bucket), and a small
per-key summary of the buckets, whose size is bounded by the time span and not
by the data, carries the state across bucket boundaries.

The bucket must be a non-decreasing function of the first order column, with
null order values in the null bucket, which sorts first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import materialize

_B = "__bucket__"


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def with_previous(df: DataFrame, keys: Sequence[str], order_col: str, bucket: Column,
                  out_col: str = "previous") -> DataFrame:
    """Add ``out_col``: the ``order_col`` value of the previous row of the same
    key in ascending order (null for the first row). Rows with a null order
    value must be removed beforehand."""
    keys = list(keys)
    staged = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(F.col(order_col))
    staged = staged.withColumns({
        "__prev_in__": F.lag(order_col).over(w),
        "__first__": F.row_number().over(w) == 1,
    })
    ends = staged.groupBy(*keys, _B).agg(F.max(order_col).alias("__end__"))
    wb = Window.partitionBy(*keys).orderBy(F.col(_B))
    ends = ends.select(*keys, _B, F.lag("__end__").over(wb).alias("__prev_b__"))
    joined = staged.join(ends, [*keys, _B], "left")
    prev = F.when(F.col("__first__"), F.col("__prev_b__")).otherwise(F.col("__prev_in__"))
    return joined.withColumn(out_col, prev).drop(_B, "__prev_in__", "__first__", "__prev_b__")


def running_sum(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column,
                value_col: str, out_col: str = "running") -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the rows of the same key
    up to and including this one, in ``order_cols`` order (nulls first).
    The order must be total within a key for the result to be deterministic."""
    return running_sums(df, keys, order_cols, bucket, {out_col: F.col(value_col)})


def running_sums(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column,
                 values: dict[str, Column]) -> DataFrame:
    """:func:`running_sum` of several values in one pass, named by the keys of ``values``."""
    keys = list(keys)
    staged = df.withColumns({_B: bucket, **{f"__value_{c}__": v for c, v in values.items()}})
    w = Window.partitionBy(*keys, _B).orderBy(*_order(order_cols)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = staged.groupBy(*keys, _B).agg(*[F.sum(f"__value_{c}__").alias(f"__total_{c}__") for c in values])
    staged = staged.withColumns({f"__value_{c}__": F.sum(f"__value_{c}__").over(w) for c in values})
    wb = Window.partitionBy(*keys).orderBy(F.col(_B).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _B, *[F.sum(f"__total_{c}__").over(wb).alias(f"__offset_{c}__") for c in values])
    joined = _null_safe_join(staged, offsets, [*keys, _B])
    joined = joined.withColumns({c: F.coalesce(F.col(f"__offset_{c}__"), F.lit(0)) + F.col(f"__value_{c}__") for c in values})
    return joined.drop(_B, *[f"__{part}_{c}__" for c in values for part in ("value", "offset")])


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on keys where null equals null (the null bucket)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    out = left.join(renamed, cond, "left")
    return out.drop(*[f"__r_{k}" for k in keys])


def lower_quantile_int(df: DataFrame, keys: Sequence[str], value_col: str, q: float = 0.5,
                       coarse: int = 3600, out_col: str = "quantile") -> DataFrame:
    """Exact lower q-quantile per key of a non-negative integer column: the
    element at rank ceil(q * n) in ascending order.

    Two histogram passes replace a sort of each key's values: counts per
    (key, value // coarse) locate the coarse bucket holding the target rank,
    then counts per exact value inside that bucket locate the element. Each
    pass is a partial aggregate, and the windows run over at most
    (value range / coarse) and ``coarse`` rows per key.
    """
    keys = list(keys)
    vals = df.where(F.col(value_col).isNotNull()).select(*keys, F.col(value_col).cast("bigint").alias("__v__"))
    coarse_counts = vals.groupBy(*keys, (F.col("__v__") / F.lit(coarse)).cast("bigint").alias("__c__")) \
        .agg(F.count(F.lit(1)).alias("__n__"))
    wk = Window.partitionBy(*keys)
    wc = Window.partitionBy(*keys).orderBy("__c__").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = coarse_counts.withColumns({
        "__total__": F.sum("__n__").over(wk),
        "__cum__": F.sum("__n__").over(wc),
    }).withColumn("__target__", F.ceil(F.col("__total__") * F.lit(q)).cast("bigint"))
    located = located.withColumn("__target__", F.greatest(F.col("__target__"), F.lit(1)))
    chosen = located.where((F.col("__cum__") >= F.col("__target__")) &
                           (F.col("__cum__") - F.col("__n__") < F.col("__target__"))) \
        .select(*keys, "__c__", (F.col("__target__") - (F.col("__cum__") - F.col("__n__"))).alias("__rest__"))
    inside = vals.withColumn("__c__", (F.col("__v__") / F.lit(coarse)).cast("bigint")) \
        .join(chosen, [*keys, "__c__"], "inner") \
        .groupBy(*keys, "__v__", "__rest__").agg(F.count(F.lit(1)).alias("__n__"))
    wv = Window.partitionBy(*keys).orderBy("__v__").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("__cum__", F.sum("__n__").over(wv))
    picked = inside.where((F.col("__cum__") >= F.col("__rest__")) &
                          (F.col("__cum__") - F.col("__n__") < F.col("__rest__")))
    return picked.select(*keys, F.col("__v__").alias(out_col))


def range_buckets(df: DataFrame, order_cols: Sequence[str], out_col: str = "range") -> DataFrame:
    """Add ``out_col``: the number of the range that holds a row when all rows,
    sorted by ``order_cols``, are cut into about equal parts. It serves as the
    bucket of the other functions where no natural one exists, such as the
    hour of a time. The result is checkpointed, since a second sampling could
    cut elsewhere."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    return materialize(df.repartitionByRange(partitions, *order).withColumn(out_col, F.spark_partition_id()))


def nearest(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column, value_col: str,
            out_col: str, later: bool = False) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` of the same key up to and
    including this row in ``order_cols`` order (nulls first), or with ``later``
    the first one from this row on. With two kinds of rows in one frame this is
    an as-of join that pairs nothing."""
    keys = list(keys)
    # The first one from here on is the last one up to here in reverse order. Frames that
    # reach to the end would be gone through anew for every row.
    best = F.min_by if later else F.max_by
    order = [F.col(c).desc_nulls_last() for c in order_cols] if later else _order(order_cols)
    buckets = F.col(_B).desc_nulls_last() if later else F.col(_B).asc_nulls_first()
    staged = df.withColumn(_B, bucket)
    inner = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("__inner__", F.last(value_col, ignorenulls=True).over(inner))
    known = F.when(F.col(value_col).isNotNull(), F.struct(*order_cols))
    ends = staged.groupBy(*keys, _B).agg(best(value_col, known).alias("__end__"))
    across = Window.partitionBy(*keys).orderBy(buckets).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*keys, _B, F.last("__end__", ignorenulls=True).over(across).alias("__outer__"))
    joined = _null_safe_join(staged, ends, [*keys, _B])
    return joined.withColumn(out_col, F.coalesce("__inner__", "__outer__")).drop(_B, "__inner__", "__outer__")
