"""How far the distribution of each feature has moved between two feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.config import materialize
from ledgerlens.operators import ordered as O


def feature_drift(old: DataFrame, new: DataFrame, features: Sequence[str]) -> DataFrame:
    """Users, nulls and drift per feature, from two tables with the same columns.

    For a number, drift is the largest difference between the two shares of
    users at or below some value; for a text, half the summed differences
    between the shares of each value. It lies in [0, 1] and is null if either
    side has no value. Equal values are counted before anything is sorted, and
    sorted values are spread over tasks by range, so no task sorts a feature.
    """
    spark = old.sparkSession
    text = {f.name for f in old.schema if isinstance(f.dataType, StringType)}
    values = [F.struct(F.lit(c).alias("feature"), (F.lit(None).cast("double") if c in text else F.col(c).cast("double")).alias("number"),
                       (F.col(c) if c in text else F.lit(None).cast("string")).alias("text")) for c in features]
    sides = [side.select(F.inline(F.array(*values)), F.lit(i).alias("is_new")) for i, side in enumerate((old, new))]
    counts = materialize(sides[0].unionByName(sides[1]).groupBy("feature", "number", "text").agg(
        F.count_if(F.col("is_new") == 0).alias("old_n"), F.count_if(F.col("is_new") == 1).alias("new_n")))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum("old_n").alias("old_users"), F.sum("new_n").alias("new_users"),
        *(F.coalesce(F.sum(F.when(~known, F.col(f"{side}_n"))), F.lit(0)).alias(f"{side}_nulls") for side in ("old", "new")))
    totals = totals.withColumn("old_known", F.col("old_users") - F.col("old_nulls")).withColumn("new_known", F.col("new_users") - F.col("new_nulls"))

    # Differences of shares as whole numbers, over the product of both totals.
    number = {c: F.col(c).cast("decimal(18,0)") for c in ("old_n", "new_n", "old_known", "new_known")}
    apart = counts.where(known).join(totals.select("feature", "old_known", "new_known"), "feature") \
        .withColumn("apart", number["old_n"] * number["new_known"] - number["new_n"] * number["old_known"])
    ranged = O.range_buckets(apart.where("number is not null"), ["feature", "number"])
    below = O.running_sum(ranged, ["feature"], ["number"], F.col("range"), "apart", "below").groupBy("feature").agg(F.max(F.abs("below")).alias("distance"))
    shares = apart.where("text is not null").groupBy("feature").agg((F.sum(F.abs("apart")) / 2).alias("distance"))
    distance = below.select("feature", F.col("distance").cast("double")).unionByName(shares.select("feature", F.col("distance").cast("double")))
    both = F.col("old_known").cast("double") * F.col("new_known")
    names = spark.createDataFrame([(c,) for c in features], "feature string")
    return names.join(totals, "feature", "left").join(distance, "feature", "left").select(
        "feature", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("old_users", "new_users", "old_nulls", "new_nulls")),
        F.when(both > 0, F.col("distance") / both).alias("drift"))
