"""Models over the ledger: behaviour segments, churn scores and repayment of credits.

All use Spark ML estimators on assembled feature vectors, so training and
scoring are distributed; only model coefficients or trees reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import dates as D

SEGMENT_INPUTS = [
    "amount_of_credits", "no_of_credits", "amount_of_debits", "no_of_debits", "amount_of_total_transactions",
    "no_of_transactions", "rating", "days_since_last_activity", "days_since_signup",
    "calculated_fields_median_gmv_per_month", "calculated_fields_median_trans_per_month",
    "calculated_fields_months_transacting",
]


def segment_vectors(features: DataFrame) -> DataFrame:
    """Per user: log-scaled amounts and counts, nulls as 0 with a flag for a
    missing rating."""
    cols = {}
    for c in SEGMENT_INPUTS:
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols[c] = F.signum(v) * F.log1p(F.abs(v))
    cols["has_rating"] = F.col("rating").isNotNull().cast("double")
    return features.select("user_id", *[e.alias(n) for n, e in cols.items()])


def segment_users(features: DataFrame, k: int = 6, seed: int = 42) -> tuple[DataFrame, object]:
    """K-means segments of standardized feature vectors; returns
    ``(user_id, segment, distance)`` rows and the fitted pipeline."""
    data = segment_vectors(features)
    inputs = [c for c in data.columns if c != "user_id"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="vec", withMean=True, withStd=True),
        KMeans(featuresCol="vec", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ])
    model = pipe.fit(data)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(data)
    spark = features.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                      "segment INT, centre ARRAY<DOUBLE>")
    with_c = scored.join(F.broadcast(centre_df), "segment")  # k rows
    dist = F.sqrt(F.aggregate(F.zip_with(vector_to_array("vec"), F.col("centre"), lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return with_c.select("user_id", F.col("segment").cast("int"), dist.alias("distance")), model


def churn_examples(ledger: DataFrame, as_of: dt.date | str | None = None, horizon_days: int = 60) -> DataFrame:
    """Per user with an entry created before the cutoff (as_of minus the
    horizon): features from rows created and exported before the cutoff, and
    label 1 when no entry is created from the cutoff up to as_of."""
    as_of_d = D.as_date(as_of)
    cutoff = as_of_d - dt.timedelta(days=horizon_days)
    cut_s, end_s = D.utc_midnight_seconds(cutoff), D.utc_midnight_seconds(as_of_d)
    rows = ledger.where(F.col("user_id").isNotNull() & F.col("creation_timestamp").isNotNull())
    label = rows.groupBy("user_id").agg(
        F.count_if((F.col("creation_timestamp") >= cut_s) & (F.col("creation_timestamp") < end_s)).alias("later"),
        F.count_if(F.col("creation_timestamp") < cut_s).alias("before"))
    past = rows.where((F.col("creation_timestamp") < cut_s) &
                      (F.col("exported_at") < D.utc_midnight(cutoff)))
    days_before = (F.lit(cut_s) - F.col("creation_timestamp")) / F.lit(86400.0)
    feats = past.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(days_before <= 30).alias("entries_30d"),
        F.count_if(days_before <= 60).alias("entries_60d"),
        F.count_if(days_before <= 120).alias("entries_120d"),
        F.min(days_before).alias("days_since_last"),
        F.max(days_before).alias("days_since_first"),
        F.count_distinct(D.month_start(D.epoch_to_date(F.col("creation_timestamp")))).alias("active_months"),
        F.sum(F.abs(F.coalesce(F.col("amount"), F.lit(0.0)))).alias("volume"),
        F.avg(F.when(F.col("transaction_type") == "credit", 1.0).otherwise(0.0)).alias("credit_share"),
        F.count_distinct("customer_id").alias("customers"),
    )
    users = label.where(F.col("before") > 0).select("user_id", (F.col("later") == 0).cast("int").alias("label"))
    out = users.join(feats, "user_id", "left").fillna(0)
    return out.withColumns({
        "volume": F.log1p("volume"),
        "rate_recent": F.col("entries_30d") / F.greatest(F.col("entries"), F.lit(1)),
        "is_test": F.col("user_id").rlike("[0-9]$"),
    })


CHURN_INPUTS = ["entries", "entries_30d", "entries_60d", "entries_120d", "days_since_last", "days_since_first",
                "active_months", "volume", "credit_share", "customers", "rate_recent"]


def train_churn(examples: DataFrame, seed: int = 42) -> tuple[DataFrame, object, float | None]:
    """Fit gradient-boosted trees on non-test users; score everyone. Returns
    scores, the fitted pipeline and the test ROC AUC (None if undefined)."""
    scored, model, auc = boosted_trees(examples, ~F.col("is_test"), CHURN_INPUTS, "churn_probability", maxIter=40, maxDepth=4, seed=seed)
    return scored.select("user_id", F.col("label").cast("int"), "churn_probability", "is_test"), model, auc


def boosted_trees(examples: DataFrame, learns: Column, inputs: list[str], out_col: str,
                  **settings) -> tuple[DataFrame, object | None, float | None]:
    """Fit gradient-boosted trees with these settings on the examples that meet ``learns`` and add
    ``out_col``, the probability of label 1, to all of them. Also returns the
    fitted pipeline and the ROC AUC of the ``is_test`` rows (None if they lack
    a label). Without an example to learn from, there is no model and every
    probability is 0.5."""
    learned = examples.where(learns)
    if learned.isEmpty():
        return examples.withColumn(out_col, F.lit(0.5)), None, None
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="vec"),
        GBTClassifier(featuresCol="vec", labelCol="label", **settings),
    ]).fit(learned)
    scored = model.transform(examples).withColumn(out_col, vector_to_array("probability")[1])
    test = scored.where(F.col("is_test"))
    auc = None
    if test.agg(F.countDistinct("label").alias("n")).first()["n"] == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol=out_col, labelCol="label",
                                            metricName="areaUnderROC").evaluate(test)
    return scored, model, auc
