"""Will a customer repay a new credit in time? Scores for every credit.

What the model knows of a credit is what the ledger held when it was given:
running totals of the account (shopkeeper and customer) and of the shopkeeper
up to that entry. It learns only from credits whose outcome was known before
the first test credit was given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import materialize
from ledgerlens.functions import dates as D
from ledgerlens.operators import ordered as O
from ledgerlens.operators.ledger import HOUR
from ledgerlens.operators.ml import boosted_trees
from ledgerlens.operators.settlement import ACCOUNT, credit_settlement_times, dated_amounts

INPUTS = ["amount", "owed", "repaid", "credits", "repayments", "account_age", "days_to_repay", "shop_repaid_share", "shop_entries"]


def credit_history(current: DataFrame) -> DataFrame:
    """The inputs of the model per credit, from entries up to and including it."""
    bucket = (F.col("s") / F.lit(HOUR)).cast("bigint")
    is_debit, amount = F.col("is_debit"), F.col("amount").cast("double")
    paid, lent = F.when(is_debit, amount).otherwise(0.0), F.when(is_debit, 0.0).otherwise(amount)
    rows = O.running_sums(materialize(dated_amounts(current)), ACCOUNT, ["s", "doc_id"], bucket, {
        "repaid": paid, "lent": lent, "repayments": is_debit.cast("bigint"), "entries": F.lit(1), "seconds": F.col("s")})
    rows = O.running_sums(rows, ["user_id"], ["s", "doc_id"], bucket, {"shop_repaid": paid, "shop_lent": lent, "shop_entries": F.lit(1)})
    owed = F.greatest(F.col("lent") - F.col("repaid"), F.lit(0.0))
    # Entries spread evenly over an account's life are half its age old on average.
    age = 2 * (F.col("s") - F.col("seconds") / F.col("entries")) / F.lit(86400.0)
    return rows.where(~is_debit).select(
        "doc_id", F.log1p(amount).alias("amount"), F.log1p(owed).alias("owed"), F.log1p("repaid").alias("repaid"),
        (F.col("entries") - F.col("repayments")).alias("credits"), "repayments", age.alias("account_age"),
        F.log1p(owed * (age + 1) / (F.col("repaid") + 1)).alias("days_to_repay"),
        (F.col("shop_repaid") / F.col("shop_lent")).alias("shop_repaid_share"), "shop_entries")


def credit_examples(current: DataFrame, as_of: dt.date | str | None = None, horizon_days: int = 60) -> DataFrame:
    """Credits given at least ``horizon_days`` before ``as_of`` and not paid in
    advance: label 1 if settled within the horizon, the inputs of the model,
    ``is_test`` for the last horizon of them and ``is_known`` for those whose
    outcome was known when the test period began."""
    def before(horizons: int) -> Column:
        return F.col("credited_at") < D.utc_midnight(D.as_date(as_of) - dt.timedelta(days=horizons * horizon_days))

    credits = credit_settlement_times(current).where(before(1) & ~F.coalesce(F.col("settled_at") <= F.col("credited_at"), F.lit(False)))
    in_time = F.unix_seconds("settled_at") - F.unix_seconds("credited_at") <= horizon_days * 86400
    return credits.select("doc_id", F.coalesce(in_time, F.lit(False)).cast("int").alias("label"),
                          (~before(2)).alias("is_test"), before(3).alias("is_known")) \
        .join(credit_history(current), "doc_id")


def train_repayment(examples: DataFrame, seed: int = 42) -> tuple[DataFrame, object | None, float | None]:
    """Scores of all credits, the fitted pipeline and the test ROC AUC, as from
    :func:`boosted_trees`. Shallow trees on samples suit the few repaid credits
    of a small ledger."""
    scored, model, auc = boosted_trees(examples, F.col("is_known"), INPUTS, "repay_probability",
                                       maxIter=30, maxDepth=3, subsamplingRate=0.7, seed=seed)
    return scored.select("doc_id", "label", "is_test", "repay_probability"), model, auc
