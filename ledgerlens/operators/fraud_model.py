"""How suspicious a transaction is, learnt from anomalies that are known.

A logistic regression (Spark MLlib) sees what the fraud rules look at, without
their bounds: the size of a purchase, alone and against the account's usual
debit, its hour, and how many purchases of the account lie close to it. Known
rows are scored by cross-fitting: accounts are dealt into folds, and the model
that scores a fold has learnt from the other folds only. One more model, learnt
from all known rows, scores the feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.rules import norm_enum
from ledgerlens.operators import split as S
from ledgerlens.plans.store import write_table
from ledgerlens.session import job_dir
from ledgerlens.sources.tables import bank_tables

FOLDS = 3
#: Purchases this close in seconds count as neighbours.
NEAR = 15 * 60
FEATURES = ["purchase", "size", "size_squared", "above_usual", "odd_hour", "odd_hour_size", "neighbours", "neighbours_size", "n_missing"]


def transaction_features(txns: DataFrame) -> DataFrame:
    """``txns`` with the model's features. A missing value counts as nothing unusual, and
    ``n_missing`` tells how many were missing. No label and no id is used."""
    purchase = F.coalesce(norm_enum("transaction_type") == "purchase", F.lit(False))
    usual = txns.where(F.col("amount") < 0).groupBy("account_id").agg(F.avg(F.abs("amount")).cast("double").alias("_usual"))
    near = S.rows_near(txns.where(purchase), "account_id", "transaction_date", NEAR)
    rows = S.join_back(S.join_back(txns, usual, ["account_id"], "left"), near, ["account_id", "transaction_date"], "left")
    is_purchase = purchase.cast("double")
    size = F.log1p(F.coalesce(F.abs("amount").cast("double"), F.lit(0.0))) * is_purchase
    odd = F.coalesce(F.hour("transaction_date").between(1, 4), F.lit(False)).cast("double") * is_purchase
    close = F.log(F.coalesce("_near", F.lit(1)).cast("double")) * is_purchase
    missing = [F.col(c).isNull().cast("double") for c in ("account_id", "transaction_date", "amount", "transaction_type")]
    return rows.withColumns({
        "purchase": is_purchase, "size": size, "size_squared": size * size,
        "above_usual": F.coalesce(size - F.log1p("_usual"), F.lit(0.0)) * is_purchase, "odd_hour": odd, "odd_hour_size": odd * size,
        "neighbours": close, "neighbours_size": close * size, "n_missing": reduce(Column.__add__, missing)}).drop("_usual", "_near")


def fit(known: DataFrame, reg: float = 1e-4) -> PipelineModel | None:
    """A model of ``planted`` from the features; none without any rows."""
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg, maxIter=50),
    ]).fit(known.withColumn("_label", F.col("planted").cast("double")))


def score(model: PipelineModel | None, rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``rows`` and ``score``, from 0 to 1. Where nothing could be learnt, it is a half."""
    if model is None:
        return rows.select(*columns, F.lit(0.5).alias("score"))
    return model.transform(rows).select(*columns, vector_to_array("probability")[1].alias("score"))


def cross_fitted_scores(features: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``transaction_id, score, planted`` of known rows, each scored by a model that never saw
    its account. Rows without an account count as one account."""
    fold = F.pmod(F.xxhash64(F.coalesce("account_id", F.lit(0)), F.col("account_id").isNull()), F.lit(folds))
    dealt = features.withColumn("_fold", fold)
    parts = [score(fit(dealt.where(F.col("_fold") != k)), dealt.where(F.col("_fold") == k), ["transaction_id", "planted"])
             for k in range(folds)]
    return reduce(DataFrame.unionByName, parts).select("transaction_id", "score", "planted")


def fraud_model(spark: SparkSession, planted: DataFrame, txns: DataFrame, path: str) -> DataFrame:
    """Scores of the known rows. The final model is saved in ``path``/model, and every row of
    ``txns``, repeats included, lies with its score in ``path``/scored_txns."""
    known = planted.withColumn("planted", F.col("planted_kind").isNotNull()).drop("planted_kind")
    known = write_table(spark, transaction_features(known).select("transaction_id", "account_id", "planted", *FEATURES), "features",
                        f"{path}/features")
    final = fit(known)
    if final is not None:
        final.save(f"{path}/model")
    write_table(spark, score(final, transaction_features(txns), txns.columns), "scored_txns", f"{path}/scored_txns")
    return write_table(spark, cross_fitted_scores(known), "scores", f"{path}/scores")


def fraud_model_job(spark: SparkSession, base: str) -> DataFrame:
    t = bank_tables(spark, base)
    return fraud_model(spark, t.planted_txns, t.txns, job_dir(spark, "fraud_model"))
