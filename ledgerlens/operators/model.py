"""Loan default model: probability of default from income, rate and terms.

A logistic regression (Spark MLlib, trained on the executors) learns from
loans whose outcome is known (defaulted or paid) and scores current loans.
Features: the borrower's income, the interest rate, the loan amount and the
term in days, standardised.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.rules import norm_enum
from ledgerlens.sources.tables import bank_tables

FEATURES = ["income", "interest_rate", "loan_amount", "term_days"]


def loan_features(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """All loans with features, label and status. A missing feature takes the mean of
    the others, and ``n_missing`` tells the model how many were missing."""
    missing = sum((F.col(c).isNull().cast("double") for c in FEATURES), F.lit(0.0))
    rows = (loans.join(customers.select("customer_id", "income"), "customer_id", "left")
            .select("loan_id", "customer_id", norm_enum("status").alias("status"),
                    F.col("income").cast("double").alias("income"),
                    F.col("interest_rate").cast("double").alias("interest_rate"),
                    F.col("loan_amount").cast("double").alias("loan_amount"),
                    F.datediff("due_date", "issue_date").cast("double").alias("term_days"))
            .withColumn("n_missing", missing)
            .withColumn("label", F.coalesce(F.col("status") == "defaulted", F.lit(False)).cast("double")))
    means = rows.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(f"_{c}") for c in FEATURES])
    return rows.crossJoin(F.broadcast(means)).select(
        "*", *[F.coalesce(c, f"_{c}").alias(f"known_{c}") for c in FEATURES]).drop(*means.columns)


def fit_default_model(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit on loans whose outcome is known (defaulted or paid)."""
    train = features.where(F.col("status").isin("defaulted", "paid"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[*[f"known_{c}" for c in FEATURES], "n_missing"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    return pipe.fit(train)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    return (model.transform(features)
            .select("loan_id", "customer_id", "income", "interest_rate", "loan_amount", "term_days",
                    vector_to_array("probability")[1].alias("default_probability")))


def loan_default_model(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Scores every current loan with its learned probability of default."""
    feats = loan_features(loans, customers)
    model = fit_default_model(feats)
    return score(model, feats.where(F.col("status") == "current"))


def loan_default_model_job(spark: SparkSession, base: str) -> DataFrame:
    t = bank_tables(spark, base)
    return loan_default_model(t.loans, t.customers)
