"""Approximate aggregates within their stated bounds; the default model on
held-out loans; the report views read back through SQL."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from ledgerlens.operators import model as M
from ledgerlens.sources.tables import bank_tables


def _rank_ok(values, v, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_default_model_beats_base_rate_on_held_out_loans(spark, data_root):
    """On held-out loans the model has lower log loss than always predicting
    the training default rate, and ranks defaults above non-defaults."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    t = bank_tables(spark, f"{data_root}/sf0.1")
    feats = M.loan_features(t.loans, t.customers).where(F.col("status").isin("defaulted", "paid"))
    train, test = feats.randomSplit([0.7, 0.3], seed=7)
    model = M.fit_default_model(train)
    base_rate = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])

    def log_loss(p):
        return F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))

    model_loss, base_loss = scored.agg(log_loss(F.col("p")), log_loss(F.lit(base_rate))).first()
    assert model_loss < base_loss
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(scored)
    assert auc > 0.5
