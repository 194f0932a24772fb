"""Groups of customers that the data itself suggests, where fixed segment bounds may not fit."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.activity import customer_activity
from ledgerlens.operators.segments import latest_transaction
from ledgerlens.plans.store import write_table
from ledgerlens.sources.tables import bank_tables

CLUSTERS = 5
#: k-means is started from so many seeds; the tightest clusters count.
STARTS = 8
MEASURES = ["txn_count", "total_spend", "days_since_last_txn"]


def customer_clusters(accounts: DataFrame, txns: DataFrame, k: int = CLUSTERS, starts: int = STARTS) -> DataFrame:
    """``customer_id``, the three measures, and ``cluster``, numbered from 1 by falling mean spend.

    k-means (Spark MLlib) sees the logarithms of the measures, each with mean 0 and standard deviation 1.
    Equal customers are one point with a weight, so they share a cluster. With fewer than ``k``
    different points each is a cluster. Customers without a date have none and influence none.
    """
    days = F.datediff(F.to_date(latest_transaction(txns)), F.to_date("last_txn_at"))
    customers = write_table(txns.sparkSession, customer_activity(txns, accounts).withColumn("days_since_last_txn", days)
                            .select("customer_id", *MEASURES), "clustered_customers")
    logs = {f"_{c}": F.log1p(F.col(c).cast("double")) for c in MEASURES}
    points = customers.where(F.col("days_since_last_txn").isNotNull()).groupBy(*MEASURES).agg(F.count(F.lit(1)).cast("double").alias("_weight")) \
        .withColumns(logs)
    moments = points.agg(F.count(F.lit(1)).alias("n"), F.sum("_weight").alias("w"), *[
        F.sum(F.col(c) * F.col("_weight")).alias(f"s{c}") for c in logs], *[
        F.sum(F.col(c) * F.col(c) * F.col("_weight")).alias(f"q{c}") for c in logs]).first()
    if moments.n <= k:  # a handful of points
        found = points.withColumn("_cluster", F.xxhash64(*MEASURES))
    else:
        scaled = {}
        for c in logs:
            mean = moments[f"s{c}"] / moments.w
            deviation = max(0.0, moments[f"q{c}"] / moments.w - mean * mean) ** 0.5
            scaled[c] = (F.col(c) - mean) / deviation if deviation > 1e-9 else F.lit(0.0)
        rows = VectorAssembler(inputCols=list(logs), outputCol="features").transform(points.withColumns(scaled))
        rows = write_table(txns.sparkSession, rows, "cluster_points")
        models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, weightCol="_weight").fit(rows) for seed in range(starts)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        found = best.setPredictionCol("_cluster").transform(rows)
    found = found.select(*[F.col(c).alias(f"_{c}") for c in MEASURES], "_cluster")
    same = [F.col(c) == F.col(f"_{c}") for c in MEASURES]
    labelled = customers.join(found, same, "left").select("customer_id", *MEASURES, "_cluster")
    # At most ``k`` clusters are put in order.
    ranks = labelled.where(F.col("_cluster").isNotNull()).groupBy("_cluster").agg(F.avg("total_spend").alias("_mean")).collect()
    order = {r["_cluster"]: i for i, r in enumerate(sorted(ranks, key=lambda r: (-r["_mean"], r["_cluster"])), 1)}
    number = F.lit(None).cast("int")
    for cluster, i in order.items():
        number = F.when(F.col("_cluster") == cluster, i).otherwise(number)
    return labelled.select("customer_id", *MEASURES, number.cast("int").alias("cluster"))


def customer_clusters_job(spark: SparkSession, base: str) -> DataFrame:
    t = bank_tables(spark, base)
    return customer_clusters(t.accounts, t.txns)
