"""How far reported cash flow moved after the books of a month were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.rules import month_label
from ledgerlens.sources.tables import bank_tables


def cash_flow_restatements(txns: DataFrame) -> DataFrame:
    """Per month: net cash flow as known when the next month began (UTC), what transactions that
    arrived later added, what corrections changed, and the net cash flow now.

    A transaction matters to the months that any of its versions is dated in. For each of
    them its known and its newest version are picked by one aggregate.
    """
    versions = txns.groupBy("transaction_id", "loaded_at").agg(F.max(F.struct(month_label().alias("month"), "amount")).alias("row"))
    months = versions.where("row.month is not null").select("transaction_id", F.col("row.month").alias("month")).distinct()
    here = F.col("row.month").eqNullSafe(F.col("month"))
    share = F.struct(here.alias("dated"), F.when(here, F.coalesce("row.amount", F.lit(0))).otherwise(0).cast("decimal(12,2)").alias("net"))
    closed = F.make_timestamp_ntz(F.substring("month", 1, 4).cast("int"), F.substring("month", 6, 2).cast("int"),
                                  F.lit(1), F.lit(0), F.lit(0), F.lit(0)) + F.expr("INTERVAL 1 MONTH")
    in_time = F.convert_timezone(None, F.lit("UTC"), F.col("loaded_at").cast("timestamp_ntz")) < closed
    picked = versions.join(months, "transaction_id").groupBy("transaction_id", "month").agg(
        F.max_by(share, "loaded_at").alias("now"), F.max_by(F.when(in_time, share), F.when(in_time, F.col("loaded_at"))).alias("known"))
    late, change = F.col("known").isNull(), F.col("now.net") - F.col("known.net")

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(22,2)")

    return picked.groupBy("month").agg(
        total("known.net").alias("reported_net"), F.count_if(late & F.col("now.dated")).alias("late_txns"),
        total(F.when(late, F.col("now.net"))).alias("late_net"), F.count_if(change != 0).alias("revised_txns"),
        total(change).alias("revised_net"), total("now.net").alias("current_net"))


def cash_flow_restatements_job(spark: SparkSession, base: str) -> DataFrame:
    return cash_flow_restatements(bank_tables(spark, base).txns)
