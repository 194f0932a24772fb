"""Flagged transactions gathered into cases for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import fraud
from ledgerlens.operators import split as S
from ledgerlens.operators.versions import latest_txn_versions
from ledgerlens.sources.tables import bank_tables

LABELS = {"outliers": fraud.OUTLIER, "odd_hours": fraud.ODD_HOUR, "bursts": fraud.RAPID_FIRE}


def fraud_cases(txns: DataFrame, accounts: DataFrame, gap_hours: int = 24) -> DataFrame:
    """One row per case: flagged transactions of an account, each at most ``gap_hours`` after the one before.

    Flags are those of the debits-only view over the newest version of each transaction. An account's
    undated transactions are one case. Transactions are added up per instant first; cases are numbered
    by counting the instants that open one.
    """
    flagged = fraud.fraud_flags(latest_txn_versions(txns), debits_only=True)
    instants = flagged.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("flagged_txns"), *[F.count_if(F.col("fraud_flag") == v).alias(k) for k, v in LABELS.items()],
        F.coalesce(F.sum(F.abs("amount")), F.lit(0)).alias("flagged_amount"))
    before = S.instant_heads(instants, "account_id", "transaction_date", ["flagged_txns"]).drop("_head")
    seconds = F.timestamp_diff("SECOND", F.col("_prev"), F.col("transaction_date"))
    opens = before.withColumn("_opens", F.coalesce(seconds > gap_hours * 3600, F.lit(True)).cast("int"))
    numbered = S.instant_totals(opens, "account_id", "transaction_date", "_opens", "_case")
    cases = S.join_back(instants, numbered, ["account_id", "transaction_date"]).groupBy("account_id", "_case").agg(
        F.min("transaction_date").alias("started_at"), F.max("transaction_date").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("flagged_txns", *LABELS)], F.sum("flagged_amount").cast("decimal(22,2)").alias("flagged_amount"))
    return cases.join(accounts.select("account_id", "customer_id"), "account_id", "left").select(
        "account_id", "customer_id", "started_at", "ended_at", "flagged_txns", *LABELS, "flagged_amount")


def fraud_cases_job(spark: SparkSession, base: str) -> DataFrame:
    t = bank_tables(spark, base)
    return fraud_cases(t.txns, t.accounts)
