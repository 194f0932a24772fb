"""Pre-aggregated activity of accounts and customers.

Transactions are reduced per account (and month) *before* they are joined to
accounts or customers. Catalyst does not push an aggregation below a join by
itself, and doing it here has two effects at scale: the join shuffles a few
rows per account instead of every transaction, and an account that holds a
large share of all rows is collapsed by the map-side partial aggregate
instead of landing whole in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rules import inflow, month_label, spend


def account_month_activity(txns: DataFrame) -> DataFrame:
    """One row per (account_id, month): counts and money moved.

    Every feed row counts as given (repeats and corrections included).
    """
    return (txns.groupBy("account_id", month_label().alias("month"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum(spend()).alias("spend"),
                 F.sum(inflow()).alias("inflow"),
                 F.sum("amount").alias("net")))


def account_activity(txns: DataFrame) -> DataFrame:
    """One row per account_id (NULL is one group): totals over all time."""
    return (txns.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum(spend()).alias("spend"),
                 F.sum("amount").alias("balance"),
                 F.min("transaction_date").alias("first_txn_at"),
                 F.max("transaction_date").alias("last_txn_at")))


def customer_activity(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per accounts.customer_id with joined transactions.

    Transactions join accounts on account_id (inner, so NULL or unknown
    account ids drop out). NULL customer_id is one customer. Columns:
    customer_id, txn_count, total_spend, last_txn_at.
    """
    per_account = account_activity(txns.where(F.col("account_id").isNotNull()))
    owners = accounts.select("account_id", "customer_id")
    return (per_account.join(owners, "account_id")
            .groupBy("customer_id")
            .agg(F.sum("txn_count").alias("txn_count"),
                 F.sum("spend").cast("decimal(22,2)").alias("total_spend"),
                 F.max("last_txn_at").alias("last_txn_at")))


def customer_month_activity(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per (accounts.customer_id, month) with joined transactions."""
    per_account = account_month_activity(txns.where(F.col("account_id").isNotNull()))
    owners = accounts.select("account_id", "customer_id")
    return (per_account.join(owners, "account_id")
            .groupBy("customer_id", "month")
            .agg(F.sum("txn_count").alias("txn_count"),
                 F.sum("spend").cast("decimal(22,2)").alias("total_spend"),
                 F.sum("inflow").cast("decimal(22,2)").alias("total_inflow")))
