"""Generator jobs over a folder of bank tables.

The account, transaction and loan generators draw from the given customers
and accounts; the full data set takes its sizes from the given tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import synth
from ledgerlens.session import job_dir
from ledgerlens.sources.tables import read_table

SEED = 42


def generate_customers_job(spark: SparkSession, base: str) -> DataFrame:
    """As many generated customers as the given table has."""
    return synth.generate_customers(spark, read_table(spark, base, "customers").count(), SEED)


def generate_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return synth.generate_accounts(read_table(spark, base, "customers"), SEED)


def generate_transactions_job(spark: SparkSession, base: str) -> DataFrame:
    return synth.generate_transactions(read_table(spark, base, "accounts"), read_table(spark, base, "customers"),
                                       55000, SEED)


def plant_anomalies_job(spark: SparkSession, base: str) -> DataFrame:
    return synth.generate_transactions(read_table(spark, base, "accounts"), read_table(spark, base, "customers"),
                                       55000, SEED, anomaly_rate=0.025)


def generate_loans_job(spark: SparkSession, base: str) -> DataFrame:
    return synth.generate_loans(read_table(spark, base, "customers"), 350, SEED)


def generate_bank_dataset_job(spark: SparkSession, base: str) -> DataFrame:
    """A data set the size of the given one: as many customers, transactions
    and loans as the given tables hold."""
    sizes = {n: read_table(spark, base, n).count() for n in ("customers", "txns", "loans")}
    return synth.generate_bank_dataset(spark, job_dir(spark, "bank_dataset"), sizes["customers"],
                                       sizes["txns"], sizes["loans"], SEED)
