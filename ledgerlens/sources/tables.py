"""Typed schemas of the bank tables and readers for their Parquet copies.

The four bank tables follow the retail-bank data model: customers own
accounts, accounts carry transactions, customers hold loans. ``txns`` is the
raw transaction feed (with the arrival time ``loaded_at``) and ``csv_drops``
holds the raw lines of CSV files received later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("full_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("income", MONEY),
    T.StructField("signup_date", T.DateType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_type", T.StringType(), False),
    T.StructField("credit_limit", MONEY),
    T.StructField("opened_date", T.DateType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType(), False),
    T.StructField("account_id", T.LongType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
])

TXNS = T.StructType(TRANSACTIONS.fields + [T.StructField("loaded_at", T.TimestampType(), False)])

PLANTED_TXNS = T.StructType(TRANSACTIONS.fields + [T.StructField("planted_kind", T.StringType())])

LOANS = T.StructType([
    T.StructField("loan_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType()),
    T.StructField("loan_amount", MONEY),
    T.StructField("interest_rate", RATE),
    T.StructField("issue_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

CSV_DROPS = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
])

SCHEMAS = {
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "txns": TXNS,
    "planted_txns": PLANTED_TXNS,
    "loans": LOANS,
    "csv_drops": CSV_DROPS,
}

# Primary key of each bank table.
KEYS = {
    "customers": "customer_id",
    "accounts": "account_id",
    "txns": "transaction_id",
    "loans": "loan_id",
}

BANK_TABLES = ("customers", "accounts", "txns", "loans", "csv_drops")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one bank table stored as ``{base}/{name}.parquet``.

    Columns are selected in schema order so that a file with extra columns
    still yields the declared layout; the scan reads only what a query uses.
    """
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return df.select(*[f.name for f in SCHEMAS[name].fields])


#: Bytes of a Parquet row group in which one account's rows are looked up.
LOOKUP_GROUP = 8 << 20


def write_by_account(txns: DataFrame, path: str, group_bytes: int = LOOKUP_GROUP) -> DataFrame:
    """Write the feed in order of account and time into the new folder ``path`` and read it back.

    Every file and row group then covers a narrow range of accounts, so a statement of one account
    skips nearly all of them by their statistics. A busy account may fill many files.
    """
    order = [F.col("account_id").asc_nulls_first(), F.col("transaction_date").asc_nulls_first()]
    txns.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("error").option("parquet.block.size", group_bytes).parquet(path)
    return txns.sparkSession.read.schema(txns.schema).parquet(path)


class BankTables:
    """Lazy accessors for the bank tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def bank_tables(spark: SparkSession, base: str) -> BankTables:
    return BankTables(spark, base)


# Value of a column a row omits (columns not listed default to NULL).
DEFAULTS = {"loans": {"status": "current"}}


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add the table's columns that ``df`` omits, with their defaults
    (a loan's status is current; any other column is NULL), in schema order.
    Columns ``df`` does have keep their values, NULLs included."""
    schema = SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)
